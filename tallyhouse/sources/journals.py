"""A write-ahead journal in which tasks immediately persist results that are too expensive to recompute.

Spark discards the output of a failed task. Journal entries remain available to the task's retry, or to the next run
if the whole job stops. Journals are numbered sequentially and stored in the target table's directory.
Each journal number is committed to the table only once, so entries are never duplicated.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.folders import Location
from tallyhouse.sources.objects import Bucket, read_objects
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable

_WRITER, _SUFFIX = "journal", ".arrow"


class JournalShards(NamedTuple):
    """Task-side access to a journal. Work is split into shards, each with its own directory of entries."""

    bucket: Bucket

    def read(self, shard_id: int) -> Iterator[pa.RecordBatch]:
        """Yield the record batches that previous attempts wrote to a shard."""
        for key, _ in self.bucket.entries(str(shard_id)):
            if key.endswith(_SUFFIX):
                yield from pa.ipc.open_stream(self.bucket.read(key))

    def write(self, shard_id: int, batch: pa.RecordBatch) -> None:
        """Write a record batch atomically as a new entry."""
        with self.bucket.create(f"{shard_id}/{uuid.uuid4().hex}{_SUFFIX}") as file:
            with pa.ipc.new_stream(file, batch.schema) as stream:
                stream.write(batch)


class Journal:
    """A table's first uncommitted journal."""

    def __init__(self, table: StoredTable):
        self._table = table
        self._mark = WriterCheckpoint(
            _WRITER, table.version().marks.get(_WRITER, 0) + 1
        )
        self._folder = f"{table.name}/_journals/{self._mark.position}"
        self.pages = JournalShards(Bucket.at(table.spark, self._folder))

    @classmethod
    def open(cls, table: StoredTable) -> "Journal":
        """Return an empty journal, first committing any entries left by an interrupted run."""
        journal = cls(table)
        if not Location(table.spark, journal._folder).exists():
            return journal
        journal.close(journal._entries())
        return cls(table)

    def close(self, df: DataFrame) -> int:
        """Append ``df``, which must include all entries, to the table. The journal is never read again afterwards."""
        return self._table.append(df, self._mark)

    def _entries(self) -> DataFrame:
        def deserialize_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch["content"]:
                    yield from pa.ipc.open_stream(content.as_buffer())

        return read_objects(self._table.spark, self._folder, suffix=_SUFFIX).mapInArrow(
            deserialize_entries, self._table.schema
        )


def list_committed_journals(table: StoredTable) -> list[str]:
    """Return the directories of a table's committed journals, which storage cleanup may delete."""
    return [
        f"{table.name}/_journals/{index + 1}"
        for index in range(table.version().marks.get(_WRITER, 0))
    ]
