"""Partitioned topics backed by a stored table, for consumers that need offsets and ordering without a broker."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, zeroifnull

from tallyhouse.functions.columns import parse_data_type
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.offset_index import PARTITION_KEY, OffsetIndex
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable, Version
from tallyhouse.sources.topics import (
    SEND_ORDER,
    newest_time,
    filter_by_topic,
    with_broker_time,
)

DEFAULT_NUM_PARTITIONS = 16

_WRITER_NAME = "sends"


class StoredTopics:
    """A message store partitioned by topic and sorted by partition ID and offset.

    The number of ``partitions`` is fixed when the table is created, so a key always maps to the same partition.
    """

    def __init__(self, table: StoredTable, partitions: int = DEFAULT_NUM_PARTITIONS):
        schema = parse_data_type(SCHEMAS["topic_messages"])
        schema["partition_id"].metadata = {"partitions": partitions}
        self.table = table.create(schema, "topic", ["partition_id", "msg_offset"])
        self.partitions: int = table.schema["partition_id"].metadata["partitions"]

    def read(self, topic: str | None = None) -> DataFrame:
        return filter_by_topic(self.table.read(), topic)

    def ends(self, topic: str | None = None) -> DataFrame:
        return filter_by_topic(self._index(self.table.version()).ends(), topic)

    def seek(self, offsets_df: DataFrame) -> DataFrame:
        return self._index(self.table.version()).seek(offsets_df)

    def offsets_at(self, since: datetime, topic: str | None = None) -> DataFrame:
        return self._index(self.table.version()).offsets_at(since, topic)

    def read_from(self, offsets_df: DataFrame) -> DataFrame:
        return (
            self._index(self.table.version())
            .read_from(offsets_df)
            .select(*self.table.schema.names)
        )

    def last_time(self, topic: str) -> datetime | None:
        return newest_time(self.ends(topic), "last_time")

    def mirror(self, messages_df: DataFrame) -> int:
        """Append messages that already have partitions and offsets, writing one contiguous range per file."""
        return self.table.append(
            messages_df.repartitionByRange(*PARTITION_KEY, "msg_offset")
        )

    def send(self, messages_df: DataFrame) -> int:
        """Atomically append messages to their partitions, ordered by ``SEND_ORDER`` if that column is present.

        The key's CRC-32 determines the partition. Offsets are assigned over ranges of the sort order, so a hot key
        is spread across many tasks. If two producers write concurrently, the later commit is rejected.
        """
        base_version = self.table.version()
        partition_id = (
            zeroifnull(crc32(coalesce("msg_key", "msg_value"))) % self.partitions
        )
        assigned_df = with_broker_time(messages_df).withColumn(
            "partition_id", partition_id
        )
        sort_cols = [SEND_ORDER] if SEND_ORDER in messages_df.columns else []
        numbered_df = with_row_number(
            assigned_df, PARTITION_KEY, sort_cols, "place", spread_ties=True
        )
        if base_version.folders:
            numbered_df = numbered_df.join(
                self._index(base_version).ends(), PARTITION_KEY, "left"
            )
        last_offset = (
            coalesce("last_offset", lit(-1)) if base_version.folders else lit(-1)
        )
        output_df = numbered_df.withColumn(
            "msg_offset", last_offset + col("place")
        ).select(*base_version.schema.names)
        return self.table.rewrite(
            base_version.with_folders([]),
            output_df,
            WriterCheckpoint(_WRITER_NAME, base_version.marks.get(_WRITER_NAME, 0) + 1),
        )

    def _index(self, version: Version) -> OffsetIndex:
        spark = self.table.spark

        def read_files(files: Sequence[str]) -> DataFrame:
            return (
                spark.read.schema(version.schema)
                .option("basePath", f"{self.table.name}/data")
                .parquet(*files)
            )

        return OffsetIndex(
            StoredTable(spark, f"{self.table.name}/offsets"),
            self.table.read(version),
            read_files,
        )
