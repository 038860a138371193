"""Look up messages in Parquet files by offset, without scanning a topic's full history.

The index has one row per file and topic partition, describing its first and last message. Files are immutable, so
each is indexed once. Start and end offsets come from the index alone, seeking to an offset or timestamp reads one
file, and reading from an offset skips all files that end before it.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    min_by,
    regexp_replace,
    when,
)

from tallyhouse.functions.columns import create_local_df
from tallyhouse.functions.times import instant
from tallyhouse.operators.compaction import MIN_LOADS, compact
from tallyhouse.operators.joins import look_up
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin_and_measure

PARTITION_KEY = ["topic", "partition_id"]

_OFFSET_RANGE_SCHEMA = """file string, topic string, partition_id bigint, first_offset bigint, first_time timestamp,
    last_offset bigint, last_time timestamp, newest_time timestamp"""

_MAX_BROADCAST_PARTITIONS = 100_000


def _normalize_path(uri: Column | str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return regexp_replace(uri, r"^(\w+):///", "$1:/")


class OffsetIndex:
    """An offset index over the input files of ``messages_df``, stored in ``table`` and refreshed on construction.

    ``read_files`` reads a subset of those files. Files that have been removed, e.g. by compaction, are ignored.
    """

    def __init__(
        self,
        table: StoredTable,
        messages_df: DataFrame,
        read_files: Callable[[Sequence[str]], DataFrame],
    ):
        self._scan = lambda uris: (
            read_files(list(map(unquote, uris))) if uris else messages_df.limit(0)
        )
        files_to_index = messages_df.inputFiles()
        files_df = create_local_df(
            table.spark, zip(files_to_index), "file string"
        ).select(_normalize_path("file").alias("file"))
        if table.create(_OFFSET_RANGE_SCHEMA, sort_by=PARTITION_KEY).version().folders:
            files_to_index = [
                file
                for (file,) in files_df.join(
                    table.read(), "file", "left_anti"
                ).collect()
            ]
        if files_to_index:
            table.append(self._spans_of(self._scan(files_to_index)))
            compact(table, MIN_LOADS)
        self._spans = table.read().join(files_df, "file", "left_semi")

    @staticmethod
    def _spans_of(messages_df: DataFrame) -> DataFrame:
        return messages_df.groupBy(
            _normalize_path("_metadata.file_path").alias("file"), *PARTITION_KEY
        ).agg(
            F.min("msg_offset").alias("first_offset"),
            min_by("broker_time", "msg_offset").alias("first_time"),
            F.max("msg_offset").alias("last_offset"),
            max_by("broker_time", "msg_offset").alias("last_time"),
            F.max("broker_time").alias("newest_time"),
        )

    def ends(self) -> DataFrame:
        """Return ``first_offset``, ``last_offset`` and ``last_time`` for each partition."""
        return self._spans.groupBy(*PARTITION_KEY).agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            max_by("last_time", "last_offset").alias("last_time"),
        )

    def seek(self, offsets_df: DataFrame) -> DataFrame:
        """Return ``msg_offset`` and ``broker_time`` of each partition's first message at or after ``next_offset``."""
        seek_keys = [*PARTITION_KEY, "next_offset"]
        offsets_df = offsets_df.select(*seek_keys).distinct()
        ranges_df = offsets_df.join(self._spans, PARTITION_KEY).filter(
            "next_offset <= last_offset"
        )
        candidates_df = ranges_df.filter("next_offset <= first_offset").selectExpr(
            *seek_keys, "first_offset AS msg_offset", "first_time AS broker_time"
        )
        scan_ranges_df = ranges_df.filter("next_offset > first_offset")
        files, min_offset = scan_ranges_df.agg(
            collect_set("file"), F.min("next_offset")
        ).first()
        if files:
            scanned_df = (
                self._scan(files)
                .filter(col("msg_offset") >= min_offset)
                .join(offsets_df, PARTITION_KEY)
            )
            candidates_df = candidates_df.unionByName(
                scanned_df.filter("msg_offset >= next_offset").select(
                    *candidates_df.columns
                )
            )
        return candidates_df.groupBy(*seek_keys).agg(
            F.min("msg_offset").alias("msg_offset"),
            min_by("broker_time", "msg_offset").alias("broker_time"),
        )

    def offsets_at(self, since: datetime, topic: str | None = None) -> DataFrame:
        """Return each partition's earliest offset timestamped at or after ``since``, if any, as ``next_offset``."""
        topic_filter = lit(True) if topic is None else col("topic") == topic
        ranges_df = self._spans.filter(
            topic_filter & (col("newest_time") >= instant(since))
        )
        # Each of these files has a match at or before its last offset, so files that start later can be skipped.
        first_match = when(col("first_time") >= instant(since), col("first_offset"))
        upper_bounds_df = ranges_df.groupBy(*PARTITION_KEY).agg(
            F.min(coalesce(first_match, "last_offset")).alias("msg_offset")
        )
        scan_ranges_df = ranges_df.join(upper_bounds_df, PARTITION_KEY).filter(
            "first_offset < msg_offset"
        )
        (files,) = scan_ranges_df.agg(collect_set("file")).first()
        scanned_df = (
            self._scan(files)
            .filter(topic_filter & (col("broker_time") >= instant(since)))
            .select(*upper_bounds_df.columns)
        )
        return (
            upper_bounds_df.union(scanned_df)
            .groupBy(*PARTITION_KEY)
            .agg(F.min("msg_offset").alias("next_offset"))
        )

    def read_from(self, offsets_df: DataFrame) -> DataFrame:
        """Read messages starting at each ``next_offset``. ``offsets_df`` must have at most one row per partition."""
        offsets_df, num_partitions = pin_and_measure(
            offsets_df.select(*PARTITION_KEY, "next_offset"), count("*")
        )
        if num_partitions <= _MAX_BROADCAST_PARTITIONS:
            offsets_df = broadcast(offsets_df)
        ranges_df = self._spans.join(offsets_df, PARTITION_KEY).filter(
            "next_offset <= last_offset"
        )
        files, min_offset = ranges_df.agg(
            collect_set("file"), F.min("next_offset")
        ).first()
        messages_df = look_up(
            self._scan(files).filter(col("msg_offset") >= min_offset),
            offsets_df,
            PARTITION_KEY,
            "inner",
        )
        return messages_df.filter("msg_offset >= next_offset").drop("next_offset")
