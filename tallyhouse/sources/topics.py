"""Topic source and sink protocols, a Parquet-backed source, and an outbox table sink.

Sources return the columns ``topic``, ``partition_id``, ``msg_offset``, ``broker_time``, ``msg_key``,
``msg_value`` and ``headers``; the first three identify a message's position. Sinks require ``topic``, ``msg_key``,
``msg_value`` and ``headers``. They also accept ``broker_time``, which defaults to the current time, and a
``SEND_ORDER`` column when messages must be ordered within each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros

from tallyhouse.errors import DeliveryError
from tallyhouse.functions.times import EPOCH
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.offset_index import OffsetIndex
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import scratch_path

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
SEND_ORDER = "send_order"
OUTGOING_SCHEMA = """topic string, msg_key binary, msg_value binary, headers array<struct<key:string,value:binary>>,
    broker_time timestamp"""


class TopicSource(Protocol):
    """A batch and streaming source of topic messages."""

    def read(self, topic: str | None = None) -> DataFrame:
        """Return the messages currently in ``topic``, or in all topics if it is None."""

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream one or all topics from the earliest offset, in bounded micro-batches."""


class SeekableTopics(Protocol):
    """Topics that support seeking to an offset without scanning earlier messages."""

    def ends(self, topic: str | None = None) -> DataFrame:
        """Return ``first_offset``, ``last_offset`` and ``last_time`` for each non-empty partition."""

    def seek(self, offsets: DataFrame) -> DataFrame:
        """Return ``msg_offset`` and ``broker_time`` of the first message, if any, at or after each ``next_offset``."""

    def offsets_at(self, since: datetime, topic: str | None = None) -> DataFrame:
        """Return each partition's first offset at or after ``since`` as ``next_offset``, omitting those with none."""

    def read_from(self, start_offsets: DataFrame) -> DataFrame:
        """Read each partition from its single ``next_offset`` to its current end. Later arrivals are excluded."""


class TopicSink(Protocol):
    """A destination for outgoing messages."""

    def send(self, messages: DataFrame) -> int:
        """Deliver each message to its topic at least once and return the message count."""

    def last_time(self, topic: str) -> datetime | None:
        """Return the broker timestamp of the topic's last message, or None if the topic is empty."""


def newest_time(df: DataFrame, column_name: str) -> datetime | None:
    """Return the maximum timestamp in a column, or None if there is none."""
    (micros,) = df.agg(unix_micros(F.max(column_name))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def filter_by_topic(df: DataFrame, topic: str | None) -> DataFrame:
    """Filter to the rows of ``topic``, or return all rows if it is None."""
    return df if topic is None else df.filter(col("topic") == topic)


def with_broker_time(messages: DataFrame) -> DataFrame:
    """Add the current timestamp as ``broker_time`` unless the column already exists."""
    return (
        messages
        if "broker_time" in messages.columns
        else messages.withColumn("broker_time", current_timestamp())
    )


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by immutable Parquet files, where new messages arrive as new files.

    If an ``index`` table is provided, each run opens only the files added since the previous run.
    """

    spark: SparkSession
    path: str
    chunk_bytes: int | None = None
    index: StoredTable | None = None

    def read(self, topic: str | None = None) -> DataFrame:
        return filter_by_topic(self._scan([str(self.path)]), topic)

    def stream(self, topic: str | None = None) -> DataFrame:
        return filter_by_topic(
            stream_parquet(
                self.spark, self.path, SCHEMAS["topic_messages"], self.chunk_bytes
            ),
            topic,
        )

    def ends(self, topic: str | None = None) -> DataFrame:
        return filter_by_topic(self._offsets().ends(), topic)

    def seek(self, offsets: DataFrame) -> DataFrame:
        return self._offsets().seek(offsets)

    def offsets_at(self, since: datetime, topic: str | None = None) -> DataFrame:
        return self._offsets().offsets_at(since, topic)

    def read_from(self, start_offsets: DataFrame) -> DataFrame:
        return self._offsets().read_from(start_offsets)

    def _offsets(self) -> OffsetIndex:
        return OffsetIndex(self._index_table, self.read(), self._scan)

    @cached_property
    def _index_table(self) -> StoredTable:
        return self.index or StoredTable(
            self.spark, scratch_path(self.spark, "offsets")
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["topic_messages"]).parquet(*paths)


@dataclass(frozen=True)
class TableSink:
    """A sink that atomically appends each batch of messages to an outbox table."""

    table: StoredTable

    def send(self, messages: DataFrame) -> int:
        if SEND_ORDER in messages.columns:
            raise DeliveryError(
                f"the outbox {self.table.name} has no offsets, and cannot keep an order"
            )
        return self.table.create(OUTGOING_SCHEMA, partition_by="topic").append(
            with_broker_time(messages)
        )

    def last_time(self, topic: str) -> datetime | None:
        """Return the latest broker timestamp, reading only the topic's last batch."""
        if not self.table.exists():
            return None
        snapshot = self.table.version().only([topic])
        return newest_time(
            self.table.read(snapshot.with_folders(snapshot.folders[-1:])), "broker_time"
        )
