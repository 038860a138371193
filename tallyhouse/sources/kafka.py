"""Kafka source and sink. Requires the ``spark-sql-kafka`` connector on the classpath."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tallyhouse.functions.columns import create_local_df
from tallyhouse.functions.times import to_micros
from tallyhouse.sources.offset_index import PARTITION_KEY
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.sources.topics import SEND_ORDER, newest_time

_OffsetRanges = Mapping[tuple[str, int], range]
"""Offset ranges keyed by (topic, partition)."""

# Transaction markers and log compaction leave gaps in offsets. An empty search window grows by this factor.
_WINDOW_GROWTH_FACTOR = 16


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to this package's message schema."""
    return records_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_time",
        "key AS msg_key",
        "value AS msg_value",
        "headers",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Map outgoing messages to the columns that the Kafka connector expects.

    Brokers preserve order only per producer. Messages with a ``SEND_ORDER`` column are therefore repartitioned so
    that a single task sorts and sends all messages for a key, spilling to disk if needed.
    """
    if SEND_ORDER in messages_df.columns:
        messages_df = messages_df.repartition("topic", "msg_key").sortWithinPartitions(
            SEND_ORDER
        )
    timestamp_exprs = (
        ["broker_time AS timestamp"] if "broker_time" in messages_df.columns else []
    )
    return messages_df.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", "headers", *timestamp_exprs
    )


def build_offset_range_options(ranges: _OffsetRanges) -> dict[str, str]:
    """Build the connector options for reading exactly the given offset ranges."""
    starts = defaultdict(dict)
    ends = defaultdict(dict)
    for (topic, partition), offsets in ranges.items():
        starts[topic][partition], ends[topic][partition] = offsets.start, offsets.stop
    assignment = {topic: list(partitions) for topic, partitions in starts.items()}
    return {
        "assign": json.dumps(assignment),
        "startingOffsets": json.dumps(starts),
        "endingOffsets": json.dumps(ends),
    }


@dataclass(frozen=True)
class KafkaTopics:
    """Read and write the topics of a Kafka cluster. ``options`` are passed to the connector."""

    spark: SparkSession
    bootstrap_servers: str
    chunk_messages: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, topic: str | None = None) -> DataFrame:
        return self._load(self._reading(topic))

    def stream(self, topic: str | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.chunk_messages
        )
        return from_kafka_records(reader.options(**self._reading(topic)).load())

    def ends(self, topic: str | None = None) -> DataFrame:
        retained = self._held_offsets(topic)
        last_messages = self._search(
            retained, lambda offsets, width: offsets[-width:], F.max
        )
        rows = [
            (*partition, retained[partition].start, *message)
            for partition, message in last_messages.items()
        ]
        schema = "topic string, partition_id bigint, first_offset bigint, last_offset bigint, last_time timestamp"
        return create_local_df(self.spark, rows, schema)

    def seek(self, offsets_df: DataFrame) -> DataFrame:
        retained, rows = self._held_offsets(None), []
        targets = offsets_df.select(*PARTITION_KEY, "next_offset").distinct().collect()
        pending = {
            ((topic, partition), offset)
            for topic, partition, offset in targets
            if (topic, partition) in retained
        }
        # Each read supports only one offset range per partition.
        while batch := dict(pending):
            ranges = {
                key: range(max(offset, retained[key].start), retained[key].stop)
                for key, offset in batch.items()
            }
            first_messages = self._search(
                ranges, lambda offsets, width: offsets[:width], F.min
            )
            rows += [
                (*partition, batch[partition], *message)
                for partition, message in first_messages.items()
            ]
            pending -= set(batch.items())
        schema = "topic string, partition_id bigint, next_offset bigint, msg_offset bigint, broker_time timestamp"
        return create_local_df(self.spark, rows, schema)

    def offsets_at(self, since: datetime, topic: str | None = None) -> DataFrame:
        rows = [
            (*partition, offset)
            for partition, offset in self._offsets_since(since, topic).items()
        ]
        return create_local_df(
            self.spark, rows, "topic string, partition_id bigint, next_offset bigint"
        )

    def read_from(self, start_offsets_df: DataFrame) -> DataFrame:
        """Read from the given offsets. Expired offsets fall back to the earliest retained offset."""
        retained, ranges = self._held_offsets(None), {}
        for topic, partition, offset in start_offsets_df.select(
            *PARTITION_KEY, "next_offset"
        ).collect():
            if (offsets := retained.get((topic, partition))) and offset < offsets.stop:
                ranges[topic, partition] = range(
                    max(offset, offsets.start), offsets.stop
                )
        if not ranges:
            return create_local_df(self.spark, [], SCHEMAS["topic_messages"])
        return self._load(self._connection({}) | build_offset_range_options(ranges))

    def send(self, messages_df: DataFrame) -> int:
        metrics = Observation()
        writer = (
            to_kafka_records(messages_df)
            .observe(metrics, count("*").alias("messages"))
            .write.format("kafka")
        )
        writer.options(
            **self._connection(
                {"kafka.enable.idempotence": "true", "kafka.acks": "all"}
            )
        ).save()
        return metrics.get["messages"]

    def last_time(self, topic: str) -> datetime | None:
        return newest_time(self.ends(topic), "last_time")

    def _search(
        self,
        ranges: _OffsetRanges,
        window_fn: Callable[[range, int], range],
        agg_fn: Callable,
    ) -> dict[tuple, tuple]:
        """Widen each range's window until it has a message; return the offset and timestamp that ``agg_fn`` selects."""
        results, width = {}, _WINDOW_GROWTH_FACTOR
        while ranges := {
            key: offsets
            for key, offsets in ranges.items()
            if offsets and key not in results
        }:
            options = build_offset_range_options(
                {key: window_fn(offsets, width) for key, offsets in ranges.items()}
            )
            grouped = self._load(self._connection({}) | options).groupBy(*PARTITION_KEY)
            for row in (
                grouped.agg(agg_fn(struct("msg_offset", "broker_time")).alias("at"))
                .toArrow()
                .to_pylist()
            ):
                results[row["topic"], row["partition_id"]] = tuple(row["at"].values())
            ranges = {
                key: offsets for key, offsets in ranges.items() if len(offsets) > width
            }
            width *= _WINDOW_GROWTH_FACTOR
        return results

    def _held_offsets(self, topic: str | None) -> _OffsetRanges:
        """Fetch each partition's retained offset range from the brokers."""
        with self._consumer(topic) as (consumer, partitions):
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            return {
                (tp.topic(), tp.partition()): range(starts[tp], ends[tp])
                for tp in partitions
            }

    def _offsets_since(
        self, since: datetime, topic: str | None
    ) -> dict[tuple[str, int], int]:
        """Look up the first offsets at or after ``since`` in the brokers' millisecond-precision time index."""
        with self._consumer(topic) as (consumer, partitions):
            offsets = consumer.offsetsForTimes(
                dict.fromkeys(partitions, -(-to_micros(since) // 1000))
            )
            return {
                (tp.topic(), tp.partition()): entry.offset()
                for tp, entry in offsets.items()
                if entry is not None
            }

    @contextmanager
    def _consumer(self, topic: str | None) -> Iterator[tuple]:
        """Yield a JVM consumer and the partitions of one or all topics. It joins no group, so commits no offsets."""
        jvm = self.spark._jvm
        kafka = jvm.org.apache.kafka
        properties = jvm.java.util.Properties()
        for name, value in self._connection({}).items():
            if name.startswith("kafka."):
                properties.put(name.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            properties, deserializer, deserializer
        )
        try:
            partitions = [
                kafka.common.TopicPartition(name, info.partition())
                for name, partition_infos in consumer.listTopics().items()
                if name == topic or (topic is None and not name.startswith("__"))
                for info in partition_infos
            ]
            yield consumer, partitions
        finally:
            consumer.close()

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def _reading(self, topic: str | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
        )
        return self._connection({**subscription, "startingOffsets": "earliest"})

    def _connection(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            "includeHeaders": "true",
            **defaults,
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_servers,
        }
