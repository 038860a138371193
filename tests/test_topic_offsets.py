"""Tests for ordered publishing and for offset lookups that avoid a full topic scan."""

import json
import random
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    count_distinct,
    input_file_name,
    lit,
    spark_partition_id,
)

from tallyhouse.errors import DeliveryError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.functions.times import EPOCH, instant
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.messages import MessageLayout, publish, to_messages
from tallyhouse.operators.readers import POSITIONS_SCHEMA, compute_consumer_lag
from tallyhouse.plans.messages import ACTIVITY_WITHOUT_OFFSETS_SQL, ordered_publish
from tallyhouse.sources.kafka import KafkaTopics, to_kafka_records
from tallyhouse.sources.stored_topics import StoredTopics
from tallyhouse.sources.topics import FileTopics, TableSink
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    data_dir,
    inject_task_failure,
    get_input_files,
    make_raw_df,
    collect_rows,
)

LAYOUT = MessageLayout("t", {"n": "n"}, ["key"], order=["n"])


def at(offset):
    """Return a timestamp that decreases as the offset increases, so the last message never has the latest time."""
    return EPOCH - timedelta(seconds=offset)


def held(offsets):
    return [
        {
            "topic": "t",
            "partition_id": 0,
            "msg_offset": offset,
            "broker_time": at(offset),
        }
        for offset in offsets
    ]


def shuffled_messages(spark, sequence_numbers):
    rows = [("hot" if n % 3 else f"k{n % 11}", n) for n in sequence_numbers]
    return to_messages(
        create_local_df(
            spark, random.Random(0).sample(rows, len(rows)), "key string, n int"
        ),
        LAYOUT,
    )


def assert_keys_in_order(records):
    """Assert that each key is ordered within one partition, given (partition, key, value) records in send order."""
    for key in {key for _, key, _ in records}:
        key_records = [
            (partition_id, json.loads(value)["n"])
            for partition_id, record_key, value in records
            if record_key == key
        ]
        assert (
            key_records == sorted(key_records)
            and key_records[0][0] == key_records[-1][0]
        )


def corrupt_files(paths):
    for path in paths:
        Path(path).write_bytes(b"made unreadable for the test")


def test_kafka_records_are_partitioned_and_ordered_per_key(spark, many_tasks):
    records_df = to_kafka_records(shuffled_messages(spark, range(600)))
    assert records_df.columns == ["topic", "key", "value", "headers"]
    assert_keys_in_order(
        collect_rows(records_df.select(spark_partition_id(), "key", "value"))
    )


def test_stored_topics_preserve_per_key_order_across_runs_and_compactions(
    spark, table, many_tasks
):
    topics = StoredTopics(table(), partitions=4)
    assert publish(shuffled_messages(spark, [*range(600), 5, 5]), topics).sent == 602
    first_run_rows = collect_rows(topics.read())
    assert (
        topics.read()
        .filter("msg_key = binary('hot')")
        .select(input_file_name())
        .distinct()
        .count()
        > 1
    )
    with pytest.raises(DeliveryError):
        publish(shuffled_messages(spark, [1]), TableSink(table("outbox")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        topics.send(inject_task_failure(shuffled_messages(spark, [1])))
    for sequence_numbers in (range(600, 700), range(700, 800)):
        publish(
            shuffled_messages(spark, sequence_numbers),
            StoredTopics(table(), partitions=9),
        )
        compact(table())
    assert set(first_run_rows) < set(collect_rows(topics.read()))
    assert_keys_in_order(
        collect_rows(
            topics.read()
            .orderBy("msg_offset")
            .select("partition_id", "msg_key", "msg_value")
        )
    )
    expected_bounds_df = (
        topics.read()
        .groupBy("partition_id")
        .agg(lit(0), count_distinct("msg_offset") - 1)
    )
    assert_rows(
        topics.ends().select("partition_id", "first_offset", "last_offset"),
        collect_rows(expected_bounds_df),
    )
    assert topics.read().select("partition_id", "msg_offset").distinct().count() == 802


def test_sample_log_is_published_in_order(spark):
    messages_df = ordered_publish(spark, data_dir())
    assert_matches_sql(
        messages_df.drop("partition_id", "msg_offset"),
        ACTIVITY_WITHOUT_OFFSETS_SQL,
        data_dir(),
    )
    keys, partitions, offsets = zip(
        *collect_rows(messages_df.select("msg_key", "partition_id", "msg_offset")),
        strict=True,
    )
    assert len(set(zip(partitions, offsets))) == len(keys) and len(
        set(zip(keys, partitions))
    ) == len(set(keys))
    assert set(partitions) == set(range(16))


def test_indexed_offset_lookups_skip_unrelated_files(spark, table, tmp_path):
    input_dir = tmp_path / "in box 100%"
    input_dir.mkdir()
    assert collect_rows(FileTopics(spark, input_dir, index=table()).ends()) == []
    for file_index in range(6):
        offsets = range(100 * file_index, 100 * file_index + 50, 2)
        pq.write_table(
            make_arrow_table("topic_messages", held(offsets)),
            input_dir / str(file_index),
        )
    FileTopics(spark, input_dir, index=table()).ends()
    corrupt_files(path for path in input_dir.iterdir() if path.name != "3")
    pq.write_table(
        make_arrow_table("topic_messages", held([700, 700, 690])), input_dir / "new"
    )

    consumed_offsets = [
        ("inside", 310),
        ("inside", 7),
        ("in a gap", 160),
        ("done", 700),
        ("ahead", 800),
    ]
    positions_df = create_local_df(
        spark,
        [(group, "t", 0, offset) for group, offset in consumed_offsets],
        POSITIONS_SCHEMA,
    )
    lag_df = compute_consumer_lag(
        FileTopics(spark, input_dir, index=table()),
        positions_df,
        [*dict(consumed_offsets), "new"],
    )
    expected = [
        ("inside", 311, 390, at(312)),
        ("in a gap", 161, 540, at(200)),
        ("new", 0, 701, at(0)),
    ]
    expected += [("done", 701, 0, None), ("ahead", 801, 0, None)]
    assert_rows(
        lag_df,
        [
            (group, "t", 0, offset, 701, lag, at(700), waiting_since)
            for group, offset, lag, waiting_since in expected
        ],
    )


def test_table_sink_last_time_reads_only_latest_batch(spark, table):
    sink = TableSink(table())
    for offset in (3, 2, 1):
        previous_files = get_input_files(table().read()) if table().exists() else []
        sink.send(
            shuffled_messages(spark, [1])
            .drop("send_order")
            .withColumn("broker_time", instant(at(offset)))
        )
    corrupt_files(previous_files)
    assert (sink.last_time("t"), sink.last_time("other")) == (at(1), None)


@dataclass(frozen=True)
class FakeBroker(KafkaTopics):
    """Fake broker with one empty partition and one ending at offset 1,000,000 whose last 40 offsets have no messages."""

    fetched: list = field(default_factory=list)

    def _held_offsets(self, topic):
        return {("t", 0): range(500, 1_000_000), ("t", 1): range(9, 9)}

    def _load(self, options):
        assert json.loads(options["assign"]) == {"t": [0]}
        offsets = range(
            *(
                json.loads(options[f"{bound}Offsets"])["t"]["0"]
                for bound in ("starting", "ending")
            )
        )
        self.fetched.extend(offsets)
        return make_raw_df(
            self.spark,
            "topic_messages",
            held(offset for offset in offsets if offset < 999_960),
        )


def test_kafka_lookups_fetch_bounded_number_of_offsets(spark):
    broker = FakeBroker(spark, "nowhere.invalid:9092")
    assert broker.last_time("t") == at(999_959)
    positions_df = create_local_df(
        spark,
        [("a", "t", 0, 3), ("b", "t", 0, 7_000), ("c", "t", 0, 999_959)],
        POSITIONS_SCHEMA,
    )
    lag_df = compute_consumer_lag(broker, positions_df, ["a", "b", "c"]).select(
        "reader_group", "waiting_since"
    )
    assert_rows(lag_df, [("a", at(500)), ("b", at(7_001)), ("c", None)])
    assert len(broker.fetched) < 1_000
