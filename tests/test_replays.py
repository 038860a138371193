"""Tests for reading a topic from a timestamp or consumer group offset without scanning earlier data."""

import json
import random
from dataclasses import dataclass
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.readers import (
    catch_up,
    commit_positions,
    move_group,
    replay_messages,
)
from tallyhouse.sources.kafka import KafkaTopics
from tallyhouse.sources.stored_topics import StoredTopics
from tallyhouse.sources.topics import FileTopics
from tests.support import (
    make_arrow_table,
    assert_rows,
    inject_task_failure,
    plan_of,
    make_raw_df,
)
from tests.test_topic_offsets import corrupt_files


def at(seconds):
    return EPOCH + timedelta(seconds=seconds)


def message(offset, seconds=None, partition=0, topic="t"):
    broker_time = at(offset if seconds is None else seconds)
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "broker_time": broker_time,
    }


@pytest.mark.parametrize("since", [-100, 70, 1_000])
def test_replay_seeks_to_timestamp_and_includes_later_out_of_order_messages(
    spark, tmp_path, since
):
    rng = random.Random(5)
    positions = [
        (topic, partition, offset)
        for topic in "tu"
        for partition in range(3)
        for offset in range(0, 120, 2)
    ]
    rows = [
        message(offset, offset + rng.randint(-30, 30), partition, topic)
        for topic, partition, offset in positions
    ]
    rows = sorted(
        rows + rows[::7], key=lambda row: row["msg_offset"] + rng.randrange(40)
    )
    for start in range(0, len(rows), 50):
        pq.write_table(
            make_arrow_table("topic_messages", rows[start : start + 50]),
            tmp_path / str(start),
        )
    topic_rows = [
        (row["partition_id"], row["msg_offset"], row["broker_time"])
        for row in rows
        if row["topic"] == "t"
    ]
    expected = [
        (p, n)
        for p, n, _ in topic_rows
        if any(q == p and m <= n and ts >= at(since) for q, m, ts in topic_rows)
    ]
    assert_rows(
        replay_messages(FileTopics(spark, tmp_path), at(since), "t").select(
            "partition_id", "msg_offset"
        ),
        expected,
    )


def test_replay_skips_earlier_files_and_avoids_shuffle(spark, table, tmp_path):
    (topics_dir := tmp_path / "topics").mkdir()
    for start in range(0, 50, 10):
        pq.write_table(
            make_arrow_table(
                "topic_messages", list(map(message, range(start, start + 10)))
            ),
            topics_dir / str(start),
        )
    FileTopics(spark, topics_dir, index=table()).ends()
    corrupt_files(topics_dir / str(start) for start in (0, 10, 20))
    replayed_df = replay_messages(FileTopics(spark, topics_dir, index=table()), at(35))
    assert "Exchange" not in plan_of(replayed_df).replace("BroadcastExchange", "")
    assert_rows(replayed_df.select("msg_offset"), zip(range(35, 50)))


def test_consumer_groups_read_once_resume_after_failure_and_reset_independently(
    spark, table
):
    topics = StoredTopics(table("topics"))
    positions = table("positions")
    consumed_offsets = []

    def consume(group):
        catch_up(
            topics,
            positions,
            group,
            lambda df: consumed_offsets.append(sorted(row[2] for row in df.collect())),
            "t",
        )
        return consumed_offsets[-1]

    topics.mirror(
        make_raw_df(
            spark, "topic_messages", [message(3), message(4), message(9, topic="u")]
        )
    )
    assert consume("a") == [3, 4]
    topics.mirror(
        make_raw_df(spark, "topic_messages", [message(7), message(1, partition=1)])
    )
    commit_positions(positions, "b", topics.read())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        catch_up(
            topics, positions, "a", lambda df: inject_task_failure(df).count(), "t"
        )
    assert consume("a") == [1, 7]
    move_group(topics, positions, "a", at(4), "t")
    assert (consume("a"), consume("b")) == ([4, 7], [])


@dataclass(frozen=True)
class FakeBroker(KafkaTopics):
    """Single-partition broker whose first 500 messages have expired. Timestamps in seconds equal offsets."""

    def _held_offsets(self, topic):
        return {("t", 0): range(500, 510)}

    def _offsets_since(self, since, topic):
        return {
            ("t", 0): offset for offset in range(509, 499, -1) if at(offset) >= since
        }

    def _load(self, options):
        offsets = range(
            *(
                json.loads(options[f"{bound}Offsets"])["t"]["0"]
                for bound in ("starting", "ending")
            )
        )
        return make_raw_df(self.spark, "topic_messages", list(map(message, offsets)))


def test_kafka_source_requests_only_retained_offsets(spark, table):
    broker = FakeBroker(spark, "nowhere.invalid:9092")
    assert_rows(
        replay_messages(broker, at(507.5)).select("msg_offset"), [(508,), (509,)]
    )
    assert_rows(replay_messages(broker, at(600)), [])
    commit_positions(
        table(), "late", make_raw_df(spark, "topic_messages", [message(3)])
    )
    assert catch_up(broker, table(), "late", lambda df: df.count()) == 10


def test_cli_resets_group_offsets_and_stores_unread_messages(spark, table):
    StoredTopics(table("topics")).mirror(
        make_raw_df(spark, "topic_messages", list(map(message, range(5))))
    )
    group_args = [
        "--source",
        f"topics:{table('topics').name}",
        "--positions",
        table("positions").name,
        "--group",
        "a",
    ]
    assert main(["move-group", *group_args, "--to", at(3).isoformat()]) == 0
    assert main(["catch-up", *group_args, "--target", table().name]) == 0
    assert_rows(table().read().select("msg_offset"), [(3,), (4,)])
