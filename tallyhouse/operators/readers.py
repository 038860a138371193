"""Consumer group offset tracking, lag reporting, and consumption from a committed offset or a timestamp."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from tallyhouse.sources.offset_index import PARTITION_KEY
from tallyhouse.sources.tables import StoredTable
from tallyhouse.sources.topics import SeekableTopics
from tallyhouse.workspace import pin

POSITIONS_SCHEMA = (
    "reader_group string, topic string, partition_id bigint, read_offset bigint"
)

Outcome = TypeVar("Outcome")


def commit_positions(
    offsets_table: StoredTable, group: str, consumed: DataFrame
) -> int:
    """Commit the highest ``msg_offset`` per partition in ``consumed`` as the group's last read offset.

    ``consumed`` may be the group's sink table. A commit never moves an offset backwards.
    """
    max_offsets = consumed.groupBy(*PARTITION_KEY).agg(
        F.max("msg_offset").alias("read_offset")
    )
    return offsets_table.create(POSITIONS_SCHEMA).append(
        max_offsets.withColumn("reader_group", lit(group))
    )


def compute_consumer_lag(
    topics: SeekableTopics,
    offsets: DataFrame,
    groups: Sequence[str],
    topic_names: Sequence[str] = (),
) -> DataFrame:
    """Compute the next offset and lag per consumer group and partition, for all topics or only ``topic_names``.

    ``offset_lag`` includes offset gaps. ``last_time`` is the timestamp of the partition's last message, and
    ``waiting_since`` that of the first unread one. A group with no committed offset starts at the earliest offset.
    """
    bounds = topics.ends().filter(
        col("topic").isin(*topic_names) if topic_names else lit(True)
    )
    group_names = lit(sorted(set(groups))).cast("array<string>")
    committed = offsets.groupBy("reader_group", *PARTITION_KEY).agg(
        F.max("read_offset").alias("read_offset")
    )
    positions = bounds.withColumn("reader_group", explode(group_names)).join(
        committed, ["reader_group", *PARTITION_KEY], "left"
    )
    positions = pin(
        positions.withColumn(
            "next_offset", coalesce(col("read_offset") + 1, "first_offset")
        )
    )
    return positions.join(
        topics.seek(positions), [*PARTITION_KEY, "next_offset"], "left"
    ).selectExpr(
        "reader_group",
        *PARTITION_KEY,
        "next_offset",
        "last_offset + 1 AS end_offset",
        "greatest(last_offset + 1 - next_offset, 0) AS offset_lag",
        "last_time",
        "broker_time AS waiting_since",
    )


def replay_messages(
    topics: SeekableTopics, since: datetime, topic: str | None = None
) -> DataFrame:
    """Read each partition from its first message at or after ``since``, including later offsets with older timestamps."""
    return topics.read_from(topics.offsets_at(since, topic))


def move_group(
    topics: SeekableTopics,
    offsets_table: StoredTable,
    group: str,
    timestamp: datetime,
    topic: str | None = None,
) -> None:
    """Reset a group's offsets, for one topic or all, to where :func:`replay_messages` would start for ``timestamp``.

    Offsets can move in either direction, and partitions with only older messages are reset to the end. The reset is
    atomic and fails if any group commits concurrently.
    """
    targets = topics.ends(topic).join(
        topics.offsets_at(timestamp, topic), PARTITION_KEY, "left"
    )
    read_offset = coalesce(col("next_offset") - 1, "last_offset").alias("read_offset")
    updates = targets.select(
        lit(group).alias("reader_group"),
        *PARTITION_KEY,
        read_offset,
        lit(True).alias("is_moved"),
    )
    snapshot = offsets_table.create(POSITIONS_SCHEMA).version()
    grouped = (
        offsets_table.read(snapshot)
        .withColumn("is_moved", lit(False))
        .union(updates)
        .groupBy("reader_group", *PARTITION_KEY)
    )
    merged = grouped.agg(
        F.max(struct("is_moved", "read_offset"))["read_offset"].alias("read_offset")
    )
    offsets_table.publish(offsets_table.stage(merged, snapshot))


def catch_up(
    topics: SeekableTopics,
    offsets_table: StoredTable,
    group: str,
    handler: Callable[[DataFrame], Outcome],
    topic: str | None = None,
) -> Outcome:
    """Pass a group's unread messages, from one topic or all, to ``handler``, then commit their offsets.

    Delivery is at-least-once: if a run stops before the commit, the same messages are redelivered.
    """
    group_offsets = (
        offsets_table.create(POSITIONS_SCHEMA)
        .read()
        .filter(col("reader_group") == group)
    )
    committed = group_offsets.groupBy(*PARTITION_KEY).agg(
        F.max("read_offset").alias("read_offset")
    )
    positions = topics.ends(topic).join(committed, PARTITION_KEY, "left")
    unread = topics.read_from(
        positions.withColumn(
            "next_offset", coalesce(col("read_offset") + 1, "first_offset")
        )
    )
    result = handler(unread)
    commit_positions(offsets_table, group, unread)
    return result
