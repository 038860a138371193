"""Streaming jobs that drain and archive message topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.times import local_date
from tallyhouse.operators.messages import JsonField, parse_values
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable
from tallyhouse.sources.topics import POSITION_COLUMNS, TopicSource
from tallyhouse.streaming.batches import append_deduplicated, run_stream


def drain_topic(
    source: TopicSource,
    topic: str,
    group: str,
    fields: Sequence[JsonField],
    target: StoredTable,
) -> None:
    """Parse and append the messages that consumer ``group`` has not yet read, stopping once it has caught up."""
    parsed_df = parse_values(source.stream(topic), fields)
    run_stream(
        parsed_df, target.create(parsed_df.schema), f"{group}@{topic}", target.append
    )


def archive_messages(
    source: TopicSource, archive: StoredTable, every: str | None = None
) -> None:
    """Archive the messages of all topics, deduplicating redeliveries however late they arrive.

    The archive is partitioned by ``broker_day``, which is the same for every delivery of a message.
    """
    messages = source.stream().withColumn("broker_day", local_date("broker_time"))

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        append_deduplicated(archive, batch, POSITION_COLUMNS, "broker_time", checkpoint)

    run_stream(
        messages,
        archive.create(messages.schema, "broker_day", POSITION_COLUMNS),
        "archive",
        write_batch,
        every,
    )
