"""Stream a change data capture (CDC) topic into a landing table, an audit trail or a current-state replica."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from tallyhouse.functions.times import to_date_key, local_date
from tallyhouse.operators.changes import (
    LIVE_ROWS_SQL,
    ROW_KEY,
    build_landing_rows,
    latest_events,
    parse_changes,
    row_events,
    with_validation_error,
)
from tallyhouse.operators.history import audit_rows_from_changes
from tallyhouse.sources.named_tables import NamedTable
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable
from tallyhouse.sources.topics import POSITION_COLUMNS, TopicSource
from tallyhouse.streaming.batches import append_deduplicated, cached, run_stream
from tallyhouse.streaming.states import LogBackedState


def land_changes(
    source: TopicSource, topic: str, target: StoredTable, every: str | None = None
) -> None:
    """Parse every message in a topic and append it to a landing table with its ``load_time``.

    The table is partitioned by ``load_day``, so late messages never modify old partitions, and sorted
    by ``source_day`` and ``object_id``, the columns that queries filter on.
    """

    def to_landing_rows(messages: DataFrame) -> DataFrame:
        day_columns = {
            f"{prefix}_day": to_date_key(local_date(f"{prefix}_time"))
            for prefix in ("load", "source")
        }
        return (
            build_landing_rows(messages)
            .withColumn("load_time", current_timestamp())
            .withColumns(day_columns)
        )

    stream = source.stream(topic)
    target.create(
        to_landing_rows(stream).schema, "load_day", ["source_day", "object_id"]
    )
    run_stream(
        stream,
        target,
        topic,
        lambda df, checkpoint: target.append(to_landing_rows(df), checkpoint),
        every,
    )


def maintain_audit_trail(
    source: TopicSource,
    topic: str,
    audited_table: str,
    columns: Sequence[str],
    history: StoredTable,
    excluded_author: str | None = None,
    every: str | None = None,
) -> None:
    """Append one audit row per change to ``audited_table``, deduplicating redelivered changes."""
    keys = ["partition_id", "msg_offset"]

    def to_audit_rows(messages: DataFrame) -> DataFrame:
        audit_df = audit_rows_from_changes(
            parse_changes(messages, audited_table), columns, excluded_author
        )
        return audit_df.withColumn("history_day", local_date("history_timestamp"))

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        append_deduplicated(
            history, to_audit_rows(batch), keys, "history_timestamp", checkpoint
        )

    stream = source.stream(topic)
    run_stream(
        stream,
        history.create(to_audit_rows(stream).schema, "history_day", keys),
        topic,
        write_batch,
        every,
    )


def replica(events: StoredTable) -> LogBackedState:
    """Return the current state of a change log: ``source_table``, ``row_id``, ``changed_at`` and ``image``."""
    return LogBackedState(events, latest_events, LIVE_ROWS_SQL)


def maintain_replica(
    source: TopicSource,
    topic: str,
    events: StoredTable,
    quarantine: StoredTable,
    every: str | None = None,
    view: NamedTable | None = None,
) -> None:
    """Apply a topic's changes to the :func:`replica` of its source tables, optionally exposed to SQL as ``view``.

    The latest event for each row takes precedence, regardless of arrival order. Invalid messages are written to
    ``quarantine`` with their validation error. Null values are broker tombstones and are skipped.
    """

    def parse_and_validate(messages: DataFrame) -> DataFrame:
        changes = with_validation_error(
            parse_changes(messages.filter("msg_value IS NOT NULL"))
        )
        invalid_payload = when(col("problem").isNotNull(), col("msg_value")).alias(
            "msg_value"
        )
        return changes.select(
            *POSITION_COLUMNS, *ROW_KEY, "ts_ms", "after", "problem", invalid_payload
        )

    def select_invalid(changes: DataFrame) -> DataFrame:
        return changes.filter("problem IS NOT NULL").select(
            *POSITION_COLUMNS, "msg_value", "problem"
        )

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        with cached(parse_and_validate(batch)) as changes:
            quarantine.append(select_invalid(changes), checkpoint)
            events.append(latest_events(row_events(changes)), checkpoint)

    stream = source.stream(topic)
    validated_stream = parse_and_validate(stream)
    quarantine.create(select_invalid(validated_stream).schema)
    state = replica(events.create(row_events(validated_stream).schema, sort_by=ROW_KEY))
    state.show_as(view)
    run_stream(
        stream,
        events,
        topic,
        write_batch,
        every,
        [events, quarantine],
        lambda: state.show_as(view),
    )
