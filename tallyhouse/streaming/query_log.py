"""Consolidate per-node query logs and incrementally derive usage and query outcomes from the result."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.times import instant, month_key
from tallyhouse.operators.query_log import (
    OUTCOMES_SQL,
    QUERY_KEY,
    add_up_usage,
    latest_sightings,
    extract_query_events,
    compute_usage_increments,
)
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.named_tables import NamedTable
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable
from tallyhouse.streaming.batches import merge_into_partitions, run_stream
from tallyhouse.streaming.states import LogBackedState


def stream_node_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all node logs as one stream, taking ``hostname`` from the ``<log_dir>/hostname=<node>`` partition path."""
    return stream_parquet(spark, log_dir, SCHEMAS["query_log"]).fillna("", ["hostname"])


def _ingest_logs(
    log_dir: str, predicate: Column, target: StoredTable, name: str, every: str | None
) -> None:
    df = (
        stream_node_logs(target.spark, log_dir)
        .filter(predicate)
        .withColumn("month_key", month_key("event_date"))
    )
    run_stream(
        df,
        target.create(df.schema, "month_key", ["event_date", "event_time"]),
        name,
        target.append,
        every,
    )


def backfill_logs(log_dir: str, cutoff: datetime, target: StoredTable) -> None:
    """Backfill every node's log rows from before the cutoff.

    Processed files are checkpointed, so a rerun adds only late-arriving rows from before the cutoff,
    and an interrupted run resumes from its last micro-batch.
    """
    _ingest_logs(log_dir, col("event_time") < instant(cutoff), target, "backfill", None)


def tail_logs(
    log_dir: str, cutoff: datetime, target: StoredTable, every: str | None = None
) -> None:
    """Ingest every node's log rows at or after the cutoff as they arrive."""
    _ingest_logs(log_dir, col("event_time") >= instant(cutoff), target, "follow", every)


def consolidate_logs(
    log_dir: str, cutoff: datetime, target: StoredTable, every: str | None = None
) -> None:
    """Consolidate all node logs into one table partitioned by month: backfill first, then stream new rows."""
    backfill_logs(log_dir, cutoff, target)
    tail_logs(log_dir, cutoff, target, every)


def summarize_consolidation(consolidated_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return backfilled and streamed row counts, bytes read and the event time range per node and month."""
    is_backfilled = col("event_time") < instant(cutoff)
    return consolidated_df.groupBy("hostname", "month_key").agg(
        count_if(is_backfilled).alias("backfilled_rows"),
        count_if(~is_backfilled).alias("streamed_rows"),
        F.sum("read_bytes").alias("read_bytes"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def maintain_daily_usage(
    log_df: DataFrame, time_zone: str, usage: StoredTable, every: str | None = None
) -> None:
    """Update query, failure and byte totals per user and local day. Each batch rewrites only the affected days."""

    def merge_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        merge_into_partitions(usage, batch, add_up_usage, checkpoint)

    deltas = compute_usage_increments(log_df, time_zone)
    run_stream(
        deltas,
        usage.create(deltas.schema, "local_date", ["user_name"]),
        "daily-usage",
        merge_batch,
        every,
    )


def query_outcomes(sightings: StoredTable) -> LogBackedState:
    """Return the state of each query: its start, end and ``outcome`` (finished, rejected, failed or still open)."""
    return LogBackedState(sightings, latest_sightings, OUTCOMES_SQL)


def maintain_query_outcomes(
    log_df: DataFrame,
    sightings: StoredTable,
    every: str | None = None,
    view: NamedTable | None = None,
) -> None:
    """Match query start and end events in any arrival order, exposing :func:`query_outcomes` to SQL as ``view``."""

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        sightings.append(latest_sightings(batch), checkpoint)

    stream = extract_query_events(log_df)
    state = query_outcomes(sightings.create(stream.schema, sort_by=QUERY_KEY))
    state.show_as(view)
    run_stream(
        stream,
        sightings,
        "outcomes",
        write_batch,
        every,
        afterwards=lambda: state.show_as(view),
    )
