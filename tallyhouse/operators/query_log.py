"""Usage and cost reports from the column store's query log.

A query usually logs two rows: a start event and an end event. A query that is rejected before
it starts logs only one.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.times import instant, local_date, start_of_day

# Values of the event_type column.
STARTED, FINISHED, REJECTED, FAILED = 1, 2, 3, 4

HORIZONS = (15, 30, 60)
QUERY_KEY = ("hostname", "query_id")

# 2**13 registers give a standard error of about 1.2 percent in at most 4 kB per sketch.
_SKETCH_BITS = 13

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_SKETCH_MERGE_GROUPS = 512


def is_event(*event_types: int) -> Column:
    """Return a predicate matching log rows with any of the given event types."""
    return col("event_type").isin(*event_types)


def filter_submissions(query_log: DataFrame) -> DataFrame:
    """Filter to start and rejection events, leaving one row per submitted query."""
    return query_log.filter(is_event(STARTED, REJECTED))


def in_last_days(days: int, as_of: date, zone: str) -> Column:
    """Check that ``event_time`` is within ``days`` days before the start of ``as_of`` in ``zone``, bounds inclusive."""
    return col("event_time").between(
        *(instant(start_of_day(as_of - timedelta(n), zone)) for n in (days, 0))
    )


def count_recent_queries(
    query_log: DataFrame,
    as_of: date,
    zone: str,
    lookback_days: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute ``queries_<N>_days`` per user for each lookback window, in a single scan of the longest window."""
    counts = (
        count_if(in_last_days(days, as_of, zone)).alias(f"queries_{days}_days")
        for days in lookback_days
    )
    return (
        filter_submissions(query_log)
        .filter(in_last_days(max(lookback_days), as_of, zone))
        .groupBy("user_name")
        .agg(*counts)
    )


def compute_daily_node_totals(query_log: DataFrame) -> DataFrame:
    """Aggregate the log row count and bytes read per day and node."""
    totals = count("*").alias("row_count"), F.sum("read_bytes").alias("read_bytes")
    return query_log.groupBy("event_date", "hostname").agg(*totals)


def compute_usage_increments(query_log: DataFrame, zone: str) -> DataFrame:
    """Convert each log row to a usage increment for its user and local date; see :func:`add_up_usage`."""
    return query_log.select(
        "user_name",
        local_date("event_time", zone).alias("local_date"),
        is_event(STARTED, REJECTED).cast("bigint").alias("queries"),
        is_event(REJECTED, FAILED).cast("bigint").alias("failures"),
        "read_bytes",
    )


def add_up_usage(usage: DataFrame) -> DataFrame:
    """Sum usage increments, optionally combined with earlier totals, into one row per user and day."""
    totals = (F.sum(name).alias(name) for name in ("queries", "failures", "read_bytes"))
    return usage.groupBy("user_name", "local_date").agg(*totals)


def extract_query_events(query_log: DataFrame) -> DataFrame:
    """Extract each log row's query key with either ``started_at`` or an ``end`` struct of event time and type."""
    return query_log.filter(is_event(STARTED, FINISHED, REJECTED, FAILED)).select(
        *QUERY_KEY,
        when(is_event(STARTED), col("event_time")).alias("started_at"),
        when(~is_event(STARTED), struct("event_time", "event_type")).alias("end"),
    )


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each query's latest start and end events. This is order-independent and can be applied incrementally."""
    return sightings.groupBy(*QUERY_KEY).agg(
        F.max("started_at").alias("started_at"), F.max("end").alias("end")
    )


# Derives each query's outcome from its events. An end before the latest start belongs to an earlier use of the query ID.
OUTCOMES_SQL = f"""
    SELECT hostname, query_id, started_at, ending.event_time AS ended_at,
        CASE ending.event_type
            WHEN {FINISHED} THEN 'finished' WHEN {REJECTED} THEN 'rejected' WHEN {FAILED} THEN 'failed' ELSE 'open'
        END AS outcome
    FROM (
        SELECT hostname, query_id, max(started_at) AS started_at,
            if(max(`end`).event_time < max(started_at), NULL, max(`end`)) AS ending
        FROM {{log}} GROUP BY hostname, query_id)"""


def find_costliest_query_patterns(query_log: DataFrame, top: int = 3) -> DataFrame:
    """Return each user's top query patterns by total duration. Each task keeps only its local top candidates."""
    patterns = (
        query_log.filter(is_event(FINISHED, FAILED))
        .groupBy("user_name", "normalized_query_hash")
        .agg(
            count("*").alias("runs"),
            count_if(is_event(FAILED)).alias("failures"),
            F.sum("query_duration_ms").alias("total_ms"),
            F.sum("read_bytes").alias("read_bytes"),
            F.sum(coalesce(col("profile_events")["CpuMillis"], lit(0))).alias("cpu_ms"),
            F.max("memory_usage").alias("peak_memory"),
        )
    )
    cost_window = Window.partitionBy("user_name").orderBy(
        desc("total_ms"), "normalized_query_hash"
    )
    ranked = patterns.select(
        "user_name",
        row_number().over(cost_window).alias("cost_rank"),
        *patterns.columns[1:],
    )
    return ranked.filter(col("cost_rank") <= top)


def estimate_table_audience(query_log: DataFrame) -> DataFrame:
    """Return each table's exact reference count and HyperLogLog estimates of its distinct users and queries."""

    def approx_distinct(col_name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which are valid user names here.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(col_name), _SKETCH_BITS))

    table_refs = filter_submissions(query_log).withColumn(
        "table_name", explode(array_distinct("table_names"))
    )
    return (
        table_refs.filter(col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(
            count("*").alias("mentions"),
            approx_distinct("user_name").alias("approx_users"),
            approx_distinct("query_id").alias("approx_queries"),
        )
    )


def estimate_latency(
    query_log: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate duration percentiles per node and query kind, with a relative rank error of at most ``rank_error``."""
    quantiles = percentile_approx(
        "query_duration_ms", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        query_log.filter(is_event(FINISHED))
        .groupBy("hostname", "query_kind")
        .agg(
            count("*").alias("finished"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def estimate_frequent_query_patterns(
    query_log: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: every query pattern with at least ``share`` of all submissions, and none below half that.

    Each task builds one fixed-size frequent-items sketch, and the sketches are merged in two stages, which avoids
    shuffling by pattern. The error of a sketch with ``m`` counters is below ``3.5 / m`` of the total row count.
    """
    num_counters = int(40 / share)
    merge_group = spark_partition_id() % _SKETCH_MERGE_GROUPS
    sketch = expr(
        f"approx_top_k_accumulate(normalized_query_hash, {num_counters}) AS sketch"
    )
    merged = (
        filter_submissions(query_log)
        .withColumn("team", merge_group)
        .groupBy("team")
        .agg(count("*").alias("rows"), sketch)
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {int(2 / share)}) AS top"
    )
    # Group by a constant so that an empty log yields no rows; Spark cannot combine zero sketches.
    summary = merged.groupBy(lit(True)).agg(F.sum("rows").alias("total"), top_k)
    return (
        summary.select("total", inline("top"))
        .filter(col("count") >= 0.75 * share * col("total"))
        .selectExpr("item AS normalized_query_hash", "count AS approx_count")
    )
