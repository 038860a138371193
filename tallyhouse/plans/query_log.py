"""Usage, cost and outcome reports over the column store's query log."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.conform import split_maps
from tallyhouse.operators.query_log import (
    find_costliest_query_patterns,
    count_recent_queries,
    estimate_frequent_query_patterns,
    estimate_latency,
    estimate_table_audience,
)
from tallyhouse.operators.statements import run_statement
from tallyhouse.plans.settings import (
    BUSINESS_TIMEZONE,
    LOADER_ACCOUNT,
    REPORT_DAY,
    new_scratch_table,
)
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.raw_tables import SCHEMAS, read_table, table_path
from tallyhouse.streaming.query_log import (
    maintain_daily_usage,
    maintain_query_outcomes,
    query_outcomes,
)

REPORT_TIME = "TIMESTAMPTZ '2024-05-31 14:00:00+00'"

# The second name is a SQL injection payload: it would match every row if interpolated instead of bound.
WATCHED_USERS = (LOADER_ACCOUNT, "x' OR '1'='1")
WATCHED_SINCE = datetime(2024, 3, 1, tzinfo=UTC)

DURATION_LIMITS_MS = {"Select": 2000, "Insert": 10000, "Alter": None}


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log")


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "query_log"), SCHEMAS["query_log"]
    )


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's queries over the last 15, 30 and 60 days."""
    return count_recent_queries(_log(spark, data_dir), REPORT_DAY, BUSINESS_TIMEZONE)


TRAILING_COUNTS_SQL = f"""
SELECT user_name, count(*) FILTER (event_time >= {REPORT_TIME} - to_hours(24 * 15)) AS queries_15_days,
       count(*) FILTER (event_time >= {REPORT_TIME} - to_hours(24 * 30)) AS queries_30_days,
       count(*) AS queries_60_days
FROM query_log
WHERE event_type IN (1, 3) AND event_time BETWEEN {REPORT_TIME} - to_hours(24 * 60) AND {REPORT_TIME}
GROUP BY user_name
"""


def watched_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per watched user, running the same query with named and with positional parameters."""
    sql_template = """
        SELECT count(*) AS row_count, coalesce(sum(read_rows), 0) AS read_rows
        FROM query_log WHERE user_name = {} AND event_time >= {}"""
    tables = {"query_log": _log(spark, data_dir)}
    results = []
    for user in WATCHED_USERS:
        bindings = {
            "named": (
                sql_template.format(":user", ":since"),
                {"user": user, "since": WATCHED_SINCE},
            ),
            "positional": (sql_template.format("?", "?"), [user, WATCHED_SINCE]),
        }
        for binding, (statement, params) in bindings.items():
            counts_df = run_statement(spark, statement, params, tables)
            results.append(
                counts_df.select(
                    lit(binding).alias("binding"), lit(user).alias("user_name"), "*"
                )
            )
    return reduce(DataFrame.unionByName, results)


WATCHED_USER_COUNTS_SQL = """
SELECT unnest(['named', 'positional']) AS binding, *
FROM (SELECT watched.user_name, count(query_id) AS row_count, coalesce(sum(read_rows), 0)::BIGINT AS read_rows
      FROM (VALUES ('svc_loader'), ('x'' OR ''1''=''1')) watched(user_name)
      LEFT JOIN query_log
        ON query_log.user_name = watched.user_name AND event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
      GROUP BY ALL)
"""


def external_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished queries, and those exceeding caller-supplied duration limits, per user and query kind."""
    limits_df = create_local_df(
        spark, DURATION_LIMITS_MS.items(), "query_kind string, limit_ms bigint"
    )
    statement = """
        SELECT /*+ BROADCAST(limits) */ user_name, query_kind, limit_ms, count(*) AS finished,
               count_if(query_duration_ms > limit_ms) AS over_limit
        FROM query_log JOIN limits USING (query_kind)
        WHERE event_type = 2
        GROUP BY user_name, query_kind, limit_ms"""
    return run_statement(
        spark,
        statement,
        tables={"query_log": _log(spark, data_dir), "limits": limits_df},
    )


EXTERNAL_TABLE_QUERY_SQL = """
SELECT user_name, query_kind, limit_ms, count(*) AS finished,
       count(*) FILTER (query_duration_ms > limit_ms) AS over_limit
FROM (SELECT *, CASE query_kind WHEN 'Select' THEN 2000 WHEN 'Insert' THEN 10000 END::BIGINT AS limit_ms
      FROM query_log WHERE event_type = 2 AND query_kind IN ('Select', 'Insert', 'Alter'))
GROUP BY ALL
"""


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log row's counter and setting maps into parallel arrays of names and values."""
    map_prefixes = {"profile_events": "event", "query_settings": "setting"}
    return split_maps(
        _log(spark, data_dir).select(
            "query_id", "hostname", "event_type", *map_prefixes
        ),
        map_prefixes,
    )


MAP_COLUMNS_SQL = """
SELECT query_id, hostname, event_type,
       map_keys(profile_events) AS event_names, map_values(profile_events) AS event_values,
       map_keys(query_settings) AS setting_names, map_values(query_settings) AS setting_values
FROM query_log
"""


def query_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three query patterns by total duration."""
    return find_costliest_query_patterns(_log(spark, data_dir), top=3)


QUERY_COST_REPORT_SQL = """
SELECT user_name,
       row_number() OVER (
           PARTITION BY user_name ORDER BY sum(query_duration_ms) DESC, normalized_query_hash
       )::INTEGER AS cost_rank,
       normalized_query_hash, count(*) AS runs, count(*) FILTER (event_type = 4) AS failures,
       sum(query_duration_ms)::BIGINT AS total_ms, sum(read_bytes)::BIGINT AS read_bytes,
       coalesce(sum(profile_events['CpuMillis']), 0)::BIGINT AS cpu_ms, max(memory_usage) AS peak_memory
FROM query_log WHERE event_type IN (2, 4)
GROUP BY user_name, normalized_query_hash
QUALIFY cost_rank <= 3
"""


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query log and return query counts, failure counts and bytes read per user and local date."""
    usage_table = new_scratch_table(spark, "daily-usage")
    maintain_daily_usage(
        _read_log_stream(spark, data_dir), BUSINESS_TIMEZONE, usage_table
    )
    return usage_table.read()


STREAM_DAILY_USAGE_SQL = """
SELECT user_name, timezone('Asia/Vladivostok', event_time)::DATE AS local_date,
       count(*) FILTER (event_type IN (1, 3)) AS queries, count(*) FILTER (event_type IN (3, 4)) AS failures,
       sum(read_bytes)::BIGINT AS read_bytes
FROM query_log GROUP BY ALL
"""


def stream_query_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query log and return each query's outcome: finished, rejected, failed or open."""
    state_table = new_scratch_table(spark, "query-outcomes")
    maintain_query_outcomes(_read_log_stream(spark, data_dir), state_table)
    return query_outcomes(state_table).read()


STREAM_QUERY_OUTCOMES_SQL = """
WITH started AS (
    SELECT *, max(event_time) FILTER (event_type = 1) OVER (PARTITION BY hostname, query_id) AS started_at
    FROM query_log WHERE event_type BETWEEN 1 AND 4),
marked AS (SELECT *, event_type > 1 AND coalesce(event_time >= started_at, true) AS is_end FROM started)
SELECT hostname, query_id, started_at, max(event_time) FILTER (is_end) AS ended_at,
       CASE last(event_type ORDER BY event_time, event_type) FILTER (is_end)
            WHEN 2 THEN 'finished' WHEN 3 THEN 'rejected' WHEN 4 THEN 'failed' ELSE 'open' END AS outcome
FROM marked GROUP BY hostname, query_id, started_at
"""


def approx_table_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and queries that access each table."""
    return estimate_table_audience(_log(spark, data_dir))


def approx_query_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per node and query kind."""
    return estimate_latency(_log(spark, data_dir))


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for query patterns that make up roughly 1% or more of all traffic."""
    return estimate_frequent_query_patterns(_log(spark, data_dir), share=0.01)
