"""Load metrics for the column-store nodes, from raw samples and stored monitoring server responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.metrics import (
    MEMORY,
    Grid,
    extract_response_samples,
    find_response_errors,
    cpu_use,
    select_least_loaded_nodes,
    compute_node_loads,
    resample_to_grid,
    select_samples,
)
from tallyhouse.plans.settings import AS_OF, new_scratch_table
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.raw_tables import SCHEMAS, read_table, table_path
from tallyhouse.streaming.metrics import maintain_memory_windows

logger = logging.getLogger(__name__)

ENABLED_NODES, DEFAULT_NODE = (1, 3), 3

_SAMPLE_CTES = """
WITH samples AS (SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value)),
candidates AS (
    SELECT *, to_timestamp(20 * (ceil(epoch_us(sample_time) / 20e6) + unnest(range(15)))) AS grid_time
    FROM samples),
grid AS (
    SELECT *, lead(sample_time) OVER newest_first AS time_before,
           lead(sample_value) OVER newest_first AS value_before
    FROM candidates WHERE grid_time <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    WINDOW newest_first AS (PARTITION BY host, metric_name, cpu, cpu_mode, grid_time ORDER BY sample_time DESC)
    QUALIFY row_number() OVER newest_first = 1),
cpu_use AS (
    SELECT host, grid_time, count(*)::INTEGER AS cores,
           100 - 100 * avg(if(sample_value < value_before, sample_value, sample_value - value_before)
                           / ((epoch_us(sample_time) - epoch_us(time_before)) / 1e6)) AS cpu_percent
    FROM grid WHERE metric_name = 'node_cpu_seconds_total' AND cpu_mode = 'idle' AND time_before IS NOT NULL
    GROUP BY ALL),
points AS (
    SELECT *, grid_time + to_seconds(20 * unnest(range(7))) AS decision_time
    FROM (SELECT host, grid_time, sample_value FROM grid WHERE metric_name = 'memory_tracking'
          UNION ALL BY NAME SELECT host, grid_time, cpu_percent AS percent FROM cpu_use)),
loads AS (
    SELECT host, decision_time, avg(sample_value) / 1048576 AS memory_mib, avg(percent) AS cpu_percent,
           (5 * round_even(memory_mib / 5, 0))::BIGINT AS memory_bucket,
           (5 * round_even(cpu_percent / 5, 0))::BIGINT AS cpu_bucket
    FROM points
    WHERE epoch_ms(decision_time) % 120000 = 0 AND decision_time <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    GROUP BY host, decision_time)
"""


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two minutes of load and memory samples for hosts whose names end in 1 or 3."""
    return select_samples(
        _read_samples(spark, data_dir), ["node_load5", MEMORY], ".*[13]", AS_OF
    )


METRIC_SELECT_SQL = """
SELECT DISTINCT host, metric_name, sample_time, sample_value
FROM metric_samples
WHERE metric_name IN ('node_load5', 'memory_tracking') AND regexp_full_match(host, '.*[13]')
  AND isfinite(sample_value)
  AND sample_time BETWEEN TIMESTAMPTZ '2024-05-31 23:58:00+00' AND TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def metric_step_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a 20-second grid, forward-filling the latest sample for up to five minutes."""
    return resample_to_grid(_read_samples(spark, data_dir), Grid(AS_OF))


METRIC_STEP_GRID_SQL = f"""{_SAMPLE_CTES}
SELECT host, metric_name, cpu, cpu_mode, grid_time, sample_time, sample_value AS metric FROM grid
"""


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's CPU usage at 20-second intervals from its per-core idle counters."""
    return cpu_use(_read_samples(spark, data_dir), Grid(AS_OF))


CPU_USAGE_SQL = _SAMPLE_CTES + "SELECT * FROM cpu_use"


def node_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's mean memory and CPU usage every two minutes, plus the rounded load-balancing buckets."""
    return compute_node_loads(_read_samples(spark, data_dir), Grid(AS_OF))


NODE_LOAD_SQL = _SAMPLE_CTES + "SELECT * FROM loads"


def least_loaded_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the node in each cluster that should receive new connections."""
    return select_least_loaded_nodes(
        _read_samples(spark, data_dir), AS_OF, ENABLED_NODES, DEFAULT_NODE
    )


LEAST_LOADED_NODE_SQL = rf"""{_SAMPLE_CTES},
clusters AS (
    SELECT DISTINCT regexp_replace(host, '-\d+$', '') AS cluster_name
    FROM metric_samples WHERE regexp_matches(host, '-(0|[1-9]\d*)$')),
choices AS (
    SELECT host[:-3] AS cluster_name, min([memory_bucket, cpu_bucket, host[-1]::BIGINT]) AS best
    FROM loads
    WHERE decision_time = TIMESTAMPTZ '2024-06-01 00:00:00+00' AND host[-2:] IN ('-1', '-3')
      AND memory_bucket IS NOT NULL AND cpu_bucket IS NOT NULL
    GROUP BY ALL HAVING count(*) = 2)
SELECT cluster_name, coalesce(best[3], 3)::INTEGER AS node, best[1] AS memory_bucket, best[2] AS cpu_bucket,
       best IS NULL AS is_default
FROM clusters LEFT JOIN choices USING (cluster_name)
"""


def stream_host_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the samples and return each node's memory usage over two-minute windows that slide by one minute."""
    samples = stream_parquet(
        spark, table_path(data_dir, "metric_samples"), SCHEMAS["metric_samples"]
    )
    windows_table = new_scratch_table(spark, "memory-periods")
    maintain_memory_windows(
        samples, new_scratch_table(spark, "memory-samples"), windows_table
    )
    return windows_table.read().drop("epoch_hour")


STREAM_HOST_MEMORY_SQL = f"""{_SAMPLE_CTES}
SELECT host, period_start, count(*) AS samples, avg(sample_value) / 1048576 AS mean_mib,
       max(sample_value) / 1048576 AS peak_mib
FROM (SELECT *, to_timestamp(60 * (floor(epoch_us(sample_time) / 60e6) - unnest([0, 1]))) AS period_start
      FROM samples WHERE metric_name = 'memory_tracking')
GROUP BY ALL
"""


def _read_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    key = col("object_key")
    return read_table(spark, data_dir, "bucket_objects").filter(
        key.startswith("metrics/") & key.endswith(".json")
    )


_RESPONSES_CTE = """
WITH answers AS (
    SELECT object_key, CASE WHEN json_valid(body) THEN body END AS answer
    FROM (SELECT object_key, try(decode(content)) AS body FROM bucket_objects
          WHERE object_key LIKE 'metrics/%.json'))
"""


def metric_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract samples from stored monitoring server responses and record unusable responses in an error table."""
    responses = _read_stored_responses(spark, data_dir)
    error_table = new_scratch_table(spark, "unusable-answers")
    error_count = error_table.recreate(find_response_errors(responses))
    logger.info(
        "%d answers are unreadable, failed or empty; see %s",
        error_count,
        error_table.name,
    )
    return extract_response_samples(responses).selectExpr(
        "object_key",
        "series_no",
        "point_no",
        "labels['__name__'] AS metric_name",
        "labels['host'] AS host",
        "sample_time",
        "metric",
    )


METRIC_RESPONSE_SCAN_SQL = f"""{_RESPONSES_CTE},
all_series AS (
    SELECT object_key, generate_subscripts(result, 1) AS series_no, unnest(result) AS series
    FROM (SELECT object_key, json_extract(answer, '$.data.result[*]') AS result FROM answers)),
points AS (
    SELECT *, generate_subscripts(pairs, 1) AS point_no, unnest(pairs) AS pair
    FROM (SELECT *, json_extract(series, '$.values[*]') AS pairs FROM all_series))
SELECT object_key, series_no::INTEGER AS series_no, point_no::INTEGER AS point_no,
       series ->> '$.metric.__name__' AS metric_name, series ->> '$.metric.host' AS host,
       timezone('UTC', epoch_ms((try_cast(pair ->> 0 AS DECIMAL(30,3)) * 1000)::BIGINT)) AS sample_time,
       try_cast(pair ->> 1 AS DOUBLE) AS metric
FROM points
"""


def metric_answer_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored range query responses that are unreadable, failed or empty and need to be fetched again."""
    return find_response_errors(_read_stored_responses(spark, data_dir))


METRIC_ANSWER_PROBLEMS_SQL = f"""{_RESPONSES_CTE}
SELECT object_key,
       CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (answer ->> 'status') <> 'success' THEN 'failed'
            WHEN coalesce(json_array_length(answer, '$.data.result'), 0) = 0 THEN 'empty' END AS problem,
       answer ->> 'error' AS error
FROM answers WHERE problem IS NOT NULL
"""
