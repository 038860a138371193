"""Host metrics from raw samples: resampling, CPU usage and least-loaded node selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_extract,
    rint,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_variant_get,
    unix_micros,
    when,
)

from tallyhouse.functions.casts import NumberFormat, strict_cast
from tallyhouse.functions.json_reading import with_json_column
from tallyhouse.functions.json_text import from_document, is_object, decode_utf8
from tallyhouse.functions.times import EPOCH, from_epoch_millis, instant, to_micros

SERIES = ("host", "metric_name", "cpu", "cpu_mode")
MEMORY = "memory_tracking"
CPU_SECONDS = "node_cpu_seconds_total"
MIB = 2**20

# The load balancer compares two-minute averages, rounded to multiples of five.
LOAD_PERIOD = timedelta(minutes=2)
LOAD_BUCKET = 5

# Each series is sorted within time blocks, so that a long series is distributed across many tasks.
_BLOCK_DURATION = timedelta(hours=1)

_HOST_NAME_PATTERN = r"(?s)^(.*)-(0|[1-9]\d*)\z"
_SERIES_SCHEMA = "array<struct<metric:map<string,string>,values:array<array<string>>>>"


@dataclass(frozen=True)
class Grid:
    """A regular grid of timestamps ``origin + n * step`` from ``start`` to ``end``, both inclusive.

    Each grid point uses the samples at or before it that are less than ``lookback`` old.
    """

    end: datetime
    start: datetime | None = None
    step: timedelta = timedelta(seconds=20)
    lookback: timedelta = timedelta(minutes=5)
    origin: datetime = EPOCH


def _is_finite(col_name: str) -> Column:
    return F.abs(col_name) < float("inf")


def _grid_points_between(
    start: Column, end: Column, step: int, origin: int = 0
) -> Column:
    """Return an array of the values ``origin + n * step`` from ``start`` to ``end``, or null if there are none."""
    first_point = start + pmod(origin - start, lit(step))
    return when(first_point <= end, sequence(first_point, end, lit(step)))


def select_samples(
    samples: DataFrame,
    metric_names: Sequence[str],
    host_pattern: str,
    as_of: datetime,
    period: timedelta = LOAD_PERIOD,
) -> DataFrame:
    """Return the given metrics' distinct finite samples in the period up to ``as_of``, for fully matching hosts."""
    return (
        samples.filter(col("metric_name").isin(*metric_names))
        .filter(col("sample_time").between(instant(as_of - period), instant(as_of)))
        .filter(
            col("host").rlike(rf"^(?:{host_pattern})\z") & _is_finite("sample_value")
        )
        .select("host", "metric_name", "sample_time", "sample_value")
        .distinct()
    )


def memory_samples(samples: DataFrame) -> DataFrame:
    """Return the finite samples of the memory gauge."""
    return samples.filter((col("metric_name") == MEMORY) & _is_finite("sample_value"))


def memory_periods(
    memory_df: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Return the count, mean and peak of already deduplicated :func:`memory_samples` per host and sliding window."""
    window = F.window(
        "sample_time",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    return memory_df.groupBy("host", window["start"].alias("period_start")).agg(
        count("*").alias("samples"),
        (avg("sample_value") / MIB).alias("mean_mib"),
        (F.max("sample_value") / MIB).alias("peak_mib"),
    )


def _get_last_samples_per_step(
    samples: DataFrame, grid: Grid, with_previous: bool
) -> DataFrame:
    """Return the ``time`` and ``value`` of the last sample (two if ``with_previous``) per series and grid step.

    No grid point uses the other samples, so this bounds the rows per series regardless of the sampling rate.
    """
    valid_df = samples.filter(
        _is_finite("sample_value") & (col("sample_time") <= instant(grid.end))
    )
    if grid.start:
        valid_df = valid_df.filter(
            col("sample_time") > instant(grid.start - grid.lookback)
        )
    time = unix_micros("sample_time")
    by_step = valid_df.groupBy(
        *SERIES,
        (time + pmod(to_micros(grid.origin) - time, to_micros(grid.step))).alias(
            "step_end"
        ),
    )
    if not with_previous:
        return by_step.agg(
            F.max(time).alias("time"), max_by("sample_value", time).alias("value")
        )
    sample_set = collect_set(
        struct(time.alias("time"), col("sample_value").alias("value"))
    )
    return by_step.agg(
        F.slice(sort_array(sample_set, asc=False), 1, 2).alias("last")
    ).select(*SERIES, inline("last"))


def _get_latest_samples_on_grid(
    samples: DataFrame, grid: Grid, with_previous: bool = False
) -> DataFrame:
    """Return the latest sample, and optionally the previous one, per series and grid point. Times are in microseconds.

    This emulates an as-of join by forward-filling: each sample is exploded to the grid points before the next
    sample or the end of the lookback. Samples near the end of a block are also replicated into the next block.
    """
    step = to_micros(grid.step)
    lookback = to_micros(grid.lookback)
    block_size = max(to_micros(_BLOCK_DURATION), 4 * lookback)
    time = col("time")
    block_start = col("block_start")
    block_window = Window.partitionBy(*SERIES, "block_start").orderBy("time")
    valid_from = greatest(
        time, block_start, lit(to_micros(grid.start) if grid.start else None)
    )
    expiry = least(
        lead(time).over(block_window),
        time + lookback,
        block_start + block_size,
        lit(to_micros(grid.end) + 1),
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(block_window)
        for name in ("time", "value")
        if with_previous
    }
    return (
        _get_last_samples_per_step(samples, grid, with_previous)
        .withColumn(
            "block_start",
            explode(
                _grid_points_between(
                    time - (block_size - 1), time + (lookback - 1), block_size
                )
            ),
        )
        .withColumns({"expiry": expiry, **lag_cols})
        .withColumn(
            "instant",
            explode(
                _grid_points_between(
                    valid_from, col("expiry") - 1, step, to_micros(grid.origin)
                )
            ),
        )
    )


def resample_to_grid(samples: DataFrame, grid: Grid) -> DataFrame:
    """Forward-fill each series onto the grid, without interpolation. Points with no recent sample are omitted."""
    return _get_latest_samples_on_grid(samples, grid).select(
        *SERIES,
        timestamp_micros("instant").alias("grid_time"),
        timestamp_micros("time").alias("sample_time"),
        col("value").alias("metric"),
    )


def cpu_use(
    samples: DataFrame, grid: Grid, group_cols: Sequence[str] = ("host",)
) -> DataFrame:
    """Compute CPU usage at each grid point as 100 minus the mean idle percentage across cores.

    A core's idle rate comes from its last two samples, which must both be within the lookback. A decrease is
    treated as a counter reset, so the new value is used as the increase.
    """
    idle_samples = samples.filter(
        (col("metric_name") == CPU_SECONDS) & (col("cpu_mode") == "idle")
    )
    value = col("value")
    previous_value = col("previous_value")
    increase = when(value < previous_value, value).otherwise(value - previous_value)
    idle_rate = increase / ((col("time") - col("previous_time")) / 1e6)
    return (
        _get_latest_samples_on_grid(idle_samples, grid, with_previous=True)
        .filter(col("previous_time") > col("instant") - to_micros(grid.lookback))
        .groupBy(*group_cols, timestamp_micros("instant").alias("grid_time"))
        .agg(
            count("*").cast("int").alias("cores"),
            (100 - 100 * avg(idle_rate)).alias("cpu_percent"),
        )
    )


def _bucket(col_name: str) -> Column:
    """Round to the nearest multiple of five, with ties going to the even multiple."""
    return (rint(col(col_name) / LOAD_BUCKET) * LOAD_BUCKET).try_cast("bigint")


def compute_node_loads(
    samples: DataFrame, grid: Grid, period: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Compute each host's mean memory and CPU usage, exact and rounded, at a ``decision_time`` every ``period``.

    Each mean covers the grid points in the period ending at ``decision_time``, both bounds inclusive.
    """
    memory_df = resample_to_grid(memory_samples(samples), grid)
    usage_df = memory_df.unionByName(cpu_use(samples, grid), allowMissingColumns=True)
    time = unix_micros("grid_time")
    period_us = to_micros(period)
    decision_times = _grid_points_between(
        time,
        least(time + period_us, lit(to_micros(grid.end))),
        period_us,
        to_micros(grid.origin),
    )
    return (
        usage_df.withColumn("decision", explode(decision_times))
        .groupBy("host", timestamp_micros("decision").alias("decision_time"))
        .agg(
            (avg("metric") / MIB).alias("memory_mib"),
            avg("cpu_percent").alias("cpu_percent"),
        )
        .withColumns(
            {
                "memory_bucket": _bucket("memory_mib"),
                "cpu_bucket": _bucket("cpu_percent"),
            }
        )
    )


def select_least_loaded_nodes(
    samples: DataFrame, as_of: datetime, enabled_nodes: Sequence[int], default_node: int
) -> DataFrame:
    """Select each cluster's least-loaded enabled node, ranking by memory, then CPU, then ``enabled_nodes`` order.

    Hosts are named ``<cluster>-<node>``. If any enabled node lacks recent memory or CPU metrics, the nodes
    cannot be compared and the result falls back to ``default_node``, flagged with ``is_default``.
    """

    def parse_host_names(df: DataFrame) -> DataFrame:
        cluster, node = (
            regexp_extract("host", _HOST_NAME_PATTERN, group_index)
            for group_index in (1, 2)
        )
        matched_df = df.filter(col("host").rlike(_HOST_NAME_PATTERN))
        return matched_df.withColumns(
            {"cluster_name": cluster, "node": node.try_cast("int")}
        )

    enabled_samples = parse_host_names(samples).filter(col("node").isin(*enabled_nodes))
    loads = compute_node_loads(
        enabled_samples, Grid(as_of, start=as_of - LOAD_PERIOD, origin=as_of)
    )
    current_loads = loads.filter(col("decision_time") == instant(as_of)).dropna(
        subset=["memory_bucket", "cpu_bucket"]
    )
    hosts = parse_host_names(
        current_loads.unionByName(
            samples.select("host").distinct(), allowMissingColumns=True
        )
    )
    node_priority = array_position(lit(list(enabled_nodes)), col("node"))
    sort_key = struct("memory_bucket", "cpu_bucket", node_priority, "node")
    least_loaded = F.min(when(col("memory_bucket").isNotNull(), sort_key))
    all_have_metrics = count("memory_bucket") == len(set(enabled_nodes))
    return (
        hosts.groupBy("cluster_name")
        .agg(when(all_have_metrics, least_loaded).alias("best"))
        .select(
            "cluster_name",
            coalesce("best.node", lit(default_node)).alias("node"),
            "best.memory_bucket",
            "best.cpu_bucket",
            col("best").isNull().alias("is_default"),
        )
    )


def _parse_response_json(document: Column) -> Column:
    string_fields = (
        try_variant_get(document, f"$.{name}", "string").alias(name)
        for name in ("status", "error")
    )
    series = try_variant_get(document, "$.data.result", _SERIES_SCHEMA).alias(
        "all_series"
    )
    return when(is_object(document), struct(*string_fields, series))


def _parse_responses(objects: DataFrame) -> DataFrame:
    """Return each response's ``object_key``, whether it is a JSON object (``is_object``), and its parsed fields."""
    responses = with_json_column(
        objects, "answer", decode_utf8("content"), from_document(_parse_response_json)
    )
    return responses.select(
        "object_key", col("answer").isNotNull().alias("is_object"), "answer.*"
    )


def extract_response_samples(objects: DataFrame) -> DataFrame:
    """Extract samples and their series labels from a monitoring server's stored range query responses."""
    series_df = _parse_responses(objects).select(
        "object_key", posexplode("all_series").alias("series_no", "series")
    )
    epoch_seconds = strict_cast(get("point", 0), "decimal(18,3)", NumberFormat.ROUNDED)
    return series_df.select(
        "*", posexplode("series.values").alias("point_no", "point")
    ).select(
        "object_key",
        (col("series_no") + 1).alias("series_no"),
        (col("point_no") + 1).alias("point_no"),
        col("series.metric").alias("labels"),
        from_epoch_millis((epoch_seconds * 1000).cast("bigint")).alias("sample_time"),
        strict_cast(get("point", 1), "double").alias("metric"),
    )


def find_response_errors(objects: DataFrame) -> DataFrame:
    """Return the stored responses that are ``unreadable``, ``failed`` or ``empty``, with the server's ``error``."""
    error_type = (
        when(~col("is_object"), "unreadable")
        .when(col("status") != "success", "failed")
        .when(coalesce(array_size("all_series"), lit(0)) == 0, "empty")
    )
    classified_df = _parse_responses(objects).select(
        "object_key", error_type.alias("problem"), "error"
    )
    return classified_df.filter(col("problem").isNotNull())
