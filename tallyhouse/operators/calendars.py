"""Calendar operations: date range expansion, gap detection and backfills."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    array_union,
    col,
    collect_set,
    create_map,
    date_add,
    date_sub,
    dayofmonth,
    element_at,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    next_day,
    posexplode,
    sequence,
    stack,
    transform,
    when,
    year,
)
from pyspark.sql.types import DateType, TimestampType

from tallyhouse.functions.columns import column, evaluate_once, quoted
from tallyhouse.functions.times import (
    from_local_timestamp,
    local_date,
    format_local_time,
    month_start,
    today,
    to_local_timestamp,
    week_start,
)
from tallyhouse.sources.tables import StoredTable


class Frequency(StrEnum):
    """Date spine frequency: daily, weekly (Mondays) or monthly (first day of the month)."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"


@dataclass(frozen=True)
class CalendarStep:
    """A calendar interval, applied as whole months followed by a fixed duration."""

    months: int = 0
    duration: timedelta = timedelta()

    def __post_init__(self):
        if (
            self.months < 0
            or self.duration < timedelta()
            or not (self.months or self.duration)
        ):
            raise ValueError("a step must lead forward")


class BackfillResult(NamedTuple):
    """The dates that were backfilled, and those still missing because the source has no data for them."""

    filled: list[date]
    still_missing: list[date]


def dates_between(
    start: Column, end: Column, frequency: Frequency = Frequency.DAY
) -> Column:
    """Return an array of dates at ``frequency`` in an inclusive range; empty if the range is reversed or null."""
    day_before = date_sub(start, 1)
    first_date, step = {
        Frequency.DAY: (start, "1 day"),
        Frequency.WEEK: (next_day(day_before, "Monday"), "7 days"),
        Frequency.MONTH: (date_add(last_day(day_before), 1), "1 month"),
    }[frequency]
    return when(
        first_date <= end, sequence(first_date, end, expr(f"interval {step}"))
    ).otherwise(array())


def _explode_calendars(
    df: DataFrame, calendars: dict[Frequency, Column], output_column: str
) -> DataFrame:
    by_frequency = create_map(
        *(part for key, dates in calendars.items() for part in (lit(str(key)), dates))
    )
    exploded = df.select("*", explode(by_frequency).alias("frequency", "_dates"))
    return exploded.withColumn(output_column, explode("_dates")).drop("_dates")


def expand_ranges(
    ranges: DataFrame,
    start: Column | str,
    end: Column | str,
    frequencies: Sequence[Frequency] = (Frequency.DAY,),
) -> DataFrame:
    """Expand each inclusive date range into one row per ``frequency`` and ``spine_date``."""
    calendars = {
        frequency: dates_between(column(start), column(end), frequency)
        for frequency in frequencies
    }
    return _explode_calendars(ranges, calendars, "spine_date")


def count_covering_ranges(
    ranges: DataFrame,
    start: Column | str,
    end: Column | str,
    group_by: Sequence[str] = (),
    frequencies: Sequence[Frequency] = (Frequency.DAY,),
) -> DataFrame:
    """Count the ``ranges`` covering each ``spine_date``, per group and ``frequency``. Uncovered dates are omitted.

    Uses a sweep line to avoid expanding every range into days: each range emits +1 at its start and -1 the day after
    its end. A running sum over each group's distinct dates then gives the intervals where the count is constant.
    """
    start_date = column(start)
    end_date = column(end)
    keys = list(map(quoted, group_by))
    deltas = ranges.filter(start_date <= end_date).select(
        *keys,
        stack(lit(2), start_date, lit(1), date_add(end_date, 1), lit(-1)).alias(
            "_from", "_change"
        ),
    )
    window = Window.partitionBy(*keys, lit(0)).orderBy("_from")
    intervals = (
        deltas.groupBy(*keys, "_from")
        .agg(F.sum("_change").alias("_change"))
        .withColumns(
            {
                "ranges": F.sum("_change").over(window),
                "_to": date_sub(lead("_from").over(window), 1),
            }
        )
        .filter(col("ranges") > 0)
    )
    return expand_ranges(intervals, "_from", "_to", frequencies).select(
        *keys, "frequency", "spine_date", "ranges"
    )


def _monthly_sequence(start: Column, num_steps: Column, months: int) -> Column:
    """Add multiples of ``months`` to ``start``, clamping the day of month to the shortest month seen so far."""
    timestamps = transform(
        sequence(lit(0), num_steps),
        lambda n: start + make_ym_interval(months=n * months),
    )
    days = transform(timestamps, lambda ts: dayofmonth(ts))
    short_month_lengths = (28, 29, 30)

    def clamp_day(ts: Column, n: Column, first_positions: Column) -> Column:
        limits = (
            when(first_positions[i].between(1, n + 1), length)
            for i, length in enumerate(short_month_lengths)
        )
        return ts - make_dt_interval(dayofmonth(ts) - least(dayofmonth(ts), *limits))

    clamped = evaluate_once(
        array(*(array_position(days, length) for length in short_month_lengths)),
        lambda first_positions: transform(
            timestamps, lambda ts, n: clamp_day(ts, n, first_positions)
        ),
    )
    return when(dayofmonth(start) <= 28, timestamps).otherwise(clamped)


def _timestamp_sequence(start: Column, end: Column, step: CalendarStep) -> Column:
    """Generate wall-clock timestamps by repeatedly adding ``step`` to ``start``. The result may run past ``end``."""
    if not step.months:
        return sequence(start, end, lit(step.duration))
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    num_steps = (month_diff / step.months).cast("int")
    if not step.duration:
        return _monthly_sequence(start, num_steps, step.months)
    month_interval = make_ym_interval(months=lit(step.months))
    return aggregate(
        sequence(lit(0), num_steps),
        array(start).cast("array<timestamp_ntz>"),
        lambda acc, _: array_append(
            acc, element_at(acc, -1) + month_interval + lit(step.duration)
        ),
    )


def unusable_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ranges that :func:`generate_batch_boundaries` skips: those with a null bound or ``start >= end``."""
    return ranges.filter(~(column(start) < column(end)).eqNullSafe(True))


def generate_batch_boundaries(
    ranges: DataFrame,
    start: str,
    end: str,
    step: CalendarStep,
    with_start: bool = True,
    with_end: bool = False,
) -> DataFrame:
    """Split date or timestamp ranges into batches: one row per range and ``boundary``, with a zero-based ``step_no``.

    Steps are cumulative, so monthly steps from 31 January give 28 February and then 28 March. The range end is always
    included if it aligns with a step; ``with_end`` includes it regardless. Timezone-aware timestamps step in UTC.
    """
    data_type = ranges.schema[start].dataType
    if isinstance(data_type, DateType) and step.duration % timedelta(days=1):
        raise ValueError("dates can only be stepped by whole days")
    is_tz_aware = isinstance(data_type, TimestampType)
    start_ts, end_ts = (
        to_local_timestamp(name) if is_tz_aware else column(name).cast("timestamp_ntz")
        for name in (start, end)
    )
    boundaries = F.filter(
        _timestamp_sequence(start_ts, end_ts, step),
        lambda ts: (ts <= end_ts) & ((ts > start_ts) | with_start),
    )
    if with_end:
        boundaries = array_union(boundaries, array(end_ts))
    exploded = ranges.filter(column(start) < column(end)).select(
        "*", posexplode(boundaries).alias("step_no", "boundary")
    )
    return exploded.withColumn(
        "boundary",
        (
            from_local_timestamp("boundary")
            if is_tz_aware
            else col("boundary").cast(data_type)
        ),
    )


def _to_date_column(df: DataFrame, column_name: str, zone: str) -> Column:
    is_tz_aware = isinstance(df.schema[column_name].dataType, TimestampType)
    return (
        local_date(column_name, zone)
        if is_tz_aware
        else column(column_name).cast("date")
    )


def get_existing_dates(
    df: DataFrame, date_column: str, group_by: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Return the distinct dates in a date or timestamp column as ``existing_date``, optionally per group."""
    non_null_df = df.filter(column(date_column).isNotNull())
    return non_null_df.select(
        *map(quoted, group_by),
        _to_date_column(df, date_column, zone).alias("existing_date"),
    ).distinct()


def find_missing_dates(
    df: DataFrame,
    date_column: str,
    start: date,
    end: date | None = None,
    frequencies: Sequence[Frequency] = (Frequency.DAY,),
    group_by: Sequence[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Return each date with no rows in an inclusive period as ``missing_date``, per group and ``frequency``.

    Dates must match exactly: a row on Tuesday does not count for that week's Monday. ``end`` defaults to today. Each
    group is reduced to its distinct dates within the period before the shuffle, regardless of its row count.
    """
    start_date = lit(start)
    end_date = lit(end or today(zone))
    day = _to_date_column(df, date_column, zone)
    seen = df.groupBy(*map(quoted, group_by)).agg(
        collect_set(when(day.between(start_date, end_date), day)).alias("_seen")
    )
    gaps = {
        frequency: array_except(dates_between(start_date, end_date, frequency), "_seen")
        for frequency in frequencies
    }
    return _explode_calendars(seen, gaps, "missing_date").drop("_seen")


def backfill_gaps(
    target: StoredTable,
    source: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    date_column: str,
    start: date,
    end: date | None = None,
) -> BackfillResult:
    """Summarise and append source data for only those dates in a period that are missing from the target.

    The date filter is pushed down to the source scan. All dates are appended in one write, so an interrupted run never
    leaves a date partially loaded. Dates with no source data are reported as ``still_missing``.
    """

    def find_gaps() -> list[date]:
        return sorted(
            row.missing_date
            for row in find_missing_dates(
                target.read(), date_column, start, end
            ).collect()
        )

    missing = find_gaps()
    appended = missing and target.append(
        summarise(source.filter(column(date_column).isin(missing)))
    )
    remaining = find_gaps() if appended else missing
    return BackfillResult(sorted(set(missing) - set(remaining)), remaining)


def with_local_periods(
    df: DataFrame, timestamp_column: str, zone: str, shift_days: int = 0
) -> DataFrame:
    """Add a timestamp's local time, date, week start and month start, plus the local date shifted by ``shift_days``."""
    day = local_date(timestamp_column, zone)
    return df.withColumns(
        {
            "local_time": format_local_time(timestamp_column, zone),
            "local_date": day,
            "week_start": week_start(day),
            "month_start": month_start(day),
            "shifted_date": date_add(day, shift_days),
        }
    )
