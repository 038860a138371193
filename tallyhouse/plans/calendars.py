"""Calendar queries over price list validity ranges and query log dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.calendars import (
    Frequency,
    CalendarStep,
    count_covering_ranges,
    get_existing_dates,
    find_missing_dates,
    generate_batch_boundaries,
    unusable_ranges,
    with_local_periods,
)
from tallyhouse.plans.settings import (
    BUSINESS_TIMEZONE,
    NEW_SNAPSHOT,
    REPORT_DAY,
    new_scratch_table,
    price_snapshots,
)
from tallyhouse.sources.raw_tables import read_table

logger = logging.getLogger(__name__)

FIRST_EXPECTED_LOG_DAY = date(2024, 1, 29)


def logged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, in the business time zone, on which each node has log entries."""
    return get_existing_dates(
        read_table(spark, data_dir, "query_log"),
        "event_time",
        ["hostname"],
        BUSINESS_TIMEZONE,
    )


LOGGED_DAYS_SQL = """
SELECT DISTINCT hostname, timezone('Asia/Vladivostok', event_time)::DATE AS existing_date FROM query_log
"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days, Mondays and month starts on which a node has no log entries."""
    query_log_df = read_table(spark, data_dir, "query_log")
    return find_missing_dates(
        query_log_df,
        "event_date",
        FIRST_EXPECTED_LOG_DAY,
        REPORT_DAY,
        list(Frequency),
        ["hostname"],
    )


_DAY_FREQUENCIES_EXPR = """unnest(list_filter(
    ['day', if(isodow(day) = 1, 'week', NULL), if(dayofmonth(day) = 1, 'month', NULL)], lambda f: f IS NOT NULL))"""

MISSING_DATES_SQL = f"""
WITH expected AS (
    SELECT hostname, unnest(generate_series(DATE '2024-01-29', DATE '2024-06-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT hostname FROM query_log))
SELECT hostname, {_DAY_FREQUENCIES_EXPR} AS frequency, day AS missing_date
FROM (SELECT * FROM expected EXCEPT SELECT hostname, event_date FROM query_log)
"""


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active prices per store on each day, Monday and month start."""
    _, prices_df = price_snapshots(spark, data_dir)
    end_date = coalesce("valid_to", lit(NEW_SNAPSHOT))
    return count_covering_ranges(
        prices_df, "valid_from", end_date, ["store_code"], list(Frequency)
    )


CALENDAR_SPINE_SQL = f"""
WITH days AS (
    SELECT store_code,
           unnest(generate_series(valid_from, coalesce(valid_to, DATE '2024-05-31'), INTERVAL 1 DAY))::DATE AS day
    FROM price_snapshots WHERE snapshot_date = '2024-05-31')
SELECT store_code, {_DAY_FREQUENCIES_EXPR} AS frequency, day AS spine_date, ranges
FROM (SELECT store_code, day, count(*) AS ranges FROM days GROUP BY ALL)
"""


def stepped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly batch boundaries per validity range. Write open-ended and reversed ranges to a report table."""
    ranges_df = read_table(spark, data_dir, "price_snapshots").select(
        "product_id", "store_code", "valid_from", "valid_to"
    )
    report_table = new_scratch_table(spark, "unusable-ranges")
    skipped_count = report_table.recreate(
        unusable_ranges(ranges_df, "valid_from", "valid_to").distinct()
    )
    logger.info("%d ranges cannot be cut; see %s", skipped_count, report_table.name)
    return generate_batch_boundaries(
        ranges_df.distinct(),
        "valid_from",
        "valid_to",
        CalendarStep(months=1),
        with_end=True,
    )


STEPPED_DATES_SQL = """
WITH RECURSIVE steps AS (
    SELECT DISTINCT product_id, store_code, valid_from, valid_to, 0 AS step_no, valid_from AS boundary
    FROM price_snapshots WHERE valid_from < valid_to
    UNION ALL
    SELECT product_id, store_code, valid_from, valid_to, step_no + 1,
           least((boundary + INTERVAL 1 MONTH)::DATE, valid_to)
    FROM steps WHERE boundary < valid_to)
SELECT * FROM steps
"""


def local_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged timestamp with its local time, date, week and month, and the date one week later."""
    event_counts_df = (
        read_table(spark, data_dir, "query_log").groupBy("event_time").count()
    )
    periods_df = with_local_periods(
        event_counts_df, "event_time", BUSINESS_TIMEZONE, shift_days=7
    )
    return periods_df.withColumn("row_count", col("count")).drop("count")


LOCAL_PERIODS_SQL = """
SELECT event_time, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time, clock::DATE AS local_date,
       date_trunc('week', clock)::DATE AS week_start, date_trunc('month', clock)::DATE AS month_start,
       clock::DATE + 7 AS shifted_date, row_count
FROM (SELECT event_time, timezone('Asia/Vladivostok', event_time) AS clock, count(*) AS row_count
      FROM query_log GROUP BY ALL)
"""
