"""Delete rows from stored tables by TTL, or by a condition with a guard against emptying the table."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_interval, to_timestamp_ntz
from pyspark.sql.types import IntegralType, StructField, TimestampType

from tallyhouse.errors import DeleteRefusedError
from tallyhouse.functions.columns import column, create_local_df
from tallyhouse.functions.times import (
    to_utc,
    instant,
    start_of_day,
    subtract_months,
    to_local_timestamp,
)
from tallyhouse.sources.tables import Partition, StoredTable, Version


class PartitionDeleteCounts(NamedTuple):
    """Retained and deleted row counts for one partition."""

    partition: Partition
    kept_rows: int
    removed_rows: int


class DeleteResult(NamedTuple):
    """Row counts from a completed delete."""

    deleted_rows: int
    remaining_rows: int


def _count_deletes_by_partition(
    table: StoredTable, snapshot: Version, should_delete: Column
) -> list[PartitionDeleteCounts]:
    counts = (
        table.read(snapshot)
        .groupBy(snapshot.partition_text())
        .agg(count_if(~should_delete), count_if(should_delete))
    )
    return [PartitionDeleteCounts(*row) for row in counts.collect()]


def _delete_rows(
    table: StoredTable,
    snapshot: Version,
    should_delete: Column,
    counts: list[PartitionDeleteCounts],
) -> None:
    """Drop fully deleted partitions, rewrite partially deleted ones, and leave all other files untouched."""
    affected = snapshot.only({c.partition for c in counts if c.removed_rows})
    to_rewrite = affected.only({c.partition for c in counts if c.kept_rows})
    table.rewrite(
        affected,
        table.read(to_rewrite).filter(~should_delete) if to_rewrite.folders else None,
    )


def guarded_delete(table: StoredTable, condition: Column) -> DeleteResult:
    """Delete the rows matching ``condition``; rows where it evaluates to null are retained.

    Raises :class:`DeleteRefusedError` without changing anything if no rows would remain, even if the table is
    already empty. This guards against a missing or incorrect ``WHERE`` clause.
    """
    snapshot = table.version()
    should_delete = condition.eqNullSafe(True)
    counts = _count_deletes_by_partition(table, snapshot, should_delete)
    result = DeleteResult(
        sum(c.removed_rows for c in counts), sum(c.kept_rows for c in counts)
    )
    if not result.remaining_rows:
        raise DeleteRefusedError(table.name, result.deleted_rows)
    _delete_rows(table, snapshot, should_delete, counts)
    return result


def _to_utc_timestamp_ntz(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, IntegralType):
        return to_timestamp_ntz(value.cast("string"), lit("yyyyMMdd"))
    return (
        to_local_timestamp(value)
        if isinstance(field.dataType, TimestampType)
        else value.cast("timestamp_ntz")
    )


def _day_start_literal(field: StructField, day: date) -> Column:
    """Return the start of ``day`` as a literal of the column's type, so that scans can skip files and row groups."""
    if isinstance(field.dataType, IntegralType):
        return lit(int(f"{day:%Y%m%d}"))
    return (
        instant(start_of_day(day))
        if isinstance(field.dataType, TimestampType)
        else lit(day).cast(field.dataType)
    )


def expire_rows(
    table: StoredTable, time_col: str, as_of: datetime, months: int = 0, days: int = 0
) -> DataFrame:
    """Delete the rows whose time to live (TTL) has expired at ``as_of``.

    The TTL is measured in UTC calendar months and days from ``time_col``, a date, timestamp or yyyyMMdd integer
    column. Rows where it is null are retained. Range predicates on it are pushed down, so recent data is skipped.

    Returns a report with ``kept_rows`` and ``expired_rows`` for every partition that had rows. The report is lazy:
    rows in unaffected partitions are counted only when it is evaluated.
    """
    if min(months, days) < 0 or not months + days:
        raise ValueError("the time to live must be positive")
    snapshot = table.version()
    field = snapshot.schema[time_col]
    df = table.read(snapshot)
    expiry = _to_utc_timestamp_ntz(field) + make_interval(
        months=lit(months), days=lit(days)
    )
    is_expired = (expiry <= to_local_timestamp(instant(as_of))).eqNullSafe(True)

    # Adding months clamps the last days of a long month to the end of a shorter one, so the cutoff needs a margin.
    cutoff = subtract_months(to_utc(as_of).date() - timedelta(days=days), months)
    maybe_expired = column(time_col) < _day_start_literal(
        field, cutoff + timedelta(days=4 if months else 1)
    )
    maybe_retained = (column(time_col) >= _day_start_literal(field, cutoff)) | column(
        time_col
    ).isNull()
    expired_counts = dict(
        df.filter(maybe_expired & is_expired)
        .groupBy(snapshot.partition_text())
        .count()
        .collect()
    )
    retained = table.read(snapshot.only(expired_counts)).filter(
        maybe_retained & ~is_expired
    )
    retained_counts = dict(
        retained.groupBy(snapshot.partition_text()).count().collect()
    )
    counts = [
        PartitionDeleteCounts(partition, retained_counts.get(partition, 0), count)
        for partition, count in expired_counts.items()
    ]
    _delete_rows(table, snapshot, is_expired, counts)

    unaffected = table.read(
        snapshot.only(
            set(map(snapshot.partition_of, snapshot.folders)) - set(expired_counts)
        )
    )
    report = create_local_df(
        table.spark, counts, "partition string, kept_rows bigint, expired_rows bigint"
    )
    report = report.union(
        unaffected.groupBy(snapshot.partition_text()).agg(F.count("*"), lit(0))
    )
    partition_fields = (
        [snapshot.schema[snapshot.partition_by]] if snapshot.partition_by else []
    )
    partition_cols = [
        col("partition").cast(f.dataType).alias(f.name) for f in partition_fields
    ]
    return report.select(*partition_cols, "kept_rows", "expired_rows")
