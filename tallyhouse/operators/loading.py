"""Jobs that load, reload, publish, copy and transfer tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from enum import StrEnum
from itertools import starmap
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StructField, TimestampType

from tallyhouse.errors import (
    EmptyDataError,
    MissingTableError,
    RejectedVersionError,
    SchemaMismatchError,
    UnreadableTableError,
)
from tallyhouse.functions.columns import column, create_local_df
from tallyhouse.functions.times import instant, start_of_day, subtract_months, today
from tallyhouse.operators.conform import (
    align_columns,
    cast_columns,
    fill_defaults,
    normalize_binary_columns,
)
from tallyhouse.operators.reconciliation import verify_copy
from tallyhouse.sources.database import Database, DatabaseTable, Values
from tallyhouse.sources.named_tables import NamedTable
from tallyhouse.sources.tables import ReadableTable, StoredTable, Version, WritableTable


class TableStatus(StrEnum):
    """Whether a table is populated, empty or missing."""

    FILLED = "filled"
    EMPTY = "empty"
    MISSING = "missing"


class LookbackWindow(NamedTuple):
    """The number of calendar months to transfer, and the date or timestamp column to filter on."""

    column: str
    months: int


class TransferResult(NamedTuple):
    """The source status, the target status before and after a transfer, and the number of rows copied."""

    source: TableStatus
    target_before: TableStatus
    target_after: TableStatus
    copied_rows: int


def get_table_status(table: ReadableTable) -> TableStatus:
    """Return whether a table is populated, empty or missing. The check stops at the first row."""
    try:
        if not table.exists():
            return TableStatus.MISSING
        return TableStatus.EMPTY if table.read().isEmpty() else TableStatus.FILLED
    except (Py4JJavaError, PySparkException, ValueError) as error:
        raise UnreadableTableError(f"{table.name} cannot be read") from error


def build_status_report(
    spark: SparkSession, tables: Mapping[str, ReadableTable]
) -> DataFrame:
    """Return ``table_name``, ``status`` and ``has_rows`` for each table. ``has_rows`` is null for missing tables."""
    has_rows = {
        TableStatus.FILLED: True,
        TableStatus.EMPTY: False,
        TableStatus.MISSING: None,
    }
    statuses = {name: get_table_status(table) for name, table in tables.items()}
    rows = [(name, str(status), has_rows[status]) for name, status in statuses.items()]
    return create_local_df(
        spark, rows, "table_name string, status string, has_rows boolean"
    )


def append_batch(
    target: WritableTable,
    batch_df: DataFrame,
    by: Literal["name", "position"] = "name",
    null_as_default: bool = True,
) -> int:
    """Append a batch to an existing table and return the batch's row count. An empty batch is a no-op.

    For stored tables, missing columns are filled with their defaults, as are nulls unless ``null_as_default`` is
    false. For database tables, only the batch's columns are written, nulls included; the database fills the rest.
    """
    schema = target.schema
    aligned_df = align_columns(batch_df, schema.names, by)
    if isinstance(target, DatabaseTable):
        return target.append(
            cast_columns(
                aligned_df, {name: schema[name].dataType for name in aligned_df.columns}
            )
        )
    return (
        0
        if aligned_df.isEmpty()
        else target.append(fill_defaults(aligned_df, schema, null_as_default))
    )


def reload_table(
    target: WritableTable, batch_df: DataFrame, by: Literal["name", "position"] = "name"
) -> int:
    """Overwrite a table's rows, preserving its definition. An empty batch leaves the existing rows in place."""
    aligned_df = align_columns(batch_df, target.schema.names, by)
    return 0 if aligned_df.isEmpty() else target.reload(aligned_df)


def create_and_load(
    target: StoredTable | NamedTable,
    batch_df: DataFrame,
    sort_by: Sequence[str] = (),
    partition_by: str | None = None,
) -> int:
    """Append a batch, first creating the table from the batch's schema if it does not exist.

    A new table requires a sort key: every file is sorted by it, which lets later scans skip row groups.
    """
    if not sort_by and not target.exists():
        raise SchemaMismatchError(f"a sort key is needed to create {target.name}")
    return target.create(batch_df.schema, partition_by, sort_by).append(batch_df)


def stage_and_swap(
    target: StoredTable,
    candidate_df: DataFrame,
    checks: Mapping[str, Callable[[DataFrame], bool]] | None = None,
) -> int:
    """Stage a new table version, validate the staged data and then publish it (write-audit-publish).

    A candidate that is empty or fails any of the named ``checks`` raises :class:`RejectedVersionError`, and
    its files are marked for cleanup. The replaced data stays available as ``target.previous_version()`` until
    the next swap, and ``target.swap_back()`` rolls back to it.
    """
    staged_load = target.stage(
        candidate_df, None if target.exists() else Version(candidate_df.schema)
    )
    if not staged_load.row_count:
        raise RejectedVersionError(f"the candidate for {target.name} has no rows")
    for name, check in (checks or {}).items():
        if not check(target.read(staged_load.content)):
            target.discard(staged_load)
            raise RejectedVersionError(
                f"the candidate for {target.name} failed the check {name!r}"
            )
    return target.publish(staged_load)


def copy_partitions(
    source: StoredTable, target: StoredTable, truncate: bool = True
) -> int:
    """Copy every partition of one table into another, without a shuffle.

    With ``truncate``, all existing target rows are removed, including those in partitions missing from the source.
    """
    source_version = source.version()
    if not source.partitions():
        raise EmptyDataError(f"{source.name} has no partitions")
    target.create(
        source_version.schema, source_version.partition_by, source_version.sort_by
    )
    if target.version().partition_by != source_version.partition_by:
        raise SchemaMismatchError(
            f"{target.name} is not partitioned by {source_version.partition_by}"
        )
    return target.replace(source.read()) if truncate else target.append(source.read())


def filter_trailing_months(
    df: DataFrame, lookback: LookbackWindow, as_of: date
) -> DataFrame:
    """Return the rows strictly after 00:00 UTC on the date ``lookback.months`` months before ``as_of``."""
    start_date = subtract_months(as_of, lookback.months)
    dtype = df.schema[lookback.column].dataType
    cutoff = (
        instant(start_of_day(start_date))
        if isinstance(dtype, TimestampType)
        else lit(start_date).cast(dtype)
    )
    return df.filter(column(lookback.column) > cutoff)


def transfer_table(
    source: ReadableTable,
    target: WritableTable,
    lookback: LookbackWindow | None = None,
    as_of: date | None = None,
    verify: bool = False,
) -> TransferResult:
    """Recreate the target from the source, optionally copying only the rows within a lookback window.

    A missing or empty source raises an error; emptiness is checked before the date filter. The old target
    stays readable until the copy is complete. Between stored tables, the full definition is copied too: types,
    partitioning, sort key, defaults and comments.

    With ``verify``, the published copy is read back, and an error is raised if any row is missing or altered.
    """
    source_status = get_table_status(source)
    if source_status is TableStatus.MISSING:
        raise MissingTableError(f"the source {source.name} does not exist")
    if source_status is TableStatus.EMPTY:
        raise EmptyDataError(f"the source {source.name} has no rows")
    target_before = get_table_status(target)
    source_df = (
        filter_trailing_months(source.read(), lookback, as_of or today())
        if lookback
        else source.read()
    )
    both_stored = isinstance(source, StoredTable) and isinstance(target, StoredTable)
    num_rows = (
        target.recreate(source_df, like=source.version())
        if both_stored
        else target.recreate(source_df)
    )
    if verify:
        verify_copy(source_df, target.read())
    return TransferResult(
        source_status,
        target_before,
        TableStatus.FILLED if num_rows else TableStatus.EMPTY,
        num_rows,
    )


def migrate_tables(
    spark: SparkSession, source_dir: str, target_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Transfer the named stored tables from one directory to another, skipping missing or empty ones.

    Return a report of each ``table_name`` with its ``copied_rows``, or the reason it was skipped in ``refusal``.
    """
    report_rows = []
    for name in dict.fromkeys(table_names):
        try:
            result = transfer_table(
                *(
                    StoredTable(spark, f"{folder}/{name}")
                    for folder in (source_dir, target_dir)
                )
            )
            report_rows.append((name, result.copied_rows, None))
        except (MissingTableError, EmptyDataError) as error:
            report_rows.append((name, None, str(error)))
    return create_local_df(
        spark, report_rows, "table_name string, copied_rows bigint, refusal string"
    )


def describe_table(table: StoredTable) -> DataFrame:
    """Return each column's schema, partition and sort key positions, default, comment, and row and null counts."""
    version = table.version()

    def describe_column(field: StructField) -> Column:
        column_lists = {
            "column_no": version.schema.names,
            "partition_no": [version.partition_by],
            "sort_no": version.sort_by,
        }
        positions = {
            name: cols.index(field.name) + 1 if field.name in cols else None
            for name, cols in column_lists.items()
        }
        default, comment = (
            lit(field.metadata.get(key)).cast("string")
            for key in ("default", "comment")
        )
        return struct(
            lit(field.name).alias("column_name"),
            *(
                lit(position).cast("int").alias(name)
                for name, position in positions.items()
            ),
            regexp_replace(default, "^'([^']*)'$", "$1").alias("default_text"),
            comment.alias("column_comment"),
            count("*").alias("row_count"),
            count_if(column(field.name).isNull()).alias("null_count"),
        )

    return (
        table.read(version)
        .agg(array(*map(describe_column, version.schema)).alias("all"))
        .select(inline("all"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, and row and null counts, computed in a single pass."""

    def profile_column(position: int, field: StructField) -> Column:
        metadata = {
            "column_no": position,
            "column_name": field.name,
            "column_type": field.dataType.simpleString(),
        }
        counts = count("*").alias("row_count"), count_if(
            column(field.name).isNull()
        ).alias("null_count")
        return struct(
            *(lit(value).alias(name) for name, value in metadata.items()), *counts
        )

    return df.agg(
        array(*starmap(profile_column, enumerate(df.schema, 1))).alias("all")
    ).select(inline("all"))


def extract_and_load(
    database: Database,
    query: str,
    params: Values,
    target: StoredTable,
    split_by: str | None = None,
) -> int:
    """Overwrite a table with the result of a database query, converting all binary IDs to GUIDs.

    An empty result raises :class:`EmptyDataError` without creating or modifying the target.
    """
    extracted_df = normalize_binary_columns(database.query(query, params, split_by))
    # Check the staged load for emptiness to avoid running the database query twice.
    staged_load = target.stage(
        extracted_df, None if target.exists() else Version(extracted_df.schema)
    )
    if not staged_load.row_count:
        raise EmptyDataError(f"the extract for {target.name} has no rows")
    return target.publish(staged_load)


def write_back(
    target: DatabaseTable, df: DataFrame, mode: Literal["append", "reload"] = "append"
) -> int:
    """Write a DataFrame to a database table, creating the table from its schema if it does not exist."""
    if mode not in ("append", "reload"):
        raise ValueError(f"the load mode is 'append' or 'reload', not {mode!r}")
    target.create_like(df)
    return target.reload(df) if mode == "reload" else target.append(df)
