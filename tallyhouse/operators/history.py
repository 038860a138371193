"""Append-only history tables for row-level audit trails and text versioning.

An audit row contains ``history_op``, ``history_timestamp`` and ``author_op`` followed by the audited columns:
the before image for a ``DELETE``, or the after image for an ``INSERT`` or ``UPDATE``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when

from tallyhouse.functions.columns import column, quoted
from tallyhouse.functions.times import from_epoch_millis, instant, to_micros
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.snapshots import find_changed_rows, deleted_rows
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable, Version

_SNAPSHOT_WRITER = "snapshots"


def _audit_columns(
    operation: Column, timestamp: Column, author: Column
) -> list[Column]:
    return [
        operation.alias("history_op"),
        timestamp.alias("history_timestamp"),
        author.cast("string").alias("author_op"),
    ]


def _exclude_author(audit_df: DataFrame, excluded_author: str | None) -> DataFrame:
    return (
        audit_df
        if excluded_author is None
        else audit_df.filter(~col("author_op").eqNullSafe(excluded_author))
    )


def audit_rows_from_changes(
    changes_df: DataFrame, columns: Sequence[str], excluded_author: str | None = None
) -> DataFrame:
    """Build one audit row per parsed CDC event of a single table, including its message partition and offset.

    Values remain strings, and no-op updates are recorded. Changes made by ``excluded_author``, typically
    the bulk load account, are filtered out.
    """
    before, after = col("before"), col("after")
    operation = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    row_image = coalesce(after, before)
    audit_df = changes_df.filter(row_image.isNotNull()).select(
        "partition_id",
        "msg_offset",
        *_audit_columns(operation, from_epoch_millis("ts_ms"), col("source_user")),
        *(row_image[name].alias(name) for name in columns),
    )
    return _exclude_author(audit_df, excluded_author)


def audit_rows_from_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    snapshot_time: datetime,
    author: Column | str,
    excluded_author: str | None = None,
) -> DataFrame:
    """Build audit rows from a null-safe diff of two snapshots.

    ``author`` is a column of the new snapshot, so deleted rows have a null author.
    """
    audited_cols = [*key_cols, *value_cols]
    timestamp = instant(snapshot_time)
    old_keys_df = old_df.select(
        *map(quoted, key_cols), lit(True).alias("_known")
    ).distinct()
    changed_df = find_changed_rows(
        old_df, new_df.withColumn("_author", column(author)), audited_cols
    )
    operation = when(col("_known"), "UPDATE").otherwise("INSERT")
    upserts_df = look_up(changed_df, old_keys_df, key_cols).select(
        *_audit_columns(operation, timestamp, col("_author")),
        *map(quoted, audited_cols),
    )
    deletes_df = deleted_rows(old_df, new_df, key_cols).select(
        *_audit_columns(lit("DELETE"), timestamp, lit(None)), *map(quoted, audited_cols)
    )
    return _exclude_author(upserts_df, excluded_author).unionByName(deletes_df)


def seed_history(
    history_table: StoredTable, df: DataFrame, snapshot_time: datetime, author: str
) -> int:
    """Create a history table with an ``INSERT`` for every current row. Do nothing if the table exists."""
    if history_table.exists():
        return 0
    seed_df = df.select(
        *_audit_columns(lit("INSERT"), instant(snapshot_time), lit(author)), "*"
    )
    return history_table.publish(
        history_table.stage(seed_df, Version(seed_df.schema)),
        WriterCheckpoint(_SNAPSHOT_WRITER, to_micros(snapshot_time)),
    )


def audit_snapshot(
    history_table: StoredTable,
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    snapshot_time: datetime,
    author: Column | str,
    excluded_author: str | None = None,
) -> int:
    """Append a snapshot's changes, unless the history table's checkpoint has already reached ``snapshot_time``."""
    audit_df = audit_rows_from_snapshots(
        old_df, new_df, key_cols, value_cols, snapshot_time, author, excluded_author
    )
    return history_table.append(
        audit_df, WriterCheckpoint(_SNAPSHOT_WRITER, to_micros(snapshot_time))
    )


def find_new_versions(
    stored_df: DataFrame,
    candidates_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    text_col: str,
) -> DataFrame:
    """Return the candidates whose key is new or whose text differs from the previous record for that key.

    Candidates are compared in time order in a single pass, so the sequence A, A, B, A produces three
    versions. Candidates at or before their key's latest stored version are skipped as already processed.
    Each key must have at most one candidate per timestamp.
    """
    latest_df = get_latest_per_key(stored_df, key_cols, [time_col]).withColumn(
        "_stored", lit(True)
    )
    window = Window.partitionBy(*map(quoted, key_cols)).orderBy(
        quoted(time_col), "_stored"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    high_watermark = F.max(when(col("_stored"), column(time_col))).over(
        unbounded_window
    )
    is_changed = lag("_stored").over(window).isNull() | ~column(text_col).eqNullSafe(
        lag(column(text_col)).over(window)
    )
    return (
        latest_df.unionByName(candidates_df.withColumn("_stored", lit(False)))
        .withColumn(
            "_is_new",
            is_changed & coalesce(column(time_col) > high_watermark, lit(True)),
        )
        .filter("_is_new")
        .drop("_stored", "_is_new")
    )


def append_versions(
    versions_table: StoredTable,
    candidates_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    text_col: str,
) -> int:
    """Append the output of :func:`find_new_versions` to a table, creating it if needed. Reruns are idempotent."""
    versions_table.create(candidates_df.schema, sort_by=[*key_cols, time_col])
    return versions_table.append(
        find_new_versions(
            versions_table.read(), candidates_df, key_cols, time_col, text_col
        )
    )


def compute_freshness(
    df: DataFrame, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum ``time_col`` as ``latest_time``, for the whole table or per group."""
    return df.groupBy(*map(quoted, by)).agg(
        F.max(column(time_col)).alias("latest_time")
    )
