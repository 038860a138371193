"""Compute change sets between two full snapshots of a table and merge them into a stored copy."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, count_if, lit, to_json, when
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.conform import cast_columns
from tallyhouse.operators.joins import null_safe_join_condition, without_match
from tallyhouse.operators.messages import (
    DeliveryResult,
    MessageLayout,
    publish,
    to_messages,
)
from tallyhouse.sources.tables import StoredTable
from tallyhouse.sources.topics import TopicSink
from tallyhouse.workspace import pin_and_measure

DELETE, UPSERT = "del", "upd"


class PublishedDiff(NamedTuple):
    """The delete and upsert counts of a change set, and its message delivery result."""

    deletes: int
    upserts: int
    delivery: DeliveryResult


class MergeResult(NamedTuple):
    """The number of rows deleted, inserted and updated by a merge."""

    deleted: int
    inserted: int
    updated: int


def deleted_rows(
    current_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the current rows whose key is missing from the new snapshot."""
    return without_match(current_df, new_df, key_cols)


def find_changed_rows(
    current_df: DataFrame, new_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return inserts and updates: the new rows that match no current row on ``compare_cols``."""
    return without_match(new_df, current_df, compare_cols)


def diff_snapshots(
    current_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    column_types: Mapping[str, DataType | str] | None = None,
) -> DataFrame:
    """Return the old rows to delete and the new rows to upsert, tagged by ``operation`` (``del`` or ``upd``).

    Key columns are used to detect upserts only if they are also in ``compare_cols``. Comparisons are null-safe.
    Duplicate rows are preserved, but a difference in duplicate count alone is not treated as a change.
    ``column_types`` specifies casts to apply to the result.
    """
    if not key_cols or not compare_cols:
        raise ValueError("a diff needs key columns and compared columns")
    deletes_df = deleted_rows(current_df, new_df, key_cols).withColumn(
        "operation", lit(DELETE)
    )
    upserts_df = find_changed_rows(current_df, new_df, compare_cols).withColumn(
        "operation", lit(UPSERT)
    )
    return cast_columns(
        deletes_df.unionByName(upserts_df, allowMissingColumns=True), column_types or {}
    )


def publish_diff(
    current_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    layout: MessageLayout,
    sink: TopicSink,
    dead_letter_table: StoredTable | None = None,
) -> PublishedDiff:
    """Publish the change set between two snapshots as messages. Identical snapshots produce no messages.

    The change set depends only on the snapshots, so retrying an interrupted run delivers any missing messages.
    """
    count_exprs = (
        count_if(col("operation") == operation) for operation in (DELETE, UPSERT)
    )
    changes_df, deletes, upserts = pin_and_measure(
        diff_snapshots(current_df, new_df, key_cols, compare_cols), *count_exprs
    )
    return PublishedDiff(
        deletes,
        upserts,
        publish(to_messages(changes_df, layout), sink, dead_letter_table),
    )


def _filter_effective_changes(
    changes_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    data_cols: Sequence[str],
) -> DataFrame:
    """Drop no-op changes and tag the rest with their ``_action`` and the ``_partition`` of the matching target row."""
    is_matched = col("stored._partition").isNotNull()
    action = (
        when(col("change.operation") == DELETE, when(is_matched, "deleted"))
        .when(~is_matched, "inserted")
        .when(~null_safe_join_condition("change", "stored", data_cols), "updated")
    )
    return (
        changes_df.alias("change")
        .join(
            target_df.alias("stored"),
            null_safe_join_condition("change", "stored", key_cols),
            "left",
        )
        .select(
            *(f"change.{quoted(name)}" for name in data_cols),
            action.alias("_action"),
            "stored._partition",
        )
        .filter(col("_action").isNotNull())
    )


def merge_changes(
    target: StoredTable,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    action_col: str | None = None,
) -> MergeResult:
    """Atomically merge a change set into a stored table. Both must have one row per key.

    The merge is idempotent: deletes of missing keys and upserts identical to the stored row are no-ops.
    ``action_col`` names a target column that records ``inserted`` or ``updated``. Only partitions
    containing deleted or updated rows are rewritten.
    """
    base_version = target.version()
    data_cols = [name for name in base_version.schema.names if name != action_col]
    # Wrap the partition value in an array to distinguish the null partition from an unmatched row.
    target_df = target.read(base_version).withColumn(
        "_partition", array(base_version.partition_text())
    )
    count_exprs = (count_if(col("_action") == action) for action in MergeResult._fields)
    effective_df = _filter_effective_changes(changes_df, target_df, key_cols, data_cols)
    effective_df, partitions, *counts = pin_and_measure(
        effective_df, to_json(collect_set("_partition")), *count_exprs
    )
    if any(counts):
        affected_partitions = base_version.only(
            {value for (value,) in json.loads(partitions)}
        )
        action_exprs = [col("_action").alias(action_col)] if action_col else []
        upserts_df = effective_df.filter(col("_action") != "deleted").select(
            *map(quoted, data_cols), *action_exprs
        )
        merged_df = without_match(
            target.read(affected_partitions), effective_df, key_cols
        ).unionByName(upserts_df)
        target.rewrite(affected_partitions, base_version.clustered(merged_df))
    return MergeResult(*counts)
