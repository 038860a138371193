"""Detect drift by comparing each new table snapshot with a stored baseline and logging the changes."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.times import instant, to_micros
from tallyhouse.operators.joins import null_safe_join_condition
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.snapshots import DELETE, UPSERT
from tallyhouse.sources.baselines import KEY_COLUMN, Baseline
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable

Comparison = Callable[[DataFrame, DataFrame], DataFrame]
"""Produces change log rows from the old and new snapshots. Joining them on ``KEY_COLUMN`` requires no shuffle."""

RELATION_KEY = ("database_name", "schema_name", "rel_name")
RELATION_DEFINITION = ("relkind", "owner_name", "view_text", "rel_comment")

_BASELINE_WRITER = "baseline"


def change_set(compare_columns: Sequence[str]) -> Comparison:
    """Build a comparison that emits deletes and upserts, labeled by ``operation``.

    Deletes are old rows whose key no longer exists. Upserts are new rows that match no old row with the same key.
    """

    def build_value_struct(side: str) -> Column:
        return struct(*(f"{side}.{quoted(name)}" for name in compare_columns))

    def compare(old: DataFrame, new: DataFrame) -> DataFrame:
        old, new = old.alias("old"), new.alias("new")
        same_key = col(f"old.{KEY_COLUMN}") == col(f"new.{KEY_COLUMN}")
        # A plain equality would add the values to the join key and force a shuffle of both sides.
        is_unchanged = same_key & array_contains(
            array(build_value_struct("old")), build_value_struct("new")
        )
        deletes = old.join(new, same_key, "left_anti").withColumn(
            "operation", lit(DELETE)
        )
        upserts = new.join(old, is_unchanged, "left_anti").withColumn(
            "operation", lit(UPSERT)
        )
        return deletes.unionByName(upserts, allowMissingColumns=True).drop(KEY_COLUMN)

    return compare


def make_lifecycle_comparison(
    id_column: str, compare_columns: Sequence[str], id_suffix: str = "id"
) -> Comparison:
    """Build a comparison that emits one row per changed key, with its ``change_kind`` and old and new ``id_column``.

    A key is ``created`` or ``dropped`` if it is missing from one side, ``recreated`` if its ID differs, and ``altered``
    if any of ``compare_columns`` differs. Comparisons are null-safe. Keys must be unique within each snapshot.
    """

    def compare(old: DataFrame, new: DataFrame) -> DataFrame:
        old_key = col(f"old.{KEY_COLUMN}")
        new_key = col(f"new.{KEY_COLUMN}")
        change_kind = (
            when(old_key.isNull(), "created")
            .when(new_key.isNull(), "dropped")
            .when(~null_safe_join_condition("old", "new", [id_column]), "recreated")
            .when(
                ~null_safe_join_condition("old", "new", [id_column, *compare_columns]),
                "altered",
            )
        )
        ids = (
            col(f"{side}.{quoted(id_column)}").alias(f"{side}_{id_suffix}")
            for side in ("old", "new")
        )
        joined = old.alias("old").join(new.alias("new"), old_key == new_key, "full")
        changes = joined.select(
            coalesce(old_key, new_key).alias(KEY_COLUMN),
            change_kind.alias("change_kind"),
            *ids,
        )
        return changes.filter("change_kind IS NOT NULL").select(
            f"{KEY_COLUMN}.*", *changes.columns[1:]
        )

    return compare


def log_changes(
    snapshot: DataFrame,
    taken_at: datetime,
    key_columns: Sequence[str],
    compare: Comparison,
    baseline: Baseline,
    change_log: StoredTable,
    time_column: str = "taken_at",
) -> int:
    """Append a snapshot's changes to ``change_log``, publish it as the baseline, and return the number of changes.

    The first snapshot only initializes the baseline, and one that is not newer than the baseline is a no-op. An
    interrupted run must be retried before a later snapshot is processed; the retry does not log duplicate changes.
    """
    old = baseline.current()
    taken_at_micros = to_micros(taken_at)
    if old and taken_at_micros <= old.taken_at:
        return 0
    last_logged_micros = (
        change_log.version().marks.get(_BASELINE_WRITER)
        if change_log.exists()
        else None
    )
    if (
        old
        and last_logged_micros is not None
        and old.taken_at < last_logged_micros != taken_at_micros
    ):
        raise ConcurrentWriteError(
            f"a run stopped before it replaced {baseline.name}; repeat it with its own snapshot"
        )

    new = baseline.stage(snapshot, key_columns, taken_at)
    changes = compare(baseline.read(old or new), baseline.read(new)).select(
        instant(taken_at).alias(time_column), "*"
    )
    change_log.create(changes.schema)
    change_count = (
        change_log.append(changes, WriterCheckpoint(_BASELINE_WRITER, taken_at_micros))
        if old
        else 0
    )
    baseline.publish(new)
    return change_count


def log_catalog_drift(
    export: DataFrame,
    exported_at: datetime,
    baseline: Baseline,
    change_log: StoredTable,
) -> int:
    """Log the relations created, dropped, recreated or altered between the baseline and a catalog export.

    Relations are keyed by fully qualified name. Duplicates within an export resolve to the highest ``rel_oid``.
    """
    relations = get_latest_per_key(
        export.select(*RELATION_KEY, "rel_oid", *RELATION_DEFINITION),
        RELATION_KEY,
        ["rel_oid"],
    )
    compare = make_lifecycle_comparison("rel_oid", RELATION_DEFINITION, "oid")
    return log_changes(
        relations,
        exported_at,
        RELATION_KEY,
        compare,
        baseline,
        change_log,
        "exported_at",
    )
