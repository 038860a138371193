"""Join helpers that allow skew join optimization when one side has been aggregated by the join key.

Adaptive Query Execution (AQE) splits a skewed join partition only if both sides read directly from a shuffle.
A side that was just aggregated on the join key does not, because it is already partitioned. Joining on null-safe
equality forces a separate shuffle of the aggregated side, which lets AQE split hot keys on the other side.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import quoted


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    pairs = (
        (col(f"{left_alias}.{name}"), col(f"{right_alias}.{name}"))
        for name in map(quoted, key_cols)
    )
    return reduce(and_, (left.eqNullSafe(right) for left, right in pairs))


def null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames, aliased ``rows`` and ``other``, on the key columns using null-safe equality."""
    return rows.alias("rows").join(
        other.alias("other"), null_safe_join_condition("rows", "other", key), how
    )


def look_up(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``per_key`` with a null-safe join. ``per_key`` must have one row per key."""
    lookup_cols = (
        f"other.{quoted(name)}" for name in per_key.columns if name not in key
    )
    return null_safe_join(rows, per_key, key, how).select("rows.*", *lookup_cols)


def with_match(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other`` (null-safe left semi join)."""
    return null_safe_join(
        rows, other.select(*map(quoted, key)).distinct(), key, "left_semi"
    )


def without_match(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other`` (null-safe left anti join)."""
    return null_safe_join(
        rows, other.select(*map(quoted, key)).distinct(), key, "left_anti"
    )
