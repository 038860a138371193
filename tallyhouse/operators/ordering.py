"""Order-dependent operations on groups that are too large for a single task.

A window function sends an entire group to one task. To avoid that skew, rows are range-partitioned on the group
and order columns into similarly sized partitions (slices). Windows run within each slice, and one summary row
per slice boundary propagates counts and adjacent values between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.columns import column, quoted
from tallyhouse.operators.joins import look_up
from tallyhouse.workspace import pin


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key. Nulls sort lowest.

    Using an aggregation instead of a window reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_record = max_by(
        struct(*map(quoted, value_cols)), struct(*map(quoted, order_cols))
    )
    latest_df = df.groupBy(*map(quoted, key_cols)).agg(latest_record.alias("_winner"))
    return latest_df.select(*map(quoted, key_cols), "_winner.*").select(
        *map(quoted, df.columns)
    )


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows, adding the partition ID as ``_slice`` and a ``_row`` ID increasing in sort order."""
    sort_cols = [column(col) for col in (*group_cols, *order_cols)]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range bounds come from sampling, so the slices must be materialized before they are read twice.
    return pin(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _compute_slice_carryovers(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    running_counts: Mapping[str, Column],
    next_values: Mapping[str, Column],
) -> DataFrame:
    """Return the preceding slices' counts and the next slice's first values for each slice of a multi-slice group.

    Only a slice's first and last groups can span other slices, so there are at most two rows per slice.
    """
    keys = list(map(quoted, group_cols))
    slice_stats = sliced_df.groupBy("_slice", *keys).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in running_counts.items()
        ),
        *(min_by(value, "_row").alias(name) for name, value in next_values.items()),
    )
    group_window = Window.partitionBy(*keys, lit(0)).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return slice_stats.select(
        "_slice",
        *keys,
        coalesce(
            lag("_slice").over(group_window), lead("_slice").over(group_window)
        ).alias("_neighbour"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in running_counts
        ),
        *(
            lead(name).over(group_window).alias(f"_carried_{name}")
            for name in next_values
        ),
    ).filter(F.col("_neighbour").isNotNull())


def with_ordered_group_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    running_counts: Mapping[str, Column],
    next_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running count and lead columns without requiring an entire group to fit in one task.

    Each entry in ``running_counts`` counts the group's rows that meet a condition, up to and including the current
    row. Each entry in ``next_values`` gives an expression's value in the group's next row, or null for the last row.
    """
    sliced_df, slice_key, next_values = (
        _assign_slices(df, group_cols, order_cols),
        ["_slice", *group_cols],
        next_values or {},
    )
    carryovers_df = broadcast(
        _compute_slice_carryovers(sliced_df, group_cols, running_counts, next_values)
    )
    slice_window = Window.partitionBy(*map(quoted, slice_key)).orderBy("_row")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_slice = lead("_row").over(slice_window).isNull()
    count_cols = (
        (
            count_if(condition).over(running_window)
            + coalesce(f"_carried_{name}", lit(0))
        ).alias(name)
        for name, condition in running_counts.items()
    )
    lead_cols = (
        when(is_last_in_slice, F.col(f"_carried_{name}"))
        .otherwise(lead(value).over(slice_window))
        .alias(name)
        for name, value in next_values.items()
    )
    return look_up(sliced_df, carryovers_df, slice_key).select(
        *map(quoted, df.columns), *count_cols, *lead_cols
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    spread_ties: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole DataFrame if ``group_cols`` is empty.

    Set ``spread_ties`` when ``order_cols`` is not unique, so that large runs of ties are also split across tasks.
    """
    if spread_ties:
        # Materialize the tiebreaker, because a retried task could assign different IDs to the same rows.
        indexed_df = pin(df.withColumn("_tie", monotonically_increasing_id()))
        return with_row_number(
            indexed_df, group_cols, [*order_cols, "_tie"], output_col
        ).drop("_tie")
    return with_ordered_group_columns(
        df, group_cols, order_cols, {output_col: lit(True)}
    )
