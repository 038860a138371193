"""Tests for checksum-based reconciliation, validated against brute-force counts of each row in both tables."""

import random
from collections import Counter

import pytest

from tallyhouse.errors import CopyMismatchError, SchemaMismatchError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import reconciliation
from tallyhouse.operators.loading import transfer_table
from tallyhouse.operators.reconciliation import find_unmatched_rows, verify_copy
from tallyhouse.sources.tables import StoredTable
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("compared_rows", "broadcast_buckets"), [(10**6, 10**6), (0, 10**6), (0, 3)]
)
def test_finds_exactly_the_rows_with_mismatched_counts(
    spark, monkeypatch, compared_rows, broadcast_buckets
):
    monkeypatch.setattr(reconciliation, "_BROADCAST_BUCKETS", broadcast_buckets)
    rng = random.Random(0)
    strings = [None, "", "a", "A", "a "]
    source = [
        (rng.choice(strings), rng.choice(strings), rng.choice([None, *range(40)]))
        for _ in range(2_000)
    ]
    source += [("a", None, 99)]
    target = [*source[20:-1], *source[-9:-1], (None, "a", 99)]
    schema, (source_counts, target_counts) = (
        "`row` string, `a.b` string, sign int",
        map(Counter, (source, target)),
    )
    widened_df = create_local_df(spark, target, schema).selectExpr(
        "bigint(sign) AS sign", "`a.b`", "`row`"
    )
    unmatched_df = find_unmatched_rows(
        create_local_df(spark, source, schema), widened_df, compared_rows
    )
    counts = [
        (row, source_counts[row], target_counts[row]) for row in {*source, *target}
    ]
    assert_rows(
        unmatched_df,
        [
            (row, n_source, n_target)
            for row, n_source, n_target in counts
            if n_source != n_target
        ],
    )


def test_nested_comparison_respects_null_positions_and_ignores_map_order(spark):
    def make_df(items, entries):
        return spark.sql(
            f"SELECT array({items}) AS a, struct(map({entries}) AS m) AS s, double('NaN') AS d"
        )

    verify_copy(
        make_df("1, NULL", "1, 'x', 2, 'y'"), make_df("1, NULL", "2, 'y', 1, 'x'")
    )
    assert (
        find_unmatched_rows(
            make_df("1, NULL", "1, 'x'"), make_df("NULL, 1", "1, 'x'")
        ).count()
        == 2
    )


def test_only_rows_in_mismatched_buckets_are_shuffled(spark):
    source_df = spark.range(200_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    signed_df = reconciliation._union_with_signs(
        source_df, source_df.filter("id NOT IN (1, 2, 4)")
    )
    assert (
        3
        <= reconciliation._filter_mismatched_buckets(
            signed_df, compared_rows=50
        ).count()
        < 10
    )


def test_verify_copy_accepts_empty_tables_and_rejects_schema_mismatch(spark):
    verify_copy(spark.range(0), spark.range(0))
    with pytest.raises(SchemaMismatchError):
        verify_copy(spark.range(1), spark.range(1).toDF("other"))


def test_verified_transfer_detects_values_modified_by_target(spark, table, tmp_path):
    class RoundingTable(StoredTable):
        def recreate(self, rows, like=None):
            return super().recreate(rows.selectExpr("round(price) AS price"))

    table("source").recreate(spark.range(4).selectExpr("id / 2 AS price"))
    assert transfer_table(table("source"), table("copy"), verify=True).copied_rows == 4
    with pytest.raises(CopyMismatchError, match="lacks: 2; rows beyond them: 2"):
        transfer_table(
            table("source"), RoundingTable(spark, tmp_path / "rounded"), verify=True
        )
