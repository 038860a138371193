"""Tests for snapshot diffs and history tables built from snapshots."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.history import append_versions, audit_snapshot, seed_history
from tallyhouse.operators.messages import MessageLayout
from tallyhouse.operators.snapshots import diff_snapshots, merge_changes, publish_diff
from tallyhouse.sources.topics import TableSink
from tests.support import assert_rows, get_input_files, utc

SCHEMA = "id int, text string"

snapshots = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "", "a", "A"])),
    max_size=12,
)


@settings(max_examples=12, deadline=None, database=None)
@given(snapshots, snapshots)
def test_diff_matches_reference_with_nulls_and_duplicates(spark, current, new):
    expected = [
        (*row, "del") for row in current if row[0] not in {key for key, _ in new}
    ]
    expected += [(*row, "upd") for row in new if row not in current]
    dfs = (create_local_df(spark, rows, SCHEMA) for rows in (current, new))
    assert_rows(diff_snapshots(*dfs, ["id"], ["id", "text"]), expected)


def test_identical_snapshots_publish_no_changes(spark, table):
    df = create_local_df(spark, [(1, "a"), (None, None)], "`the.id` int, text string")
    layout = MessageLayout("changes", {"text": "text"}, key=["the.id"])
    assert publish_diff(df, df, ["the.id"], df.columns, layout, TableSink(table())) == (
        0,
        0,
        (0, 0),
    )
    assert table().read().isEmpty()


def test_diff_compares_key_only_when_requested_and_casts_types(spark):
    current_df = create_local_df(spark, [(1, "a")], SCHEMA)
    new_df = create_local_df(spark, [(2, "a"), (3, "b")], SCHEMA)
    changes_df = diff_snapshots(current_df, new_df, ["id"], ["text"], {"id": "string"})
    assert_rows(changes_df, [("1", "a", "del"), ("3", "b", "upd")])


@pytest.mark.parametrize("partition_by", [None, "text"])
def test_merge_changes_produces_new_snapshot_and_is_idempotent(
    spark, table, partition_by
):
    old_rows = [(1, "a"), (2, "b"), (None, "b"), (5, "calm")]
    new_rows = [(2, "c"), (None, None), (4, "a"), (5, "calm")]
    target = table().create(SCHEMA, partition_by)
    target.append(create_local_df(spark, old_rows, SCHEMA))
    unchanged_files = get_input_files(target.read(target.version().only(["calm"])))
    changes_df = diff_snapshots(
        target.read(), create_local_df(spark, new_rows, SCHEMA), ["id"], ["id", "text"]
    )
    assert merge_changes(target, changes_df, ["id"]) == (1, 1, 2)
    assert merge_changes(target, changes_df, ["id"]) == (0, 0, 0)
    assert_rows(target.read(), new_rows)
    assert (
        get_input_files(target.read(target.version().only(["calm"]))) == unchanged_files
    )


def test_seed_history_and_audit_snapshot_are_idempotent(spark, table):
    seeded_at = utc("2024-05-30")
    audited_at = utc("2024-05-31")
    history = table()
    old_df = create_local_df(spark, [(1, "a"), (None, "b")], SCHEMA)
    new_df = create_local_df(
        spark,
        [(None, "B", None), (3, "c", "ann"), (4, "d", "loader")],
        SCHEMA + ", by string",
    )
    assert [seed_history(history, old_df, seeded_at, "setup") for _ in range(2)] == [
        2,
        0,
    ]
    assert [
        audit_snapshot(
            history, old_df, new_df, ["id"], ["text"], audited_at, "by", "loader"
        )
        for _ in range(2)
    ] == [3, 0]
    expected = [
        ("INSERT", seeded_at, "setup", 1, "a"),
        ("INSERT", seeded_at, "setup", None, "b"),
        ("DELETE", audited_at, None, 1, "a"),
        ("UPDATE", audited_at, None, None, "B"),
        ("INSERT", audited_at, "ann", 3, "c"),
    ]
    assert_rows(history.read(), expected)


@pytest.mark.parametrize("run_ends", [[5], [1, 2, 3, 4, 5], [3, 3, 5, 5]])
def test_append_versions_gives_same_history_for_single_and_incremental_runs(
    spark, table, run_ends
):
    rows = [
        (1, "A", 1),
        (1, "A", 2),
        (1, "B", 3),
        (1, "A", 4),
        (1, "A", 5),
        (2, None, 1),
        (2, None, 4),
        (2, " ", 5),
    ]
    for cutoff in run_ends:
        candidates_df = create_local_df(
            spark, [row for row in rows if row[2] <= cutoff], SCHEMA + ", at int"
        )
        append_versions(table(), candidates_df, ["id"], "at", "text")
    assert_rows(
        table().read(),
        [(1, "A", 1), (1, "B", 3), (1, "A", 4), (2, None, 1), (2, " ", 5)],
    )
