"""Tests for comparing snapshots against a bucketed baseline."""

import random

import pytest

from tallyhouse.errors import ConcurrentWriteError, SchemaMismatchError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.drift import (
    change_set,
    make_lifecycle_comparison,
    log_catalog_drift,
    log_changes,
)
from tallyhouse.operators.snapshots import diff_snapshots
from tallyhouse.sources.baselines import Baseline
from tallyhouse.sources.named_tables import STORAGE_SCHEMA
from tests.support import assert_rows, plan_of, make_raw_df, collect_rows, utc

DAYS = [utc(f"2024-05-0{day}") for day in range(1, 5)]


def test_bucketed_diff_avoids_shuffle_and_matches_null_keys(spark, tmp_path):
    session = spark.newSession()
    choice = random.Random(1).choice
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    snapshots = [
        [
            (choice([None, *range(40)]), choice([None, "", "a"]), choice([None, 1]))
            for _ in range(150)
        ]
        for _ in range(2)
    ]
    old_df, new_df = (
        create_local_df(session, rows, "id int, `st.ore` string, price int")
        for rows in snapshots
    )
    baseline = Baseline(session, tmp_path, buckets=5)
    key_columns = ["id", "st.ore"]
    baseline.publish(baseline.stage(old_df, key_columns, DAYS[0]))
    session.sql(f"DROP TABLE {STORAGE_SCHEMA}.{baseline.current().table}")

    reopened = Baseline(session, tmp_path, buckets=7)
    bucketed_dfs = reopened.read(reopened.current()), reopened.read(
        reopened.stage(new_df, key_columns, DAYS[1])
    )
    changes_df = change_set(["price"])(*bucketed_dfs)
    assert_rows(
        changes_df,
        collect_rows(
            diff_snapshots(old_df, new_df, key_columns, [*key_columns, "price"])
        ),
    )
    for plan in map(
        plan_of, (changes_df, make_lifecycle_comparison("price", [])(*bucketed_dfs))
    ):
        assert "Exchange" not in plan and "5 out of 5" in plan
    with pytest.raises(SchemaMismatchError):
        reopened.stage(new_df, ["id"], DAYS[1])


def test_catalog_drift_logs_created_dropped_recreated_and_altered_relations(
    spark, table, tmp_path
):
    exports = [
        [("same", 1, None), ("gone", 2, None), ("twin", 3, None), ("blank", 4, None)],
        [
            ("same", 1, None),
            ("twin", 3, None),
            ("twin", 9, "x"),
            ("blank", 4, ""),
            ("new", 5, None),
        ],
        [],
        [("gone", 2, None)],
    ]
    for day, export in [*zip(DAYS, exports, strict=True), (DAYS[1], exports[1])]:
        rows = [
            dict(zip(("rel_name", "rel_oid", "rel_comment"), row), heap_bytes=day.day)
            for row in export
        ]
        log_catalog_drift(
            make_raw_df(spark, "catalog_relations", rows),
            day,
            Baseline(spark, tmp_path / "b", 2),
            table(),
        )
    day2_changes = [
        ("gone", "dropped", 2, None),
        ("twin", "recreated", 3, 9),
        ("blank", "altered", 4, 4),
    ]
    day3_changes = [
        (name, "dropped", oid, None)
        for name, oid in (("same", 1), ("twin", 9), ("blank", 4), ("new", 5))
    ]
    changes_by_day = zip(
        DAYS[1:],
        (
            [*day2_changes, ("new", "created", None, 5)],
            day3_changes,
            [("gone", "created", None, 2)],
        ),
        strict=True,
    )
    expected = [(day, *change) for day, changes in changes_by_day for change in changes]
    assert_rows(table().read().drop("database_name", "schema_name"), expected)


def test_retry_after_baseline_publish_failure_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    def run(day_index):
        baseline = Baseline(spark, tmp_path / "b", 2)
        return log_changes(
            spark.range(day_index + 1),
            DAYS[day_index],
            ["id"],
            change_set(["id"]),
            baseline,
            table(),
        )

    def fail_publish(baseline, staged):
        raise ConnectionError

    run(0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Baseline, "publish", fail_publish)
        run(1)
    with pytest.raises(ConcurrentWriteError):
        run(2)
    assert [run(1), run(2), run(2)] == [0, 1, 0]
    assert_rows(table().read(), [(DAYS[1], 1, "upd"), (DAYS[2], 2, "upd")])
    (retired_folder,) = Baseline(spark, tmp_path / "b").retired_folders()
    assert_rows(spark.read.parquet(retired_folder).select("id"), [(0,)])
