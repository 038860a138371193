"""Tests for stored tables and their load, copy, compaction and retention jobs."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.errors import (
    ConcurrentWriteError,
    DeleteRefusedError,
    EmptyDataError,
    MissingTableError,
    RejectedVersionError,
    SchemaMismatchError,
    UnreadableTableError,
)
from tallyhouse.functions.columns import create_local_df
from tallyhouse.functions.times import local_date, month_key
from tallyhouse.operators import loading
from tallyhouse.operators.compaction import cluster, compact, get_file_key_ranges
from tallyhouse.operators.conform import with_defaults
from tallyhouse.operators.retention import expire_rows, guarded_delete
from tallyhouse.sources.folders import VersionLog
from tallyhouse.sources.tables import WriterCheckpoint, ParquetTable, Version
from tests.support import (
    assert_rows,
    inject_task_failure,
    get_input_files,
    plan_of,
    collect_rows,
    count_scanned_rows,
    utc,
)

SCHEMA = "id int, part string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_rewrites_partitions_with_null_or_special_character_values(table, rows):
    target = table().create(SCHEMA, "part")
    target.append(rows((1, "a/b=c %*"), (2, None), (3, "007"), (4, "склад")))
    unchanged_files = get_input_files(
        target.read(target.version().only(["007", "склад"]))
    )
    target.rewrite(
        target.version().only(["a/b=c %*", None]), rows((5, "a/b=c %*"), (6, None))
    )
    assert_rows(table().read(), [(3, "007"), (4, "склад"), (5, "a/b=c %*"), (6, None)])
    assert set(unchanged_files) < set(get_input_files(target.read()))
    assert "PartitionFilters: [isnotnull(part" in plan_of(
        target.read().filter("part = '007'")
    )


def test_append_with_writer_checkpoint_is_idempotent(table, rows):
    target = table().create(SCHEMA)
    checkpoints = [
        WriterCheckpoint("a", 0),
        WriterCheckpoint("a", 0),
        WriterCheckpoint("b", 0),
        WriterCheckpoint("a", 1),
        WriterCheckpoint("a", 0),
    ]
    assert [
        target.append(rows((1, "x")), checkpoint) for checkpoint in checkpoints
    ] == [1, 0, 1, 1, 0]
    assert target.read().count() == 3


def test_reads_have_snapshot_isolation_and_conflicting_write_is_rejected(table, rows):
    target = table().create(SCHEMA)
    target.append(rows((1, "old")))
    snapshot_df = target.read()
    staged_write = target.stage(rows((2, "slow")))
    table().replace(rows((3, "fast")))
    with pytest.raises(ConcurrentWriteError):
        target.publish(staged_write)
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(target.read(), [(3, "fast")])


def test_concurrent_writes_conflict_only_on_same_folders(table, rows):
    target = table().create(SCHEMA, "part")
    target.append(rows((1, "old"), (2, "kept")))
    expired = target.version().only(["old"])
    table().append(rows((3, "old"), (4, "new")))
    target.rewrite(expired)
    with pytest.raises(ConcurrentWriteError):
        target.rewrite(expired, target.read(expired))
    assert_rows(target.read(), [(2, "kept"), (3, "old"), (4, "new")])


def test_compaction_skips_partitions_below_min_loads(table, rows):
    target = table().create(SCHEMA, "part")
    for batch_df in (
        rows((0, "calm"), (1, "busy")),
        rows((2, "busy")),
        rows((3, "busy")),
    ):
        target.append(batch_df)
    assert [compact(target, min_loads=3) for _ in range(2)] == [3, 0]
    assert_rows(target.read(), [(0, "calm"), (1, "busy"), (2, "busy"), (3, "busy")])
    assert len(get_input_files(target.read())) == 2


def test_retired_folders_are_listed_but_not_deleted(table, rows):
    target, folders = table().create(SCHEMA), []
    for row_id in range(3):
        target.replace(rows((row_id, "x")))
        folders.append(Path(get_input_files(target.read())[0]).parent)
    assert target.retired_folders() == [f"file:{folders[0]}"]
    assert all(folder.exists() for folder in folders)


def test_long_version_log_is_read_on_executors(table, rows, monkeypatch):
    target = table().create(SCHEMA)
    driver_reads = []
    original_read = VersionLog.read
    target.append(rows((1, "x")))
    (folder,) = target.version().folders
    for _ in range(20):
        target.truncate()
    monkeypatch.setattr(
        VersionLog,
        "read",
        lambda log, number: driver_reads.append(number) or original_read(log, number),
    )
    assert target.retired_folders(keep_versions=20) == [
        f"{target.name}/data/{folder}"
    ] and driver_reads == [22]
    assert (
        target.retired_folders(keep_versions=21)
        == table("absent").retired_folders()
        == []
    )


def test_append_fills_defaults_by_position_and_by_name(spark, table):
    schema = "id int, store string, price decimal(5,2), tags array<string>"
    target = table().create(with_defaults(schema, {"store": "'ALL'"}))
    positional_df = create_local_df(
        spark,
        [(1, None, None, None)],
        "a int, b string, c decimal(5,2), d array<string>",
    )
    loading.append_batch(target, positional_df, by="position")
    existing_files = get_input_files(target.read())
    loading.append_batch(
        target, create_local_df(spark, [(" ", 2)], "store string, id int")
    )
    loading.append_batch(
        target,
        create_local_df(spark, [(None, 3)], "store string, id int"),
        null_as_default=False,
    )
    assert_rows(
        target.read(),
        [
            (1, "ALL", Decimal(0), []),
            (2, " ", Decimal(0), []),
            (3, None, Decimal(0), []),
        ],
    )
    assert set(existing_files) < set(get_input_files(target.read()))


def test_append_rejects_schema_mismatches_and_skips_empty_batches(
    table, rows, tmp_path
):
    target = table().create(SCHEMA)
    with pytest.raises(SchemaMismatchError):
        loading.append_batch(target, rows((1, "a")).withColumnRenamed("part", "other"))
    with pytest.raises(SchemaMismatchError):
        loading.append_batch(target, rows((1, "a")).drop("part"), by="position")
    assert loading.append_batch(target, rows()) == 0
    assert not (tmp_path / "table" / "data").exists()


def test_empty_or_failed_reload_preserves_existing_rows(table, rows):
    target = table().create(SCHEMA)
    loading.reload_table(target, rows((1, "old")))
    loading.reload_table(target, rows((2, "new"), (2, "new")))
    loading.reload_table(target, rows())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        target.reload(inject_task_failure(rows((3, "broken"))))
    assert_rows(target.read(), [(2, "new"), (2, "new")])
    target.truncate()
    assert target.read().columns == ["id", "part"] and target.read().isEmpty()


def test_new_table_requires_sort_key_and_writes_sorted_files(spark, table):
    batch_df = spark.range(500, numPartitions=2).selectExpr(
        "hash(id) AS code", "1 AS day"
    )
    with pytest.raises(SchemaMismatchError):
        loading.create_and_load(table(), batch_df)
    assert not table().exists()
    loading.create_and_load(table(), batch_df, sort_by=["code"], partition_by="day")
    loading.create_and_load(table(), batch_df)
    codes_per_file = [
        pq.ParquetFile(path).read()["code"].to_pylist()
        for path in get_input_files(table().read())
    ]
    assert sum(map(len, codes_per_file)) == 1000 and all(
        codes == sorted(codes) for codes in codes_per_file
    )


def test_stage_and_swap_publishes_only_validated_data_and_supports_rollback(
    table, rows
):
    target = table()
    checks = {"has ids": lambda staged_df: staged_df.filter("id IS NULL").isEmpty()}
    loading.stage_and_swap(target, rows((1, "first")), checks)
    loading.stage_and_swap(target, rows((2, "second")), checks)
    for invalid_df in (rows(), rows((None, "third"))):
        with pytest.raises(RejectedVersionError):
            loading.stage_and_swap(target, invalid_df, checks)
    assert_rows(target.read(), [(2, "second")])
    target.swap_back()
    assert_rows(target.read(), [(1, "first")])
    assert_rows(target.read(target.previous_version()), [(2, "second")])


@pytest.mark.parametrize(
    ("truncate", "kept"), [(True, []), (False, [(1, "feb"), (2, "mar")])]
)
def test_copy_partitions_truncates_entire_target_or_appends(
    table, rows, truncate, kept
):
    source = table("source").create(SCHEMA, "part")
    target = table("target").create(SCHEMA, "part")
    target.append(rows((1, "feb"), (2, "mar")))
    with pytest.raises(EmptyDataError):
        loading.copy_partitions(source, target, truncate)
    source.append(rows((2, "mar"), (3, "apr")))
    with pytest.raises(SchemaMismatchError):
        loading.copy_partitions(source, table("flat").create(SCHEMA), truncate)
    loading.copy_partitions(source, target, truncate)
    assert_rows(target.read(), [*kept, (2, "mar"), (3, "apr")])
    assert source.read().count() == 2


def test_transfer_checks_for_empty_source_before_date_filter(
    spark, table, rows, tmp_path
):
    source = table("source")
    target = table("target")
    lookback = loading.LookbackWindow("at", 3)
    target.recreate(rows((1, "old")))
    with pytest.raises(MissingTableError):
        loading.transfer_table(ParquetTable(spark, tmp_path / "absent"), target)
    with pytest.raises(EmptyDataError):
        loading.transfer_table(source.create("at timestamp"), target)
    assert_rows(target.read(), [(1, "old")])

    after_cutoff = utc("2024-02-29 00:00:00.000001")
    source.append(
        create_local_df(
            spark, [(utc("2024-02-29"),), (after_cutoff,), (None,)], "at timestamp"
        )
    )
    assert loading.transfer_table(source, target, lookback, date(2024, 5, 31)) == (
        "filled",
        "filled",
        "filled",
        1,
    )
    assert_rows(target.read(), [(after_cutoff,)])
    assert loading.transfer_table(source, target, lookback, date(2030, 1, 1)) == (
        "filled",
        "filled",
        "empty",
        0,
    )
    assert loading.get_table_status(target) == "empty"


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_guarded_delete_rejects_deleting_all_rows(table, rows, partition_by):
    target = table().create(SCHEMA, partition_by)
    with pytest.raises(DeleteRefusedError):
        guarded_delete(target, lit(False))
    target.append(rows((1, "a"), (1, "a"), (None, "a"), (1, "b"), (2, None)))
    with pytest.raises(DeleteRefusedError, match=f"5 rows from {target.name}"):
        guarded_delete(target, lit(True))
    assert guarded_delete(target, col("id") == 1) == (3, 2)
    assert_rows(target.read(), [(None, "a"), (2, None)])


def test_retention_rewrites_only_partially_expired_partitions(spark, table):
    timestamps = [
        "2023-10-05",
        "2023-11-29 06:00",
        "2023-11-30 05:59",
        "2023-11-29 06:00:01",
        "2023-12-01",
    ]
    log_df = create_local_df(spark, [(utc(ts),) for ts in timestamps], "at timestamp")
    log_df = log_df.withColumn("month", month_key(local_date("at")))
    target = table().create(log_df.schema, "month")
    target.append(log_df)
    december_files = get_input_files(target.read(target.version().only(["202312"])))
    as_of = utc("2024-02-29 06:00")
    assert_rows(
        expire_rows(target, "at", as_of, months=3),
        [(202310, 0, 1), (202311, 1, 2), (202312, 1, 0)],
    )
    assert_rows(target.read().drop("month"), [(utc(ts),) for ts in timestamps[3:]])
    assert (
        get_input_files(target.read(target.version().only(["202312"])))
        == december_files
    )
    version = target.version()
    assert_rows(
        expire_rows(target, "at", as_of, months=3), [(202311, 1, 0), (202312, 1, 0)]
    )
    assert target.version() == version


def test_retention_pushes_down_filters_and_prunes_unexpired_partitions(
    spark, table, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df, collect=df_class.collect: plans.append(plan_of(df)) or collect(df),
    )
    daily_rows = [(date(2024, 5, day), utc(f"2024-05-{day}")) for day in (10, 20, 30)]
    target = table().create("day date, at timestamp", "day")
    target.append(create_local_df(spark, daily_rows, target.schema))
    expire_rows(target, "at", utc("2024-05-18"), days=7)
    assert "LessThan(at," in plans[0] and "GreaterThanOrEqual(at," in plans[1]
    Path(get_input_files(target.read())[-1]).write_bytes(
        b"made unreadable for the test"
    )
    expire_rows(target, "day", utc("2024-05-28"), days=7)
    assert target.partitions() == {"2024-05-30"}


def test_previous_version_is_retained_after_commits_and_rejected_loads_are_retired(
    table, rows
):
    target = table()
    for row_id in (1, 2):
        loading.stage_and_swap(target, rows((row_id, "swapped")))
    for row_id in (3, 4):
        target.append(rows((row_id, "appended")))
    assert target.retired_folders() == []
    with pytest.raises(RejectedVersionError):
        loading.stage_and_swap(
            target, rows((5, "rejected")), {"never": lambda _: False}
        )
    (rejected_path,) = target.retired_folders()
    assert_rows(target.spark.read.parquet(rejected_path), [(5, "rejected")])
    target.swap_back()
    assert_rows(target.read(), [(1, "swapped")])
    target.swap_back()
    assert_rows(target.read(), [(2, "swapped"), (3, "appended"), (4, "appended")])


def test_migration_preserves_table_definitions_and_skips_missing_or_empty_sources(
    spark, table, rows, tmp_path
):
    schema = with_defaults("id int COMMENT 'the key', part string", {"part": "'ALL'"})
    table("old/full").create(schema, "part", ["id"]).append(rows((2, "a"), (1, None)))
    table("old/empty").create(SCHEMA)
    for name in ("full", "empty"):
        table(f"new/{name}").recreate(rows((9, "before")))
    report_df = loading.migrate_tables(
        spark, tmp_path / "old", tmp_path / "new", ["absent", "empty", "full"]
    )
    assert_rows(
        report_df.select("table_name", "copied_rows"),
        [("absent", None), ("empty", None), ("full", 2)],
    )
    expected_columns = [
        ("id", 1, None, 1, None, "the key", 2, 0),
        ("part", 2, 1, None, "ALL", None, 2, 1),
    ]
    assert_rows(loading.describe_table(table("new/full")), expected_columns)
    assert_rows(table("new/empty").read(), [(9, "before")])


def test_status_report_distinguishes_empty_from_missing_and_identifies_corrupt_table(
    spark, table, rows
):
    tables = {name: table(name) for name in ("nulls", "emptied", "absent")}
    for name in ("nulls", "emptied"):
        tables[name].recreate(rows((None, None)))
    tables["emptied"].truncate()
    expected = [
        ("nulls", "filled", True),
        ("emptied", "empty", False),
        ("absent", "missing", None),
    ]
    assert_rows(loading.build_status_report(spark, tables), expected)
    Path(get_input_files(tables["nulls"].read())[0]).write_bytes(
        b"made unreadable for the test"
    )
    with pytest.raises(UnreadableTableError, match="nulls"):
        loading.build_status_report(spark, tables)


def test_compaction_targets_file_size_splits_by_sort_key_and_skips_large_files(
    spark, table
):
    target = table().create("n bigint", sort_by=["n"])
    batch_df = spark.range(8_000, numPartitions=16).selectExpr("xxhash64(id) AS n")
    target.append(batch_df)
    assert [compact(target, target_bytes=30_000) for _ in range(2)] == [8_000, 0]
    lower_range, upper_range = sorted(
        collect_rows(get_file_key_ranges(target, "n").select("first_key", "last_key"))
    )
    assert lower_range[1] < upper_range[0]
    target.append(batch_df.selectExpr("xxhash64(n) AS n").coalesce(1))
    large_files = get_input_files(target.read())
    for _ in range(2):
        target.append(batch_df.limit(5))
    assert compact(target, target_bytes=30_000) == 10
    assert (
        len(set(get_input_files(target.read())) - set(large_files)) == 1
        and len(get_input_files(target.read())) == 4
    )


def peak_task_memory(spark, job_group):
    """Return the highest peak execution memory, in bytes, of any task in a completed job group."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    task_lists = (sc.statusStore().taskList(stage, 0, 1_000) for stage in stages)
    return max(
        tasks.apply(i).taskMetrics().get().peakExecutionMemory()
        for tasks in task_lists
        for i in range(tasks.size())
    )


def test_compaction_does_not_buffer_entire_file_in_memory(spark, table):
    row_count, row_width = 200_000, 2_000
    batch_df = spark.range(row_count, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", "1 AS part", f"space({row_width}) AS text"
    )
    target = table().create(batch_df.schema, "part", ["n"])
    target.append(
        batch_df.selectExpr(
            "n", "part", "overlay(text, sha2(string(n), 512), 1) AS text"
        )
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", target.name)
    try:
        assert compact(target) == row_count
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert peak_task_memory(spark, target.name) < row_count * row_width / 2
    (file,) = get_input_files(target.read())
    assert pq.ParquetFile(file).read(["n"])["n"].to_pylist() == sorted(
        n for (n,) in collect_rows(batch_df.select("n"))
    )


@pytest.mark.parametrize(
    "partition_by, sort_by", [("part", ["a.key"]), (None, ["a.key"]), ("part", [])]
)
def test_compaction_with_parallel_sort_preserves_rows_order_and_partitions(
    spark, table, partition_by, sort_by
):
    batch_df = spark.range(30_000, numPartitions=16).selectExpr(
        "xxhash64(id % 20000) AS `a.key`",
        "CASE WHEN id % 1000 = 0 THEN 'calm' WHEN id % 2 = 0 THEN 'a/b=c %' END AS part",
        "if(id % 3 = 0, NULL, map('at', array(timestamp_micros(id), NULL))) AS times",
        "struct(cast(id / 8 AS decimal(20, 3)) AS price, X'FF00' AS ref, date'1500-02-28' AS day) AS item",
    )
    target = table().create(batch_df.schema, partition_by, sort_by)
    target.append(batch_df, WriterCheckpoint("stream", 7))
    target.append(batch_df)
    old_version = target.version()
    assert compact(target, target_bytes=150_000, sort_bytes=70_000) >= 60_000
    assert compact(target, target_bytes=150_000, sort_bytes=70_000) == 0
    assert_rows(target.read(), collect_rows(batch_df) * 2)
    assert target.version().marks == old_version.marks and not set(
        target.version().folders
    ) & set(old_version.folders)
    for sort_col in sort_by:
        for folder in target.version().folders:
            files = get_input_files(target.read(old_version.with_folders([folder])))
            keys_per_file = [
                pq.ParquetFile(file).read()[sort_col].to_pylist() for file in files
            ]
            assert all(keys == sorted(keys) for keys in keys_per_file) and all(
                a[-1] < b[0] for a, b in pairwise(keys_per_file)
            )


def test_clustering_enables_data_skipping_for_point_lookups(spark, table):
    batch_df = spark.range(20_000).selectExpr(
        "id", "string(hash(id % 9000)) AS code", "int(id % 10 = 0) AS part"
    )
    target = table().create(batch_df.schema, "part", ["id"])
    target.append(batch_df, WriterCheckpoint("stream", 7))
    predicate = f"part = 0 AND code = '{batch_df.filter('id = 1').first().code}'"
    assert count_scanned_rows(target.read().filter(predicate)) > 9_000

    assert cluster(target, ["code"], files=20) == 20_000
    version = target.version()
    assert (version.partition_by, version.sort_by, version.marks) == (
        "part",
        ["code"],
        {"stream": 7},
    )
    assert_rows(target.read(), collect_rows(batch_df))
    ranges = sorted(
        collect_rows(
            get_file_key_ranges(target, "code").select("part", "first_key", "last_key")
        )
    )
    assert len(ranges) <= 21 and all(
        (a[0], a[2]) < (b[0], b[1]) for a, b in pairwise(ranges)
    )
    assert 0 < count_scanned_rows(target.read().filter(predicate)) < 2_000


def test_failed_or_rejected_clustering_leaves_table_unchanged(table, rows, monkeypatch):
    target = table().create(SCHEMA)
    assert cluster(target, ["part"]) == 0
    target.append(rows((1, "a"), (None, None)))
    old_version = target.version()
    with pytest.raises(SchemaMismatchError):
        cluster(target, ["unknown"])
    monkeypatch.setattr(
        Version, "in_ranges", lambda version, df, count: inject_task_failure(df)
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        cluster(target, ["id"])
    assert target.version() == old_version
