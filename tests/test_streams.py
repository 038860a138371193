"""Streaming jobs must match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import commands
from tallyhouse.errors import ReadOnlyTableError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.compaction import MIN_LOADS
from tallyhouse.operators.exports import read_export
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.retention import expire_rows
from tallyhouse.operators.runs import RUN_FIELDS
from tallyhouse.plans import changes as change_plans
from tallyhouse.plans import messages as message_plans
from tallyhouse.plans import metrics as metric_plans
from tallyhouse.plans import query_log as log_plans
from tallyhouse.plans.settings import (
    BUSINESS_TIMEZONE,
    CHANGE_TOPIC,
    LOADER_ACCOUNT,
    RUN_TOPIC,
)
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.folders import VersionLog
from tallyhouse.sources.named_tables import Catalog
from tallyhouse.sources.raw_tables import SCHEMAS, read_table, table_path
from tallyhouse.sources.tables import WriterCheckpoint
from tallyhouse.sources.topics import FileTopics
from tallyhouse.streaming import changes, metrics, query_log, topics
from tallyhouse.streaming.states import LogBackedState
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_input_files,
    collect_rows,
    utc,
    collect_values,
)

ONE_FILE_CHUNK_BYTES = 1


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox, monkeypatch):
    """Return a helper that feeds a shuffled sample table to a job as four files over three runs.

    The first run crashes just after a batch is committed to a table, and the second just before a commit.
    """

    def run_with_crashes(table_name, job):
        sample_table = pq.read_table(table_path(data_dir(), table_name))
        shuffled_indices = random.Random(0).sample(
            range(len(sample_table)), len(sample_table)
        )
        original_write, crashes = VersionLog.write, []

        def write_or_crash(log, number, record):
            batch_id = max(record["marks"].values(), default=None)
            if batch_id == 1 and crashes == ["after"]:
                crashes.append("before")
                raise SimulatedCrash
            original_write(log, number, record)
            if batch_id == 0 and not crashes:
                crashes.append("after")
                raise SimulatedCrash

        monkeypatch.setattr(VersionLog, "write", write_or_crash)
        for file_index in range(4):
            pq.write_table(
                sample_table.take(shuffled_indices[file_index::4]),
                inbox / f"{file_index}.parquet",
            )
            if file_index < 2:
                with suppress(StreamingQueryException):
                    job()
        job()
        assert crashes == ["after", "before"]

    return run_with_crashes


def test_landed_changes_match_batch_result_and_expire(spark, table, inbox, deliver):
    deliver(
        "topic_messages",
        lambda: changes.land_changes(
            FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES), CHANGE_TOPIC, table()
        ),
    )
    landed_df = table().read()
    assert_matches_sql(
        landed_df.drop("load_time", "load_day", "source_day"),
        change_plans.LANDED_CHANGES_SQL,
        data_dir(),
    )
    assert table().partitions() == {
        f"{load_time:%Y%m%d}"
        for load_time in collect_values(landed_df.select("load_time"))
    }
    for path in get_input_files(landed_df):
        sort_keys = collect_rows(pq.ParquetFile(path).read(["source_day", "object_id"]))
        assert sort_keys == sorted(sort_keys)
    load_days = sorted(map(utc, table().partitions()))
    expire_rows(
        table(), "load_day", load_days[0] + timedelta(days=7, seconds=-1), days=7
    )
    assert get_input_files(table().read()) == get_input_files(landed_df)
    expire_rows(table(), "load_day", load_days[-1] + timedelta(days=7), days=7)
    assert table().read().isEmpty()


def test_drain_topic_keeps_one_checkpoint_per_consumer_group(
    spark, table, inbox, deliver
):
    source = FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES)
    deliver(
        "topic_messages",
        lambda: topics.drain_topic(source, RUN_TOPIC, "first", RUN_FIELDS, table()),
    )
    topics.drain_topic(source, RUN_TOPIC, "first", RUN_FIELDS, table())
    first_group_df = table().read().drop("topic")
    assert_matches_sql(first_group_df, message_plans.TOPIC_DRAIN_SQL, data_dir())
    assert list(table().version().marks.values()) == [3]
    topics.drain_topic(
        FileTopics(spark, inbox), RUN_TOPIC, "second", RUN_FIELDS, table()
    )
    assert table().read().count() == 2 * first_group_df.count()


def test_interval_triggered_stream_keeps_running_while_rows_expire(spark, table, inbox):
    def write_and_await_commit(batch_id):
        pq.write_table(
            make_arrow_table("topic_messages", [{"msg_offset": batch_id}], topic="t"),
            inbox.parent / "draft",
        )
        (inbox.parent / "draft").rename(inbox / f"{batch_id}.parquet")
        deadline = time.monotonic() + 120
        while not (
            table().exists() and table().version().has(WriterCheckpoint("t", batch_id))
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            changes.land_changes,
            FileTopics(spark, inbox),
            "t",
            table(),
            "100 milliseconds",
        )
        try:
            write_and_await_commit(0)
            expire_rows(table(), "load_time", utc("9000-01-01"), days=7)
            write_and_await_commit(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert collect_values(table().read().select("msg_offset")) == [1]


def test_archive_stores_each_message_once(spark, table, inbox, deliver):
    deliver(
        "topic_messages",
        lambda: topics.archive_messages(
            FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES), table()
        ),
    )
    assert_rows(
        table().read().drop("broker_day"),
        set(collect_rows(read_table(spark, data_dir(), "topic_messages"))),
    )


def test_audit_trail_matches_batch_result(spark, table, inbox, deliver):
    source_args = FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES), CHANGE_TOPIC
    columns = change_plans.STOCK_COLUMNS
    deliver(
        "topic_messages",
        lambda: changes.maintain_audit_trail(
            *source_args, "stock", columns, table(), LOADER_ACCOUNT
        ),
    )
    assert_matches_sql(
        table().read().drop("history_day"), change_plans.AUDIT_HISTORY_SQL, data_dir()
    )


def test_replica_matches_batch_result_and_quarantines_invalid_messages(
    spark, table, inbox, deliver
):
    source = FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES)
    deliver(
        "topic_messages",
        lambda: changes.maintain_replica(source, CHANGE_TOPIC, table(), table("bad")),
    )
    assert_matches_sql(
        changes.replica(table()).read(), change_plans.STREAM_CDC_UPSERT_SQL, data_dir()
    )
    changes.maintain_replica(
        FileTopics(spark, inbox), CHANGE_TOPIC, table("at once"), table("bad at once")
    )
    assert_rows(table("bad").read(), collect_rows(table("bad at once").read()))
    assert {"not a JSON object", "no source table"} <= set(
        collect_values(table("bad").read().select("problem"))
    )


def test_daily_usage_matches_batch_result(spark, table, inbox, deliver):
    log_stream = stream_parquet(
        spark, inbox, SCHEMAS["query_log"], ONE_FILE_CHUNK_BYTES
    )
    deliver(
        "query_log",
        lambda: query_log.maintain_daily_usage(log_stream, BUSINESS_TIMEZONE, table()),
    )
    assert_matches_sql(table().read(), log_plans.STREAM_DAILY_USAGE_SQL, data_dir())


def test_query_outcomes_match_batch_result(spark, table, inbox, deliver, schema):
    log_stream = stream_parquet(
        spark, inbox, SCHEMAS["query_log"], ONE_FILE_CHUNK_BYTES
    )
    view = Catalog(spark).table("outcomes", schema)
    deliver(
        "query_log",
        lambda: query_log.maintain_query_outcomes(log_stream, table(), view=view),
    )
    assert_matches_sql(view.read(), log_plans.STREAM_QUERY_OUTCOMES_SQL, data_dir())


def test_memory_windows_match_batch_result(spark, table, inbox, deliver):
    sample_stream = stream_parquet(
        spark, inbox, SCHEMAS["metric_samples"], ONE_FILE_CHUNK_BYTES
    )
    deliver(
        "metric_samples",
        lambda: metrics.maintain_memory_windows(sample_stream, table("seen"), table()),
    )
    assert_matches_sql(
        table().read().drop("epoch_hour"),
        metric_plans.STREAM_HOST_MEMORY_SQL,
        data_dir(),
    )


def test_late_sample_updates_window_starting_in_previous_hour(spark, table, inbox):
    for timestamp, mib in (
        ("2024-05-31 09:59:30", 1),
        ("2024-05-31 10:00:30", 3),
        ("2024-05-31 10:00:30", 3),
    ):
        sample = ("n-1", "memory_tracking", None, None, utc(timestamp), mib * 2.0**20)
        create_local_df(spark, [sample], SCHEMAS["metric_samples"]).write.mode(
            "append"
        ).parquet(str(inbox))
        metrics.maintain_memory_windows(
            stream_parquet(spark, inbox, SCHEMAS["metric_samples"]),
            table("seen"),
            table(),
        )
    expected = [("09:58", 1, 1.0, 1.0), ("09:59", 2, 2.0, 3.0), ("10:00", 1, 3.0, 3.0)]
    assert_rows(
        table().read().drop("host", "epoch_hour"),
        [(utc(f"2024-05-31 {start}"), *stats) for start, *stats in expected],
    )


def test_log_consolidation_loads_each_row_once_despite_late_data(spark, table, inbox):
    log_df = read_table(spark, data_dir("sf0.001"), "query_log")
    cutoff = utc("2024-05-01")
    for batch_filter in ("query_id < '8'", "query_id >= '8'"):
        log_df.filter(batch_filter).write.mode("append").partitionBy(
            "hostname"
        ).parquet(str(inbox))
        query_log.consolidate_logs(inbox, cutoff, table())
    query_log.backfill_logs(inbox, cutoff, table())
    assert_rows(table().read().select(*log_df.columns), collect_rows(log_df))
    assert table().partitions() == {"202402", "202403", "202404", "202405"}


def test_fold_compacts_log_and_preserves_state(spark, table):
    def get_latest_records(df):
        return get_latest_per_key(df, ["id"], ["at"])

    state = LogBackedState(
        table().create("id int, at int"),
        get_latest_records,
        "SELECT id, max(at) FROM {log} GROUP BY id",
    )
    for batch_id, batch in enumerate(
        [[(1, 5), (1, 6)], [(1, 2), (2, 1)], [(2, 3)], [(3, 1)], [(3, 0)], [(4, 1)]]
    ):
        state.log.append(
            create_local_df(spark, batch, state.log.schema),
            WriterCheckpoint("s", batch_id),
        )
    before_df = state.read()
    assert (
        state.fold(),
        len(state.log.version().folders),
        state.log.version().marks,
    ) == (4, 1, {"s": 5})
    for result_df in (before_df, state.read(), state.log.read()):
        assert_rows(result_df, [(1, 6), (2, 3), (3, 1), (4, 1)])


def test_folder_count_stays_bounded_across_many_batches(spark, table, inbox, tmp_path):
    for offset in range(36):
        pq.write_table(
            make_arrow_table("topic_messages", [{"msg_offset": offset}], topic="t"),
            inbox / f"{offset}.parquet",
        )
    topics.drain_topic(
        FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES), "t", "group", [], table()
    )
    versions = [
        json.loads(path.read_text())
        for path in (tmp_path / "table" / "_versions").glob("*.json")
    ]
    assert max(len(version["folders"]) for version in versions) <= MIN_LOADS
    assert table().version().marks == {"group@t": 35}
    assert sorted(collect_values(table().read().select("msg_offset"))) == list(
        range(36)
    )


def test_land_changes_tolerates_out_of_range_timestamp(spark, table, inbox):
    message = {"msg_offset": 0, "msg_value": b'{"ts_ms":9000000000000000000}'}
    pq.write_table(
        make_arrow_table("topic_messages", [message], topic="t"), inbox / "0.parquet"
    )
    changes.land_changes(FileTopics(spark, inbox), "t", table())
    assert_rows(
        table().read().selectExpr("year(source_time)", "source_day"), [(294_247, None)]
    )


def test_replica_view_exposes_merged_state_and_is_read_only(
    spark, table, inbox, tmp_path, schema
):
    for offset, (image, row_id) in enumerate(
        [("after", "kept"), ("after", "deleted"), ("before", "deleted")]
    ):
        payload = json.dumps(
            {"source": {"table": "stock"}, "ts_ms": offset, image: {"id": row_id}}
        ).encode()
        message = {
            "topic": "t",
            "partition_id": 0,
            "msg_offset": offset,
            "msg_value": payload,
        }
        pq.write_table(
            make_arrow_table("topic_messages", [message]), inbox / f"{offset}.parquet"
        )
    view = Catalog(spark).table("replica", schema)
    changes.maintain_replica(
        FileTopics(spark, inbox, ONE_FILE_CHUNK_BYTES),
        "t",
        table(),
        table("bad"),
        view=view,
    )
    assert collect_values(commands.sql(spark, f"SELECT row_id FROM {view.name}")) == [
        "kept"
    ]
    commands.export(spark, view.name, tmp_path / "out", "csv")
    assert collect_values(read_export(spark, tmp_path / "out").select("row_id")) == [
        "kept"
    ]
    with pytest.raises(ReadOnlyTableError):
        view.truncate()


def test_daily_usage_rewrites_only_affected_partitions(spark, table, inbox):
    def ingest_batch(filename, *days):
        rows = [{"event_time": utc(f"2024-05-{day}")} for day in days]
        pq.write_table(
            make_arrow_table(
                "query_log", rows, user_name="u", event_type=1, read_bytes=1
            ),
            inbox / filename,
        )
        query_log.maintain_daily_usage(
            stream_parquet(spark, inbox, SCHEMAS["query_log"]), "UTC", table()
        )
        return get_input_files(table().read())

    files_before = ingest_batch("a.parquet", 10, 11)
    files_after = ingest_batch("b.parquet", 11)
    assert files_before[0] == files_after[0] and files_before[1] != files_after[1]
    assert collect_values(table().read().orderBy("local_date").select("queries")) == [
        1,
        2,
    ]
