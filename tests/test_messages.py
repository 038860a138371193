"""Tests for message publishing, parsing and change data capture (CDC). Malformed payloads are synthetic."""

import json
import random
import uuid
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, map_entries, unix_millis

from tallyhouse.errors import DeliveryError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.functions.times import EPOCH, MAX_EPOCH_MILLIS
from tallyhouse.operators import changes, messages, runs
from tallyhouse.operators.conform import Target
from tallyhouse.plans.messages import FAILURE_NOTICES_WITHOUT_KEYS_SQL, topic_publish
from tallyhouse.sources.kafka import from_kafka_records, to_kafka_records
from tallyhouse.sources.topics import FileTopics, TableSink
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    inject_task_failure,
    plan_of,
    make_raw_df,
    collect_rows,
    utc,
    collect_values,
)


def feed(spark, *values, offsets=None):
    encoded = (
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    )
    offset_value_pairs = zip(offsets or range(len(values)), encoded, strict=True)
    rows = [
        {"msg_offset": offset, "msg_value": value}
        for offset, value in offset_value_pairs
    ]
    return make_raw_df(
        spark, "topic_messages", rows, topic="t", partition_id=0, broker_time=EPOCH
    )


def event(ts_ms=1000, **images):
    return {"source": {"table": "stock"}, "ts_ms": ts_ms, **images}


def test_serializes_rows_as_keyed_json_messages(spark):
    row = (
        7,
        None,
        Decimal("1.50"),
        utc("2024-03-10 02:30:00.9"),
        date(2024, 1, 2),
        'ё "📦"',
    )
    df = create_local_df(
        spark,
        [row],
        "id int, store string, price decimal(5,2), at timestamp, day date, note string",
    )
    field_mapping = {
        "store": "shop",
        "price": "price",
        "at": "at",
        "day": "day",
        "note": "note",
    }
    messages_df = messages.to_messages(
        df,
        messages.MessageLayout("t", field_mapping, ["id", "store"], {"id": "origin"}),
    )
    value = '{"shop":null,"price":"1.50","at":"2024-03-10 02:30:00.900000+00:00","day":"2024-01-02",'
    value += '"note":"ё \\"📦\\""}'
    assert_rows(messages_df, [("t", b"7;None", value.encode(), [("origin", b"7")])])
    kafka_df = to_kafka_records(messages_df).selectExpr(
        "*", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    assert from_kafka_records(kafka_df).dtypes == feed(spark).dtypes


def test_failure_notices_get_distinct_generated_keys(spark):
    notices_df = topic_publish(spark, data_dir())
    assert_matches_sql(
        notices_df.drop("msg_key"), FAILURE_NOTICES_WITHOUT_KEYS_SQL, data_dir()
    )
    keys = collect_values(notices_df.select("msg_key"))
    assert sorted({str(uuid.UUID(key)) for key in keys}) == sorted(keys)


def test_undeliverable_messages_are_reported(spark, table):
    df = create_local_df(
        spark,
        [("ok", "a"), ("bad name", "b"), (None, "c"), ("ok", "d" * 99)],
        "to string, t string",
    )
    outgoing_df = messages.to_messages(
        df, messages.MessageLayout(col("to"), {"t": "t"})
    )
    sink = TableSink(table())
    with pytest.raises(DeliveryError, match="2 messages"):
        messages.publish(outgoing_df, sink)
    assert not table().exists()
    assert messages.publish(outgoing_df, sink, table("undelivered"), max_bytes=50) == (
        1,
        3,
    )
    assert collect_values(table().read().select("msg_value")) == [b'{"t":"a"}']

    class FailingSink:
        def send(self, batch):
            return inject_task_failure(batch).count()

    with pytest.raises(DeliveryError, match="the sink failed"):
        messages.publish(outgoing_df.filter("topic = 'ok'"), FailingSink())


def test_latest_message_time_uses_highest_offset(spark, tmp_path):
    times = {0: utc("2024-05-09"), 1: utc("2024-05-02")}
    rows = [
        {"msg_offset": offset, "broker_time": time} for offset, time in times.items()
    ]
    make_raw_df(spark, "topic_messages", rows, topic="t", partition_id=0).write.parquet(
        str(tmp_path / "held")
    )
    source = FileTopics(spark, tmp_path / "held")
    latest_df = messages.get_latest_message_times(
        source, utc("2024-06-01"), ["t", "quiet"]
    )
    assert_rows(latest_df, [("t", times[1], False), ("quiet", utc("2024-05-30"), True)])


def test_detects_out_of_order_timestamps_across_offset_buckets(spark, many_tasks):
    rng = random.Random(1)
    days = [utc(f"2024-05-0{day}") for day in range(1, 5)]
    offsets = sorted({*rng.sample(range(2_000_000), 60), 65_535, 65_536})
    rows = [
        {"msg_offset": offset, "broker_time": rng.choice(days), "msg_value": b""}
        for offset in offsets
    ]
    out_of_order_count = sum(
        curr["broker_time"] < prev["broker_time"] for prev, curr in pairwise(rows)
    )
    health_df = messages.compute_partition_health(
        make_raw_df(spark, "topic_messages", rows + rows[:5], topic="t", partition_id=0)
    )
    missing_count = offsets[-1] - offsets[0] + 1 - len(offsets)
    assert_rows(
        health_df,
        [
            (
                "t",
                0,
                len(offsets),
                5,
                offsets[0],
                offsets[-1],
                missing_count,
                0,
                out_of_order_count,
            )
        ],
    )


def test_backfill_is_latest_by_start_date_but_not_by_execution_date(spark):
    def make_run(run_id, logical_day, start_day):
        logical_date, start_date = (
            day and f"2024-05-{day}T00:00:00Z" for day in (logical_day, start_day)
        )
        return {
            "job": "j",
            "run_id": run_id,
            "execution_date": logical_date,
            "start_date": start_date,
        }

    runs_df = runs.parse_runs(
        feed(
            spark,
            make_run("a", 20, 21),
            make_run("b", 10, 22),
            make_run("c", 23, None),
            make_run(4, 25, 26),
            b"{",
        )
    )
    assert_rows(
        runs.get_latest_runs(runs_df),
        [("j", "b", utc("2024-05-22"), utc("2024-05-10"), utc("2024-05-23"))],
    )
    assert collect_values(
        runs.get_latest_runs(runs_df, by="execution_date").select("run_id")
    ) == ["c"]


def test_landing_keeps_all_messages_and_defaults_invalid_fields(spark):
    defaults = ("", (), (), EPOCH)
    source_time = utc("1970-01-01 00:00:01.5")
    cases = [
        (
            event(1500, after={"b": 1, "a": None}),
            ("stock", (("b", "1"), ("a", None)), (), source_time, False),
        ),
        (
            {
                "source": {"table": 5},
                "ts_ms": "1500",
                "after": '{"a":1}',
                "before": [{"a": 1}],
            },
            (*defaults, False),
        ),
        ({"source": "stock", "ts_ms": -1}, (*defaults, False)),
        ({"ts_ms": 1.5}, (*defaults, False)),
        (None, (*defaults, False)),
        *(
            (value, (*defaults, True))
            for value in (b"", b"null", b"[]", b'{"a":"\xff"}', b'{"after":{"a":1},"ts')
        ),
        (b'{"after":{"a":1}} x', (*defaults, True)),
    ]
    landing_df = changes.build_landing_rows(
        feed(spark, *(value for value, _ in cases))
    ).orderBy("msg_offset")
    assert [row[4:] for row in collect_rows(landing_df)] == [
        expected for _, expected in cases
    ]


def test_malformed_flag_matches_strict_parser_on_fuzzed_payloads(spark):
    def is_malformed(text):
        try:
            return not isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return True

    valid_json = '{"before":null,"after":{"id":"a\\n","n":-10,"x":[1.50e1,{}]},"source":{"table":"t"},"ts_ms":1}'
    rng, payloads = random.Random(6), []
    for _ in range(4000):
        position = rng.randrange(len(valid_json) + 1)
        mutation = "".join(
            rng.choices(
                [*'{}[]",:.-+e0 \t\n\\/', "NaN", "true", '"k":'], k=rng.randrange(3)
            )
        )
        payloads.append(
            valid_json[:position] + mutation + valid_json[position + rng.randrange(3) :]
        )
    landing_df = changes.build_landing_rows(
        feed(spark, *(payload.encode() for payload in payloads))
    )
    flags = collect_rows(landing_df.select("msg_offset", "malformed"))
    assert not [
        payloads[offset]
        for offset, malformed in flags
        if malformed != is_malformed(payloads[offset])
    ]


def test_source_table_filter_matches_json_escaped_names(spark):
    values = [
        event(),
        rb'{"source":{"table":"\u0073tock"}}',
        {"source": {"table": "other"}, "note": "stock"},
    ]
    assert collect_values(
        changes.parse_changes(feed(spark, *values), "stock").select("msg_offset")
    ) == [0, 1]


def test_only_string_ids_identify_a_row(spark):
    ids = ["7", 7, "true", True, "[1]", [1], "1.5", 1.5, "7a", None]
    parsed_df = changes.parse_changes(
        feed(
            spark, *(event(before={"id": "old"}, after={"id": value}) for value in ids)
        )
    )
    assert_rows(
        parsed_df.select("row_id"),
        [(value if isinstance(value, str) else None,) for value in ids],
    )


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    feed(spark, event()).write.parquet(str(tmp_path / "feed"))
    events_df = changes.row_events(
        changes.parse_changes(spark.read.parquet(str(tmp_path / "feed")))
    )
    filters = [
        line for line in plan_of(events_df).splitlines() if line.startswith("Condition")
    ]
    assert filters and not [
        line for line in filters if "parseJson" in line or "from_json" in line
    ]


def test_hot_key_versions_are_numbered_across_tasks(spark, many_tasks):
    rng = random.Random(2)
    ids = ["hot"] * 8 + list("abc")
    expected = []
    history = [
        (rng.choice(ids), rng.randint(0, 9), offset, rng.random() < 0.3)
        for offset in range(400)
    ]
    for row_id in set(ids):
        row_history, version = (
            sorted(entry for entry in history if entry[0] == row_id),
            0,
        )
        times = [
            utc(f"1970-01-01 00:00:0{second}") for _, second, _, _ in row_history
        ] + [None]
        for position, (_, _, offset, is_delete) in enumerate(row_history):
            if not is_delete:
                version += 1
                image = [("id", row_id), ("n", str(offset))]
                expected.append(
                    ("stock", row_id, version, *times[position : position + 2], image)
                )
    delivered = history + history[:50]
    values = [
        event(s * 1000, **{"before" if is_delete else "after": {"n": n, "id": key}})
        for key, s, n, is_delete in delivered
    ]
    parsed_df = changes.parse_changes(
        feed(spark, *values, offsets=[entry[2] for entry in delivered])
    )
    assert_rows(changes.build_row_versions(changes.row_events(parsed_df)), expected)


def test_column_changes_compare_as_strings_and_treat_null_as_present(spark):
    update = event(
        before={"same": 7, "null": None, "old": None},
        after={"same": "7", "null": "", "new": None},
    )
    parsed_df = changes.parse_changes(
        feed(spark, update, update, event(after={"same": 1}), offsets=[0, 0, 1])
    )
    expected = [
        ("same", 1, 0, 0, 0),
        ("null", 1, 0, 0, 1),
        ("old", 1, 0, 1, 0),
        ("new", 1, 1, 0, 0),
    ]
    assert_rows(changes.count_column_changes(parsed_df).drop("source_table"), expected)


def test_reports_columns_that_fail_to_cast(spark):
    images = [
        b'{"qty":3,"cost":12.50}',
        b'{"qty":"","cost":12.500}',
        b'{"qty":null}',
        b'{"qty":1.0,"cost":1e1}',
    ]
    parsed_df = changes.parse_changes(
        feed(spark, *(b'{"source":{"table":"stock"},"after":%s}' % i for i in images))
    )
    mapping = [Target("quantity", "qty", "int"), Target("cost", "cost", "decimal(5,2)")]
    failed_columns = ["cost", "quantity"]
    expected = [
        (0, 3, Decimal("12.50"), []),
        (1, None, None, failed_columns),
        (2, None, None, []),
        (3, None, None, failed_columns),
    ]
    assert_rows(
        changes.extract_typed_after_images(parsed_df, mapping).drop(
            "topic", "partition_id"
        ),
        expected,
    )


def test_both_parsers_keep_last_value_of_duplicate_json_keys(spark):
    value = b'{"job":"a","x":1,"x":1,"job":"j","after":{"id":"old","n":-0,"id":"new"},"ts_ms":-0}'
    parsed_df = messages.parse_values(
        feed(spark, value), [messages.JsonField("job", "$.job")]
    )
    assert_rows(parsed_df.select("status", "job"), [("ok", "j")])
    changes_df = changes.parse_changes(feed(spark, value)).select(
        "row_id", "ts_ms", map_entries("after")
    )
    assert_rows(changes_df, [("new", 0, [("id", "new"), ("n", "-0")])])


def test_json_injection_into_parser_wrapper_is_flagged_as_malformed(spark):
    payloads = (
        b'{"a":1}],"documents":[{"after":{"id":"z"}}',
        b'{"a":1},"\\ufdd0"',
        b'{"a":1},{"\\ufdd0":true}',
    )
    assert_rows(
        changes.build_landing_rows(feed(spark, *payloads)).select(
            "malformed", "data_update"
        ),
        [(True, [])] * 3,
    )


def test_validity_intervals_do_not_overlap_for_microsecond_and_nanosecond_timestamps(
    spark,
):
    times = [1716 * 10**9, 1716 * 10**12, 1716 * 10**15]
    messages_df = feed(spark, *(event(time, after={"id": "a"}) for time in times))
    versions_df = changes.build_row_versions(
        changes.row_events(changes.parse_changes(messages_df))
    )
    clamped = [*times[:2], MAX_EPOCH_MILLIS]
    assert_rows(
        versions_df.select(unix_millis("valid_from"), unix_millis("valid_to")),
        pairwise([*clamped, None]),
    )
    assert_rows(
        changes.build_landing_rows(messages_df).select(unix_millis("source_time")),
        zip(clamped),
    )


def test_incremental_publish_sends_only_rows_after_topic_watermark(spark, table):
    timestamps = [
        "2024-05-08",
        "2024-05-08 00:00:00.000001",
        "2024-05-10",
        "2024-05-10 00:00:00.5",
        "2024-05-12",
    ]
    readings = [1.0, float("nan"), float("-inf"), 2.5, 3.0]
    df = create_local_df(
        spark,
        zip(map(utc, timestamps), readings, strict=True),
        "at timestamp, v double",
    )
    layout = messages.MessageLayout("t", {"at": "at", "v": "v"})
    sink = TableSink(table())
    sent_counts = [
        messages.publish_new_rows(df, "at", layout, sink, utc(f"2024-05-{day}")).sent
        for day in (10, 11, 11)
    ]
    assert sent_counts == [2, 1, 0]
    expected = [
        (utc("2024-05-10"), b'{"at":"2024-05-08 00:00:00.000001+00:00","v":null}'),
        (utc("2024-05-10"), b'{"at":"2024-05-10 00:00:00+00:00","v":null}'),
        (utc("2024-05-11"), b'{"at":"2024-05-10 00:00:00.500000+00:00","v":2.5}'),
    ]
    assert_rows(table().read().select("broker_time", "msg_value"), expected)
