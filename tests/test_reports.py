"""Report tests using small inputs and hand-computed expected results. Prompts and responses are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import get_query_registry
from tallyhouse.sources.raw_tables import table_path
from tests.support import make_arrow_table, assert_rows, utc

OLD, NEW = utc("2024-05-24"), utc("2024-05-31")

RELATION_NAME_FIELDS = {"database_name": "d", "schema_name": "s", "rel_name": "t"}


@pytest.fixture
def given(tmp_path):
    """Return a helper that writes a raw table from column names, row tuples and values common to all rows."""

    def write_raw_table(table, columns, *rows, **common_values):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            make_arrow_table(table, records, **common_values),
            table_path(tmp_path, table),
        )

    return write_raw_table


@pytest.fixture
def expect(spark, tmp_path):
    return lambda name, *rows: assert_rows(
        get_query_registry()[name](spark, str(tmp_path)), rows
    )


def test_session_activity(given, expect):
    xact_start = utc("2024-05-30 23:59:58.4995")
    given(
        "db_sessions",
        "pid datname session_state wait_event_type xact_start",
        (8, "main", "active", "Lock", xact_start),
        (7, "main", "active", "lock", xact_start),
        (6, "main", "active", None, None),
        (5, None, None, None, None),
        snapshot_id=1,
        snapshot_at=NEW,
    )
    expect(
        "session_activity",
        (1, "main", "active", 3, 1, 1500, 7),
        (1, None, None, 1, 0, None, None),
    )


def test_lock_holders(given, expect):
    relations = (10, "m", NEW), (11, "v", NEW), (12, "m", OLD)
    given(
        "catalog_relations",
        "rel_oid relkind exported_at",
        *relations,
        rel_name="stock_daily",
    )
    given(
        "db_sessions",
        "snapshot_id pid usename",
        (1, 1, "ann"),
        (1, 2, "bob"),
        (2, 1, "cy"),
    )
    given(
        "db_locks",
        "pid relation_oid",
        (1, 10),
        (1, 10),
        (2, 11),
        (2, 12),
        (3, 10),
        snapshot_id=1,
        is_granted=False,
    )
    expect("lock_holders", (1, 1, "ann", None, None))


def test_direct_dependents(given, expect):
    relations = (
        (1, "r", "a", "t"),
        (2, "f", "b", "t"),
        (3, "v", "a", "near"),
        (4, "m", "a", "far"),
    )
    given(
        "catalog_relations",
        "rel_oid relkind schema_name rel_name",
        *relations,
        exported_at=NEW,
    )
    given(
        "catalog_depends",
        "source_oid dependent_oid",
        (1, 3),
        (1, 3),
        (2, 3),
        (3, 4),
        (1, 2),
        (1, 99),
        deptype="a",
    )
    expect(
        "direct_dependents",
        (1, 3, "a", "t", "a", "near"),
        (2, 3, "b", "t", "a", "near"),
    )


def test_catalog_inventory(given, expect):
    given(
        "catalog_relations",
        "rel_oid exported_at rel_comment rel_columns rel_indexes",
        (
            1,
            NEW,
            "",
            [(1, "id", "key"), (2, "n", None)],
            [("z", 1), (None, 1), ("a", 1), ("a", 2)],
        ),
        (2, NEW, None, [], []),
        (3, OLD, None, [], []),
        **RELATION_NAME_FIELDS,
        relkind="r",
        owner_name="o",
    )
    expect(
        "catalog_inventory",
        (1, "d", "s", "t", "r", "o", "", 1, "id", "key", ["a", "a", "z"]),
        (1, "d", "s", "t", "r", "o", "", 2, "n", None, ["a", "a", "z"]),
        (2, "d", "s", "t", "r", "o", None, None, None, None, []),
    )


def test_latest_definitions(given, expect):
    given(
        "catalog_relations",
        "rel_oid exported_at relkind rel_name view_text",
        (9, OLD, "v", "kept", "first"),
        (1, NEW, "v", "kept", "lower oid"),
        (2, NEW, "m", "kept", None),
        (3, OLD, "v", "dropped", "gone"),
        (4, NEW, "r", "table", None),
        **RELATION_NAME_FIELDS,
    )
    expect(
        "latest_definitions",
        ("d", "s", "kept", 2, None, NEW, NEW),
        ("d", "s", "dropped", 3, "gone", OLD, NEW),
    )


def test_table_and_database_sizes(given, expect):
    given(
        "catalog_relations",
        "rel_oid exported_at relkind heap_bytes toast_bytes rel_indexes",
        (2, NEW, "r", 10_000, 239, [("i", 1), ("j", None)]),
        (1, NEW, "p", 10_240, None, []),
        (3, NEW, "v", None, None, []),
        (4, NEW, "m", 512, None, []),
        (1, OLD, "p", 20 * 2**20, None, []),
        **RELATION_NAME_FIELDS,
    )
    expect(
        "table_sizes",
        (1, "d", '"s"."t"', "10 kB", "0 bytes", "10 kB", 10_240, 1),
        (2, "d", '"s"."t"', "10239 bytes", "1 bytes", "10 kB", 10_240, 2),
        (3, "d", '"s"."t"', "0 bytes", "0 bytes", "0 bytes", 0, 3),
    )
    expect(
        "database_sizes", ("d", NEW, 20_992, "21 kB"), ("d", OLD, 20 * 2**20, "20 MB")
    )


def test_calendar_spine(given, expect):
    sunday = date(2024, 3, 31)
    monday = date(2024, 4, 1)
    last_day = date(2024, 5, 31)
    ranges = (
        ("A", sunday, monday),
        ("A", monday, monday),
        ("A", monday, sunday),
        ("A", None, last_day),
        (None, last_day, None),
    )
    given(
        "price_snapshots",
        "store_code valid_from valid_to",
        *ranges,
        snapshot_date=last_day,
    )
    monday_rows = [
        ("A", frequency, monday, 2) for frequency in ("day", "week", "month")
    ]
    expect(
        "calendar_spine",
        ("A", "day", sunday, 1),
        *monday_rows,
        (None, "day", last_day, 1),
    )


def test_metric_select(given, expect):
    start = utc("2024-05-31 23:58")
    end = utc("2024-06-01")
    expected = [
        ("olap2-1", "node_load5", start, 1.5),
        ("olap2-3", "memory_tracking", end, 2.0),
    ]
    given(
        "metric_samples",
        "host metric_name sample_time sample_value",
        *expected * 2,
        ("olap1-2", "node_load5", end, 1.0),
        ("olap2-1", "node_load1", end, 1.0),
        ("olap2-1", "node_load5", utc("2024-05-31 23:57:59.999"), 1.0),
        *(
            ("olap2-1", "node_load5", end, value)
            for value in (None, float("nan"), float("inf"))
        ),
    )
    expect("metric_select", *expected)


def test_query_cost_report(given, expect):
    given(
        "query_log",
        "event_type normalized_query_hash query_duration_ms memory_usage profile_events",
        (2, Decimal(1), 30, 5, [("CpuMillis", 4)]),
        (4, Decimal(1), 20, 9, []),
        (2, Decimal(10), 40, 1, [("CpuMillis", None)]),
        (2, Decimal(9), 40, 1, []),
        (2, Decimal(2), 39, 1, []),
        (1, Decimal(3), 99, 1, []),
        user_name="",
        read_bytes=100,
    )
    expect(
        "query_cost_report",
        ("", 1, Decimal(1), 2, 1, 50, 200, 4, 9),
        ("", 2, Decimal(9), 1, 0, 40, 100, 0, 1),
        ("", 3, Decimal(10), 1, 0, 40, 100, 0, 1),
    )


def test_model_usage_report(given, expect):
    given(
        "model_requests",
        "text_id received_at caller_id prompt model_name input_tokens",
        (9, utc("2024-04-30 23:59"), "a", "hello", "m", 3),
        (1, NEW, "b", "hello", "m", 4),
        (2, NEW, "b", "Hello", "m", None),
        (3, NEW, "b", "hello", None, 50),
        (4, NEW, "b", None, "m", 1),
        (5, NEW, "b", None, "m", 1),
        endpoint="prompt",
    )
    expect(
        "model_usage_report",
        ("a", "m", date(2024, 4, 1), 1, 3, 0, 0),
        ("b", "m", date(2024, 5, 1), 4, 6, 0, 1),
    )


def test_review_aspect_report(given, expect):
    def make_response(*tags, classify="neutral"):
        attributes = [
            dict(zip(("attribute", "tonality"), tag.split(), strict=True))
            for tag in tags
        ]
        return json.dumps({"classify": classify, "attributes": attributes})

    responses = [
        make_response(
            "speed negative", "speed negative", "speed positive", "parking negative"
        ),
        make_response("speed positive", "prices Neutral"),
        make_response("speed positive"),
        make_response("speed neutral", classify=None),
    ]
    given(
        "model_requests",
        "text_id response",
        *enumerate(responses),
        endpoint="classify",
        received_at=NEW,
    )
    expect("review_aspect_report", (date(2024, 5, 1), "speed", 3, 1, 0, 0.25))


def test_cross_system_key_join(given, expect):
    refs = [bytes([byte]) * 16 for byte in (0xAA, 0xBB, 0xCC)]
    guids = ["-".join(letter * size for size in (8, 4, 4, 4, 12)) for letter in "abc"]
    given(
        "price_snapshots",
        "product_id product_ref",
        *enumerate(refs),
        (0, refs[0]),
        snapshot_date=NEW.date(),
    )
    events = [
        {"ts_ms": 2, "after": {"id": guids[0].upper(), "name": "new"}},
        {"ts_ms": 1, "after": {"id": guids[0], "name": "late", "category": "old"}},
        {"ts_ms": 1, "after": {"id": guids[1], "name": "gone"}},
        {"ts_ms": 1, "before": {"id": guids[1], "name": "gone"}},
        {"ts_ms": 1, "after": {"id": guids[2]}, "source": {"table": "partners"}},
    ]
    payloads = (
        json.dumps({"source": {"table": "products"}} | event).encode()
        for event in events
    )
    given(
        "topic_messages",
        "msg_offset msg_value",
        *enumerate(payloads),
        topic="erp.cdc",
        partition_id=0,
    )
    expect(
        "cross_system_key_join",
        (0, refs[0], guids[0], 2, "matched", "new", None),
        (1, refs[1], guids[1], 1, "deleted", None, None),
        (2, refs[2], guids[2], 1, "unknown", None, None),
    )


def test_nested_directory_groups(given, expect):
    given(
        "directory_entries",
        "dn attrs",
        (
            "CN=Ann",
            [
                ("objectClass", ["top", "Person"]),
                ("memberOf", ["CN=Склад", None, "cn=склад"]),
            ],
        ),
        ("CN=Bob", [("objectClass", ["person"])]),
        ("cn=СКЛАД", [("memberOf", ["CN=All"])]),
        ("CN=All", [("memberOf", ["CN=Склад", "CN=Unlisted"])]),
    )
    expect(
        "nested_directory_groups",
        ("CN=Ann", "cn=склад", 1),
        ("CN=Ann", "cn=all", 2),
        ("CN=Ann", "cn=unlisted", 3),
    )
