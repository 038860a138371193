import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import map_entries, unix_millis

from tallyhouse.functions import json_text, times
from tallyhouse.functions.casts import NumberFormat, strict_cast
from tallyhouse.functions.columns import parse_data_type, create_local_df
from tallyhouse.functions.sizes import pretty_size
from tests.support import utc, collect_values


def apply(spark, data_type, inputs, column_fn):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    # Without the coalesce the optimizer would evaluate the expression itself, bypassing generated code.
    return collect_values(df.coalesce(1).select(column_fn("x")))


def assert_cases(spark, data_type, column_fn, cases):
    assert (
        dict(zip(cases, apply(spark, data_type, cases, column_fn), strict=True))
        == cases
    )


def test_pretty_size_switches_unit_at_10240_and_rounds_half_up(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10751: "10 kB",
        10752: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        2**63 - 1: "8388608 TB",
        -10752: "-11 kB",
        None: None,
    }
    assert_cases(spark, "bigint", pretty_size, cases)


@pytest.mark.parametrize(
    ("kind", "numbers", "good", "bad"),
    [
        (
            "int",
            NumberFormat.CANONICAL,
            {"-07": -7, "2147483647": 2**31 - 1},
            ["+1", "1.0", " 1", "1\n", "2147483648", ""],
        ),
        ("int", NumberFormat.EXACT, {"+1": 1}, ["1.0", "1e2", "١"]),
        (
            "int",
            NumberFormat.ROUNDED,
            {"5.0": 5, "1.5E2": 150},
            ["5.5", "3e9", "1e999"],
        ),
        (
            "decimal(5,2)",
            NumberFormat.CANONICAL,
            {"-1.5": Decimal("-1.50")},
            ["1.500", "1.", ".5", "1,5", "1000"],
        ),
        (
            "decimal(5,2)",
            NumberFormat.EXACT,
            {"1.500": Decimal("1.50"), ".5": Decimal("0.50")},
            ["1.501", ".", "1e1"],
        ),
        (
            "decimal(5,2)",
            NumberFormat.ROUNDED,
            {"1.005": Decimal("1.01"), "1E1": Decimal("10.00")},
            ["999.995", "NaN"],
        ),
        (
            "date",
            NumberFormat.EXACT,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
        ("boolean", NumberFormat.EXACT, {"TRUE": True}, ["yes", "1"]),
        (
            "timestamp",
            NumberFormat.EXACT,
            {"2024-03-10 02:30:00": utc("2024-03-10 02:30")},
            ["2024-03-10"],
        ),
    ],
)
def test_strict_casts(spark, kind, numbers, good, bad):
    assert_cases(
        spark,
        "string",
        lambda x: strict_cast(x, kind, numbers),
        good | dict.fromkeys(bad),
    )


def test_parse_instant_requires_utc_offset(spark):
    valid_cases = {
        "2024-05-20T03:00:00Z": utc("2024-05-20 03:00"),
        "2024-05-20T13:00+10:00": utc("2024-05-20 03:00"),
        "2024-05-20T03:00:00.25-0130": utc("2024-05-20 04:30:00.25"),
    }
    invalid_cases = dict.fromkeys(
        ["2024-05-20T03:00:00", "2024-05-20", "2024-02-30T00:00:00Z", "soon"]
    )
    assert_cases(spark, "string", times.parse_instant, valid_cases | invalid_cases)


def test_local_times_ignore_dst_gap_in_session_time_zone(spark):
    timestamp = utc("2024-03-09 16:30:00.999")
    assert_cases(
        spark,
        "timestamp",
        lambda x: times.format_local_time(x, "Asia/Vladivostok"),
        {timestamp: "2024-03-10 02:30:00"},
    )
    round_tripped = apply(
        spark,
        "timestamp",
        [timestamp],
        lambda x: times.from_local_timestamp(times.to_local_timestamp(x)),
    )
    assert round_tripped == [timestamp]


def test_from_epoch_millis_clamps_to_timestamp_range(spark):
    cases = {
        1500: 1500,
        1716 * 10**12: 1716 * 10**12,
        2**63 - 1: times.MAX_EPOCH_MILLIS,
        None: None,
    }
    assert_cases(
        spark, "bigint", lambda x: unix_millis(times.from_epoch_millis(x)), cases
    )


def test_subtract_months_clamps_to_month_end():
    assert times.subtract_months(date(2024, 5, 31), 3) == date(2024, 2, 29)
    assert times.subtract_months(date(2024, 1, 15), 13) == date(2022, 12, 15)


def test_is_object_accepts_only_complete_strict_json_objects(spark):
    # The malformed documents are synthetic test data.
    invalid_docs = [
        '{"a":1} x',
        '{"a":1},{}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":',
        "[]",
        "",
    ]
    cases = {
        ' {"a":1}\n': True,
        "{}": True,
        '"{}"': False,
        "null": False,
        None: False,
    } | dict.fromkeys(invalid_docs, False)
    assert_cases(
        spark,
        "string",
        lambda x: json_text.is_object(json_text.parse_document(x)),
        cases,
    )


def test_json_getters_do_not_coerce_types(spark):
    documents = [
        '{"a":"7"}',
        '{"a":7}',
        '{"a":7.0}',
        '{"a":null}',
        '{"a":["7"]}',
        '{"a":99999999999999999999}',
    ]
    strings = apply(
        spark,
        "string",
        documents,
        lambda x: json_text.get_string(json_text.parse_document(x), "$.a"),
    )
    integers = apply(
        spark,
        "string",
        documents,
        lambda x: json_text.get_integer(json_text.parse_document(x), "$.a"),
    )
    assert strings == ["7", None, None, None, None, None]
    assert integers == [None, 7, None, None, None, None]


def test_parsed_maps_preserve_key_order_and_number_formatting(spark):
    note = 'ratio: 1.50, "x": 2.0\\' * 2000
    document = f'{{"row": {{"z": 12.50, "n": null, "note": {json.dumps(note)}, "e": -1E3, "in": [1.0,{{"b":true}}]}}}}'
    expected = (
        ("z", "12.50"),
        ("n", None),
        ("note", note),
        ("e", "-1E3"),
        ("in", '[1.0,{"b":true}]'),
    )
    cases = {document: expected, '{"row": 5}': None, '{"row": {}}': ()}
    schema = parse_data_type("row map<string,string>")
    assert_cases(
        spark,
        "string",
        lambda x: map_entries(
            json_text.parse_with_schema(x, schema, lenient=True)["row"]
        ),
        cases,
    )
