"""Tests for every job that reads JSON, using input that exceeds Spark's parser limits. All payloads are synthetic."""

import json
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import map_entries, unix_millis

from tallyhouse.functions import json_tokens
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import changes, metrics, reviews
from tallyhouse.operators.flatten import flatten_documents, flatten_schemaless_documents
from tallyhouse.operators.messages import JsonField
from tallyhouse.sources.topics import FileTopics
from tallyhouse.streaming.topics import drain_topic
from tests.support import make_arrow_table, assert_rows, make_raw_df

OVERSIZED_JSON = [
    "[" * 1_000 + "1.50" + "]" * 1_000,
    '{"k":[' * 20_000 + '"x"' + "]}" * 20_000,
    "-" + "1" * 1_001,
    "0.0" + "3" * 1_500 + "e+01",
    '{"' + "n" * 50_001 + '":[1.50,' + "7" * 1_001 + "]}",
]
MALFORMED_JSON = [
    "{" + "[" * 1_000 + "oops" + "]" * 1_000 + "}",
    '{"a":' + "[" * 1_100 + "]" * 1_099 + "}}",
    '{"a":0' + "1" * 1_001 + "}",
    '{"a":' + "1" * 1_001 + "} x",
]


def as_messages(texts):
    return [
        {"msg_offset": offset, "msg_value": text.encode(), "topic": "t"}
        for offset, text in enumerate(texts)
    ]


@given(
    st.lists(
        st.sampled_from(
            [*'{}[]",:.-+e01 \n\\', '"k"', '"k":', "{}", "[]", "true", "null", "NaN"]
        ),
        max_size=9,
    )
)
def test_fallback_parser_matches_stdlib_json(tokens):
    def try_parse(parse, text):
        try:
            return parse(text)
        except ValueError:
            return ValueError

    for text in (
        "".join(tokens),
        '{"a":[1,{"b":' + "".join(tokens) + '}],"a":[[],{}]}',
    ):
        expected = try_parse(
            lambda raw: json.loads(
                raw, parse_int=str, parse_float=str, parse_constant=int
            ),
            text,
        )
        assert try_parse(json_tokens.read_value, text) == expected


@pytest.mark.parametrize(
    "number", ["9" * 1_001, f"-0.{25:0902}e903", "0." + "0" * 999, f"1e{2:01000}"]
)
def test_shortened_number_parses_to_same_double(number):
    shortened, parts = json_tokens.replace_oversized_parts(number, "4" * 31)
    assert len(shortened) < 500 and float(shortened) == float(number)
    assert re.fullmatch(
        json_tokens.placeholder_pattern("4" * 31), shortened
    ) and parts == [(number, None)]


def test_cdc_parsing_preserves_oversized_fields_and_flags_malformed_messages(spark):
    long_value = "x" * 20_000_001
    long_key = "n" * 50_001
    images = [
        *(f'"a":{value}' for value in OVERSIZED_JSON),
        f'"a":"\\n{long_value}"',
        f'"{long_key}":1,"{long_key}":2',
    ]
    payloads = [
        f'{{"source":{{"table":"stock"}},"after":{{"id":"7",{image}}}}}'
        for image in images
    ]
    fields = [
        *(("a", value) for value in OVERSIZED_JSON),
        ("a", f"\n{long_value}"),
        (long_key, "2"),
    ]
    parsed_df = changes.parse_changes(
        make_raw_df(spark, "topic_messages", as_messages(payloads + MALFORMED_JSON))
    )
    expected = [(True, "stock", "7", [("id", "7"), field]) for field in fields]
    actual_df = parsed_df.select(
        "is_object", "source_table", "row_id", map_entries("after")
    )
    assert_rows(actual_df, expected + [(False, None, None, None)] * len(MALFORMED_JSON))


def test_overflowing_timestamp_is_clamped_to_maximum(spark):
    times = [
        "9" * 18,
        "9" * 20,
        "9" * 1_001,
        f'"{"9" * 20}"',
        "9" * 20 + ".5",
        "-" + "9" * 20,
    ]
    landing_df = changes.build_landing_rows(
        make_raw_df(
            spark, "topic_messages", as_messages(f'{{"ts_ms":{t}}}' for t in times)
        )
    )
    assert_rows(
        landing_df.select("msg_offset", unix_millis("source_time")),
        enumerate([2**63 // 1000] * 3 + [0] * 3),
    )


def test_stream_tolerates_oversized_and_malformed_messages(spark, table, tmp_path):
    payloads = [f'{{"job":"j","other":{value}}}' for value in OVERSIZED_JSON]
    pq.write_table(
        make_arrow_table(
            "topic_messages",
            as_messages([*payloads, *MALFORMED_JSON, OVERSIZED_JSON[0]]),
        ),
        tmp_path / "m.parquet",
    )
    fields = [JsonField("job", "$.job"), JsonField("other", "$.other")]
    drain_topic(
        FileTopics(spark, tmp_path / "m.parquet"), "t", "group", fields, table()
    )
    expected = [("ok", "j", None)] * len(payloads) + [("malformed", None, None)] * (
        len(MALFORMED_JSON) + 1
    )
    assert_rows(table().read().select("status", "job", "other"), expected)


def test_flattens_oversized_json_with_and_without_schema(spark):
    payloads = [
        f'{{"a":[{value}],"x":{OVERSIZED_JSON[3]}}}' for value in OVERSIZED_JSON
    ] + [f'{{"a":{OVERSIZED_JSON[2]}}}']
    documents_df = create_local_df(
        spark, enumerate(payloads + MALFORMED_JSON), "n int, body string"
    )
    flattened_df, rejected_df = flatten_documents(
        documents_df, "body", "a array<string>, x double"
    )
    assert_rows(flattened_df, [(value, 1 / 3) for value in OVERSIZED_JSON])
    assert_rows(
        rejected_df.select("problem"),
        [("does not fit the shape",)] + [("not a JSON object",)] * len(MALFORMED_JSON),
    )

    flattened_df, rejected_df = flatten_schemaless_documents(
        documents_df, "body", ["n"]
    )
    assert_rows(
        flattened_df.filter("n < 2").selectExpr("fields[0]"),
        [(("a", "1.50"),), (("a" + ".k" * 20_000, "x"),)],
    )
    assert_rows(rejected_df.select("body"), zip(MALFORMED_JSON))


def test_parses_oversized_model_and_metric_responses(spark):
    fields = '"classify":"neutral","attributes":[],"status":"success","data":{"result":[{"values":[[1,"2"]]}]}'
    payloads = [f'{{"other":{OVERSIZED_JSON[1]},{fields}}}', MALFORMED_JSON[0]]
    responses_df = make_raw_df(
        spark,
        "model_requests",
        [{"text_id": n, "response": text} for n, text in enumerate(payloads)],
    )
    tags_df = reviews.explode_response_tags(responses_df).select("status", "classify")
    assert_rows(tags_df, [("ok", "neutral"), ("bad_response", None)])
    files = [
        {"object_key": str(n), "content": text.encode()}
        for n, text in enumerate(payloads)
    ]
    objects_df = make_raw_df(spark, "bucket_objects", files)
    assert_rows(
        metrics.extract_response_samples(objects_df).select("object_key", "metric"),
        [("0", 2.0)],
    )
    assert_rows(metrics.find_response_errors(objects_df), [("1", "unreadable", None)])
