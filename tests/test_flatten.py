"""Test JSON flattening against recursive reference implementations. Malformed documents are synthetic test data."""

import json
from itertools import product

import pytest

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.flatten import flatten_documents, flatten_schemaless_documents
from tests.support import assert_rows, data_dir, read_sample_rows

ORDER_SCHEMA = {
    "order_no": str,
    "buyer": {"segment": str, "address": {"city": str, "zip": str}},
    "items": [
        {
            "product": str,
            "qty": int,
            "attributes": [{"color": str, "size": str, "volume": int}],
        }
    ],
    "tags": [str],
}


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def cross_join_rows(row_sets):
    return [sum(combination, ()) for combination in product(*row_sets)]


def flatten_with_schema(value, schema):
    if schema is str:
        return [(as_text(value),)]
    if value is not None and type(value) is not (
        int if schema is int else type(schema)
    ):
        raise TypeError
    if isinstance(schema, dict):
        return cross_join_rows(
            flatten_with_schema((value or {}).get(name), field_schema)
            for name, field_schema in schema.items()
        )
    return (
        [(value,)]
        if schema is int
        else [
            row
            for item in value or [None]
            for row in flatten_with_schema(item, schema[0])
        ]
    )


def flatten_schemaless(value, path=()):
    if isinstance(value, dict):
        return cross_join_rows(
            flatten_schemaless(field_value, (*path, name))
            for name, field_value in value.items()
        )
    if isinstance(value, list):
        return [
            record for item in value for record in flatten_schemaless(item, path)
        ] or [()]
    return [((".".join(path), as_text(value)),)]


@pytest.fixture(scope="module")
def sample_orders():
    """Map each (partition, offset) to its parsed order, or to False if the message is not a JSON object."""
    documents = {}
    for row in read_sample_rows(data_dir("sf0.1"), "topic_messages"):
        if row["topic"] == "shop.orders" and row["msg_value"] is not None:
            try:
                document = json.loads(row["msg_value"].decode())
            except ValueError:
                document = None
            documents[row["partition_id"], row["msg_offset"]] = (
                isinstance(document, dict) and document
            )
    return documents


def texts(spark, *documents):
    return create_local_df(spark, enumerate(documents), "n int, body string")


def test_parse_once_shares_one_scan_between_valid_and_rejected_rows(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = texts(spark, '{"a":[1,2]}', '{"a":"x"}', "[", None)
    instrumented_df = documents_df.mapInArrow(count_rows, documents_df.schema)
    valid_df, rejected_df = flatten_documents(
        instrumented_df, "body", "a array<bigint>", ["n"], parse_once=True
    )
    assert_rows(valid_df, [(0, 1), (0, 2)])
    assert_rows(
        rejected_df,
        [(1, '{"a":"x"}', "does not fit the shape"), (2, "[", "not a JSON object")],
    )
    assert rows_read.value == 4


def test_keeps_rows_with_empty_fields_and_rejects_invalid_documents(spark):
    valid_docs = [
        '{"a":[[1,1],[]],"b":{"c":["x",1.50]}}',
        '{"a":[null],"b":null,"other":1}',
        "{}",
    ]
    mismatched_docs = [
        '{"a":[1]}',
        '{"a":[["1"]]}',
        '{"a":[[1.0]]}',
        '{"a":""}',
        '{"b":[]}',
        '{"b":{"c":"x"}}',
    ]
    malformed_docs = [
        "[{}]",
        "null",
        "",
        "{} {}",
        "{},{}",
        '{}],"x":[0',
        '{"a":[[1]],',
        "{'a':[]}",
    ]
    documents_df = texts(spark, *valid_docs, *mismatched_docs, *malformed_docs, None)
    valid_df, rejected_df = flatten_documents(
        documents_df,
        "body",
        "a array<array<bigint>>, b struct<c: array<string>>",
        ["n"],
    )
    assert valid_df.columns == ["n", "a", "b.c"]
    assert_rows(
        valid_df,
        [*product([0], [1, 1, None], ["x", "1.50"]), (1, None, None), (2, None, None)],
    )
    expected_errors = dict.fromkeys(
        mismatched_docs, "does not fit the shape"
    ) | dict.fromkeys(malformed_docs, "not a JSON object")
    assert_rows(rejected_df.drop("n"), expected_errors.items())


def test_fractional_numbers_parse_as_double_or_string_per_schema(spark):
    valid_df, _ = flatten_documents(
        texts(spark, '{"x":[1.50,2],"text":2.50}'),
        "body",
        "x array<double>, text string",
    )
    assert_rows(valid_df, [(1.5, "2.50"), (2.0, "2.50")])


def test_column_name_collision_raises(spark):
    with pytest.raises(SchemaMismatchError, match="a_b"):
        flatten_documents(
            texts(spark, "{}"), "body", "a struct<b: int>, a_b int", separator="_"
        )


def test_schemaless_flatten_handles_arbitrary_nesting(spark):
    documents = [
        {"a": [1, 2], "b": [3, 4, 5]},
        {"a": [1, 1], "b": [], "c": {}},
        {"a": {"b": None}, "a.b0": True, "": {"": "blank"}},
        {"a": [[1, [2, []]], {"b": [{"c": "ё"}, {}]}, None]},
        {},
    ]
    nested_doc = '{"a":' * 1_100 + "1.50" + "}" * 1_100
    expected = [
        (n, sorted(record))
        for n, document in enumerate(documents)
        for record in flatten_schemaless(document)
    ]
    flattened = flatten_schemaless_documents(
        texts(spark, *map(json.dumps, documents), nested_doc, "[1]", "{", None),
        "body",
        ["n"],
    )
    assert_rows(
        flattened.rows, [*expected, (len(documents), [(".".join("a" * 1_100), "1.50")])]
    )
    assert_rows(
        flattened.misfits.drop("n"),
        [("[1]", "not a JSON object"), ("{", "not a JSON object")],
    )


def test_schemaless_flatten_keeps_all_valid_documents(spark):
    large_value = "x" * 21_000_000
    documents = [
        r'{"a\udc00":"x\ud83d","b":"😀"}',
        '{"x":1,"x":-0}',
        f'{{"a":"{large_value}"}}',
    ]
    flattened = flatten_schemaless_documents(
        texts(spark, *documents, '{"a":NaN}', '{"a":' + "[" * 50_000), "body", ["n"]
    )
    assert_rows(
        flattened.rows,
        [
            (0, [("a\ufffd", "x\ufffd"), ("b", "😀")]),
            (1, [("x", "-0")]),
            (2, [("a", large_value)]),
        ],
    )
    assert_rows(flattened.misfits.select("n"), [(3,), (4,)])


def test_schema_conforming_document_exceeding_parser_limits_is_not_rejected(spark):
    nested_doc = '{"other":' + "[" * 1_100 + "]" * 1_100 + "}"
    valid_df, rejected_df = flatten_documents(
        texts(spark, nested_doc), "body", "a string"
    )
    assert_rows(valid_df, [(None,)])
    assert_rows(rejected_df, [])
