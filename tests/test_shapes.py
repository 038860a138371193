"""Tests for profiling JSON documents and flattening them with an inferred schema. All documents are synthetic."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import EmptyDataError, SchemaMismatchError
from tallyhouse.functions.columns import parse_data_type, create_local_df
from tallyhouse.operators.flatten import flatten_documents
from tallyhouse.operators.shapes import infer_json_schema, profile_paths
from tests.support import assert_rows
from tests.test_oversized_json import MALFORMED_JSON, OVERSIZED_JSON


def documents(spark, *texts):
    return create_local_df(
        spark,
        [(i % 2 or None, text) for i, text in enumerate(texts)],
        "n int, body string",
    )


def test_profile_counts_documents_and_values_per_path(spark):
    nested_doc = '{"a":[1,2,0.5,{"b":null}],"c":0,"c":true}'
    bracket_key_doc = '{"a[]":9223372036854775808}'
    profile_df = profile_paths(
        documents(
            spark, nested_doc, bracket_key_doc, nested_doc, "{", None, "NaN"
        ).repartition(3),
        "body",
        ["n"],
    )
    expected = [
        (None, "$", [], "object", 2, 2),
        (None, "$.a", ["a"], "array", 2, 2),
        (None, "$.a[]", ["a", None], "integer", 2, 4),
        (None, "$.a[]", ["a", None], "fraction", 2, 2),
        (None, "$.a[]", ["a", None], "object", 2, 2),
        (None, "$.a[].b", ["a", None, "b"], "null", 2, 2),
        (None, "$.c", ["c"], "boolean", 2, 2),
        ("1", "$", [], "object", 1, 1),
        ("1", "$", [], "malformed", 2, 2),
        ("1", "$.a[]", ["a[]"], "huge number", 1, 1),
    ]
    assert_rows(profile_df, expected)


def test_infers_narrowest_types_and_rejects_rare_schema_mismatches(spark):
    base_doc = {
        "flag": True,
        "n": 1,
        "x": 1,
        "mixed": 1,
        "none": None,
        "bare": {},
        "items": [{"qty": 2}],
    }
    other_doc = base_doc | {"x": 0.5, "mixed": [1], "items": []}
    df = documents(
        spark,
        *map(
            json.dumps,
            [base_doc, other_doc] * 5 + [base_doc | {"items": 7}, [{"ignored": 1}]],
        ),
    )
    ddl_template = "bare string, flag boolean, items {}, mixed string, n bigint, none string, x double"
    assert infer_json_schema(df, "body", min_share=1) == parse_data_type(
        ddl_template.format("string")
    )
    assert (schema := infer_json_schema(df, "body")) == parse_data_type(
        ddl_template.format("array<struct<qty: bigint>>")
    )
    flat_df, rejected_df = flatten_documents(df, "body", schema)
    assert_rows(
        flat_df,
        [("{}", True, 2, "1", 1, None, 1.0), ("{}", True, None, "[1]", 1, None, 0.5)]
        * 5,
    )
    assert_rows(
        rejected_df.select("problem"),
        [("does not fit the shape",), ("not a JSON object",)],
    )


def test_oversized_values_are_preserved_as_strings(spark):
    deep_json, huge_number = OVERSIZED_JSON[1:3]
    df = documents(
        spark, f'{{"deep":[{deep_json}],"digits":{huge_number}}}', *MALFORMED_JSON
    )
    schema = infer_json_schema(df, "body", depth=2)
    assert schema == parse_data_type("deep array<string>, digits string")
    assert_rows(flatten_documents(df, "body", schema).rows, [(deep_json, huge_number)])


def test_schema_inference_raises_on_too_many_paths_or_no_fields(spark):
    with pytest.raises(SchemaMismatchError):
        infer_json_schema(
            documents(spark, *(f'{{"id{i}":1}}' for i in range(6))), "body", max_paths=5
        )
    with pytest.raises(EmptyDataError):
        infer_json_schema(documents(spark, "{}", "[1]", None), "body")


def test_cli_profiles_and_flattens_table(spark, table):
    table().recreate(documents(spark, '{"a":[1,2]}', "oops"))
    common_args = ["--table", table().name, "--column", "body", "--output"]
    assert main(["profile-json", *common_args, table("paths").name]) == 0
    assert main(["flatten", *common_args, table("flat").name, "--infer"]) == 0
    assert_rows(
        table("paths").read().select("kind"),
        zip(["object", "array", "integer", "malformed"]),
    )
    assert_rows(table("flat").read(), [(1,), (2,)])


@pytest.mark.parametrize("parse_once", [False, True])
def test_flattens_deeply_nested_objects_inside_and_outside_arrays(spark, parse_once):
    nested = {"flag": 1}
    for level in range(2, 8):
        nested = {"flag": level, "inner": nested}
    df = documents(
        spark,
        json.dumps(
            {
                "deep": nested,
                "items": [{"deep": nested, "sizes": [8, 9]}],
                "tags": ["a"],
            }
        ),
    )
    flat_df = flatten_documents(
        df, "body", infer_json_schema(df, "body"), parse_once=parse_once
    ).rows
    assert_rows(
        flat_df, [(*range(7, 0, -1), *range(7, 0, -1), size, "a") for size in (8, 9)]
    )
