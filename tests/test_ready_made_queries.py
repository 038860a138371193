"""Compare each built-in query expressible in SQL with its reference SQL, on the sample tables plus edge-case rows."""

import sys

import pytest

from tallyhouse.plans import changes, get_query_registry
from tests.odd_rows import write_fuzzed_copy
from tests.support import assert_matches_sql, data_dir, duck, plan_of

QUERIES = get_query_registry()

SHARED_SQL = {
    "cdc_parse": changes.LANDED_CHANGES_SQL,
    "cdc_ingest": changes.LANDED_CHANGES_SQL,
}

# These queries are covered by their operator tests, using brute force, error bounds or held-out accuracy.
WITHOUT_SQL = {
    "approx_heavy_queries",
    "approx_query_latency",
    "approx_table_audience",
    "ordered_publish",
    "review_aspect_model",
    "review_tonality_model",
    "topic_publish",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fuzzed_copy(data_dir(), tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WITHOUT_SQL))
def test_query_matches_reference_sql_and_has_scalable_plan(spark, folder, name):
    query = QUERIES[name]
    reference_sql = SHARED_SQL.get(name) or getattr(
        sys.modules[query.__module__], f"{name.upper()}_SQL"
    )
    result_df = query(spark, folder)
    assert_matches_sql(result_df, reference_sql, folder)
    assert (
        duck(folder).sql(reference_sql).limit(1).fetchall()
    ), "the comparison had no rows to compare"
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan_of(result_df)
    ]


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("snapshot_diff", "EqualTo(snapshot_date", "doc_ref"),
        ("trailing_counts", "GreaterThanOrEqual(event_time", "query_text"),
        ("unused_grants", "GreaterThanOrEqual(event_time", "query_text"),
        ("watched_user_counts", "EqualTo(user_name", "query_text"),
        ("least_loaded_node", "GreaterThan(sample_time", None),
        ("conform_columns", "EqualTo(topic,erp.cdc)", "headers"),
        ("all_views", "In(relkind", "view_text"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, name, pushed_filter, unread_column
):
    plan = plan_of(QUERIES[name](spark, data_dir()))
    assert pushed_filter in plan
    assert unread_column is None or unread_column not in plan
