"""Integration tests for the corpus pipeline. The documents, benchmark and password are synthetic."""

import hashlib

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm.queries import SCHEMAS
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 160)]

BENCHMARK_ITEM = generate_text(900, 30)


def write_tables(spark, directory, rows):
    tables = {
        "documents": [(doc_id, text, None, "web", None) for doc_id, text in rows],
        "labels": [(doc_id, 1, None) for doc_id, _ in CLEAN_DOCS[:40]],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, table_rows in tables.items():
        create_local_df(spark, table_rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, codec):
    original = generate_text(901, 3_000)
    valid_rows = [*CLEAN_DOCS, (1, original)]
    low_quality_text = generate_text(902, 200).replace(" ", "### ")
    rejected_texts = [
        None,
        "too short",
        low_quality_text,
        original,
        f"{original} more",
        BENCHMARK_ITEM + generate_text(903, 90),
    ]
    secret_row = (2, f"{generate_text(904, 200)} password=opensesame")
    input_dir = write_tables(
        spark, tmp_path, [*valid_rows, secret_row, *enumerate(rejected_texts, 10)]
    )
    tokens = codec.tokens.to_pylist()
    decoded = [
        (
            doc_id,
            b"".join(
                tokens[token_id] for token_id in np.frombuffer(ids, "<u4")
            ).decode(),
        )
        for doc_id, ids in collect_rows(
            corpus_pipeline.run(spark, input_dir).select("doc_id", "ids")
        )
    ]
    assert sorted(decoded) == sorted(
        [*valid_rows, (2, f"{generate_text(904, 200)} [REDACTED]")]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_retained_edge_case_rows(
    spark, tmp_path, name, stage
):
    docs_df = documents(spark, [*CLEAN_DOCS, *make_edge_case_rows(2_000)])
    result_df = stage(spark, docs_df, write_tables(spark, tmp_path, []))
    rows = collect_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(
        collect_rows(docs_df)
    )
    dropped_ids = {"quality_rules": range(11), "simhash_near_dedup": (1, 2)}.get(
        name, ()
    )
    expected = [
        row
        for row in [*CLEAN_DOCS, *make_edge_case_rows(2_000)]
        if row[0] not in dropped_ids
    ]
    assert_rows(
        result_df.select("doc_id", "text"),
        set(expected) if name == "simhash_near_dedup" else expected,
    )


def test_final_stage_encodes_all_edge_case_rows(spark):
    encoded_df = corpus_pipeline.encode(
        spark, documents(spark, make_edge_case_rows(2_000)), ""
    )
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in make_edge_case_rows(2_000)
    ]
    assert_rows(encoded_df.select("doc_id", "decoded_sha256"), expected)
