"""Test quality metrics against reference counts, and quality predictions on held-out documents."""

import math
import re
from collections import Counter

import pytest

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    SMOOTHING,
    QualityRules,
    assess_quality,
    fit_log_ratios,
    fit_log_ratios_by_id,
    filter_by_quality,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_words,
    generate_text,
    has_python_udf,
    run_duckdb_query,
)
from tests.support import assert_rows, data_dir, plan_of, collect_rows, collect_values

NEUTRAL = [0.0] * 7


def reference_metrics(text):
    words = reference_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_numbered_words(count):
    return " ".join(f"w{number}" for number in range(count))


def test_metrics_match_reference_for_edge_cases_and_thresholds(spark):
    texts = [
        make_numbered_words(49),
        make_numbered_words(50),
        make_numbered_words(30) + " x" * 30,
        make_numbered_words(30) + " x" * 31,
        "a a a",
        "a a a a",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*texts, "a b\n \na b\r\na b\n \n<a> | $5 & 9%", "spam " * 40_000], 100
        ),
    ]
    assessed_df = assess_quality(documents(spark, rows), NEUTRAL)
    expected = [
        (doc_id, *(metrics := reference_metrics(text)), not metrics[-1], 0.0)
        for doc_id, text in rows
    ]
    assert_rows(assessed_df, expected)
    assert "Exchange" not in plan_of(assessed_df) and not has_python_udf(
        plan_of(assessed_df)
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = documents(spark, [(1, "good"), (2, "bad")])
    scores_df = assess_quality(
        raw_df, fit_log_ratios(raw_df.filter("doc_id = 1"), raw_df)
    ).select("doc_id", "log_ratio")
    good_score, bad_score = (
        math.log((trusted_count + SMOOTHING) / (1 / 2 + SMOOTHING))
        for trusted_count in (1, 0)
    )
    assert_rows(scores_df, [(1, good_score), (2, bad_score)])


def test_log_ratios_match_reference_counts_of_hashed_ngrams(spark):
    texts = [
        generate_text(seed, 10 * seed).replace(" ", " | ", seed % 3 * 9)
        for seed in range(1, 25)
    ]
    n_buckets = 97
    doc_tokens = [re.findall(r"[a-z]+|[^\sa-z]+", text) for text in texts]
    doc_bigrams = [
        list(zip(tokens, [*tokens[1:], ""], strict=True)) for tokens in doc_tokens
    ]
    hashed_df = create_local_df(
        spark, set(sum(doc_bigrams, [])), "a string, b string"
    ).selectExpr("*", "hash(a)", "hash(a, b)")
    hashes = {(a, b): ngram_hashes for a, b, *ngram_hashes in collect_rows(hashed_df)}
    doc_buckets = [
        [value % n_buckets for bigram in bigrams for value in hashes[bigram]]
        for bigrams in doc_bigrams
    ]
    trusted = Counter(sum(doc_buckets[:8], []))
    raw = Counter(sum(doc_buckets, []))
    log_ratios = {
        b: math.log(
            (trusted[b] + SMOOTHING)
            / (raw[b] * trusted.total() / raw.total() + SMOOTHING)
        )
        for b in raw
    }
    docs_df = documents(spark, enumerate(texts))
    scores_df = assess_quality(
        docs_df, fit_log_ratios(docs_df.filter("doc_id < 8"), docs_df, n_buckets)
    )
    assert_rows(
        scores_df.select("doc_id", "log_ratio"),
        enumerate(
            sum(map(log_ratios.get, buckets)) / len(buckets) for buckets in doc_buckets
        ),
    )


@pytest.mark.parametrize("n_junk", [0, 20])
def test_filter_keeps_clean_documents_and_drops_frequent_junk(spark, n_junk):
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(60)]
    junk_rows = [
        (doc_id, generate_text(doc_id, 150).replace(" ", " | "))
        for doc_id in range(100, 100 + n_junk)
    ]
    docs_df = documents(
        spark, [*clean_rows, *junk_rows, (200, None), (201, "too short")]
    )
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(docs_df.filter("doc_id < 30"), docs_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_falls_back_to_rules_when_trusted_or_raw_corpus_is_empty(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert (
        fit_log_ratios(empty_df, docs_df, 7)
        == fit_log_ratios(docs_df, empty_df, 7)
        == NEUTRAL
    )
    assert_rows(assess_quality(empty_df, NEUTRAL), [])
    assert collect_values(
        assess_quality(
            docs_df, NEUTRAL, QualityRules(min_words=2, min_log_ratio=0)
        ).select("kept")
    ) == [True]


def test_fitting_by_id_matches_fitting_on_trusted_documents(spark):
    docs_df = documents(spark, make_edge_case_rows())
    ids_df = documents(spark, [(10, ""), (10, ""), (1, ""), (None, ""), (999, "")])
    ratios = fit_log_ratios_by_id(ids_df, docs_df)
    assert any(ratios) and ratios == fit_log_ratios(
        docs_df.filter("doc_id IN (1, 10)"), docs_df
    )
    assert fit_log_ratios_by_id(documents(spark, []), docs_df, 7) == NEUTRAL


def test_log_ratios_are_unchanged_when_ids_exceed_broadcast_threshold(spark):
    docs_df = documents(spark, make_edge_case_rows(500))
    ids_df = create_local_df(spark, zip([12, 12, 13, 0, None, 999]), "doc_id int")
    ratios = fit_log_ratios_by_id(ids_df, docs_df, broadcast_bytes=0)
    assert any(ratios) and ratios == fit_log_ratios_by_id(ids_df, docs_df)


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        queries.read_corpus(spark, data_dir(), name) for name in ("documents", "labels")
    )
    trusted_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    assessed_df = assess_quality(docs_df, fit_log_ratios(trusted_df, docs_df)).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions = collect_rows(
        assessed_df.filter("NOT base_failed").select("kept", "quality")
    )
    assert {quality for _, quality in predictions} == {0, 1}
    assert sum(
        is_kept == bool(quality) for is_kept, quality in predictions
    ) >= 0.98 * len(predictions)


def test_report_matches_reference_sql(spark):
    report_df = queries.document_quality(spark, data_dir()).drop("kept", "log_ratio")
    assert_rows(report_df, run_duckdb_query(queries.QUALITY_COUNTS_SQL, data_dir()))
