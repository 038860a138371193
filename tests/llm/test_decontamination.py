"""Tests for spaced-seed decontamination, checked against a brute-force search of all document-item alignments."""

import random
import re

import pytest

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tallyhouse.llm.documents import (
    BROADCAST_BYTES,
    select_keyed_texts,
    bloom_prefilter,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    data_dir,
    plan_of,
    collect_rows,
    read_sample_rows,
    collect_values,
)

QUESTION = "Which of the two rivers that meet below the old mill carries more water in a dry summer?"


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def reference_overlap(text, item):
    doc, item = (
        re.findall(r"[^\W_]+", (raw_text or "").lower()) for raw_text in (text, item)
    )
    window = min(14, len(item))
    min_matches = window - window * 3 // 14
    for shift in range(-len(item), len(doc)):
        matches = [
            pos
            for pos, token in enumerate(item)
            if 0 <= pos + shift < len(doc) and doc[pos + shift] == token
        ]
        if any(
            last - first < 14
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return True
    return False


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_overlaps_match_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(0)
    items = [
        (i, generate_text(1_000 + i, length))
        for i, length in enumerate([*range(1, 16), 20, 40, 60])
    ]
    rows = []
    for i in range(300):
        words, noise_rate = rng.choice(items)[1].split(), rng.choice(
            [0, 0.1, 0.25, 0.4]
        )
        passage = [
            word if rng.random() > noise_rate else "other"
            for word in words[rng.choice([0, 0, 3, 9]) :]
        ]
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 2, 25])) for _ in range(2)
        )
        rows.append((i, " ".join([prefix, *passage, suffix])))
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if reference_overlap(text, item)
    }
    rule = OverlapRule(phrase_tokens=0)
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, items), rule, broadcast_bytes
    )
    assert set(collect_rows(overlaps_df.select("doc_id", "item_id"))) == expected
    assert 50 < len({doc_id for doc_id, _ in expected}) < 250 and {
        item for _, item in expected
    } == set(dict(items))
    assert not has_python_udf(plan_of(overlaps_df))


def reference_spans(doc, item):
    for shift in range(-len(item), len(doc)):
        matches = [
            pos
            for pos, token in enumerate(item, shift)
            if 0 <= pos < len(doc) and doc[pos] == token
        ]
        if window_starts := [
            i
            for i, (first, last) in enumerate(zip(matches, matches[10:]))
            if last - first < 14
        ]:
            yield matches[window_starts[0]], matches[
                window_starts[-1] + 10
            ] + 1, window_starts[-1] + 11 - window_starts[0]


def test_periodic_text_alignments_match_brute_force_search(spark):
    rng = random.Random(2)
    patterns = ["0", "01", "001", "0123456", "0000000001"]

    def repeat_with_noise(pattern, length, noise_rate):
        return [
            token if rng.random() > noise_rate else rng.choice("01x")
            for token in (pattern * length)[:length]
        ]

    items = [
        repeat_with_noise(pattern, 45, rate)
        for pattern in patterns
        for rate in (0, 0.1)
    ]
    docs = [
        repeat_with_noise(pattern, 70, rate) + repeat_with_noise(pattern, 19, 0)
        for pattern in patterns
        for rate in (0, 0.1, 0.3)
    ]
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for span in reference_spans(doc, item)
    ]
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))
    assert_rows(
        find_overlaps(documents(spark, docs), benchmark(spark, items)).drop(
            "text_hash"
        ),
        expected,
    )


def test_repeated_seeds_do_not_cause_join_explosion(spark):
    rule = OverlapRule()
    docs_df = select_keyed_texts(
        documents(spark, [(1, "0 " * 40_000), (2, "1 2 " * 20_000)])
    )
    items_df, lengths = decontamination._distinct_items(
        benchmark(spark, [(1, "0 " * 200), (2, "1 2 " * 100)]), rule
    )
    hits_df = decontamination._find_seed_hits(
        docs_df, items_df, lengths, rule, BROADCAST_BYTES
    )
    n_seeds = 80_000 * len(rule.masks)
    assert (
        hits_df.count() <= n_seeds
        and decontamination._candidate_shifts(hits_df).count() < 2.1 * n_seeds
    )


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    edited = (
        QUESTION.upper().replace("RIVERS", "streams,").replace(" MILL ", "\nbridge -- ")
    )
    cjk_text = "春眠不覚暁処処聞啼鳥夜来風雨声"
    docs_df = documents(
        spark, [(1, f"Three words first. {edited} And more."), (2, f"詩{cjk_text}。")]
    )
    overlaps_df = find_overlaps(
        docs_df, benchmark(spark, [(9, QUESTION), (7, QUESTION.lower()), (3, cjk_text)])
    )
    assert_rows(overlaps_df.drop("text_hash"), [(1, 7, 3, 21, 16), (2, 3, 1, 16, 15)])


def test_flags_and_drops_edge_case_rows_by_text(spark):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (13, QUESTION),
        (None, QUESTION),
        (60, QUESTION),
        (60, QUESTION),
        (61, f"{generate_text(5, 40_000)} {QUESTION}"),
    ]
    docs_df = documents(spark, [*clean_rows, *contaminated_rows])
    overlaps_df = find_overlaps(
        docs_df, benchmark(spark, [(None, QUESTION), (1, None), (2, ""), (3, "?")])
    )
    expected = [(doc_id, False, 0, 0, None) for doc_id, _ in clean_rows] + [
        (i, True, 1, 18, None) for i, _ in contaminated_rows
    ]
    assert_rows(flag_contaminated(docs_df, overlaps_df), expected)
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    docs_df = documents(spark, rows)
    assert_rows(
        drop_contaminated(
            docs_df, find_overlaps(docs_df, benchmark(spark, items))
        ).select("doc_id", "text"),
        rows,
    )


@pytest.mark.parametrize(
    "masks", [("111111",), OverlapRule.masks[:-1], ("0110",), ("1x1",)]
)
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError):
        OverlapRule(masks=masks)


@pytest.mark.parametrize("masks", [("1000000001",), OverlapRule.short_masks[:-1]])
def test_rejects_masks_that_could_miss_short_items(masks):
    with pytest.raises(ValueError):
        OverlapRule(short_masks=masks)


def test_short_items_count_as_contamination_unless_frequent_in_corpus(spark):
    eleven_words = " ".join(QUESTION.split()[:11])
    six_words = "Who wrote the Lusiads and when"
    contaminated_texts = [
        eleven_words.replace("rivers", "lakes"),
        f"So: {six_words}?",
        six_words.replace("wrote", "read"),
        *["A zebra."] * 30,
    ]
    common_phrase_texts = [f"Yes, {generate_text(seed, 9)}" for seed in range(21)]
    clean_rows = list(
        enumerate([*common_phrase_texts, "Who read the Iliad and when", "zebras"])
    )
    items_df = benchmark(spark, enumerate([eleven_words, six_words, "zebra", "yes"]))
    with pytest.warns(UserWarning, match="ignored: 1$"):
        clean_df = decontamination.without_benchmark(
            documents(spark, [*clean_rows, *enumerate(contaminated_texts, 100)]),
            items_df,
        )
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    items_df, seeds_df = (
        spark.range(*bounds).selectExpr("xxhash64(id) AS seed")
        for bounds in ((0, 10**6), (999_000, 1_200_000))
    )
    candidates_df = bloom_prefilter(seeds_df, items_df, "seed")
    assert (
        candidates_df.join(items_df, "seed").count() == 1_000
        and candidates_df.count() < 1_000 + 0.005 * 200_000
    )


def test_report_flags_sample_documents_containing_benchmark_ngrams(spark):
    def tokenize(row):
        return re.findall(r"[^\W_]+", row["text"].lower())

    def get_ngrams(words, n):
        return set(zip(*(words[offset:] for offset in range(n))))

    items = read_sample_rows(data_dir(), "benchmark")
    docs = read_sample_rows(data_dir(), "documents")
    benchmark_ngrams = set().union(*(get_ngrams(tokenize(item), 11) for item in items))
    expected = {
        doc["doc_id"]
        for doc in docs
        if get_ngrams(tokenize(doc), 11) & benchmark_ngrams
    }
    report_df = queries.benchmark_contamination(spark, data_dir())
    assert report_df.count() == len(docs) and expected
    assert (
        set(collect_values(report_df.filter("contaminated").select("doc_id")))
        == expected
    )
