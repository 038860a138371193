import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.jaccard import JaccardJoin, JoinRule, _join_pair_arrays
from tallyhouse.llm.queries import similar_documents
from tallyhouse.llm.shingle_sets import (
    pairwise_hamming_distance,
    fold_signatures,
    overlap,
    shingle_sets,
    signature,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_words,
    generate_text,
)
from tests.support import assert_rows, data_dir, collect_rows, read_sample_rows


def reference_shingles(text, length=5):
    words = reference_words(text)
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def reference_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (intersection_size := len(a & b))
        and intersection_size >= threshold * (len(a) + len(b) - intersection_size)
    ]


def reference_clusters(rows, rule=JoinRule()):
    sets = [reference_shingles(text, rule.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in reference_similar_pairs(sets, rule.threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = {
        label: [rows[idx][0] for idx, other in enumerate(labels) if other == label]
        for label in set(labels)
    }
    min_ids = {
        label: min((i for i in ids if i is not None), default=None)
        for label, ids in member_ids.items()
    }
    return [
        (doc_id, len(shingles), min_ids[label])
        for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_rows():
    """Build near-threshold clusters, a chain of cumulative edits, growing prefixes and texts sharing one passage."""
    rng, shared_passage, chain_text = (
        random.Random(3),
        generate_text(50, 60),
        generate_text(51, 120),
    )
    texts = [
        apply_random_edits(generate_text(n, 40 * n), rng.randrange(2 * n), rng)
        for n in range(1, 6)
        for _ in range(14)
    ]
    texts += [chain_text := apply_random_edits(chain_text, 2, rng) for _ in range(25)]
    texts += [
        " ".join(generate_text(52, 400).split()[:length])
        for length in range(5, 400, 23)
    ]
    texts += [f"{shared_passage} {generate_text(100 + n, n)}" for n in range(1, 30)]
    return [
        *make_edge_case_rows(3000),
        *enumerate([*texts, texts[0].upper(), "One", None, ""], 100),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        JoinRule(),
        JoinRule(block_sets=3, common_shingles=20, postings_per_shard=99),
        JoinRule(2, Fraction(1, 2), 4),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, rule):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(documents(spark, rows), rule)
    assert_rows(join.groups().drop("text_hash"), reference_clusters(rows, rule))
    edges = reference_similar_pairs(
        [reference_shingles(text, rule.shingle_words) for _, text in rows],
        rule.threshold,
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    assert_rows(
        join.link_counts(),
        [(doc_id, count) for (doc_id, _), count in zip(rows, degrees, strict=True)],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(105)]
    join = JaccardJoin(
        documents(
            spark,
            [(n, " ".join(words[:n])) for n in (84, 104)] + [(3, " ".join(words[22:]))],
        )
    )
    assert collect_rows(join.links().select("overlap", "similarity")) == [(80, 0.8)]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    verified_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(self, pairs, arrays):
        verified_counts.append(pairs.count())
        return original_verify(self, pairs, arrays)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    rng = random.Random(1)
    rows = [
        (doc_id, apply_random_edits(generate_text(1, 200), 1, rng))
        for doc_id in range(1500)
    ]
    assert collect_rows(
        JaccardJoin(documents(spark, rows)).groups().select("component_id").distinct()
    ) == [(0,)]
    assert sum(verified_counts) < 2 * len(rows)


def test_comparisons_scale_linearly_for_near_duplicates_around_threshold(
    spark, monkeypatch
):
    member_counts = Counter()
    original_gather = JaccardJoin._gathered

    def gather_spy(self, assignments_df, other_blocks):
        tiles_df = original_gather(self, assignments_df, other_blocks)
        member_counts[self] += tiles_df.selectExpr("explode(members)").count()
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_gathered", gather_spy)
    rng = random.Random(1)
    words = generate_text(1, 100).split()

    def make_near_duplicate(doc_id):
        edit_positions = rng.sample(range(5, len(words) - 5, 5), 1 + doc_id % 3)
        return " ".join(
            f"w{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )

    for count in (300, 1200):
        rows = [
            *enumerate(map(make_near_duplicate, range(count))),
            (count, " ".join(words[:-8])),
        ]
        clusters_df = JaccardJoin(
            documents(spark, rows), JoinRule(block_sets=16)
        ).groups()
        assert_rows(clusters_df.drop("text_hash"), reference_clusters(rows))
    small_run_count, large_run_count = member_counts.values()
    assert large_run_count < 6 * small_run_count


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "ends", [("0L AS src", "id AS dst"), ("id AS src", "0L AS dst")]
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, many_tasks, no_automatic_broadcasts, ends
):
    pairs_df = spark.range(1, 2001).selectExpr(*ends)
    arrays_df = spark.range(4002).selectExpr(
        "id DIV 2 AS set_id", "binary(string(id DIV 2)) AS shingles"
    )
    joined = collect_rows(
        _join_pair_arrays(pairs_df, arrays_df).selectExpr("*", "spark_partition_id()")
    )
    assert sorted(row[:4] for row in joined) == [
        (src, dst, b"%d" % src, b"%d" % dst) for src, dst in collect_rows(pairs_df)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in joined).values())
        < len(joined) / 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_shingles(spark, rows):
    assert_rows(
        JaccardJoin(documents(spark, rows)).groups().drop("text_hash"),
        reference_clusters(rows),
    )


def test_sample_document_clusters_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_dir(), "documents")
    ]
    assert_rows(similar_documents(spark, data_dir()), reference_clusters(rows))


@given(st.lists(st.text("aAb é\n", max_size=200), min_size=2, max_size=2))
def test_shingle_arrays_are_exact_and_hamming_distance_is_a_lower_bound(texts):
    (left, right), (a, b) = shingle_sets(pa.array(texts), 2), (
        reference_shingles(text, 2) for text in texts
    )
    assert (len(left), len(right)) == (len(a), len(b))
    assert not b or overlap(left, right) == len(a & b)
    bitmaps = fold_signatures([signature(left), signature(right)])
    assert pairwise_hamming_distance(bitmaps, bitmaps)[0, 1] <= len(a ^ b)


@given(st.integers(1, 10**7), st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_similar_sets_fall_in_same_or_adjacent_size_bands(size, threshold):
    low_band, high_band = np.searchsorted(
        JoinRule(threshold=threshold).band_starts,
        [size, int(size / threshold)],
        "right",
    )
    assert high_band - low_band <= 1
