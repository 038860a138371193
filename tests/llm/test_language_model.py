"""Test the attention model against a reference implementation, and scoring against word counts and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.attention import (
    STRIDE,
    WINDOWS_PER_STEP,
    AttentionModel,
    Parameters,
    Trainer,
    Windows,
)
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.token_classes import CLASSES, GROUPS, TokenClasses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_words,
    generate_text,
)
from tests.support import assert_rows, data_dir, collect_rows, read_sample_rows

END_TOKEN_ID = 99


def remove_constant_offsets(weight_delta):
    Parameters.of(weight_delta).embedding[:, -1] = 0
    return weight_delta


def random_model(dtype=np.float32):
    rng = np.random.default_rng(3)
    model = AttentionModel.untrained(
        rng.integers(0, 50, END_TOKEN_ID + 1), np.arange(END_TOKEN_ID + 1)
    )
    noise = remove_constant_offsets(rng.normal(0, 0.4, model.weights.shape))
    pair_counts = np.zeros((GROUPS, GROUPS), np.int64)
    model.classes.count_pairs(
        pair_counts, *rng.integers(0, END_TOKEN_ID + 1, (2, 40_000))
    )
    return AttentionModel(
        (model.weights + noise).astype(dtype), model.classes.with_pairs(pair_counts)
    )


def flat(sequences):
    return np.concatenate(sequences).astype(np.int32), lengths_to_offsets(
        list(map(len, sequences))
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_log_probability(model, token_ids):
    params = Parameters.of(model.weights.astype(float))
    inputs = [END_TOKEN_ID, *token_ids]
    total = 0.0
    for pos, target in enumerate([*token_ids, END_TOKEN_ID]):
        key_positions = np.arange(max(0, pos // STRIDE - 1) * STRIDE, pos + 1)
        keys = params.embedding[[inputs[key_pos] for key_pos in key_positions]]
        context = (
            softmax(
                keys @ (params.query @ keys[-1])
                + params.distance_bias[pos - key_positions]
            )
            @ keys
        )
        class_probs = softmax(params.output @ np.append(keys[-1], context))
        total += math.log(class_probs[model.classes.token_class[target]])
        total += float(model.classes.log_share(inputs[pos], target))
    return total


def reference_base_model(training_texts):
    counts = Counter(
        word for text in training_texts for word in (*reference_words(text), None)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_metrics(text):
        freqs = [counts[word] for word in (*reference_words(text), None)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            math.fsum(math.log10((c + 0.5) / smoothed_total) for c in freqs),
        )

    return compute_metrics


def test_batched_windows_score_each_token_once_with_causal_context():
    model = random_model()
    rng = np.random.default_rng(0)
    lengths = [
        0,
        1,
        STRIDE - 1,
        STRIDE,
        STRIDE + 1,
        0,
        3 * STRIDE,
        STRIDE * WINDOWS_PER_STEP + 7,
        5,
    ]
    sequences = [rng.integers(0, END_TOKEN_ID, length) for length in lengths]
    expected = [reference_log_probability(model, seq) for seq in sequences]
    assert model.log_probabilities(*flat(sequences), END_TOKEN_ID) == pytest.approx(
        expected, rel=1e-5
    )


def test_next_token_probabilities_sum_to_one():
    model, context = random_model(), list(range(40))
    continuations = [
        Windows.of(*flat([context + [token][: token != END_TOKEN_ID]]), END_TOKEN_ID)[0]
        for token in range(END_TOKEN_ID + 1)
    ]
    assert sum(
        np.exp(model.token_log_probabilities(w)[len(context)]) for w in continuations
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("n_tokens", [1, 5, 3 * GROUPS])
def test_within_class_probabilities_sum_to_one_after_frequent_and_rare_tokens(n_tokens):
    rng = np.random.default_rng(4)
    tokens = np.arange(n_tokens)
    pair_counts = np.zeros((GROUPS, GROUPS), np.int64)
    sequence = rng.zipf(1.2, 50_000) % n_tokens
    classes = TokenClasses.of(
        np.bincount(sequence, minlength=n_tokens), rng.permutation(n_tokens)
    )
    classes.count_pairs(pair_counts, sequence[:-1], sequence[1:])
    is_used = np.bincount(classes.token_class, minlength=CLASSES) > 0
    for prev_token in (classes.probability.argmax(), classes.probability.argmin()):
        probs = np.exp(classes.with_pairs(pair_counts).log_share(prev_token, tokens))
        assert np.bincount(classes.token_class, probs, CLASSES) == pytest.approx(
            is_used.astype(float), abs=1e-5
        )


def test_training_counts_each_bigram_once_and_ignores_padding():
    rng = np.random.default_rng(5)
    trainer = Trainer(random_model(), learning_rate=0.1)
    sequences = [
        rng.integers(0, END_TOKEN_ID, length)
        for length in (0, 1, STRIDE - 1, STRIDE, STRIDE * WINDOWS_PER_STEP + 7)
    ]
    trainer.learn(*flat(sequences), END_TOKEN_ID)
    group = trainer.model.classes.token_group
    expected = Counter(
        pair
        for seq in sequences
        for pair in zip(
            group[[END_TOKEN_ID, *seq]], group[[*seq, END_TOKEN_ID]], strict=True
        )
    )
    assert {
        pair: trainer.pairs[pair] for pair in zip(*trainer.pairs.nonzero(), strict=True)
    } == expected


def test_gradient_matches_finite_differences():
    model = random_model(np.float64)
    rng = np.random.default_rng(1)
    windows, _ = Windows.of(
        *flat([rng.integers(0, 30, length) for length in (40, 3, 20)]), END_TOKEN_ID
    )
    gradient = np.zeros_like(model.weights)
    rows, gradient[rows] = model.gradient(windows)
    for row in range(len(gradient)):
        perturbation = np.zeros_like(gradient)
        perturbation[row] = rng.normal(0, 1e-6, perturbation.shape[1])
        perturbation = remove_constant_offsets(perturbation)
        model_minus, model_plus = (
            model._replace(weights=model.weights + sign * perturbation)
            for sign in (-1, 1)
        )
        central_diff = (
            model_minus.token_log_probabilities(windows)
            - model_plus.token_log_probabilities(windows)
        ).sum() / 2
        assert (gradient * perturbation).sum() == pytest.approx(
            central_diff, rel=1e-4, abs=1e-11
        )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(2)

    def make_sequences(count):
        """Generate sequences that each alternate one random token with a shared filler token."""
        return flat([np.tile([rng.integers(1, 9), 0], 40) for _ in range(count)])

    trainer = Trainer(
        AttentionModel.untrained(np.ones(10), np.arange(10)), learning_rate=0.3
    )
    trainer.learn(*make_sequences(8_000), end_id=9)
    best_bigram_log_prob = -40 * math.log(8)
    assert (
        trainer.model.log_probabilities(*make_sequences(50), 9).mean()
        > best_bigram_log_prob / 3
    )


def test_edge_case_counts_match_reference_for_any_broadcast_vocabulary_size(
    spark, codec
):
    training_rows = make_edge_case_rows(3_000)
    rows = [
        *training_rows,
        (50, generate_text(500, 90) + " unseen " + "x" * 3_000),
        (51, training_rows[10][1]),
    ]
    model = train_language_model(documents(spark, training_rows), codec)
    base_model = reference_base_model(text for _, text in training_rows)
    assert 1 < len(model.words.frequent(20)) <= 21
    for frequent_words in (0, 20, 10**6):
        scored_df = score_documents(documents(spark, rows), model, frequent_words)
        assert_rows(
            scored_df.drop("score"),
            [(doc_id, *base_model(text)) for doc_id, text in rows],
        )
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert all(-math.inf < score < 0 for score in scores.values())
    assert [scores[1], scores[2], scores[51]] == pytest.approx(
        [scores[0], scores[0], scores[10]], rel=1e-5
    )


def test_training_and_scoring_handle_empty_input(spark, codec):
    model = train_language_model(documents(spark, []), codec)
    assert_rows(score_documents(documents(spark, []), model), [])
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), model).drop("score"),
        [(1, 3, 0, 0, 0.0)],
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark, codec):
    rng = random.Random(0)
    word_slots = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "likes", "follows"],
        ["me.", "you.", "them."],
    ]
    texts = [
        [rng.choice(slot) for _ in range(40) for slot in word_slots]
        for _ in range(2_020)
    ]
    model = train_language_model(
        documents(spark, enumerate(map(" ".join, texts[20:]))), codec
    )
    held_out = [
        " ".join(words)
        for text in texts[:20]
        for words in (text, rng.sample(text, len(text)))
    ]
    scores = dict(
        collect_rows(
            score_documents(documents(spark, enumerate(held_out)), model).select(
                "doc_id", "score"
            )
        )
    )
    assert all(scores[doc_id] > scores[doc_id + 1] / 1.5 for doc_id in range(0, 40, 2))


def test_model_is_independent_of_input_partitioning(spark, codec):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(300)]
    )
    single_partition, multi_partition = (
        train_language_model(docs_df.repartition(n), codec, shard_words=20_000).network
        for n in (1, 32)
    )
    assert np.allclose(single_partition.weights, multi_partition.weights, atol=1e-5)
    assert np.array_equal(
        single_partition.classes.group_share, multi_partition.classes.group_share
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_df = queries.language_model_scores(spark, data_dir("sf0.1")).filter(
        "held_out"
    )
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base_score


def test_report_matches_reference_on_sample_documents(spark):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(data_dir("sf0.001"), "documents")
    ]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs
    }
    base_model = reference_base_model(
        text for doc_id, text in docs if not is_held_out[doc_id]
    )
    report_df = (
        queries.language_model_scores(spark, data_dir("sf0.001"))
        .filter("score < 0")
        .drop("score")
    )
    assert_rows(
        report_df,
        [(doc_id, is_held_out[doc_id], *base_model(text)) for doc_id, text in docs],
    )
