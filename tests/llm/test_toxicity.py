"""Test toxicity lexicon matching and learning. The insults and their obfuscated variants are synthetic."""

import math
import random
import re
import zlib

import pytest

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import (
    PRIOR_WORDS,
    STARTER_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, data_dir, plan_of, collect_rows, read_sample_rows

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 0.5, "ass": 0.5, "trash": 0.25, "trash talk": 0.75},
    ["trash can*"],
)

WEIGHTS = {
    "You IDIOT!!": [1.0],
    "idiots, idiotic\nidiot": [1.0, 1.0, 1.0],
    "1d10t id!ot іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot i\u0336d\u0336iot": [1.0] * 7,
    "l0$er 1oser loser$$$ @ss": [0.5] * 4,
    "closer class assets losers": [],
    "trash cans and a trash can": [],
    "trash trash can trash": [0.25, 0.25],
    "trash, talk": [0.75],
}


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    scored_df = score_toxicity(
        documents(spark, [*enumerate(WEIGHTS), (99, "455")]), LEXICON
    )
    densities = [
        sum(weights) / (len(text.split()) + PRIOR_WORDS)
        for text, weights in WEIGHTS.items()
    ]
    expected = [
        (doc_id, 1 / (1 + math.exp(4 - 50 * math.sqrt(density))), len(weights), density)
        for doc_id, weights, density in [
            *zip(range(99), WEIGHTS.values(), densities),
            (99, [], 0.0),
        ]
    ]
    assert_rows(scored_df, expected)
    assert "Exchange" not in plan_of(scored_df)


def test_matches_terms_with_doubled_symbols_greek_capitals_and_accents(spark):
    obfuscated_texts = [
        "a$$hole",
        "@$$hole",
        "MOROΝ",
        "SΗUT UP",
        "KILL ΥOURSELF",
        "idíot",
        "moro\u0301n",
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate([*obfuscated_texts, "US$ 5, $$$ and more"]))
    )
    assert_rows(
        scored_df.select("doc_id", "n_matches"),
        enumerate([1] * len(obfuscated_texts) + [0]),
    )


def test_automaton_matches_brute_force_search(spark):
    def get_match_length(term, words):
        match = re.match(
            re.escape(term).replace(r"\*", r"\w*") + r"\b", " ".join(words)
        )
        return len(term.split()) if match else 0

    def reference_weights(words):
        exception_spans = [
            (pos, pos + get_match_length(term, words[pos:]))
            for pos in range(len(words))
            for term in LEXICON.exceptions
        ]
        for pos in range(len(words)):
            match_ends = {
                term: pos + n
                for term in LEXICON.weights
                if (n := get_match_length(term, words[pos:]))
            }
            matched_terms = [
                term
                for term, end in match_ends.items()
                if not any(a <= pos and end <= b for a, b in exception_spans)
            ]
            yield from sorted(map(LEXICON.weights.get, matched_terms))[-1:]

    rng = random.Random(0)
    vocabulary = "idiot idiots loser losers ass class trash talk can cans the".split()
    texts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(300)]
    weights = [list(reference_weights(words)) for words in texts]
    expected = [
        (n, len(weights[n]), sum(weights[n]) / (len(words) + PRIOR_WORDS))
        for n, words in enumerate(texts)
    ]
    assert_rows(
        score_toxicity(documents(spark, enumerate(map(" ".join, texts))), LEXICON).drop(
            "score"
        ),
        expected,
    )


def test_learning_counts_duplicate_rows_once(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {'grxx' * (n < 10)} {'harmless' * (n == 0)}")
        for n in range(60)
    ]
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(60)])
    learned_weights = learn_lexicon(
        documents(spark, rows + rows[:1] * 50), labels_df, start=Lexicon({})
    ).weights
    assert "grxx" in learned_weights and not any(
        term.startswith("harm") for term in learned_weights
    )


def test_edge_case_scores_use_full_text_and_normalize_by_length(spark):
    rows = [
        *make_edge_case_rows(),
        (70, f"{generate_text(3, 60_000)} idiot"),
        (71, "idiot"),
    ]
    predictions_df = score_toxicity(documents(spark, rows), LEXICON).selectExpr(
        "doc_id", "n_matches", "score >= 0.5"
    )
    assert_rows(
        predictions_df,
        [
            *((doc_id, 0, False) for doc_id, _ in rows[:-2]),
            (70, 1, False),
            (71, 1, True),
        ],
    )
    assert_rows(score_toxicity(documents(spark, []), LEXICON), [])
    assert_rows(
        score_toxicity(documents(spark, rows[-1:]), Lexicon({})).select("n_matches"),
        [(0,)],
    )


def test_learns_new_terms_despite_many_near_duplicates(spark):
    rng = random.Random(0)
    insults = [f"grxx{suffix}" for suffix in ("a", "en", "ish", "o", "ung")] + ["wubq"]
    is_toxic = {doc_id: doc_id % 7 == 0 for doc_id in range(400)}
    rows = [
        (n, " ".join([generate_text(n, 150), *rng.choices(insults, k=3 * toxic)]))
        for n, toxic in is_toxic.items()
    ]
    near_duplicates = [
        (1_000 + n, f"{rows[0][1]} harmless{' again' * (n % 2)}") for n in range(200)
    ]
    label_rows = [
        *((n, int(is_toxic[n])) for n in range(300)),
        *((n, 1) for n, _ in near_duplicates),
        (None, 1),
        (5, None),
        (-1, 1),
    ]
    docs_df = documents(
        spark, [*rows, *near_duplicates, (-1, None), (None, "harmless")]
    )
    lexicon = learn_lexicon(docs_df, labels(spark, label_rows), start=Lexicon({}))
    assert not any(term.startswith("harm") for term in lexicon.weights)
    held_out_df = score_toxicity(documents(spark, rows[300:]), lexicon).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert_rows(held_out_df, list(is_toxic.items())[300:])


def test_learns_all_terms_in_large_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjkmnp", k=10)) for _ in range(5_000)]
    toxic_rows = [
        (n, " ".join([*rng.sample(insults, len(insults)), "wubq" * (n < 15)]))
        for n in range(20)
    ]
    docs_df = documents(
        spark, [*toxic_rows, *((n, generate_text(n, 50)) for n in range(20, 100))]
    )
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(100)])
    lexicon = learn_lexicon(docs_df, labels_df, start=Lexicon({}))
    assert_rows(
        score_toxicity(documents(spark, [(1, "wubq")]), lexicon).select("n_matches"),
        [(1,)],
    )
    assert len(lexicon.weights) > 20_000 and lexicon.weights.keys() >= set(insults)
    with pytest.warns(UserWarning, match=f"leaves out {len(lexicon.weights) - 10} of"):
        assert (
            len(
                learn_lexicon(
                    docs_df, labels_df, start=Lexicon({}), max_terms=10
                ).weights
            )
            == 10
        )


def test_lexicon_is_unchanged_without_examples_of_both_classes(spark):
    docs_df = documents(spark, [(1, "a text"), (2, "another")])
    assert learn_lexicon(documents(spark, []), labels(spark, [])) == STARTER_LEXICON
    assert (
        learn_lexicon(docs_df, labels(spark, [(1, 0), (2, 1)]), max_examples=1)
        == STARTER_LEXICON
    )


def test_report_is_accurate_on_held_out_data_without_label_leakage(spark, tmp_path):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(data_dir(), "labels")
    }
    report_rows = collect_rows(queries.toxicity_scores(spark, data_dir()))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in report_rows
    )
    predictions = {
        doc_id: label
        for doc_id, held_out, _, label, _ in report_rows
        if held_out and doc_id in true_labels
    }
    assert sum(
        true_labels[doc_id] == label for doc_id, label in predictions.items()
    ) >= 0.95 * len(predictions)

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir()}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - label if doc_id in predictions else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows(queries.toxicity_scores(spark, tmp_path), report_rows)
