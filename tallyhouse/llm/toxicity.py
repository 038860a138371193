"""Score toxicity with a weighted lexicon, matched in a single Aho-Corasick pass over each full text.

Texts and terms are normalized first, so that homoglyphs, accents, invisible characters and leetspeak cannot be
used to evade a match. Matches inside an exception phrase are ignored. The remaining weights are summed and
divided by the text's length, and a logistic function maps that density to a probability.

A lexicon can be written by hand, or extended and calibrated from labelled documents.
"""

import math
import re
import unicodedata
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    select_keyed_texts,
    prepare_build_side,
    texts,
)
from tallyhouse.llm.simhash import shingle_hashes
from tallyhouse.workspace import pin

MAX_EXAMPLES = 50_000

PRIOR_WORDS = 100
"""Added to every length, so that one doubtful word does not condemn a short text."""

# Maps each Latin letter to its Cyrillic and Greek homoglyphs and its leetspeak digits.
# Lowercase L is normalized to I, since the digit 1 can stand for either.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сς",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ηп",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_UPPERCASE_HOMOGLYPHS = str.maketrans("ΖΗΝΥ", "zhny")
_SYMBOL_LETTERS = str.maketrans("@$!", "asi")

# Standalone numbers are not words. Symbols count as letters when they precede a letter; "!" must also follow one.
_NUMBER_OR_SYMBOL = re.compile(
    r"[0-9@$!](?:(?<=\b[0-9])[0-9]*+(?![\w@$])|(?<=[@$])(?<![@$].)[@$]*+(?=\w)|(?<=\w!)(?=[a-z]))"
)

_STEM_LENGTHS, _LONGEST_TERM = range(3, 9), 40

# A document gives a stem one vote per distinct word with that stem, up to this cap.
_VOTES_PER_DOCUMENT = 3

# Odd multipliers, each defining a different MinHash permutation of the 64-bit hashes.
_PERMUTATION_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's normalized form on first lookup."""

    _LATIN = str.maketrans(
        {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
    )

    def __missing__(self, code: int) -> str:
        chars = (
            unicodedata.normalize("NFKD", chr(code))
            .translate(_UPPERCASE_HOMOGLYPHS)
            .lower()
            .translate(self._LATIN)
        )
        visible = (
            char for char in chars if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code] = "".join(
            char if unicodedata.category(char)[0] in "LMN" else " " for char in visible
        )
        return self[code]

    def words(self, text: str) -> list[str]:
        """Normalize a text and split it into words."""
        cleaned = _NUMBER_OR_SYMBOL.sub(
            lambda m: " " if m[0].isdigit() else m[0].translate(_SYMBOL_LETTERS), text
        )
        return cleaned.translate(self).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term that ends in ``*`` is matched as a prefix.

    The score of a text is ``1 / (1 + exp(-intercept - slope * sqrt(density)))``. With the default coefficients,
    it reaches 0.5 at a density of about 0.006.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -4.0
    slope: float = 50.0


# Seed terms: common English insults, and harmless phrases that contain them.
_INSULTS = (
    "asshole*, bastard*, cretin*, dimwit*, idiot*, imbecil*, jackass*, moron*, scumbag*"
)
_THREATS = "drop dead, go to hell, kill yourself"
_MILD_INSULTS = "dumb, fool, jerk, loser*, scum, shut up, stupid*, trash"
_HARMLESS_PHRASES = """april fool, drop dead gorgeous, dumb luck, fool proof, idiot proof, jerk chicken, knee jerk, pond scum,
    soap scum, take out the trash, trash bag*, trash can*"""

STARTER_LEXICON = Lexicon(
    weights=dict.fromkeys(f"{_INSULTS}, {_THREATS}".split(", "), 1.0)
    | dict.fromkeys(_MILD_INSULTS.split(", "), 0.5),
    exceptions=re.split(r",\s+", _HARMLESS_PHRASES),
)


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        self._folding = _CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folding.words(term):
                phrase = " " + " ".join(words)
                pattern = phrase if term.endswith("*") else phrase + " "
                self._automaton.add_word(pattern, (len(pattern), len(phrase), weight))
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[int, float]:
        """Return a text's match count and density, counting only the highest-weighted term at each start position."""
        words = self._folding.words(text)
        matches = []
        exception_ends = {}
        raw_matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end_index, (pattern_length, length, weight) in raw_matches:
            start = end_index + 1 - pattern_length
            if weight is not None:
                matches.append((weight, start, start + length))
                continue
            for position in range(start, start + length):
                exception_ends[position] = max(
                    start + length, exception_ends.get(position, 0)
                )
        weights = {
            start: weight
            for weight, start, end in sorted(matches)
            if end > exception_ends.get(start, 0)
        }
        return len(weights), math.fsum(weights.values()) / (len(words) + PRIOR_WORDS)


def _compute_match_metrics(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with ``n_matches`` and ``density``."""

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(lexicon)
        for batch in slice_batches(batches):
            counts, densities = map(
                pa.array,
                zip(*map(matcher.measure, batch["text"].to_pylist()), strict=True),
            )
            yield batch.drop_columns("text").append_column(
                "n_matches", counts
            ).append_column("density", densities)

    return df.mapInArrow(
        compute_metrics,
        df.drop("text").schema.add("n_matches", "long").add("density", "double"),
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_matches`` and ``density``, without a shuffle.

    A null or empty text scores the same as a text with no matches. The score depends only on the text, so
    duplicate rows get the same score. Null ids are preserved. Empty input produces an empty result.
    """
    clean_odds = exp(
        -lexicon.intercept - lexicon.slope * sqrt(greatest("density", lit(0.0)))
    )
    return _compute_match_metrics(texts(docs), lexicon).select(
        "doc_id", (1 / (1 + clean_odds)).alias("score"), "n_matches", "density"
    )


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and the ``toxic`` label for a bounded sample, with near-duplicates removed using MinHash.

    Duplicates are not independent evidence: many copies of one toxic page would make all its rare words look toxic.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = shingle_hashes(batch["text"], shingle_words=5)
            has_words = np.diff(offsets) > 0
            signatures = batch.drop_columns("text").filter(has_words)
            for name, multiplier in zip(
                minhash_cols, _PERMUTATION_MULTIPLIERS, strict=True
            ):
                min_hashes = np.minimum.reduceat(
                    hashes * np.uint64(multiplier), offsets[:-1][has_words]
                )
                signatures = signatures.append_column(
                    name, pa.array(min_hashes.view(np.int64))
                )
            yield signatures

    docs = select_keyed_texts(docs)
    minhash_cols = [f"min_hash_{i}" for i in range(len(_PERMUTATION_MULTIPLIERS))]
    labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    sample_df = (
        labels.agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.join(prepare_build_side(sample_df, 16), "doc_id").select(
        *KEY_COLUMNS, "toxic", "text"
    )
    schema = "doc_id bigint, text_hash bigint, toxic boolean" + "".join(
        f", {name} bigint" for name in minhash_cols
    )
    signatures_df = examples.mapInArrow(compute_signatures, schema)
    for name in minhash_cols:
        signatures_df = (
            signatures_df.groupBy(name, "toxic")
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
    deduped_df = join_on_document_key(
        docs,
        prepare_build_side(signatures_df.select(*KEY_COLUMNS, "toxic"), 24),
        "inner",
    )
    return pin(deduped_df.select("toxic", "text").distinct())


def _count_term_votes(examples: DataFrame) -> DataFrame:
    """Count the votes from ``toxic`` and ``clean`` examples for each normalized word and stem."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding = _CharFoldingTable()
        for batch in slice_batches(batches):
            doc_words = pa.array(
                [[*{*folding.words(text)}] for text in batch["text"].to_pylist()],
                pa.list_(pa.string()),
            )
            words, doc_indices = doc_words.flatten(), doc_words.value_parent_indices()
            lengths, labels = pc.utf8_length(words), pa.table(
                {"text": doc_indices, "toxic": batch["toxic"].take(doc_indices)}
            )
            candidates = [(words, pc.less_equal(lengths, _LONGEST_TERM))] + [
                (
                    pc.utf8_replace_slice(words, length, 2**31, "*"),
                    pc.greater_equal(lengths, length),
                )
                for length in _STEM_LENGTHS
            ]
            for terms, is_valid in candidates:
                votes = labels.append_column("term", terms).filter(is_valid)
                votes = votes.group_by(
                    ["term", "toxic", "text"], use_threads=False
                ).aggregate([([], "count_all")])
                votes = votes.append_column(
                    "votes",
                    pc.min_element_wise(votes["count_all"], _VOTES_PER_DOCUMENT),
                )
                totals = votes.group_by(["term", "toxic"], use_threads=False).aggregate(
                    [("votes", "sum")]
                )
                yield from totals.to_batches()

    votes_by_term = examples.mapInArrow(
        count_votes, "term string, toxic boolean, votes_sum bigint"
    ).groupBy("term")
    return votes_by_term.agg(
        expr("sum(if(toxic, votes_sum, 0)) AS toxic"),
        expr("sum(if(toxic, 0, votes_sum)) AS clean"),
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion ``successes / trials``."""
    margin = z * sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit a logistic regression to binned densities, with weak L2 regularization towards the current coefficients."""
    bins = _compute_match_metrics(examples, lexicon).groupBy(
        F.round(sqrt(greatest("density", lit(0.0))), 3)
    )
    sqrt_density, n_total, n_toxic = (
        np.array(sorted(bins.agg(count("*"), count_if("toxic")).collect()))
        .reshape(-1, 3)
        .T
    )
    features = np.column_stack([np.ones_like(sqrt_density), sqrt_density])
    prior = np.array([lexicon.intercept, lexicon.slope])
    l2_penalty = np.diag([1 / 2**2, 1 / 25**2])
    coefs = prior.copy()
    # Use an upper bound on the curvature instead of the exact Hessian, so that no step can overshoot.
    step = np.linalg.inv(features.T * n_total @ features / 4 + l2_penalty)
    for _ in range(5_000):
        expected = n_total * (1 + np.tanh(features @ coefs / 2)) / 2
        coefs += step @ (
            features.T @ (n_toxic - expected) - l2_penalty @ (coefs - prior)
        )
    return replace(lexicon, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = STARTER_LEXICON,
    min_lift: float = 0.3,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int | None = None,
) -> Lexicon:
    """Extend and calibrate a lexicon from at most ``max_examples`` of the ``labels`` (``doc_id``, ``toxic``).

    The lift of a word or stem is the Wilson lower bound of its toxic rate, rescaled so that the base rate is 0 and
    100% is 1. Terms that reach ``min_lift`` are added, weighted by their squared lift; the sample's vocabulary bounds
    their number. If ``max_terms`` is set, only the top terms are added, and a warning reports how many were dropped.

    Labels that are null or match no document are ignored, and a document with conflicting labels counts as toxic.
    ``start`` is returned unchanged unless there are both toxic and clean examples.
    """
    examples = _sample_deduplicated_examples(docs, labels, max_examples)
    base_rate = examples.agg(avg(col("toxic").cast("double"))).first()[0]
    if base_rate in (None, 0, 1):
        return start
    lower_bound = _wilson_lower_bound(col("toxic"), col("toxic") + col("clean"))
    terms_df = _count_term_votes(examples).select(
        "term", ((lower_bound - base_rate) / (1 - base_rate)).alias("lift")
    )
    ranked = (
        terms_df.filter(col("lift") >= min_lift)
        .toArrow()
        .sort_by([("lift", "descending"), ("term", "ascending")])
    )
    if max_terms is not None and len(ranked) > max_terms:
        warnings.warn(
            f"max_terms leaves out {len(ranked) - max_terms} of {len(ranked)} learned terms",
            stacklevel=2,
        )
    learned_weights = {
        term: lift**2
        for term, lift in zip(*ranked[:max_terms].to_pydict().values(), strict=True)
    }
    return _calibrate_lexicon(
        replace(start, weights={**start.weights, **learned_weights}), examples
    )
