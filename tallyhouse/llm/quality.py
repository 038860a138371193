"""Quality filtering with native column expressions: count-based heuristics, then a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets, which are counted separately for the trusted texts and
the raw corpus. A text's score is the mean log-likelihood ratio of its n-gram buckets under the trusted versus the raw
multinomial distribution. For the raw corpus, only bucket counts are shuffled.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.documents import (
    BROADCAST_BYTES,
    ROW_OVERHEAD,
    bloom_prefilter,
    sanitize_text,
    texts,
)
from tallyhouse.workspace import pin_and_measure

BUCKETS = 10_000

# Pseudo-counts that keep sparse buckets from dominating the score. Without them, a model fitted on a small corpus
# would reject every text that is not in the trusted set.
SMOOTHING = 10

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# N-grams preserve case and treat punctuation runs as tokens, since both are signals of low-quality text.
_TOKEN = r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]++"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. ``min_log_ratio`` is in nats per n-gram; typical raw text scores near zero.

    The ratio detects low-quality text only through n-grams that are more frequent in the raw corpus than in the trusted
    texts. A pattern found in less than about 1% of documents barely affects those counts and may pass the filter.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _ngram_buckets(token: Column, next_token: Column, n_buckets: int) -> list[Column]:
    """Return a token's unigram and bigram hash buckets. ``next_token`` is null at the end of the text."""
    return [
        pmod(F.hash(*ngram), lit(n_buckets))
        for ngram in ([token], [token, coalesce(next_token, lit(""))])
    ]


def _fit_from_labeled(labeled: DataFrame, n_buckets: int) -> list[float]:
    """Fit log ratios from ``text`` rows labeled ``is_trusted``, ``is_raw`` or both. Each text is tokenized once."""
    labels = ["is_trusted", "is_raw"]
    tokens = col("tokens")
    # Exploding bigrams into rows stays within codegen, whereas a higher-order array function would not.
    bigrams = arrays_zip(
        tokens.alias("token"), F.slice(tokens, 2, size(tokens)).alias("following")
    )
    ngrams = (
        labeled.select(*labels, _tokenize(sanitize_text()).alias("tokens"))
        .select(*labels, inline(bigrams))
        .select(
            *labels,
            explode(
                array(_ngram_buckets(col("token"), col("following"), n_buckets))
            ).alias("bucket"),
        )
    )
    counts = ngrams.groupBy("bucket").agg(*map(count_if, labels)).collect()
    trusted_total = sum(row[1] for row in counts)
    raw_total = sum(row[2] for row in counts)
    log_ratios = [0.0] * n_buckets
    if min_total := min(trusted_total, raw_total):
        for bucket, n_trusted, n_raw in counts:
            trusted_scaled = min_total * n_trusted / trusted_total
            raw_scaled = min_total * n_raw / raw_total
            log_ratios[bucket] = math.log(
                (trusted_scaled + SMOOTHING) / (raw_scaled + SMOOTHING)
            )
    return log_ratios


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> list[float]:
    """Return the log ratio of each bucket's probability in the ``trusted`` texts to that in the ``raw`` texts.

    Duplicate rows count once per occurrence. If either side has no n-grams, every log ratio is zero, so only the
    count-based heuristics apply.
    """
    labeled = trusted.selectExpr("text", "true AS is_trusted", "false AS is_raw")
    return _fit_from_labeled(
        labeled.union(raw.selectExpr("text", "false", "true")), n_buckets
    )


def _filter_docs_by_ids(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Semi-join documents to a large set of ids. Only documents that pass a Bloom filter of the ids are shuffled."""
    return bloom_prefilter(docs, ids, "xxhash64(doc_id)").join(
        ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )


def fit_log_ratios_by_id(
    trusted_ids: DataFrame,
    raw: DataFrame,
    n_buckets: int = BUCKETS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> list[float]:
    """Like :func:`fit_log_ratios`, but select the trusted texts from ``raw`` by ``doc_id``.

    Ids are deduplicated, and a null id matches nothing. If the ids fit in ``broadcast_bytes``, a single pass counts
    both sides. Otherwise the raw side is counted without a join, and the trusted texts are read in a second scan.
    """
    ids, id_count = pin_and_measure(
        trusted_ids.selectExpr("bigint(doc_id) AS doc_id").distinct(), F.count("*")
    )
    raw = raw.selectExpr("bigint(doc_id) AS doc_id", "text")
    if id_count * (ROW_OVERHEAD + 8) > broadcast_bytes:
        return fit_log_ratios(_filter_docs_by_ids(ids, raw), raw, n_buckets)
    labeled = raw.join(
        broadcast(ids.withColumn("is_trusted", lit(True))), "doc_id", "left"
    )
    return _fit_from_labeled(labeled.withColumn("is_raw", lit(True)), n_buckets)


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # The optimizer folds this into one constant; an array of literals would cost one JVM call per element.
    lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")

    def compute_mean(tokens: Column) -> Column:
        def score_token(token: Column, i: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, get(tokens, i + 1), len(log_ratios))
            return get(lookup, unigram) + get(lookup, bigram)

        total = aggregate(
            transform(tokens, score_token), lit(0.0), lambda acc, x: acc + x
        )
        return total / 2 / greatest(size(tokens), lit(1))

    return evaluate_once(_tokenize(text), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return evaluate_once(
        nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The items must sort primarily by that key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                [key(get(ordered, i + step)) for step in (-1, 1)]
            ),
        )

    return evaluate_once(sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so each trigram is first packed into one integer, with its hash in the high
    bits and its position in the low bits. Only trigrams that share a hash are compared as strings.
    """

    def pack_trigram(first_word: Column, i: Column) -> Column:
        return (
            shiftleft(xxhash64(first_word, get(words, i + 1), get(words, i + 2)), 32)
            + i
        )

    def unpack_trigram(value: Column) -> Column:
        i = value.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *(get(words, i + step) for step in range(3))).alias("text"),
            i.alias("at"),
        )

    packed = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_trigram
    )
    candidates = transform(
        _items_with_duplicate_keys(packed, lambda value: shiftright(value, 32)),
        unpack_trigram,
    )
    starts = _items_with_duplicate_keys(candidates, lambda trigram: trigram.text)["at"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _build_assessment(
    text: Column, log_ratios: Sequence[float], rules: QualityRules
) -> Column:
    """Build a struct of all quality metrics and flags, each evaluated once wherever the optimizer moves it."""

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_columns = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return struct(
            *count_columns, _mean_log_ratio(text, log_ratios).alias("log_ratio")
        )

    def add_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        assessment = metrics.dropFields("log_ratio").withField(
            "base_failed", base_failed
        )
        is_kept = ~base_failed & (metrics.log_ratio >= rules.min_log_ratio)
        return assessment.withField("kept", is_kept).withField(
            "log_ratio", metrics.log_ratio
        )

    return evaluate_once(
        evaluate_once(regexp_extract_all(text, lit(_WORD), 0), compute_metrics),
        add_flags,
    )


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flags for every row, without a shuffle. Words are split on ASCII whitespace.

    The output columns are ``doc_id``; ``n_words``; ``word_chars``, the number of code points in those words;
    ``n_symbols``, the number of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank lines that duplicate
    an earlier line; ``n_repeat_words``, the number of words in repeated trigrams; ``base_failed``, true for a short or
    repetitive text; ``kept``; and the mean ``log_ratio``.

    A null or empty text has all-zero metrics and is rejected. A score exactly at the threshold passes. Flags depend
    only on the text, so duplicate rows get the same result. Null ids are preserved.
    """
    return texts(docs).select(
        "doc_id", inline(array(_build_assessment(col("text"), log_ratios, rules)))
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the unmodified rows that :func:`assess_quality` marks as ``kept``."""
    return docs.filter(_build_assessment(sanitize_text(), log_ratios, rules).kept)
