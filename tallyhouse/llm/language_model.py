"""Train a self-attention language model on a corpus, and score documents with it and with a unigram baseline.

Both models treat a text as its words, with A-Z lowercased, followed by an end token. The network reads the words as
subword ids. Every training token is counted and contributes to exactly one gradient step: texts are hash-partitioned
into shards, each shard trains its own replica of the network, and the replicas are averaged after each of a few rounds
over increasingly large portions of the corpus. Shard assignment and ordering depend only on the texts, so the model is
independent of input partitioning and cluster size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    flatten_lists,
    slice_batches,
    list_array,
    lengths_to_offsets,
    split_normalized_words,
    segment_sums,
)
from tallyhouse.llm.attention import WIDTH, AttentionModel, Trainer
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.documents import texts
from tallyhouse.llm.token_classes import GROUPS
from tallyhouse.llm.token_ids import EncodingCache
from tallyhouse.workspace import pin, pin_and_measure

PORTIONS = (1, 7, 56)
"""Relative data size of each round. Small early rounds align the replicas before the bulk of the training."""

SHARD_WORDS = 4_000_000
"""Approximate number of training words per replica. Averaging replicas trained on far fewer gives a poor model."""

FREQUENT_WORDS = 500_000
_LONGEST_FREQUENT_WORD = 64

SMOOTHING = 0.5

# Every word starts with a space, so the empty string is free to use as the end-of-text token.
_END_TOKEN = ""

_COUNT_BATCH_BYTES = 32 * 2**20


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of each training ``word`` and its ``count``, plus total and distinct counts. Includes end tokens."""

    table: DataFrame
    total: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, limit=_COUNT_BATCH_BYTES):
                words = pa.chunked_array(
                    split_normalized_words(chunk["text"])[0]
                    for chunk in slice_batches([batch])
                )
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
                yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})

        counts = (
            texts(docs)
            .mapInArrow(count_words, "word string, count bigint")
            .groupBy("word")
        )
        counts = counts.agg(F.sum("count").alias("count"))
        table, total, distinct = pin_and_measure(counts, F.sum("count"), F.count("*"))
        return cls(table, total or 0, distinct)

    def frequent(self, limit: int) -> pa.RecordBatch:
        """Return the end token and up to ``limit`` of the most frequent short words, excluding ties at the cutoff."""
        words = self.table.filter(length("word").between(1, _LONGEST_FREQUENT_WORD))
        # Safe to collect: a corpus of n words has fewer than sqrt(2 n) distinct counts.
        histogram = sorted(
            words.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        cumulative = zip(
            histogram, accumulate(n_words for _, n_words in histogram), strict=True
        )
        cutoff = next(
            (
                count
                for (count, _), running_total in cumulative
                if running_total > limit
            ),
            0,
        )
        top_words = (
            words.filter(col("count") > cutoff)
            .union(self.table.filter(col("word") == _END_TOKEN))
            .toArrow()
        )
        return pa.record_batch(
            [column.combine_chunks() for column in top_words.columns],
            top_words.column_names,
        )


@dataclass(frozen=True)
class LanguageModel:
    """The trained model returned by :func:`train_language_model`."""

    codec: BytePairCodec
    words: WordCounts
    network: AttentionModel


def _encode_subwords(
    words: pa.DictionaryArray, offsets: np.ndarray, cache: EncodingCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode word sequences, returning the flattened subword ids and each sequence's offset into them."""
    ids, word_offsets = flatten_lists(
        list_array(*cache.encode_texts(words.dictionary)).take(words.indices)
    )
    return ids, word_offsets[offsets]


def _count_subwords(word_counts: WordCounts, codec: BytePairCodec) -> np.ndarray:
    """Count each subword id in the corpus, encoding each distinct word once. The last id is the end token."""
    end_id = len(codec.tokens)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_id + 1)
        cache = EncodingCache(codec.encode, limit=0)
        for batch in batches:
            ids, offsets = cache.encode_texts(batch["word"])
            counts = batch["count"].to_numpy()
            lengths = np.diff(offsets)
            totals += np.bincount(ids, np.repeat(counts, lengths), len(totals))
            totals[end_id] += counts[lengths == 0].sum()
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    id_counts = (
        word_counts.table.mapInArrow(count_ids, "id bigint, count double")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(id_counts[0].to_numpy(), id_counts[1].to_numpy(), end_id + 1)


def _train_one_pass(
    docs: DataFrame, network: AttentionModel, codec: BytePairCodec, learning_rate: float
) -> tuple[AttentionModel, np.ndarray]:
    """Train for one pass over ``docs`` and return the updated network and the token pair counts.

    Each weight row is updated by the mean of its per-task deltas, weighted by token count. The pair counts are stacked
    below the weights as extra rows, so a single aggregation sums both.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate)
        cache = EncodingCache(codec.encode)
        n_tokens = 0
        for batch in slice_batches(batches):
            words, offsets = split_normalized_words(batch["text"])
            ids, offsets = _encode_subwords(words.dictionary_encode(), offsets, cache)
            trainer.learn(ids, offsets, len(codec.tokens))
            n_tokens += len(ids) + len(batch)
        updates = np.vstack(
            [
                (trainer.model.weights - network.weights) * n_tokens,
                trainer.pairs.reshape(-1, WIDTH),
            ]
        )
        rows = np.flatnonzero(updates.any(axis=1))
        values = list_array(updates[rows].ravel(), np.arange(len(rows) + 1) * WIDTH)
        yield pa.record_batch(
            {
                "row": rows,
                "tokens": np.full(len(rows), float(n_tokens)),
                "cells": values,
            }
        )

    by_row = (
        docs.select("text")
        .mapInArrow(train_partition, "row bigint, tokens double, cells array<double>")
        .groupBy("row")
    )
    totals = by_row.agg(
        F.sum("tokens"), *(F.sum(col("cells")[i]) for i in range(WIDTH))
    ).toArrow()
    rows, n_tokens, *columns = (column.to_numpy() for column in totals.columns)
    weights = network.weights.copy()
    pair_counts = np.zeros((GROUPS, GROUPS))
    values = np.column_stack(columns)
    is_weight = rows < len(weights)
    weights[rows[is_weight]] += values[is_weight] / n_tokens[is_weight, None]
    pair_counts.reshape(-1, WIDTH)[rows[~is_weight] - len(weights)] = values[~is_weight]
    return network._replace(weights=weights), pair_counts


def train_language_model(
    docs: DataFrame,
    codec: BytePairCodec,
    portions: Sequence[int] = PORTIONS,
    learning_rate: float = 0.2,
    shard_words: int = SHARD_WORDS,
) -> LanguageModel:
    """Train for one epoch on the full text of every document. Duplicate rows count once per occurrence.

    A null or blank text contributes only an end token. Empty input gives a network with roughly uniform predictions.
    """
    docs = texts(docs)
    word_counts = WordCounts.of(docs)
    lexical_order = np.append(
        pc.sort_indices(codec.tokens).to_numpy().astype(np.intp), len(codec.tokens)
    )
    network = AttentionModel.untrained(
        _count_subwords(word_counts, codec), lexical_order
    )
    bucket = pmod(xxhash64("doc_id", octet_length("text")), lit(sum(portions)))
    pair_totals = 0
    for round_num, (start, end) in enumerate(
        pairwise(accumulate(portions, initial=0)), 1
    ):
        n_shards = (
            math.ceil(word_counts.total * (end - start) / sum(portions) / shard_words)
            or 1
        )
        portion = docs.filter(bucket.between(start, end - 1)).select(
            "text", xxhash64("doc_id", "text").alias("place")
        )
        sharded = portion.repartitionById(
            n_shards, pmod("place", lit(n_shards)).cast("int")
        )
        network, pairs = _train_one_pass(
            sharded.sortWithinPartitions("place"),
            network,
            codec,
            learning_rate / round_num,
        )
        pair_totals += pairs
    return LanguageModel(
        codec,
        word_counts,
        network._replace(classes=network.classes.with_pairs(pair_totals)),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the network's base-10 log probability of its full text and end token.

    ``base_score`` is the same measure under the smoothed unigram model. ``n_tokens`` counts the words and end token,
    ``n_known`` those seen in training, and ``train_tokens`` all tokens in the training corpus. A null or blank text is
    scored as just an end token. Duplicate rows and null ids are preserved.

    The counts of up to ``frequent_words`` words are shipped to every task, which removes the hot keys from the join
    that looks up the remaining words.
    """
    codec = model.codec
    network = model.network
    frequent = model.words.frequent(frequent_words)
    end_count = (
        pc.sum(frequent["count"].filter(pc.equal(frequent["word"], _END_TOKEN))).as_py()
        or 0
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = EncodingCache(codec.encode)
        for batch in slice_batches(batches):
            words, offsets = split_normalized_words(batch["text"])
            encoded = words.dictionary_encode()
            indices = pc.index_in(frequent["word"], encoded.dictionary)
            counts = np.zeros(len(encoded.dictionary))
            counts[indices.drop_null().to_numpy()] = (
                frequent["count"].filter(indices.is_valid()).to_numpy()
            )
            gains = np.log10(1 + counts / SMOOTHING).take(encoded.indices.to_numpy())
            n_rare = segment_sums(gains == 0, offsets)
            log_probabilities = network.log_probabilities(
                *_encode_subwords(encoded, offsets, cache), len(codec.tokens)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "n_frequent": np.diff(offsets) - n_rare + (end_count > 0),
                    "gain": segment_sums(gains, offsets, np.float64)
                    + math.log10(1 + end_count / SMOOTHING),
                    "score": log_probabilities / math.log(10),
                    "rare": list_array(
                        words.filter(gains == 0), lengths_to_offsets(n_rare)
                    ),
                }
            )

    # A token's gain is its unigram log probability minus that of an unseen token.
    schema = "doc_id bigint, n_tokens bigint, n_frequent bigint, gain double, score double, rare array<string>"
    scored = pin(
        texts(docs)
        .mapInArrow(score_batches, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    rare = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.words.table, "word")
        .groupBy("row")
    )
    rare = rare.agg(
        F.count("*").alias("n_rare"),
        F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
    )
    unseen_log_prob = math.log10(
        SMOOTHING / (model.words.total + SMOOTHING * (model.words.distinct + 1))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        lit(model.words.total).cast("bigint").alias("train_tokens"),
        (
            col("n_tokens") * unseen_log_prob + col("gain") + zeroifnull("rare_gain")
        ).alias("base_score"),
        "score",
    )
