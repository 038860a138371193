"""Align two tokenizations of a corpus to learn a mapping between the tokenizers' vocabularies.

Documents are grouped by their full text, so each distinct text is tokenized and aligned once. Its links are stored
with the text's occurrence count, which weights the corpus-wide counts, and its metrics are joined back to every
document with that text. Duplicates are aggregated before the shuffle, so heavily repeated texts do not cause skew.

Null and empty texts have no tokens, nor do texts that fail to round-trip through a tokenizer byte for byte: all their
metrics are zero. Every input row is returned, including rows with a null id and duplicates, which each count
separately. An empty table produces empty results.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, sha2, unhex

from tallyhouse.llm.arrays import (
    flatten_lists,
    slice_batches,
    list_array,
    lengths_to_offsets,
    segment_sums,
)
from tallyhouse.llm.documents import texts
from tallyhouse.llm.token_pairs import ID_BITS, TokenizerFiles, TokenizerPair
from tallyhouse.operators.joins import look_up
from tallyhouse.workspace import scratch_path

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

_ALIGNED_SCHEMA = """digest binary, copies bigint, n_a bigint, n_b bigint, links array<bigint>, uses array<bigint>,
    groups_sha256 string, groups string"""

# Token ids, links and serialized groups use about 40 times as much memory as the input text.
_MAX_BATCH_BYTES = 2**20


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _align_batch(
    batch: pa.RecordBatch, tokenizers: TokenizerPair, keep_groups: bool
) -> pa.RecordBatch:
    """Return each text's distinct ``links`` and their counts (``uses``), dropping texts without tokens."""
    chunks, offsets = tokenizers.align_texts(batch["text"])
    n_a, n_b = (chunks.field(name).to_numpy() for name in ("n_a", "n_b"))
    links, link_offsets = flatten_lists(chunks.field("links"))
    histograms = [
        np.unique(links[start:end], return_counts=True)
        for start, end in pairwise(link_offsets[offsets])
    ]
    distinct_links, link_counts = zip(*histograms, strict=True)
    distinct_offsets = lengths_to_offsets(list(map(len, distinct_links)))
    groups = pc.binary_join(list_array(chunks.field("groups"), offsets), ";")
    aligned = {
        "digest": batch["digest"],
        "copies": batch["copies"],
        "n_a": segment_sums(n_a, offsets),
        "n_b": segment_sums(n_b, offsets),
        "links": list_array(np.concatenate(distinct_links), distinct_offsets),
        "uses": list_array(np.concatenate(link_counts), distinct_offsets),
        "groups_sha256": [
            hashlib.sha256(text_groups.as_buffer()).hexdigest()
            for text_groups in groups
        ],
        "groups": groups if keep_groups else pa.nulls(len(batch), pa.string()),
    }
    return pa.record_batch(aligned).filter(segment_sums(n_a == 0, offsets) == 0)


class CorpusAlignment:
    """Token alignment for a corpus, computed on construction and written to the shared scratch directory.

    With ``keep_groups``, the alignment groups are stored too. They are several times the size of the input text.
    """

    def __init__(
        self, docs: DataFrame, files: TokenizerFiles, keep_groups: bool = False
    ):
        spark = docs.sparkSession
        broadcast = spark.sparkContext.broadcast({"files": tuple(files)})
        path = scratch_path(spark, "alignment")

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, limit=_MAX_BATCH_BYTES):
                # Workers reuse broadcast values across tasks, so store the tokenizers and their cache there.
                if "pair" not in broadcast.value:
                    broadcast.value["pair"] = TokenizerPair(
                        TokenizerFiles(*broadcast.value["files"])
                    )
                yield _align_batch(batch, broadcast.value["pair"], keep_groups)
                pa.default_memory_pool().release_unused()

        distinct_df = (
            texts(docs)
            .filter("text <> ''")
            .groupBy("text")
            .agg(count("*").alias("copies"))
        )
        distinct_df.select("*", _text_digest()).mapInArrow(
            align_partition, _ALIGNED_SCHEMA
        ).write.parquet(path)
        self._docs = texts(docs).select("doc_id", _text_digest())
        self._aligned = spark.read.schema(_ALIGNED_SCHEMA).parquet(path)

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` marking each B id's most frequent pair.

        Tied pairs are all marked as best. In a linked pair one token is a suffix of the other, so there are at most
        two pairs per byte of the two vocabularies, regardless of corpus size.
        """
        links_df = self._aligned.select("copies", inline(arrays_zip("links", "uses")))
        counts_df = links_df.groupBy("links").agg(
            F.sum(col("uses") * col("copies")).alias("count")
        )
        pairs_df = counts_df.selectExpr(
            f"links >> {ID_BITS} AS a_id", f"links % {2**ID_BITS} AS b_id", "count"
        )
        return pairs_df.withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id`` and token id ``groups`` (``a1,a2|b1;a3|b2,b3``, or null without ``keep_groups``)."""
        return look_up(
            self._docs, self._aligned.select("digest", "groups"), ["digest"]
        ).drop("digest")

    def measures(self) -> DataFrame:
        """Return each row's ``doc_id``, ``COUNT_COLUMNS`` and ``groups_sha256`` (empty if there are no tokens).

        ``n_best`` counts the links whose pair is the best for its B id; ``count_sum`` sums all links' corpus-wide counts.
        """
        pairs = (
            self.pair_counts()
            .toArrow()
            .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        )
        a_ids, b_ids, *pair_stats = (
            pairs[name].to_numpy() for name in ("a_id", "b_id", "is_best", "count")
        )
        broadcast = self._docs.sparkSession.sparkContext.broadcast(
            (a_ids << ID_BITS | b_ids, *pair_stats)
        )
        passthrough_cols = ["digest", "n_a", "n_b", "groups_sha256"]

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pair_keys, is_best, counts = broadcast.value
            for batch in batches:
                (links, offsets), (uses, _) = flatten_lists(
                    batch["links"]
                ), flatten_lists(batch["uses"])
                indices = np.searchsorted(pair_keys, links)
                weighted = {
                    "n_links": uses,
                    "n_best": uses * is_best[indices],
                    "count_sum": uses * counts[indices],
                }
                totals = {
                    name: segment_sums(values, offsets)
                    for name, values in weighted.items()
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_cols} | totals
                )

        schema = f"{self._aligned.select(passthrough_cols).schema.toDDL()}, n_links bigint, n_best bigint, count_sum bigint"
        metrics_df = self._aligned.select(
            *passthrough_cols, "links", "uses"
        ).mapInArrow(compute_metrics, schema)
        # Tokens are never empty, so exactly one pair ends at each group boundary and n_groups equals n_links.
        joined_df = look_up(
            self._docs, metrics_df.withColumn("n_groups", col("n_links")), ["digest"]
        )
        return (
            joined_df.select("doc_id", *COUNT_COLUMNS, "groups_sha256")
            .fillna(0, COUNT_COLUMNS)
            .fillna("", ["groups_sha256"])
        )
