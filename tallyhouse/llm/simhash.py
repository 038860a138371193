"""Near-duplicate detection: transitively group documents whose SimHash fingerprints have a small Hamming distance.

Each text is read once. Fingerprints are deduplicated before the search, so many exact copies cost no more than one
document, and only 64-bit values are shuffled until the duplicates are dropped. Matching pairs are reduced to spanning
edges in the task that finds them, so the full set of pairs in a dense cluster is never materialised.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, count_if, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    flatten_bytes,
    slice_batches,
    lengths_to_offsets,
    segment_ids,
    split_normalized_words,
)
from tallyhouse.llm.components import connected_components, spanning_edges
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    select_keyed_texts,
    prepare_build_side,
)
from tallyhouse.llm.vantage import find_pairs_within_radius
from tallyhouse.operators.joins import look_up, without_match
from tallyhouse.workspace import pin, pin_and_measure

SHINGLE_WORDS, MAX_DISTANCE = 3, 2

_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def shingle_hashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined word shingle, and each text's offset into the hash array.

    A text shorter than ``shingle_words`` produces one shingle, and a text with no words produces none.
    """
    words, word_offsets = split_normalized_words(texts)
    data, word_starts = flatten_bytes(words)
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    text_ids = segment_ids(offsets)
    first = np.arange(len(text_ids)) + (word_offsets - offsets)[text_ids]
    starts = word_starts[first] + 1
    ends = word_starts[np.minimum(first + shingle_words, word_offsets[text_ids + 1])]
    joined = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return (
        np.fromiter(
            (xxh64_intdigest(joined[a:b], _SEED) for a, b in spans),
            np.uint64,
            len(text_ids),
        ),
        offsets,
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each segment's hashes, counting byte values instead of single bits."""
    sizes = np.diff(offsets)
    bin_offsets = segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(sizes) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > sizes[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``KEY_COLUMNS`` and signed 64-bit ``fingerprint``, which is zero for a text with no words."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = _majority_bits(*shingle_hashes(batch["text"], shingle_words))
            yield batch.select(KEY_COLUMNS).append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return each row's ``KEY_COLUMNS``, ``fingerprint``, ``root`` and ``component_id``.

    ``root`` is the group's minimum fingerprint. ``component_id`` is its minimum document id, or null if all of its
    ids are null. Null, empty and blank texts get fingerprint zero, which is matched like any other. Duplicate rows
    are all returned in the same group. Empty input returns an empty result.
    """
    fingerprints = pin(fingerprint_documents(docs, shingle_words))
    nodes = pin(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = pin(find_pairs_within_radius(nodes, max_distance, thin_out=spanning_edges))
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return look_up(
        fingerprints, look_up(nodes.drop("least_id"), groups, ["root"]), ["fingerprint"]
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group returned by :func:`near_duplicate_groups`.

    Ties on id are broken by text hash. If several rows have the same id and text, an arbitrary one is kept.
    """
    canonical = groups.filter(col("doc_id").eqNullSafe(col("component_id"))).groupBy(
        "root", "doc_id"
    )
    canonical = canonical.agg(
        F.min("text_hash").alias("text_hash"), (count("*") > 1).alias("is_tied")
    )
    canonical, n_ties = pin_and_measure(canonical, count_if("is_tied"))
    keys_to_drop = without_match(
        groups.select(*KEY_COLUMNS).distinct(),
        canonical.filter("NOT is_tied"),
        KEY_COLUMNS,
    )
    deduplicated = join_on_document_key(
        docs, prepare_build_side(keys_to_drop, 16), "left_anti"
    )
    if not n_ties:
        return deduplicated
    tied_docs = join_on_document_key(
        docs, prepare_build_side(canonical.filter("is_tied"), 32), "inner"
    )
    resolved_ties = tied_docs.groupBy("verdicts.root").agg(
        any_value(struct("docs.*")).alias("row")
    )
    return deduplicated.union(resolved_ties.select("row.*"))
