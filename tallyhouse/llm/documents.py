"""Shared helpers for corpus jobs to read documents, derive their keys, and join results back to them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallyhouse.workspace import pin_and_measure

KEY_COLUMNS = ["doc_id", "text_hash"]
"""Composite key that identifies a document even if its id is null or reused. Duplicate rows share the same key."""

BROADCAST_BYTES = 64 * 2**20

ROW_OVERHEAD = 64
"""Per-row overhead in a broadcast hash table, in bytes."""

BLOOM_FILTER_WORDS = 2**20
"""The size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast."""


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and the sanitized ``text``."""
    return texts(docs).select("doc_id", xxhash64("text").alias("text_hash"), "text")


def join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a DataFrame keyed by ``KEY_COLUMNS``, regardless of any other columns."""
    same_id = col("docs.doc_id").cast("bigint").eqNullSafe(col("verdicts.doc_id"))
    same_text = xxhash64(sanitize_text("docs.text")) == col("verdicts.text_hash")
    return docs.alias("docs").join(results.alias("verdicts"), same_id & same_text, how)


def prepare_build_side(
    df: DataFrame, bytes_per_row: Column | int, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join. Broadcast it if it fits in ``broadcast_bytes``, otherwise shuffle it.

    Either way it is the build side of a hash join, so the texts on the probe side are never sorted.
    """
    materialized, size_bytes = pin_and_measure(
        df, F.sum(lit(ROW_OVERHEAD).cast("bigint") + bytes_per_row)
    )
    return (
        broadcast(materialized)
        if (size_bytes or 0) <= broadcast_bytes
        else materialized.hint("shuffle_hash")
    )


def bloom_prefilter(df: DataFrame, members: DataFrame, hash_expr: str) -> DataFrame:
    """Keep rows whose 64-bit hash appears in ``members``, plus a few false positives, without shuffling ``df``.

    ``hash_expr`` is the SQL expression for the hash on both sides. ``members`` is broadcast as a Bloom filter of at
    most ``BLOOM_FILTER_WORDS`` rows. With a million members, the false positive rate is below 0.5 percent.
    """
    word_index = expr(f"pmod({hash_expr}, {BLOOM_FILTER_WORDS})")
    mask = reduce(
        Column.bitwiseOR,
        (
            expr(f"shiftleft(1L, int(({hash_expr} >> {pos}) & 63))")
            for pos in (40, 46, 52)
        ),
    )
    bloom_filter = members.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
