"""Detect benchmark passages in training documents, allowing for word substitutions, with native DataFrame operations.

A spaced seed hashes only the tokens selected by a mask, so it tolerates a substitution at any other position.
Documents and benchmark items are joined on their seeds. Each hit gives a candidate alignment of the two texts, which is
then verified token by token. The masks are lossless: at least one detects every overlap that the rule accepts.

Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. Null texts,
empty texts and empty tables produce no overlaps.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import evaluate_once, with_column_once
from tallyhouse.llm.documents import (
    BROADCAST_BYTES,
    KEY_COLUMNS,
    join_on_document_key,
    select_keyed_texts,
    bloom_prefilter,
    prepare_build_side,
    sanitize_text,
)
from tallyhouse.operators.joins import look_up
from tallyhouse.workspace import pin, pin_and_measure

# Kana and ideographs are written without spaces, so each character is a separate token.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_TOKEN = rf"[\p{{L}}\p{{N}}&&[^{_CJK_RANGE}]]++|[{_CJK_RANGE}]"

# Estimated size of one seed run in a broadcast hash table.
_RUN_BYTES = 104


def _offsets(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned positions differ in at most ``substitutions`` tokens.

    Positions outside either text count as mismatches. A shorter item is treated as a single window, with the allowed
    substitutions scaled to its length and rounded down. It is seeded with ``short_masks``, or hashed whole if no
    substitutions are allowed. In a mask, 1 selects a position.

    An item with fewer than ``phrase_tokens`` tokens is ignored as a common phrase if the number of distinct texts
    that overlap it exceeds both ``common_texts`` and ``common_share`` of the corpus row count.
    """

    window: int = 14
    substitutions: int = 3
    masks: Sequence[str] = ("1111011", "10011111", "1110100011", "110100100011")
    short_masks: Sequence[str] = ("1111", "10111", "11011", "11101")
    phrase_tokens: int = 8
    common_texts: int = 20
    common_share: float = 1e-4

    def __post_init__(self):
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in (*self.masks, *self.short_masks)
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        for length in range(1, self.window + 1):
            placements = [
                {start + offset for offset in _offsets(mask)}
                for mask in self.masks_for(length)
                for start in range(length - len(mask) + 1)
            ]
            for substituted in combinations(
                range(length), self.substitutions_for(length)
            ):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    raise ValueError(
                        f"every mask misses {length} tokens with substitutions at {substituted}"
                    )

    def substitutions_for(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` tokens, where ``length`` is at most ``window``."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> Sequence[str]:
        """Return the masks that detect every overlap in a window of ``length`` tokens."""
        if length == self.window:
            return self.masks
        return self.short_masks if self.substitutions_for(length) else ["1" * length]


def _token_hashes(text: Column | str) -> Column:
    return transform(
        regexp_extract_all(lower(text), lit(_TOKEN), 0), lambda token: xxhash64(token)
    )


def _generate_seeds(
    df: DataFrame, key_cols: Sequence[str], token_hashes: Column, masks: Sequence[str]
) -> DataFrame:
    """Return the key columns, ``mask`` index, token position ``at`` and ``seed`` for each position a mask fits."""

    def seeds_for_mask(tokens: Column, mask_index: int, offsets: list[int]) -> Column:
        def hash_seed(first_token: Column, pos: Column) -> Column:
            return xxhash64(
                lit(mask_index),
                first_token,
                *(get(tokens, pos + offset) for offset in offsets[1:]),
            )

        return transform(
            F.slice(tokens, 1, greatest(size(tokens) - offsets[-1], lit(0))), hash_seed
        )

    def apply_masks(tokens: Column) -> Column:
        return array(
            [
                seeds_for_mask(tokens, mask_index, _offsets(mask))
                for mask_index, mask in enumerate(masks)
            ]
        )

    seeds = df.select(
        *key_cols,
        posexplode(evaluate_once(token_hashes, apply_masks)).alias("mask", "seeds"),
    )
    return seeds.select(*key_cols, "mask", posexplode("seeds").alias("at", "seed"))


def _distinct_items(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, list[int]]:
    """Return the deduplicated non-empty items with their ``window`` length, and the distinct window lengths."""
    items = with_column_once(
        benchmark.select("item_id", "text"),
        "item_tokens",
        _token_hashes(sanitize_text()),
    )
    items = (
        items.filter(size("item_tokens") > 0)
        .groupBy("item_tokens")
        .agg(F.min("item_id").alias("item_id"))
    )
    new_cols = {
        "item": monotonically_increasing_id(),
        "window": least(size("item_tokens"), lit(rule.window)),
    }
    items, lengths = pin_and_measure(
        items.withColumns(new_cols), array_join(collect_set("window"), " ")
    )
    return items, sorted(map(int, (lengths or "").split())) or [rule.window]


def _build_seed_runs(item_seeds: DataFrame) -> DataFrame:
    """Group each item's seeds into runs that start at ``item_at`` and repeat every ``stride`` tokens over a ``span``.

    A non-repeating seed has a span of zero. A periodic passage, such as a sequence of zeros, yields one run per seed.
    """
    seed_window = Window.partitionBy("item", "seed")
    ordered = seed_window.orderBy("at")
    pos = col("at")
    ranked = item_seeds.withColumns(
        {"gap": pos - lag(pos).over(ordered), "rank": row_number().over(ordered)}
    )
    ranked = ranked.withColumn(
        "stride", coalesce(F.min("gap").over(seed_window), lit(1))
    )
    runs = ranked.groupBy(
        "item", "seed", "stride", (pos - col("rank") * col("stride")).alias("run")
    )
    return runs.agg(
        F.min(pos).alias("item_at"), (F.max(pos) - F.min(pos)).alias("span")
    ).drop("run")


def _find_seed_hits(
    docs: DataFrame,
    items: DataFrame,
    lengths: list[int],
    rule: OverlapRule,
    broadcast_bytes: int,
) -> DataFrame:
    """Join document seeds to the items' seed runs, using only the masks that at least one item requires."""
    masks = sorted({mask for length in lengths for mask in rule.masks_for(length)})
    valid_keys = [
        length * len(masks) + masks.index(mask)
        for length in lengths
        for mask in rule.masks_for(length)
    ]
    item_seeds = _generate_seeds(items, ["item", "window"], col("item_tokens"), masks)
    item_seeds = item_seeds.filter(
        (col("window") * len(masks) + col("mask")).isin(valid_keys)
    )
    runs, num_runs = pin_and_measure(_build_seed_runs(item_seeds), count("*"))
    doc_seeds = _generate_seeds(docs, KEY_COLUMNS, _token_hashes("text"), masks).drop(
        "mask"
    )
    if num_runs * _RUN_BYTES <= broadcast_bytes:
        return doc_seeds.join(broadcast(runs), "seed")
    return bloom_prefilter(doc_seeds, runs, "seed").join(runs, "seed")


def _candidate_shifts(hits: DataFrame) -> DataFrame:
    """Return each candidate ``shift``, with the ``first`` and ``last`` item position that may match at that shift.

    A hit yields one shift per position in its run. Hits less than a span apart yield nearly the same shifts, so they
    are merged into one range first. Cost thus scales with the sum of two periodic passages' lengths, not their product.
    """
    shift = col("at") - col("item_at")
    span = col("span")
    stride = col("stride")
    ranges = hits.groupBy(
        *KEY_COLUMNS,
        "item",
        span,
        stride,
        pmod(shift, stride),
        floor(shift / (span + 1)),
    ).agg(
        (F.min(shift) - span).alias("least"),
        F.max(shift).alias("greatest"),
        F.min("item_at").alias("first"),
        (F.max("item_at") + span).alias("last"),
    )
    return ranges.withColumn("shift", explode(sequence("least", "greatest", stride)))


def _candidate_alignments(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the document and item token ranges surrounding the seed hits for each candidate shift."""
    shift = col("shift")
    item_start = greatest(F.min("first") - rule.window, -shift, lit(0))
    return (
        _candidate_shifts(hits)
        .groupBy(*KEY_COLUMNS, "item", shift)
        .agg(
            item_start.alias("item_start"),
            (item_start + shift).alias("start"),
            (F.max("last") + rule.window - item_start).alias("length"),
        )
    )


def _verify_overlap(rule: OverlapRule) -> Column:
    """Return the token range of an alignment's windows that satisfy the rule. Its fields are null if none do."""
    min_matches = expr(
        f"int(`window` - `window` * {rule.substitutions} DIV {rule.window})"
    )

    def get_overlap_range(match_positions: Column) -> Column:
        def index_if_window_matches(pos: Column, index: Column) -> Column:
            return when(
                get(match_positions, index + min_matches - 1) - pos < rule.window, index
            )

        window_starts = transform(match_positions, index_if_window_matches)
        first = array_min(window_starts)
        last = array_max(window_starts) + min_matches - 1
        return struct(
            (col("start") + get(match_positions, first)).alias("first_token"),
            (col("start") + get(match_positions, last) + 1).alias("end_token"),
            (last - first + 1).alias("matched_tokens"),
        )

    def position_if_equal(token: Column, pos: Column) -> Column:
        return when(token == get("item_tokens", col("item_start") + pos), pos)

    return evaluate_once(
        array_compact(transform("stretch", position_if_equal)), get_overlap_range
    )


def _drop_common_phrases(
    overlaps: DataFrame, docs: DataFrame, rule: OverlapRule
) -> DataFrame:
    overlaps = pin(overlaps)
    threshold = max(rule.common_texts, rule.common_share * docs.count())
    short_items = overlaps.filter(col("window") < rule.phrase_tokens).groupBy("item")
    common_items = short_items.agg(count_distinct("text_hash").alias("texts")).filter(
        col("texts") > threshold
    )
    common_items, num_common = pin_and_measure(common_items, count("*"))
    if num_common:
        warnings.warn(
            f"benchmark items that are everyday phrases, and so ignored: {num_common}",
            stacklevel=3,
        )
    return overlaps.join(common_items, "item", "left_anti")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a ``benchmark`` item (``item_id``, ``text``).

    Each row has the document's ``KEY_COLUMNS``, the ``item_id``, the document token range from ``first_token`` to
    ``end_token`` (exclusive), and its ``matched_tokens`` count. Items with identical tokens are deduplicated to the
    lowest id, and duplicate documents count once. A warning reports how many items were ignored as common phrases.

    The benchmark seeds are broadcast if they fit in ``broadcast_bytes``. Otherwise a fixed-size Bloom filter is
    broadcast instead, and only the document seeds that pass it are shuffled.
    """
    docs, (items, lengths) = select_keyed_texts(docs), _distinct_items(benchmark, rule)
    alignments = pin(
        _candidate_alignments(
            _find_seed_hits(docs, items, lengths, rule, broadcast_bytes), rule
        )
    )
    candidates = join_on_document_key(
        docs,
        prepare_build_side(
            alignments.select(*KEY_COLUMNS).distinct(), 16, broadcast_bytes
        ),
        "left_semi",
    )
    candidates = candidates.dropDuplicates(KEY_COLUMNS).select(
        *KEY_COLUMNS, _token_hashes("text").alias("tokens")
    )
    token_slice = F.slice("tokens", col("start") + 1, col("length"))
    slices = (
        look_up(alignments, candidates, KEY_COLUMNS, "inner")
        .withColumn("stretch", token_slice)
        .drop("tokens")
    )
    overlap_range = inline(array(_verify_overlap(rule)))
    verified = slices.join(items, "item").select(
        "item", "window", *KEY_COLUMNS, "item_id", overlap_range
    )
    verified = verified.filter(col("matched_tokens").isNotNull())
    if lengths[0] < rule.phrase_tokens:
        verified = _drop_common_phrases(verified, docs, rule)
    return verified.drop("item", "window")


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and overlap count, given the :func:`find_overlaps` output.

    ``matched_tokens`` and ``item_id`` describe the longest overlap, with ties broken by the highest id.
    """
    longest = F.max(struct("matched_tokens", "item_id")).alias("longest")
    overlap_stats = overlaps.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_overlaps"), longest
    )
    return look_up(
        select_keyed_texts(docs).select(*KEY_COLUMNS), overlap_stats, KEY_COLUMNS
    ).select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        coalesce("n_overlaps", lit(0)).alias("n_overlaps"),
        coalesce("longest.matched_tokens", lit(0)).alias("matched_tokens"),
        "longest.item_id",
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop documents that appear in the :func:`find_overlaps` output, leaving other rows unchanged."""
    return join_on_document_key(
        docs,
        prepare_build_side(overlaps.select(*KEY_COLUMNS).distinct(), 16),
        "left_anti",
    )


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any ``benchmark`` item, leaving other rows unchanged."""
    return drop_contaminated(docs, find_overlaps(docs, benchmark, rule))
