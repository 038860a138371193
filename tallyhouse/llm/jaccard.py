"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Sets are compared in bounded-size tiles, each within one narrow band of set sizes. In a tile, the Hamming distance
between two bitmap signatures gives an upper bound on their overlap (Sandes et al., "Bitmap filter", 2020). Only pairs
that can reach the threshold are verified by intersecting their sorted arrays.

Tiling a whole band would take quadratic time, so prefix filtering splits each band into cells, one per shingle that
appears in a set's prefix (its rarest shingles). Similar sets always share a prefix shingle (Chaudhuri et al.,
"A primitive operator for similarity joins", 2006), so no match is lost. Identical sets are deduplicated first.

Positional filtering prunes further: the later the first shared shingle appears in a set, the smaller a matching set
must be (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Copies edited too heavily to
match are therefore not compared with the others. Only sets that pass this filter and still have no match are compared
with a whole cell.

Shingles and sets are identified by 64-bit hashes. Words are split on ASCII whitespace, with A-Z lowercased. Null,
empty and blank texts have an empty set and match nothing. All rows are preserved, including duplicates and rows with
a null id, and empty input gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    slice_batches,
    list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    select_keyed_texts,
    prepare_build_side,
    texts,
)
from tallyhouse.llm.shingle_sets import (
    pairwise_hamming_distance,
    fold_signatures,
    overlap,
    mix64,
    set_ids,
    shingle_sets,
    signature,
)
from tallyhouse.operators.joins import look_up, with_match
from tallyhouse.workspace import pin_and_measure

_POSTING_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("set_id", "<i8"),
        ("band", "<u2"),
        ("leads", "?"),
        ("place", "<i4"),
    ]
)

_CELL_ASSIGNMENT_SCHEMA = "cell bigint, set_id bigint, place int"

_SETS_PER_TASK = 2**15
_ARRAYS_PER_TASK = 2**12
_PAIRS_PER_TASK = 2**18

_PARTNERS_PER_SALT = 32


@dataclass(frozen=True)
class JoinRule:
    """Criteria for matching two documents. The last three fields only limit memory use and do not affect results."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_sets: int = 128
    common_shingles: int = 2**19
    postings_per_shard: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold lies above 0 and at most at 1"
            )

    def is_reached(self, overlap_size, size_sum):
        """Check whether two sets meet the threshold, given overlap and size sum as numbers, arrays or columns."""
        return self.threshold.denominator * overlap_size >= self.threshold.numerator * (
            size_sum - overlap_size
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared shingle with every match, under any global ordering."""
        return size - math.ceil(self.threshold * size) + 1

    def leading_length(self, size: int) -> int:
        """Return the prefix length that suffices for matching sets of equal or greater size."""
        return size - math.ceil(2 * self.threshold / (1 + self.threshold) * size) + 1

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a match for a set of ``size`` whose first ``position`` shingles are unshared."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            call_function(
                "div", (size - position) * (numerator + denominator), lit(numerator)
            )
            - size
        )

    @cached_property
    def band_starts(self) -> np.ndarray:
        """The minimum set size of each band. Matching sets fall in the same or adjacent bands."""
        starts = [1]
        ratio = min(self.threshold, Fraction(9, 10))
        while starts[-1] < 2**31:
            starts.append(math.floor(starts[-1] / ratio) + 1)
        return np.array(starts)


class _Tile(NamedTuple):
    """Two blocks of sets with an upper ``bound`` on each pair's similarity, or zero for pruned pairs."""

    left: np.ndarray
    right: np.ndarray
    bound: np.ndarray
    left_roots: np.ndarray
    right_roots: np.ndarray


def _coalesce_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    return df.coalesce(math.ceil(row_count / rows_per_task) or 1)


def _stored(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Materialize a reused result and coalesce it by row count, since it is often much smaller than its input."""
    return _coalesce_by_row_count(*pin_and_measure(df, F.count("*")), rows_per_task)


def _distinct_sets(batch: pa.RecordBatch, rule: JoinRule) -> dict[int, np.ndarray]:
    sets = shingle_sets(batch["text"], rule.shingle_words)
    return {
        set_id: shingles
        for set_id, shingles in zip(set_ids(sets).tolist(), sets, strict=True)
        if len(shingles)
    }


def _summarize_sets(docs: DataFrame, rule: JoinRule) -> DataFrame:
    """Compute each row's set id, size and signature. A batch's first row also lists shingles recurring in its sets."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            ids = set_ids(sets)
            shingles = np.sort(
                np.concatenate(
                    list(dict(zip(ids.tolist(), sets, strict=True)).values())
                )
            )
            recurring = shingles[1:][shingles[1:] == shingles[:-1]].view(np.int64)
            summary = {
                "set_id": ids,
                "size": np.fromiter(map(len, sets), np.int64),
                "signature": pa.array(map(signature, sets), pa.binary()),
                "recurring": list_array(
                    recurring, np.append(0, np.full(len(sets), len(recurring)))
                ),
            }
            yield pa.record_batch({name: batch[name] for name in KEY_COLUMNS} | summary)

    schema = "doc_id bigint, text_hash bigint, set_id bigint, size bigint, signature binary, recurring array<bigint>"
    return select_keyed_texts(docs).mapInArrow(summarize_batches, schema)


def _most_frequent_shingles(
    summaries: DataFrame, rule: JoinRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top shingles and counts in hash order. Prefixes avoid them, so boilerplate creates no cells."""
    counts = (
        summaries.select(explode("recurring").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    top = counts.orderBy(desc("count"), "shingle").limit(rule.common_shingles).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["count"].to_numpy()[order]


def _select_prefix(
    shingles: np.ndarray, length: int, common: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a set's first ``length`` shingles, ordered by frequency and then by hash."""
    if not len(common):
        return shingles[:length]
    for candidates in (shingles[: length + length // 2], shingles):
        indices = np.searchsorted(common, candidates)
        candidate_counts = counts.take(indices, mode="clip") * (
            common.take(indices, mode="clip") == candidates
        )
        if np.count_nonzero(candidate_counts == 0) >= length:
            break
    return candidates[np.argsort(candidate_counts, kind="stable")[:length]]


def _assign_to_adjacent_bands(postings: np.ndarray) -> pa.Table:
    """Assign each posting to its shingle's cell in both its own band and the next band."""
    cells = [
        mix64(postings["shingle"] + mix64(postings["band"] + np.uint64(offset)))
        for offset in (0, 1)
    ]
    repeated_columns = {
        name: np.tile(postings[name], 2) for name in ("set_id", "leads", "place")
    }
    return pa.table({"cell": np.concatenate(cells).view(np.int64), **repeated_columns})


def _assign_candidate_cells(shard: pa.Table) -> pa.Table:
    """Assign a shard's postings to cells, dropping rare-shingle cells with one set or no leading-prefix posting.

    A rare shingle's cell is fully contained in the shard. Its id is derived from its member sets, so near-duplicates
    share a single cell instead of one per shingle.
    """
    postings = flatten_bytes(shard["postings"].combine_chunks())[0].view(_POSTING_DTYPE)
    if shard["is_common"][0].as_py():
        return _assign_to_adjacent_bands(postings).drop_columns("leads")
    order = np.argsort(np.ascontiguousarray(postings["shingle"]))
    equals_next = np.diff(postings["shingle"][order]) == 0
    repeated = postings[
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    ]
    assignments = _assign_to_adjacent_bands(repeated).group_by(
        ["cell", "set_id"], use_threads=False
    )
    assignments = assignments.aggregate([("leads", "any"), ("place", "min")])
    _, cell, sizes = np.unique(
        assignments["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    ids = assignments["set_id"].to_numpy()
    cell_ids = np.zeros(len(sizes), np.int64)
    np.add.at(cell_ids, cell, ids)
    is_needed = (sizes > 1) & (
        np.bincount(cell, assignments["leads_any"].to_numpy()) > 0
    )
    return pa.table(
        {"cell": cell_ids[cell], "set_id": ids, "place": assignments["place_min"]}
    ).filter(is_needed[cell])


def _compute_tile_bounds(
    batches: Iterator[pa.RecordBatch], rule: JoinRule
) -> Iterator[_Tile]:
    """Compute each tile's similarity bounds from bitmaps. Sets with the same ``root`` are already connected."""
    for batch in batches:
        members, offsets = batch["members"].values, batch["members"].offsets.to_pylist()
        ids, roots, sizes, blocks = (
            members.field(f).to_numpy() for f in ("set_id", "root", "size", "block")
        )
        signatures = members.field("signature").to_numpy(zero_copy_only=False)
        for (start, end), low, high in zip(
            pairwise(offsets), batch["low"].to_pylist(), batch["high"].to_pylist()
        ):
            bitmaps = fold_signatures(signatures[start:end])
            left, right = (
                start + np.flatnonzero(blocks[start:end] == block)
                for block in (low, high)
            )
            size_sum = sizes[left, None] + sizes[right]
            bound = (
                size_sum
                - pairwise_hamming_distance(
                    bitmaps[left - start], bitmaps[right - start]
                )
            ) // 2
            bound = np.minimum(bound, np.minimum(sizes[left, None], sizes[right]))
            is_candidate = rule.is_reached(bound, size_sum) & (
                roots[left, None] != roots[right]
            )
            if is_candidate.any():
                yield _Tile(
                    ids[left],
                    ids[right],
                    is_candidate * bound / (size_sum - bound),
                    roots[left],
                    roots[right],
                )


def _rebatch(
    chunks: Iterator[dict[str, np.ndarray]], min_rows: int = 2**16
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in map(pa.record_batch, chunks):
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _join_pair_arrays(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """Join each pair to the shingle arrays of its endpoints, as ``left`` and ``right``.

    Sets that appear in many pairs are salted to reduce skew, and their arrays are replicated once per salt.
    """
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_set = pairs.selectExpr("explode(array(src, dst)) AS set_id").groupBy("set_id")
    salts_needed = least(ceil(F.count("*") / _PARTNERS_PER_SALT), lit(n_partitions))
    hot_keys = prepare_build_side(
        by_set.agg(salts_needed.alias("shares")).filter("shares > 1"), 16
    )
    n_salts = coalesce("shares", lit(1))
    salted = look_up(arrays, hot_keys, ["set_id"]).withColumn(
        "share", explode(sequence(lit(0), n_salts - 1))
    )
    salted = salted.select("set_id", "share", "shingles").dropDuplicates(
        ["set_id", "share"]
    )
    for endpoint in ("src", "dst"):
        pairs = look_up(pairs, hot_keys.toDF(endpoint, "shares"), [endpoint])
        pairs = pairs.withColumn(
            f"{endpoint}_share", pmod(F.hash("src", "dst"), n_salts)
        ).drop("shares")
    for endpoint, side in (("src", "left"), ("dst", "right")):
        pairs = pairs.join(
            salted.toDF(endpoint, f"{endpoint}_share", side),
            [endpoint, f"{endpoint}_share"],
        )
    return pairs.select("src", "dst", "left", "right")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``set_id`` to its ``root``, the minimum id in its component. Roots have no row."""
    edges, edge_count = pin_and_measure(edges.select("src", "dst"), F.count("*"))
    roots = connected_components(
        _coalesce_by_row_count(edges, edge_count, _PAIRS_PER_TASK)
    )
    return _coalesce_by_row_count(roots, edge_count, _PAIRS_PER_TASK).toDF(
        "set_id", "root"
    )


def _partner_pairs(best_candidates: DataFrame) -> DataFrame:
    return best_candidates.filter("partner IS NOT NULL").selectExpr(
        "partner AS src", "set_id AS dst"
    )


class JaccardJoin:
    """Similarity self-join of documents. Construction scans the texts twice: to summarize sets and to assign cells."""

    def __init__(self, docs: DataFrame, rule: JoinRule = JoinRule()):
        self._docs, self._rule = docs, rule
        summaries, row_count, n_shingles = pin_and_measure(
            _summarize_sets(docs, rule), F.count("*"), F.sum("size")
        )
        summaries = _coalesce_by_row_count(summaries, row_count, _SETS_PER_TASK)
        self._rows = summaries.drop("recurring")
        self._sets = (
            self._rows.filter("size > 0")
            .select("set_id", "size", "signature")
            .distinct()
        )
        assignments = self._seat(
            _most_frequent_shingles(summaries, rule), n_shingles or 0
        ).groupBy("cell", "set_id")
        assignments = _stored(
            assignments.agg(F.min("place").alias("place")), _PAIRS_PER_TASK
        )
        cells = (
            assignments.groupBy("cell")
            .agg(F.count("*").alias("cell_sets"))
            .filter("cell_sets > 1")
        )
        self._seats = _stored(
            look_up(assignments, cells, ["cell"], "inner"), _PAIRS_PER_TASK
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``set_id`` (shared by documents with identical shingles) and ``n_shingles``."""
        return self._rows.selectExpr("doc_id", "set_id", "size AS n_shingles")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets, ``src`` < ``dst``, with their ``overlap`` and ``similarity``.

        The pair count is quadratic in the number of near-duplicates of a text; :meth:`groups` skips most such pairs.
        """
        blocks = self._placed(
            _stored(
                self._sized(self._seats.withColumn("root", col("set_id"))),
                _PAIRS_PER_TASK,
            )
        )
        candidates = _stored(self._candidates(blocks), _PAIRS_PER_TASK)
        return self._verified(
            candidates,
            self._arrays(candidates.selectExpr("explode(array(src, dst)) AS set_id")),
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches."""
        doc_counts = (
            self._rows.filter("size > 0")
            .groupBy("set_id")
            .agg(F.count("*").alias("n_links"))
        )
        edges = self.links().selectExpr("stack(2, src, dst, dst, src) AS (own, set_id)")
        match_counts = look_up(edges, doc_counts, ["set_id"]).selectExpr(
            "own AS set_id", "n_links"
        )
        totals = (
            doc_counts.union(match_counts)
            .groupBy("set_id")
            .agg((F.sum("n_links") - 1).alias("n_links"))
        )
        return look_up(self._rows, totals, ["set_id"]).select(
            "doc_id", zeroifnull("n_links").alias("n_links")
        )

    def groups(self) -> DataFrame:
        """Return each row's ``KEY_COLUMNS``, ``n_shingles`` and ``component_id``, the minimum id in its component.

        Each set is first verified against only its best candidate, which connects most near-duplicates in linear time.
        Large cells resample candidates as long as the savings exceed the cost. Finally, all remaining candidate pairs
        that span components are verified, which avoids an all-pairs comparison of large near-duplicate clusters.
        """
        best_candidates = _stored(
            self._likeliest(self._seats.withColumn("root", col("set_id")), 0),
            _PAIRS_PER_TASK,
        )
        arrays = self._arrays(best_candidates)
        roots = _find_roots(self._verified(_partner_pairs(best_candidates), arrays))

        seed, prev_replicas = 0, math.inf
        while True:
            sets = best_candidates.join(roots, "set_id", "left").selectExpr(
                "set_id", "coalesce(root, set_id) AS root"
            )
            assignments = _stored(
                self._seats.join(self._sized(sets), "set_id"), _PAIRS_PER_TASK
            )
            blocks, count, replicas = pin_and_measure(
                self._placed(assignments), F.count("*"), F.sum(col("meets") - 1)
            )
            if not replicas or min(replicas, prev_replicas - replicas) <= count:
                break
            seed, prev_replicas = seed + 1, replicas
            large_cells = with_match(
                assignments.drop("size"), blocks.filter("meets > 1"), ["cell"]
            )
            pairs = _partner_pairs(self._likeliest(large_cells, seed))
            roots = _find_roots(
                self._verified(_stored(pairs, _PAIRS_PER_TASK), arrays)
                .select("src", "dst")
                .union(roots)
            )

        remaining_pairs = self._candidates(
            _coalesce_by_row_count(blocks, count, _PAIRS_PER_TASK)
        )
        remaining_pairs, count = pin_and_measure(remaining_pairs, F.count("*"))
        if count:
            remaining_edges = self._verified(
                _coalesce_by_row_count(remaining_pairs, count, _PAIRS_PER_TASK), arrays
            )
            roots = _find_roots(remaining_edges.select("src", "dst").union(roots))

        docs = look_up(self._rows.drop("signature"), roots, ["set_id"]).withColumn(
            "root", coalesce("root", "set_id")
        )
        min_ids = (
            docs.filter("size > 0")
            .groupBy("root")
            .agg(F.min("doc_id").alias("least_id"))
        )
        return look_up(docs, min_ids, ["root"]).selectExpr(
            *KEY_COLUMNS,
            "size AS n_shingles",
            "coalesce(least_id, doc_id) AS component_id",
        )

    def _seat(
        self, frequencies: tuple[np.ndarray, np.ndarray], n_shingles: int
    ) -> DataFrame:
        """Assign each set to its cells. Postings are packed for the shuffle, since nearly all of them are singletons.

        Rare shingles are sharded by hash. Common shingles are sharded by set id to avoid skew.
        """
        rule, spark = self._rule, self._docs.sparkSession
        n_shards = math.ceil(rule.prefix_length(n_shingles) / rule.postings_per_shard)
        n_shards = max(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        broadcast_frequencies = spark.sparkContext.broadcast(frequencies)

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common, counts = broadcast_frequencies.value
            for sets in filter(
                None, (_distinct_sets(batch, rule) for batch in slice_batches(batches))
            ):
                prefixes = [
                    _select_prefix(s, rule.prefix_length(len(s)), common, counts)
                    for s in sets.values()
                ]
                lengths = list(map(len, prefixes))
                sizes = list(map(len, sets.values()))
                postings = np.empty(sum(lengths), _POSTING_DTYPE)
                postings["shingle"] = shingles = np.concatenate(prefixes)
                postings["set_id"] = ids = np.repeat(list(sets), lengths)
                postings["band"] = np.repeat(
                    np.searchsorted(rule.band_starts, sizes, "right"), lengths
                )
                postings["place"] = np.arange(len(postings)) - np.repeat(
                    lengths_to_offsets(lengths)[:-1], lengths
                )
                postings["leads"] = postings["place"] < np.repeat(
                    list(map(rule.leading_length, sizes)), lengths
                )
                is_common = (
                    np.append(common, np.uint64(0))[np.searchsorted(common, shingles)]
                    == shingles
                )
                key = (
                    np.where(is_common, ids, mix64(shingles).view(np.int64)) % n_shards
                ) * 2 + is_common
                order = np.argsort(key, kind="stable")
                keys, starts = np.unique(key[order], return_index=True)
                packed = binary_array(
                    postings[order].view(np.uint8),
                    np.append(starts, len(key)) * _POSTING_DTYPE.itemsize,
                )
                yield pa.record_batch(
                    {"shard": keys // 2, "is_common": keys % 2 == 1, "postings": packed}
                )

        packed = (
            texts(self._docs)
            .select("text")
            .mapInArrow(
                build_postings, "shard bigint, is_common boolean, postings binary"
            )
        )
        return packed.groupBy("shard", "is_common").applyInArrow(
            _assign_candidate_cells, _CELL_ASSIGNMENT_SCHEMA
        )

    def _blocks(self, n_sets: Column) -> Column:
        return ceil(n_sets / self._rule.block_sets)

    def _gathered(self, blocks: DataFrame, other_blocks: Column) -> DataFrame:
        """Build one row per tile by pairing each set's ``block`` with each of the ``other_blocks`` in its cell."""
        with_signatures = blocks.join(self._sets, "set_id").withColumn(
            "other", explode(other_blocks)
        )
        tile_key = (
            "cell",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        members = collect_list(struct("set_id", "root", "size", "block", "signature"))
        return with_signatures.groupBy(*tile_key).agg(members.alias("members"))

    def _likeliest(self, assignments: DataFrame, seed: int) -> DataFrame:
        """Return the sets that may have a match, each with its best ``partner`` among lower-root sets in its blocks.

        Each ``seed`` partitions the cells into different blocks.
        """
        rule = self._rule
        n_blocks = self._blocks(col("cell_sets"))

        def select_best(tile: _Tile) -> dict[str, np.ndarray]:
            may_match = tile.bound.any(axis=1)
            bounds = (tile.bound * (tile.right_roots < tile.left_roots[:, None]))[
                may_match
            ]
            return {
                "set_id": tile.left[may_match],
                "partner": tile.right[bounds.argmax(1)],
                "bound": bounds.max(1),
            }

        blocks = assignments.withColumn(
            "block", pmod(F.hash("cell", "set_id", lit(seed)), n_blocks)
        )
        partners = self._gathered(blocks, array("block")).mapInArrow(
            lambda batches: _rebatch(
                map(select_best, _compute_tile_bounds(batches, rule))
            ),
            "set_id bigint, partner bigint, bound double",
        )
        # A set in a multi-block cell has not been compared with the other blocks, so it may still have a match there.
        candidates = partners.unionByName(
            assignments.filter(n_blocks > 1).select("set_id"), allowMissingColumns=True
        )
        ranking = when(col("bound") > 0, col("bound"))
        return candidates.groupBy("set_id").agg(
            max_by("partner", ranking).alias("partner")
        )

    def _sized(self, sets: DataFrame) -> DataFrame:
        return sets.join(self._rows.select("set_id", "size").distinct(), "set_id")

    def _placed(self, assignments: DataFrame) -> DataFrame:
        """Assign each cell member a ``block`` per side, with the number of opposite blocks to compare in ``meets``.

        Of any two sets with different roots, at least one is outside the cell's largest component. Those sets form the
        probe side (``seekers``), and all sets form the index side (``offers``). Index blocks 0, 1, ... are filled by
        ascending set size and probe blocks -1, -2, ... by descending maximum match size, so each set needs only the
        first blocks of the opposite side, if any.
        """
        groups = assignments.groupBy("cell", "root").count().groupBy("cell")
        cells = groups.agg(
            F.max(struct("count", "root"))["root"].alias("main_root"),
            F.count("*").alias("roots"),
        )
        assignments = look_up(assignments, cells.filter("roots > 1"), ["cell"], "inner")
        is_probe = col("seeks")
        max_match_size = self._rule.largest_partner(col("size"), col("place"))
        sides = assignments.withColumn(
            "seeks",
            expr("explode(if(root = main_root, array(false), array(false, true)))"),
        )
        sides = sides.withColumn(
            "level", when(is_probe, max_match_size).otherwise(col("size"))
        )

        levels = sides.groupBy("cell", "level")
        levels = levels.agg(
            count_if(is_probe).alias("seekers"), count_if(~is_probe).alias("offers")
        )
        desc_window, asc_window = (
            Window.partitionBy("cell").orderBy(order("level")) for order in (desc, asc)
        )
        totals = {
            "seekers_end": F.sum("seekers").over(desc_window),
            "offers_end": F.sum("offers").over(asc_window),
        }
        levels = levels.withColumns(totals).filter("seekers_end > 0 AND offers_end > 0")
        return look_up(sides, levels, ["cell", "level"], "inner").select(
            "cell",
            "set_id",
            "root",
            when(
                is_probe,
                -self._blocks(expr("seekers_end - pmod(hash(cell, set_id), seekers)")),
            )
            .otherwise(
                self._blocks(expr("offers_end - pmod(hash(cell, set_id), offers)")) - 1
            )
            .alias("block"),
            self._blocks(expr("if(seeks, offers_end, seekers_end)")).alias("meets"),
        )

    def _candidates(self, blocks: DataFrame) -> DataFrame:
        """Return the distinct probe/index pairs that have different roots and pass the bitmap filter."""
        rule = self._rule

        def extract_pairs(tile: _Tile) -> dict[str, np.ndarray]:
            left, right = np.nonzero(tile.bound)
            endpoints = tile.left[left], tile.right[right]
            return {"src": np.minimum(*endpoints), "dst": np.maximum(*endpoints)}

        other_blocks = expr(
            "if(block < 0, sequence(0, meets - 1), sequence(-meets, -1))"
        )
        candidates = self._gathered(blocks, other_blocks).mapInArrow(
            lambda batches: _rebatch(
                map(extract_pairs, _compute_tile_bounds(batches, rule))
            ),
            "src bigint, dst bigint",
        )
        return candidates.distinct()

    def _arrays(self, requested_sets: DataFrame) -> DataFrame:
        """Return the sorted ``shingles`` of the requested sets, with at least one row per set.

        The arrays are recomputed on demand because they are larger than the texts.
        """
        rule = self._rule

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sets in filter(
                None, (_distinct_sets(batch, rule) for batch in slice_batches(batches))
            ):
                yield pa.record_batch(
                    {
                        "set_id": list(sets),
                        "shingles": [s.tobytes() for s in sets.values()],
                    }
                )

        doc_keys = self._rows.groupBy("set_id").agg(
            F.min(struct(*KEY_COLUMNS)).alias("first")
        )
        doc_keys = doc_keys.join(
            requested_sets.select("set_id").distinct(), "set_id"
        ).select("first.*")
        docs = texts(
            join_on_document_key(
                self._docs, prepare_build_side(doc_keys, 16), "left_semi"
            )
        ).select("text")
        arrays = docs.mapInArrow(compute_shingles, "set_id bigint, shingles binary")
        return _stored(arrays, _ARRAYS_PER_TASK)

    def _verified(self, pairs: DataFrame, arrays: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""

        def compute_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    (np.frombuffer(s.as_buffer(), np.uint64) for s in batch[side])
                    for side in ("left", "right")
                )
                overlap_sizes = pa.array(map(overlap, *sides), pa.int64())
                yield batch.select(["src", "dst", "both"]).append_column(
                    "overlap", overlap_sizes
                )

        joined = _join_pair_arrays(pairs, arrays).withColumn(
            "both", expr("(bigint(length(left)) + length(right)) DIV 8")
        )
        overlaps = joined.mapInArrow(
            compute_overlaps, "src bigint, dst bigint, both bigint, overlap bigint"
        )
        matches = overlaps.filter(self._rule.is_reached(col("overlap"), col("both")))
        return matches.selectExpr(
            "src", "dst", "overlap", "overlap / (`both` - overlap) AS similarity"
        )
