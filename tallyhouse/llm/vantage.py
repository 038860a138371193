"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node splits its points by distance to a vantage point. By the triangle inequality, points on opposite sides can
only match if both are near the boundary. Each point is therefore a member of one leaf, and queries the leaves to
its left that this bound cannot prune, so every matching pair is found exactly once.

The top of the tree is built from a sample, and its leaves define the shards. Each task builds the subtrees for its
shards. The sample only affects shard skew, never which pairs are found.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import list_array, lengths_to_offsets

SHARD_SIZE = 1_000_000

SAMPLE_PER_SHARD, LARGEST_SAMPLE = 64, 4_000_000

_LEAF_SIZE = 192
_VANTAGE_CANDIDATES = 8
_POINTS_AT_ONCE = 2**18

_EMPTY_POINTS = np.empty(0, np.uint64)

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _hamming_distance(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ others)


def _choose_vantage_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return a vantage point with high distance variance and the threshold that splits the points most evenly."""
    sample = points[:: max(1, len(points) // 256)]
    candidates = sample[:: max(1, len(sample) // _VANTAGE_CANDIDATES)]
    vantage = candidates[
        _hamming_distance(candidates[:, None], sample).var(axis=1).argmax()
    ]
    cumulative_counts = np.cumsum(np.bincount(_hamming_distance(points, vantage)))[:-1]
    return vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin())


class VantagePointTree:
    """A vantage-point tree over distinct unsigned fingerprints, with at most ``leaf_size`` points per leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.leaves: dict[int, np.ndarray] = {}
        self._splits: dict[int, tuple[np.uint64, int, int, int]] = {}
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                self.leaves[node] = points
                continue
            (vantage, threshold), inner = (
                _choose_vantage_split(points),
                2 * len(self._splits) + 1,
            )
            self._splits[node] = vantage, threshold, inner, inner + 1
            is_inside = _hamming_distance(points, vantage) <= threshold
            stack += [(inner, points[is_inside]), (inner + 1, points[~is_inside])]

    def route(
        self, members: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf reached, the ``members`` assigned to it, and the query points that must search it."""
        stack = [(0, members, queries)]
        while stack:
            node, members, queries = stack.pop()
            if not len(members) and not len(queries):
                continue
            if node in self.leaves:
                yield node, members, queries
                continue
            vantage, threshold, inner, outer = self._splits[node]
            member_dist = _hamming_distance(members, vantage)
            query_dist = _hamming_distance(queries, vantage)
            near_boundary = members[
                (member_dist > threshold) & (member_dist <= threshold + radius)
            ]
            stack.append(
                (
                    inner,
                    members[member_dist <= threshold],
                    np.append(queries[query_dist <= threshold + radius], near_boundary),
                )
            )
            stack.append(
                (
                    outer,
                    members[member_dist > threshold],
                    queries[query_dist > threshold - radius],
                )
            )

    def pairs_within(self, radius: int) -> _Pairs:
        """Yield all pairs of indexed points within ``radius`` of each other."""
        for _, members, queries in self.route(
            np.concatenate(list(self.leaves.values())), _EMPTY_POINTS, radius
        ):
            left, right = np.nonzero(
                np.triu(_hamming_distance(members[:, None], members) <= radius, 1)
            )
            yield members[left], members[right]
            yield from _find_leaf_pairs(queries, members, radius)

    def pairs_with(self, queries: np.ndarray, radius: int) -> _Pairs:
        """Yield all (query point, indexed point) pairs within ``radius`` of each other."""
        for leaf, _, leaf_queries in self.route(_EMPTY_POINTS, queries, radius):
            yield from _find_leaf_pairs(leaf_queries, self.leaves[leaf], radius)


def _find_leaf_pairs(queries: np.ndarray, leaf: np.ndarray, radius: int) -> _Pairs:
    for block in np.array_split(queries, len(queries) // 512 + 1):
        left, right = np.divmod(
            np.flatnonzero(_hamming_distance(block[:, None], leaf) <= radius), len(leaf)
        )
        yield block[left], leaf[right]


def _gathered(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into larger batches to amortize NumPy call overhead."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= _POINTS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _build_shard_tree(fingerprints: DataFrame, shard_size: int) -> VantagePointTree:
    count = max(fingerprints.count(), 1)
    n_shards = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / shard_size),
    )
    fraction = min(SAMPLE_PER_SHARD * n_shards, LARGEST_SAMPLE, count) / count
    sample = (
        fingerprints.sample(fraction, seed=0)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    return VantagePointTree(sample, max(1, math.ceil(len(sample) / n_shards)))


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    thin_out: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Return each fingerprint pair (``src``, ``dst``) that differs in at most ``radius`` bits, exactly once.

    The ``fingerprint`` column must be unique, non-null, and cheap to scan three times. A task holds at most one
    shard of about ``shard_size`` fingerprints in memory and streams query points against it. ``thin_out`` is
    applied to each task's pairs before they are emitted.
    """
    fingerprints = fingerprints.select("fingerprint")
    shard_tree = _build_shard_tree(fingerprints, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _gathered(
            batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
        ):
            for shard, members, queries in shard_tree.route(
                points, _EMPTY_POINTS, radius
            ):
                point_lists = list_array(
                    np.append(members, queries).view(np.int64),
                    lengths_to_offsets([len(members), len(queries)]),
                )
                yield pa.record_batch(
                    {
                        "shard": [shard, shard],
                        "visiting": [False, True],
                        "points": point_lists,
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> _Pairs:
        rows = (
            zip(
                b["shard"].to_pylist(),
                b["visiting"].to_pylist(),
                b["points"],
                strict=True,
            )
            for b in batches
        )
        tree, indexed_shard = None, None
        for (shard, is_query), group in groupby(
            chain.from_iterable(rows), itemgetter(0, 1)
        ):
            arrays = (
                points.values.to_numpy().view(np.uint64) for _, _, points in group
            )
            if not is_query:
                tree = VantagePointTree(np.concatenate(list(arrays)))
                indexed_shard = shard
                yield from tree.pairs_within(radius)
            elif shard == indexed_shard:
                for queries in _gathered(arrays):
                    yield from tree.pairs_with(queries, radius)

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in _gathered(
            np.column_stack(matches).view(np.int64)
            for matches in search_shards(batches)
            if len(matches[0])
        ):
            yield pa.record_batch({"src": pairs[:, 0], "dst": pairs[:, 1]})

    routed_df = fingerprints.mapInArrow(
        route_to_shards, "shard bigint, visiting boolean, points array<bigint>"
    )
    # Set the partition count explicitly so AQE doesn't coalesce this small but CPU-heavy data into a few tasks.
    shards_df = routed_df.filter("size(points) > 0").repartition(
        len(shard_tree.leaves), "shard"
    )
    shards_df = shards_df.sortWithinPartitions("shard", "visiting")
    return shards_df.mapInArrow(
        lambda batches: thin_out(iter_pair_batches(batches)), "src bigint, dst bigint"
    )
