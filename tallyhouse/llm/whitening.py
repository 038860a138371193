"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Vectors are quantized to an integer grid and deduplicated before fitting, so that duplicates do not bias the
components. Each task computes centred moments of its points, and these are merged with a tree reduction. The
eigensolver receives only the final covariance matrix.

Rows are dropped if the vector is null or has a null, NaN or infinite entry. All other rows are returned, including
duplicates and rows with null IDs. Shorter vectors, including empty ones, are zero-padded to the maximum length.
Entries outside the int64 range are clipped to it. Empty input produces an empty result.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, create_local_df
from tallyhouse.llm.arrays import flatten_lists, list_array, segment_ids
from tallyhouse.llm.spectrum import leading_eigenpairs
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin_and_measure

COMPONENTS, GRID = 4, 256

MERGE_FAN_IN = 64

_ENTRIES_AT_ONCE = 2**20

_LARGEST_POINT = math.nextafter(2.0**63, 0)

_DEVIATION = pa.decimal128(38, 0)

_WHITENED = "key bigint, whitened array<double>, deviation decimal(38, 0)"

_MODEL = """grid bigint, count bigint, total array<string>, scatter array<double>, eigenvalues array<double>,
    components array<double>, identity_error double"""


class Moments(NamedTuple):
    """The count, sum and scatter matrix (sum of mean-centred outer products) of a set of vectors.

    Sums of integer vectors use arbitrary-precision Python integers, so they are always exact.
    """

    count: int
    total: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        if vectors.dtype.kind == "i":
            total = (vectors >> 32).sum(axis=0).astype(object) * 2**32 + (
                vectors % 2**32
            ).sum(axis=0).astype(object)
        else:
            total = vectors.sum(axis=0)
        centred = vectors - (total / len(vectors)).astype(np.float64)
        return cls(len(vectors), total, centred.T @ centred)

    @property
    def mean(self) -> np.ndarray:
        return (self.total / max(self.count, 1)).astype(np.float64)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)

    def merged(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        mean_diff = self.mean - other.mean
        between_scatter = np.outer(mean_diff, mean_diff) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.total + other.total,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. The columns of ``components`` are unit eigenvectors, by descending ``eigenvalues``.

    ``identity_error`` is the maximum absolute difference between the identity matrix and the measured covariance of
    the whitened training points. Zero-variance components map all points to zero and are excluded from this metric.
    """

    grid: int
    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / (np.trace(self.moments.covariance) or 1)

    def project(self, points: np.ndarray) -> np.ndarray:
        stddev = np.where(self.eigenvalues > 0, np.sqrt(self.eigenvalues), np.inf)
        return (points - self.moments.mean) @ self.components / stddev

    def deviations(self, points: np.ndarray) -> pa.Decimal128Array:
        """Return each point's squared distance from the mean times ``count**2``, as an integer (null above 38 digits).

        Offsets are taken from the floor of the mean, so the sums over dimensions fit in int64 except for extreme
        outliers. Only the final weighted sum needs arbitrary-precision integers.
        """
        count = max(self.moments.count, 1)
        total = self.moments.total
        origin, remainder = total // count, total % count
        offset_bound = (
            np.abs(points - self.moments.mean)
            + np.abs(self.moments.mean) * 2.0**-50
            + 1
        )
        may_overflow = (offset_bound * np.maximum(offset_bound, count)).sum(
            axis=1
        ) >= 2.0**62
        result = np.zeros(len(points), object)
        for mask, dtype in ((~may_overflow, np.int64), (may_overflow, object)):
            offsets = points[mask].astype(dtype) - origin.astype(dtype)
            squares = (offsets * offsets).sum(axis=1)
            products = (offsets * remainder.astype(dtype)).sum(axis=1)
            result[mask] = (
                count**2 * squares.astype(object)
                - 2 * count * products.astype(object)
                + sum(remainder * remainder)
            )
        return pa.array(
            np.where(result < 10**_DEVIATION.precision, result, None).tolist(),
            _DEVIATION,
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with this model, so that new vectors can be whitened into the same space later."""
        count, total, scatter = self.moments
        flattened = (
            array.ravel() for array in (scatter, self.eigenvalues, self.components)
        )
        row = (self.grid, count, list(map(str, total)), *flattened, self.identity_error)
        table.recreate(create_local_df(table.spark, [row], _MODEL))

    @classmethod
    def load(cls, table: StoredTable) -> "Whitening":
        """Load the model last saved to ``table``, with no loss of precision."""
        (row,) = table.read().toArrow().to_pylist()
        total = np.array(list(map(int, row["total"])), object)
        eigenvalues = np.array(row["eigenvalues"])
        moments = Moments(
            row["count"], total, np.reshape(row["scatter"], (len(total), len(total)))
        )
        components = np.reshape(row["components"], (len(total), len(eigenvalues)))
        return cls(row["grid"], moments, eigenvalues, components, row["identity_error"])


def _select_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = embeddings.select(column(key).cast("bigint"), column(vector)).toDF(
        "key", "vector"
    )
    return vectors.filter("vector IS NOT NULL")


def _quantize_batches(
    batches: Iterable[pa.RecordBatch], grid: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the keys and quantized vectors of valid rows, in chunks."""
    for batch in batches:
        chunk_size = max(
            1, _ENTRIES_AT_ONCE // np.diff(batch["vector"].offsets).max(initial=1)
        )
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            offsets = (
                chunk["vector"].offsets.to_numpy() - chunk["vector"].offsets[0].as_py()
            )
            entries = (
                chunk["vector"]
                .flatten()
                .cast(pa.float64(), safe=False)
                .fill_null(math.nan)
                .to_numpy()
            )
            is_valid = (
                np.bincount(
                    segment_ids(offsets)[~np.isfinite(entries)], minlength=len(chunk)
                )
                == 0
            )
            if is_valid.any():
                lengths = np.diff(offsets)
                entries = np.clip(
                    entries[np.repeat(is_valid, lengths)],
                    -(2.0**63) / grid,
                    2.0**63 / grid,
                )
                points = np.clip(
                    np.floor(entries * grid), -(2.0**63), _LARGEST_POINT
                ).astype(np.int64)
                yield chunk["key"].filter(is_valid), _pad_vectors(
                    points, lengths[is_valid]
                )


def _pad_vectors(
    entries: np.ndarray, lengths: np.ndarray, width: int = 0
) -> np.ndarray:
    points = np.zeros((len(lengths), max(width, lengths.max())), np.int64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = entries
    return points


def _distinct_points(vectors: DataFrame, grid: int) -> tuple[DataFrame, int]:
    """Return the materialized distinct grid points, with trailing zeros trimmed, and the maximum vector length."""

    def quantize_and_trim(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, points in _quantize_batches(batches, grid):
            keep_mask = np.logical_or.accumulate(points[:, ::-1] != 0, axis=1)[:, ::-1]
            trimmed = list_array(
                points[keep_mask], np.append(0, np.cumsum(keep_mask.sum(axis=1)))
            )
            yield pa.record_batch(
                {"point": trimmed, "width": np.full(len(points), points.shape[1])}
            )

    by_point = vectors.mapInArrow(
        quantize_and_trim, "point array<bigint>, width bigint"
    ).groupBy("point")
    distinct_points, width = pin_and_measure(
        by_point.agg(F.max("width").alias("width")), F.max("width")
    )
    return distinct_points, width or 0


def _compute_moments(
    points: DataFrame, width: int, view: Callable[[np.ndarray], np.ndarray]
) -> Moments | None:
    """Compute the moments of the points transformed by ``view``. Each merge has at most ``MERGE_FAN_IN`` inputs."""

    def merge_and_serialize(partials: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        if first := next(partials, None):
            yield pa.record_batch(
                {
                    "moments": [
                        pickle.dumps(tuple(reduce(Moments.merged, partials, first)))
                    ]
                }
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        return (
            Moments(*pickle.loads(pickled.as_buffer()))
            for batch in batches
            for pickled in batch["moments"]
        )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
        for entries, offsets in (flatten_lists(batch["point"]) for batch in batches):
            yield Moments.of(view(_pad_vectors(entries, np.diff(offsets), width)))

    partials = points.select("point").mapInArrow(
        lambda batches: merge_and_serialize(compute_partials(batches)), "moments binary"
    )
    num_partitions = points.rdd.getNumPartitions()
    while num_partitions > MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), partials.schema
        )
    collected = list(deserialize(partials.toArrow().to_batches()))
    return reduce(Moments.merged, collected) if collected else None


def fit_whitening(
    embeddings: DataFrame,
    num_components: int = COMPONENTS,
    grid: int = GRID,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Whitening:
    """Fit PCA whitening on the distinct ``floor(grid * vector)`` points. Tied eigenvalues get orthogonal components."""
    points, width = _distinct_points(_select_vectors(embeddings, key, vector), grid)
    moments = _compute_moments(points, width, np.asarray) or Moments(
        0, np.zeros(0, object), np.zeros((0, 0))
    )
    model = Whitening(
        grid, moments, *leading_eigenpairs(moments.covariance, num_components)
    )
    if not model.eigenvalues.any():
        return model
    error = np.abs(
        _compute_moments(points, width, model.project).covariance
        - np.diag(model.eigenvalues > 0)
    ).max()
    return Whitening(grid, moments, model.eigenvalues, model.components, float(error))


def whiten(
    embeddings: DataFrame,
    model: Whitening,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the key, ``whitened`` coordinates and exact ``deviation`` of each valid row, without a shuffle.

    Vectors are truncated to the number of dimensions the model was fitted on.
    """
    bc_params = embeddings.sparkSession.sparkContext.broadcast(
        (tuple(model.moments), model.eigenvalues, model.components)
    )
    grid, width = model.grid, len(model.components)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = Whitening(
            grid, Moments(*bc_params.value[0]), *bc_params.value[1:]
        )
        for keys, points in _quantize_batches(batches, grid):
            points = np.pad(
                points[:, :width], [(0, 0), (0, max(0, width - points.shape[1]))]
            )
            whitened = local_model.project(points)
            vectors = list_array(
                whitened.ravel(), np.arange(len(points) + 1) * whitened.shape[1]
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "whitened": vectors,
                    "deviation": local_model.deviations(points),
                }
            )

    return (
        _select_vectors(embeddings, key, vector)
        .mapInArrow(whiten_batches, _WHITENED)
        .toDF(key, "whitened", "deviation")
    )
