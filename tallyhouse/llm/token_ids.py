"""Shared utilities for byte-level tokenizers: vocabulary paths, an encoding cache, and token id packing.

In a DataFrame, a document's token ids are packed into one binary value of little-endian uint32s. It is transferred
between Spark and Python in a single copy and can be read with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.arrays import (
    SPACE,
    binary_array,
    flatten_bytes,
    flatten_lists,
    is_whitespace,
    list_array,
)

PACKED_ID_DTYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 16 * 2**20

# Lead bytes of the two- and three-byte UTF-8 whitespace characters.
_TWO_BYTE_BLANKS = [0xC2]
_THREE_BYTE_BLANKS = [0xE1, 0xE2, 0xE3]

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise TallyhouseError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``ids``, delimited by ``offsets``, into one binary value."""
    return binary_array(
        np.ascontiguousarray(ids, PACKED_ID_DTYPE).view(np.uint8),
        offsets * PACKED_ID_DTYPE.itemsize,
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flattened token ids and offsets. The inverse of :func:`pack_ids`."""
    data, offsets = flatten_bytes(packed)
    if np.any(offsets % PACKED_ID_DTYPE.itemsize):
        raise ValueError("packed ids must be whole 32-bit integers")
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize


def to_id_array(packed: Column | str) -> Column:
    """Convert a column of packed token ids to ``array<int>``. Nulls become empty arrays."""

    @arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(values)
        return list_array(ids.astype(np.int32), offsets)

    return unpack(packed)


def split_independent_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into short chunks that tokenize independently. Return the chunks and the offset of each text.

    The byte-level pre-tokenizer regex has no lookbehind, and always ends a match before whitespace that follows
    non-whitespace, and before ASCII punctuation that follows an ASCII letter or digit.
    """
    data, offsets = flatten_bytes(texts)
    is_alnum = _IS_ALPHANUMERIC.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 0x80)
    space_positions = (
        np.flatnonzero(is_whitespace(data[1:]) & (data[:-1] > SPACE) & ~is_alnum[:-1])
        + 1
    )
    may_follow_whitespace = np.isin(
        data.take(space_positions - 2, mode="clip"), _TWO_BYTE_BLANKS
    )
    may_follow_whitespace |= np.isin(
        data.take(space_positions - 3, mode="clip"), _THREE_BYTE_BLANKS
    )
    is_boundary[space_positions[~may_follow_whitespace]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class EncodingCache:
    """A per-task cache of encoded chunks. A small set of frequent words makes up most of a corpus.

    ``encode_chunks`` maps an array of strings to one list of token ids per string. The cache stops accepting
    entries once it reaches ``limit`` bytes; frequent words tend to be seen and cached early.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.StringArray], pa.ListArray],
        limit: int = MAX_CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._limit = limit
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offset of each text."""
        chunks, offsets = split_independent_chunks(texts)
        dict_array = chunks.dictionary_encode()
        ids, chunk_offsets = flatten_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return ids, chunk_offsets[offsets]

    def _look_up(self, distinct_chunks: pa.BinaryArray) -> pa.ListArray:
        # Build the hash table on the batch's chunks, since there are fewer of them than cached chunks.
        batch_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(cache_misses.cast(pa.string()))]
        )
        if self._chunks.nbytes + self._ids.nbytes < self._limit:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)
