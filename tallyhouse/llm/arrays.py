"""Helpers for processing text batches within a task as flat NumPy buffers with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_BATCH = 2 * 2**20

SPACE = ord(" ")


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = BYTES_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with fewer than ``limit`` bytes of ``column``, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so release unused memory before this one goes idle.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into a byte buffer and value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Inverse of :func:`list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_normalized_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into a flat array of normalized words, and return it with each text's offset.

    Words are delimited by ASCII whitespace. Each is ASCII-lowercased and prefixed with a single space,
    so the bytes of consecutive words form a space-separated phrase.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.ascii_lower(texts).cast(pa.string()), " ")
    )
    is_space = is_whitespace(data)
    is_word_start = is_space & ~np.append(is_space[1:], True)
    normalized = np.where(is_space, np.uint8(SPACE), data)[is_word_start | ~is_space]
    words = binary_array(
        normalized, np.append(np.flatnonzero(normalized == SPACE), len(normalized))
    )
    return words.view(pa.string()), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )
