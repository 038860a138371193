"""Shingle sets stored as sorted arrays of 64-bit hashes, and bitmap signatures that approximate them."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    split_normalized_words,
)

BITS_PER_SHINGLE, MAX_SIGNATURE_BITS = 2, 2**16

_WORDS_PER_CHUNK = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text.

    A text shorter than ``shingle_words`` produces one shingle, and a text with no words produces none.
    """
    words, word_offsets = split_normalized_words(texts)
    encoded = words.view(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Pad each text with trailing zeros so that shingles do not cross text boundaries.
    n_words = np.diff(word_offsets)
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[np.arange(len(words)) + segment_ids(word_offsets) * shingle_words] = (
        word_hashes[encoded.indices.to_numpy()]
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    ends = starts[:-1] + np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    return [
        _sorted_distinct(hashes[start:end])
        for start, end in zip(starts[:-1], ends, strict=True)
    ]


def set_ids(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each set to a signed 64-bit id. Equal sets get the same id."""
    return np.fromiter(map(xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit. Its width is a power of two that grows with set size."""
    width = min(
        max(64, 1 << (BITS_PER_SHINGLE * len(shingles)).bit_length()),
        MAX_SIGNATURE_BITS,
    )
    toggle_counts = np.bincount(
        (shingles & (width - 1)).astype(np.intp), minlength=width
    )
    return np.packbits(toggle_counts & 1).tobytes()


def fold_signatures(signatures: Sequence[bytes]) -> np.ndarray:
    """XOR-fold signatures to the narrowest width and return one row of 64-bit words per signature.

    A folded signature is identical to one built at that width.
    """
    n_words = min(map(len, signatures)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sig, np.uint64).reshape(-1, n_words))
            for sig in signatures
        ]
    )


def pairwise_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise Hamming distances between two blocks of bitmaps.

    Each distance is a lower bound on the size of the symmetric difference of the two shingle sets.
    """
    chunk_bounds = [*range(0, left.shape[1], _WORDS_PER_CHUNK), None]
    return sum(
        np.bitwise_count(left[:, None, start:end] ^ right[None, :, start:end]).sum(
            axis=2, dtype=np.int64
        )
        for start, end in pairwise(chunk_bounds)
    )


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of distinct values."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
