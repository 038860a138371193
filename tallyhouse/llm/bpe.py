"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized in NumPy.

Text is pre-tokenized into pieces by ``SPLIT_PATTERN``. Pieces of similar length are padded into a matrix, one per row.
In each iteration, every row merges its leftmost lowest-rank pair and shifts the remaining ids left; rows with no
merges remaining are removed. Pair ranks are looked up in an open-addressing hash table.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    slice_batches,
    list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.documents import texts
from tallyhouse.llm.token_ids import EncodingCache, pack_ids, unpack_ids

# The pre-tokenization pattern used by GPT-2 family tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging takes up to one iteration per column, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024

_NO_MERGE = np.iinfo(np.int32).max

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MergeResults = Iterator[tuple[np.ndarray, np.ndarray]]
"""Parallel arrays of piece indices and token ids. The ids of each piece are contiguous and in order."""


def _pretokenize(strings: pa.StringArray) -> pa.ListArray:
    """Split each string into ``SPLIT_PATTERN`` matches. A single word is one match, so it skips the search."""
    is_word = pc.match_substring_regex(strings, r"^ ?\p{L}+$").to_numpy(
        zero_copy_only=False
    )
    matches = map(
        regex.compile(SPLIT_PATTERN).findall, strings.filter(~is_word).to_pylist()
    )
    unsplit = list_array(strings, np.arange(len(strings) + 1))
    split = pa.concat_arrays([pa.array(matches, unsplit.type), unsplit])
    return split.take(
        np.where(
            is_word,
            np.arange(len(split) - len(strings), len(split)),
            np.cumsum(~is_word) - 1,
        )
    )


class _MergeHashTable:
    """Maps a pair of adjacent token ids to the merged id, using linear probing with a load factor of at most 1/4."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[head], ranks[tail], rank)
            for head, tail, rank in splits
            if head in ranks and tail in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = len(pairs).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._address(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id (also its rank), or ``_NO_MERGE`` if it is not in the vocabulary."""
        keys, slots = self._address(left, right)
        slot_keys = self._keys.take(slots)
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._merged.take(slots).reshape(left.shape)


class BytePairCodec:
    """A BPE codec in which each token's id is its merge rank. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "ranks must run from 0 without gaps and cover every single byte"
            )
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._padding = np.int32(len(ranks))
        self._pairs = _MergeHashTable(ranks)

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, strings: pa.StringArray) -> pa.ListArray:
        """Encode each string as a list of token ids."""
        split = _pretokenize(strings)
        pieces = split.flatten().cast(pa.binary())
        piece_indices, ids = map(np.concatenate, zip(*self._merge(pieces), strict=True))
        piece_offsets = lengths_to_offsets(
            np.bincount(piece_indices, minlength=len(pieces))
        )
        return list_array(
            ids[np.argsort(piece_indices, kind="stable")],
            piece_offsets[split.offsets.to_numpy()],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each sequence of token ids, delimited by ``offsets``, to bytes."""
        data, token_offsets = flatten_bytes(self.tokens.take(ids))
        return binary_array(data, token_offsets[offsets])

    def _merge(self, pieces: pa.BinaryArray) -> _MergeResults:
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        yield np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0]

        data, offsets = flatten_bytes(pieces)
        lengths = np.where(vocab_ids < 0, np.diff(offsets), 0)
        prev_width = 0
        while prev_width < min(lengths.max(initial=0), MAX_MATRIX_WIDTH):
            width = min(max(prev_width + 4, prev_width * 3 // 2), MAX_MATRIX_WIDTH)
            indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = np.arange(width)[:, None]
            ids = self._byte_ids.take(
                data.take(offsets[indices] + positions, mode="clip")
            )
            yield from self._merge_matrix(
                indices, np.where(positions < lengths[indices], ids, self._padding)
            )
            prev_width = width

        if len(oversized_indices := np.flatnonzero(lengths > MAX_MATRIX_WIDTH)):
            ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
            for index in oversized_indices:
                ids = _merge_with_heap(pieces[index].as_py(), ranks)
                yield np.full(len(ids), index), np.array(ids, np.int32)

    def _merge_matrix(self, indices: np.ndarray, ids: np.ndarray) -> _MergeResults:
        """Apply merges to a matrix of pieces, stored transposed so that NumPy's inner loops run along the long axis."""
        # Pad both ends of each piece so that every pair has two neighbours.
        ids = np.pad(ids, ((1, 1), (0, 0)), constant_values=self._padding)
        ranks = self._pairs.merged(ids[:-1], ids[1:])
        while len(indices):
            merged = ranks.min(axis=0)
            if (done := merged == _NO_MERGE).any():
                finished_ids = ids.compress(done, axis=1).T
                is_token = finished_ids != self._padding
                yield np.repeat(indices[done], is_token.sum(axis=1)), finished_ids[
                    is_token
                ]
                indices, ids, ranks, merged = (
                    arr.compress(~done, axis=-1)
                    for arr in (indices, ids, ranks, merged)
                )
            positions = np.arange(len(ranks), dtype=np.int16)[:, None]
            columns = np.arange(len(indices))
            merge_pos = len(ranks) - ((ranks == merged) * (len(ranks) - positions)).max(
                axis=0
            )
            is_unshifted = positions <= merge_pos
            ids = ids[1:] + is_unshifted * (ids[:-1] - ids[1:])
            ranks = ranks[1:] + is_unshifted[:-1] * (ranks[:-1] - ranks[1:])
            ids[merge_pos, columns] = merged
            ranks[merge_pos - 1, columns] = self._pairs.merged(
                ids[merge_pos - 1, columns], merged
            )
            ranks[merge_pos, columns] = self._pairs.merged(
                merged, ids[merge_pos + 1, columns]
            )


def _merge_with_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one long piece using a min-heap. ``ends`` and ``starts`` form a doubly linked list of current tokens."""
    size = len(piece)
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (ranks[piece[i : i + 2]], i, i + 2)
        for i in range(size - 1)
        if piece[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        for left, right in ((starts[start], end), (start, ends[end])):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(piece[left:right])) is not None
            ):
                heapq.heappush(heap, (rank, left, right))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``n_tokens`` and the packed ``ids``.

    Null or empty text produces no ids. Special tokens are treated as plain text. Duplicate rows and null ids are kept.
    ``round_trip`` adds the ``decoded`` column of :func:`decode_documents` without a second Python worker per task.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = EncodingCache(codec.encode)
        for batch in slice_batches(batches):
            ids, offsets = cache.encode_texts(batch["text"])
            encoded = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": pack_ids(ids, offsets),
            }
            yield (
                _with_decoded(pa.record_batch(encoded), codec)
                if round_trip
                else pa.record_batch(encoded)
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary"
    return texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def _with_decoded(batch: pa.RecordBatch, codec: BytePairCodec) -> pa.RecordBatch:
    return batch.append_column("decoded", codec.decode(*unpack_ids(batch["ids"])))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's packed ``ids`` into the ``decoded`` column.

    The column is binary because a token sequence may end mid-character. Null ids are replaced with empty ones, and an
    out-of-vocabulary id fails the job.
    """
    df = encoded.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_with_decoded(batch, codec) for batch in slice_batches(batches, "ids"))

    return df.mapInArrow(
        decode_batches, df.withColumn("decoded", lit(None).cast("binary")).schema
    )
