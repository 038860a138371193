"""Encode texts with a byte-level tokenizer (A) and a SentencePiece model (B), and align the token sequences.

A's input is prefixed with a space because B adds one itself. Both sequences are split into groups at the byte
offsets where they share a token boundary, and the two tokens that end at each such boundary form a link.
"""

import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import (
    SPACE,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

MAX_CACHE_BYTES = 16 * 2**20

_CHUNKS_PER_CALL = 1024

ID_BITS = 32
"""A link is one integer: the id of A's token, followed by this many bits with the id of B's."""

_PIECE_SPACE = "▁"


class TokenizerFiles(NamedTuple):
    """The contents of both vocabulary files, to be serialized and sent to the executors."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentencepiece_path: str) -> "TokenizerFiles":
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )


def _byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token id's bytes. Printable Latin-1 maps to itself; code points from U+0100 encode other bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {
        0x100 + i: byte for i, byte in enumerate(sorted({*range(256)} - {*printable}))
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]


def _to_id_lists(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    return list_array(
        np.fromiter(chain.from_iterable(ids), np.int64),
        lengths_to_offsets(list(map(len, ids))),
    )


class TokenizerPair:
    """A per-task aligner for the two tokenizers that caches the first ``MAX_CACHE_BYTES`` of aligned chunks.

    An aligned chunk has token counts ``n_a`` and ``n_b``, its ``links``, and its ``groups`` formatted as
    ``a1,a2|b1;a3|b2,b3``. All are zero or empty if either tokenizer fails to round-trip the chunk's bytes.
    """

    def __init__(self, files: TokenizerFiles):
        self._a = Tokenizer.from_str(files.byte_level)
        self._b = SentencePieceProcessor(model_proto=files.pieces)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        vocabs = _byte_level_vocab(self._a), _sentencepiece_vocab(self._b)
        self._entries = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        pre_tokenizer = self._a.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._words_are_independent = splits_words and not any(
            re.search(rb"[^ ] ", piece) for piece in vocabs[1]
        )
        self._chunks = pa.array([], pa.binary())
        self._aligned = self._align(self._chunks)

    def align_texts(self, texts: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
        """Return the aligned chunks of all texts and the offset of each text."""
        chunks, offsets = self._cut(texts)
        dict_array = chunks.dictionary_encode()
        batch_indices = (
            pc.index_in(self._chunks, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(batch_indices >= 0)
        result_indices = np.full(len(dict_array.dictionary), -1)
        result_indices[batch_indices[hit_indices]] = np.arange(len(hit_indices))
        cache_misses = dict_array.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(hit_indices) + np.arange(
            len(cache_misses)
        )
        new_alignments = self._align(cache_misses)
        alignments = pa.concat_arrays([self._aligned.take(hit_indices), new_alignments])
        if self._chunks.nbytes + self._aligned.nbytes < MAX_CACHE_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, cache_misses])
            self._aligned = pa.concat_arrays([self._aligned, new_alignments])
        return alignments.take(result_indices[dict_array.indices.to_numpy()]), offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split into space-prefixed chunks that tokenize independently: words if possible, otherwise whole texts."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            space_positions = (
                np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE)) + 1
            )
            # These lead bytes cover all non-ASCII whitespace, which A would merge with the following space.
            may_follow_whitespace = data.take(space_positions - 2, mode="clip") == 0xC2
            may_follow_whitespace |= np.isin(
                data.take(space_positions - 3, mode="clip"), [0xE1, 0xE2, 0xE3]
            )
            is_boundary[space_positions[~may_follow_whitespace]] = True
        # Don't split off a trailing space: B would see that chunk as an empty string.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode(self, chunks: pa.BinaryArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Encode chunks in small batches to limit memory use, as both libraries retain far more than the token ids."""
        strings = chunks.view(pa.string())
        ids_a = [_to_id_lists([])]
        ids_b = [_to_id_lists([])]
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            batch = (
                strings.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._a.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ids_a.append(list_array(np.array(encoding.ids, np.int64), offsets))
            ids_b.append(
                _to_id_lists(
                    self._b.encode([string[1:] for string in batch], num_threads=1)
                )
            )
        return pa.concat_arrays(ids_a), pa.concat_arrays(ids_b)

    def _align(self, chunks: pa.BinaryArray) -> pa.StructArray:
        encodings, is_lossless = self._encode(chunks), np.ones(len(chunks), bool)
        for encoding, vocab in zip(encodings, self._entries, strict=True):
            decoded = pc.binary_join(
                list_array(vocab.take(encoding.values), encoding.offsets), b""
            )
            is_lossless &= pc.equal(decoded, chunks).to_numpy(zero_copy_only=False)
        counts = [np.diff(encoding.offsets) * is_lossless for encoding in encodings]
        ids = [flatten_lists(encoding.filter(is_lossless))[0] for encoding in encodings]
        ends = [
            np.cumsum(pc.binary_length(vocab).to_numpy()[i])
            for vocab, i in zip(self._entries, ids, strict=True)
        ]
        boundaries, *end_indices = np.intersect1d(
            *ends, assume_unique=True, return_indices=True
        )
        offsets = np.searchsorted(
            boundaries,
            lengths_to_offsets(pc.binary_length(chunks).to_numpy() * is_lossless),
            "right",
        )
        id_groups = (
            _join_strings(pa.array(i).cast(pa.string()), np.append(0, idx + 1), ",")
            for i, idx in zip(ids, end_indices)
        )
        links = list_array(
            ids[0][end_indices[0]] << ID_BITS | ids[1][end_indices[1]], offsets
        )
        groups = _join_strings(
            pc.binary_join_element_wise(*id_groups, "|"), offsets, ";"
        )
        return pa.StructArray.from_arrays(
            [*counts, links, groups], ["n_a", "n_b", "links", "groups"]
        )


def _join_strings(
    strings: pa.StringArray, offsets: np.ndarray, separator: str
) -> pa.StringArray:
    return pc.binary_join(list_array(strings, offsets), separator)
