import base64
import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.alignment import CorpusAlignment
from tallyhouse.llm.queries import (
    PIECE_FILE,
    RANK_FILE,
    TOKENIZER_FILE,
    tokenizer_alignment,
)
from tallyhouse.llm.token_ids import tokenizer_path
from tallyhouse.llm.token_pairs import TokenizerFiles, TokenizerPair
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, data_dir, collect_rows, read_sample_rows


@cache
def files():
    return TokenizerFiles.read(
        tokenizer_path(TOKENIZER_FILE), tokenizer_path(PIECE_FILE)
    )


@cache
def tokenizer_pair():
    return TokenizerPair(files())


@cache
def plain_tokenizers():
    a = Tokenizer.from_str(files().byte_level)
    b = SentencePieceProcessor(model_proto=files().pieces)
    a.encode_special_tokens = True
    with open(tokenizer_path(RANK_FILE), "rb") as rank_file:
        a_bytes = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, rank_file)
        }
    byte_fallback = {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}
    pieces = map(b.id_to_piece, range(len(b)))
    return (
        a,
        b,
        a_bytes,
        [
            byte_fallback.get(piece) or piece.replace("▁", " ").encode()
            for piece in pieces
        ],
    )


def reference_alignment_groups(text):
    """Encode the full text with both tokenizers and split the IDs into groups at shared token boundaries."""
    a, b, a_bytes, b_bytes = plain_tokenizers()
    encodings = [
        (a.encode(f" {text}", add_special_tokens=False).ids, a_bytes),
        (b.encode(text or ""), b_bytes),
    ]
    if not text or any(
        b"".join(vocab[i] for i in ids) != f" {text}".encode()
        for ids, vocab in encodings
    ):
        return []
    a_ends, b_ends = (
        dict(zip(accumulate(len(vocab[i]) for i in ids), ids, strict=True))
        for ids, vocab in encodings
    )
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for side, ends in zip(groups[-1], (a_ends, b_ends), strict=True):
            side.extend([ends[end]] if end in ends else [])
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_metrics(rows):
    alignments = [reference_alignment_groups(text) for _, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), groups in zip(rows, alignments, strict=True):
        pairs = [(a[-1], b[-1]) for a, b in groups]
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(pairs),
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(pair_counts[pair] for pair in pairs),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )


def test_edge_case_rows_match_full_text_encoding(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "a piece marker ▁ is lost"),
        (51, "<s> and </s> <0x41> "),
        (52, " "),
        (53, "one"),
    ]
    alignment = CorpusAlignment(documents(spark, rows), files(), keep_groups=True)
    assert_rows(alignment.measures(), reference_metrics(rows))
    assert_rows(
        alignment.groups(),
        [
            (doc_id, format_groups(reference_alignment_groups(text)) or None)
            for doc_id, text in rows
        ],
    )


def test_pair_counts_include_duplicates_and_mark_all_ties_as_best(spark):
    rows = list(enumerate(["21", "31", "31", "41", "41"]))
    alignment = CorpusAlignment(documents(spark, rows), files())
    assert sorted(collect_rows(alignment.pair_counts().select("count", "is_best"))) == [
        (1, False),
        (2, True),
        (2, True),
    ]
    assert_rows(alignment.measures(), reference_metrics(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(CorpusAlignment(documents(spark, []), files()).measures()) == []


def test_sample_documents_match_full_text_encoding(spark):
    sample_dir = data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows(tokenizer_alignment(spark, sample_dir), reference_metrics(rows))


@settings(deadline=None, max_examples=500)
@given(st.text("  \t\n\r\x1c\x85\xa0 　▁ab's1.é語😀", min_size=1, max_size=40))
def test_per_word_alignment_matches_full_text_alignment(text):
    groups = (
        tokenizer_pair().align_texts(pa.array([text]))[0].field("groups").to_pylist()
    )
    assert (";".join(groups) if all(groups) else "") == format_groups(
        reference_alignment_groups(text)
    )
