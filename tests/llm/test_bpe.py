"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import hashlib
import random
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    MAX_MATRIX_WIDTH,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from tallyhouse.llm.token_ids import EncodingCache, to_id_array, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, data_dir, plan_of, read_sample_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(codec):
    ranks = {token: rank for rank, token in enumerate(codec.tokens.to_pylist())}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def plain(codec):
    return reference_encoder(codec)


def encode(codec, texts, cache=None):
    ids, offsets = (cache or EncodingCache(codec.encode)).encode_texts(
        pa.array(texts, pa.string())
    )
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000'stlreAé1٣.,!日😀", max_size=30),
        max_size=5,
    )
)
def test_mixed_whitespace_and_unicode_match_tiktoken(codec, plain, texts):
    assert encode(codec, texts) == list(map(plain, texts))


def test_pretokenization_of_assigned_code_points_matches_tiktoken(codec, plain):
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c}'s 1{c}'t \n{c}" for c in characters]
    assert encode(codec, texts) == list(map(plain, texts))


@pytest.mark.parametrize(
    "length", [3, 4, 5, 13, 200, MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 20_000]
)
def test_merges_leftmost_pair_first_at_any_piece_length(codec, plain, length):
    random_text = "".join(random.Random(length).choices("ethan", k=length))
    texts = [
        "a" * length,
        ("ab" * length)[:length],
        "=" * length,
        "\n" * length,
        "0" * length,
        random_text,
    ]
    assert encode(codec, texts) == list(map(plain, texts))


def test_shuffled_merge_ranks_match_tiktoken():
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(150)}
    )
    rng.shuffle(tokens)
    codec = BytePairCodec(
        SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = [
        "".join(rng.choices("abc", k=length))
        for length in (*range(60), MAX_MATRIX_WIDTH + 50)
    ]
    assert encode(codec, texts) == list(map(reference_encoder(codec), texts))


def test_multilingual_vocabulary_matches_tiktoken():
    codec = BytePairCodec.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = [text or "" for _, text in make_edge_case_rows(100)]
    assert encode(codec, texts) == list(map(reference_encoder(codec), texts))


def test_token_ids_are_unchanged_when_cache_is_full(codec, plain):
    cache = EncodingCache(codec.encode, limit=200)
    for _, text in make_edge_case_rows(500)[1:]:
        assert encode(codec, [text], cache) == [plain(text)]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, plain):
    rows = make_edge_case_rows()
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), codec), codec
    )
    assert "Exchange" not in plan_of(decoded_df)
    expected = [
        (doc_id, len(ids := plain(text or "")), ids, (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(
        decoded_df.select("doc_id", "n_tokens", to_id_array("ids"), "decoded"), expected
    )


def test_decode_handles_empty_input_and_null_ids(spark, codec):
    assert_rows(
        decode_documents(encode_documents(documents(spark, []), codec), codec), []
    )
    assert_rows(
        decode_documents(spark.sql("SELECT binary(NULL) AS ids, 1 AS decoded"), codec),
        [(b"", b"")],
    )


def test_round_trip_report_on_sample_documents(spark, plain):
    def build_expected_row(doc):
        ids = np.array(plain(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    assert_rows(
        queries.bpe_round_trip(spark, data_dir()),
        map(build_expected_row, read_sample_rows(data_dir(), "documents")),
    )
