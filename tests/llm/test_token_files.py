"""Test that token files round-trip exactly, using the tokenizers package as the reference."""

import shutil
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_files import SequenceLayout, TokenDataset
from tallyhouse.llm.token_ids import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, data_dir, collect_rows, read_sample_rows

BYTE_LEVEL_TOKENIZER = queries.TOKENIZER_FILE


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        (BYTE_LEVEL_TOKENIZER, SequenceLayout(2, 16, 4)),
        (BYTE_LEVEL_TOKENIZER, SequenceLayout(70_000, 1, 500)),
        ("word_bpe_49k.json", SequenceLayout(2)),
    ],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, many_tasks, tmp_path, name, layout
):
    rows = make_edge_case_rows(5_000)
    dataset = TokenDataset(spark, tmp_path).write(
        documents(spark, rows[::-1]), tokenizer_path(name), layout
    )
    doc_ids, starts, sizes, token_buffers = zip(
        *collect_rows(dataset.documents().orderBy("start")), strict=True
    )
    expected = reference_token_ids(name, [text for _, text in rows], layout.end_id)
    assert Counter(zip(doc_ids, token_buffers)) == Counter(
        (doc_id, ids.tobytes()) for (doc_id, _), ids in zip(rows, expected)
    )
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == [0, *accumulate(sizes[:-1])] and list(sizes) == [
        len(buffer) // 4 for buffer in token_buffers
    ]
    assert dataset.manifest().count() > 1


def test_sequences_are_fixed_length_zero_copy_views_with_masked_padding(
    spark, many_tasks, tmp_path
):
    texts = [generate_text(seed, 45) for seed in range(40)]
    dataset = TokenDataset(spark, tmp_path)
    dataset.write(
        documents(spark, enumerate(texts)),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        SequenceLayout(2, 32, 5),
    )
    token_stream, n_sequences = [], 0
    for entry in dataset.manifest().orderBy("part").collect():
        token_file = dataset.open(entry.file)
        allocated_bytes = pa.total_allocated_bytes()
        assert (len(token_file), entry.first_sequence, entry.first_token) == (
            entry.n_sequences,
            n_sequences,
            len(token_stream),
        )
        rows = list(token_file)
        assert (
            len(rows) == len(token_file)
            and pa.total_allocated_bytes() <= allocated_bytes
        )
        for row_number, (ids, mask) in enumerate(rows, 1):
            assert (
                ids.dtype == np.uint16
                and len(ids) == len(mask) == 32
                and not ids.flags.owndata
            )
            assert mask.true_count == 32 or row_number == len(token_file)
            token_stream += ids[mask.to_pylist()].tolist()
        n_sequences += len(token_file)
    assert (
        token_stream
        == np.concatenate(reference_token_ids(BYTE_LEVEL_TOKENIZER, texts, 2)).tolist()
    )


def test_dataset_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, [(1, "#")]),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        SequenceLayout(2),
    )
    dataset = TokenDataset(spark, tmp_path).write(*write_args)
    shutil.copy(next(tmp_path.glob("*.arrow")), tmp_path / "tokens-000000-stray.arrow")
    with pytest.raises(AnalysisException, match="already exists"):
        dataset.write(*write_args)
    assert_rows(dataset.documents(), [(1, 0, 2, b"\2\0\0\0\2\0\0\0")])


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    dataset = TokenDataset(spark, tmp_path).write(
        documents(spark, []), tokenizer_path(BYTE_LEVEL_TOKENIZER), SequenceLayout(2)
    )
    assert_rows(dataset.documents(), [])


def test_report_matches_reference_on_sample_documents(spark):
    docs = sorted(
        read_sample_rows(data_dir(), "documents"), key=lambda doc: doc["doc_id"]
    )
    doc_token_ids = reference_token_ids(
        BYTE_LEVEL_TOKENIZER, [doc["text"] for doc in docs], queries.END_ID
    )
    starts = accumulate(map(len, doc_token_ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, ids, start in zip(docs, doc_token_ids, starts)
    ]
    assert_rows(queries.token_files(spark, data_dir()), expected)
