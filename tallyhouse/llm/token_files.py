"""Store a tokenized corpus as Arrow files of fixed-length sequences that a training job can memory-map.

Documents are sorted by id, terminated with an end-of-sequence (EOS) token, concatenated, and split into
sequences. Each file is an Arrow IPC stream with a footer that indexes its batches. Each row is one sequence:

``input_ids``
    a fixed-size list of unsigned integers, 16 bits wide if the vocabulary fits;
``attention_mask``
    a fixed-size list of booleans, false only for the padding in a file's last sequence;
``doc_ids``, ``doc_ends``
    the ids and end offsets of documents that end in this sequence. EOS alone is ambiguous, as texts may contain it.

Each task attempt writes its own file. The ``manifest`` table is written last and lists only files from
successful attempts, so neither a lost executor nor an aborted job leaves a partial dataset.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    slice_batches,
    list_array,
    lengths_to_offsets,
    segment_ids,
)
from tallyhouse.llm.documents import KEY_COLUMNS, select_keyed_texts
from tallyhouse.llm.token_ids import EncodingCache, pack_ids
from tallyhouse.sources.objects import Bucket

_WRITTEN_FILE_SCHEMA = (
    "part int, file string, n_sequences bigint, n_tokens bigint, n_documents bigint"
)

_CHUNKS_PER_CALL = 1024


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. ``end_id`` is the EOS token id, also used to pad a file's last sequence."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256


class _TextEncoder:
    """A wrapper around a ``tokenizers`` model that encodes special-token strings as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.greatest_id = max(vocab.values())
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        can_cache_chunks = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and (
                pre_tokenizer.use_regex,
                pre_tokenizer.add_prefix_space,
                tokenizer.normalizer,
            )
            == (True, False, None)
            and all(char in vocab for char in pre_tokenizer.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._memo = EncodingCache(self._encode_chunks) if can_cache_chunks else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offset of each text."""
        if self._memo:
            return self._memo.encode_texts(texts)
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return flatten_lists(pa.array(ids, pa.list_(pa.int32())))

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode chunks in batches. Tokens have one character per byte, so their lengths give the chunk boundaries."""
        batches = (
            chunks.slice(i, _CHUNKS_PER_CALL).to_pylist()
            for i in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([words], is_pretokenized=True, add_special_tokens=False)[0]
            for words in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(chunks)[1]
            ),
        )


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: SequenceLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=layout.end_id)
    doc_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": list_array(doc_ids, doc_offsets),
            "doc_ends": list_array(
                ((doc_ends - 1) % seq_len + 1).astype(np.int32), doc_offsets
            ),
        }
    )


def _iter_sequence_batches(
    docs: Iterable[pa.RecordBatch], encoder: _TextEncoder, layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield fixed-size batches of packed sequences. The last batch may be smaller."""
    id_dtype = (
        np.uint16 if max(encoder.greatest_id, layout.end_id) < 2**16 else np.uint32
    )
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in slice_batches(docs):
        new_ids, offsets = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        doc_ends = np.append(doc_ends, len(ids) + np.cumsum(np.diff(offsets) + 1))
        ids = np.append(
            ids, np.insert(new_ids.astype(id_dtype), offsets[1:], layout.end_id)
        )
        while len(ids) >= capacity:
            n_complete = np.searchsorted(doc_ends, capacity, side="right")
            yield _build_sequence_batch(
                ids[:capacity], doc_ids[:n_complete], doc_ends[:n_complete], layout
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[n_complete:]
            doc_ends = doc_ends[n_complete:] - capacity
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, layout)


class TokenFile:
    """A random-access reader for one token file. Local or mounted files are memory-mapped for zero-copy reads."""

    def __init__(self, source: pa.NativeFile):
        self._reader = pa.ipc.open_file(source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._per_batch + len(self._reader.get_batch(last_index))

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(number, self._per_batch)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(f"the file has no sequence {number}")
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Reassemble the file's documents. ``token_offset`` is the total token count of all preceding files."""
        pending_ids = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ends, doc_offsets = flatten_lists(batch["doc_ends"])
            ends = (
                sum(map(len, pending_ids))
                + segment_ids(doc_offsets) * batch["input_ids"].type.list_size
                + ends
            )
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(ends):
                ids = np.concatenate(pending_ids)
                offsets = np.append(0, ends)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_ids"].flatten(),
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_ids(ids, offsets),
                    }
                )
                pending_ids = [ids[ends[-1] :]]
                token_offset = token_offset + ends[-1]


class TokenDataset:
    """A directory of token files and their manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bucket = Bucket.at(spark, folder)
        self._manifest_path = f"{self._bucket.uri}/manifest"

    def write(
        self, docs: DataFrame, tokenizer_path: str, layout: SequenceLayout
    ) -> "TokenDataset":
        """Tokenize and write all rows using a ``tokenizers`` JSON file. The dataset must not already exist.

        Texts are range-partitioned by id in a single shuffle, and each partition is streamed to a file. A null or
        empty text produces only an EOS token. Null ids sort first, ties are broken by text hash, and duplicate rows
        are preserved. Empty input produces a dataset with no token files.
        """
        bucket = self._bucket
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

        def write_partition(
            doc_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = _iter_sequence_batches(
                doc_batches, _TextEncoder(tokenizer_json), layout
            )
            if (first_batch := next(batches, None)) is None:
                return
            part_id = TaskContext.get().partitionId()
            name = f"tokens-{part_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
            n_sequences = 0
            n_tokens = 0
            n_documents = 0
            schema = first_batch.schema.with_metadata(
                {key: str(value) for key, value in vars(layout).items()}
            )
            with bucket.create(name) as file, pa.ipc.new_file(file, schema) as writer:
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
                    n_sequences += len(batch)
                    n_tokens += batch["attention_mask"].flatten().true_count
                    n_documents += len(batch["doc_ids"].flatten())
            counts = {
                "n_sequences": [n_sequences],
                "n_tokens": [n_tokens],
                "n_documents": [n_documents],
            }
            yield pa.record_batch(
                {"part": pa.array([part_id], pa.int32()), "file": [name], **counts}
            )

        sorted_df = (
            select_keyed_texts(docs)
            .repartitionByRange(*KEY_COLUMNS)
            .sortWithinPartitions(*KEY_COLUMNS)
        )
        preceding_files = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = {
            f"first_{unit}": coalesce(F.sum(f"n_{unit}s").over(preceding_files), lit(0))
            for unit in ("sequence", "token")
        }
        sorted_df.mapInArrow(write_partition, _WRITTEN_FILE_SCHEMA).withColumns(
            offsets
        ).write.parquet(self._manifest_path)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its counts and global ``first_sequence`` and ``first_token`` offsets."""
        schema = f"{_WRITTEN_FILE_SCHEMA}, first_sequence bigint, first_token bigint"
        return self._spark.read.schema(schema).parquet(self._manifest_path)

    def open(self, file_name: str) -> TokenFile:
        """Open a token file listed in the manifest."""
        return TokenFile(self._bucket.random_access(file_name))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed ``ids``.

        Both ``n_tokens`` and ``ids`` include the EOS token.
        """
        bucket = self._bucket
        files_df = self.manifest().select("file", "first_token")

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with bucket.random_access(entry["file"]) as source:
                    yield from TokenFile(source).documents(entry["first_token"])

        repartitioned_df = files_df.repartition(max(files_df.count(), 1))
        return repartitioned_df.mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
