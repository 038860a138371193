"""Read CSV files with per-file headers, and write CSV exports that round-trip.

Spark's CSV source applies one column order to all files, silently pads short records and cannot split
files in multiline mode. This reader splits large files at record boundaries, parses each split with
Arrow and maps the fields to columns using that file's header.
"""

import codecs
import csv
import io
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, lit, sequence
from pyspark.sql.types import StructType

from tallyhouse.sources.objects import Bucket, Listing
from tallyhouse.sources.records import (
    RECORD_SCHEMA,
    deduplicate_column_names,
    build_record_batch,
)

SUFFIX = ".csv"
SPLIT_BYTES = 32 * 2**20

_SPLIT_SCHEMA = "object_key string, start bigint, end bigint, starts_open boolean, may_end_open boolean"

_UNCLOSED_QUOTE_ERROR = "quoted field is not closed"

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\n])"' + _QUOTED_FIELD_TAIL + rb'|(?<=[^,\n])"'
_ALL_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|' + _QUOTE + rb")*+")
_QUOTED_RECORD_TAIL = re.compile(
    _QUOTED_FIELD_TAIL + rb'(?:[^"\n]++|' + _QUOTE + rb")*+\n"
)
_RECORD_OR_UNCLOSED_TAIL = re.compile(
    rb'(?:[^"\n]++|' + _QUOTE + rb")*+(?:\n|\Z)|(.+)", re.DOTALL
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files, each with a header, to a directory that must not already exist."""
    # Without quotes, an empty single-column record would be a blank line, which readers skip.
    df.write.options(**_CSV_OPTIONS, quoteAll=len(df.columns) == 1).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`. Nulls and empty strings are both read as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def _read_header(file: io.BufferedReader) -> list[str]:
    """Read the first non-blank record as the header, leaving the file positioned at the next record."""
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    lines = (line.decode(errors="replace") for line in iter(file.readline, b""))
    return deduplicate_column_names(next(filter(None, csv.reader(lines)), []))


def _find_line_start(file: io.BufferedReader, position: int) -> int:
    file.seek(position - 1)
    return position - 1 + len(file.readline())


def _compute_splits(
    files_df: DataFrame, listing: Listing, piece_bytes: int
) -> DataFrame:
    """Split large files into byte ranges aligned to record boundaries.

    Whether a line starts inside a quoted field depends on everything before it. Tasks therefore scan blocks in
    parallel for both cases, and a sequential pass over each file's few block summaries resolves the quote state.
    If a quote is never closed, the blocks after it remain separate splits, flagged with ``starts_open``.
    """
    bucket = listing.bucket

    def scan_block(key: str, size: int, block_index: int, bucket: Bucket) -> tuple:
        with bucket.open(key) as file:
            end = _find_line_start(file, min((block_index + 1) * piece_bytes, size))
            start = file.seek(
                _find_line_start(file, block_index * piece_bytes) if block_index else 0
            )
            data = file.read(end - start)
        if not block_index:
            data = data.removeprefix(codecs.BOM_UTF8)
        opens_quote = not _ALL_QUOTES_CLOSED.fullmatch(data)
        tail = _QUOTED_RECORD_TAIL.match(data)
        quote_stays_open = not (tail and _ALL_QUOTES_CLOSED.fullmatch(data, tail.end()))
        return (
            key,
            size,
            block_index,
            start,
            opens_quote,
            start + tail.end() if tail else size,
            quote_stays_open,
        )

    def scan_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [scan_block(*block, bucket) for block in batch.itertuples(index=False)]
            )

    def resolve_splits(blocks: pd.DataFrame) -> pd.DataFrame:
        size = blocks.size_bytes.iloc[0]
        bounds = set()
        unclosed_starts = set()
        in_quotes = False
        for block in blocks.sort_values("block").itertuples():
            bounds.add(boundary := block.next_record if in_quotes else block.first_line)
            if in_quotes and boundary == size:
                unclosed_starts.add(block.first_line)
            else:
                unclosed_starts.clear()
            in_quotes = block.stays_open if in_quotes else block.opens
        open_bounds = {size, *unclosed_starts} if in_quotes else {size}
        key = blocks.object_key.iloc[0]
        ranges = pairwise(sorted(bounds | open_bounds))
        return pd.DataFrame(
            (key, start, end, start in open_bounds, end in open_bounds)
            for start, end in ranges
        )

    summary_schema = """object_key string, size_bytes bigint, block bigint, first_line bigint, opens boolean,
        next_record bigint, stays_open boolean"""
    last_block = ceil(col("size_bytes") / piece_bytes) - 1
    return (
        files_df.withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(listing.tasks)
        .mapInPandas(scan_blocks, summary_schema)
        .groupBy("object_key")
        .applyInPandas(resolve_splits, _SPLIT_SCHEMA)
    )


def _parse_records(
    key: str, data: bytes, header: list[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    invalid_rows = []

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    # Arrow treats a bare carriage return as a record terminator, so substitute a placeholder while parsing.
    placeholder = uuid.uuid4().hex
    data, bare_cr_count = re.subn(rb"\r(?!\n)", placeholder.encode(), data)
    positional_names = [str(position) for position in range(len(header))]
    table = arrow_csv.read_csv(
        # The leading blank line stops Arrow from treating a field's first character as a byte-order mark.
        pa.py_buffer(b"\n" + data),
        arrow_csv.ReadOptions(
            column_names=positional_names, block_size=len(data) + 2, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positional_names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    for batch in table.to_batches(max_chunksize=20_000):
        null_column = pa.nulls(len(batch), pa.string())
        column_major = pa.concat_arrays(
            [batch[header.index(c)] if c in header else null_column for c in columns]
        )
        if bare_cr_count:
            column_major = pc.replace_substring(column_major, placeholder, "\r")
        row_major = column_major.take(
            np.arange(len(column_major)).reshape(len(columns), len(batch)).T.ravel()
        )
        yield build_record_batch(
            key,
            cells=pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(columns), row_major
            ),
        )
    if invalid_rows:
        errors = [
            f"{row.actual_columns} fields instead of {len(header)}"
            for row in invalid_rows
        ]
        raw_texts = [row.text.replace(placeholder, "\r") for row in invalid_rows]
        yield build_record_batch(key, problem=errors, raw_text=raw_texts)


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _separate_corrupt_records(key: str, data: bytes) -> tuple[bytes, pa.RecordBatch]:
    valid_records = []
    errors = []
    corrupt_records = []
    for record in _RECORD_OR_UNCLOSED_TAIL.finditer(data):
        if record[1] or not _is_utf8(record[0]):
            errors.append(_UNCLOSED_QUOTE_ERROR if record[1] else "not UTF-8")
            corrupt_records.append(record[0].decode(errors="backslashreplace"))
        else:
            valid_records.append(record[0])
    return b"".join(valid_records), build_record_batch(
        key, problem=errors, raw_text=corrupt_records
    )


def _read_split(
    bucket: Bucket, split: Mapping, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    key = split["object_key"]
    start = split["start"]
    end = split["end"]
    with bucket.open(key) as file:
        try:
            header = _read_header(file)
        except csv.Error as error:
            if not start:
                yield build_record_batch(key, problem=[f"unreadable header: {error}"])
            return
        start = file.seek(max(start, file.tell()))
        data = file.read(max(end - start, 0))
    if split["starts_open"]:
        yield build_record_batch(
            key,
            problem=[_UNCLOSED_QUOTE_ERROR],
            raw_text=[data.decode(errors="backslashreplace")],
        )
        return
    if not _is_utf8(data) or (
        split["may_end_open"] and not _ALL_QUOTES_CLOSED.fullmatch(data)
    ):
        data, corrupt_batch = _separate_corrupt_records(key, data)
        yield corrupt_batch
    if data.strip(b"\r\n"):
        yield from _parse_records(key, data, header, columns)


def read_csv_records(
    listing: Listing, columns: Sequence[str], piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of all listed CSV files, returning the values of ``columns`` as cells.

    Empty fields and columns missing from a file are null. Blank lines and empty files produce no rows.
    """
    bucket, columns = listing.bucket, list(columns)
    files_df = listing.files.where(col("object_key").endswith(SUFFIX))
    is_large = col("size_bytes") > piece_bytes
    whole_file_exprs = (
        "0L AS start",
        "size_bytes AS end",
        "false AS starts_open",
        "true AS may_end_open",
    )
    splits_df = files_df.where(~is_large).selectExpr("object_key", *whole_file_exprs)
    if listing.largest_bytes > piece_bytes:
        splits_df = splits_df.unionByName(
            _compute_splits(files_df.where(is_large), listing, piece_bytes)
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(bucket, split, columns)

    return splits_df.repartition(listing.tasks).mapInArrow(read_splits, RECORD_SCHEMA)


def header_of(file: io.BufferedReader) -> list[str]:
    """Return a file's column names, or an empty list if its header cannot be parsed."""
    try:
        return _read_header(file)
    except csv.Error:
        return []
