"""Read and write directories of XLSX workbooks. Each workbook is processed by a single Spark task."""

import hashlib
import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, time
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tallyhouse.functions.columns import column, quoted
from tallyhouse.sources.objects import Bucket, Listing
from tallyhouse.sources.records import (
    RECORD_SCHEMA,
    deduplicate_column_names,
    build_record_batch,
)
from tallyhouse.sources.xlsx import read_first_sheet, write_sheet

SUFFIX = ".xlsx"
PART = "_part"

# Upper bounds for estimating sheet size: XML bytes per data byte, and markup bytes per cell.
_MAX_ESCAPE_GROWTH, _MAX_CELL_MARKUP = 7, 100

_ROWS_PER_BATCH = 5_000


def _format_cell(value: str | datetime | None, data_type: object) -> str | None:
    if not isinstance(value, datetime):
        return value
    include_time = (
        isinstance(data_type, TimestampType | TimestampNTZType)
        or value.time() != time()
    )
    return (
        value if include_time and not isinstance(data_type, DateType) else value.date()
    ).isoformat()


def _get_column_positions(header: Mapping[int, object]) -> dict[str, int]:
    return dict(
        zip(
            deduplicate_column_names(list(map(str, header.values()))),
            header,
            strict=True,
        )
    )


def header_of(file: io.BufferedReader) -> list[str]:
    """Return the first sheet's column names, or an empty list if the workbook is corrupt. Storage errors propagate."""
    content = io.BytesIO(file.read())
    try:
        return list(_get_column_positions(next(read_first_sheet(content), (0, {}))[1]))
    except MemoryError:
        raise
    except Exception:
        return []


def _read_sheet_batches(
    key: str, content: bytes, schema: StructType, keep_blank_rows: bool
) -> list[pa.RecordBatch]:
    """Read all rows or none, buffering them in compact Arrow batches as corruption may surface only at the end."""
    try:
        rows, batches = read_first_sheet(io.BytesIO(content)), []
        positions = _get_column_positions(next(rows, (0, {}))[1])
        fields = [(positions.get(field.name), field.dataType) for field in schema]
        rows = (row for row in rows if row[1] or keep_blank_rows)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            records = [
                [_format_cell(cells.get(position), dtype) for position, dtype in fields]
                for _, cells in chunk
            ]
            batches.append(
                build_record_batch(
                    key,
                    sheet_row=[row_number for row_number, _ in chunk],
                    cells=records,
                )
            )
        return batches
    except MemoryError:
        raise
    except Exception as error:
        # The content is already in memory, so any zip, decompression or XML error indicates a corrupt file.
        return [build_record_batch(key, problem=[f"unreadable workbook: {error!a}"])]


def sheet_records(
    listing: Listing, schema: StructType, keep_blank_rows: bool = False
) -> DataFrame:
    """Read the first sheet of each listed workbook, returning the columns of ``schema`` as string cells.

    The first row is the header. A corrupt workbook produces one error record and no data rows.
    """
    bucket = listing.bucket

    def read_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                yield from _read_sheet_batches(
                    key, bucket.read(key), schema, keep_blank_rows
                )

    return listing.ending_in(SUFFIX).mapInArrow(read_workbooks, RECORD_SCHEMA)


def _build_file_name(group: Sequence[object], part: int) -> str:
    """Build a readable file name. The hash distinguishes groups that differ only in case or unsafe characters."""
    slug = (
        re.sub(r"[^A-Za-z0-9]+", "-", " ".join(map(str, group))).strip("-")[:60]
        or "rows"
    )
    return f"{slug}-{hashlib.sha256(repr(group).encode()).hexdigest()[:32]}-{part + 1}{SUFFIX}"


def write_workbooks(df: DataFrame, uri: str, group_by: Sequence[str]) -> DataFrame:
    """Write the remaining columns to one workbook per group and ``PART``. Each part must fit on one sheet.

    Writes are lazy and run when the returned manifest (the grouping columns, ``object_key`` and ``row_count``)
    is evaluated. Spark sorts the rows, which are then streamed to the file. A retried task overwrites the same
    file.
    """
    bucket = Bucket.at(df.sparkSession, uri)
    header = [name for name in df.columns if name not in (*group_by, PART)]
    schema = (
        StructType([df.schema[name] for name in group_by])
        .add("object_key", "string")
        .add("row_count", "long")
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = chain.from_iterable(
            zip(*chunk.to_pydict().values(), strict=True) for chunk in chunks
        )
        for first_row in rows:
            *group, part, row_count, data_bytes = first_row[len(header) :]
            name, data = _build_file_name(group, part), chain(
                [first_row], islice(rows, row_count - 1)
            )
            xml_bytes = (
                _MAX_ESCAPE_GROWTH * data_bytes
                + _MAX_CELL_MARKUP * len(header) * row_count
            )
            with bucket.create(name) as file:
                write_sheet(
                    file,
                    header,
                    (row[: len(header)] for row in data),
                    zip64=xml_bytes > zipfile.ZIP64_LIMIT,
                )
            yield pa.record_batch(
                [[value] for value in (*group, name, row_count)], schema=arrow_schema
            )

    keys = [*map(quoted, group_by), PART]
    ordered_window = Window.partitionBy(*keys).orderBy(
        column(header[0]).asc_nulls_last()
    )
    sheet_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_bytes = octet_length(
        concat_ws("", *(column(name).cast("string") for name in header))
    )
    sizes = count("*").over(sheet_window).alias("_rows"), F.sum(row_bytes).over(
        sheet_window
    ).alias("_bytes")
    return df.select(*map(quoted, header), *keys, *sizes).mapInArrow(
        write_parts, schema.toNullable()
    )
