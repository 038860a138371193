"""Flatten nested JSON by expanding objects into columns and exploding arrays into rows.

Sibling arrays produce a Cartesian product. Rows with empty arrays are preserved.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode_outer, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import column, parse_data_type, evaluate_once, quoted
from tallyhouse.functions.json_reading import with_json_column
from tallyhouse.functions.json_text import (
    is_object,
    parse_document,
    parse_with_schema,
    decode_utf8,
)
from tallyhouse.functions.json_tokens import read_json
from tallyhouse.workspace import pin

_RECORDS_PER_BATCH = 5_000


class FlattenResult(NamedTuple):
    """Flattened records (``rows``) and rejected documents (``misfits``)."""

    rows: DataFrame
    misfits: DataFrame


def _leaf_paths(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, path)
    else:
        yield path


def _flatten_value(value: Column, data_type: DataType) -> list[Column]:
    if not isinstance(data_type, StructType):
        return [value]
    return [
        col
        for field in data_type
        for col in _flatten_value(value[field.name], field.dataType)
    ]


def flatten_columns(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten all struct and array columns, naming each leaf by its path. Raise on name collisions."""
    names = [separator.join(path) for path in _leaf_paths(df.schema)]
    if collisions := sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ):
        raise SchemaMismatchError(
            f"flattening with {separator!r} gives these names twice: {collisions}"
        )
    # Expand structs before each explode: the optimizer can lose deeply nested fields that it pushes past a generator.
    while True:
        flat_cols = [
            col
            for field in df.schema
            for col in _flatten_value(column(field.name), field.dataType)
        ]
        df = df.select(*(col.alias(f"_{index}") for index, col in enumerate(flat_cols)))
        array_cols = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        if not array_cols:
            return df.toDF(*names)
        df = df.withColumn(array_cols[0], explode_outer(array_cols[0]))


def flatten_documents(
    documents_df: DataFrame,
    json_col: str,
    schema: StructType | str,
    passthrough_cols: Sequence[str] = (),
    separator: str = ".",
    parse_once: bool = False,
) -> FlattenResult:
    """Flatten a string or binary column of JSON documents using an explicit schema.

    Fields not in the schema are ignored. A value that is not a JSON object, or has a type mismatch in an array,
    object or numeric field, produces no rows and is returned in ``misfits`` with the reason in ``problem``.

    Set ``parse_once`` when using both outputs: the documents are then read and parsed eagerly, and both
    outputs read from a checkpoint in the shared folder.
    """

    def parse_json(text: Column) -> Column:
        def wrap_if_object(document: Column) -> Column:
            is_json_object = document.isNotNull() | is_object(parse_document(text))
            return when(is_json_object, struct(document.alias("document")))

        return evaluate_once(
            parse_with_schema(text, parse_data_type(schema)), wrap_if_object
        )

    parsed_df = with_json_column(
        documents_df.filter(column(json_col).isNotNull()),
        "_object",
        decode_utf8(json_col),
        parse_json,
    )
    is_valid = F.col("_object.document").isNotNull()
    quoted_cols = list(map(quoted, passthrough_cols))
    parsed_df = parsed_df.select(
        *quoted_cols, "_object", when(~is_valid, column(json_col)).alias("_misfit")
    )
    if parse_once:
        parsed_df = pin(parsed_df)
    reason = when(F.col("_object").isNull(), "not a JSON object").otherwise(
        "does not fit the shape"
    )
    return FlattenResult(
        flatten_columns(
            parsed_df.filter(is_valid).select(*quoted_cols, "_object.document.*"),
            separator,
        ),
        parsed_df.filter(~is_valid).select(
            *quoted_cols, F.col("_misfit").alias(json_col), reason.alias("problem")
        ),
    )


def _iter_flat_records(
    document: dict, separator: str
) -> Iterator[list[tuple[str, str | None]]]:
    """Yield flattened records lazily to avoid holding the Cartesian product of the arrays in memory."""
    branches = [([], list(document.items()))]
    while branches:
        fields, pending = branches.pop()
        while pending:
            path, value = pending.pop()
            if isinstance(value, dict):
                pending.extend(
                    (path + separator + name, child) for name, child in value.items()
                )
            elif isinstance(value, list):
                if value:
                    pending.append((path, (value, 0)))
            elif isinstance(value, tuple):
                elements, index = value
                if index + 1 < len(elements):
                    branches.append(
                        (fields.copy(), [*pending, (path, (elements, index + 1))])
                    )
                pending.append((path, elements[index]))
            else:
                fields.append(
                    (path, json.dumps(value) if isinstance(value, bool) else value)
                )
        yield sorted(fields, key=itemgetter(0))


def _parse_json_object(text: str | None) -> dict | None:
    """Parse a JSON object, keeping numbers as strings. Return None for anything else, including NaN and Infinity."""
    try:
        document = read_json(text or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def flatten_schemaless_documents(
    documents_df: DataFrame,
    json_col: str,
    passthrough_cols: Sequence[str] = (),
    separator: str = ".",
) -> FlattenResult:
    """Flatten JSON objects with unknown, varying schemas into ``fields`` arrays of paths and string values.

    Numbers keep their original text, duplicate keys use the last value, and unpaired surrogates become U+FFFD.
    A value that is not a JSON object produces no rows and is returned in ``misfits``. Spark expressions cannot
    recurse to an arbitrary depth, so each document is parsed and traversed in Python.
    """
    passthrough_cols, non_null_df = list(passthrough_cols), documents_df.filter(
        column(json_col).isNotNull()
    )
    text = decode_utf8(json_col).alias("_text")

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields_type = pa.list_(
            pa.struct([("key", pa.string()), ("value", pa.string())])
        )
        for batch in batches:
            documents = enumerate(map(_parse_json_object, batch["_text"].to_pylist()))
            records = (
                (index, record)
                for index, doc in documents
                if doc is not None
                for record in _iter_flat_records(doc, separator)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                row_indices, fields = zip(*chunk, strict=True)
                passthrough_arrays = {
                    name: batch[name].take(pa.array(row_indices))
                    for name in passthrough_cols
                }
                yield pa.record_batch(
                    {**passthrough_arrays, "fields": pa.array(fields, fields_type)}
                )

    @arrow_udf("boolean")
    def is_invalid_document(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_json_object(raw_json) is None for raw_json in texts.to_pylist()],
            pa.bool_(),
        )

    output_schema = StructType([non_null_df.schema[name] for name in passthrough_cols])
    output_schema.add(
        "fields", parse_data_type("array<struct<key:string,value:string>>")
    )
    reason = lit("not a JSON object").alias("problem")
    return FlattenResult(
        non_null_df.select(*map(quoted, passthrough_cols), text).mapInArrow(
            flatten_batches, output_schema
        ),
        non_null_df.filter(is_invalid_document(text)).select(
            *map(quoted, [*passthrough_cols, json_col]), reason
        ),
    )
