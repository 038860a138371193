"""Parse JSON columns without failing the job on deeply nested, oversized or malformed documents.

Spark's parser rejects valid JSON with 1,000 nesting levels, 1,000 digits in a number, 50,000 characters in a key or
20,000,000 in a string. Only rejected documents that may have hit these limits go to a fallback parser in Python,
which validates them and replaces their oversized parts with short placeholders. The same Spark expression then parses
all documents, and the original parts are restored in its result, so both paths share the same parsing rules.
"""

import secrets
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.columns import (
    column,
    quoted,
    sql_string_literal,
    with_column_once,
)
from tallyhouse.functions.json_text import allow_duplicate_keys, parse_document
from tallyhouse.functions.json_tokens import (
    placeholder_pattern,
    replace_oversized_parts,
)

# An unpredictable nonce distinguishes placeholders from input data.
_PLACEHOLDER_NONCE = str(10**30 + secrets.randbelow(10**30))

_TEXT = "_json_text"
_SHORTENED = "_json_shortened"

# True for every document that hits a parser limit: it is very long, opens many brackets, or has a long run of digits.
_MAY_BE_OVERSIZED = f"""octet_length({_TEXT}) >= 1000 AND (octet_length({_TEXT}) >= 50000
    OR octet_length({_TEXT}) - octet_length(replace(replace({_TEXT}, '['), '{{')) >= 990
    OR {_TEXT} RLIKE '[0-9]{{300}}')"""

_PARTS = pa.list_(pa.struct({"json": pa.string(), "decoded": pa.string()}))
_TEXT_AND_PARTS = pa.struct({"text": pa.string(), "parts": _PARTS})


def _shorten_json(text: str | None) -> tuple | None:
    with suppress(ValueError):
        return replace_oversized_parts(text or "", _PLACEHOLDER_NONCE)
    return None


def _shorten_json_batch(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), _TEXT_AND_PARTS)
    return pa.array(map(_shorten_json, texts.to_pylist()), _TEXT_AND_PARTS)


def _part(placeholder_sql: str) -> str:
    return f"get({_SHORTENED}.parts, try_cast(regexp_extract({placeholder_sql}, '{_PLACEHOLDER_NONCE}([0-9]+)') AS int))"


def _restore_parts_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that replaces the placeholders in all strings within ``expr`` with the original parts."""
    match data_type:
        case StringType():
            pattern = sql_string_literal(placeholder_pattern(_PLACEHOLDER_NONCE))
            segments = f"""zip_with(split({expr}, {pattern}), regexp_extract_all({expr}, {pattern}, 0),
                (plain, stand_in) -> concat_ws('', plain, {_part("stand_in")}.json))"""
            return f"if(startswith({expr}, 'S{_PLACEHOLDER_NONCE}'), {_part(expr)}.decoded, array_join({segments}, ''))"
        case VariantType():
            return (
                f"if(contains(to_json({expr}), '{_PLACEHOLDER_NONCE}'), NULL, {expr})"
            )
        case ArrayType():
            return f"transform({expr}, item -> {_restore_parts_sql('item', data_type.elementType)})"
        case MapType():
            values = f"transform_values({expr}, (name, item) -> {_restore_parts_sql('item', data_type.valueType)})"
            return f"transform_keys({values}, (name, item) -> {_restore_parts_sql('name', data_type.keyType)})"
        case StructType():
            fields = (
                f"{_restore_parts_sql(f'{expr}.{quoted(f.name)}', f.dataType)} AS {quoted(f.name)}"
                for f in data_type
            )
            return f"if({expr} IS NULL, NULL, struct({', '.join(fields)}))"
        case _:
            return expr


def _text_if_oversized(text: Column) -> Column:
    return when(F.expr(_MAY_BE_OVERSIZED) & parse_document(text).isNull(), text)


@lru_cache(maxsize=32)
def _build_cached_expression(read: Callable[[Column], Column]) -> Column:
    """Build and cache the expression, as building takes thousands of JVM calls and streams need it every batch."""
    return read(col(_TEXT))


def with_json_column(
    df: DataFrame, name: str, text: Column | str, read: Callable[[Column], Column]
) -> DataFrame:
    """Add the column ``read(text)``, evaluated once per row, working around Spark's JSON parser limits.

    ``read`` is built from the helpers in :mod:`json_text`. Variants cannot hold oversized parts, so any variant in
    the result that would contain one is null.
    """
    allow_duplicate_keys(df.sparkSession)
    shorten_udf = arrow_udf(_shorten_json_batch, from_arrow_type(_TEXT_AND_PARTS))
    text_df = df.withColumn(_TEXT, column(text)).withColumn(
        _SHORTENED, shorten_udf(_build_cached_expression(_text_if_oversized))
    )
    parsed_df = with_column_once(
        text_df.withColumn(_TEXT, coalesce(f"{_SHORTENED}.text", _TEXT)),
        name,
        _build_cached_expression(read),
    )
    restore_sql = _restore_parts_sql(quoted(name), parsed_df.schema[name].dataType)
    restored_col = F.expr(f"if({_SHORTENED} IS NULL, {quoted(name)}, {restore_sql})")
    return with_column_once(parsed_df, name, restored_col).drop(_TEXT, _SHORTENED)
