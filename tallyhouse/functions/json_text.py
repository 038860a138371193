"""Strict JSON parsing.

Spark's JSON functions ignore trailing content after the first value, coerce numbers to strings on request and
reformat decimal literals. These helpers work around those behaviours without leaving the JVM.

If an object has duplicate keys, the last value is used. Input that exceeds the limits of Spark's parser returns
null here; :func:`json_reading.with_json_column` wraps these helpers to handle such input as well.
"""

import json
import secrets
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import column, evaluate_once

# A Unicode noncharacter. These are reserved for internal use, so they are not expected in input data.
_NUMBER_MARKER = "\ufdd0"

# Marks the wrapper added around the input. It is random so that input cannot escape the wrapper and forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Number literals that Spark would reformat: those with a fraction or an exponent, and negative zero.
_FRACTION = r"(?:-0|-?(?:0|[1-9]\d*+)(?=[.eE]))(?:\.\d++)?(?:[eE][+-]?\d++)?"
_MAY_HAVE_FRACTION = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_UP_TO_NEXT_FRACTION = (
    rf'\G((?:[^"\d-]++|{_STRING}|(?!-0)-?\d++(?![.eE]))*+)({_FRACTION})'
)


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(column(value).cast("string"))


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark's variant parser to accept objects with duplicate keys."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column | str) -> Column:
    """Parse the entire string as a single variant, returning null if it is not strict JSON.

    As a side effect, this enables duplicate key support in the active Spark session.
    """

    def extract_first_element(elements: Column) -> Column:
        is_complete = try_variant_get(elements, "$[1]", "string") == _SENTINEL
        return when(is_complete, try_variant_get(elements, "$[0]", "variant"))

    allow_duplicate_keys(SparkSession.active())
    # Wrap the input in an array with a sentinel as the second element to detect trailing content.
    return evaluate_once(
        try_parse_json(concat(lit("["), column(text), lit(f',"{_SENTINEL}"]'))),
        extract_first_element,
    )


@lru_cache(maxsize=32)
def from_document(read: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Adapt a variant reader to accept JSON strings. The new reader returns null for invalid JSON."""
    return lambda text: evaluate_once(
        parse_document(text), lambda parsed: when(parsed.isNotNull(), read(parsed))
    )


def is_object(document: Column | str, path: str = "$") -> Column:
    """Return whether the variant has an object at ``path``. The result is never null."""
    return try_variant_get(column(document), path, "struct<>").isNotNull()


def _get_scalar(document: Column | str, path: str, type_name: str) -> Column:
    value = try_variant_get(column(document), path, "variant")
    return when(
        schema_of_variant(value) == type_name, try_variant_get(value, "$", type_name)
    )


def get_string(document: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null if the value is missing or has another type."""
    return _get_scalar(document, path, "STRING")


def get_integer(document: Column | str, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null if the value is missing or has another type."""
    return _get_scalar(document, path, "BIGINT")


def _with_string_leaves(schema: DataType) -> DataType:
    match schema:
        case NumericType():
            return StringType()
        case ArrayType():
            return ArrayType(_with_string_leaves(schema.elementType))
        case MapType():
            return MapType(schema.keyType, _with_string_leaves(schema.valueType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_string_leaves(field.dataType))
                    for field in schema
                ]
            )
        case _:
            return schema


def _unwrap_marked_numbers(parsed: Column, marked: Column, schema: DataType) -> Column:
    """Replace the string leaves of ``parsed`` with those of ``marked``, stripping the number markers."""
    match schema:
        case StringType():
            return regexp_replace(marked, rf'"?{_NUMBER_MARKER}([-+.\deE]+)"?', "$1")
        case ArrayType():
            return zip_with(
                parsed,
                marked,
                lambda x, y: _unwrap_marked_numbers(x, y, schema.elementType),
            )
        case MapType():
            return transform_values(
                marked,
                lambda key, value: _unwrap_marked_numbers(
                    parsed[key], value, schema.valueType
                ),
            )
        case StructType():
            fields = [
                _unwrap_marked_numbers(
                    parsed[f.name], marked[f.name], f.dataType
                ).alias(f.name)
                for f in schema
            ]
            return when(parsed.isNotNull(), struct(*fields))
        case _:
            return parsed


def _preserve_number_literals(
    parsed: Column, text: Column, schema: StructType
) -> Column:
    """Restore the original literals of numbers that ``from_json`` read as strings: ``12.50``, not ``12.5``.

    The rare documents with decimal literals are parsed a second time, with those literals quoted and marked.
    """
    reparsed = from_json(
        regexp_replace(text, _UP_TO_NEXT_FRACTION, f'$1"{_NUMBER_MARKER}$2"'),
        _with_string_leaves(schema),
    )
    restored = evaluate_once(
        reparsed, lambda marked: _unwrap_marked_numbers(parsed, marked, schema)
    )
    return when(
        parsed.isNotNull() & text.rlike(_MAY_HAVE_FRACTION), restored
    ).otherwise(parsed)


def parse_with_schema(
    text: Column | str, schema: StructType, lenient: bool = False
) -> Column:
    """A whole text as a struct of ``shape``; null if it is not a JSON object that fits.

    Absent members are null and undeclared ones are ignored. Text leaves accept any value: strings are
    decoded and other values keep their JSON text. Maps keep the document's order. With ``lenient``, a member
    of the wrong kind is null instead of spoiling its document.
    """
    text, element_schema = column(text), StructType(
        [*schema, StructField(_SENTINEL, BooleanType())]
    )
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("misfit", "string")
    )
    wrapped_text = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f",{json.dumps({_SENTINEL: True})}]}}")
    )

    def extract_document(parsed: Column) -> Column:
        is_valid = get(parsed[_SENTINEL], 1)[_SENTINEL] & parsed["misfit"].isNull()
        strict_result = when(is_valid, get(parsed[_SENTINEL], 0).dropFields(_SENTINEL))
        return (
            strict_result.when(is_object(parse_document(text)), from_json(text, schema))
            if lenient
            else strict_result
        )

    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "misfit",
    }
    document = evaluate_once(
        from_json(wrapped_text, wrapper_schema, options), extract_document
    )
    return evaluate_once(
        document, lambda parsed: _preserve_number_literals(parsed, text, schema)
    )


def string_or_null(leaf: Column, text: Column | str, path: str) -> Column:
    """Return a string leaf from :func:`parse_with_schema`, or null unless ``text`` has a JSON string at ``path``.

    The input is only parsed again if the leaf could also represent another JSON type.
    """
    is_ambiguous = leaf.rlike(r"^([{\[]|(true|false|-?\d[-+.\deE]*+)\z)")
    return when(is_ambiguous, get_string(parse_document(text), path)).otherwise(leaf)


def is_huge_integer(text: Column | str, field_name: str) -> Column:
    """Return whether a field is a non-negative integer of 19 or more digits, which may overflow 64 bits."""
    string_value = from_json(column(text), StructType().add(field_name, StringType()))[
        field_name
    ]
    is_number = get_string(parse_document(text), f"$['{field_name}']").isNull()
    return column(text).rlike(r"\d{19}") & string_value.rlike(r"^\d{19,}\z") & is_number


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate the keys of a parsed map, keeping each key's first position and last value."""
    keys = map_keys(map_col)
    distinct_keys = array_distinct(map_keys(map_col))

    def get_last_value(key: Column) -> Column:
        return element_at(
            map_values(map_col), -array_position(reverse(keys), key).cast("int")
        )

    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, get_last_value)
    )
    return when(size(distinct_keys) < size(keys), deduplicated).otherwise(map_col)


def sorted_entries(map_col: Column | str) -> Column:
    """Return a map's entries as ``(key, value)`` structs in ascending key order."""
    return sort_array(map_entries(column(map_col)))
