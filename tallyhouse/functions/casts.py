"""Strict casts from strings to typed values.

Spark's built-in casts trim whitespace, round decimals and complete partial dates. Loads need to detect such
values instead, so each string is validated against a pattern for its target type before it is cast.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.columns import column, parse_data_type
from tallyhouse.functions.times import parse_instant

_DATE = r"\d{4}-\d\d-\d\d"
_LOCAL_DATETIME = _DATE + r"[ T]\d\d:\d\d:\d\d(\.\d+)?"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?"


class NumberFormat(Enum):
    """The string formats accepted when casting to an integer or decimal type."""

    CANONICAL = (
        "digits after an optional minus, with no more decimals than the type has"
    )
    EXACT = "any plain notation whose value the type holds without loss"
    ROUNDED = "any notation; decimals are rounded half up, integers must be whole"


def _cast_if_matches(text: Column, pattern: str, target_type: DataType | str) -> Column:
    return when(text.rlike(rf"^({pattern})\z"), text.try_cast(target_type))


def _cast_integer(
    text: Column, target_type: DataType, number_format: NumberFormat
) -> Column:
    if number_format is NumberFormat.ROUNDED:
        number = _cast_if_matches(text, _NUMBER, "decimal(38,18)")
        return when(number == floor(number), number.try_cast(target_type))
    return _cast_if_matches(
        text,
        r"-?\d+" if number_format is NumberFormat.CANONICAL else r"[+-]?\d+",
        target_type,
    )


def _cast_decimal(
    text: Column, target_type: DecimalType, number_format: NumberFormat
) -> Column:
    patterns = {
        NumberFormat.CANONICAL: rf"-?\d+(\.(?=\d)\d{{0,{target_type.scale}}})?",
        NumberFormat.EXACT: rf"[+-]?(?=\.?\d)\d*(\.\d{{0,{target_type.scale}}}0*)?",
        NumberFormat.ROUNDED: _NUMBER,
    }
    return _cast_if_matches(text, patterns[number_format], target_type)


def strict_cast(
    text: Column | str,
    target_type: DataType | str,
    number_format: NumberFormat = NumberFormat.CANONICAL,
) -> Column:
    """Cast ``text`` to ``target_type``, returning null if it is not valid for that type. Whitespace is not trimmed.

    Timestamps without an offset are interpreted as UTC.
    """
    value = column(text)
    target_type = parse_data_type(target_type)
    match target_type:
        case IntegralType():
            return _cast_integer(value, target_type, number_format)
        case DecimalType():
            return _cast_decimal(value, target_type, number_format)
        case FractionalType():
            return _cast_if_matches(
                value, _NUMBER + "|NaN|[+-]?Inf(inity)?", target_type
            )
        case BooleanType():
            return _cast_if_matches(value, "(?i)true|false", target_type)
        case DateType():
            return _cast_if_matches(value, "(?!0000)" + _DATE, target_type)
        case TimestampNTZType():
            return _cast_if_matches(value, _LOCAL_DATETIME, target_type)
        case TimestampType():
            utc_timestamp = concat(value, lit("Z")).try_cast(target_type)
            return when(value.rlike(rf"^{_LOCAL_DATETIME}\z"), utc_timestamp).otherwise(
                parse_instant(value)
            )
        case _:
            return value.try_cast(target_type)
