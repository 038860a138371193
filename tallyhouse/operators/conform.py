"""Conform columns to the names, types and defaults of a target schema."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    map_keys,
    map_values,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.casts import NumberFormat, strict_cast
from tallyhouse.functions.columns import column, parse_data_type, quoted
from tallyhouse.functions.keys import binary_to_guid


class Target(NamedTuple):
    """An output column specification: its name, source string column and data type."""

    name: str
    source: Column | str
    kind: DataType | str = "string"


def conform(
    df: DataFrame,
    mapping: Sequence[Target],
    keep: Sequence[str] = (),
    numbers: NumberFormat = NumberFormat.CANONICAL,
) -> DataFrame:
    """Select, rename and cast string columns.

    A value that fails to cast becomes null, and its column name is added to the sorted ``bad_columns`` array.
    """
    sources = {
        f"_text_{position}": column(target.source)
        for position, target in enumerate(mapping)
    }
    pairs = list(zip(sources, mapping, strict=True))
    typed = df.withColumns(sources).select(
        *map(quoted, keep),
        *sources,
        *(strict_cast(source, t.kind, numbers).alias(t.name) for source, t in pairs),
    )
    cast_failures = [
        when(col(source).isNotNull() & column(target.name).isNull(), target.name)
        for source, target in sorted(pairs, key=lambda pair: pair[1].name)
    ]
    return typed.withColumn("bad_columns", array_compact(array(*cast_failures))).drop(
        *sources
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns, leaving the others unchanged."""
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def normalize_binary_columns(df: DataFrame) -> DataFrame:
    """Convert every binary column to a GUID string, regardless of its name."""
    binary_columns = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    return df.withColumns({name: binary_to_guid(name) for name in binary_columns})


def split_maps(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Replace each map column in ``prefixes`` with parallel arrays ``<prefix>_names`` and ``<prefix>_values``."""
    arrays = {}
    for name, prefix in prefixes.items():
        arrays[f"{prefix}_names"], arrays[f"{prefix}_values"] = map_keys(
            column(name)
        ), map_values(column(name))
    return df.withColumns(arrays).drop(*prefixes)


def with_defaults(schema: StructType | str, defaults: Mapping[str, str]) -> StructType:
    """Add column defaults to the schema metadata, as SQL expressions such as ``'ALL'`` or ``current_timestamp()``."""
    schema = parse_data_type(schema)
    if unknown_columns := set(defaults) - set(schema.names):
        raise SchemaMismatchError(
            f"defaults for unknown columns: {sorted(unknown_columns)}"
        )
    return StructType(
        [
            (
                StructField(f.name, f.dataType, True, {"default": defaults[f.name]})
                if f.name in defaults
                else f
            )
            for f in schema
        ]
    )


def _zero_value(data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            return lit("")
        case DateType() | TimestampNTZType():
            return lit("1970-01-01")
        case TimestampType():
            return timestamp_seconds(lit(0))
        case ArrayType():
            return array()
        case MapType():
            return create_map()
        case StructType():
            return struct(
                *(_default_value(field).alias(field.name) for field in data_type)
            )
        case _:
            return lit(0)


def _default_value(field: StructField) -> Column:
    default_expr = field.metadata.get("default")
    return (
        _zero_value(field.dataType) if default_expr is None else expr(default_expr)
    ).cast(field.dataType)


def fill_defaults(
    df: DataFrame, schema: StructType, null_as_default: bool = True
) -> DataFrame:
    """Select the columns of ``schema``, using defaults for missing columns and, if ``null_as_default``, for nulls.

    A column without a declared default uses its type's zero value: 0, false, an empty string, the epoch or ``[]``.
    """

    def fill_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return _default_value(field)
        value = column(field.name).cast(field.dataType)
        return coalesce(value, _default_value(field)) if null_as_default else value

    return df.select(*(fill_column(field).alias(field.name) for field in schema))


def align_columns(
    df: DataFrame, target_columns: Sequence[str], by: Literal["name", "position"]
) -> DataFrame:
    """Align a batch with the target columns, rejecting unknown columns (by name) or a count mismatch (by position)."""
    if by == "position":
        if len(df.columns) != len(target_columns):
            raise SchemaMismatchError(
                f"the batch has {len(df.columns)} columns, the target {len(target_columns)}"
            )
        return df.toDF(*target_columns)
    if by != "name":
        raise ValueError(
            f"columns are matched by 'name' or by 'position', not by {by!r}"
        )
    if unknown_columns := [name for name in df.columns if name not in target_columns]:
        raise SchemaMismatchError(f"the target has no columns {unknown_columns}")
    return df
