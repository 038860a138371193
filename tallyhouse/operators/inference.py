"""Infer column names and types for files without an explicit schema.

Inference scans all headers and values instead of sampling, so the result accounts for every input file.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import EmptyDataError, SchemaMismatchError
from tallyhouse.functions.casts import strict_cast
from tallyhouse.functions.columns import parse_data_type

MAX_COLUMNS = 16_384

# Common placeholders for missing values in exports. Treated as null except in string columns.
MISSING_MARKERS = ("NA", "N/A", "NULL", "NaN", "None")

_PLAIN_NUMBER_PATTERN = r"^[+-]?(0|[1-9]\d*)(?:\.(\d+))?\z"


def column_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names in the ``header`` arrays, ordered by mean position."""
    exploded_df = headers_df.select(posexplode("header").alias("position", "name"))
    ordered_df = (
        exploded_df.groupBy("name")
        .agg(avg("position").alias("position"))
        .orderBy("position", "name")
    )
    names = [row.name for row in ordered_df.take(MAX_COLUMNS + 1)]
    if not names:
        raise EmptyDataError("there is no file with a header to infer columns from")
    if len(names) > MAX_COLUMNS:
        raise SchemaMismatchError(
            f"more than {MAX_COLUMNS} column names: do the files have headers?"
        )
    return names


def _deduplicate_column_names(
    names: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    """Append underscores to empty, reserved or duplicate names until unique, ignoring case as Spark does."""
    used_names = {name.lower() for name in reserved_names}
    unique_names = []
    for name in names:
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def _infer_cell_kind(cell: Column) -> Column:
    """Infer the narrowest type of a string value. Integers with leading zeros, such as postcodes, map to ``code``."""
    cell_type = when(cell.rlike(_PLAIN_NUMBER_PATTERN), "decimal").when(
        cell.rlike(r"^[+-]?0\d+\z"), "code"
    )
    for candidate in ("date", "timestamp", "double", "boolean"):
        cell_type = cell_type.when(strict_cast(cell, candidate).isNotNull(), candidate)
    return cell_type.otherwise("string")


def _choose_type(profiles: Sequence[Row], min_share: float) -> str:
    counts = Counter({profile.kind: profile.cells for profile in profiles})
    if "double" in counts:
        counts["double"] += counts.pop("decimal", 0)
    most_common_type = max(counts, key=counts.get, default="string")
    if "code" in counts or counts[most_common_type] < min_share * counts.total():
        return "string"
    if most_common_type != "decimal":
        return most_common_type
    ((digits, scale),) = (
        (profile.digits, profile.scale)
        for profile in profiles
        if profile.kind == most_common_type
    )
    if not scale and digits <= 18:
        return "int" if digits <= 9 else "bigint"
    return f"decimal({digits + scale},{scale})" if digits + scale <= 38 else "string"


def infer_schema(
    records_df: DataFrame,
    names: Sequence[str],
    reserved_names: Sequence[str] = (),
    min_share: float = 1.0,
) -> StructType:
    """Infer one field per position in the ``cells`` string arrays, using the narrowest type that fits all values.

    With ``min_share`` below 1, the type only has to fit that fraction, so a few bad values do not force a string type.
    """
    cells_df = records_df.select(posexplode("cells").alias("position", "cell"))
    cells_df = cells_df.filter(~col("cell").isin(*MISSING_MARKERS))
    digits, scale = (
        F.max(length(regexp_extract("cell", _PLAIN_NUMBER_PATTERN, group)))
        for group in (1, 2)
    )
    grouped = cells_df.groupBy("position", _infer_cell_kind(col("cell")).alias("kind"))
    profiles = defaultdict(list)
    for profile in grouped.agg(
        count("*").alias("cells"), digits.alias("digits"), scale.alias("scale")
    ).collect():
        profiles[profile.position].append(profile)
    types = (
        parse_data_type(_choose_type(profiles[position], min_share))
        for position in range(len(names))
    )
    return StructType(
        list(map(StructField, _deduplicate_column_names(names, reserved_names), types))
    )


def nullify_missing_markers(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``MISSING_MARKERS`` in ``cells`` with null for all non-string fields."""
    is_non_string = lit(
        [not isinstance(field.dataType, StringType) for field in schema]
    )

    def nullify_marker(cell: Column, index: Column) -> Column:
        return when(~(get(is_non_string, index) & cell.isin(*MISSING_MARKERS)), cell)

    return records_df.withColumn("cells", transform("cells", nullify_marker))
