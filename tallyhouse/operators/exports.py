"""Export tables as CSV files or Excel workbooks, and read those exports back."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from tallyhouse.errors import MissingTableError, UnsupportedFileTypeError
from tallyhouse.functions.casts import NumberFormat
from tallyhouse.functions.columns import column, quoted
from tallyhouse.operators.folder_loads import validate_records
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources import csv_files, workbooks
from tallyhouse.sources.folders import Location, VersionLog
from tallyhouse.sources.objects import Listing
from tallyhouse.sources.xlsx import MAX_DATA_ROWS

FILE_TYPES = ("csv", "xlsx")


def _stringify_complex_columns(df: DataFrame) -> DataFrame:
    """Encode binary columns as ``0x``-prefixed hex and nested columns as JSON, since the files hold only flat text."""
    string_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, BinaryType):
            string_columns[field.name] = concat(lit("0x"), F.hex(column(field.name)))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            string_columns[field.name] = to_json(
                column(field.name), {"timeZone": "UTC"}
            )
    return df.withColumns(string_columns)


def _split_into_parts(
    df: DataFrame, group_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Split each group into parts of at most ``max_rows`` rows. Rows are numbered only if a group exceeds the limit."""
    keys = list(map(quoted, group_by))
    total_rows, max_group_rows = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(F.sum("_rows"), F.max("_rows"))
        .first()
    )
    if max_group_rows and max_group_rows > max_rows:
        numbered = with_row_number(df, group_by, [], workbooks.PART, spread_ties=True)
        parts = numbered.withColumn(
            workbooks.PART, floor((col(workbooks.PART) - 1) / max_rows)
        )
    else:
        parts = df.withColumn(workbooks.PART, lit(0))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        (total_rows or 0) // MAX_DATA_ROWS,
    )
    return parts.repartition(num_partitions, *keys, workbooks.PART)


def export_table(
    df: DataFrame,
    folder: str,
    file_type: str,
    group_by: Sequence[str] = (),
    max_rows: int = MAX_DATA_ROWS,
) -> str:
    """Export a table as ``csv`` files, or as ``xlsx`` workbooks that each hold a single group.

    Each run writes to a new subfolder and then commits it as the current export, so consumers never
    see a partial export or a mix of two. Returns the subfolder URI.
    """
    if file_type not in FILE_TYPES:
        raise UnsupportedFileTypeError(
            f"tables are exported as one of {FILE_TYPES}, not as {file_type!r}"
        )
    if group_by and file_type == "csv":
        raise ValueError("only workbooks are written per group")
    location = Location(df.sparkSession, folder)
    flat_df = _stringify_complex_columns(df)
    log = VersionLog(location)
    version = log.latest() + 1
    subfolder = f"export-{version}-{uuid.uuid4().hex[:12]}"
    uri = f"{location.uri}/{subfolder}"
    if file_type == "csv":
        csv_files.write_csv(flat_df, uri)
    else:
        workbooks.write_workbooks(
            _split_into_parts(flat_df, group_by, max_rows), uri, group_by
        ).write.parquet(f"{uri}/index")
    schema = flat_df.schema.toNullable().jsonValue()
    log.write(
        version,
        {
            "edition": subfolder,
            "file_type": file_type,
            "group_by": list(group_by),
            "schema": schema,
        },
    )
    return uri


def _read_current_manifest(spark: SparkSession, folder: str) -> tuple[str, dict]:
    location = Location(spark, folder)
    log = VersionLog(location)
    if not (version := log.latest()):
        raise MissingTableError(f"nothing has been exported to {location.uri}")
    manifest = log.read(version)
    return f"{location.uri}/{manifest['edition']}", manifest


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the URI of the subfolder containing the latest complete export."""
    return _read_current_manifest(spark, folder)[0]


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest export from its files. Empty strings are read as null, and corrupt data raises an error."""
    uri, manifest = _read_current_manifest(spark, folder)
    schema = StructType.fromJson(manifest["schema"])
    group_by = manifest["group_by"]
    if manifest["file_type"] == "csv":
        return csv_files.read_written_csv(spark, uri, schema)
    sheet_schema = StructType([field for field in schema if field.name not in group_by])
    index_schema = StructType([schema[name] for name in group_by]).add(
        "object_key", "string"
    )
    groups = spark.read.schema(index_schema).parquet(f"{uri}/index")
    records = workbooks.sheet_records(
        Listing(spark, uri), sheet_schema, keep_blank_rows=True
    )
    validated_row = (
        when(col("problem").isNull(), col("row"))
        .otherwise(raise_error(col("problem")))
        .alias("row")
    )
    df = (
        validate_records(records, sheet_schema, NumberFormat.ROUNDED)
        .select("object_key", validated_row)
        .join(groups, "object_key")
    )
    return df.select(*map(quoted, group_by), "row.*").select(*map(quoted, schema.names))
