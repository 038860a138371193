"""Load folders of CSV files and workbooks into typed tables.

Every record is either loaded with its file's ``object_key`` or quarantined with its source file and rejection reason.
Unsupported files are also recorded in the quarantine table.

By default, each run is an idempotent full refresh of both tables. If source files are immutable,
set ``only_new`` to load incrementally, appending only files that have not been loaded yet.

If no schema is given, each column's type is inferred to fit all of its values. With ``min_share`` below 1, the type
only has to fit that fraction; other values become null and their raw text is kept in the JSON column ``unconverted``.
"""

from collections.abc import Callable, Sequence
from io import BufferedReader
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, get, lit, size, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.casts import NumberFormat
from tallyhouse.functions.columns import parse_data_type
from tallyhouse.operators.conform import Target, conform
from tallyhouse.operators.inference import (
    column_names,
    infer_schema,
    nullify_missing_markers,
)
from tallyhouse.operators.joins import without_match
from tallyhouse.sources import csv_files, workbooks
from tallyhouse.sources.objects import Listing
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin

_UNSUPPORTED_TYPE_ERROR = "unsupported file type"


class FolderLoadResult(NamedTuple):
    """Counts of loaded rows, quarantined records and unsupported files for one run."""

    loaded_rows: int
    bad_records: int
    unsupported_files: int


class _FileFormat(NamedTuple):
    suffix: str
    header_of: Callable[[BufferedReader], list[str]]
    records: Callable[[Listing, StructType], DataFrame]
    numbers: NumberFormat
    origin: Sequence[str]


_CSV = _FileFormat(
    csv_files.SUFFIX,
    csv_files.header_of,
    lambda listing, schema: csv_files.read_csv_records(listing, schema.names),
    NumberFormat.EXACT,
    ["object_key"],
)
_WORKBOOK = _FileFormat(
    workbooks.SUFFIX,
    workbooks.header_of,
    workbooks.sheet_records,
    NumberFormat.ROUNDED,
    ["object_key", "sheet_row"],
)


def _cast_records(
    records_df: DataFrame, schema: StructType, number_format: NumberFormat
) -> DataFrame:
    """Add a ``row`` struct of typed fields and an ``unconverted`` JSON object of values that failed to cast."""
    mapping = [
        Target(f"_{index}", get("cells", index), field.dataType)
        for index, field in enumerate(schema)
    ]
    named_targets = list(zip(mapping, schema.names, strict=True))
    row = struct(*(col(target.name).alias(name) for target, name in named_targets))
    failed_values = (
        when(col(target.name).isNull(), target.source).alias(name)
        for target, name in named_targets
    )
    unconverted = when(
        size("bad_columns") > 0,
        to_json(struct(*failed_values), {"ignoreNullFields": "true"}),
    )
    typed_df = conform(
        records_df, mapping, keep=records_df.columns, numbers=number_format
    )
    return typed_df.select(
        *records_df.columns, row.alias("row"), unconverted.alias("unconverted")
    )


def validate_records(
    records_df: DataFrame, schema: StructType, number_format: NumberFormat
) -> DataFrame:
    """Cast each record to a typed ``row`` struct. Any cast failure flags the whole record in ``problem``."""
    return _cast_records(records_df, schema, number_format).selectExpr(
        "object_key",
        "sheet_row",
        "row",
        "coalesce(problem, 'bad values: ' || unconverted) AS problem",
        "if(unconverted IS NULL, raw_text, to_json(cells)) AS raw_text",
    )


def _with_inferred_types(
    listing: Listing, file_format: _FileFormat, min_share: float
) -> DataFrame:
    names = column_names(listing.headers(file_format.suffix, file_format.header_of))
    records_df = pin(
        file_format.records(
            listing, StructType([StructField(name, StringType()) for name in names])
        )
    )
    schema = infer_schema(
        records_df, names, [*file_format.origin, "unconverted"], min_share
    )
    return _cast_records(
        nullify_missing_markers(records_df, schema), schema, NumberFormat.EXACT
    ).drop("cells")


def _build_rejected_records(records_df: DataFrame, listing: Listing) -> DataFrame:
    key = col("object_key")
    unsupported_df = listing.files.filter(
        ~key.endswith(_CSV.suffix) & ~key.endswith(_WORKBOOK.suffix)
    )
    invalid_df = records_df.filter("problem IS NOT NULL").select(
        "object_key", "sheet_row", "problem", "raw_text"
    )
    return invalid_df.unionByName(
        unsupported_df.select(key, lit(_UNSUPPORTED_TYPE_ERROR).alias("problem")),
        allowMissingColumns=True,
    )


def _load(
    file_format: _FileFormat,
    folder: str,
    prefix: str,
    schema: StructType | str | None,
    target: StoredTable,
    quarantine: StoredTable,
    only_new: bool,
    min_share: float,
) -> FolderLoadResult:
    if only_new and schema is None:
        raise ValueError("loading only new files needs a declared schema")
    is_incremental = only_new and target.exists() and quarantine.exists()
    listing = Listing(
        target.spark, folder, prefix, skip=target.read() if is_incremental else None
    )
    if schema is None:
        records_df = _with_inferred_types(listing, file_format, min_share)
        columns = [*file_format.origin, "row.*", "unconverted"]
    else:
        schema = parse_data_type(schema)
        columns = [*file_format.origin, "row.*"]
        records_df = validate_records(
            file_format.records(listing, schema), schema, file_format.numbers
        )
    records_df = pin(records_df)

    # A file counts as loaded once it is in the target, so write rejects first and skip files already quarantined.
    rejected_df = _build_rejected_records(records_df, listing)
    if is_incremental:
        rejected_df = without_match(rejected_df, quarantine.read(), ["object_key"])
    is_unsupported = col("problem") == _UNSUPPORTED_TYPE_ERROR
    observation = Observation()
    metrics = count_if(~is_unsupported).alias("bad_records"), count_if(
        is_unsupported
    ).alias("unsupported_files")
    write = StoredTable.append if is_incremental else StoredTable.recreate
    write(quarantine, rejected_df.hint("rebalance").observe(observation, *metrics))
    return FolderLoadResult(
        write(target, records_df.filter("problem IS NULL").select(*columns)),
        **observation.get,
    )


def load_csv_folder(
    folder: str,
    prefix: str,
    schema: StructType | str | None,
    target: StoredTable,
    quarantine: StoredTable,
    only_new: bool = False,
    min_share: float = 1.0,
) -> FolderLoadResult:
    """Load the CSV files under a key prefix using each file's own header. Numbers must fit their types exactly."""
    return _load(_CSV, folder, prefix, schema, target, quarantine, only_new, min_share)


def load_workbook_folder(
    folder: str,
    prefix: str,
    schema: StructType | str | None,
    target: StoredTable,
    quarantine: StoredTable,
    only_new: bool = False,
    min_share: float = 1.0,
) -> FolderLoadResult:
    """Load the first sheet of each workbook under a key prefix, including a ``sheet_row`` column.

    Spreadsheets store binary floating-point numbers, so decimals are rounded half up instead of being rejected.
    """
    return _load(
        _WORKBOOK, folder, prefix, schema, target, quarantine, only_new, min_share
    )
