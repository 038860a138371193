"""Shared test helpers for loading sample tables, querying them with DuckDB and comparing results."""

import math
import os
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.functions.columns import parse_data_type
from tallyhouse.sources.raw_tables import SCHEMAS, table_path


def data_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table: str, rows: list[dict], **defaults) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Columns missing from both a row and ``defaults`` are null."""
    return pa.Table.from_pylist(
        [defaults | row for row in rows],
        to_arrow_schema(parse_data_type(SCHEMAS[table])),
    )


def make_raw_df(
    spark: SparkSession, table: str, rows: list[dict], **defaults
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows, **defaults))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return "NaN" if value != value else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, converting nested values to tuples and timezone-aware timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def collect_values(result: DataFrame) -> list:
    return [value for (value,) in collect_rows(result)]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, allowing for rounding error in floating-point sums."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(map(_normalize_value, expected))

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    extra, missing = (
        sorted(diff.elements(), key=non_float_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}\n{len(missing)} missing rows, such as {missing[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    expected = duck(folder).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result, collect_rows(expected))


def plan_of(result: DataFrame) -> str:
    execution = result._jdf.queryExecution()
    return result.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def count_scanned_rows(result: DataFrame) -> int:
    """Execute the query and return the number of rows read by its file scan. The plan must not contain shuffles."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error inside a task when evaluated."""
    return df.repartition(2).where("assert_true(rand() > rand() + 1) IS NULL")


def get_input_files(df: DataFrame) -> list[str]:
    return sorted(unquote(urlparse(uri).path) for uri in df.inputFiles())
