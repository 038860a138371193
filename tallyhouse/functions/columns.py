"""Small helpers for naming and building columns."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark does not split the identifier at dots."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, for clauses that do not support parameters."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column(col_or_name: Column | str) -> Column:
    """Return the column with exactly this name, or the given expression unchanged."""
    return col(quoted(col_or_name)) if isinstance(col_or_name, str) else col_or_name


def parse_data_type(data_type: DataType | str) -> DataType:
    """Parse a DDL string into a type or schema. A ``DataType`` is returned unchanged."""
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, casting where the types differ."""
    source_schema = df.schema.toNullable()
    return df.select(
        *(
            (
                quoted(f.name)
                if source_schema[f.name].dataType == f.dataType
                else column(f.name).cast(f.dataType)
            )
            for f in schema.toNullable()
        )
    )


def array_or_empty(array: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(array, F.array())


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once no matter how often ``func`` references it."""
    return transform(F.array(expr), lambda value: func(value))[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, but it never pushes a
    filter into a generator.
    """
    return df.withColumn(name, explode(F.array(expr)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` as a local relation, so the optimizer knows its size."""
    schema = parse_data_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
