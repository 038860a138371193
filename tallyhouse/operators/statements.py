"""Run caller-supplied Spark SQL with bound parameters and query-scoped tables."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import EmptyDataError, MissingParameterError
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.times import to_utc


def require_rows(df: DataFrame, description: str = "the result") -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptyDataError` if it is empty."""
    if df.isEmpty():
        raise EmptyDataError(f"{description} has no rows")
    return df


def _ensure_timezone_aware(value: object) -> object:
    return to_utc(value) if isinstance(value, datetime) else value


def run_statement(
    spark: SparkSession,
    statement: str,
    params: Mapping[str, object] | Sequence[object] = (),
    tables: Mapping[str, DataFrame] | None = None,
    refuse_empty: bool = False,
) -> DataFrame:
    """Run a statement, binding ``params`` to its ``:name`` or ``?`` placeholders without string interpolation.

    ``tables`` are available by name within this query only. They are exposed as common table expressions,
    so they shadow tables and views of the same name without replacing them. Put their join hints in the
    statement, because hints set on the DataFrame do not propagate.
    """
    if isinstance(params, Mapping):
        sql_args = {
            name: _ensure_timezone_aware(value) for name, value in params.items()
        }
    else:
        sql_args = [_ensure_timezone_aware(value) for value in params]
    temp_views = {name: f"scoped_{uuid.uuid4().hex}" for name in tables or {}}
    if temp_views:
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {view})" for name, view in temp_views.items()
        )
        statement = f"WITH {ctes} ({statement.rstrip().rstrip(';')}\n)"
    try:
        for name, view in temp_views.items():
            tables[name].createTempView(view)
        result_df = spark.sql(statement, args=sql_args)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise MissingParameterError(
                f"no value for {error.getMessageParameters()['name']}"
            ) from error
        raise
    finally:
        for view in temp_views.values():
            spark.catalog.dropTempView(view)
    return require_rows(result_df) if refuse_empty else result_df
