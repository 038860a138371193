"""Tests for SQL statements and database loads. The database is embedded in the test's Spark process."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.errors import (
    EmptyDataError,
    MissingParameterError,
)
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators.loading import (
    append_batch,
    extract_and_load,
    get_table_status,
    transfer_table,
    write_back,
)
from tallyhouse.operators.statements import run_statement
from tests.support import assert_rows

SCHEMA = "id bigint, ref binary, price decimal(15,2), day date"
ROWS = [
    (1, bytes(range(16)), Decimal("0.10"), date(2024, 5, 31)),
    (1, bytes(range(16)), Decimal("0.10"), date(2024, 5, 31)),
    (None, None, None, date(2024, 5, 31)),
    (900, b"\xff" * 17, Decimal("-7.00"), date(2024, 5, 31)),
    (5, b"", Decimal("1.00"), date(2024, 5, 30)),
]


def test_parameter_binding_prevents_sql_injection(spark):
    tables = {
        "names": create_local_df(spark, [("a",), ("x' OR '1'='1",)], "name string")
    }
    for placeholder, params in (
        (":name", {"name": "x' OR '1'='1"}),
        ("?", ["x' OR '1'='1"]),
    ):
        assert (
            run_statement(
                spark,
                f"SELECT * FROM names WHERE name = {placeholder};",
                params,
                tables,
            ).count()
            == 1
        )
        with pytest.raises(MissingParameterError):
            run_statement(
                spark, f"SELECT * FROM names WHERE name = {placeholder}", tables=tables
            )
    with pytest.raises(EmptyDataError):
        run_statement(
            spark,
            "SELECT * FROM names WHERE name = ?",
            ["b"],
            tables,
            refuse_empty=True,
        )


def test_caller_supplied_tables_are_scoped_to_one_query(spark):
    spark.range(3).createOrReplaceTempView("attrs")
    tables_before = spark.catalog.listTables()
    rows = [(1, "attr1"), (2, None)]
    tables = {"attrs": create_local_df(spark, rows, "id int, attr string")}
    assert_rows(
        run_statement(
            spark,
            "WITH kept AS (SELECT * FROM attrs) SELECT * FROM kept",
            tables=tables,
        ),
        rows,
    )
    assert (
        spark.table("attrs").count() == 3
        and spark.catalog.listTables() == tables_before
    )
