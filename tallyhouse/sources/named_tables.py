"""Tables and views registered as ``schema.name`` in Spark's catalog, so they can be queried with SQL.

A table's data is stored in a backing Parquet table with a generated name in ``STORAGE_SCHEMA``, and its public name is
a view over that table. Repointing a view is an atomic catalog operation that moves no data, so a table is never missing
or partially replaced. Names last only as long as the catalog: configure a metastore to keep them across applications.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse.errors import (
    ConcurrentWriteError,
    MissingTableError,
    ReadOnlyTableError,
    SchemaMismatchError,
)
from tallyhouse.functions.columns import (
    parse_data_type,
    conform_to_schema,
    create_local_df,
    quoted,
    sql_string_literal,
)

STORAGE_SCHEMA = "tallyhouse_store"

# During a multi-view update, this marker view records the old and new definition of each view.
_PENDING_CHANGE = f"{STORAGE_SCHEMA}.pending_change"

_PROPERTY_KEY = "tallyhouse"
_BACKING_TABLE_PATTERN = re.compile(
    rf"SELECT .* FROM ({STORAGE_SCHEMA}\.rows_\w+)", re.DOTALL
)


class Name(NamedTuple):
    """A lowercase, schema-qualified table or view name."""

    schema: str
    name: str

    @classmethod
    def parse(cls, name: "str | Name", schema: str | None = None) -> "Name":
        """Parse ``schema.name``, or an unqualified name with a separate ``schema``."""
        parts = str(name).split(".") if "." in str(name) else [schema or "", name]
        if len(parts) != 2 or not all(
            re.fullmatch(r"\w+", part, re.ASCII) for part in parts
        ):
            raise ValueError(
                f"{name!r} needs a schema and a name, each of letters, digits and underscores"
            )
        return cls(*(part.lower() for part in parts))

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def sql(self) -> str:
        return f"{quoted(self.schema)}.{quoted(self.name)}"


class View(NamedTuple):
    """A view definition. ``columns`` holds (name, comment) pairs if the view declares a column list."""

    text: str
    comment: str | None = None
    columns: Sequence[tuple[str, str | None]] = ()


class TableLayout(NamedTuple):
    """A table's partitioning and sort order, and its defining ``query`` if it is a materialized view.

    ``columns`` holds the schema as JSON, since SQL DDL cannot express the column metadata that jobs attach.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    query: str | None = None
    columns: dict | None = None


def _unwrap_option(option):
    return option.get() if option.isDefined() else None


class Catalog:
    """The session's catalog. New schemas and data are stored under ``folder``, by default Spark's warehouse path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self._folder = str(folder or spark.conf.get("spark.sql.warehouse.dir"))

    def table(self, name: str | Name, schema: str | None = None) -> "NamedTable":
        """Return a handle to the named table, which need not exist yet."""
        return NamedTable(self, Name.parse(name, schema))

    def exists(self, name: Name) -> bool:
        return self.spark.catalog.tableExists(name.sql)

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        if not self.spark.catalog.databaseExists(quoted(schema)):
            location = sql_string_literal(f"{self._folder}/{schema}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location}"
            )

    def attach(self, name: Name, path: str, schema: StructType | str) -> None:
        """Register externally managed Parquet files as an external table."""
        self.create_schema(name.schema)
        columns_ddl = parse_data_type(schema).toDDL()
        self.spark.sql(
            f"CREATE TABLE {name.sql} ({columns_ddl}) USING parquet LOCATION {sql_string_literal(str(path))}"
        )

    def view_names(self) -> list[Name]:
        """List all views outside the storage schema, including the public views of tables."""
        catalog = self.spark._jsparkSession.sessionState().catalog().externalCatalog()
        schemas = set(catalog.listDatabases().mkString(" ").split()) - {STORAGE_SCHEMA}
        return sorted(
            Name(db, name)
            for db in schemas
            for name in catalog.listViews(db, "*").mkString(" ").split()
        )

    def view(self, name: Name) -> View | None:
        """Return a view's definition, or None if it does not exist. Raise if the name refers to a physical table."""
        if not self.exists(name):
            return None
        entry = self._entry(name)
        if not entry.viewText().isDefined():
            raise ReadOnlyTableError(
                f"{name} was made elsewhere; it can be read and appended to, but not replaced"
            )
        schema = StructType.fromJson(json.loads(entry.schema().json()))
        columns = [(field.name, field.metadata.get("comment")) for field in schema]
        has_aliases = entry.viewQueryColumnNames().mkString("\n") != "\n".join(
            schema.names
        )
        query = entry.viewText().get()
        declares_columns = not _BACKING_TABLE_PATTERN.fullmatch(query) and (
            has_aliases or any(comment for _, comment in columns)
        )
        return View(
            query, _unwrap_option(entry.comment()), columns if declares_columns else ()
        )

    def default_schema(self, name: Name) -> str:
        """Return the schema in which a view resolves unqualified names."""
        return (
            _unwrap_option(self._entry(name).viewCatalogAndNamespace().lastOption())
            or name.schema
        )

    def stored_behind(self, view: View) -> tuple[str, TableLayout] | None:
        """Return the name and layout of a view's backing table, or None for a regular view."""
        if not (match := _BACKING_TABLE_PATTERN.fullmatch(view.text)):
            return None
        return match[1], TableLayout(*self._property(match[1]))

    def store(
        self, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> tuple[View, int]:
        """Write ``df`` to a new, unpublished backing table. Return a view definition for it and the row count."""
        if unknown_columns := {layout.partition_by, *layout.sort_by} - {
            None,
            *df.columns,
        }:
            raise SchemaMismatchError(
                f"a table cannot be laid out by {sorted(unknown_columns)}"
            )
        self.create_schema(STORAGE_SCHEMA)
        table = f"rows_{uuid.uuid4().hex}"
        layout = layout._replace(columns=df.schema.toNullable().jsonValue())
        partition_clause = (
            f"PARTITIONED BY ({quoted(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE {STORAGE_SCHEMA}.{table} ({df.schema.toNullable().toDDL()}) USING parquet {partition_clause}
            LOCATION {sql_string_literal(f"{self._folder}/{STORAGE_SCHEMA}/{table}")}
            TBLPROPERTIES ({_PROPERTY_KEY} = {sql_string_literal(json.dumps(layout))})"""
        )
        row_count = _insert(df, f"{STORAGE_SCHEMA}.{table}", layout)
        return (
            View(
                f"SELECT {', '.join(map(quoted, df.columns))} FROM {STORAGE_SCHEMA}.{table}"
            ),
            row_count,
        )

    def retired_tables(self) -> list[str]:
        """List unreferenced backing tables, which cleanup may delete while no job is writing."""
        views = [
            *map(self.view, self.view_names()),
            *(view for _, *versions in self._pending() for view in versions if view),
        ]
        referenced = {
            backing[0] for backing in map(self.stored_behind, views) if backing
        }
        self.create_schema(STORAGE_SCHEMA)
        tables = (
            self.spark.sql(f"SHOW TABLES IN {STORAGE_SCHEMA} LIKE 'rows_*'")
            .filter("NOT isTemporary")
            .collect()
        )
        return sorted(
            {f"{STORAGE_SCHEMA}.{row.tableName}" for row in tables} - referenced
        )

    def point(self, name: Name, view: View | None) -> None:
        """Create or replace the named view, or drop it if ``view`` is None.

        This is atomic unless the view's comment changes or it declares columns: Spark then drops and recreates it.
        """
        current = self.view(name)
        if view is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {name.sql}")
        elif current and current.comment == view.comment and not view.columns:
            self.spark.sql(f"ALTER VIEW {name.sql} AS {view.text}")
        else:
            self.create_schema(name.schema)
            columns = ", ".join(
                f"{quoted(column)} {_comment_clause(comment)}"
                for column, comment in view.columns
            )
            column_clause = f"({columns})" if columns else ""
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name.sql} {column_clause} {_comment_clause(view.comment)} AS {view.text}"
            )

    def point_all(self, views: Mapping[Name, View]) -> None:
        """Create or replace several views in the given order, rolling all of them back on error.

        The change is recorded first. If the process crashes partway through, further changes are rejected until
        :meth:`settle` completes or rolls back this one.
        """
        record = sql_string_literal(
            json.dumps(
                [(str(name), self.view(name), view) for name, view in views.items()]
            )
        )
        self.create_schema(STORAGE_SCHEMA)
        try:
            self.spark.sql(
                f"CREATE VIEW {_PENDING_CHANGE} TBLPROPERTIES ({_PROPERTY_KEY} = {record}) AS SELECT true AS pending"
            )
        except AnalysisException:
            self.require_settled()
            raise
        try:
            self.settle(finish=True)
        except BaseException:
            self.settle(finish=False)
            raise

    def settle(self, finish: bool) -> list[str]:
        """Complete or roll back the pending change, and return the affected names."""
        updates = self._pending()
        for name, before, after in updates:
            self.point(name, after if finish else before)
        if updates:
            self.spark.sql(f"DROP VIEW {_PENDING_CHANGE}")
        return [str(name) for name, _, _ in updates]

    def require_settled(self, name: Name | None = None) -> None:
        """Raise if a change is pending. If ``name`` is given, raise only if the change affects it."""
        names = [str(pending_name) for pending_name, _, _ in self._pending()]
        if names and (name is None or str(name) in names):
            raise ConcurrentWriteError(
                f"a change of {', '.join(names)} is under way; if it has stopped, settle it"
            )

    def _pending(self) -> list[tuple[Name, View | None, View]]:
        updates = (
            self._property(_PENDING_CHANGE)
            if self.exists(Name.parse(_PENDING_CHANGE))
            else []
        )
        return [
            (Name.parse(name), before and View(*before), View(*after))
            for name, before, after in updates
        ]

    def _entry(self, name: Name):
        state = self.spark._jsparkSession.sessionState()
        return state.catalog().getTableMetadata(
            state.sqlParser().parseTableIdentifier(name.sql)
        )

    def _property(self, table: str) -> list:
        return json.loads(
            self._entry(Name.parse(table)).properties().apply(_PROPERTY_KEY)
        )


def _comment_clause(comment: str | None) -> str:
    return "" if comment is None else f"COMMENT {sql_string_literal(comment)}"


def _insert(df: DataFrame, table: str, layout: TableLayout) -> int:
    conformed_df = conform_to_schema(df, df.sparkSession.table(table).schema)
    metrics = Observation()
    if sort_columns := [*filter(None, [layout.partition_by]), *layout.sort_by]:
        conformed_df = conformed_df.sortWithinPartitions(*map(quoted, sort_columns))
    conformed_df.observe(metrics, count("*").alias("rows")).write.insertInto(table)
    return metrics.get["rows"]


class NamedTable:
    """A catalog table used as the source or target of a load.

    Overwrites are atomic. Appends are regular inserts, so their atomicity depends on the file system's committer.
    """

    def __init__(self, catalog: Catalog, name: Name):
        self.catalog = catalog
        self.full_name = name
        self.name = str(name)

    def exists(self) -> bool:
        return self.catalog.exists(self.full_name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"{self.name} does not exist")
        return self.catalog.spark.table(self.full_name.sql)

    @property
    def schema(self) -> StructType:
        backing = self._is_view() and self.catalog.stored_behind(
            self.catalog.view(self.full_name)
        )
        return (
            StructType.fromJson(backing[1].columns) if backing else self.read().schema
        )

    def create(
        self,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> "NamedTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._replace(
                create_local_df(self.catalog.spark, [], schema),
                TableLayout(partition_by, list(sort_by)),
            )
        return self

    def append(self, df: DataFrame) -> int:
        df = self._fitted(df)
        return (
            _insert(df, *self._stored())
            if self._is_view()
            else _insert(df, self.full_name.sql, TableLayout())
        )

    def reload(self, df: DataFrame) -> int:
        return self._replace(self._fitted(df), self._stored()[1], unless_empty=True)

    def recreate(self, df: DataFrame) -> int:
        return self._replace(df, TableLayout())

    def truncate(self) -> None:
        self._replace(self.read().limit(0), self._stored()[1])

    def pointer(self) -> View:
        """Return the view over this table's backing table. Raise if the name is missing or refers to anything else."""
        self.catalog.require_settled(self.full_name)
        view = self.catalog.view(self.full_name)
        if view is None:
            raise MissingTableError(f"{self.name} does not exist")
        if not (backing := self.catalog.stored_behind(view)) or backing[1].query:
            raise ReadOnlyTableError(
                f"{self.name} is a view; change its definition instead"
            )
        return view

    def _is_view(self) -> bool:
        return (
            self.exists()
            and self.catalog.spark.catalog.getTable(self.full_name.sql).tableType
            == "VIEW"
        )

    def _stored(self) -> tuple[str, TableLayout]:
        return self.catalog.stored_behind(self.pointer())

    def _fitted(self, df: DataFrame) -> DataFrame:
        schema = self.schema
        if sorted(df.columns) != sorted(schema.names):
            raise SchemaMismatchError(
                f"{self.name} has the columns {schema.names}, not {df.columns}"
            )
        return conform_to_schema(df, schema).to(schema)

    def _replace(
        self, df: DataFrame, layout: TableLayout, unless_empty: bool = False
    ) -> int:
        comment = self.pointer().comment if self.exists() else None
        view, row_count = self.catalog.store(df, layout)
        if row_count or not unless_empty:
            self.catalog.point(self.full_name, view._replace(comment=comment))
        return row_count


def swap_table_names(first: NamedTable, second: NamedTable) -> None:
    """Swap the names of two tables without moving any data. Swapping again restores both.

    If a table is missing, raise an error naming it and change nothing. Table comments stay with the original names.
    """
    first_view = first.pointer()
    second_view = second.pointer()
    swapped = {
        first.full_name: first_view._replace(text=second_view.text),
        second.full_name: second_view._replace(text=first_view.text),
    }
    first.catalog.point_all(swapped)
