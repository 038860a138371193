"""Reports and backups built from catalog exports of the row-store databases.

An export has one row per relation; ``relkind`` distinguishes tables (``r``, partitioned ``p``, foreign ``f``) from
views (``v``) and materialized views (``m``).
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exists,
    inline_outer,
    lit,
    sort_array,
    transform,
    unix_micros,
    when,
)

from tallyhouse.functions.sizes import pretty_size
from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.history import append_versions, compute_freshness
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import get_latest_per_key, with_row_number
from tallyhouse.sources.tables import StoredTable

TABLE_KINDS = ("r", "p", "f")
VIEW_KINDS = ("v", "m")
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema", "pg_toast")
VIEW_KEY = ("database_name", "schema_name", "view_name")

# Schema and suffix of audit history tables, and the LIKE patterns of delete-protection and audit triggers.
HISTORY_SCHEMA = "history_tables"
HISTORY_SUFFIX = "_history"
PROTECTION_TRIGGER = "%_lock_delete%"
AUDIT_TRIGGER = "%_write_history%"


class BackupResult(NamedTuple):
    """The number of versions written by a run and the timestamp of the latest version in the table."""

    new_versions: int
    latest_backup: datetime | None


def get_latest_export(relations: DataFrame) -> DataFrame:
    """Return the rows of the latest export. The timestamp filter is pushed down to the scan."""
    return relations.filter(
        col("exported_at") == relations.select(F.max("exported_at")).scalar()
    )


def filter_by_relkind(relations: DataFrame, *relkinds: str) -> DataFrame:
    """Return the relations whose ``relkind`` is in ``relkinds``."""
    return relations.filter(col("relkind").isin(*relkinds))


def select_views(
    relations: DataFrame,
    keep_schemas: Sequence[str] | None = None,
    skip_schemas: Sequence[str] = SYSTEM_SCHEMAS,
) -> DataFrame:
    """Return views and materialized views, limited to ``keep_schemas`` if given and excluding ``skip_schemas``."""
    views = filter_by_relkind(relations, *VIEW_KINDS).filter(
        ~col("schema_name").isin(*skip_schemas)
    )
    return (
        views
        if keep_schemas is None
        else views.filter(col("schema_name").isin(*keep_schemas))
    )


def describe_views(views: DataFrame) -> DataFrame:
    """Return each distinct view with its object type, owner and schema-qualified name."""
    return views.select(
        "database_name",
        "schema_name",
        col("rel_name").alias("view_name"),
        when(col("relkind") == "m", "materialized_view")
        .otherwise("view")
        .alias("object_type"),
        "owner_name",
        concat_ws(".", "schema_name", "rel_name").alias("full_name"),
    ).distinct()


def _text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return concat(*map(lit, parts))


def _quoted_name() -> Column:
    return _text('"', col("schema_name"), '"."', col("rel_name"), '"')


def build_view_ddl() -> Column:
    """Build the DDL that recreates the view in an export row: definition, comments, then indexes."""
    name = _quoted_name()
    is_materialized = col("relkind") == "m"
    empty_string = lit("")
    object_type = when(is_materialized, "MATERIALIZED VIEW ").otherwise("VIEW ")
    create_clause = when(is_materialized, "CREATE ").otherwise("CREATE OR REPLACE ")

    def build_column_comment(entry: Column) -> Column:
        comment = when(
            ~is_materialized | (entry["col_comment"] != ""), entry["col_comment"]
        )
        return _text(
            "COMMENT ON COLUMN ",
            name,
            '."',
            coalesce(entry["attname"], empty_string),
            "\" IS '",
            comment,
            "';",
        )

    statements = concat(
        array(
            _text(
                create_clause,
                object_type,
                name,
                " AS\n",
                coalesce("view_text", empty_string),
                ";",
            )
        ),
        transform("rel_columns", build_column_comment),
        array(
            _text("COMMENT ON ", object_type, name, " is '", col("rel_comment"), "';")
        ),
        when(is_materialized, col("rel_indexes.index_text")).otherwise(array()),
    )
    return _text("\n", array_join(statements, "\n\n"), "\n")


def back_up_views(
    relations: DataFrame,
    backup_table: StoredTable,
    keep_schemas: Sequence[str] | None = None,
    skip_schemas: Sequence[str] = SYSTEM_SCHEMAS,
) -> BackupResult:
    """Append a new version of each view whose definition changed, processing one or more exports in order.

    Views are keyed by name because the oid changes when a view is recreated. Dropped views are not recorded.
    """
    definitions = select_views(relations, keep_schemas, skip_schemas).select(
        "database_name",
        "schema_name",
        col("rel_name").alias("view_name"),
        col("exported_at").alias("last_backup_date"),
        build_view_ddl().alias("ddl_text"),
        "rel_oid",
    )
    candidates = get_latest_per_key(
        definitions, [*VIEW_KEY, "last_backup_date"], ["rel_oid"]
    ).drop("rel_oid")
    appended_count = append_versions(
        backup_table, candidates, VIEW_KEY, "last_backup_date", "ddl_text"
    )
    (latest_micros,) = (
        compute_freshness(backup_table.read(), "last_backup_date")
        .select(unix_micros("latest_time"))
        .first()
    )
    return BackupResult(
        appended_count,
        (
            None
            if latest_micros is None
            else EPOCH + timedelta(microseconds=latest_micros)
        ),
    )


def get_latest_view_definitions(relations: DataFrame) -> DataFrame:
    """Return the latest definition of every view ever exported, with the time of its database's last view export."""
    versions = filter_by_relkind(relations, *VIEW_KINDS).withColumnsRenamed(
        {"rel_name": "view_name", "exported_at": "last_backup_date"}
    )
    definitions = versions.select(*VIEW_KEY, "rel_oid", "view_text", "last_backup_date")
    latest = get_latest_per_key(definitions, VIEW_KEY, ["last_backup_date", "rel_oid"])
    freshness = compute_freshness(versions, "last_backup_date", by=["database_name"])
    return look_up(
        latest,
        freshness.withColumnRenamed("latest_time", "database_backup_date"),
        ["database_name"],
    )


def build_data_dictionary(export: DataFrame) -> DataFrame:
    """Return one row per relation and column, with owner, comments and the relation's sorted index definitions."""
    relation_columns = [
        "rel_oid",
        "database_name",
        "schema_name",
        "rel_name",
        "relkind",
        "owner_name",
        "rel_comment",
    ]
    with_indexes = export.withColumn(
        "index_texts", sort_array(array_compact("rel_indexes.index_text"))
    )
    return with_indexes.select(
        *relation_columns, inline_outer("rel_columns"), "index_texts"
    )


def get_audit_status(export: DataFrame) -> DataFrame:
    """Report whether each table has delete protection, an audit trigger and a history table."""

    def has_trigger(pattern: str) -> Column:
        return exists("trigger_names", lambda name: name.ilike(pattern)).eqNullSafe(
            True
        )

    is_history = col("schema_name") == HISTORY_SCHEMA
    history_tables = export.filter(is_history).selectExpr(
        "database_name", "rel_name AS history_name", "true AS found"
    )
    tables = (
        filter_by_relkind(export, "r", "p")
        .filter(~is_history)
        .withColumns(
            {
                "history_name": _text(col("rel_name"), HISTORY_SUFFIX),
                "is_protected": has_trigger(PROTECTION_TRIGGER),
                "is_audited": has_trigger(AUDIT_TRIGGER),
            }
        )
    )
    return look_up(
        tables, history_tables.distinct(), ["database_name", "history_name"]
    ).select(
        "rel_oid",
        "database_name",
        "schema_name",
        "rel_name",
        "is_protected",
        "is_audited",
        col("found").isNotNull().alias("has_history"),
    )


def _with_size_columns(relations: DataFrame) -> DataFrame:
    return relations.selectExpr(
        "*",
        "coalesce(heap_bytes, 0) + coalesce(toast_bytes, 0) AS data_bytes",
        "aggregate(rel_indexes.index_bytes, 0L, (sum, size) -> sum + coalesce(size, 0)) AS index_bytes",
    ).withColumn("total_bytes", col("data_bytes") + col("index_bytes"))


def rank_table_sizes(export: DataFrame) -> DataFrame:
    """Return the data, index and total size of each table and non-materialized view, ranked within its database."""
    sizes = _with_size_columns(filter_by_relkind(export, *TABLE_KINDS, "v")).select(
        "rel_oid",
        "database_name",
        _quoted_name().alias("table_name"),
        "data_bytes",
        "index_bytes",
        "total_bytes",
    )
    return with_row_number(
        sizes, ["database_name"], [desc("total_bytes"), "rel_oid"], "size_rank"
    ).select(
        "rel_oid",
        "database_name",
        "table_name",
        pretty_size("data_bytes").alias("table_size"),
        pretty_size("index_bytes").alias("indexes_size"),
        pretty_size("total_bytes").alias("total_size"),
        "total_bytes",
        "size_rank",
    )


def compute_database_sizes(relations: DataFrame) -> DataFrame:
    """Compute the total size of each database per export."""
    total_bytes = F.sum("total_bytes")
    grouped = _with_size_columns(relations).groupBy("database_name", "exported_at")
    return grouped.agg(
        total_bytes.alias("total_bytes"), pretty_size(total_bytes).alias("total_size")
    )
