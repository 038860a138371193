"""Queries on views, storage sizes and audit coverage in the catalog exports of the row-store databases."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import instant
from tallyhouse.operators.catalog import (
    VIEW_KINDS,
    get_audit_status,
    back_up_views,
    build_data_dictionary,
    build_view_ddl,
    describe_views,
    get_latest_view_definitions,
    filter_by_relkind,
    rank_table_sizes,
    select_views,
    compute_database_sizes,
)
from tallyhouse.operators.drift import log_catalog_drift
from tallyhouse.operators.history import compute_freshness
from tallyhouse.plans.settings import AS_OF, new_scratch_table, read_latest_export
from tallyhouse.sources.baselines import Baseline
from tallyhouse.sources.raw_tables import read_table
from tallyhouse.workspace import scratch_path

logger = logging.getLogger(__name__)

LATEST_EXPORT_CTE = """
latest AS (SELECT * FROM catalog_relations WHERE exported_at = (SELECT max(exported_at) FROM catalog_relations))
"""

DEFINITIONS_CTE = """
definitions AS (
    SELECT *, array_to_string(list_transform(
        [if(relkind = 'm', 'CREATE ', 'CREATE OR REPLACE ') || kind || name || ' AS' || chr(10)
         || coalesce(view_text, '') || ';']
        || ['COMMENT ON COLUMN ' || name || '."' || coalesce(c.attname, '') || '" IS ''' || c.col_comment || ''';'
            FOR c IN rel_columns IF relkind = 'v' OR c.col_comment <> '']
        || ['COMMENT ON ' || kind || name || ' is ''' || rel_comment || ''';']
        || [i.index_text FOR i IN rel_indexes IF relkind = 'm'],
        lambda line: chr(10) || line || chr(10)), '') AS ddl_text
    FROM (SELECT *, '"' || schema_name || '"."' || rel_name || '"' AS name,
                 if(relkind = 'm', 'MATERIALIZED VIEW ', 'VIEW ') AS kind
          FROM catalog_relations WHERE relkind IN ('v', 'm')))
"""

_NON_SYSTEM_SCHEMA_FILTER = (
    "schema_name NOT IN ('pg_catalog', 'information_schema', 'pg_toast')"
)


def all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views and materialized views covered by backups: those outside the system schemas."""
    return describe_views(select_views(read_latest_export(spark, data_dir)))


ALL_VIEWS_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT DISTINCT database_name, schema_name, rel_name AS view_name,
       if(relkind = 'v', 'view', 'materialized_view') AS object_type, owner_name,
       schema_name || '.' || rel_name AS full_name
FROM latest WHERE relkind IN ('v', 'm') AND {_NON_SYSTEM_SCHEMA_FILTER}
"""


def reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views in the ``reporting`` schema, sorted by database and name."""
    views_df = select_views(
        read_latest_export(spark, data_dir), keep_schemas=["reporting"]
    )
    return describe_views(views_df).orderBy("database_name", "full_name")


REPORTING_VIEWS_SQL = f"SELECT * FROM ({ALL_VIEWS_SQL}) WHERE schema_name = 'reporting'"


def assemble_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DDL to recreate each view, including its comments and indexes."""
    views_df = filter_by_relkind(read_latest_export(spark, data_dir), *VIEW_KINDS)
    return views_df.select(
        "rel_oid", "schema_name", "rel_name", build_view_ddl().alias("ddl_text")
    )


ASSEMBLE_DEFINITIONS_SQL = f"""
WITH {DEFINITIONS_CTE}
SELECT rel_oid, schema_name, rel_name, ddl_text
FROM definitions WHERE exported_at = (SELECT max(exported_at) FROM catalog_relations)
"""


def view_definition_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the view definitions from all exports in chronological order and return the stored versions."""
    backup_table = new_scratch_table(spark, "view-backups")
    report = back_up_views(
        read_table(spark, data_dir, "catalog_relations"), backup_table
    )
    logger.info("view backup: %s", report)
    return backup_table.read()


VIEW_DEFINITION_BACKUP_SQL = f"""
WITH {DEFINITIONS_CTE},
texts AS (
    SELECT database_name, schema_name, rel_name AS view_name, exported_at AS last_backup_date,
           arg_max(ddl_text, rel_oid) AS ddl_text
    FROM definitions WHERE {_NON_SYSTEM_SCHEMA_FILTER} GROUP BY ALL)
SELECT * FROM texts
QUALIFY ddl_text IS DISTINCT FROM lag(ddl_text) OVER (
    PARTITION BY database_name, schema_name, view_name ORDER BY last_backup_date)
"""


def latest_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest definition of every exported view, including dropped views."""
    return get_latest_view_definitions(read_table(spark, data_dir, "catalog_relations"))


LATEST_DEFINITIONS_SQL = """
SELECT database_name, schema_name, rel_name AS view_name, rel_oid, view_text, exported_at AS last_backup_date,
       max(exported_at) OVER (PARTITION BY database_name) AS database_backup_date
FROM catalog_relations WHERE relkind IN ('v', 'm')
QUALIFY row_number() OVER (
    PARTITION BY database_name, schema_name, rel_name ORDER BY exported_at DESC, rel_oid DESC) = 1
"""


def schema_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export timestamp for each database and schema."""
    relations_df = read_table(spark, data_dir, "catalog_relations")
    return compute_freshness(
        relations_df, "exported_at", by=["database_name", "schema_name"]
    )


SCHEMA_FRESHNESS_SQL = """
SELECT database_name, schema_name, max(exported_at) AS latest_time FROM catalog_relations GROUP BY ALL
"""


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data dictionary listing each relation's columns, owner, comments and indexes."""
    return build_data_dictionary(read_latest_export(spark, data_dir))


CATALOG_INVENTORY_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT rel_oid, database_name, schema_name, rel_name, relkind, owner_name, rel_comment,
       c.attnum, c.attname, c.col_comment,
       list_sort([i.index_text FOR i IN rel_indexes IF i.index_text IS NOT NULL]) AS index_texts
FROM (SELECT *, unnest(if(len(rel_columns) = 0, [NULL], rel_columns)) AS c FROM latest)
"""


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table has delete protection, an audit trigger and a history table."""
    return get_audit_status(read_latest_export(spark, data_dir))


AUDIT_COVERAGE_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT rel_oid, database_name, schema_name, rel_name,
       len([n FOR n IN trigger_names IF regexp_matches(n, '(?is).lock.delete')]) > 0 AS is_protected,
       len([n FOR n IN trigger_names IF regexp_matches(n, '(?is).write.history')]) > 0 AS is_audited,
       EXISTS (SELECT 1 FROM latest h WHERE h.database_name = t.database_name
               AND h.schema_name = 'history_tables' AND h.rel_name = t.rel_name || '_history') AS has_history
FROM latest t WHERE relkind IN ('r', 'p') AND schema_name <> 'history_tables'
"""

_SIZES_CTE = """
sizes AS (
    SELECT *, coalesce(heap_bytes, 0) + coalesce(toast_bytes, 0) AS data,
           coalesce(list_sum([i.index_bytes FOR i IN rel_indexes]), 0)::BIGINT AS indexes
    FROM catalog_relations)
"""


def _format_size_sql(size_expr: str) -> str:
    units = {"bytes": 1, "kB": 2**10, "MB": 2**20, "GB": 2**30, "TB": 2**40}
    amounts = {
        unit: f"({size_expr} + {factor // 2}) // {factor}"
        for unit, factor in units.items()
    }
    when_clauses = " ".join(
        f"WHEN {amount} < 10240 THEN {amount} || ' {unit}'"
        for unit, amount in amounts.items()
    )
    return f"CASE {when_clauses} ELSE {amounts['TB']} || ' TB' END"


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each database's tables by total size, with data and index sizes in human-readable units."""
    return rank_table_sizes(read_latest_export(spark, data_dir))


TABLE_SIZES_SQL = f"""
WITH {_SIZES_CTE}
SELECT rel_oid, database_name, '"' || schema_name || '"."' || rel_name || '"' AS table_name,
       {_format_size_sql("data")} AS table_size, {_format_size_sql("indexes")} AS indexes_size,
       {_format_size_sql("data + indexes")} AS total_size, data + indexes AS total_bytes,
       row_number() OVER (PARTITION BY database_name ORDER BY data + indexes DESC, rel_oid) AS size_rank
FROM sizes WHERE relkind IN ('r', 'p', 'f', 'v') AND exported_at = (SELECT max(exported_at) FROM sizes)
"""


def database_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total size of each database per export."""
    return compute_database_sizes(read_table(spark, data_dir, "catalog_relations"))


DATABASE_SIZES_SQL = f"""
WITH {_SIZES_CTE}
SELECT *, {_format_size_sql("total_bytes")} AS total_size
FROM (SELECT database_name, exported_at, sum(data + indexes)::BIGINT AS total_bytes FROM sizes GROUP BY ALL)
"""


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export with a stored baseline in chronological order and return the relation change log."""
    relations_df = read_table(spark, data_dir, "catalog_relations")
    change_log = new_scratch_table(spark, "catalog-changes")
    baseline = Baseline(spark, scratch_path(spark, "catalog-baseline"))
    for exported_at in sorted(
        relations_df.select("exported_at").distinct().toArrow()[0].to_pylist()
    ) or [AS_OF]:
        changes = log_catalog_drift(
            relations_df.filter(col("exported_at") == instant(exported_at)),
            exported_at,
            baseline,
            change_log,
        )
        logger.info("export of %s: %s changes", exported_at, changes)
    return change_log.read()


CATALOG_DRIFT_SQL = """
WITH relations AS (
    SELECT exported_at, database_name, schema_name, rel_name, rel_oid,
           to_json([relkind, owner_name, view_text, rel_comment]) AS definition
    FROM catalog_relations
    QUALIFY row_number() OVER (
        PARTITION BY exported_at, database_name, schema_name, rel_name ORDER BY rel_oid DESC) = 1),
exports AS (
    SELECT exported_at, lead(exported_at) OVER (ORDER BY exported_at) AS successor FROM relations GROUP BY exported_at),
old AS (SELECT * REPLACE (successor AS exported_at) FROM relations JOIN exports USING (exported_at))
SELECT exported_at, database_name, schema_name, rel_name,
       CASE WHEN old.rel_oid IS NULL THEN 'created' WHEN new.rel_oid IS NULL THEN 'dropped'
            WHEN old.rel_oid <> new.rel_oid THEN 'recreated' WHEN old.definition <> new.definition THEN 'altered'
       END AS change_kind,
       old.rel_oid AS old_oid, new.rel_oid AS new_oid
FROM old FULL JOIN relations new USING (exported_at, database_name, schema_name, rel_name)
WHERE change_kind IS NOT NULL AND exported_at IN (SELECT successor FROM exports)
"""
