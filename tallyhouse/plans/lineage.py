"""Dependencies between relations in the latest catalog export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lineage import (
    RelationName,
    find_downstream_views,
    find_view_cycles,
    find_direct_dependent_views,
    write_rebuild_plan,
)
from tallyhouse.plans.catalog import DEFINITIONS_CTE, LATEST_EXPORT_CTE
from tallyhouse.plans.settings import new_scratch_table, read_latest_export
from tallyhouse.sources.raw_tables import read_table

logger = logging.getLogger(__name__)

RECEIPT_FACTS = RelationName("dwh_main", "reporting", "receipt_facts")

_DEPENDENCY_CTES = f"""
WITH RECURSIVE {LATEST_EXPORT_CTE},
links AS (
    SELECT DISTINCT source_oid AS src, dependent_oid AS dst FROM catalog_depends
    WHERE deptype = 'n' AND source_oid <> dependent_oid AND source_oid IN (SELECT rel_oid FROM latest)
      AND dependent_oid IN (SELECT rel_oid FROM latest WHERE relkind IN ('v', 'm'))),
reach AS (SELECT src, dst FROM links UNION SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src),
on_cycle AS (SELECT src AS oid FROM reach WHERE src = dst)
"""


def _read_catalog_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_latest_export(spark, data_dir), read_table(
        spark, data_dir, "catalog_depends"
    )


def direct_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that depend directly on each table."""
    return find_direct_dependent_views(*_read_catalog_tables(spark, data_dir))


DIRECT_DEPENDENTS_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT DISTINCT source_oid, dependent_oid, t.schema_name AS source_schema, t.rel_name AS source_table,
       v.schema_name, v.rel_name AS view_name
FROM catalog_depends
JOIN latest t ON t.rel_oid = source_oid AND t.relkind IN ('r', 'p', 'f')
JOIN latest v ON v.rel_oid = dependent_oid AND v.relkind IN ('v', 'm')
"""


def transitive_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's downstream views, with one row per depth at which a view is reachable."""
    return find_downstream_views(*_read_catalog_tables(spark, data_dir))


TRANSITIVE_DEPENDENTS_SQL = f"""{_DEPENDENCY_CTES},
endless AS (SELECT DISTINCT src FROM reach WHERE dst IN (SELECT oid FROM on_cycle)),
chains AS (
    SELECT src, dst, 1 AS lvl FROM links WHERE src NOT IN (SELECT src FROM endless)
    UNION SELECT chains.src, links.dst, lvl + 1 FROM chains JOIN links ON chains.dst = links.src)
SELECT src AS root_oid, dst AS view_oid, lvl, schema_name, rel_name AS view_name, owner_name,
       relkind = 'm' AS materialized, false AS cyclic
FROM chains JOIN latest ON rel_oid = dst
UNION ALL SELECT src, NULL, NULL, NULL, NULL, NULL, NULL, true FROM endless
"""


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of views that cannot be rebuilt because of circular dependencies."""
    return find_view_cycles(*_read_catalog_tables(spark, data_dir))


DEPENDENCY_CYCLES_SQL = f"""{_DEPENDENCY_CTES}
SELECT rel_oid, schema_name, rel_name AS view_name, min(there.dst) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON there.src = back.dst AND there.dst = back.src
JOIN latest ON rel_oid = there.src
GROUP BY ALL
"""


def view_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rebuild order for the views downstream of ``receipt_facts``."""
    plan_table = new_scratch_table(spark, "rebuild-plan")
    report = write_rebuild_plan(
        *_read_catalog_tables(spark, data_dir), RECEIPT_FACTS, plan_table
    )
    logger.info("rebuild plan: %s", report)
    return plan_table.read()


VIEW_REBUILD_PLAN_SQL = f"""{_DEPENDENCY_CTES}, {DEFINITIONS_CTE},
root AS (
    SELECT max(rel_oid) AS oid FROM latest
    WHERE database_name = 'dwh_main' AND schema_name = 'reporting' AND rel_name = 'receipt_facts'),
unordered AS (
    SELECT dst AS oid FROM reach
    WHERE src IN (SELECT oid FROM on_cycle) AND src IN (SELECT dst FROM reach JOIN root ON src = oid)),
shortest(oid, lvl) USING KEY (oid) AS (
    SELECT oid, 0 FROM root
    UNION ALL SELECT DISTINCT dst, lvl + 1 FROM shortest JOIN links ON oid = src
    WHERE dst NOT IN (SELECT oid FROM recurring.shortest)),
chains AS (
    SELECT oid, 0 AS lvl FROM root
    UNION SELECT dst, lvl + 1 FROM chains JOIN links ON oid = src WHERE dst NOT IN (SELECT oid FROM unordered)),
longest AS (
    SELECT oid, max(lvl) AS max_level, row_number() OVER (ORDER BY max(lvl), oid) AS step
    FROM chains WHERE lvl > 0 GROUP BY oid)
SELECT rel_oid, schema_name, rel_name AS view_name, lvl AS min_level, max_level, step, ddl_text
FROM shortest LEFT JOIN longest USING (oid)
JOIN definitions ON rel_oid = oid AND exported_at = (SELECT max(exported_at) FROM latest)
WHERE lvl > 0
"""
