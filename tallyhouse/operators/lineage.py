"""Derive view lineage from a catalog export and its dependency records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct, when

from tallyhouse.operators import chains, graphs
from tallyhouse.operators.catalog import (
    TABLE_KINDS,
    VIEW_KINDS,
    build_view_ddl,
    filter_by_relkind,
)
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin


class RelationName(NamedTuple):
    """A fully qualified relation name. Field names match the catalog export's columns."""

    database_name: str
    schema_name: str
    rel_name: str


class RebuildPlanResult(NamedTuple):
    """Counts of views ordered by a rebuild plan and views blocked by a dependency cycle."""

    ordered_views: int
    views_behind_cycles: int


def _select_view_names(catalog_df: DataFrame, oid_col: str) -> DataFrame:
    return filter_by_relkind(catalog_df, *VIEW_KINDS).withColumnsRenamed(
        {"rel_oid": oid_col, "rel_name": "view_name"}
    )


def build_view_dependency_edges(
    catalog_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Build distinct edges from each relation (``src``) to the views that read it (``dst``), excluding self-loops."""
    normal_dependencies_df = dependencies_df.filter(
        "deptype = 'n' AND source_oid <> dependent_oid"
    )
    return pin(
        normal_dependencies_df.selectExpr("source_oid AS src", "dependent_oid AS dst")
        .distinct()
        .join(catalog_df.selectExpr("rel_oid AS src"), "src", "left_semi")
        .join(_select_view_names(catalog_df, "dst"), "dst", "left_semi")
    )


def find_direct_dependent_views(
    catalog_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Pair each table with the views that read it directly, which a change to the table would affect first."""
    tables_df = filter_by_relkind(catalog_df, *TABLE_KINDS).selectExpr(
        "rel_oid AS source_oid",
        "schema_name AS source_schema",
        "rel_name AS source_table",
    )
    return (
        dependencies_df.select("source_oid", "dependent_oid")
        .distinct()
        .join(tables_df, "source_oid")
        .join(_select_view_names(catalog_df, "dependent_oid"), "dependent_oid")
        .select(
            "source_oid",
            "dependent_oid",
            "source_schema",
            "source_table",
            "schema_name",
            "view_name",
        )
    )


def find_downstream_views(
    catalog_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Return each relation's downstream views, with one row per depth (``lvl``) at which a view is reached.

    A root in or upstream of a cycle has unbounded depth, so it produces a single row flagged ``cyclic`` instead.
    """
    paths_df = chains.find_all_paths(
        build_view_dependency_edges(catalog_df, dependencies_df)
    ).toDF("root_oid", "view_oid", "hops")
    views_df = paths_df.join(
        _select_view_names(catalog_df, "view_oid"), "view_oid"
    ).selectExpr(
        "root_oid",
        "view_oid",
        "hops AS lvl",
        "schema_name",
        "view_name",
        "owner_name",
        "relkind = 'm' AS materialized",
        "false AS cyclic",
    )
    cyclic_df = paths_df.filter("hops IS NULL").selectExpr("root_oid", "true AS cyclic")
    return views_df.unionByName(cyclic_df, allowMissingColumns=True)


def find_view_cycles(catalog_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Find groups of mutually dependent views, each identified by its minimum OID."""
    components_df = graphs.find_strongly_connected_components(
        build_view_dependency_edges(catalog_df, dependencies_df)
    ).withColumnRenamed("node", "rel_oid")
    sizes_df = components_df.groupBy("cycle_id").agg(count("*").alias("cycle_size"))
    return (
        look_up(components_df, sizes_df, ["cycle_id"])
        .join(_select_view_names(catalog_df, "rel_oid"), "rel_oid")
        .select("rel_oid", "schema_name", "view_name", "cycle_id", "cycle_size")
    )


def compute_rebuild_order(
    catalog_df: DataFrame, dependencies_df: DataFrame, root: RelationName
) -> DataFrame:
    """Return the views downstream of ``root`` with their DDL and position in topological order (``step``).

    Steps follow the longest path from the root, since the shortest could place a view before one of its
    dependencies. Views in or downstream of a cycle have a null ``max_level`` and ``step``.
    """
    root_df = catalog_df.filter(struct(*root._fields) == struct(*map(lit, root)))
    start_df = root_df.agg(F.max("rel_oid").alias("node")).dropna()
    path_lengths_df = chains.compute_path_lengths(
        start_df, build_view_dependency_edges(catalog_df, dependencies_df)
    )
    levels_df = path_lengths_df.filter("shortest > 0").toDF(
        "node", "min_level", "max_level"
    )
    numbered_df = with_row_number(
        levels_df, [], [asc_nulls_last("max_level"), "node"], "step"
    )
    return numbered_df.join(
        filter_by_relkind(catalog_df, *VIEW_KINDS), col("node") == col("rel_oid")
    ).select(
        "rel_oid",
        "schema_name",
        col("rel_name").alias("view_name"),
        "min_level",
        "max_level",
        when(col("max_level").isNotNull(), col("step")).alias("step"),
        build_view_ddl().alias("ddl_text"),
    )


def write_rebuild_plan(
    catalog_df: DataFrame,
    dependencies_df: DataFrame,
    root: RelationName,
    plan_table: StoredTable,
) -> RebuildPlanResult:
    """Write the output of :func:`compute_rebuild_order` sorted by step, with views blocked by cycles last."""
    view_count = plan_table.recreate(
        compute_rebuild_order(catalog_df, dependencies_df, root).orderBy(
            asc_nulls_last("step"), "rel_oid"
        )
    )
    blocked_count = plan_table.read().filter(col("step").isNull()).count()
    return RebuildPlanResult(view_count - blocked_count, blocked_count)
