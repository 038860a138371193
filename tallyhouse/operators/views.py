"""Create views and materialized views in Spark's catalog, and redefine them along with their downstream dependents.

The changed view and its dependents are first staged as drafts in separate schemas. The live names are switched over
only after every draft has been validated and every materialized view has been recomputed.
"""

import uuid
from collections.abc import Iterator, Mapping, Set
from contextlib import contextmanager
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.errors import (
    MissingTableError,
    ReadOnlyTableError,
    RejectedVersionError,
)
from tallyhouse.sources.named_tables import Catalog, TableLayout, Name, View

_DRAFT_SCHEMA_PREFIX = "tallyhouse_draft"


class _RelationReference(NamedTuple):
    """A referenced relation and its character offsets in a SQL statement."""

    start: int
    end: int
    name: Name


class ViewDefinition(NamedTuple):
    """A view whose ``query`` uses schema-qualified relation names. ``layout`` is set for materialized views."""

    query: str
    view: View
    layout: TableLayout | None = None


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _iter_plan_references(
    plan, schema: str, cte_names: Set[str] = frozenset()
) -> Iterator[_RelationReference]:
    """Yield the relations referenced by an unresolved logical plan, including those in subqueries and CTEs."""
    if plan.nodeName() == "UnresolvedRelation":
        parts = [
            part.lower() for part in _scala_seq_to_list(plan.multipartIdentifier())
        ]
        parts = (
            parts[1:] if parts[:1] == ["spark_catalog"] and len(parts) == 3 else parts
        )
        if len(parts) == 2 or (len(parts) == 1 and parts[0] not in cte_names):
            origin = plan.origin()
            yield _RelationReference(
                origin.startIndex().get(),
                origin.stopIndex().get() + 1,
                Name(*[schema, *parts][-2:]),
            )
    for subplan in _scala_seq_to_list(plan.innerChildren()):
        new_cte_names = (
            {subplan.alias().lower()} if plan.nodeName() == "UnresolvedWith" else set()
        )
        is_recursive = new_cte_names and plan.allowRecursion()
        yield from _iter_plan_references(
            subplan, schema, cte_names | new_cte_names if is_recursive else cte_names
        )
        cte_names = cte_names | new_cte_names
    for child in _scala_seq_to_list(plan.children()):
        yield from _iter_plan_references(child, schema, cte_names)


def _find_query_references(
    spark: SparkSession, query: str, schema: str = ""
) -> list[_RelationReference]:
    return sorted(
        set(
            _iter_plan_references(
                spark._jsparkSession.sessionState().sqlParser().parseQuery(query),
                schema,
            )
        )
    )


def _qualify_relation_names(
    spark: SparkSession,
    query: str,
    schema: str = "",
    renamed: Mapping[Name, Name] | None = None,
) -> str:
    """Return the query with every relation name schema-qualified, or replaced by its entry in ``renamed``."""
    for start, end, name in reversed(_find_query_references(spark, query, schema)):
        if "." not in query[start:end] or name in (renamed or {}):
            query = query[:start] + (renamed or {}).get(name, name).sql + query[end:]
    return query


def get_view_definition(catalog: Catalog, name: Name) -> ViewDefinition | None:
    """Return the stored definition of a view or materialized view, or None for a table."""
    if (view := catalog.view(name)) is None:
        raise MissingTableError(f"{name} does not exist")
    if not (storage := catalog.stored_behind(view)):
        return ViewDefinition(
            _qualify_relation_names(
                catalog.spark, view.text, catalog.default_schema(name)
            ),
            view,
        )
    return (
        ViewDefinition(storage[1].query, view, storage[1]) if storage[1].query else None
    )


def _build_view(
    catalog: Catalog, definition: ViewDefinition, draft_names: Mapping[Name, Name]
) -> tuple[View, View]:
    """Return the draft and live versions of a view. For a materialized view, also compute and store its data."""
    draft_query = _qualify_relation_names(
        catalog.spark, definition.query, renamed=draft_names
    )
    if not definition.layout:
        return definition.view._replace(text=draft_query), definition.view._replace(
            text=definition.query
        )
    pointer, _ = catalog.store(
        catalog.spark.sql(draft_query),
        definition.layout._replace(query=definition.query),
    )
    return (definition.view._replace(text=pointer.text),) * 2


def create_view(
    catalog: Catalog,
    name: str | Name,
    query: str,
    comment: str | None = None,
    materialized: bool = False,
) -> None:
    """Create a view. Unqualified relation names in ``query`` resolve to the view's schema."""
    name = Name.parse(name)
    if catalog.exists(name):
        raise RejectedVersionError(f"{name} exists already")
    query = _qualify_relation_names(catalog.spark, query, name.schema)
    definition = ViewDefinition(
        query, View(query, comment), TableLayout() if materialized else None
    )
    catalog.point(name, _build_view(catalog, definition, {})[1])


def _get_downstream_definitions(
    catalog: Catalog, root: Name, root_definition: ViewDefinition
) -> dict[Name, ViewDefinition]:
    """Return the definitions of ``root`` and its transitive dependents in topological order."""
    names = (
        name
        for name in catalog.view_names()
        if not name.schema.startswith(_DRAFT_SCHEMA_PREFIX)
    )
    definitions = {
        name: view_def
        for name in names
        if (view_def := get_view_definition(catalog, name))
    } | {root: root_definition}
    dependencies = {
        name: {
            ref.name for ref in _find_query_references(catalog.spark, view_def.query)
        }
        for name, view_def in definitions.items()
    }
    affected = {root}
    while (
        new_dependents := {
            name for name, sources in dependencies.items() if sources & affected
        }
        - affected
    ):
        affected |= new_dependents
    order = TopologicalSorter(
        {name: sorted(dependencies[name] & affected) for name in sorted(affected)}
    ).static_order()
    return {name: definitions[name] for name in order}


@contextmanager
def _temporary_draft_names(
    catalog: Catalog, names: Set[Name]
) -> Iterator[dict[Name, Name]]:
    prefix = f"{_DRAFT_SCHEMA_PREFIX}_{uuid.uuid4().hex[:12]}"
    try:
        yield {name: Name(f"{prefix}_{name.schema}", name.name) for name in names}
    finally:
        for schema in {name.schema for name in names}:
            catalog.spark.sql(f"DROP SCHEMA IF EXISTS {prefix}_{schema} CASCADE")


def redefine_view(
    catalog: Catalog, name: str | Name, query: str | None = None
) -> list[str]:
    """Replace a view's query, rebuild all downstream views, and return the view names in build order.

    Dependents keep their definitions and comments, and materialized views are recomputed. Omit ``query`` to refresh
    only. If any view cannot be rebuilt, :class:`RejectedVersionError` identifies it and no changes are applied.
    """
    view_name, live_views = Name.parse(name), {}
    catalog.require_settled()
    if not (root_definition := get_view_definition(catalog, view_name)):
        raise ReadOnlyTableError(f"{name} is a table, not a view")
    try:
        if query:
            root_definition = root_definition._replace(
                query=_qualify_relation_names(catalog.spark, query, view_name.schema)
            )
        definitions = _get_downstream_definitions(catalog, view_name, root_definition)
        with _temporary_draft_names(catalog, definitions.keys()) as draft_names:
            for view_name, definition in definitions.items():
                draft_view, live_views[view_name] = _build_view(
                    catalog, definition, draft_names
                )
                catalog.point(draft_names[view_name], draft_view)
    except CycleError as error:
        raise RejectedVersionError(
            f"{name} stays as it is: it would depend on itself"
        ) from error
    except (Py4JJavaError, PySparkException) as error:
        raise RejectedVersionError(
            f"{name} stays as it is: {view_name} cannot be recreated"
        ) from error
    catalog.point_all(live_views)
    return list(map(str, live_views))
