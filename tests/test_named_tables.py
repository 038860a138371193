"""Tests for Spark catalog tables and views: loads, table swaps and cascading view redefinitions."""

import pytest

from tallyhouse.errors import (
    ConcurrentWriteError,
    MissingTableError,
    ReadOnlyTableError,
    RejectedVersionError,
)
from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import loading
from tallyhouse.operators.conform import with_defaults
from tallyhouse.operators.views import create_view, get_view_definition, redefine_view
from tallyhouse.sources.named_tables import Catalog, Name, swap_table_names
from tests.support import (
    assert_rows,
    inject_task_failure,
    get_input_files,
    collect_rows,
    collect_values,
)


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, tmp_path)


@pytest.fixture
def pair(spark, catalog, schema):
    populated = catalog.table(f"{schema}.Filled")
    empty = catalog.table("select", f"{schema}_other")
    populated.recreate(
        create_local_df(
            spark, [(1, "a"), (1, "a"), (None, None)], "id int, `a.b` string"
        )
    )
    return populated, empty.create("flag boolean")


def crash_at_step(monkeypatch, step, for_good):
    """Patch ``Catalog.point`` to fail on non-draft call number ``step``, and on all later calls if ``for_good``."""
    original_point, calls = Catalog.point, []

    def point_or_crash(catalog, name, view):
        calls.extend([name] * ("draft" not in name.schema))
        if len(calls) == step or (for_good and len(calls) > step):
            raise SimulatedCrash
        original_point(catalog, name, view)

    monkeypatch.setattr(Catalog, "point", point_or_crash)


def test_catalog_table_works_as_load_source_and_target(spark, catalog, schema, table):
    target = catalog.table("t", schema)
    batch_df = create_local_df(spark, [("x", 2), (None, 1)], "part string, id int")
    assert loading.get_table_status(target) == "missing"
    assert (
        loading.get_table_status(
            target.create(with_defaults(batch_df.schema, {"id": "7"}), "part", ["id"])
        )
        == "empty"
    )
    assert loading.create_and_load(target, batch_df) == 2
    assert loading.reload_table(target, target.read().filter("id = 1")) == 1
    assert loading.append_batch(target, batch_df.select("part").dropna()) == 1
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        target.reload(inject_task_failure(batch_df))
    assert target.reload(batch_df.limit(0)) == 0
    assert_rows(
        spark.newSession().sql(f"SELECT * FROM {schema}.t"), [(None, 1), ("x", 7)]
    )
    assert loading.transfer_table(target, table()).copied_rows == 2
    target.truncate()
    assert loading.get_table_status(target) == "empty"


def test_table_swap_is_metadata_only_and_reversible(pair):
    populated, empty = pair
    rows = collect_rows(populated.read())
    files = get_input_files(populated.read())
    swap_table_names(populated, empty)
    assert (
        populated.read().columns,
        collect_rows(populated.read()),
        get_input_files(empty.read()),
    ) == (["flag"], [], files)
    swap_table_names(populated, empty)
    with pytest.raises(MissingTableError, match="absent"):
        swap_table_names(
            populated, populated.catalog.table("absent", populated.full_name.schema)
        )
    assert_rows(populated.read(), rows)


@pytest.mark.parametrize("finish", [True, False])
def test_interrupted_swap_is_completed_or_rolled_back(
    catalog, pair, monkeypatch, finish
):
    backing_tables = {catalog.stored_behind(table.pointer())[0] for table in pair}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_step(patch, 2, for_good=True)
        swap_table_names(*pair)
    with pytest.raises(ConcurrentWriteError):
        pair[0].truncate()
    assert not backing_tables & set(catalog.retired_tables())
    assert catalog.settle(finish) == [table.name for table in pair]
    assert [table.read().count() for table in pair] == ([0, 3] if finish else [3, 0])


def test_externally_created_table_is_append_only(spark, catalog, schema):
    catalog.create_schema(schema)
    spark.range(2).write.saveAsTable(f"{schema}.theirs")
    native_table = catalog.table("theirs", schema)
    with pytest.raises(ReadOnlyTableError):
        native_table.truncate()
    assert (native_table.append(spark.range(1)), native_table.read().count()) == (1, 3)


@pytest.fixture
def stack(spark, catalog, schema):
    """Create views with a diamond dependency on ``base`` across two schemas, plus an unrelated view.

    One dependent view is created in plain SQL. Return a function that snapshots each view's definition and rows.
    """
    other_schema = f"{schema}_other"
    create_view(catalog, f"{schema}.base", "SELECT id FROM range(3)")
    create_view(
        catalog,
        f"{schema}.stored",
        "SELECT base.id, '📦 base' AS note FROM Base",
        "it's kept",
        True,
    )
    catalog.create_schema(other_schema)
    count_query = f"SELECT count(*) AS total FROM {schema}.stored"
    spark.sql(
        f"CREATE VIEW {other_schema}.plain (n COMMENT 'rows') COMMENT 'counted' AS {count_query}"
    )
    top_query = f"""WITH s AS (SELECT '📦' AS e, 6 DIV (5 - max(id)) AS x FROM base)
        SELECT (SELECT n FROM {other_schema}.plain) AS n, x FROM s"""
    create_view(catalog, f"{schema}.a_top", top_query, materialized=True)
    create_view(
        catalog,
        f"{schema}.apart",
        "WITH base AS (SELECT 1 AS id) SELECT * FROM base",
        materialized=True,
    )

    def snapshot_views():
        names = (
            name for name in catalog.view_names() if name.schema.startswith(schema)
        )
        return {
            name.name: (
                get_view_definition(catalog, name),
                sorted(collect_rows(spark.table(name.sql))),
            )
            for name in names
        }

    return snapshot_views


def test_redefinition_recreates_only_dependent_views_in_topological_order(
    spark, catalog, schema, stack
):
    before = stack()
    order = redefine_view(
        catalog, f"{schema}.base", "SELECT int(id) AS id, 0 AS more FROM range(4)"
    )
    assert [Name.parse(name).name for name in order] == [
        "base",
        "stored",
        "plain",
        "a_top",
    ]
    after = stack()
    assert (before["a_top"][1], after["a_top"][1], after["apart"]) == (
        [(3, 2)],
        [(4, 3)],
        before["apart"],
    )
    for name in ("stored", "plain", "a_top"):
        assert (after[name][0].query, after[name][0].view[1:]) == (
            before[name][0].query,
            before[name][0].view[1:],
        )
    assert (after["stored"][0].view.comment, after["plain"][0].view.columns) == (
        "it's kept",
        [("n", "rows")],
    )
    assert not [
        name for name in collect_values(spark.sql("SHOW SCHEMAS")) if "draft" in name
    ]


def test_rejected_or_interrupted_redefinition_leaves_views_unchanged(
    catalog, schema, stack, monkeypatch
):
    before = stack()
    invalid_queries = {
        "SELECT 1 AS other": "stored",
        "SELECT 5 AS id": "a_top",
        "SELECT id FROM stored": "itself",
    }
    for query, error_pattern in [*invalid_queries.items(), ("(", "base")]:
        with pytest.raises(RejectedVersionError, match=error_pattern):
            redefine_view(catalog, f"{schema}.base", query)
    crash_at_step(monkeypatch, 3, for_good=False)
    with pytest.raises(SimulatedCrash):
        redefine_view(catalog, f"{schema}.base", "SELECT id FROM range(4)")
    assert stack() == before
