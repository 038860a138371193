"""Tests for catalog reports, lineage and lock waits using small synthetic exports."""

import pytest

from tallyhouse.operators import catalog, lineage, locks
from tests.support import assert_rows, make_raw_df, collect_rows, utc, collect_values

EXPORTED_AT = utc("2024-05-31")
RELATION_DEFAULTS = {
    "exported_at": EXPORTED_AT,
    "database_name": "db",
    "schema_name": "s",
    "owner_name": "o",
    "relkind": "v",
    "rel_columns": [],
    "rel_indexes": [],
    "trigger_names": [],
}


def make_relations_df(spark, *rows):
    rows_with_oids = [
        {"rel_oid": oid, "rel_name": f"r{oid}"} | row for oid, row in enumerate(rows)
    ]
    return make_raw_df(spark, "catalog_relations", rows_with_oids, **RELATION_DEFAULTS)


def make_dependencies_df(spark, edges):
    return make_raw_df(
        spark,
        "catalog_depends",
        [{"source_oid": a, "dependent_oid": b} for a, b in edges],
        deptype="n",
    )


def test_view_ddl_includes_body_comments_and_indexes(spark):
    metadata = {
        "rel_comment": "it's",
        "rel_columns": [
            {"attname": "b", "col_comment": ""},
            None,
            {"attname": "c"},
            {"col_comment": "x"},
        ],
        "rel_indexes": [{"index_text": None}, {"index_text": "CREATE INDEX i"}, None],
    }
    relations_df = make_relations_df(
        spark, metadata | {"view_text": "SELECT 1"}, metadata | {"relkind": "m"}
    )
    view_ddl = [
        'CREATE OR REPLACE VIEW "s"."r0" AS\nSELECT 1;',
        """COMMENT ON COLUMN "s"."r0"."b" IS '';""",
        """COMMENT ON COLUMN "s"."r0"."" IS 'x';""",
        """COMMENT ON VIEW "s"."r0" is 'it's';""",
    ]
    matview_ddl = [
        'CREATE MATERIALIZED VIEW "s"."r1" AS\n;',
        """COMMENT ON COLUMN "s"."r1"."" IS 'x';""",
        """COMMENT ON MATERIALIZED VIEW "s"."r1" is 'it's';""",
        "CREATE INDEX i",
    ]
    expected = [
        "".join(f"\n{statement}\n" for statement in statements)
        for statements in (view_ddl, matview_ddl)
    ]
    assert collect_values(relations_df.select(catalog.build_view_ddl())) == expected


def test_view_backup_deduplicates_by_name_and_filters_by_schema(spark, table):
    duplicates = [
        {"rel_name": "v", "view_text": text} for text in ("lower oid", "higher oid")
    ]
    relations_df = make_relations_df(
        spark,
        *duplicates,
        {"schema_name": "other"},
        {"schema_name": "pg_catalog"},
        {"relkind": "r"},
    )
    assert catalog.back_up_views(relations_df, table(), keep_schemas=[]) == (0, None)
    assert catalog.back_up_views(relations_df, table(), keep_schemas=["s"]) == (
        1,
        EXPORTED_AT,
    )
    assert "higher oid" in table().read().first().ddl_text
    assert catalog.back_up_views(relations_df, table()) == (1, EXPORTED_AT)
    assert catalog.back_up_views(relations_df, table()) == (0, EXPORTED_AT)


def test_trigger_patterns_require_a_character_before_each_keyword(spark):
    triggers = [["TRG_LOCK_DELETE", None], ["lock_delete", None], ["\nwrite📦history"]]
    tables = [{"relkind": "r", "trigger_names": names} for names in triggers]
    history = {"schema_name": "history_tables", "rel_name": "r0_history"}
    relations_df = make_relations_df(
        spark,
        *tables,
        history,
        history,
        history | {"rel_name": "r1_history", "database_name": "other"},
    )
    flags_df = catalog.get_audit_status(relations_df).select(
        "rel_oid", "is_protected", "is_audited", "has_history"
    )
    assert_rows(
        flags_df,
        [(0, True, False, True), (1, False, False, False), (2, False, True, False)],
    )


@pytest.mark.parametrize(
    ("root", "expected"),
    [
        (
            "r0",
            [
                (2, 1, 1, 1),
                (1, 1, 2, 2),
                (3, 2, None, None),
                (4, 3, None, None),
                (5, 1, None, None),
            ],
        ),
        ("r3", [(4, 1, None, None), (5, 2, None, None)]),
        ("absent", []),
    ],
)
def test_rebuild_plan_sorts_views_in_dependency_order(spark, table, root, expected):
    edges = [
        (0, 1),
        (0, 2),
        (2, 1),
        (1, 1),
        (1, 3),
        (3, 4),
        (4, 3),
        (4, 5),
        (0, 5),
        (0, 6),
        (6, 7),
        (1, 99),
    ]
    relations_df = make_relations_df(spark, *({"relkind": kind} for kind in "rvmvvvrv"))
    report = lineage.write_rebuild_plan(
        relations_df,
        make_dependencies_df(spark, edges),
        lineage.RelationName("db", "s", root),
        table(),
    )
    assert (
        collect_rows(table().read().select("rel_oid", "min_level", "max_level", "step"))
        == expected
    )
    assert report.views_behind_cycles == sum(step is None for *_, step in expected)


def lock(pid, granted, transaction_id=None, relation_oid=None, snapshot=1):
    fields = {
        "transactionid": transaction_id,
        "relation_oid": relation_oid,
        "locktype": "tuple",
        "lock_mode": "m",
    }
    return {"snapshot_id": snapshot, "pid": pid, "is_granted": granted, **fields}


def test_lock_pair_is_reported_once_when_transaction_and_relation_both_match(spark):
    matching = [
        lock(1, False, 5, 0),
        lock(2, True, 5, 0),
        lock(3, True, 5),
        lock(4, False, None, 0),
        lock(5, True, 5, 77),
    ]
    ignored = [
        lock(1, True, 8),
        lock(2, True),
        lock(None, True, 5),
        lock(9, True, 5),
        lock(2, True, 5, snapshot=2),
    ]
    sessions = [{"pid": pid} for pid in range(1, 6)]
    sessions = make_raw_df(
        spark, "db_sessions", sessions, snapshot_id=1, datid=1, datname="main"
    )
    waits_df = locks.find_lock_waits(
        make_raw_df(spark, "db_locks", matching + ignored),
        sessions,
        make_relations_df(spark, {}),
        "main",
    )
    expected = [
        (1, 2, "s.r0"),
        (1, 3, "tuple"),
        (1, 4, "s.r0"),
        (1, 5, "77"),
        (4, 1, "s.r0"),
        (4, 2, "s.r0"),
    ]
    assert_rows(waits_df.select("blocked_pid", "blocking_pid", "locked_item"), expected)


def test_wait_chains_end_at_root_blockers_or_deadlocks(spark):
    chain = [
        row
        for pid in range(1, 7)
        for row in (lock(pid, False, pid - 1), lock(pid - 1, True, pid - 1))
    ]
    shortcut = [lock(6, False, 1)]
    deadlock = [
        lock(10, True, 10),
        lock(11, True, 11),
        lock(10, False, 11),
        lock(11, False, 10),
        lock(12, False, 11),
    ]
    upgrades = [
        lock(20, True, None, 7),
        lock(20, False, None, 7),
        lock(21, False, None, 7),
        lock(22, False, 99),
    ]
    blockers_df = locks.find_root_blockers(
        make_raw_df(spark, "db_locks", chain * 2 + shortcut + deadlock + upgrades)
    )
    expected = [(pid, 0, pid) for pid in range(1, 6)] + [
        (pid, None, None) for pid in (10, 11, 12)
    ]
    assert_rows(blockers_df.drop("snapshot_id"), [*expected, (6, 0, 2), (21, 20, 1)])
