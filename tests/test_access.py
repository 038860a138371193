"""Tests for access, directory and query log reports. All people and accounts are fictional."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

from tallyhouse.operators import access, directory, query_log
from tallyhouse.plans import query_log as log_plans
from tests.support import assert_rows, data_dir, duck, make_raw_df, collect_rows, utc

AS_OF = date(2024, 1, 20)


def make_access_entry(kind, user=None, role=None, **fields):
    return {"entry_kind": kind, "user_name": user, "role_name": role, **fields}


def make_role_grant(granted_role, user=None, role=None):
    return make_access_entry("role_grant", user, role, granted_role_name=granted_role)


def make_select_grant(database, table=None, user=None, role=None):
    return make_access_entry(
        "grant",
        user,
        role,
        access_type="SELECT",
        database_name=database,
        table_name=table,
    )


def entries(spark, *rows):
    return make_raw_df(spark, "access_entries", rows)


def log(spark, *rows):
    return make_raw_df(
        spark,
        "query_log",
        rows,
        event_type=1,
        user_name="ann",
        event_time=utc("2024-01-19"),
    )


def people(spark, **attributes_by_dn):
    rows = [
        {"dn": dn, "attrs": {"objectClass": ["PERSON"]} | attrs}
        for dn, attrs in attributes_by_dn.items()
    ]
    return make_raw_df(spark, "directory_entries", rows)


def test_lookback_window_bounds_are_inclusive(spark):
    timestamps = [
        "2024-01-04 13:59:59",
        "2024-01-04 14:00",
        "2024-01-19 14:00",
        "2024-01-19 14:00:01",
    ]
    log_df = log(
        spark,
        *({"event_time": utc(timestamp)} for timestamp in timestamps),
        {"event_type": 2},
    )
    assert_rows(
        query_log.count_recent_queries(log_df, AS_OF, "Asia/Vladivostok", [15, 30]),
        [("ann", 2, 3)],
    )


def test_profile_usage_counts_user_once_per_role(spark):
    entries_df = entries(
        spark,
        make_access_entry("user", "ann"),
        make_access_entry("user", None),
        *(make_access_entry("role", role=name) for name in ("a", "b", "spare")),
        *(make_role_grant(name, "ann") for name in ("a", "b")),
        make_access_entry("profile", "ann", inherit_profile="p"),
        make_select_grant("db", role="spare"),
        make_select_grant(None, user=""),
    )
    report_df = access.summarise_usage_by_principal(
        entries_df, log(spark, *[{}] * 10, {"user_name": ""}), AS_OF, "UTC", [15]
    )
    expected = [
        ("ann", "a", "p", "", [], [], 10, 10, 20, 0),
        ("ann", "b", "p", "", [], [], 10, 10, 20, 0),
        ("", "spare", "", "", ["SELECT"], ["SELECT ON db.*"], 0, 0, 0, 0),
        ("", "", "", "", [], [], 0, 0, 0, 0),
    ]
    assert_rows(report_df, expected)


def test_resolve_grants_handles_role_cycles_and_user_role_name_collisions(spark):
    roles = [
        make_role_grant("a", "ann"),
        make_role_grant("b", role="a"),
        make_role_grant("a", role="b"),
        make_role_grant("secret", role="ann"),
    ]
    grants = [
        make_select_grant("x", "t", role="b"),
        make_select_grant("y", role="a"),
        make_select_grant("y", user="ann"),
    ]
    unrelated = [
        make_select_grant("z", role="secret"),
        make_select_grant("z", user="a"),
        make_role_grant("a", "unlisted"),
    ]
    resolved_df = access.resolve_grants(
        entries(spark, make_access_entry("user", "ann"), *roles, *grants, *unrelated)
    )
    assert_rows(resolved_df, [("ann", "SELECT ON x.t", 2), ("ann", "SELECT ON y.*", 0)])


def test_grant_usage_requires_matching_grantee_and_scope(spark):
    role_grants = [make_role_grant("r", user) for user in ("ann", "bob", "bob")]
    used = [
        make_select_grant("a.b", role="r"),
        make_select_grant("a", role="r"),
        make_select_grant("a.b", "t", user="ann"),
    ]
    unused = [
        make_select_grant("a.b", "", user="ann"),
        make_select_grant("a.b.t", user="ann"),
        make_select_grant("a", role="ann"),
    ]
    entries_df = entries(
        spark, *role_grants, make_select_grant("c", role="r"), *used, *unused
    )
    log_df = log(
        spark,
        {"table_names": ["a.b.t", None, "cc.t"]},
        {"user_name": "eve", "table_names": ["c.t"]},
    )
    expected = [
        ("role", "r", "c", None, 2),
        ("user", "ann", "a.b", "", 1),
        ("user", "ann", "a.b.t", None, 1),
        ("role", "ann", "a", None, 0),
    ]
    assert_rows(
        access.find_unused_read_grants(entries_df, log_df, AS_OF, "UTC"), expected
    )


def test_accounts_are_classified_as_orphaned_dormant_or_active(spark):
    directory_df = people(
        spark,
        b={"sAMAccountName": ["ANN"], "mailNickname": ["ann", None]},
        a={"mailNickname": ["x", "Ann"]},
        c={"sAMAccountName": ["ЁЖ"]},
    )
    users_df = entries(
        spark,
        *(
            make_access_entry("user", name)
            for name in ("ann", "ann", "ёж", "eve", None)
        ),
    )
    review_df = access.review_accounts(
        users_df,
        directory_df,
        log(spark, {"event_time": utc("2023-11-21")}),
        AS_OF,
        "UTC",
    )
    expected = [
        ("ann", 2, "a", "active"),
        ("ёж", 1, "c", "dormant"),
        ("eve", 0, None, "orphan"),
    ]
    assert_rows(review_df.drop("last_query_time"), expected)


def test_group_names_end_at_unescaped_commas(spark):
    member_of = [
        r"CN=Doe\,CN=Admins,OU=Staff, OU=Padded,cn=lower,DC=x",
        None,
        "OU=Staff,CN=,XCN=no",
        "CN=Ops",
    ]
    directory_df = people(
        spark,
        a={"memberOf": member_of, "sAMAccountName": []},
        b={"memberOf": None},
        c={"objectClass": []},
    )
    groups = ["", r"Doe\,CN=Admins", "Ops", "Staff"]
    assert_rows(
        directory.build_profiles(directory_df).select("dn", "group_names"),
        [("a", groups), ("b", [])],
    )
    admins_df = directory.administrators(directory_df, ["Staff", "Admins", "Ops"])
    assert_rows(
        admins_df, [("a", None, ["Staff", "Ops"], True), ("b", None, [], False)]
    )


def test_audience_estimates_are_within_tolerance(spark):
    folder = data_dir("sf0.1")
    exact_sql = """SELECT name, count(*), count(DISTINCT user_name), count(DISTINCT query_id)
        FROM (SELECT *, unnest(list_distinct(table_names)) AS name FROM query_log WHERE event_type IN (1, 3))
        GROUP BY name"""
    estimates = sorted(collect_rows(log_plans.approx_table_audience(spark, folder)))
    for estimate, expected in zip(
        estimates, sorted(duck(folder).sql(exact_sql).fetchall()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert all(
            abs(estimate[i] - expected[i]) <= max(2, 0.05 * expected[i]) for i in (2, 3)
        )
    blank_user_df = log(
        spark, {"user_name": "", "query_id": "", "table_names": ["t", "t", None]}
    )
    assert_rows(query_log.estimate_table_audience(blank_user_df), [("t", 1, 1, 1)])


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark):
    folder = data_dir("sf0.1")
    exact_sql = """SELECT hostname, query_kind, list(query_duration_ms ORDER BY query_duration_ms)
        FROM query_log WHERE event_type = 2 GROUP BY ALL"""
    estimates = sorted(collect_rows(log_plans.approx_query_latency(spark, folder)))
    for estimate, (*group_key, durations) in zip(
        estimates, sorted(duck(folder).sql(exact_sql).fetchall()), strict=True
    ):
        assert estimate[:3] == (*group_key, len(durations))
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:], strict=True):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.005 * len(durations) + 1
                for rank in ranks
            )


def test_finds_all_frequent_query_patterns_with_bounded_count_error(spark):
    folder = data_dir("sf0.1")
    exact_sql = "SELECT normalized_query_hash, count(*) FROM query_log WHERE event_type IN (1, 3) GROUP BY ALL"
    counts = dict(duck(folder).sql(exact_sql).fetchall())
    estimates = dict(collect_rows(log_plans.approx_heavy_queries(spark, folder)))
    total = sum(counts.values())
    assert (
        set()
        < {query_hash for query_hash, count in counts.items() if count >= 0.01 * total}
        <= set(estimates)
    )
    for query_hash, estimate in estimates.items():
        assert counts[query_hash] >= 0.005 * total and abs(
            estimate - counts[query_hash]
        ) <= math.ceil(0.002 * total)
    assert query_log.estimate_frequent_query_patterns(log(spark)).isEmpty()
