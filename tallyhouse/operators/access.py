"""Audit access privileges in the column store and how they are used.

The access export has five entry types, identified by ``entry_kind``: ``user``, ``role``, ``role_grant``,
``profile`` and ``grant``. The last three apply to the principal named in ``user_name`` or ``role_name``.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    sort_array,
    when,
)

from tallyhouse.functions.columns import array_or_empty
from tallyhouse.functions.times import instant, start_of_day
from tallyhouse.operators import graphs
from tallyhouse.operators.directory import extract_logins
from tallyhouse.operators.joins import look_up, with_match
from tallyhouse.operators.query_log import (
    HORIZONS,
    count_recent_queries,
    in_last_days,
    filter_submissions,
)
from tallyhouse.workspace import pin

IDLE_DAYS = 60

_PRINCIPAL_COLUMNS = ["user_name", "role_name", "user_profile", "role_profile"]
_UNPIVOT_GRANTEES_EXPR = (
    "stack(2, 'user', user_name, 'role', role_name) AS (grantee_kind, grantee)"
)


def _filter_by_entry_kind(entries: DataFrame, kind: str) -> DataFrame:
    return entries.filter(col("entry_kind") == kind)


def _get_users(entries: DataFrame) -> DataFrame:
    return (
        _filter_by_entry_kind(entries, "user")
        .select("user_name")
        .filter("user_name IS NOT NULL")
        .distinct()
    )


def _grants(entries: DataFrame) -> DataFrame:
    """The grant entries with ``grant_text``: ``SELECT``, ``SELECT ON db.*`` or ``SELECT ON db.table``."""
    text_expr = "concat_ws(' ON ', access_type, database_name || '.' || coalesce(table_name, '*')) AS grant_text"
    return (
        _filter_by_entry_kind(entries, "grant")
        .filter("access_type IS NOT NULL")
        .selectExpr("user_name", "role_name", text_expr)
    )


def _get_direct_roles(entries: DataFrame) -> DataFrame:
    role_grants = _filter_by_entry_kind(entries, "role_grant").filter(
        "user_name IS NOT NULL AND granted_role_name IS NOT NULL"
    )
    return role_grants.selectExpr(
        "user_name", "granted_role_name AS role_name"
    ).distinct()


def collect_grants(entries: DataFrame) -> DataFrame:
    """Collect the direct ``grants`` of each user and role into a sorted array of readable strings."""
    grants = (
        _grants(entries)
        .selectExpr(_UNPIVOT_GRANTEES_EXPR, "grant_text")
        .filter("grantee IS NOT NULL")
    )
    return grants.groupBy("grantee_kind", "grantee").agg(
        sort_array(collect_list("grant_text")).alias("grants")
    )


def _get_unassigned_role_entries(entries: DataFrame) -> DataFrame:
    assigned = (
        _filter_by_entry_kind(entries, "role_grant")
        .selectExpr("granted_role_name AS role_name")
        .distinct()
    )
    return (
        _filter_by_entry_kind(entries, "role")
        .select("role_name")
        .join(assigned, "role_name", "left_anti")
    )


def find_unassigned_roles(entries: DataFrame) -> DataFrame:
    """Return roles that are not granted to any user or role, with their grant counts."""
    kind = col("entry_kind")
    role = when(kind == "role_grant", col("granted_role_name")).otherwise(
        col("role_name")
    )
    return (
        entries.filter(kind.isin("role", "role_grant", "grant") & role.isNotNull())
        .groupBy(role.alias("role_name"))
        .agg(
            count_if(kind == "grant").alias("grant_count"),
            (bool_or(kind == "role") & ~bool_or(kind == "role_grant")).alias(
                "unassigned"
            ),
        )
        .filter("unassigned")
        .drop("unassigned")
    )


def join_users_with_roles(entries: DataFrame) -> DataFrame:
    """Left join user entries to their roles, adding a placeholder user with an empty name for unassigned roles."""
    placeholder_user = entries.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("user_name")
    )
    user_roles = _filter_by_entry_kind(entries, "role_grant").selectExpr(
        "user_name", "granted_role_name AS role_name"
    )
    unassigned_roles = _get_unassigned_role_entries(entries).withColumn(
        "user_name", lit("")
    )
    users = _filter_by_entry_kind(entries, "user").select("user_name")
    return users.unionByName(placeholder_user).join(
        user_roles.unionByName(unassigned_roles), "user_name", "left"
    )


def _with_profiles(principals: DataFrame, entries: DataFrame) -> DataFrame:
    profiles = _filter_by_entry_kind(entries, "profile")
    for kind in ("user", "role"):
        profile_lookup = profiles.selectExpr(
            f"{kind}_name", f"inherit_profile AS {kind}_profile"
        )
        principals = principals.join(profile_lookup, f"{kind}_name", "left")
    return principals


def _with_grants(principals: DataFrame, entries: DataFrame) -> DataFrame:
    """Add user and role grants. Null names become empty strings only after the joins, so null join keys never match."""
    grant_lists = collect_grants(entries)
    for kind in ("user", "role"):
        grant_lookup = grant_lists.filter(col("grantee_kind") == kind).selectExpr(
            f"grantee AS {kind}_name", "grants"
        )
        joined = look_up(principals, grant_lookup, [f"{kind}_name"])
        principals = joined.withColumn(f"{kind}_grants", array_or_empty("grants")).drop(
            "grants"
        )
    return principals.fillna("", _PRINCIPAL_COLUMNS)


def build_access_overview(entries: DataFrame) -> DataFrame:
    """Return one row per combination of user, role, user profile and role profile, with user and role grants."""
    overview = _with_grants(
        _with_profiles(join_users_with_roles(entries), entries), entries
    )
    return overview.select(*_PRINCIPAL_COLUMNS, "user_grants", "role_grants")


def with_group_totals(
    df: DataFrame, group_keys: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Add ``<prefix>_<measure>`` group totals for each prefix and key column in ``group_keys``.

    The total is 0 for an empty or null key. Totals are aggregated and joined back, because a window function would
    send all rows of a skewed key to a single task.
    """
    result = df
    for prefix, key in group_keys.items():
        sums = (F.sum(measure).alias(f"{prefix}_{measure}") for measure in measures)
        result = look_up(
            result, df.filter(col(key) != "").groupBy(key).agg(*sums), [key]
        )
    return result.fillna(
        0, [f"{prefix}_{measure}" for prefix in group_keys for measure in measures]
    )


def summarise_usage_by_principal(
    entries: DataFrame,
    log: DataFrame,
    as_of: date,
    zone: str,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return the :func:`build_access_overview` report with recent query counts for the user, role and both profiles.

    Role and profile counts are summed over the report's rows, so a user with two roles is counted twice in a profile.
    """
    measures = {f"queries_{days}_days": f"queries_per_{days}_days" for days in horizons}
    counts = count_recent_queries(
        log.filter("user_name <> ''"), as_of, zone, horizons
    ).withColumnsRenamed(measures)
    user_usage = look_up(join_users_with_roles(entries), counts, ["user_name"]).fillna(
        0, list(measures.values())
    )
    # Four branches of the plan read this narrow DataFrame; materialize it so the log is scanned only once.
    usage = pin(_with_profiles(user_usage, entries))
    group_keys = {
        "role": "role_name",
        "user_profile": "user_profile",
        "role_profile": "role_profile",
    }
    report = _with_grants(
        with_group_totals(usage, group_keys, list(measures.values())), entries
    )
    report = report.withColumnsRenamed(
        {measure: f"user_{measure}" for measure in measures.values()}
    )
    total_columns = (
        f"{prefix}_{measure}"
        for measure in measures.values()
        for prefix in ("user", *group_keys)
    )
    return report.select(
        *_PRINCIPAL_COLUMNS, "user_grants", "role_grants", *total_columns
    )


def resolve_grants(entries: DataFrame) -> DataFrame:
    """Return each user's effective grants with ``depth``, the length of the shortest role chain (0 for direct grants).

    Nested roles are resolved once per role, and users are joined at the end.
    """
    grants = _grants(entries)
    user_roles = _get_direct_roles(entries)
    nested_roles = _filter_by_entry_kind(entries, "role_grant").selectExpr(
        "role_name AS src", "granted_role_name AS dst"
    )
    edges = pin(nested_roles.dropna().distinct())
    start_nodes = pin(
        user_roles.selectExpr("role_name", "role_name AS node").distinct()
    )
    grants_by_role = (
        graphs.find_shortest_paths(start_nodes, graphs.make_hop(edges))
        .join(grants.selectExpr("role_name AS node", "grant_text").distinct(), "node")
        .groupBy("role_name", "grant_text")
        .agg(F.min("hops").alias("depth"))
    )
    direct = grants.selectExpr("user_name", "grant_text", "0 AS depth")
    inherited = user_roles.join(grants_by_role, "role_name").drop("role_name")
    resolved = (
        direct.unionByName(inherited)
        .groupBy("user_name", "grant_text")
        .agg(F.min("depth").alias("depth"))
    )
    return with_match(resolved, _get_users(entries), ["user_name"])


def review_accounts(
    entries: DataFrame,
    directory: DataFrame,
    log: DataFrame,
    as_of: date,
    zone: str,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Classify each user as ``orphan`` (no matching person in the directory), ``dormant`` or ``active``."""
    owners = (
        extract_logins(directory)
        .groupBy("login")
        .agg(count("*").alias("persons"), F.min("dn").alias("dn"))
    )
    past_queries = filter_submissions(log).filter(
        col("event_time") <= instant(start_of_day(as_of, zone))
    )
    last_seen = past_queries.groupBy("user_name").agg(
        F.max("event_time").alias("last_query_time")
    )
    is_active = col("last_query_time") >= instant(
        start_of_day(as_of - timedelta(idle_days), zone)
    )
    status = (
        when(col("dn").isNull(), "orphan")
        .when(is_active, "active")
        .otherwise("dormant")
    )
    return (
        _get_users(entries)
        .join(last_seen, "user_name", "left")
        .join(owners, lower("user_name") == col("login"), "left")
        .fillna(0, ["persons"])
        .select(
            "user_name", "persons", "dn", "last_query_time", status.alias("verdict")
        )
    )


def _get_used_scopes(log: DataFrame) -> DataFrame:
    """Return each ``scope`` a user accessed: ``db.table`` and its dot-terminated prefixes, flagged ``is_database``."""
    tables = (
        log.select("user_name", explode("table_names").alias("name"))
        .dropna()
        .distinct()
    )
    # Database names may contain dots, so any dot could mark the end of the database name.
    split_points = tables.selectExpr(
        "*", "explode(sequence(0, size(split(name, '[.]')) - 1)) AS dots"
    )
    scope_expr = "if(dots > 0, substring_index(name, '.', dots) || '.', name) AS scope"
    return split_points.selectExpr("user_name", "dots > 0 AS is_database", scope_expr)


def find_unused_read_grants(
    entries: DataFrame,
    log: DataFrame,
    as_of: date,
    zone: str,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return database and table ``SELECT`` grants that no direct holder has used in the last ``idle_days`` days.

    Usage is attributed to each user's roles, which are few. Joining each role's grants to its many members instead
    would produce a row for every grant and member pair.
    """
    grants = (
        _filter_by_entry_kind(entries, "grant")
        .filter(
            "access_type = 'SELECT' AND database_name IS NOT NULL AND coalesce(user_name, role_name) IS NOT NULL"
        )
        .selectExpr(
            "if(user_name IS NULL, 'role', 'user') AS grantee_kind",
            "coalesce(user_name, role_name) AS grantee",
            "database_name",
            "table_name",
            "table_name IS NULL AS is_database",
            "database_name || '.' || coalesce(table_name, '') AS scope",
        )
        .distinct()
    )
    user_roles = _get_direct_roles(entries)
    used_scopes = _get_used_scopes(log.filter(in_last_days(idle_days, as_of, zone)))
    usage = (
        used_scopes.join(user_roles, "user_name", "left")
        .selectExpr(_UNPIVOT_GRANTEES_EXPR, "is_database", "scope")
        .distinct()
    )
    member_counts = user_roles.groupBy(
        lit("role").alias("grantee_kind"), col("role_name").alias("grantee")
    ).count()
    unused_grants = look_up(
        grants.join(usage, usage.columns, "left_anti"),
        member_counts,
        ["grantee_kind", "grantee"],
    )
    holder_count_expr = "if(grantee_kind = 'user', 1L, coalesce(count, 0)) AS holders"
    return unused_grants.selectExpr(
        "grantee_kind", "grantee", "database_name", "table_name", holder_count_expr
    )
