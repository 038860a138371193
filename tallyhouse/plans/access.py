"""Queries on the column store's users, roles and grants, and their usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.access import (
    build_access_overview,
    collect_grants,
    find_unused_read_grants,
    resolve_grants,
    review_accounts,
    find_unassigned_roles,
    summarise_usage_by_principal,
    join_users_with_roles,
)
from tallyhouse.plans.directory import PEOPLE_CTE
from tallyhouse.plans.query_log import REPORT_TIME, TRAILING_COUNTS_SQL
from tallyhouse.plans.settings import BUSINESS_TIMEZONE, REPORT_DAY
from tallyhouse.sources.raw_tables import read_table

_ACCESS_CTES = """
WITH RECURSIVE users AS (SELECT user_name FROM access_entries WHERE entry_kind = 'user'),
role_grants AS (SELECT * FROM access_entries WHERE entry_kind = 'role_grant'),
profiles AS (SELECT * FROM access_entries WHERE entry_kind = 'profile'),
grants AS (
    SELECT *, if(database_name IS NULL, access_type,
                 access_type || ' ON ' || database_name || '.' || coalesce(table_name, '*')) AS grant_text
    FROM access_entries WHERE entry_kind = 'grant'),
grant_lists AS (
    SELECT grantee_kind, grantee, list(grant_text ORDER BY grant_text) AS grants
    FROM (SELECT 'user' AS grantee_kind, user_name AS grantee, grant_text FROM grants
          UNION ALL SELECT 'role', role_name, grant_text FROM grants)
    WHERE grantee IS NOT NULL AND grant_text IS NOT NULL GROUP BY ALL),
unassigned AS (
    SELECT role_name FROM access_entries r
    WHERE entry_kind = 'role' AND NOT EXISTS (SELECT 1 FROM role_grants WHERE granted_role_name = r.role_name)),
user_roles AS (
    SELECT user_name, role_name
    FROM (SELECT user_name FROM users UNION ALL SELECT '')
    LEFT JOIN (SELECT user_name, granted_role_name AS role_name FROM role_grants
               UNION ALL SELECT '', role_name FROM unassigned) USING (user_name)),
overview AS (
    SELECT coalesce(u.user_name, '') AS user_name, coalesce(u.role_name, '') AS role_name,
           coalesce(up.inherit_profile, '') AS user_profile, coalesce(rp.inherit_profile, '') AS role_profile,
           coalesce(ug.grants, []) AS user_grants, coalesce(rg.grants, []) AS role_grants
    FROM user_roles u
    LEFT JOIN profiles up ON up.user_name = u.user_name
    LEFT JOIN profiles rp ON rp.role_name = u.role_name
    LEFT JOIN grant_lists ug ON ug.grantee_kind = 'user' AND ug.grantee = u.user_name
    LEFT JOIN grant_lists rg ON rg.grantee_kind = 'role' AND rg.grantee = u.role_name)
"""


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_entries")


def grant_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct grants of each user and role as a human-readable list."""
    return collect_grants(_entries(spark, data_dir))


GRANT_LISTS_SQL = _ACCESS_CTES + "SELECT * FROM grant_lists"


def unassigned_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles not granted to any principal, which are candidates for removal."""
    return find_unassigned_roles(_entries(spark, data_dir))


UNASSIGNED_ROLES_SQL = f"""{_ACCESS_CTES}
SELECT DISTINCT role_name, (SELECT count(*) FROM grants WHERE role_name = u.role_name) AS grant_count
FROM unassigned u WHERE role_name IS NOT NULL
"""


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with each of their roles. Unassigned roles appear under an empty user name."""
    return join_users_with_roles(_entries(spark, data_dir))


USER_ROLES_SQL = _ACCESS_CTES + "SELECT * FROM user_roles"


def principal_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's roles, profiles and grants without the cost of scanning the query log."""
    return build_access_overview(_entries(spark, data_dir))


PRINCIPAL_ACCESS_SQL = _ACCESS_CTES + "SELECT * FROM overview"


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's roles, profiles and grants, with query counts for the trailing 15, 30 and 60 days."""
    query_log_df = read_table(spark, data_dir, "query_log")
    return summarise_usage_by_principal(
        _entries(spark, data_dir), query_log_df, REPORT_DAY, BUSINESS_TIMEZONE
    )


def _query_counts_sql(days: int) -> str:
    count_expr = f"if(user_name = '', 0, coalesce(queries_{days}_days, 0))"
    partition_cols = {
        "role": "role_name",
        "user_profile": "user_profile",
        "role_profile": "role_profile",
    }
    return f"{count_expr} AS user_queries_per_{days}_days, " + ", ".join(
        f"if({name} = '', 0, sum({count_expr}) OVER (PARTITION BY {name}))::BIGINT AS {prefix}_queries_per_{days}_days"
        for prefix, name in partition_cols.items()
    )


USER_METRICS_SQL = f"""{_ACCESS_CTES}
SELECT overview.*, {_query_counts_sql(15)}, {_query_counts_sql(30)}, {_query_counts_sql(60)}
FROM overview LEFT JOIN ({TRAILING_COUNTS_SQL}) USING (user_name)
"""


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effective grants, including those inherited through nested roles."""
    return resolve_grants(_entries(spark, data_dir))


EFFECTIVE_GRANTS_SQL = f"""{_ACCESS_CTES},
held(user_name, role_name, depth) USING KEY (user_name, role_name) AS (
    SELECT DISTINCT user_name, granted_role_name, 1 FROM role_grants
    WHERE user_name IS NOT NULL AND granted_role_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT held.user_name, g.granted_role_name, held.depth + 1
    FROM held JOIN role_grants g ON g.role_name = held.role_name AND g.granted_role_name IS NOT NULL
    ANTI JOIN recurring.held known ON known.user_name = held.user_name AND known.role_name = g.granted_role_name)
SELECT user_name, grant_text, min(depth) AS depth
FROM (SELECT user_name, grant_text, 0 AS depth FROM grants
      UNION ALL SELECT held.user_name, grant_text, depth FROM held JOIN grants USING (role_name))
WHERE grant_text IS NOT NULL AND user_name IN (SELECT user_name FROM users)
GROUP BY ALL
"""


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every database user against the staff directory and the query log."""
    directory_df, query_log_df = (
        read_table(spark, data_dir, name) for name in ("directory_entries", "query_log")
    )
    return review_accounts(
        _entries(spark, data_dir),
        directory_df,
        query_log_df,
        REPORT_DAY,
        BUSINESS_TIMEZONE,
    )


ACCESS_REVIEW_SQL = f"""{_ACCESS_CTES}, {PEOPLE_CTE},
logins AS (SELECT dn, lower(unnest(list_concat(attrs['sAMAccountName'], attrs['mailNickname']))) AS login FROM people),
owners AS (
    SELECT user_name, count(DISTINCT dn) AS persons, min(dn) AS dn
    FROM users LEFT JOIN logins ON login = lower(user_name) WHERE user_name IS NOT NULL GROUP BY ALL),
last_seen AS (
    SELECT user_name, max(event_time) AS last_query_time
    FROM query_log WHERE event_type IN (1, 3) AND event_time <= {REPORT_TIME} GROUP BY ALL)
SELECT *, CASE WHEN persons = 0 THEN 'orphan'
               WHEN last_query_time >= {REPORT_TIME} - to_hours(24 * 60) THEN 'active'
               ELSE 'dormant' END AS verdict
FROM owners LEFT JOIN last_seen USING (user_name)
"""


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read grants that none of their holders used in the last 60 days."""
    query_log_df = read_table(spark, data_dir, "query_log")
    return find_unused_read_grants(
        _entries(spark, data_dir), query_log_df, REPORT_DAY, BUSINESS_TIMEZONE
    )


UNUSED_GRANTS_SQL = f"""{_ACCESS_CTES},
holdings AS (
    SELECT if(g.user_name IS NULL, 'role', 'user') AS grantee_kind, coalesce(g.user_name, g.role_name) AS grantee,
           g.database_name, g.table_name, coalesce(g.user_name, r.user_name) AS holder
    FROM grants g LEFT JOIN role_grants r ON r.granted_role_name = g.role_name
    WHERE g.access_type = 'SELECT' AND g.database_name IS NOT NULL AND grantee IS NOT NULL),
touched AS (
    SELECT DISTINCT user_name, unnest(table_names) AS name
    FROM query_log WHERE event_time BETWEEN {REPORT_TIME} - to_hours(24 * 60) AND {REPORT_TIME})
SELECT grantee_kind, grantee, database_name, table_name, count(DISTINCT holder) AS holders
FROM holdings LEFT JOIN touched ON user_name = holder
GROUP BY ALL
HAVING bool_or(if(table_name IS NULL, starts_with(name, database_name || '.'),
                  name = database_name || '.' || table_name)) IS NOT TRUE
"""
