"""User profiles and group memberships from the staff directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.directory import (
    administrators,
    resolve_nested_memberships,
    build_profiles,
)
from tallyhouse.sources.raw_tables import read_table

ADMIN_GROUPS = ("Data Admins", "Platform Admins")

PEOPLE_CTE = """
people AS (SELECT * FROM directory_entries WHERE 'person' IN [lower(c) FOR c IN attrs['objectClass']])
"""


def directory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user, including their group names."""
    return build_profiles(read_table(spark, data_dir, "directory_entries"))


DIRECTORY_GROUPS_SQL = rf"""
WITH {PEOPLE_CTE}
SELECT dn, attrs['sAMAccountName'][1] AS account, attrs['cn'][1] AS common_name, attrs['sn'][1] AS surname,
       attrs['givenName'][1] AS given_name, attrs['displayName'][1] AS display_name, attrs['mail'][1] AS mail,
       attrs['department'][1] AS department, attrs['title'][1] AS title,
       coalesce(list_sort(list_distinct([
           piece[4:] FOR piece IN flatten([regexp_extract_all(m, '(?:\\,|[^,])+') FOR m IN attrs['memberOf']])
           IF piece[:3] IN ('CN=', 'OU=')])), []) AS group_names
FROM people
"""


def privileged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with their direct admin group memberships."""
    return administrators(
        read_table(spark, data_dir, "directory_entries"), ADMIN_GROUPS
    )


PRIVILEGED_MEMBERS_SQL = f"""
SELECT dn, account, [g FOR g IN ['Data Admins', 'Platform Admins'] IF g IN group_names] AS admin_groups,
       len(admin_groups) > 0 AS is_admin
FROM ({DIRECTORY_GROUPS_SQL})
"""


def nested_directory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's group memberships, including those inherited through nested groups."""
    return resolve_nested_memberships(read_table(spark, data_dir, "directory_entries"))


NESTED_DIRECTORY_GROUPS_SQL = f"""
WITH RECURSIVE {PEOPLE_CTE},
memberships AS (
    SELECT * FROM (SELECT dn, lower(unnest(attrs['memberOf'])) AS group_dn FROM directory_entries)
    WHERE group_dn IS NOT NULL),
chains(dn, group_dn, depth) USING KEY (dn, group_dn) AS (
    SELECT DISTINCT dn, group_dn, 1 FROM memberships WHERE dn IN (SELECT dn FROM people)
    UNION ALL
    SELECT DISTINCT c.dn, m.group_dn, c.depth + 1
    FROM chains c JOIN memberships m ON lower(m.dn) = c.group_dn
    ANTI JOIN recurring.chains known ON known.dn = c.dn AND known.group_dn = m.group_dn)
SELECT * FROM chains
"""
