"""Extract people and group memberships from a staff directory export (``dn`` and an ``attrs`` map)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    concat,
    exists,
    explode,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
)

from tallyhouse.functions.columns import array_or_empty
from tallyhouse.operators import graphs
from tallyhouse.operators.joins import with_match
from tallyhouse.workspace import pin

# Maps each profile column to its source directory attribute.
PROFILE_ATTRIBUTES = {
    "account": "sAMAccountName",
    "common_name": "cn",
    "surname": "sn",
    "given_name": "givenName",
    "display_name": "displayName",
    "mail": "mail",
    "department": "department",
    "title": "title",
}
LOGIN_ATTRIBUTES = ("sAMAccountName", "mailNickname")

# Captures the value of a CN or OU component of a distinguished name; components end at unescaped commas.
_GROUP_NAME_PATTERN = r"(?s)(?:^|(?<!\\),)(?:CN|OU)=(.*?)(?=(?<!\\),|\z)"


def _values(attribute: str) -> Column:
    return array_or_empty(col("attrs")[attribute])


def _extract_group_names() -> Column:
    components = transform(
        array_compact(_values("memberOf")),
        lambda dn: regexp_extract_all(dn, lit(_GROUP_NAME_PATTERN)),
    )
    return sort_array(array_distinct(flatten(components)))


def people(entries: DataFrame) -> DataFrame:
    """Filter to person entries, excluding others such as groups and devices."""
    return entries.filter(
        exists(_values("objectClass"), lambda name: name.rlike(r"(?i)^person\z"))
    )


def build_profiles(entries: DataFrame) -> DataFrame:
    """Return one row per person with the first value of each profile attribute and the sorted ``group_names``."""
    profile_columns = (
        get(_values(attribute), 0).alias(name)
        for name, attribute in PROFILE_ATTRIBUTES.items()
    )
    return people(entries).select(
        "dn", *profile_columns, _extract_group_names().alias("group_names")
    )


def administrators(entries: DataFrame, admin_groups: Sequence[str]) -> DataFrame:
    """Return every person with their direct memberships in ``admin_groups`` and an ``is_admin`` flag."""
    matched_groups = array_intersect(
        lit(list(admin_groups)).cast("array<string>"), "group_names"
    )
    profiles = build_profiles(entries).select(
        "dn", "account", matched_groups.alias("admin_groups")
    )
    return profiles.withColumn("is_admin", size("admin_groups") > 0)


def extract_logins(entries: DataFrame) -> DataFrame:
    """Return one row per person (``dn``) and distinct lowercase ``login``."""
    logins = transform(
        concat(*map(_values, LOGIN_ATTRIBUTES)), lambda login: lower(login)
    )
    return (
        people(entries)
        .select("dn", explode(array_distinct(logins)).alias("login"))
        .dropna()
    )


def _get_direct_memberships(entries: DataFrame) -> DataFrame:
    memberships = entries.select(
        "dn", explode(_values("memberOf")).alias("group_dn")
    ).dropna()
    return memberships.withColumn("group_dn", lower("group_dn"))


def resolve_nested_memberships(entries: DataFrame) -> DataFrame:
    """Return each person's direct and transitive group memberships with their minimum ``depth``.

    Paths are traversed once per group rather than once per person, and people are joined in at the end.
    """
    direct = _get_direct_memberships(people(entries))
    memberships = _get_direct_memberships(entries)
    edges = memberships.selectExpr("lower(dn) AS group_dn", "group_dn AS node")
    edges = pin(with_match(edges, memberships, ["group_dn"]).distinct())
    paths = graphs.find_shortest_paths(
        pin(with_match(edges, direct, ["group_dn"])),
        graphs.make_hop(edges.toDF("src", "dst")),
    )
    inherited = direct.join(paths, "group_dn").selectExpr(
        "dn", "node AS group_dn", "hops + 1 AS depth"
    )
    return (
        direct.withColumn("depth", lit(1))
        .unionByName(inherited)
        .groupBy("dn", "group_dn")
        .agg(F.min("depth").alias("depth"))
    )
