"""Session activity and lock contention analysis on snapshots of database sessions and locks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import parse_data_type
from tallyhouse.functions.times import millis_between
from tallyhouse.operators import graphs
from tallyhouse.operators.joins import look_up, without_match
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.workspace import pin

SESSION_KEY = ["snapshot_id", "pid"]

_RESOURCE_KEY = ["snapshot_id", "is_transaction", "resource_id", "resource_type"]


def register_activity_view(
    sessions: DataFrame, view_name: str = "activity"
) -> DataFrame:
    """Register the snapshot and its 22 session columns as a temporary view, and return the view."""
    sessions.select(
        *parse_data_type(SCHEMAS["db_sessions"]).names
    ).createOrReplaceTempView(view_name)
    return sessions.sparkSession.table(view_name)


def summarise_activity(sessions: DataFrame) -> DataFrame:
    """Return the session count, lock wait count and oldest transaction per snapshot, database and state."""
    xact_age_ms = millis_between("xact_start", "snapshot_at")
    return sessions.groupBy("snapshot_id", "datname", "session_state").agg(
        count("*").alias("sessions"),
        count_if(col("wait_event_type") == "Lock").alias("waiting"),
        F.max(xact_age_ms).alias("oldest_xact_ms"),
        min_by("pid", when(xact_age_ms.isNotNull(), struct(-xact_age_ms, "pid"))).alias(
            "oldest_pid"
        ),
    )


def _explode_lock_resources(locks: DataFrame) -> DataFrame:
    """Return one row per lock and resource, where a resource is a transaction or a (relation, lock type) pair.

    This turns "same transaction or same relation" into a single equi-join; an ``OR`` would need a nested loop over
    all locks in a snapshot.
    """
    stack_expr = "stack(2, true, transactionid, '', false, relation_oid, locktype)"
    resource_locks = locks.selectExpr(
        "*", f"{stack_expr} AS (is_transaction, resource_id, resource_type)"
    )
    return resource_locks.filter("resource_id IS NOT NULL AND pid IS NOT NULL")


def find_lock_waits(
    locks: DataFrame, sessions: DataFrame, catalog_df: DataFrame, database: str
) -> DataFrame:
    """Pair each ungranted lock in a database with every other session's lock on the same resource.

    The other lock need not be granted or conflicting: a session also queues behind earlier waiters. The pairing
    join runs last, so its output is never shuffled, and is salted to spread a hot resource's waiters across tasks.
    """
    waiting_ms = millis_between("query_start", "snapshot_at").alias("waiting_ms")
    db_sessions = sessions.filter(col("datname") == database)
    db_resource_key = [*_RESOURCE_KEY, "datid"]
    waiters = sessions.select(
        *SESSION_KEY, "datid", col("query_text").alias("blocked_query"), waiting_ms
    )
    renames = {
        "pid": "blocked_pid",
        "lock_mode": "blocked_mode",
        "transactionid": "blocked_transaction",
    }
    num_partitions = int(locks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending = _explode_lock_resources(locks.filter("NOT is_granted")).withColumn(
        "share", pmod(xxhash64("pid"), lit(num_partitions))
    )
    blocked = pending.join(waiters, SESSION_KEY).withColumnsRenamed(renames)
    blocked = blocked.select(
        *db_resource_key, "share", *renames.values(), "blocked_query", "waiting_ms"
    )

    # Replicate a lock only to salt buckets ("share") with a waiter on its resource: usually none, all for a hot one.
    relation_names = catalog_df.selectExpr(
        "rel_oid AS relation_oid", "concat(schema_name, '.', rel_name) AS relation_name"
    )
    blocking = _explode_lock_resources(locks).join(
        db_sessions.select(*SESSION_KEY, "datid", "query_text"), SESSION_KEY
    )
    blocking = blocking.join(
        pending.select(*_RESOURCE_KEY, "share").distinct(), _RESOURCE_KEY
    )
    blocking = look_up(blocking, relation_names, ["relation_oid"])

    # Repartition explicitly: AQE sizes tasks by their input and would coalesce a hot resource's salt buckets.
    join_key = [*db_resource_key, "share"]
    return (
        blocking.repartition(num_partitions, *join_key)
        .join(blocked.repartition(num_partitions, *join_key).hint("merge"), join_key)
        .filter(
            "pid <> blocked_pid AND (is_transaction OR (transactionid = blocked_transaction) IS NOT TRUE)"
        )
        .selectExpr(
            "snapshot_id",
            "coalesce(relation_name, string(relation_oid), locktype) AS locked_item",
            "waiting_ms",
            "blocked_pid",
            "blocked_query",
            "blocked_mode",
            "pid AS blocking_pid",
            "query_text AS blocking_query",
            "lock_mode AS blocking_mode",
        )
    )


def find_locking_sessions(
    sessions: DataFrame,
    locks: DataFrame,
    catalog_df: DataFrame,
    rel_name: str,
    relkind: str = "m",
) -> DataFrame:
    """Return the sessions holding or waiting for a lock on a named relation, such as a view due for a refresh."""
    relations = catalog_df.filter(
        (col("relkind") == relkind) & (col("rel_name") == rel_name)
    )
    relation_locks = locks.join(
        relations.selectExpr("rel_oid AS relation_oid"), "relation_oid", "left_semi"
    )
    locking_sessions = sessions.join(
        relation_locks.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi"
    )
    return locking_sessions.select(
        *SESSION_KEY, "usename", "session_state", "query_start"
    )


def find_root_blockers(locks: DataFrame) -> DataFrame:
    """Return the root blockers of each waiting session, with the shortest ``distance`` to each.

    A session with no root blocker is in or behind a deadlock and gets one row with a null root and distance.
    Traversal goes from holders through resources to waiters, avoiding a holder-waiter cross join on hot resources.
    """
    requests = _explode_lock_resources(locks).select(
        *_RESOURCE_KEY, "pid", "is_granted"
    )
    holder_pid = when(col("is_granted"), col("pid"))
    resources = requests.groupBy(*_RESOURCE_KEY).agg(
        F.min(holder_pid).alias("first_holder"),
        F.max(holder_pid).alias("last_holder"),
        F.min("is_granted").alias("calm"),
    )
    contended_locks = look_up(
        requests, resources.filter("NOT calm"), _RESOURCE_KEY, "inner"
    )
    granted_or_blocked = contended_locks.filter(
        "is_granted OR pid <> first_holder OR pid <> last_holder"
    )
    requests = pin(granted_or_blocked.select(*requests.columns).distinct())
    granted = requests.filter("is_granted").drop("is_granted")
    pending = requests.filter("NOT is_granted").drop("is_granted")

    def find_waiters(held_locks: DataFrame) -> DataFrame:
        return (
            held_locks.select(*_RESOURCE_KEY, "root_pid")
            .distinct()
            .join(pending, _RESOURCE_KEY)
            .select(*SESSION_KEY, "root_pid")
        )

    root_locks = pin(
        without_match(granted, pending, SESSION_KEY).withColumnRenamed(
            "pid", "root_pid"
        )
    )
    wait_chains = graphs.find_shortest_paths(
        find_waiters(root_locks),
        lambda blocked: find_waiters(blocked.join(granted, SESSION_KEY)),
    )
    deadlocked = without_match(
        pending.select(*SESSION_KEY).distinct(), wait_chains, SESSION_KEY
    )
    blocked_sessions = wait_chains.unionByName(deadlocked, allowMissingColumns=True)
    return blocked_sessions.selectExpr(
        "snapshot_id", "pid AS blocked_pid", "root_pid", "hops AS distance"
    )
