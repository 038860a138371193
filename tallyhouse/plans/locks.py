"""Sessions and lock waits on the row-store servers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.locks import (
    find_lock_waits,
    register_activity_view,
    find_locking_sessions,
    summarise_activity,
    find_root_blockers,
)
from tallyhouse.plans.catalog import LATEST_EXPORT_CTE
from tallyhouse.plans.settings import read_latest_export
from tallyhouse.sources.raw_tables import read_table

_LOCK_JOIN_CONDITION = """
waiter.snapshot_id = holder.snapshot_id AND waiter.pid <> holder.pid AND NOT waiter.is_granted
AND (waiter.transactionid = holder.transactionid
     OR (waiter.relation_oid = holder.relation_oid AND waiter.locktype = holder.locktype))
"""


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the session snapshots as the ``activity`` view and summarise them by database and state."""
    return summarise_activity(
        register_activity_view(read_table(spark, data_dir, "db_sessions"))
    )


SESSION_ACTIVITY_SQL = """
SELECT snapshot_id, datname, session_state, count(*) AS sessions,
       count(*) FILTER (wait_event_type = 'Lock') AS waiting, max(age) AS oldest_xact_ms,
       first(pid ORDER BY age DESC, pid) FILTER (age IS NOT NULL) AS oldest_pid
FROM (SELECT *, (epoch_us(snapshot_at) - epoch_us(xact_start)) // 1000 AS age FROM db_sessions)
GROUP BY ALL
"""


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked/blocking session pairs in the main database, with the locked object and wait duration."""
    locks, sessions = (
        read_table(spark, data_dir, name) for name in ("db_locks", "db_sessions")
    )
    return find_lock_waits(
        locks, sessions, read_latest_export(spark, data_dir), "dwh_main"
    )


BLOCKING_PAIRS_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT waiter.snapshot_id,
       coalesce(schema_name || '.' || rel_name, holder.relation_oid::VARCHAR, holder.locktype) AS locked_item,
       (epoch_us(blocked.snapshot_at) - epoch_us(blocked.query_start)) // 1000 AS waiting_ms,
       blocked.pid AS blocked_pid, blocked.query_text AS blocked_query, waiter.lock_mode AS blocked_mode,
       blocking.pid AS blocking_pid, blocking.query_text AS blocking_query, holder.lock_mode AS blocking_mode
FROM db_locks waiter JOIN db_locks holder ON {_LOCK_JOIN_CONDITION}
JOIN db_sessions blocked ON blocked.snapshot_id = waiter.snapshot_id AND blocked.pid = waiter.pid
JOIN db_sessions blocking ON blocking.snapshot_id = holder.snapshot_id AND blocking.pid = holder.pid
LEFT JOIN latest ON rel_oid = holder.relation_oid
WHERE blocked.datid = blocking.datid AND blocking.datname = 'dwh_main'
"""


def lock_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions that would block a refresh of the materialized view ``stock_daily``."""
    sessions, locks = (
        read_table(spark, data_dir, name) for name in ("db_sessions", "db_locks")
    )
    return find_locking_sessions(
        sessions, locks, read_latest_export(spark, data_dir), "stock_daily"
    )


LOCK_HOLDERS_SQL = f"""
WITH {LATEST_EXPORT_CTE}
SELECT snapshot_id, pid, usename, session_state, query_start
FROM db_sessions s
WHERE EXISTS (
    SELECT 1 FROM db_locks l JOIN latest ON rel_oid = relation_oid
    WHERE l.snapshot_id = s.snapshot_id AND l.pid = s.pid AND relkind = 'm' AND rel_name = 'stock_daily')
"""


def root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blockers of each lock wait chain, along with any deadlocked sessions."""
    return find_root_blockers(read_table(spark, data_dir, "db_locks"))


ROOT_BLOCKERS_SQL = f"""
WITH RECURSIVE waits AS (
    SELECT DISTINCT waiter.snapshot_id, waiter.pid AS blocked_pid, holder.pid AS holder_pid
    FROM db_locks waiter JOIN db_locks holder ON {_LOCK_JOIN_CONDITION} AND holder.is_granted),
chains(snapshot_id, blocked_pid, root_pid, distance) USING KEY (snapshot_id, blocked_pid, root_pid) AS (
    SELECT snapshot_id, blocked_pid, holder_pid, 1 FROM waits w
    WHERE NOT EXISTS (SELECT 1 FROM waits WHERE snapshot_id = w.snapshot_id AND blocked_pid = w.holder_pid)
    UNION ALL
    SELECT DISTINCT w.snapshot_id, w.blocked_pid, c.root_pid, c.distance + 1
    FROM chains c JOIN waits w ON w.snapshot_id = c.snapshot_id AND w.holder_pid = c.blocked_pid
    ANTI JOIN recurring.chains known
      ON known.snapshot_id = w.snapshot_id AND known.blocked_pid = w.blocked_pid AND known.root_pid = c.root_pid)
SELECT * FROM (SELECT DISTINCT snapshot_id, blocked_pid FROM waits) LEFT JOIN chains USING (snapshot_id, blocked_pid)
"""
