"""Tests for cluster scalability: data skew handling and checkpointing intermediate results to shared storage."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators import joins
from tallyhouse.operators.locks import find_lock_waits
from tallyhouse.plans.changes import row_version_history
from tallyhouse.plans.locks import blocking_pairs
from tallyhouse.plans.query_log import external_table_query
from tallyhouse.workspace import pin, scratch_path, shared_folder
from tests.support import data_dir, plan_of, make_raw_df

# These settings make a few thousand rows behave as billions would under the normal configuration.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.mark.parametrize(
    ("join", "count"),
    [
        (joins.look_up, 30_000),
        (joins.with_match, 20_000),
        (joins.without_match, 10_000),
    ],
)
def test_join_with_own_aggregate_splits_skewed_partition(spark, join, count):
    session = spark.newSession()
    for name, value in SMALL_CLUSTER_CONF.items():
        session.conf.set(name, value)
    skewed_df = session.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    joined_df = join(
        skewed_df, skewed_df.filter("key % 2 = 0").groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == count
    assert "skew=true" in plan_of(joined_df)


def test_intermediate_results_use_checkpoint_dir(spark):
    assert "ReliableCheckpointRDD" in pin(spark.range(3)).rdd.toDebugString().decode()
    assert scratch_path(spark, "a").startswith(spark.sparkContext.getCheckpointDir())
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf = {}
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_small_external_table_is_broadcast_regardless_of_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in plan_of(external_table_query(session, data_dir()))


def test_row_images_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_nodes = plan_of(row_version_history(session, data_dir())).split("\n\n")
    # During deduplication of redelivered messages, the row image appears as a first() aggregate per position.
    image_nodes = [node for node in plan_nodes if "image#" in node or "first#" in node]
    (shuffle,) = [node for node in image_nodes if ") Exchange\n" in node]
    assert "hashpartitioning(partition_id" in shuffle
    assert not [node for node in image_nodes if ") Window\n" in node]


def test_lock_pair_join_runs_last_and_spreads_hot_resource_across_tasks(spark):
    pids = [{"pid": pid} for pid in range(300)]
    locks_df = make_raw_df(
        spark,
        "db_locks",
        pids,
        snapshot_id=1,
        locktype="relation",
        relation_oid=5,
        is_granted=False,
    )
    sessions_df = make_raw_df(
        spark, "db_sessions", pids, snapshot_id=1, datid=1, datname="main"
    )
    pairs_df = find_lock_waits(
        locks_df, sessions_df, make_raw_df(spark, "catalog_relations", []), "main"
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 300 * 299 and max(rows_per_task) < 0.7 * sum(
        rows_per_task
    )

    plan = (
        blocking_pairs(spark, data_dir())
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
    )
    assert (
        "Join Inner" in plan[1]
        and "blocked_pid" in plan[1]
        and "resource_id" in plan[1]
    )
    assert any("dwh_main" in node for node in plan[2:])
