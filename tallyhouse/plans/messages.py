"""Reading, publishing, archiving and auditing the broker's topics."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tallyhouse.operators.messages import (
    MessageLayout,
    get_latest_message_times,
    compute_partition_health,
    publish,
    publish_new_rows,
    to_messages,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.query_log import FAILED, REJECTED, is_event
from tallyhouse.operators.readers import replay_messages
from tallyhouse.operators.runs import RUN_FIELDS, get_latest_runs, parse_runs
from tallyhouse.operators.shapes import profile_paths
from tallyhouse.plans.settings import (
    AS_OF,
    PRICE_TOPIC,
    RUN_TOPIC,
    new_scratch_table,
    topics,
)
from tallyhouse.sources.raw_tables import read_table
from tallyhouse.sources.stored_topics import StoredTopics
from tallyhouse.sources.topics import POSITION_COLUMNS, TableSink
from tallyhouse.streaming.topics import archive_messages, drain_topic

logger = logging.getLogger(__name__)

DOCUMENTS_CTE = """
texts AS (SELECT *, try(decode(msg_value)) AS body FROM topic_messages),
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{]') THEN body END AS doc FROM texts)
"""


def json_string_sql(json_col: str, path: str) -> str:
    """Build a DuckDB expression that extracts a JSON field, or NULL if the field is not a string."""
    return f"CASE WHEN json_type({json_col}, '{path}') = 'VARCHAR' THEN json_extract_string({json_col}, '{path}') END"


def topic_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume scheduler run messages into a table until the topic is idle, then return the table's rows."""
    runs_table = new_scratch_table(spark, "runs")
    drain_topic(topics(spark, data_dir), RUN_TOPIC, "warehouse", RUN_FIELDS, runs_table)
    return runs_table.read().drop("topic")


TOPIC_DRAIN_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT partition_id, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'empty' WHEN doc IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       {json_string_sql("doc", "$.job")} AS job, {json_string_sql("doc", "$.run_id")} AS run_id,
       try_cast({json_string_sql("doc", "$.execution_date")} AS TIMESTAMPTZ) AS execution_date,
       try_cast({json_string_sql("doc", "$.start_date")} AS TIMESTAMPTZ) AS start_date,
       {json_string_sql("doc", "$.state")} AS run_state
FROM documents WHERE topic = 'scheduler.runs'
"""


def last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled job's most recently started run and its logical date."""
    return get_latest_runs(parse_runs(topics(spark, data_dir).read(RUN_TOPIC)))


LAST_RUN_SQL = f"""
SELECT job, run_id, start_date, execution_date,
       max(execution_date) OVER (PARTITION BY job) AS newest_execution_date
FROM ({TOPIC_DRAIN_SQL})
WHERE job IS NOT NULL AND run_id IS NOT NULL AND execution_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job ORDER BY start_date DESC NULLS LAST, execution_date DESC, run_id DESC) = 1
"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected and failed queries to separate topics and return the decoded messages."""
    layout = MessageLayout(
        topic=when(is_event(REJECTED), "queries.rejected").otherwise("queries.failed"),
        value={
            "query_id": "id",
            "user_name": "account",
            "event_time": "happened",
            "exception_code": "code",
            "query_text": "statement",
        },
        headers={"hostname": "node"},
        whole_seconds=True,
    )
    failures = read_table(spark, data_dir, "query_log").filter(
        is_event(REJECTED, FAILED)
    )
    outbox = new_scratch_table(spark, "outbox")
    report = publish(
        to_messages(failures, layout),
        TableSink(outbox),
        new_scratch_table(spark, "undelivered"),
    )
    logger.info("failure notices: %s", report)
    value_schema = (
        "id string, account string, happened string, code int, statement string"
    )
    return outbox.read().selectExpr(
        "string(msg_key) AS msg_key",
        "topic",
        "string(map_from_entries(headers).node) AS node",
        f"inline(array(from_json(string(msg_value), '{value_schema}')))",
    )


FAILURE_NOTICES_WITHOUT_KEYS_SQL = """
SELECT if(event_type = 3, 'queries.rejected', 'queries.failed') AS topic, hostname AS node, query_id AS id,
       user_name AS account, strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS happened,
       exception_code AS code, query_text AS statement
FROM query_log WHERE event_type IN (3, 4)
"""


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metric samples in three incremental runs, rerun the last one, and return the decoded messages."""
    fields = {"sample_time": "sampled", "sample_value": "reading"}
    keys = ["host", "metric_name", "cpu", "cpu_mode"]
    layout = MessageLayout("metrics.samples", fields, keys)
    outbox = new_scratch_table(spark, "outbox")
    samples = read_table(spark, data_dir, "metric_samples")
    for minutes in (4, 2, 0, 0):
        as_of = AS_OF - timedelta(minutes=minutes)
        report = publish_new_rows(
            samples, "sample_time", layout, TableSink(outbox), as_of
        )
        logger.info("samples up to %s: %s", as_of, report)
    return outbox.read().selectExpr(
        "topic",
        "string(msg_key) AS msg_key",
        "broker_time",
        "inline(array(from_json(string(msg_value), 'sampled string, reading double')))",
    )


INCREMENTAL_PUBLISH_SQL = """
WITH runs(broker_time) AS (VALUES
    (TIMESTAMPTZ '2024-05-31 23:56:00+00'), (TIMESTAMPTZ '2024-05-31 23:58:00+00'),
    (TIMESTAMPTZ '2024-06-01 00:00:00+00'))
SELECT 'metrics.samples' AS topic,
       array_to_string([coalesce(part, 'None') FOR part IN [host, metric_name, cpu, cpu_mode]], ';') AS msg_key,
       broker_time,
       replace(strftime(timezone('UTC', sample_time), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS sampled,
       if(isfinite(sample_value), sample_value, NULL) AS reading
FROM metric_samples ASOF JOIN runs ON sample_time <= broker_time
WHERE sample_time > TIMESTAMPTZ '2024-05-29 23:56:00+00'
"""


def ordered_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the query log in two batches, in event-time order per user, and number each user's messages by offset."""
    fields = {"event_time": "happened", "query_id": "id", "event_type": "phase"}
    layout = MessageLayout(
        "queries.activity",
        fields,
        ["user_name"],
        whole_seconds=True,
        order=list(fields),
    )
    query_log = read_table(spark, data_dir, "query_log")
    sink = StoredTopics(new_scratch_table(spark, "topics"))
    is_before_cutoff = expr("event_time < timestamp'2024-05-01 00:00:00Z'")
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        report = publish(
            to_messages(query_log.filter(predicate), layout),
            sink,
            new_scratch_table(spark, "undelivered"),
        )
        logger.info("query activity: %s", report)
    messages = sink.read(layout.topic).selectExpr(
        "string(msg_key) AS msg_key",
        "partition_id",
        "msg_offset",
        "inline(array(from_json(string(msg_value), 'happened string, id string, phase int')))",
    )
    numbered_messages = with_row_number(
        messages, ["msg_key"], ["msg_offset"], "key_position"
    )
    return numbered_messages.select("msg_key", "key_position", *messages.columns[1:])


ACTIVITY_WITHOUT_OFFSETS_SQL = """
SELECT user_name AS msg_key,
       row_number() OVER (PARTITION BY user_name ORDER BY event_time, query_id, event_type) AS key_position,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS happened, query_id AS id,
       event_type::INTEGER AS phase
FROM query_log
"""


def topic_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start timestamp for each topic's next incremental load."""
    return get_latest_message_times(topics(spark, data_dir), AS_OF, [PRICE_TOPIC])


TOPIC_LATEST_TIME_SQL = """
SELECT topic, max(last_time) AS latest_time, false AS is_fallback
FROM (SELECT topic, arg_max(broker_time, msg_offset) AS last_time FROM topic_messages GROUP BY topic, partition_id)
GROUP BY topic
UNION ALL
SELECT 'prices.changes', TIMESTAMPTZ '2024-05-30 00:00:00+00', true
WHERE 'prices.changes' NOT IN (SELECT topic FROM topic_messages)
"""


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every partition from its first message of the last day, as if a consumer were rewound by one day."""
    return replay_messages(topics(spark, data_dir), AS_OF - timedelta(days=1)).drop(
        "headers"
    )


TOPIC_REPLAY_SQL = """
SELECT topic, partition_id, msg_offset, broker_time, msg_key, msg_value FROM topic_messages
QUALIFY max(broker_time) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
    >= TIMESTAMPTZ '2024-05-31 00:00:00+00'
"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, redelivered, null-valued and out-of-order messages per topic partition."""
    return compute_partition_health(topics(spark, data_dir).read())


TOPIC_HEALTH_SQL = """
WITH offsets AS (
    SELECT topic, partition_id, msg_offset, broker_time, msg_value IS NULL AS is_null, count(*) AS deliveries
    FROM topic_messages GROUP BY ALL),
ordered AS (
    SELECT *, lag(broker_time) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS time_before
    FROM offsets)
SELECT topic, partition_id, count(*) AS messages, (sum(deliveries) - count(*))::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (is_null) AS null_values, count(*) FILTER (broker_time < time_before) AS out_of_order
FROM ordered GROUP BY topic, partition_id
"""


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into a deduplicated archive table and return its rows."""
    archive_table = new_scratch_table(spark, "archive")
    archive_messages(topics(spark, data_dir), archive_table)
    return archive_table.read().select(
        *POSITION_COLUMNS, "broker_time", "msg_key", "msg_value"
    )


STREAM_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset, broker_time, msg_key, msg_value FROM topic_messages
"""


def message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in each topic to help detect producers with inconsistent schemas."""
    return profile_paths(topics(spark, data_dir).read(), "msg_value", ["topic"]).drop(
        "steps"
    )


MESSAGE_SHAPES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS delivery, topic, try(decode(msg_value)) AS body,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM topic_messages WHERE msg_value IS NOT NULL),
found AS (
    SELECT delivery, topic, regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') AS path,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction' WHEN 'BIGINT' THEN 'integer'
                          WHEN 'UBIGINT' THEN 'integer' ELSE lower(node.type) END AS kind
    FROM texts, json_tree(doc) AS node
    UNION ALL SELECT delivery, topic, '$', 'malformed' FROM texts WHERE doc IS NULL)
SELECT topic, path, kind, count(DISTINCT delivery) AS documents, count(*) AS occurrences FROM found GROUP BY ALL
"""
