"""Serialize rows to topic messages, publish them, and audit consumed messages."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    to_json,
    try_variant_get,
    uuid,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tallyhouse.errors import DeliveryError
from tallyhouse.functions.casts import strict_cast
from tallyhouse.functions.columns import (
    column,
    parse_data_type,
    create_local_df,
    quoted,
)
from tallyhouse.functions.json_reading import with_json_column
from tallyhouse.functions.json_text import (
    from_document,
    get_integer,
    is_object,
    get_string,
    decode_utf8,
)
from tallyhouse.functions.times import (
    instant,
    format_local_time,
    parse_instant,
    format_utc_time,
    to_local_timestamp,
)
from tallyhouse.sources.tables import StoredTable
from tallyhouse.sources.topics import (
    POSITION_COLUMNS,
    SEND_ORDER,
    SeekableTopics,
    TopicSink,
)

# Separator and null placeholder for composite message keys.
KEY_SEPARATOR = ";"
NULL_KEY_PART = "None"

_TOPIC_NAME_PATTERN = r"^[A-Za-z0-9._-]{1,249}\z"

# Offsets are compared in blocks of 2**16, which bounds the number of rows in each window partition.
_OFFSET_BLOCK_BITS = 16


@dataclass(frozen=True)
class MessageLayout:
    """Configuration for serializing a row to a message.

    ``value`` and ``headers`` map column names to JSON field and header names. Without ``key`` columns, every
    message gets a random UUID key. ``topic`` is a fixed name or an expression that routes each row.
    ``whole_seconds`` is for consumers that expect payload timestamps without fractional seconds or an offset.
    Messages with the same key reach the sink in ascending order of the ``order`` columns, with nulls first.
    """

    topic: str | Column
    value: Mapping[str, str]
    key: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)
    whole_seconds: bool = False
    order: Sequence[str] = ()


class JsonField(NamedTuple):
    """A column extracted from a message's JSON value at ``path``, such as ``$.source.table``."""

    name: str
    path: str
    kind: DataType | str = "string"


class DeliveryResult(NamedTuple):
    """Counts of sent and dead-lettered messages."""

    sent: int
    failed: int


def to_messages(df: DataFrame, layout: MessageLayout) -> DataFrame:
    """Serialize each row to a message whose value is a UTF-8 JSON object.

    Null fields are included, decimals become strings so that consumers do not parse them as floats, and timestamps
    become UTC strings. NaN and infinity become null because JSON cannot represent them.
    """
    dtypes = {field.name: field.dataType for field in df.schema}

    def to_string(name: str) -> Column:
        if isinstance(dtypes[name], BinaryType):
            return F.hex(column(name))
        return (
            to_local_timestamp(name)
            if isinstance(dtypes[name], TimestampType)
            else column(name)
        ).cast("string")

    def to_json_value(name: str) -> Column:
        if isinstance(dtypes[name], TimestampType):
            return (
                format_local_time(name)
                if layout.whole_seconds
                else format_utc_time(name)
            )
        if isinstance(dtypes[name], DoubleType | FloatType):
            return when(F.abs(column(name)) < math.inf, column(name))
        needs_string = isinstance(
            dtypes[name], DecimalType | BinaryType | TimestampNTZType
        )
        return to_string(name) if needs_string else column(name)

    key_parts = [coalesce(to_string(name), lit(NULL_KEY_PART)) for name in layout.key]
    payload = struct(
        *(
            to_json_value(name).alias(json_name)
            for name, json_name in layout.value.items()
        )
    )
    headers = (
        struct(lit(header), to_string(name)) for name, header in layout.headers.items()
    )
    return df.select(
        lit(layout.topic).alias("topic"),
        (concat_ws(KEY_SEPARATOR, *key_parts) if key_parts else uuid())
        .cast("binary")
        .alias("msg_key"),
        to_json(payload, {"ignoreNullFields": "false", "timeZone": "UTC"})
        .cast("binary")
        .alias("msg_value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
        *(
            [struct(*map(quoted, layout.order)).alias(SEND_ORDER)]
            if layout.order
            else []
        ),
    )


def publish(
    messages: DataFrame,
    sink: TopicSink,
    dead_letter_table: StoredTable | None = None,
    max_bytes: int | None = None,
) -> DeliveryResult:
    """Publish each message to its topic with at-least-once delivery.

    Messages a broker would reject, for an invalid topic name or a value larger than ``max_bytes``, are appended
    to ``dead_letter_table`` with the reason. Without that table, they raise :class:`DeliveryError` before
    anything is sent. A sink failure during sending also raises :class:`DeliveryError`.
    """
    reason = when(
        ~col("topic").rlike(_TOPIC_NAME_PATTERN).eqNullSafe(True), "invalid topic name"
    )
    if max_bytes:
        reason = reason.when(
            length("msg_value") > max_bytes, f"value above {max_bytes} bytes"
        )
    rejected_df = (
        messages.drop(SEND_ORDER)
        .withColumn("problem", reason)
        .filter(reason.isNotNull())
    )
    num_failed = 0
    if not rejected_df.isEmpty():
        if dead_letter_table is None:
            raise DeliveryError(
                f"{rejected_df.count()} messages cannot be delivered: {rejected_df.first().problem}"
            )
        num_failed = dead_letter_table.create(rejected_df.schema).append(rejected_df)
    try:
        return DeliveryResult(
            sink.send(messages.filter(reason.isNull()) if num_failed else messages),
            num_failed,
        )
    except (Py4JJavaError, PySparkException) as error:
        raise DeliveryError(
            "the sink failed; publish again to deliver the remaining messages"
        ) from error


def publish_new_rows(
    df: DataFrame,
    time_col: str,
    layout: MessageLayout,
    sink: TopicSink,
    as_of: datetime,
    since: datetime | None = None,
    default_lookback: timedelta = timedelta(days=2),
    dead_letter_table: StoredTable | None = None,
) -> DeliveryResult:
    """Publish the rows whose ``time_col`` is after the topic's last message and at or before ``as_of``.

    Messages use ``as_of`` as their broker timestamp, which serves as the watermark for the next run. For an empty
    topic, the run starts at ``as_of - default_lookback``. A failed run may already have advanced the watermark by
    delivering some messages, so retry it with its original start time as ``since``.
    """
    if not isinstance(layout.topic, str):
        raise ValueError("new rows are published to one fixed topic")
    watermark = since or sink.last_time(layout.topic) or as_of - default_lookback
    new_df = df.filter(
        (column(time_col) > instant(watermark)) & (column(time_col) <= instant(as_of))
    )
    try:
        return publish(
            to_messages(new_df, layout).withColumn("broker_time", instant(as_of)),
            sink,
            dead_letter_table,
        )
    except DeliveryError as error:
        raise DeliveryError(
            f"{error} (the run started from {watermark.isoformat()})"
        ) from error


def _extract_json_field(document: Column, json_field: JsonField) -> Column:
    match dtype := parse_data_type(json_field.kind):
        case StringType():
            return get_string(document, json_field.path)
        case TimestampType():
            return parse_instant(get_string(document, json_field.path))
        case IntegralType():
            return get_integer(document, json_field.path).try_cast(dtype)
        case ArrayType() | MapType() | StructType() | VariantType():
            return try_variant_get(document, json_field.path, dtype.simpleString())
        case _:
            return strict_cast(
                try_variant_get(document, json_field.path, "string"), dtype
            )


def parse_values(messages: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Return each message's position, parse ``status`` and requested fields, without dropping or failing on any.

    The status is ``empty`` for a null value, ``malformed`` for anything but a JSON object, and ``ok`` otherwise.
    Fields that are missing or have the wrong type are null.
    """

    def extract_fields(document: Column) -> Column:
        values = (
            _extract_json_field(document, spec).alias(spec.name) for spec in fields
        )
        return when(is_object(document), struct(lit("ok").alias("status"), *values))

    parsed_df = with_json_column(
        messages, "members", decode_utf8("msg_value"), from_document(extract_fields)
    )
    status = coalesce(
        "members.status",
        when(col("msg_value").isNull(), "empty").otherwise("malformed"),
    )
    return parsed_df.select(
        *POSITION_COLUMNS,
        status.alias("status"),
        *(f"members.{quoted(spec.name)}" for spec in fields),
    )


def get_latest_message_times(
    topics: SeekableTopics,
    as_of: datetime,
    expected_topics: Sequence[str] = (),
    default_lookback: timedelta = timedelta(days=2),
) -> DataFrame:
    """Return each topic's incremental load watermark: the latest timestamp among its partitions' last messages.

    Only the tail of each partition is read. An expected topic with no messages gets ``as_of - default_lookback`` and
    is flagged with ``is_fallback``.
    """
    tails_df = topics.ends()
    expected_df = create_local_df(
        tails_df.sparkSession, [(topic,) for topic in expected_topics], "topic string"
    )
    max_time = F.max("last_time")
    return (
        tails_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            coalesce(max_time, instant(as_of - default_lookback)).alias("latest_time"),
            max_time.isNull().alias("is_fallback"),
        )
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Count missing, redelivered, null-valued and out-of-order messages per topic partition.

    Each message is compared with its predecessor within a block of offsets, and each block's first message
    with the last of the previous block, so no task sorts an entire topic partition.
    """
    partition_key = ["topic", "partition_id"]
    offset_stats = messages.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("deliveries"),
        F.min("broker_time").alias("time"),
        bool_and(col("msg_value").isNull()).alias("is_null"),
    )
    block_window = Window.partitionBy(*partition_key, "block").orderBy("msg_offset")
    block_stats = (
        offset_stats.withColumn("block", shiftright("msg_offset", _OFFSET_BLOCK_BITS))
        .withColumn("steps_back", col("time") < lag("time").over(block_window))
        .groupBy(*partition_key, "block")
        .agg(
            count("*").alias("messages"),
            F.sum("deliveries").alias("deliveries"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            min_by("time", "msg_offset").alias("first_time"),
            max_by("time", "msg_offset").alias("last_time"),
            count_if("is_null").alias("null_values"),
            count_if("steps_back").alias("out_of_order"),
        )
    )
    partition_window = Window.partitionBy(*partition_key).orderBy("block")
    return (
        block_stats.withColumn(
            "steps_back", col("first_time") < lag("last_time").over(partition_window)
        )
        .groupBy(*partition_key)
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum("deliveries") - F.sum("messages")).alias("redelivered"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (
                F.max("last_offset") - F.min("first_offset") - (F.sum("messages") - 1)
            ).alias("missing_offsets"),
            F.sum("null_values").alias("null_values"),
            (F.sum("out_of_order") + count_if("steps_back")).alias("out_of_order"),
        )
    )
