"""Process change data capture (CDC) messages of the form ``{before, after, source: {table, user}, ts_ms}``.

An insert has only an ``after`` image, a delete only a ``before`` image, and an update has both. Images are kept
as untyped string maps because the source table schemas evolve over time.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    map_contains_key,
    map_entries,
    map_keys,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import parse_data_type, evaluate_once, array_or_empty
from tallyhouse.functions.json_reading import with_json_column
from tallyhouse.functions.json_text import (
    string_or_null,
    is_huge_integer,
    deduplicate_map_keys,
    parse_with_schema,
    sorted_entries,
    decode_utf8,
)
from tallyhouse.functions.times import (
    EPOCH,
    MAX_EPOCH_MILLIS,
    from_epoch_millis,
    instant,
)
from tallyhouse.operators.conform import Target, conform
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import with_ordered_group_columns, get_latest_per_key
from tallyhouse.sources.topics import POSITION_COLUMNS
from tallyhouse.workspace import pin

ROW_KEY = ("source_table", "row_id")
EVENT_ORDER = ("ts_ms", "partition_id", "msg_offset")

_ENVELOPE_SCHEMA = """
    before map<string,string>, after map<string,string>, source struct<table: string, user: string>, ts_ms bigint"""


def _parse_envelope(text: Column, id_member: str) -> Column:
    def deduplicate_image_keys(envelope: Column) -> Column:
        return envelope.withField(
            "before", deduplicate_map_keys(envelope.before)
        ).withField("after", deduplicate_map_keys(envelope.after))

    def extract_fields(envelope: Column) -> Column:
        images = {"before": envelope.before, "after": envelope.after}
        ids = {
            name: string_or_null(image[id_member], text, f"$.{name}['{id_member}']")
            for name, image in images.items()
        }
        fields = {
            "source_table": string_or_null(
                envelope.source.table, text, "$.source.table"
            ),
            "row_id": when(envelope.after.isNotNull(), ids["after"]).otherwise(
                ids["before"]
            ),
            "source_user": envelope.source.user,
            "ts_ms": coalesce(
                envelope.ts_ms, when(is_huge_integer(text, "ts_ms"), 2**63 - 1)
            ),
        }
        return when(
            envelope.isNotNull(),
            struct(*(value.alias(name) for name, value in (fields | images).items())),
        )

    return evaluate_once(
        evaluate_once(
            parse_with_schema(text, parse_data_type(_ENVELOPE_SCHEMA), lenient=True),
            deduplicate_image_keys,
        ),
        extract_fields,
    )


@cache
def _make_envelope_parser(id_member: str) -> Callable[[Column], Column]:
    return partial(_parse_envelope, id_member=id_member)


def parse_changes(
    messages: DataFrame, source_table: str | None = None, id_member: str = "id"
) -> DataFrame:
    """Add the parsed envelope fields to each message, optionally filtering to one source table.

    The fields are ``is_object``, ``source_table``, ``source_user``, ``ts_ms``, the ``before`` and ``after`` maps,
    and ``row_id``, the string field ``id_member`` of the latest image. Missing or wrongly typed fields are null, and a
    ``ts_ms`` that overflows 64 bits is clamped to the maximum bigint.
    """
    if source_table is not None:
        # The table name appears verbatim unless escaped, so this pre-filter avoids parsing most other messages.
        text = col("msg_value").cast("string")
        messages = messages.filter(
            text.contains(f'"{source_table}"') | text.contains("\\")
        )
    parsed = with_json_column(
        messages, "envelope", decode_utf8("msg_value"), _make_envelope_parser(id_member)
    )
    changes = parsed.select(
        *messages.columns, col("envelope").isNotNull().alias("is_object"), "envelope.*"
    )
    return (
        changes
        if source_table is None
        else changes.filter(col("source_table") == source_table)
    )


def build_landing_rows(messages: DataFrame) -> DataFrame:
    """Return one row per message with its position, source table, event time and both images as key-value pairs.

    No messages are dropped: missing fields default to ``''``, ``[]`` or the epoch, and a value that is not a JSON
    object is flagged as ``malformed``.
    """
    source_time = from_epoch_millis(when(col("ts_ms") >= 0, col("ts_ms")))
    return parse_changes(messages).select(
        *POSITION_COLUMNS,
        "broker_time",
        coalesce("source_table", lit("")).alias("object_id"),
        array_or_empty(map_entries("after")).alias("data_update"),
        array_or_empty(map_entries("before")).alias("data_delete"),
        coalesce(source_time, instant(EPOCH)).alias("source_time"),
        (col("msg_value").isNotNull() & ~col("is_object")).alias("malformed"),
    )


def with_validation_error(changes: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the reason a parsed change cannot be applied, or null if it is valid."""
    validation_error = (
        when(~col("is_object"), "not a JSON object")
        .when(col("source_table").isNull(), "no source table")
        .when(col("ts_ms").isNull(), "no event time")
        .when(col("row_id").isNull(), "no image with an id")
    )
    return changes.withColumn("problem", validation_error)


def row_events(changes: DataFrame) -> DataFrame:
    """Return parsed changes that have a table, row ID and timestamp. ``image`` is the after image, null for deletes."""
    events = changes.filter(
        "source_table IS NOT NULL AND ts_ms IS NOT NULL AND row_id IS NOT NULL"
    )
    return events.select(*ROW_KEY, *EVENT_ORDER, col("after").alias("image"))


def latest_events(events: DataFrame) -> DataFrame:
    """Return each row's latest event. Deletes are kept as tombstones so late, older events cannot restore the row."""
    return get_latest_per_key(events, ROW_KEY, EVENT_ORDER)


# Selects the rows that exist after applying an event log, with the time of their last change.
LIVE_ROWS_SQL = f"""
    SELECT source_table, row_id,
        timestamp_millis(greatest(-{MAX_EPOCH_MILLIS}, least(ts_ms, {MAX_EPOCH_MILLIS}))) AS changed_at,
        sort_array(map_entries(image)) AS image
    FROM (
        SELECT source_table, row_id, max(ts_ms) AS ts_ms, max_by(image, struct({", ".join(EVENT_ORDER)})) AS image
        FROM {{log}} GROUP BY source_table, row_id)
    WHERE image IS NOT NULL"""


def build_row_versions(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: numbered row versions, each valid from its event until the row's next event.

    Events must come from a single topic, and redeliveries are deduplicated. Events for a skewed row key are
    spread across many tasks. Events are sorted without their images, so the images are shuffled only once.
    """
    events = pin(events)
    position_columns = ["partition_id", "msg_offset"]
    is_version = col("image").isNotNull()
    ordered = with_ordered_group_columns(
        events.select(
            *ROW_KEY, *EVENT_ORDER, is_version.alias("is_version")
        ).distinct(),
        ROW_KEY,
        EVENT_ORDER,
        running_counts={"version_no": col("is_version")},
        next_values={"next_ms": col("ts_ms")},
    )
    versions = events.filter(is_version).dropDuplicates(position_columns)
    return versions.join(
        ordered.select(*position_columns, "version_no", "next_ms"), position_columns
    ).select(
        *ROW_KEY,
        "version_no",
        from_epoch_millis("ts_ms").alias("valid_from"),
        from_epoch_millis("next_ms").alias("valid_to"),
        sorted_entries("image").alias("image"),
    )


def count_column_changes(changes: DataFrame) -> DataFrame:
    """Count, per source table and column, the updates in which the column is present, added, dropped or changed."""
    before, after = col("before"), col("after")

    def classify_change(name: Column) -> Column:
        change_type = (
            when(~map_contains_key(before, name), "added")
            .when(~map_contains_key(after, name), "dropped")
            .when(~before[name].eqNullSafe(after[name]), "changed")
        )
        return struct(name.alias("column_name"), change_type.alias("outcome"))

    # Compare the images before deduplicating redeliveries to avoid shuffling their values.
    outcomes = transform(
        array_union(map_keys(before), map_keys(after)), classify_change
    )
    return (
        changes.filter(
            "source_table IS NOT NULL AND before IS NOT NULL AND after IS NOT NULL"
        )
        .select(*POSITION_COLUMNS, "source_table", outcomes.alias("outcomes"))
        .dropDuplicates(POSITION_COLUMNS)
        .select("source_table", inline("outcomes"))
        .groupBy("source_table", "column_name")
        .agg(
            count("*").alias("updates"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in ("added", "dropped", "changed")
            ),
        )
    )


def extract_typed_after_images(
    changes: DataFrame, mapping: Sequence[Target]
) -> DataFrame:
    """Return a table's after images as typed columns, deduplicated by position. Each ``source`` is an image field."""
    upserts = changes.filter(col("after").isNotNull())
    image_mapping = [
        target._replace(source=col("after")[target.source]) for target in mapping
    ]
    return conform(upserts, image_mapping, keep=POSITION_COLUMNS).dropDuplicates(
        POSITION_COLUMNS
    )


def match_against_cdc_state(
    df: DataFrame, guid_column: str, events: DataFrame, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Look up each row's lowercase ``guid_column`` value in the current state of one table's CDC events.

    ``match_status`` is ``matched``, ``deleted`` or ``unknown``. ``field_mapping`` maps image fields to the
    output columns populated for matched rows.
    """
    selected_fields = struct(
        *(col("image")[field].alias(name) for field, name in field_mapping.items())
    )
    projected_events = events.select(
        lower("row_id").alias(guid_column),
        *EVENT_ORDER,
        when(col("image").isNull(), "deleted")
        .otherwise("matched")
        .alias("match_status"),
        selected_fields.alias("_members"),
    )
    joined = look_up(
        df,
        get_latest_per_key(projected_events, [guid_column], EVENT_ORDER),
        [guid_column],
    )
    return joined.fillna("unknown", ["match_status"]).select(
        *df.columns, "match_status", "_members.*"
    )
