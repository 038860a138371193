"""Jobs for day-to-day data warehouse operations.

Specify a table as a path, <schema>.<table>, or <jdbc url>#<table>[#<read partition column>]. Specify topics as
kafka://<servers>, topics:<path>, or a path. Dates and times are ISO 8601, in UTC unless they include an offset.
Streams stop when their source is idle, unless --every sets a trigger interval such as '2 minutes'.
"""

import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.columns import parse_data_type, quoted
from tallyhouse.functions.times import today
from tallyhouse.operators import (
    access,
    buckets,
    calendars,
    catalog,
    compaction,
    directory,
    drift,
    exports,
    folder_loads,
    history,
    lineage,
    loading,
    messages,
    metrics,
    prompts,
    readers,
    reconciliation,
    retention,
    reviews,
    shapes,
    snapshots,
    views,
)
from tallyhouse.operators.flatten import flatten_documents, flatten_schemaless_documents
from tallyhouse.operators.statements import run_statement
from tallyhouse.plans import get_query_registry
from tallyhouse.sources.addresses import (
    resolve_database,
    resolve_readable_table,
    resolve_seekable_topics,
    resolve_topic_sink,
    resolve_topic_source,
    resolve_writable_table,
)
from tallyhouse.sources.baselines import Baseline
from tallyhouse.sources.file_streams import stream_parquet
from tallyhouse.sources.journals import list_committed_journals
from tallyhouse.sources.named_tables import Catalog, swap_table_names
from tallyhouse.sources.raw_tables import SCHEMAS
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming import changes as change_streams
from tallyhouse.streaming import metrics as metric_streams
from tallyhouse.streaming import query_log as log_streams
from tallyhouse.streaming import topics as topic_streams


def _read_table(spark: SparkSession, address: str) -> DataFrame:
    return resolve_readable_table(spark, address).read()


def _pairs(items: Sequence[str]) -> dict[str, str]:
    """Parse ``name=value`` items into a dict. A bare name maps to itself."""
    return dict(item.split("=", 1) if "=" in item else (item, item) for item in items)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a directory of raw tables."""
    registry = get_query_registry()
    if name not in registry:
        raise TallyhouseError(
            f"there is no query {name!r}; choose from {', '.join(sorted(registry))}"
        )
    return registry[name](spark, data_dir)


def sql(
    spark: SparkSession,
    statement: str,
    tables: Sequence[str] = (),
    values: Sequence[str] = (),
    refuse_empty: bool = False,
) -> DataFrame:
    """Run Spark SQL over name=table pairs, binding name=value pairs to its :name parameters."""
    table_dfs = {
        name: _read_table(spark, address) for name, address in _pairs(tables).items()
    }
    return run_statement(spark, statement, _pairs(values), table_dfs, refuse_empty)


def status(spark: SparkSession, table: str):
    """Report whether a table is populated, empty or missing."""
    return loading.get_table_status(resolve_readable_table(spark, table))


def statuses(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Report whether each of the given tables is populated, empty or missing."""
    resolved_tables = (resolve_readable_table(spark, address) for address in tables)
    return loading.build_status_report(
        spark, {table.name: table for table in resolved_tables}
    )


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Show a stored table's columns with their layout, defaults, comments and null counts."""
    return loading.describe_table(StoredTable(spark, table))


def profile(spark: SparkSession, table: str) -> DataFrame:
    """Show column types and null counts for any table, for example to inspect an inferred schema."""
    return loading.profile_columns(_read_table(spark, table))


def migrate(
    spark: SparkSession, source: str, destination: str, tables: Sequence[str]
) -> DataFrame:
    """Recreate stored tables in another directory, including their data and full definitions."""
    return loading.migrate_tables(spark, source, destination, tables)


def transfer(
    spark: SparkSession,
    source: str,
    target: str,
    depth_column: str | None = None,
    depth_months: int = 3,
    as_of: date | None = None,
    verify: bool = False,
):
    """Recreate a table at the target, in full or for a lookback window, and optionally verify the copy."""
    lookback = (
        loading.LookbackWindow(depth_column, depth_months) if depth_column else None
    )
    return loading.transfer_table(
        resolve_readable_table(spark, source),
        resolve_writable_table(spark, target),
        lookback,
        as_of,
        verify,
    )


def reconcile(spark: SparkSession, source: str, copy: str) -> DataFrame:
    """List the rows whose occurrence counts differ between a table and its copy."""
    return reconciliation.find_unmatched_rows(
        _read_table(spark, source), _read_table(spark, copy)
    )


def create_and_load(
    spark: SparkSession,
    source: str,
    target: str,
    sort_by: Sequence[str] = (),
    partition_by: str | None = None,
):
    """Append a batch to a stored or named table, creating it from the batch's schema if it does not exist."""
    return loading.create_and_load(
        resolve_writable_table(spark, target),
        _read_table(spark, source),
        sort_by,
        partition_by,
    )


def append(
    spark: SparkSession,
    source: str,
    target: str,
    by: Literal["name", "position"] = "name",
    null_as_default: bool = True,
    columns: Sequence[str] = (),
):
    """Append a batch, or selected columns of it, to an existing table. Omitted columns get their defaults."""
    batch_df = _read_table(spark, source).select(list(map(quoted, columns)) or "*")
    return loading.append_batch(
        resolve_writable_table(spark, target), batch_df, by, null_as_default
    )


def reload(
    spark: SparkSession,
    source: str,
    target: str,
    by: Literal["name", "position"] = "name",
):
    """Overwrite a table's rows with a batch, unless the batch is empty."""
    return loading.reload_table(
        resolve_writable_table(spark, target), _read_table(spark, source), by
    )


def truncate(spark: SparkSession, table: str):
    """Remove all rows from a table, keeping its definition."""
    resolve_writable_table(spark, table).truncate()


def swap(spark: SparkSession, candidate: str, live: str, checks: Sequence[str] = ()):
    """Publish a candidate as a table's new version if it is non-empty and every row passes the SQL checks."""
    validators = {
        check: lambda df, check=check: df.filter(f"({check}) IS NOT TRUE").isEmpty()
        for check in checks
    }
    return loading.stage_and_swap(
        StoredTable(spark, live), _read_table(spark, candidate), validators
    )


def swap_back(spark: SparkSession, table: str):
    """Swap a stored table's live version with the one replaced by its last swap, reload or truncation."""
    StoredTable(spark, table).swap_back()


def exchange(
    spark: SparkSession,
    first: str,
    second: str,
    first_schema: str | None = None,
    second_schema: str | None = None,
):
    """Swap the names of two tables, each given as <schema>.<table> or with a separate schema option."""
    swap_table_names(
        Catalog(spark).table(first, first_schema),
        Catalog(spark).table(second, second_schema),
    )


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    comment: str | None = None,
    materialized: bool = False,
):
    """Create the view <schema>.<name>, optionally materializing its rows."""
    views.create_view(Catalog(spark), name, query, comment, materialized)


def redefine_view(spark: SparkSession, name: str, query: str | None = None):
    """Redefine or refresh a view and recreate its dependent views, as an all-or-nothing operation."""
    return "\n".join(views.redefine_view(Catalog(spark), name, query))


def settle(spark: SparkSession, finish: bool):
    """Complete or roll back a table exchange or view redefinition that was interrupted by a crash."""
    return "\n".join(Catalog(spark).settle(finish))


def retired_tables(spark: SparkSession):
    """List the catalog's backing tables that are no longer referenced by any name and are eligible for cleanup."""
    return "\n".join(Catalog(spark).retired_tables())


def copy_partitions(
    spark: SparkSession, source: str, target: str, truncate: bool = True
):
    """Copy all partitions of one stored table into another."""
    return loading.copy_partitions(
        StoredTable(spark, source), StoredTable(spark, target), truncate
    )


def delete(spark: SparkSession, table: str, where: str):
    """Delete rows matching a SQL predicate from a stored table, unless that would leave it empty."""
    return retention.guarded_delete(StoredTable(spark, table), expr(where))


def expire(
    spark: SparkSession,
    table: str,
    since: str,
    months: int = 0,
    days: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete a stored table's expired rows, using a TTL in months and days measured from a time column."""
    return retention.expire_rows(
        StoredTable(spark, table), since, as_of or datetime.now(UTC), months, days
    )


def compact(
    spark: SparkSession,
    table: str,
    min_loads: int = 1,
    target_bytes: int = compaction.TARGET_BYTES,
):
    """Compact the small files that frequent appends leave in a stored table."""
    return compaction.compact(StoredTable(spark, table), min_loads, target_bytes)


def cluster(
    spark: SparkSession,
    table: str,
    sort_by: Sequence[str],
    files: int | None = None,
    target_bytes: int = compaction.TARGET_BYTES,
):
    """Rewrite a stored table with a new sort key, into files with non-overlapping key ranges."""
    return compaction.cluster(StoredTable(spark, table), sort_by, files, target_bytes)


def retired_folders(spark: SparkSession, table: str, keep_versions: int = 2):
    """List a stored table's directories that are eligible for storage cleanup."""
    stored_table = StoredTable(spark, table)
    return "\n".join(
        [
            *stored_table.retired_folders(keep_versions),
            *list_committed_journals(stored_table),
        ]
    )


def extract(
    spark: SparkSession,
    url: str,
    query: str,
    target: str,
    values: Sequence[str] = (),
    split_by: str | None = None,
):
    """Load the result of a database query into a stored table, converting binary ids to GUIDs."""
    return loading.extract_and_load(
        resolve_database(spark, url),
        query,
        _pairs(values),
        StoredTable(spark, target),
        split_by,
    )


def write_back(
    spark: SparkSession,
    source: str,
    url: str,
    table: str,
    mode: Literal["append", "reload"] = "append",
):
    """Write a table to a database, creating the target if it does not exist."""
    return loading.write_back(
        resolve_database(spark, url).table(table), _read_table(spark, source), mode
    )


def load_files(
    spark: SparkSession,
    folder: str,
    file_type: Literal["csv", "xlsx"],
    target: str,
    quarantine: str,
    prefix: str = "",
    schema: str | None = None,
    only_new: bool = False,
    min_share: float = 1.0,
):
    """Load a directory of CSV files or workbooks into a typed table, inferring the schema if none is given."""
    loader = (
        folder_loads.load_csv_folder
        if file_type == "csv"
        else folder_loads.load_workbook_folder
    )
    tables = StoredTable(spark, target), StoredTable(spark, quarantine)
    return loader(folder, prefix, schema, *tables, only_new, min_share)


def export(
    spark: SparkSession,
    table: str,
    folder: str,
    file_type: str,
    group_by: Sequence[str] = (),
):
    """Export a table as csv files, or as one xlsx workbook per group."""
    return exports.export_table(_read_table(spark, table), folder, file_type, group_by)


def sync_bucket(
    spark: SparkSession, source: str, target: str, prefix: str = ""
) -> DataFrame:
    """Copy new and changed objects from one bucket to another."""
    return buckets.sync_bucket(spark, source, target, prefix)


def inventory(
    spark: SparkSession,
    bucket: str,
    prefix: str = "",
    page_size: int = buckets.PAGE_SIZE,
) -> DataFrame:
    """Count the objects and bytes under each directory of a bucket, without downloading any objects."""
    return buckets.build_bucket_inventory(spark, bucket, prefix, page_size)


def flatten(
    spark: SparkSession,
    table: str,
    column: str,
    keep: Sequence[str] = (),
    shape: str | None = None,
    separator: str = ".",
    quarantine: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Flatten a JSON column into columns using a declared or inferred schema, or else into paths and values."""
    if shape is None and infer:
        shape = shapes.infer_json_schema(_read_table(spark, table), column)
    if shape is None:
        flattened = flatten_schemaless_documents(
            _read_table(spark, table), column, keep, separator
        )
    else:
        flattened = flatten_documents(
            _read_table(spark, table),
            column,
            shape,
            keep,
            separator,
            parse_once=bool(quarantine),
        )
    if quarantine:
        StoredTable(spark, quarantine).recreate(flattened.misfits)
    return flattened.rows


def profile_json(
    spark: SparkSession, table: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the paths in a JSON column and the value types found at each path."""
    return shapes.profile_paths(_read_table(spark, table), column, by)


def diff(
    spark: SparkSession,
    current: str,
    new: str,
    key: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Compute the change set between two snapshots."""
    return snapshots.diff_snapshots(
        _read_table(spark, current), _read_table(spark, new), key, compared
    )


def log_changes(
    spark: SparkSession,
    snapshot: str,
    taken_at: datetime,
    baseline: str,
    key: Sequence[str],
    compared: Sequence[str],
    log: str,
    identity: str | None = None,
):
    """Log the changes between the stored baseline and a snapshot, then make the snapshot the new baseline.

    Logs deletes and upserts or, given an identity column, the keys that were created, dropped, recreated or altered.
    """
    compare = (
        drift.make_lifecycle_comparison(identity, compared)
        if identity
        else drift.change_set(compared)
    )
    baseline_and_log = Baseline(spark, baseline), StoredTable(spark, log)
    return drift.log_changes(
        _read_table(spark, snapshot), taken_at, key, compare, *baseline_and_log
    )


def merge(
    spark: SparkSession,
    changes: str,
    target: str,
    key: Sequence[str],
    action_column: str | None = None,
):
    """Apply a change set to a stored table."""
    return snapshots.merge_changes(
        StoredTable(spark, target), _read_table(spark, changes), key, action_column
    )


def publish_diff(
    spark: SparkSession,
    current: str,
    new: str,
    key: Sequence[str],
    compared: Sequence[str],
    sink: str,
    topic: str,
    members: Sequence[str],
    headers: Sequence[str] = ("operation",),
):
    """Publish the change set between two snapshots; members and headers are column=name pairs."""
    layout = messages.MessageLayout(topic, _pairs(members), key, _pairs(headers))
    snapshot_dfs = _read_table(spark, current), _read_table(spark, new)
    return snapshots.publish_diff(
        *snapshot_dfs, key, compared, layout, resolve_topic_sink(spark, sink)
    )


def publish(
    spark: SparkSession,
    table: str,
    sink: str,
    topic: str,
    members: Sequence[str],
    key: Sequence[str] = (),
    headers: Sequence[str] = (),
    order: Sequence[str] = (),
):
    """Publish a table's rows as JSON messages in a given per-key order; members and headers are column=name pairs."""
    layout = messages.MessageLayout(
        topic, _pairs(members), key, _pairs(headers), order=order
    )
    return messages.publish(
        messages.to_messages(_read_table(spark, table), layout),
        resolve_topic_sink(spark, sink),
    )


def publish_new(
    spark: SparkSession,
    table: str,
    time: str,
    sink: str,
    topic: str,
    members: Sequence[str],
    key: Sequence[str] = (),
    as_of: datetime | None = None,
    since: datetime | None = None,
):
    """Publish rows whose time column is later than the topic's latest message; members are column=name pairs."""
    layout = messages.MessageLayout(topic, _pairs(members), key)
    df = _read_table(spark, table)
    return messages.publish_new_rows(
        df,
        time,
        layout,
        resolve_topic_sink(spark, sink),
        as_of or datetime.now(UTC),
        since,
    )


def latest_times(
    spark: SparkSession,
    source: str,
    expected: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Find each topic's latest message timestamp. An index table avoids rescanning message files."""
    return messages.get_latest_message_times(
        resolve_seekable_topics(spark, source, index), datetime.now(UTC), expected
    )


def commit_positions(spark: SparkSession, positions: str, group: str, read: str):
    """Commit a consumer group's offsets from a table of consumed messages, such as its drain target."""
    return readers.commit_positions(
        StoredTable(spark, positions), group, _read_table(spark, read)
    )


def lag(
    spark: SparkSession,
    source: str,
    positions: str,
    groups: Sequence[str],
    topics: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Show consumer group lag for every topic partition."""
    return readers.compute_consumer_lag(
        resolve_seekable_topics(spark, source, index),
        _read_table(spark, positions),
        groups,
        topics,
    )


def move_group(
    spark: SparkSession,
    source: str,
    positions: str,
    group: str,
    to: datetime,
    topic: str | None = None,
    index: str | None = None,
):
    """Reset a consumer group's offsets to an earlier or later timestamp for its next catch-up."""
    readers.move_group(
        resolve_seekable_topics(spark, source, index),
        StoredTable(spark, positions),
        group,
        to,
        topic,
    )


def catch_up(
    spark: SparkSession,
    source: str,
    positions: str,
    group: str,
    target: str,
    topic: str | None = None,
    index: str | None = None,
):
    """Append a consumer group's unread messages to a table and commit the new offsets."""
    write_batch = StoredTable(spark, target).create(SCHEMAS["topic_messages"]).append
    return readers.catch_up(
        resolve_seekable_topics(spark, source, index),
        StoredTable(spark, positions),
        group,
        write_batch,
        topic,
    )


def audit_snapshots(
    spark: SparkSession,
    old: str,
    old_time: datetime,
    new: str,
    new_time: datetime,
    key: Sequence[str],
    values: Sequence[str],
    author_column: str,
    target: str,
    skipped_author: str | None = None,
):
    """Append the changes between two snapshots to a history table, seeding it from the old snapshot if missing."""
    table = StoredTable(spark, target)
    old_df = _read_table(spark, old)
    new_df = _read_table(spark, new)
    seeded_count = history.seed_history(
        table, old_df.select(*key, *values), old_time, "setup"
    )
    return seeded_count + history.audit_snapshot(
        table, old_df, new_df, key, values, new_time, author_column, skipped_author
    )


def drain(
    spark: SparkSession, source: str, topic: str, group: str, schema: str, target: str
):
    """Consume a group's unread messages and store the JSON fields defined by a schema."""
    json_fields = [
        messages.JsonField(field.name, f"$['{field.name}']", field.dataType)
        for field in parse_data_type(schema)
    ]
    topic_streams.drain_topic(
        resolve_topic_source(spark, source),
        topic,
        group,
        json_fields,
        StoredTable(spark, target),
    )


def archive(spark: SparkSession, source: str, target: str, every: str | None = None):
    """Archive all topics, storing each message once."""
    topic_streams.archive_messages(
        resolve_topic_source(spark, source), StoredTable(spark, target), every
    )


def land_changes(
    spark: SparkSession, source: str, topic: str, target: str, every: str | None = None
):
    """Ingest a CDC topic into a table partitioned by load date."""
    change_streams.land_changes(
        resolve_topic_source(spark, source), topic, StoredTable(spark, target), every
    )


def audit_changes(
    spark: SparkSession,
    source: str,
    topic: str,
    audited_table: str,
    columns: Sequence[str],
    target: str,
    skipped_author: str | None = None,
    every: str | None = None,
):
    """Maintain one table's audit trail from a CDC topic."""
    topic_source = resolve_topic_source(spark, source)
    audit_trail = StoredTable(spark, target)
    change_streams.maintain_audit_trail(
        topic_source, topic, audited_table, columns, audit_trail, skipped_author, every
    )


def replicate(
    spark: SparkSession,
    source: str,
    topic: str,
    target: str,
    quarantine: str,
    every: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Log a CDC topic's events and return its source tables' current rows, optionally exposing them as a view."""
    event_log = StoredTable(spark, target)
    named_view = view and Catalog(spark).table(view)
    change_streams.maintain_replica(
        resolve_topic_source(spark, source),
        topic,
        event_log,
        StoredTable(spark, quarantine),
        every,
        named_view,
    )
    return change_streams.replica(event_log).read()


def fold(spark: SparkSession, table: str, of: Literal["replicate", "query-outcomes"]):
    """Compact the log of a replicate or query-outcomes stream to one row per key."""
    state_factory = (
        change_streams.replica if of == "replicate" else log_streams.query_outcomes
    )
    return state_factory(StoredTable(spark, table)).fold()


def consolidate_logs(
    spark: SparkSession,
    sources: str,
    cutoff: datetime,
    target: str,
    every: str | None = None,
):
    """Consolidate the logs under <sources>/hostname=<node> into one table: backfill to a cutoff, then stream."""
    log_streams.consolidate_logs(sources, cutoff, StoredTable(spark, target), every)


def daily_usage(
    spark: SparkSession,
    sources: str,
    target: str,
    zone: str = "UTC",
    every: str | None = None,
):
    """Maintain daily query counts per user from the node logs."""
    log_streams.maintain_daily_usage(
        log_streams.stream_node_logs(spark, sources),
        zone,
        StoredTable(spark, target),
        every,
    )


def query_outcomes(
    spark: SparkSession,
    sources: str,
    target: str,
    every: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Record query start and end events from node logs and return the outcomes, optionally exposing them as a view."""
    event_log = StoredTable(spark, target)
    named_view = view and Catalog(spark).table(view)
    log_streams.maintain_query_outcomes(
        log_streams.stream_node_logs(spark, sources), event_log, every, named_view
    )
    return log_streams.query_outcomes(event_log).read()


def host_memory(
    spark: SparkSession, source: str, seen: str, target: str, every: str | None = None
):
    """Maintain per-node memory metrics over two-minute sliding windows from a directory of samples."""
    samples_df = stream_parquet(spark, source, SCHEMAS["metric_samples"])
    metric_streams.maintain_memory_windows(
        samples_df, StoredTable(spark, seen), StoredTable(spark, target), every=every
    )


def user_metrics(
    spark: SparkSession,
    entries: str,
    log: str,
    as_of: date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Report every user's roles, profiles and grants with recent query counts."""
    return access.summarise_usage_by_principal(
        _read_table(spark, entries), _read_table(spark, log), as_of or today(zone), zone
    )


def administrators(
    spark: SparkSession, entries: str, groups: Sequence[str]
) -> DataFrame:
    """Check each person in a directory export for membership in the administrator groups."""
    return directory.administrators(_read_table(spark, entries), groups)


def missing_dates(
    spark: SparkSession,
    table: str,
    column: str,
    start: date,
    end: date | None = None,
    frequencies: Sequence[calendars.Frequency] = (calendars.Frequency.DAY,),
    by: Sequence[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Find the days, weeks or months in a date range for which a table has no rows."""
    return calendars.find_missing_dates(
        _read_table(spark, table), column, start, end, frequencies, by, zone
    )


def least_loaded_node(
    spark: SparkSession,
    samples: str,
    enabled: Sequence[int],
    default: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Select the least loaded enabled node in each cluster."""
    return metrics.select_least_loaded_nodes(
        _read_table(spark, samples), as_of or datetime.now(UTC), enabled, default
    )


def back_up_views(
    spark: SparkSession,
    relations: str,
    target: str,
    keep_schemas: Sequence[str] | None = None,
    skip_schemas: Sequence[str] = catalog.SYSTEM_SCHEMAS,
):
    """Back up changed view definitions from one or more catalog exports."""
    return catalog.back_up_views(
        _read_table(spark, relations),
        StoredTable(spark, target),
        keep_schemas,
        skip_schemas,
    )


def rebuild_plan(
    spark: SparkSession,
    relations: str,
    depends: str,
    database: str,
    schema: str,
    name: str,
    target: str,
):
    """Write the order in which to recreate the views downstream of a relation."""
    export_df = catalog.get_latest_export(_read_table(spark, relations))
    root = lineage.RelationName(database, schema, name)
    return lineage.write_rebuild_plan(
        export_df, _read_table(spark, depends), root, StoredTable(spark, target)
    )


def prompt(
    spark: SparkSession,
    texts: str,
    calls: str,
    model: str,
    system_prompt: str,
    attempts: int = prompts.ServiceLimits.attempts,
    calls_per_minute: float = prompts.ServiceLimits.calls_per_minute,
    give_up_after: int | None = None,
) -> DataFrame:
    """Request one completion per text from the Model specified as module:attribute."""
    client = pkgutil.resolve_name(model)
    limits = prompts.ServiceLimits(
        attempts=attempts,
        calls_per_minute=calls_per_minute,
        give_up_after=give_up_after,
    )
    return prompts.complete_texts(
        _read_table(spark, texts),
        StoredTable(spark, calls),
        client,
        system_prompt,
        limits,
    )


def classify(
    spark: SparkSession,
    texts: str,
    calls: str,
    labels: str,
    model: str,
    tonalities: Sequence[str] = reviews.Taxonomy.tonalities,
    aspects: Sequence[str] = reviews.Taxonomy.aspects,
) -> DataFrame:
    """Label reviews by sentiment and aspect using the Model specified as module:attribute."""
    tables = (StoredTable(spark, calls), StoredTable(spark, labels))
    taxonomy = reviews.Taxonomy(tonalities, aspects)
    return reviews.label_reviews(
        _read_table(spark, texts), *tables, pkgutil.resolve_name(model), taxonomy
    )
