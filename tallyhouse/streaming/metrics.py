"""Streaming aggregation of node memory usage over sliding windows."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, unix_seconds

from tallyhouse.operators.metrics import memory_periods, memory_samples
from tallyhouse.sources.tables import WriterCheckpoint, StoredTable
from tallyhouse.streaming.batches import append_deduplicated, run_stream

_HOUR = timedelta(hours=1)


def _epoch_hour(time_column: str) -> Column:
    return floor(unix_seconds(time_column) / _HOUR.total_seconds())


def maintain_memory_windows(
    samples: DataFrame,
    sample_table: StoredTable,
    window_table: StoredTable,
    window_duration: timedelta = timedelta(minutes=2),
    slide_duration: timedelta = timedelta(minutes=1),
    every: str | None = None,
) -> None:
    """Incrementally update each host's mean and peak memory per sliding window.

    Distinct samples are stored in ``sample_table`` so that duplicates are dropped however late they arrive. Both
    tables are partitioned by hour, and a batch recomputes only the hours whose windows it can affect.
    """
    window_hours = math.ceil(window_duration / _HOUR)

    def aggregate(df: DataFrame) -> DataFrame:
        return memory_periods(df, window_duration, slide_duration).withColumn(
            "epoch_hour", _epoch_hour("period_start")
        )

    def write_batch(batch: DataFrame, checkpoint: WriterCheckpoint) -> None:
        sample_hours = append_deduplicated(
            sample_table, batch, batch.columns, "sample_time", checkpoint
        )
        stale_hours = {
            int(hour) - offset
            for hour in sample_hours
            for offset in range(window_hours + 1)
        }
        input_hours = {
            str(hour + offset)
            for hour in stale_hours
            for offset in range(window_hours + 1)
        }
        df = aggregate(
            sample_table.read(sample_table.version().only(input_hours))
        ).filter(col("epoch_hour").isin(stale_hours))
        stale_snapshot = window_table.version().only(set(map(str, stale_hours)))
        window_table.rewrite(stale_snapshot, stale_snapshot.clustered(df), checkpoint)

    valid_samples = memory_samples(samples).withColumn(
        "epoch_hour", _epoch_hour("sample_time")
    )
    sample_table.create(valid_samples.schema, "epoch_hour", ["host", "sample_time"])
    window_table.create(
        aggregate(valid_samples).schema, "epoch_hour", ["host", "period_start"]
    )
    run_stream(
        valid_samples,
        window_table,
        "memory-periods",
        write_batch,
        every,
        appended=[sample_table],
    )
