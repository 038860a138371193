"""Checkpointing and scratch storage for intermediate results.

Results are written to the shared directory configured in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import TallyhouseError


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise TallyhouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="tallyhouse-")
        )
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_and_measure(
    rows: DataFrame, *measures: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint with :func:`pin` and return the DataFrame, followed by the aggregates observed in the same pass."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(measures))]
    checkpointed_df = pin(
        rows.observe(
            observation,
            *(m.alias(name) for m, name in zip(measures, names, strict=True)),
        )
    )
    metrics = observation.get
    return checkpointed_df, *(metrics[name] for name in names)
