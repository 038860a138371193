"""Parse and summarise the job run history that a scheduler publishes as messages."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tallyhouse.operators.messages import JsonField, parse_values

RUN_FIELDS = (
    JsonField("job", "$.job"),
    JsonField("run_id", "$.run_id"),
    JsonField("execution_date", "$.execution_date", "timestamp"),
    JsonField("start_date", "$.start_date", "timestamp"),
    JsonField("run_state", "$.state"),
)


def parse_runs(messages: DataFrame) -> DataFrame:
    """Parse run messages, dropping any that lack a job, run ID or logical date."""
    return parse_values(messages, RUN_FIELDS).dropna(
        subset=["job", "run_id", "execution_date"]
    )


def get_latest_runs(
    runs: DataFrame, by: Literal["start_date", "execution_date"] = "start_date"
) -> DataFrame:
    """Return each job's most recent run and the latest logical date across all its runs.

    The two logical dates differ after a backfill, which is a recent run for an old date. Runs that have not
    started sort as the earliest.
    """
    run = max_by(
        struct("run_id", "start_date", "execution_date"),
        struct(by, "execution_date", "run_id"),
    )
    latest = runs.groupBy("job").agg(
        run.alias("run"), F.max("execution_date").alias("newest_execution_date")
    )
    return latest.select("job", "run.*", "newest_execution_date")
