"""Batch LLM inference over a table with a user-supplied model, with rate limiting, usage logging and resumable runs.

Calls are billed and Spark may recompute a partition at any time, so tasks write each chunk of responses to a journal
immediately, and all results are derived from the table the journal is committed to. After a task failure or an
interrupted run, each task repeats at most its one in-flight chunk.
"""

import asyncio
import math
import random
import time
from collections.abc import Awaitable, Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import ModelUnavailableError
from tallyhouse.functions.times import local_date, month_start
from tallyhouse.operators.compaction import MIN_LOADS, compact
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.sources.journals import Journal, JournalShards
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin_and_measure

CALL_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "caller_id": pa.string(),
        "prompt": pa.string(),
        "called_at": pa.timestamp("us", "UTC"),
        "system_prompt": pa.string(),
        "model_name": pa.string(),
        "response": pa.string(),
        "input_tokens": pa.int32(),
        "output_tokens": pa.int32(),
        "error": pa.string(),
    }
)

CompletionFn = Callable[[str, str], Awaitable[str]]
"""``await complete(system_prompt, prompt)`` returns the model's response."""


@dataclass(frozen=True)
class ModelConfig:
    """A user-supplied model. ``connect`` runs on the executors, so API keys never end up in a query plan or table."""

    name: str
    connect: Callable[[], CompletionFn]
    count_tokens: Callable[[str], int]


@dataclass(frozen=True)
class ServiceLimits:
    """Limits for the model service. At most ``tasks * concurrent_calls`` calls are in flight across the cluster.

    Each task processes shards of about ``texts_per_share`` texts and holds at most one shard in memory.

    Each text is tried up to ``attempts`` times, with exponential backoff starting at about ``backoff_seconds``, and
    every attempt is logged. ``calls_per_minute`` is split evenly across tasks, so they need no coordination. A task
    fails fast once ``give_up_after`` consecutive texts in a shard have failed; no responses are lost.
    """

    max_characters: int = 4000
    texts_per_chunk: int = 20
    concurrent_calls: int = 4
    timeout_seconds: float = 10
    tasks: int | None = None
    texts_per_share: int = 5_000
    attempts: int = 1
    backoff_seconds: float = 1
    calls_per_minute: float = math.inf
    give_up_after: int | None = None


def refusal(limits: ServiceLimits) -> Column:
    """Return the rejection reason for ``prompt`` (``missing`` or ``too_long``), or null if it is valid."""
    return when(col("prompt").isNull(), "missing").when(
        F.length("prompt") > limits.max_characters, "too_long"
    )


def validate_requests(
    texts: DataFrame, limits: ServiceLimits = ServiceLimits()
) -> DataFrame:
    """Validate each request's texts against the size limits before making any billed calls."""
    length = F.length("prompt")
    validation_status = (
        when(count("prompt") < count("*"), "missing_text")
        .when(count("*") > limits.texts_per_chunk, "too_many")
        .when(F.max(length) > limits.max_characters, "too_long")
        .otherwise("accepted")
    )
    return texts.groupBy("request_id").agg(
        count("*").alias("texts"),
        count_if(length > limits.max_characters).alias("long_texts"),
        F.max(length).alias("longest"),
        validation_status.alias("verdict"),
    )


class _ModelClient:
    """A single model connection with concurrency limits, rate limiting, timeouts and retries."""

    def __init__(self, model: ModelConfig, system_prompt: str, limits: ServiceLimits):
        self._model = model
        self._system_prompt = system_prompt
        self._limits = limits
        self._complete = model.connect()
        self._slots = asyncio.Semaphore(limits.concurrent_calls)
        self._system_tokens = model.count_tokens(system_prompt)
        self._last_turn = time.monotonic()
        self.unanswered_in_a_row = 0

    async def ask_all(self, texts: list[dict]) -> list[dict]:
        """Send the texts to the model concurrently and return one log record per attempt."""
        return list(chain.from_iterable(await asyncio.gather(*map(self._ask, texts))))

    async def _ask(self, text: dict) -> list[dict]:
        calls = [await self._call(text)]
        while "error" in calls[-1] and len(calls) < self._limits.attempts:
            await asyncio.sleep(
                self._limits.backoff_seconds
                * 2 ** (len(calls) - 1)
                * random.uniform(0.5, 1.5)
            )
            calls.append(await self._call(text))
        self.unanswered_in_a_row = (
            self.unanswered_in_a_row + 1 if "error" in calls[-1] else 0
        )
        return calls

    async def _wait_for_turn(self) -> None:
        now = time.monotonic()
        self._last_turn = max(
            self._last_turn
            + 60 * (self._limits.tasks or 1) / self._limits.calls_per_minute,
            now,
        )
        if self._last_turn > now:
            await asyncio.sleep(self._last_turn - now)

    async def _call(self, text: dict) -> dict:
        async with self._slots:
            await self._wait_for_turn()
            call = dict(
                called_at=datetime.now(UTC),
                system_prompt=self._system_prompt,
                model_name=self._model.name,
            )
            return text | call | await self._outcome(text["prompt"])

    async def _outcome(self, prompt: str) -> dict:
        try:
            async with asyncio.timeout(self._limits.timeout_seconds):
                response = await self._complete(self._system_prompt, prompt)
            return {
                "response": response.encode(errors="replace"),
                "input_tokens": self._model.count_tokens(prompt) + self._system_tokens,
                "output_tokens": self._model.count_tokens(response),
            }
        except Exception as error:
            # Log only the exception type, since the client's error message may contain its API key.
            return {"error": type(error).__name__}


def process_shard(
    shard_id: int,
    texts: Iterable[dict],
    journal: JournalShards,
    model: ModelConfig,
    system_prompt: str,
    limits: ServiceLimits,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's journaled calls from earlier attempts, then process its remaining texts in chunks."""
    processed_keys = set()
    for calls in journal.read(shard_id):
        processed_keys.update(
            zip(calls["text_id"].to_pylist(), calls["prompt"].to_pylist(), strict=True)
        )
        yield calls
    pending = (
        text
        for text in texts
        if (text["text_id"], text["prompt"]) not in processed_keys
    )
    client = _ModelClient(model, system_prompt, limits)
    with asyncio.Runner() as runner:
        while chunk := list(islice(pending, limits.texts_per_chunk)):
            calls = pa.RecordBatch.from_pylist(
                runner.run(client.ask_all(chunk)), CALL_SCHEMA
            )
            journal.write(shard_id, calls)
            if client.unanswered_in_a_row >= (limits.give_up_after or math.inf):
                raise ModelUnavailableError(
                    f"{model.name} left {client.unanswered_in_a_row} texts in a row unanswered"
                )
            yield calls


def _call_model(
    texts: DataFrame,
    num_texts: int,
    journal: JournalShards,
    model: ModelConfig,
    system_prompt: str,
    limits: ServiceLimits,
) -> DataFrame:
    """Make all model calls in one job. Sharding depends only on ``text_id``, so a retried task gets the same texts."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("share")):
            yield from process_shard(
                shard_id,
                shard_rows,
                journal,
                model,
                system_prompt,
                replace(limits, tasks=num_tasks),
            )

    num_tasks = limits.tasks or texts.sparkSession.sparkContext.defaultParallelism
    num_shards = num_tasks * math.ceil(num_texts / (num_tasks * limits.texts_per_share))
    sharded = texts.withColumn("share", pmod(xxhash64("text_id"), lit(num_shards)))
    partitioned = sharded.repartitionById(
        num_tasks, (col("share") % num_tasks).cast("int")
    ).sortWithinPartitions("share")
    return partitioned.mapInArrow(process_partition, from_arrow_schema(CALL_SCHEMA))


def complete_texts(
    texts: DataFrame,
    calls_table: StoredTable,
    model: ModelConfig,
    system_prompt: str,
    limits: ServiceLimits = ServiceLimits(),
) -> DataFrame:
    """Get one independent completion per text (``text_id``, ``caller_id``, ``prompt``) and log it to ``calls_table``.

    Texts with a stored response for the same model, system prompt and prompt are skipped, so a rerun resumes an
    interrupted run, retries failed calls and reprocesses edited texts. Every text is returned with a ``status``:
    ``ok``, ``missing``, ``too_long``, or ``failed`` if all of its calls raised or timed out.
    """
    output_cols = ["model_name", "response", "input_tokens", "output_tokens"]
    join_keys = ["text_id", "prompt_digest"]
    digest = unhex(sha2("prompt", 256)).alias("prompt_digest")

    def read_responses() -> DataFrame:
        logged = calls_table.read().where(
            (col("model_name") == model.name) & (col("system_prompt") == system_prompt)
        )
        return logged.where("error IS NULL").select(
            "text_id", digest, "called_at", *output_cols
        )

    journal = Journal.open(
        calls_table.create(from_arrow_schema(CALL_SCHEMA), sort_by=["text_id"])
    )
    valid_texts = texts.where(refusal(limits).isNull()).select(
        "text_id", "caller_id", "prompt", digest
    )
    pending = valid_texts.join(read_responses(), join_keys, "left_anti").drop(
        "prompt_digest"
    )
    pending, num_pending = pin_and_measure(pending, count("*"))
    if num_pending:
        journal.close(
            _call_model(
                pending, num_pending, journal.pages, model, system_prompt, limits
            )
        )
        compact(calls_table, MIN_LOADS)

    status = coalesce(
        "refusal", when(col("response").isNull(), "failed").otherwise("ok")
    )
    validated = texts.select(
        "text_id", "caller_id", digest, refusal(limits).alias("refusal")
    )
    # Deduplicate, since concurrent attempts of the same task may each have received a response.
    latest = get_latest_per_key(read_responses(), join_keys, ["called_at"])
    return validated.join(latest, join_keys, "left").select(
        "text_id", "caller_id", status.alias("status"), *output_cols
    )


def summarise_monthly_usage(requests: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and potential cache hits per caller, model and month.

    A call counts as repeated unless it is the first for its endpoint, model and prompt. Prompts
    are compared by SHA-256 digest to avoid shuffling their text.
    """
    group_cols = ["caller_id", "model_name", "month_start"]
    calls = requests.where("model_name IS NOT NULL").withColumn(
        "month_start", month_start(local_date("received_at"))
    )
    first_calls = (
        calls.where("prompt IS NOT NULL")
        .groupBy("endpoint", "model_name", unhex(sha2("prompt", 256)))
        .agg(
            F.min(struct("received_at", "text_id", "caller_id", "month_start")).alias(
                "first"
            )
        )
        .select("model_name", "first.*")
    )
    call_metrics = calls.selectExpr(
        *group_cols,
        "1 AS calls",
        "input_tokens",
        "output_tokens",
        "int(prompt IS NOT NULL) AS repeated_calls",
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in call_metrics.columns[len(group_cols) :]
    )
    corrections = first_calls.selectExpr(*group_cols, "-1 AS repeated_calls")
    return (
        call_metrics.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*totals)
    )
