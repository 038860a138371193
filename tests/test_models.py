"""Tests for LLM calls and review classifiers. All prompts, responses and API keys are synthetic."""

import asyncio
import json
import os
from collections import Counter

import pytest

from tallyhouse.operators import prompts, review_models, reviews
from tallyhouse.operators.prompts import ServiceLimits, ModelConfig
from tallyhouse.plans import reviews as review_plans
from tallyhouse.plans.stand_ins import BUSY_MODEL, ECHO_MODEL
from tallyhouse.sources.journals import JournalShards, list_committed_journals
from tallyhouse.sources.objects import Bucket
from tests.support import (
    assert_rows,
    data_dir,
    make_raw_df,
    collect_rows,
    read_sample_rows,
    collect_values,
)


def texts(spark, *values, column="prompt"):
    rows = [{"text_id": text_id, column: value} for text_id, value in enumerate(values)]
    return make_raw_df(spark, "model_requests", rows, caller_id="app", request_id=1)


@pytest.mark.parametrize(
    ("request_texts", "verdict"),
    [
        (["📦" * 4000, ""] * 10, "accepted"),
        (["📦" * 4001], "too_long"),
        (["x" * 4001] * 21, "too_many"),
        ([None] * 21, "missing_text"),
    ],
)
def test_request_validation_reports_first_violation(spark, request_texts, verdict):
    assert collect_values(
        prompts.validate_requests(texts(spark, *request_texts)).select("verdict")
    ) == [verdict]


def test_call_failures_are_isolated_and_only_failed_rows_are_retried(spark, table):
    async def flaky_complete(system_prompt, prompt):
        if prompt == "raise":
            raise PermissionError("the key made-up-key was refused")
        await asyncio.sleep(60 if prompt == "hang" else 0)
        return None if prompt == "nothing" else "first"

    batch_df = texts(spark, "a b", "raise", "hang", "nothing", None, "x" * 4001)
    model = ModelConfig(
        ECHO_MODEL.name, lambda: flaky_complete, ECHO_MODEL.count_tokens
    )
    first_run_df = prompts.complete_texts(
        batch_df, table(), model, "Be brief.", ServiceLimits(timeout_seconds=1)
    )
    assert collect_values(first_run_df.orderBy("text_id").select("status")) == [
        "ok",
        *["failed"] * 3,
        "missing",
        "too_long",
    ]
    assert "made-up-key" not in repr(collect_rows(table().read()))
    second_run_df = prompts.complete_texts(
        batch_df, table(), ECHO_MODEL, "Be brief."
    ).filter("status = 'ok'")
    expected = [("first", 4), ("raise", 3), ("hang", 3), ("nothing", 3)]
    assert_rows(second_run_df.select("response", "input_tokens"), expected)
    assert table().read().count() == 7


def test_calls_respect_concurrency_limit(spark, table):
    def connect():
        in_flight = set()

        async def count_in_flight(system_prompt, prompt):
            in_flight.add(prompt)
            count = len(in_flight)
            await asyncio.sleep(0.01)
            in_flight.remove(prompt)
            return str(count)

        return count_in_flight

    batch_df = texts(spark, *map(str, range(50)))
    responses_df = prompts.complete_texts(
        batch_df,
        table(),
        ModelConfig("counter", connect, len),
        "",
        ServiceLimits(tasks=1),
    )
    assert max(map(int, collect_values(responses_df.select("response")))) == 4


def test_task_crash_reprocesses_at_most_one_chunk(spark, table, tmp_path):
    call_log = tmp_path / "paid"
    recovery_marker = tmp_path / "alive"

    async def crash_once(system_prompt, prompt):
        with call_log.open("a") as log_file:
            log_file.write("x")
        if call_log.stat().st_size == 47 and not recovery_marker.exists():
            os._exit(1)
        return prompt

    job_args = (
        texts(spark, *map(str, range(100))),
        table(),
        ModelConfig("m", lambda: crash_once, len),
        "",
        ServiceLimits(tasks=1),
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        prompts.complete_texts(*job_args)
    recovery_marker.touch()
    assert_rows(
        prompts.complete_texts(*job_args).select("text_id", "response"),
        [(n, str(n)) for n in range(100)],
    )
    assert sorted(collect_values(table().read().select("text_id"))) == list(range(100))
    assert call_log.stat().st_size == 100 + 47 - 40
    assert len(list_committed_journals(table())) == 2


def test_task_retry_reuses_journaled_responses(tmp_path):
    journal = JournalShards(Bucket(f"file:{tmp_path}"))
    rows = [{"text_id": n, "prompt": "a"} for n in range(50)]

    def run_attempt(name):
        return prompts.process_shard(
            3,
            rows,
            journal,
            ModelConfig(name, ECHO_MODEL.connect, len),
            "",
            ServiceLimits(),
        )

    next(run_attempt("first"))
    calls = [
        (call["text_id"], call["model_name"])
        for chunk in run_attempt("second")
        for call in chunk.to_pylist()
    ]
    assert calls == [(n, "first" if n < 20 else "second") for n in range(50)]


def test_rate_limit_applies_across_tasks_and_retries(spark, table):
    limits = ServiceLimits(
        tasks=4, attempts=2, backoff_seconds=0, calls_per_minute=1_200
    )
    responses_df = prompts.complete_texts(
        texts(spark, *["once"] * 20), table(), BUSY_MODEL, "", limits
    )
    assert collect_values(responses_df.select("status")) == ["ok"] * 20
    call_times = sorted(collect_values(table().read().select("called_at")))
    assert (
        len(call_times) == 40
        and (call_times[-1] - call_times[0]).total_seconds() >= 0.9 * (40 - 4) / 20
    )


def test_service_outage_aborts_run_and_rerun_reuses_completed_responses(spark, table):
    async def fail_after_expiry(system_prompt, prompt):
        if int(prompt) >= 30:
            raise PermissionError
        return "early"

    batch_df = texts(spark, *map(str, range(200))).coalesce(1)
    limits = ServiceLimits(tasks=1, give_up_after=25)
    with pytest.raises(Exception, match="30 texts in a row unanswered"):
        prompts.complete_texts(
            batch_df,
            table(),
            ModelConfig(ECHO_MODEL.name, lambda: fail_after_expiry, len),
            "",
            limits,
        )
    responses_df = prompts.complete_texts(
        batch_df, table(), ECHO_MODEL, "", limits
    ).select("text_id", "response")
    assert_rows(responses_df, [(n, "early" if n < 30 else str(n)) for n in range(200)])
    assert table().read().count() == 230


def test_system_prompt_includes_custom_taxonomy(spark, table):
    async def complete(system_prompt, prompt):
        has_labels = all(
            label in system_prompt for label in ("glad", "cross", "parking")
        )
        tags = [{"attribute": "parking", "tonality": "cross"}]
        return (
            json.dumps({"classify": "glad", "attributes": tags})
            if has_labels and prompt
            else "sorry"
        )

    model = ModelConfig("m", lambda: complete, len)
    taxonomy = reviews.Taxonomy(["glad", "cross"], ["parking"])
    labels_df = reviews.label_reviews(
        texts(spark, "a", "", None), table("calls"), table("labels"), model, taxonomy
    )
    expected = [
        (0, "ok", "glad", [("parking", "cross")]),
        (1, "bad_response", None, []),
        (2, "missing", None, []),
    ]
    assert_rows(labels_df, expected)


def test_accepts_any_valid_json_response_and_keeps_partial_labels(spark, table):
    async def echo(system_prompt, prompt):
        return prompt

    batch_df = texts(
        spark,
        '{"classify":"positive"}',
        '{"attributes":[{"attribute":"speed"}]}',
        "[]",
        "null",
        "{",
    )
    labels_df = reviews.label_reviews(
        batch_df, table("calls"), table("labels"), ModelConfig("m", lambda: echo, len)
    )
    expected = [
        ("ok", "positive", []),
        ("ok", None, [("speed", None)]),
        ("ok", None, []),
        ("ok", None, []),
    ]
    assert_rows(labels_df.drop("text_id"), [*expected, ("bad_response", None, [])])


def test_changed_prompt_is_reprocessed(spark, table):
    prompts.complete_texts(texts(spark, "same", "old"), table(), ECHO_MODEL, "")
    responses_df = prompts.complete_texts(
        texts(spark, "same", "new"), table(), ECHO_MODEL, ""
    )
    assert_rows(responses_df.select("text_id", "response"), [(0, "same"), (1, "new")])
    assert table().read().count() == 3


def test_single_job_processes_all_prompts_in_shards(spark, table):
    def connect():
        calls = []

        async def count_calls(system_prompt, prompt):
            calls.append(prompt)
            return str(len(calls))

        return count_calls

    limits = ServiceLimits(tasks=2, texts_per_share=50)
    responses_df = prompts.complete_texts(
        texts(spark, *["a"] * 400),
        table(),
        ModelConfig("counter", connect, len),
        "",
        limits,
    )
    assert max(map(int, collect_values(responses_df.select("response")))) <= 75
    assert len(table().version().folders) == 1 and table().read().count() == 400


def test_malformed_responses_are_not_repaired(spark):
    tags = '[{"attribute":"speed","tonality":"neutral","why":1},{"attribute":"Speed","tonality":"neutral"}]'
    valid = f'{{"classify":"neutral","attributes":{tags}}}'
    untagged = '{"classify":"mixed","attributes":[]}'
    malformed = [
        f"```json\n{valid}\n```",
        valid[:-1],
        valid + " Done.",
        '{"classify":1,"attributes":[]}',
        '{"classify":"neutral"}',
        '{"classify":"neutral","attributes":"[]"}',
        '{"classify":"neutral","attributes":[null]}',
        '{"classify":"neutral","attributes":[{"attribute":"speed","tonality":0}]}',
    ]
    expected = [
        (0, 1, "ok", "neutral", "speed", "neutral"),
        (0, 2, "unknown_label", "neutral", "Speed", "neutral"),
        (1, 0, "unknown_label", "mixed", None, None),
        *(
            (index + 2, 0, "bad_response", None, None, None)
            for index in range(len(malformed))
        ),
    ]
    assert_rows(
        reviews.explode_response_tags(
            texts(spark, valid, untagged, *malformed, None, column="response")
        ),
        expected,
    )


@pytest.fixture(scope="module")
def logged_answers():
    responses = {}
    for row in read_sample_rows(data_dir("sf0.1"), "model_requests"):
        if row["endpoint"] == "classify" and row["prompt"] is not None:
            try:
                responses[row["text_id"]] = dict(json.loads(row["response"]))
            except (TypeError, ValueError):
                responses[row["text_id"]] = {}
    return responses


def test_sentiment_model_beats_majority_class_baseline_on_held_out_reviews(
    spark, logged_answers
):
    rows = collect_rows(review_plans.review_tonality_model(spark, data_dir("sf0.1")))
    raw_labels = {
        text_id: response.get("classify")
        for text_id, response in logged_answers.items()
    }
    labels = {
        text_id: label if label in reviews.Taxonomy.tonalities else None
        for text_id, label in raw_labels.items()
    }
    assert sorted(row[:3] for row in rows) == [
        (
            text_id,
            ("train" if text_id % 5 else "test") if label else "unlabelled",
            label,
        )
        for text_id, label in sorted(labels.items())
    ]
    ((majority_class, _),) = Counter(
        label for _, split, label, _ in rows if split == "train"
    ).most_common(1)
    held_out = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    assert sum(
        (label == predicted) - (label == majority_class)
        for label, predicted in held_out
    ) >= 0.35 * len(held_out)


def test_aspect_model_has_high_precision_and_recall_on_held_out_reviews(
    spark, logged_answers
):
    rows = collect_rows(review_plans.review_aspect_model(spark, data_dir("sf0.1")))
    assert sorted(row[0] for row in rows) == sorted(logged_answers)
    for text_id, split, labels, _ in rows:
        if split != "unlabelled":
            logged_aspects = {
                tag["attribute"] for tag in logged_answers[text_id]["attributes"]
            }
            assert list(labels) == sorted(
                logged_aspects & set(reviews.Taxonomy.aspects)
            )
    actual, predicted = (
        {(row[0], name) for row in rows if row[1] == "test" for name in row[n]}
        for n in (2, 3)
    )
    assert len(actual & predicted) >= 0.9 * max(len(actual), len(predicted)) > 0


def test_predictions_depend_only_on_untruncated_prompt(spark, table):
    def make_review(text_id, prompt, label):
        return {
            "text_id": text_id,
            "prompt": prompt,
            "response": json.dumps({"classify": label}),
        }

    training = [
        make_review(n, *[("Große", "positive"), ("awful", "negative")][n % 2])
        for n in range(40)
        if n % 5
    ]
    held_out = [
        make_review(100, "GROSSE", "negative"),
        make_review(105, "filler " * 5000 + "awful", "negative"),
    ]
    run = review_models.train_sentiment_model(
        make_raw_df(spark, "model_requests", training + held_out),
        table("m"),
        table("p"),
    )
    predictions_df = run.predictions.filter("split = 'test'").select(
        "text_id", "predicted"
    )
    assert_rows(predictions_df, [(100, "positive"), (105, "negative")])
    assert run.accuracy == 0.5
    inference_df = review_models.predict_sentiment(
        texts(spark, "Awful!").select("text_id", "prompt"), table("m")
    )
    assert_rows(inference_df, [(0, "negative")])


def test_empty_training_set_yields_default_predictions_and_no_metrics(spark, table):
    unlabelled_df = texts(spark, "a", "", None)
    sentiment_run = review_models.train_sentiment_model(
        unlabelled_df, table("a"), table("b")
    )
    aspect_run = review_models.train_aspect_model(unlabelled_df, table("c"), table("d"))
    assert_rows(
        sentiment_run.predictions,
        [(text_id, "unlabelled", None, "neutral") for text_id in (0, 1)],
    )
    assert_rows(
        aspect_run.predictions,
        [(text_id, "unlabelled", None, []) for text_id in (0, 1)],
    )
    assert (sentiment_run.accuracy, aspect_run.precision, aspect_run.recall) == (
        None,
        None,
        None,
    )
