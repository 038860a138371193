"""LLM request queries: validation, batch inference, usage reporting and model training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators.prompts import (
    ServiceLimits,
    validate_requests,
    complete_texts,
    summarise_monthly_usage,
)
from tallyhouse.operators.review_models import train_aspect_model, train_sentiment_model
from tallyhouse.operators.reviews import (
    explode_response_tags,
    label_reviews,
    count_monthly_aspects,
)
from tallyhouse.plans.messages import json_string_sql
from tallyhouse.plans.settings import new_scratch_table
from tallyhouse.plans.stand_ins import BUSY_MODEL, ECHO_MODEL, KEYWORD_MODEL
from tallyhouse.sources.raw_tables import read_table

logger = logging.getLogger(__name__)

SYSTEM_PROMPT = "Answer briefly."

_SENTIMENTS = "['positive', 'negative', 'neutral']"
_ASPECTS = """['assortment', 'warranty', 'delivery', 'advice', 'staffing', 'attitude', 'speed', 'premises',
    'prices']"""
_MONTH_EXPR = "date_trunc('month', timezone('UTC', received_at))::DATE"

_RESPONSE_CTES = f"""
WITH parsed AS (
    SELECT text_id, received_at, {json_string_sql("doc", "$.classify")} AS classify,
           json_type(doc, '$.attributes') = 'ARRAY' AS has_tags,
           [{{'attribute': {json_string_sql("e", "$.attribute")}, 'tonality': {json_string_sql("e", "$.tonality")}}}
            FOR e IN json_extract(doc, '$.attributes[*]')] AS tags
    FROM (SELECT *, CASE WHEN json_valid(response) THEN response END AS doc
          FROM model_requests WHERE endpoint = 'classify' AND response IS NOT NULL)),
answers AS (
    SELECT *, (classify IS NOT NULL AND has_tags
               AND len([t FOR t IN tags IF t.attribute IS NULL OR t.tonality IS NULL]) = 0) IS TRUE AS well_formed
    FROM parsed),
tagged AS (
    SELECT text_id, received_at, classify, generate_subscripts(tags, 1) AS tag_no, unnest(tags, recursive := true)
    FROM answers WHERE well_formed)
"""


def _texts(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "model_requests").filter(
        col("endpoint") == endpoint
    )


def prompt_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the service limits of 20 texts and 4,000 characters per text."""
    return validate_requests(read_table(spark, data_dir, "model_requests"))


PROMPT_GATE_SQL = """
SELECT request_id, count(*) AS texts, count(*) FILTER (length(prompt) > 4000) AS long_texts,
       max(length(prompt))::INTEGER AS longest,
       CASE WHEN bool_or(prompt IS NULL) THEN 'missing_text' WHEN texts > 20 THEN 'too_many'
            WHEN long_texts > 0 THEN 'too_long' ELSE 'accepted' END AS verdict
FROM model_requests GROUP BY request_id
"""


def prompt_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each free-form prompt with the stub model, logging calls and returning responses with token counts."""
    return complete_texts(
        _texts(spark, data_dir, "prompt"),
        new_scratch_table(spark, "calls"),
        ECHO_MODEL,
        SYSTEM_PROMPT,
    )


PROMPT_BATCH_SQL = r"""
SELECT text_id, caller_id,
       CASE WHEN prompt IS NULL THEN 'missing' WHEN words IS NULL THEN 'too_long' ELSE 'ok' END AS status,
       if(status = 'ok', 'stand-in', NULL) AS model_name,
       if(status = 'ok', coalesce(array_to_string(words[-5:], ' '), ''), NULL) AS response,
       (len(words) + 2)::INTEGER AS input_tokens, len(words[-5:])::INTEGER AS output_tokens
FROM (SELECT text_id, caller_id, prompt,
             CASE WHEN length(prompt) <= 4000 THEN regexp_extract_all(prompt, '[^ \t\r\n]+') END AS words
      FROM model_requests WHERE endpoint = 'prompt')
"""


def model_usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the free-form prompts and return the call log, one row per call, without timestamps."""
    call_log = new_scratch_table(spark, "calls")
    complete_texts(
        _texts(spark, data_dir, "prompt"), call_log, ECHO_MODEL, SYSTEM_PROMPT
    )
    return call_log.read().drop("called_at")


MODEL_USAGE_LOG_SQL = f"""
SELECT text_id, caller_id, prompt, 'Answer briefly.' AS system_prompt, model_name, response, input_tokens,
       output_tokens, NULL::VARCHAR AS error
FROM ({PROMPT_BATCH_SQL}) JOIN (SELECT text_id, prompt FROM model_requests) USING (text_id) WHERE status = 'ok'
"""


def prompt_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each free-form prompt to a flaky service with up to three attempts, and count its total and failed calls."""
    call_log = new_scratch_table(spark, "calls")
    limits = ServiceLimits(attempts=3, backoff_seconds=0.001)
    responses_df = complete_texts(
        _texts(spark, data_dir, "prompt"), call_log, BUSY_MODEL, SYSTEM_PROMPT, limits
    )
    counts_df = (
        call_log.read()
        .groupBy("text_id")
        .agg(count("*").alias("calls"), count("error").alias("failed_calls"))
    )
    return (
        responses_df.select("text_id", "status", "response")
        .join(counts_df, "text_id", "left")
        .fillna(0, counts_df.columns[1:])
    )


PROMPT_RETRIES_SQL = f"""
SELECT text_id, if(refusals = 3, 'failed', status) AS status, if(refusals < 3, response, NULL) AS response,
       if(refusals IS NULL, 0, least(refusals + 1, 3)) AS calls, coalesce(refusals, 0) AS failed_calls
FROM (SELECT *, (input_tokens::BIGINT - 2) % 4 AS refusals FROM ({PROMPT_BATCH_SQL}))
"""


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review's sentiment and aspects with the stub model, logging every call."""
    call_log = new_scratch_table(spark, "calls")
    labels_table = new_scratch_table(spark, "review-labels")
    return label_reviews(
        _texts(spark, data_dir, "classify"), call_log, labels_table, KEYWORD_MODEL
    )


CLASSIFY_REVIEWS_SQL = f"""
WITH labelled AS (
    SELECT text_id, lower(prompt) AS body,
           CASE WHEN prompt IS NULL THEN 'missing' WHEN length(prompt) > 4000 THEN 'too_long'
                WHEN contains(body, 'toaster') THEN 'bad_response' ELSE 'ok' END AS status,
           CASE WHEN status <> 'ok' THEN NULL WHEN contains(body, 'good') = contains(body, 'bad') THEN 'neutral'
                WHEN contains(body, 'good') THEN 'positive' ELSE 'negative' END AS classify
    FROM model_requests WHERE endpoint = 'classify')
SELECT text_id, status, classify,
       [{{'attribute': a, 'tonality': classify}} FOR a IN {_ASPECTS}
        IF status = 'ok' AND contains(body, a)] AS attributes
FROM labelled
"""


def parse_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged responses into one row per review aspect, flagging malformed JSON and unknown labels."""
    return explode_response_tags(_texts(spark, data_dir, "classify"))


PARSE_CLASSIFICATION_SQL = f"""{_RESPONSE_CTES}
SELECT text_id, tag_no::INTEGER AS tag_no,
       if(classify IN {_SENTIMENTS} AND tonality IN {_SENTIMENTS} AND attribute IN {_ASPECTS},
          'ok', 'unknown_label') AS status,
       classify, attribute, tonality
FROM tagged
UNION ALL
SELECT text_id, 0, if(classify IN {_SENTIMENTS}, 'ok', 'unknown_label'), classify, NULL, NULL
FROM answers WHERE well_formed AND len(tags) = 0
UNION ALL
SELECT text_id, 0, 'bad_response', NULL, NULL, NULL FROM answers WHERE NOT well_formed
"""


def review_aspect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral mentions of each review aspect per month."""
    return count_monthly_aspects(_texts(spark, data_dir, "classify"))


REVIEW_ASPECT_REPORT_SQL = f"""{_RESPONSE_CTES}
SELECT month_start, attribute, count(*) FILTER (tonality = 'positive') AS positive,
       count(*) FILTER (tonality = 'negative') AS negative, count(*) FILTER (tonality = 'neutral') AS neutral,
       negative / count(*) AS negative_share
FROM (SELECT DISTINCT text_id, {_MONTH_EXPR} AS month_start, attribute, tonality FROM tagged
      WHERE attribute IN {_ASPECTS} AND tonality IN {_SENTIMENTS})
GROUP BY month_start, attribute
"""


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, tokens and duplicate calls per caller, model and month."""
    return summarise_monthly_usage(read_table(spark, data_dir, "model_requests"))


MODEL_USAGE_REPORT_SQL = f"""
SELECT caller_id, model_name, {_MONTH_EXPR} AS month_start, count(*) AS calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       count(*) FILTER (prompt IS NOT NULL AND occurrence > 1) AS repeated_calls
FROM (SELECT *, row_number() OVER (
                    PARTITION BY endpoint, model_name, prompt ORDER BY received_at, text_id) AS occurrence
      FROM model_requests WHERE model_name IS NOT NULL)
GROUP BY ALL
"""


def review_tonality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on logged responses and return each review's logged and predicted sentiment."""
    reviews_df = _texts(spark, data_dir, "classify")
    result = train_sentiment_model(
        reviews_df,
        new_scratch_table(spark, "tonality-model"),
        new_scratch_table(spark, "tonalities"),
    )
    logger.info("tonality on held-out reviews: accuracy %s", result.accuracy)
    return result.predictions


def review_aspect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an aspect model on logged responses and return each review's logged and predicted aspects."""
    reviews_df = _texts(spark, data_dir, "classify")
    result = train_aspect_model(
        reviews_df,
        new_scratch_table(spark, "aspect-model"),
        new_scratch_table(spark, "aspects"),
    )
    logger.info(
        "aspects on held-out reviews: precision %s, recall %s",
        result.precision,
        result.recall,
    )
    return result.predictions
