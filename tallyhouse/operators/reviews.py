"""Label shop reviews by sentiment and aspect with an LLM, and parse its responses.

The expected response format is ``{"classify": sentiment, "attributes": [{"attribute": aspect, "tonality":
sentiment}]}``. Models do not always comply; malformed responses are not repaired and missing values are not inferred.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import array_or_empty
from tallyhouse.functions.json_reading import with_json_column
from tallyhouse.functions.json_text import from_document, get_string
from tallyhouse.functions.times import local_date, month_start
from tallyhouse.operators.prompts import ServiceLimits, ModelConfig, complete_texts
from tallyhouse.sources.tables import StoredTable


@dataclass(frozen=True)
class Taxonomy:
    """The allowed sentiment labels for reviews and aspects, and the aspects that a review can mention."""

    tonalities: Sequence[str] = ("positive", "negative", "neutral")
    aspects: Sequence[str] = (
        "assortment",
        "warranty",
        "delivery",
        "advice",
        "staffing",
        "attitude",
        "speed",
        "premises",
        "prices",
    )

    def system_prompt(self) -> str:
        response_format = {
            "classify": "<tonality>",
            "attributes": [{"attribute": "<aspect>", "tonality": "<tonality>"}],
        }
        return (
            "You label one shop review at a time.\n"
            f"Give its overall tonality, which is one of: {', '.join(self.tonalities)}.\n"
            f"List those of these aspects that it speaks of, each with its own tonality: {', '.join(self.aspects)}.\n"
            f"Answer with nothing but JSON of this form: {json.dumps(response_format)}"
        )


def _parse_response_json(document: Column) -> Column:
    def parse_tag(element: Column) -> Column:
        return struct(
            *(
                get_string(element, f"$.{name}").alias(name)
                for name in ("attribute", "tonality")
            )
        )

    tags = transform(
        try_variant_get(document, "$.attributes", "array<variant>"), parse_tag
    )
    return struct(
        get_string(document, "$.classify").alias("classify"), tags.alias("tags")
    )


def _with_parsed_response(df: DataFrame) -> DataFrame:
    """Add an ``_answer`` struct with the fields that can be parsed from ``response``, or null if it is not valid JSON."""
    return with_json_column(
        df, "_answer", "response", from_document(_parse_response_json)
    )


def with_response_labels(df: DataFrame) -> DataFrame:
    """Add the labels parsed from each ``response``.

    ``classify`` is the JSON string field of the same name. ``attributes`` is set only if the entire response is
    well-formed; its labels are not validated against the taxonomy.
    """
    tags_complete = forall(
        "_answer.tags",
        lambda tag: tag["attribute"].isNotNull() & tag["tonality"].isNotNull(),
    )
    attributes = when(
        col("_answer.classify").isNotNull() & tags_complete, col("_answer.tags")
    )
    return _with_parsed_response(df).select(
        *df.columns, "_answer.classify", attributes.alias("attributes")
    )


def label_reviews(
    reviews: DataFrame,
    calls_table: StoredTable,
    labels_table: StoredTable,
    model: ModelConfig,
    taxonomy: Taxonomy = Taxonomy(),
    limits: ServiceLimits = ServiceLimits(),
) -> DataFrame:
    """Label each review with the model, writing raw responses to ``calls_table`` and results to ``labels_table``.

    ``status`` is as in :func:`complete_texts`, or ``bad_response`` if the response is not valid JSON. Any other
    response is ``ok`` and keeps whichever labels it contains; missing fields are null or empty.
    """
    responses = _with_parsed_response(
        complete_texts(reviews, calls_table, model, taxonomy.system_prompt(), limits)
    )
    status = when(
        (col("status") == "ok") & col("_answer").isNull(), "bad_response"
    ).otherwise(col("status"))
    attributes = array_or_empty("_answer.tags").alias("attributes")
    labels_table.recreate(
        responses.select(
            "text_id", status.alias("status"), "_answer.classify", attributes
        )
    )
    return labels_table.read()


def explode_response_tags(
    responses: DataFrame, taxonomy: Taxonomy = Taxonomy()
) -> DataFrame:
    """Explode logged responses into one row per aspect, with ``status`` ``ok``, ``unknown_label`` or ``bad_response``.

    A response that is malformed or has no aspects produces a single row with ``tag_no`` 0.
    """
    is_well_formed = col("attributes").isNotNull()
    has_unknown_label = (
        ~col("classify").isin(*taxonomy.tonalities)
        | ~col("tag.tonality").isin(*taxonomy.tonalities)
        | ~col("tag.attribute").isin(*taxonomy.aspects)
    )
    status = (
        when(~is_well_formed, "bad_response")
        .when(has_unknown_label, "unknown_label")
        .otherwise("ok")
    )
    return (
        with_response_labels(responses.filter("response IS NOT NULL"))
        .select("*", posexplode_outer("attributes").alias("position", "tag"))
        .select(
            "text_id",
            coalesce(col("position") + 1, lit(0)).alias("tag_no"),
            status.alias("status"),
            when(is_well_formed, col("classify")).alias("classify"),
            "tag.*",
        )
    )


def count_monthly_aspects(
    responses: DataFrame,
    taxonomy: Taxonomy = Taxonomy(),
    target_sentiment: str = "negative",
) -> DataFrame:
    """Count reviews by sentiment for each month and aspect, and compute the proportion with ``target_sentiment``."""
    sentiment = col("tonality")
    return (
        with_response_labels(responses.filter("response IS NOT NULL"))
        .select(
            month_start(local_date("received_at")).alias("month_start"),
            inline(array_distinct("attributes")),
        )
        .filter(
            col("attribute").isin(*taxonomy.aspects)
            & sentiment.isin(*taxonomy.tonalities)
        )
        .groupBy("month_start", "attribute")
        .agg(
            *(count_if(sentiment == name).alias(name) for name in taxonomy.tonalities),
            (count_if(sentiment == target_sentiment) / count("*")).alias(
                f"{target_sentiment}_share"
            ),
        )
    )
