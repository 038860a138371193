"""Train classifiers on logged LLM responses, so that new reviews can be labelled without billed calls.

The classifier is one-vs-rest naive Bayes over hashed unigrams and bigrams. Training is a single
aggregation across all labels, the model is a stored table with one row per feature, and
scoring is a broadcast join against that table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import column
from tallyhouse.operators.reviews import Taxonomy, with_response_labels
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import pin_and_measure

# The model has at most this many rows plus one for the bias, regardless of the number of reviews.
NUM_FEATURES = 2**18

# Rarer features are mostly names. Their smoothed counts would outweigh the evidence for a rare label.
MIN_REVIEWS_PER_FEATURE = 5

# One in every N labelled reviews is held out for the test set.
HOLD_OUT_EVERY = 5

# Every text has this feature, so its weight is the prior.
_BIAS_FEATURE = -1

# Weights are fixed-point integers, so identical texts get identical scores regardless of summation order.
_WEIGHT_SCALE = 1_000_000


class SentimentTrainingResult(NamedTuple):
    """All predictions and the test set accuracy, which is None if the test set is empty."""

    predictions: DataFrame
    accuracy: float | None


class AspectTrainingResult(NamedTuple):
    """All predictions, with precision and recall over the (review, aspect) pairs in the test set."""

    predictions: DataFrame
    precision: float | None
    recall: float | None


def _with_features(texts: DataFrame) -> DataFrame:
    """Explode each full ``prompt`` into one row per distinct ``feature``: hashed unigrams, bigrams and the bias."""
    tokens = regexp_extract_all(lower(upper("prompt")), lit(r"[\p{L}\p{N}]+|\p{So}"), 0)
    unigrams = transform("words", lambda word: xxhash64(word))
    bigrams = transform("words", lambda word, i: xxhash64(word, get("words", i + 1)))
    features = array_distinct(
        transform(
            concat(unigrams, bigrams), lambda hash_value: pmod(hash_value, NUM_FEATURES)
        )
    )
    exploded = texts.withColumn("words", tokens).withColumn(
        "feature", explode(array_append(features, _BIAS_FEATURE))
    )
    return exploded.drop("prompt", "words")


def train(examples: DataFrame, labels: Sequence[str], model: StoredTable) -> None:
    """Train on each example's ``prompt`` and ``labels`` array, and store the model."""
    is_ngram = col("feature") != _BIAS_FEATURE
    label_counts = (
        count_if(array_contains("labels", name)).alias(name) for name in labels
    )
    counts = (
        _with_features(examples)
        .groupBy("feature")
        .agg(count("*").alias("_texts"), *label_counts)
        .filter(~is_ngram | (col("_texts") >= MIN_REVIEWS_PER_FEATURE))
    )
    sums = (
        F.sum(when(is_ngram, column(name)).otherwise(0)) for name in ("_texts", *labels)
    )
    counts, vocab_size, total, *label_totals = pin_and_measure(
        counts, count_if(is_ngram), *sums
    )

    def compute_weight(label: str, label_total: int | None) -> Column:
        positive_total = (label_total or 0) + vocab_size
        negative_total = (total or 0) - (label_total or 0) + vocab_size
        odds = (column(label) + 1) / (col("_texts") - column(label) + 1)
        log_ratio = log(
            when(is_ngram, odds * (negative_total / max(positive_total, 1))).otherwise(
                odds
            )
        )
        return (log_ratio * _WEIGHT_SCALE).cast("bigint").alias(label)

    model.recreate(counts.select("feature", *map(compute_weight, labels, label_totals)))


def score(texts: DataFrame, model: StoredTable) -> DataFrame:
    """Replace each text's ``prompt`` with ``scores``, the log odds per label (null for an untrained model).

    The remaining columns must uniquely identify each text.
    """
    weights = model.read()
    key_cols = [name for name in texts.columns if name != "prompt"]
    labels = weights.columns[1:]
    scores = struct(*(F.sum(weights[name]).alias(name) for name in labels))
    weighted = _with_features(texts).join(broadcast(weights), "feature", "left")
    return weighted.groupBy(*key_cols).agg(scores.alias("scores"))


def predict_sentiment(
    texts: DataFrame, model: StoredTable, default_label: str = "neutral"
) -> DataFrame:
    """Replace each text's ``prompt`` with ``predicted``, the highest-scoring label."""
    labels = model.schema.names[1:]
    scores = array(*(col("scores")[name] for name in labels))
    argmax = array_position(scores, array_max(scores)).cast("int")
    prediction = coalesce(element_at(lit(labels), argmax), lit(default_label))
    return score(texts, model).withColumn("predicted", prediction).drop("scores")


def predict_aspects(texts: DataFrame, model: StoredTable) -> DataFrame:
    """Replace each text's ``prompt`` with ``predicted``, a sorted array of the labels with positive log odds."""
    predicted_labels = (
        when(col("scores")[name] > 0, name) for name in sorted(model.schema.names[1:])
    )
    return (
        score(texts, model)
        .withColumn("predicted", array_compact(array(*predicted_labels)))
        .drop("scores")
    )


def _with_train_test_split(
    reviews: DataFrame, label_col: str, label_expr: Column
) -> DataFrame:
    split = when(col(label_col).isNull(), "unlabelled").when(
        col("text_id") % HOLD_OUT_EVERY == 0, "test"
    )
    labelled = with_response_labels(reviews.filter("prompt IS NOT NULL")).withColumn(
        label_col, label_expr
    )
    return labelled.select(
        "text_id", split.otherwise("train").alias("split"), label_col, "prompt"
    )


def train_sentiment_model(
    reviews: DataFrame,
    model: StoredTable,
    predictions: StoredTable,
    taxonomy: Taxonomy = Taxonomy(),
) -> SentimentTrainingResult:
    """Train on the logged sentiments, label all reviews with the stored model, and evaluate on the test set."""
    labelled = _with_train_test_split(
        reviews,
        "label",
        when(col("classify").isin(*taxonomy.tonalities), col("classify")),
    )
    examples = labelled.filter("split = 'train'").select(
        "prompt", array("label").alias("labels")
    )
    train(examples, taxonomy.tonalities, model)
    predictions.recreate(predict_sentiment(labelled, model))
    (accuracy,) = (
        predictions.read()
        .filter("split = 'test'")
        .selectExpr("avg(int(label = predicted))")
        .first()
    )
    return SentimentTrainingResult(predictions.read(), accuracy)


def train_aspect_model(
    reviews: DataFrame,
    model: StoredTable,
    predictions: StoredTable,
    taxonomy: Taxonomy = Taxonomy(),
) -> AspectTrainingResult:
    """Train on the logged aspects, tag all reviews with the stored model, and evaluate on the test set."""
    known_aspects = array_intersect(
        lit(sorted(taxonomy.aspects)), "attributes.attribute"
    )
    labelled = _with_train_test_split(reviews, "labels", known_aspects)
    train(
        labelled.filter("split = 'train'").select("prompt", "labels"),
        taxonomy.aspects,
        model,
    )
    predictions.recreate(predict_aspects(labelled, model))
    true_positives = F.sum(size(array_intersect("labels", "predicted")))
    metrics = (
        try_divide(true_positives, F.sum(size(name)))
        for name in ("predicted", "labels")
    )
    return AspectTrainingResult(
        predictions.read(),
        *predictions.read().filter("split = 'test'").agg(*metrics).first(),
    )
