"""Predict item categories, since a miscategorized item silently gets no manufacturing job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import first_true_name
from orderloom.functions.rules import is_manufactured
from orderloom.functions.text import fold, normalize_or_empty
from orderloom.operators.joins import lookup, semi_join
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_tables

HOLDOUT_MODULUS = 5
# Additive smoothing pseudocount, so terms unseen in a category have nonzero probability.
SMOOTHING = 0.05


def predict_item_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict every item's category from its code, description, unit and product group.

    Labelled items whose id is divisible by five are held out. Test accuracy is written to
    ``category_accuracy``, along with that of a majority-class baseline.
    """
    label = F.nullif(fold("category"), F.lit(""))
    is_holdout = F.col("id") % HOLDOUT_MODULUS == 0
    split = first_true_name(
        unlabelled=label.isNull(), test=is_holdout, train=F.lit(True)
    )
    items = materialize(
        InputTables(spark, data_dir).items.select(
            "id",
            split.alias("split"),
            label.alias("category_key"),
            _extract_terms().alias("terms"),
        )
    )
    scored_items, majority_label = _classify(items)
    predicted_manufactured = F.when(
        F.isnotnull("predicted_key"), is_manufactured("predicted_key", settings)
    )
    predictions = materialize(
        scored_items.select(
            "id", "split", "category_key", "predicted_key", "confidence"
        ).withColumn("predicted_manufactured", predicted_manufactured)
    )
    accuracy = predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_items"),
        F.avg((F.col("category_key") == F.col("predicted_key")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("category_key") == majority_label).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    tables = {"category_predictions": predictions, "category_accuracy": accuracy}
    return write_tables(out_dir, tables).read("category_predictions")


def _extract_terms() -> Column:
    """Extract an item's description unigrams and bigrams, code tokens, unit and product group."""

    def tokenize(column_name: str) -> Column:
        return F.regexp_extract_all(
            normalize_or_empty(column_name), F.lit(r"[\p{L}\p{N}]+"), 0
        )

    def build_prefixed_term(column_name: str) -> Column:
        return F.concat(F.lit(f"{column_name}:"), normalize_or_empty(column_name))

    bigram_pattern = r"(?<![\p{L}\p{N}])(?=([\p{L}\p{N}]+ [\p{L}\p{N}]+))"
    return F.concat(
        tokenize("description"),
        F.regexp_extract_all(
            normalize_or_empty("description"), F.lit(bigram_pattern), 1
        ),
        F.transform(tokenize("code"), lambda token: F.concat(F.lit("code:"), token)),
        F.array(build_prefixed_term("uom"), build_prefixed_term("item_type")),
    )


def _classify(items: DataFrame) -> tuple[DataFrame, str | None]:
    """Return the items with ``predicted_key`` and ``confidence``, and the majority training label.

    Items with no terms in the training vocabulary fall back to the majority label.
    """
    class_counts = materialize(
        items.filter("split = 'train'").groupBy("category_key").count()
    )
    majority_class_expr = F.min(
        F.struct((-F.col("count")).alias("rank"), "category_key", "count")
    )
    majority_class, training_count = class_counts.agg(
        majority_class_expr, F.sum("count")
    ).first()
    if not training_count:
        null_predictions = (
            "string(NULL) AS predicted_key",
            "double(NULL) AS confidence",
        )
        return items.selectExpr("*", *null_predictions), None
    scores = materialize(_compute_log_scores(items, class_counts))
    best_scores = scores.groupBy("id").agg(
        F.max(F.struct("score", "category_key")).alias("best")
    )
    predictions = (
        scores.join(best_scores, "id")
        .groupBy("id", F.col("best.category_key").alias("predicted_key"))
        .agg(
            (1 / F.sum(F.exp(F.col("score") - F.col("best.score")))).alias("confidence")
        )
    )
    majority_label = majority_class["category_key"]
    prior = majority_class["count"] / training_count
    fallback = {"predicted_key": majority_label, "confidence": prior}
    return items.join(predictions, "id", "left").fillna(fallback), majority_label


def _compute_log_scores(items: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Compute each item's naive Bayes log ``score`` for the categories it shares a term with.

    The model is a DataFrame of counts per term and category, so it scales to any number of both.
    """
    terms = items.withColumn("term", F.explode(F.array_distinct("terms")))
    term_counts = materialize(
        terms.filter("split = 'train'").groupBy("term", "category_key").count()
    )
    total_pseudocount = SMOOTHING * term_counts.select("term").distinct().count()
    unseen_log_probs = term_counts.groupBy("category_key").agg(
        F.log(SMOOTHING / (F.sum("count") + total_pseudocount)).alias("per_term")
    )
    terms = terms.select("id", "term")
    known_term_counts = (
        semi_join(terms, term_counts, "term")
        .groupBy("id")
        .agg(F.count("*").alias("known_terms"))
    )
    evidence = (
        lookup(terms, term_counts, "term", "inner")
        .groupBy("id", "category_key")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"))
    )
    candidates = lookup(
        evidence.join(known_term_counts, "id"),
        class_counts.join(unseen_log_probs, "category_key"),
        "category_key",
    )
    score = (
        F.log("count") + F.col("known_terms") * F.col("per_term") + F.col("evidence")
    )
    return candidates.select("id", "category_key", score.alias("score"))
