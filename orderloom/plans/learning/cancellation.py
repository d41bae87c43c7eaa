"""Predict order cancellation risk, since jobs are sent as soon as an order is ingested."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import first_true_name, timestamp_ntz_literal
from orderloom.functions.text import normalize_or_empty, matches
from orderloom.operators.documents import filter_documents_by_type
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import RunningSum, scan
from orderloom.schemas import CANCELLED, COMPLETE, SALES_ORDER
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize
from orderloom.sources.store import write_tables

NUM_FOLDS = 5
# Number of orders above which a customer's or warehouse's own rate outweighs the global prior.
TARGET_ENCODING_PRIOR_WEIGHT = 8


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Score every sales order with a creation date, using features known at order entry.

    The model is trained on closed orders created before ``train_before``. Its ROC AUC on
    later closed orders is written to ``cancellation_auc``.
    """
    orders = materialize(
        _build_order_features(InputTables(spark, data_dir), train_before)
    )
    base_rate = orders.agg(F.avg("label")).first()[0]
    if base_rate is None or base_rate in (0, 1):
        scored_orders = orders.withColumn(
            "risk", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        scored_orders = _add_risk_score(orders, base_rate)
    scores = materialize(
        scored_orders.select("document_id", "split", "cancelled", "risk")
    )
    auc = area_under_roc(scores.filter("split = 'test'"))
    tables = {"cancellation_scores": scores, "cancellation_auc": auc}
    return write_tables(out_dir, tables).read("cancellation_scores")


def _build_order_features(inputs: InputTables, train_before: datetime) -> DataFrame:
    """Build one row of features per order. Only training orders have a ``label``."""
    order_sizes = inputs.lines.groupBy("document_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.greatest("qty", F.lit(0))).alias("total_qty"),
    )
    orders = filter_documents_by_type(
        inputs.headers.filter("create_date IS NOT NULL"), SALES_ORDER
    )
    is_cancelled = F.when(
        matches("status", CANCELLED, COMPLETE), matches("status", CANCELLED)
    )
    is_before_cutoff = F.col("create_date") < timestamp_ntz_literal(train_before)
    return orders.join(order_sizes, "document_id", "left").select(
        "document_id",
        first_true_name(
            open=is_cancelled.isNull(), train=is_before_cutoff, test=F.lit(True)
        ).alias("split"),
        is_cancelled.alias("cancelled"),
        F.when(is_before_cutoff, is_cancelled.cast("double")).alias("label"),
        F.pmod(F.xxhash64("document_id"), F.lit(NUM_FOLDS)).cast("int").alias("fold"),
        normalize_or_empty("trading_partner_code").alias("customer"),
        normalize_or_empty("erp_location").alias("warehouse"),
        F.datediff("due_date", "create_date").alias("lead_days"),
        "line_count",
        "total_qty",
    )


def _add_target_encoding(orders: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Add ``<key>_odds``: the smoothed log odds of cancellation among the key's training orders.

    Training orders use out-of-fold encoding to prevent target leakage.
    """

    def compute_log_odds(excluded_fold: int) -> Column:
        label = F.when(F.col("fold") != excluded_fold, F.col("label"))
        smoothed_positives = (
            F.count_if(label == 1) + TARGET_ENCODING_PRIOR_WEIGHT * base_rate
        )
        return F.log(
            smoothed_positives
            / (F.count_if(label == 0) + TARGET_ENCODING_PRIOR_WEIGHT * (1 - base_rate))
        )

    encodings = orders.groupBy(key).agg(
        F.array(*map(compute_log_odds, range(NUM_FOLDS + 1))).alias("odds")
    )
    fold_index = F.when(F.isnull("label"), NUM_FOLDS).otherwise(F.col("fold"))
    joined = lookup(orders, encodings, key)
    return joined.withColumn(f"{key}_odds", F.get("odds", fold_index)).drop("odds")


def _add_risk_score(orders: DataFrame, base_rate: float) -> DataFrame:
    features = [
        F.col("customer_odds"),
        F.col("warehouse_odds"),
        F.log1p(F.greatest("lead_days", F.lit(0))),
        F.isnull("lead_days").cast("int"),
        F.log1p(F.coalesce("line_count", F.lit(0))),
        F.log1p(F.coalesce("total_qty", F.lit(0))),
    ]
    encoded_orders = materialize(
        _add_target_encoding(
            _add_target_encoding(orders, "customer", base_rate), "warehouse", base_rate
        )
    )
    training_data = encoded_orders.filter("label IS NOT NULL").select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return encoded_orders.withColumn(
        "risk", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return a single row with the order count and ROC AUC.

    AUC is the probability that a cancelled order scores higher than a completed one, with ties
    counted as half.
    """
    counts_by_score = scores.groupBy("split", "risk").agg(
        F.count_if("cancelled").cast("double").alias("cancelled"),
        F.count_if(~F.col("cancelled")).cast("double").alias("completed"),
    )
    cumulative_counts = scan(
        counts_by_score, ["split"], ["risk"], at_or_below=RunningSum(F.col("completed"))
    )
    u_statistic = F.sum(
        F.col("cancelled") * (F.col("at_or_below") - F.col("completed") / 2)
    )
    return cumulative_counts.agg(
        F.sum(F.col("cancelled") + F.col("completed")).cast("bigint").alias("orders"),
        F.try_divide(u_statistic, F.sum("cancelled") * F.sum("completed")).alias(
            "area_under_roc"
        ),
    )
