"""Failure recovery prediction and feed volume forecasting from historical data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tidegate.envelope import field
from tidegate.functions.times import moment
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.rates import estimate_additive_rates
from tidegate.operators.retries import transient
from tidegate.plans.orders import with_payload_shape
from tidegate.policies import RetryPolicy
from tidegate.sources.tables import read_table
from tidegate.storage import materialize

# Model features and their smoothing strength: the sample count at which a category's effect is shrunk by half.
RECOVERY_FEATURES = {
    "error_type": 5,
    "source_name": 50,
    "payload_shape": 50,
    "stage": 50,
}

HOLDOUT_DAYS = 14

# A day is anomalous if its absolute error exceeds both this record count and this fraction of the forecast.
ANOMALY_RECORD_THRESHOLD = 10
ANOMALY_RATIO_THRESHOLD = 0.5


def replay_success_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 4, 14),
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Predict the recovery probability (``chance``) of recent transient failures, training on earlier ones.

    ``recovered`` is true once resolved, false once retries are exhausted, and null while pending.
    """
    entries_df = read_table(spark, data_dir, "dead_letters")
    transient_df = with_payload_shape(
        transient(entries_df, read_table(spark, data_dir, "error_types"))
    )
    label_expr = f"""CASE WHEN resolved_at IS NOT NULL THEN true
                         WHEN attempts >= {policy.max_attempts} THEN false END AS recovered"""
    is_past = (field("failed_at") < moment(train_before)).alias("is_past")
    examples_df = materialize(
        transient_df.select(
            "dlq_id", *RECOVERY_FEATURES, is_past, expr(label_expr)
        ).distinct()
    )

    labeled_df = examples_df.withColumn("lesson", expr("IF(is_past, recovered, NULL)"))
    features = struct(*RECOVERY_FEATURES).alias("features")
    model_df = estimate_additive_rates(labeled_df, "lesson", RECOVERY_FEATURES).select(
        features, "chance"
    )
    holdout_df = examples_df.filter("NOT is_past").select(
        "dlq_id", "recovered", features
    )
    return holdout_df.join(broadcast_if_small(model_df), "features").drop("features")


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's daily record count over the holdout period and flag anomalies.

    Volumes have weekly seasonality, so the forecast is the source's mean for the same weekday in the
    training period, including days with no records.
    """
    feed_df = read_table(spark, data_dir, "order_feed").withColumn(
        "on_date", expr("date(extracted_at)")
    )
    training_range_df = feed_df.agg(
        expr(f"struct(min(on_date) AS first, max(on_date) - {HOLDOUT_DAYS} AS last)")
    )
    daily_counts_df = (
        feed_df.groupBy("source_name", "on_date")
        .agg(expr("count(DISTINCT record_id) AS records"))
        .withColumn("training", training_range_df.scalar())
    )
    # Pair each daily count with every holdout date so that holdout dates with no records still get a row.
    holdout_dates = f"explode(sequence(training.last + 1, training.last + {HOLDOUT_DAYS})) AS target"
    is_training_sample = (
        "on_date <= training.last AND weekday(on_date) = weekday(target)"
    )
    weekday_count = "datediff(target, training.first) DIV 7 - (datediff(target, training.last) - 1) DIV 7"
    stats_df = (
        daily_counts_df.selectExpr("*", holdout_dates)
        .groupBy("source_name", "target", expr(weekday_count).alias("such_days"))
        .agg(
            expr("bool_or(on_date <= training.last) AS is_trained"),
            expr("sum(IF(on_date = target, records, 0)) AS actual"),
            expr(f"sum(IF({is_training_sample}, records, 0)) AS seen"),
        )
    )
    forecast_df = stats_df.filter("is_trained").selectExpr(
        "source_name",
        "target AS on_date",
        "actual",
        "zeroifnull(try_divide(seen, such_days)) AS expected",
    )
    tolerance = (
        f"greatest({ANOMALY_RECORD_THRESHOLD}, expected * {ANOMALY_RATIO_THRESHOLD})"
    )
    return forecast_df.withColumn(
        "unusual", expr(f"abs(actual - expected) > {tolerance}")
    )
