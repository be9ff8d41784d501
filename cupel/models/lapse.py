"""Predict which customers will lapse (make no transaction in the next four weeks).

The model is trained on historical customer snapshots whose four-week label windows all end by the cutoff.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    var_pop,
    when,
)

from cupel.functions import clock
from cupel.sources import files
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2025, 11, 10)
HORIZON_DAYS = 28

# Offsets of the training snapshots, in days before the cutoff.
_SNAPSHOT_AGES = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)


@dataclass(frozen=True)
class LapseModel:
    """A logistic regression model with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted lapse probability for each snapshot row."""
        features = _build_feature_columns()
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


# Fallback when the history is too short to contain both classes. Predicts 0.5 after a full horizon of inactivity.
DEFAULT_MODEL = LapseModel(intercept=-2.0, weights={"idle_days": 2.0 / HORIZON_DAYS})


def aggregate_daily_activity(history_df: DataFrame) -> DataFrame:
    """Count rows per customer and day, excluding implausible timestamps caused by unit errors."""
    valid_df = history_df.where(
        col("customer_id").isNotNull()
        & clock.is_plausible_timestamp(col("event_timestamp"))
    )
    return valid_df.groupBy(
        "customer_id", clock.utc_date("event_timestamp").alias("day")
    ).agg(count("*").alias("rows"))


def build_snapshots(daily_df: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Compute prior activity and the ``lapsed`` label for each as-of date and each customer seen before it."""
    age_days = datediff("as_of", "day")
    is_prior = age_days > 0
    grouped = daily_df.withColumn("as_of", explode(lit(as_of_dates))).groupBy(
        "customer_id", "as_of"
    )
    return grouped.agg(
        F.sum(when(is_prior, col("rows"))).alias("prior_count"),
        F.min(when(is_prior, age_days)).alias("idle_days"),
        F.max(age_days).alias("known_days"),
        count_if(is_prior).alias("active_days"),
        count_if(age_days.between(1, HORIZON_DAYS)).alias("recent_days"),
        (~bool_or(age_days.between(1 - HORIZON_DAYS, 0))).alias("lapsed"),
    ).where(col("prior_count").isNotNull())


def fit(daily_df: DataFrame, cutoff: date) -> LapseModel:
    """Train the model, using only activity before ``cutoff`` for both features and labels."""
    snapshots_df = build_snapshots(
        daily_df.where(col("day") < cutoff),
        [cutoff - timedelta(days=age) for age in _SNAPSHOT_AGES],
    )
    features = _build_feature_columns()
    vector = array_to_vector(array(*features.values()))
    train_df = truncate_lineage(
        snapshots_df.select(
            vector.alias("features"), col("lapsed").cast("double").alias("label")
        )
    )
    if train_df.select("label").distinct().count() < 2:
        log.warning(
            "the history before %s does not show both outcomes, so the model is untrained",
            cutoff,
        )
        return DEFAULT_MODEL
    lr_model = LogisticRegression(regParam=0.005, tol=1e-4).fit(train_df)
    return LapseModel(
        lr_model.intercept,
        dict(zip(features, lr_model.coefficients.toArray().tolist())),
    )


def evaluate(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the model's ROC AUC and mean squared error, along with those of simple baselines."""

    def compute_auc(score_col: str) -> float:
        scores_df = predictions_df.select(
            col(score_col).cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(scores_df)

    label = col("lapsed").cast("double")
    errors_df = predictions_df.agg(
        count("*").alias("customers"),
        avg((col("lapse_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("squared_error_of_best_constant"),
    )
    auc_metrics = {
        "auc": compute_auc("lapse_probability"),
        "auc_of_idle_days": compute_auc("idle_days"),
    }
    return {**errors_df.first().asDict(), **auc_metrics}


def backtest(history_df: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Fit at ``cutoff``, save ``model.json`` and ``measures.json`` in ``output_dir``, and return the predictions."""
    spark = history_df.sparkSession
    daily_df = truncate_lineage(aggregate_daily_activity(history_df))
    model = fit(daily_df, cutoff)
    files.create_json(spark, f"{output_dir}/model.json", asdict(model))

    columns = [
        "customer_id",
        "prior_count",
        "idle_days",
        "lapsed",
        model.probability().alias("lapse_probability"),
    ]
    predictions_df = truncate_lineage(
        build_snapshots(daily_df, [cutoff]).select(*columns)
    )
    metrics = evaluate(predictions_df)
    files.create_json(spark, f"{output_dir}/measures.json", metrics)
    log.info("lapse model at %s: %s", cutoff, metrics)
    return predictions_df


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's lapse probability and actual outcome for the four weeks starting at the cutoff."""
    return backtest(
        load(spark, data_dir, "silver_history"),
        cutoff,
        new_scratch_path(spark, "lapse-model"),
    )


def _build_feature_columns() -> dict[str, Column]:
    daily_activity_rate = col("active_days") / (
        col("known_days") - col("idle_days") + 7
    )
    return {
        "idle_days": col("idle_days").cast("double"),
        "log_idle_days": F.log("idle_days"),
        "log_active_days": F.log("active_days"),
        "log_recent_days": log1p("recent_days"),
        # Inactivity is a stronger signal for customers who used to transact daily.
        "log_missed_days": log1p(daily_activity_rate * col("idle_days")),
    }
