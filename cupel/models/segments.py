"""Cluster customers into four segments by transaction frequency and average spend."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cupel.functions.amounts import is_finite
from cupel.sources import files
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import load

SEGMENT_COUNT = 4
FEATURES = ("log_count", "log_average")


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and segment centroids in the scaled feature space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        """Return the features standardised to zero mean and unit variance. Constant features become 0."""
        return [
            (col(name) - mean) * factor
            for name, mean, factor in zip(FEATURES, self.means, self.factors)
        ]

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
        candidates = [
            struct(
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(self.scaled(), centroid)
                ).alias("distance"),
                lit(segment).alias("segment"),
            )
            for segment, centroid in enumerate(self.centres)
        ]
        return array_min(array(*candidates))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column to customer features. Also works for customers not seen in training."""
        return features_df.withColumn("segment", self.nearest()["segment"])


def build_customer_features(history_df: DataFrame) -> DataFrame:
    """Compute the log-transformed count and mean of each customer's positive amounts."""
    valid_df = history_df.where(
        col("customer_id").isNotNull() & is_finite("amount") & (col("amount") > 0)
    )
    return valid_df.groupBy("customer_id").agg(
        log(count("*")).alias("log_count"), log1p(avg("amount")).alias("log_average")
    )


def fit(features_df: DataFrame) -> SegmentModel:
    """Cluster all customers with k-means.

    K-means can converge to a poor local optimum, so it is compared with a baseline that splits each feature at its
    mean. The model with the lower sum of squared distances is returned.
    """
    base_model = _fit_scaler(features_df)
    quadrants = features_df.groupBy(*(value > 0 for value in base_model.scaled()))
    quadrant_centroids = sorted(
        row[-1]
        for row in quadrants.agg(array(*map(avg, base_model.scaled()))).collect()
    )
    if not quadrant_centroids:
        return base_model
    vectors_df = features_df.select(
        array_to_vector(array(*base_model.scaled())).alias("features")
    )
    kmeans_centroids = [
        centroid.tolist()
        for centroid in KMeans(k=SEGMENT_COUNT, seed=1, tol=1e-2)
        .fit(vectors_df)
        .clusterCenters()
    ]
    candidates = [
        _reseed_empty_segments(features_df, replace(base_model, centres=centroids))
        for centroids in (sorted(kmeans_centroids), quadrant_centroids)
    ]
    model, _ = min(candidates, key=lambda candidate: candidate[1])
    return model


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and the segment assigned by the saved model."""
    features_df = truncate_lineage(
        build_customer_features(load(spark, data_dir, "silver_history"))
    )
    path = f"{new_scratch_path(spark, 'segments')}/model.json"
    files.create_json(spark, path, asdict(fit(features_df)))
    return SegmentModel(**files.read_json(spark, path)).assign(features_df)


def _fit_scaler(features_df: DataFrame) -> SegmentModel:
    means = [coalesce(avg(name), lit(0.0)) for name in FEATURES]
    stddevs = [when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES]
    means, stddevs = features_df.agg(array(*means), array(*stddevs)).first()
    return SegmentModel(
        means,
        [1 / stddev if stddev else 0.0 for stddev in stddevs],
        centres=[[0.0] * len(FEATURES)],
    )


def _reseed_empty_segments(
    features_df: DataFrame, model: SegmentModel
) -> tuple[SegmentModel, float]:
    """Reseed empty clusters at the farthest points, and return the model and its sum of squared distances."""
    while True:
        segment_stats = _collect_segment_stats(features_df, model)
        farthest = max(stats.worst for stats in segment_stats)
        if len(segment_stats) == SEGMENT_COUNT or farthest.distance == 0:
            return model, sum(stats.cost for stats in segment_stats)
        model = replace(
            model,
            centres=[
                *(model.centres[stats.segment] for stats in segment_stats),
                farthest.point,
            ],
        )


def _collect_segment_stats(features_df: DataFrame, model: SegmentModel) -> list[Row]:
    assigned_df = features_df.select(
        inline(array(model.nearest())), array(*model.scaled()).alias("point")
    )
    stats_df = assigned_df.groupBy("segment").agg(
        F.sum("distance").alias("cost"),
        F.max(struct("distance", "point")).alias("worst"),
    )
    return sorted(stats_df.collect())
