"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.buyers.profiles import compute_rfm_metrics
from tillflow.sources.tables import read_lake
from tillflow.workspace import cached

NUM_SEGMENTS = 5
FEATURES = ("z_orders", "z_revenue", "z_recency")

_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 0.01
# For training, buyers are binned into grid cells 0.1 standard deviations wide.
_GRID_DECIMALS = 1


def build_standardised_features(lake: DataFrame) -> DataFrame:
    """Compute z-scores of each buyer's log-transformed order count, revenue and recency."""
    raw_features = (
        F.col("orders_count"),
        F.greatest("revenue", F.lit(0.0)),
        F.col("recency_days"),
    )
    log_features = compute_rfm_metrics(lake).select(
        "user_id",
        *(F.log1p(value).alias(name) for name, value in zip(FEATURES, raw_features))
    )
    feature_stats = log_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    return log_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in feature_stats.asDict().items()
        }
    )


def segment_buyers(lake: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each buyer to the nearest of ``num_segments`` k-means centroids."""
    buyer_features = build_standardised_features(lake)
    model = _fit(buyer_features, num_segments)
    if model is None:
        return buyer_features.withColumn("segment", F.lit(0))
    buyer_vectors = buyer_features.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    return model.transform(buyer_vectors).drop("features")


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five RFM segments."""
    return segment_buyers(read_lake(spark, data_dir))


def _fit(buyer_features: DataFrame, num_segments: int) -> KMeansModel | None:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Trains on weighted grid cells, whose count barely grows with the number of buyers. Returns None
    if there are fewer than two cells.
    """
    binned_features = buyer_features.groupBy(
        *(F.round(name, _GRID_DECIMALS) for name in FEATURES)
    ).agg(
        array_to_vector(F.array(*map(F.avg, FEATURES))).alias("features"),
        F.count("*").alias("buyers"),
    )
    estimator = KMeans(
        k=num_segments,
        weightCol="buyers",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
    )
    with cached(binned_features.select("features", "buyers")) as cells:
        if cells.count() < 2:
            return None
        inherit_job_group = inheritable_thread_target(cells.sparkSession)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inherit_job_group(estimator.fit), cells, {estimator.seed: seed}
                )
                for seed in _SEEDS
            ]
        return min(
            (future.result() for future in futures),
            key=lambda model: model.summary.trainingCost,
        )
