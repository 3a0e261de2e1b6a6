"""Repeat-purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.sources.tables import read_lake
from tillflow.workspace import cached, materialize

PREDICT_FROM = date(2026, 3, 17)
HORIZON_DAYS = 14

_FEATURES = ("days_since_last", "days_since_first", "active_days")
_REGULARISATION = 0.001


def predict_repeat_purchases(
    lake: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each existing buyer's purchase probability and outcome for the horizon from ``start``.

    A logistic regression is trained on features as of one horizon earlier, so all training labels
    are known by ``start``.
    """
    horizon = timedelta(days=horizon_days)
    purchases = drop_unknown(lake, "user_id")
    purchase_days = materialize(
        filter_by_date_range(purchases, before=start + horizon)
        .select("user_id", "purchase_date")
        .distinct()
    )
    probability = _fit(
        _build_features_as_of(purchase_days, start - horizon, horizon_days)
    )
    order_counts = (
        filter_by_date_range(purchases, before=start)
        .groupBy("user_id")
        .agg(F.count_distinct("purchase_id").alias("earlier_orders"))
    )
    return order_counts.join(
        _build_features_as_of(purchase_days, start, horizon_days), "user_id"
    ).select(
        "user_id", "earlier_orders", "bought_again", probability.alias("probability")
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, start: date = PREDICT_FROM
) -> DataFrame:
    """Return each buyer's two-week repeat-purchase probability and the actual outcome."""
    return predict_repeat_purchases(read_lake(spark, data_dir), start)


def _build_features_as_of(
    purchase_days: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build features and the repeat-purchase label for buyers with a purchase before ``as_of``."""
    days_ago = F.datediff(F.lit(as_of), "purchase_date")
    prior_days_ago = F.when(days_ago > 0, days_ago)
    return (
        purchase_days.groupBy("user_id")
        .agg(
            F.min(prior_days_ago).alias("days_since_last"),
            F.max(prior_days_ago).alias("days_since_first"),
            F.count(prior_days_ago).alias("active_days"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(F.col("active_days") > 0)
    )


def _fit(buyer_features: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Buyers with identical features and labels are aggregated into one weighted example, so training
    cost doesn't grow with the number of buyers.
    """
    features = [F.log1p(name) for name in _FEATURES]
    example_counts = buyer_features.groupBy(
        *_FEATURES, F.col("bought_again").cast("int").alias("label")
    ).count()
    with cached(
        example_counts.withColumn("features", array_to_vector(F.array(*features)))
    ) as examples:
        total_count, positive_count = examples.agg(
            F.zeroifnull(F.sum("count")),
            F.zeroifnull(F.sum(F.col("count") * F.col("label"))),
        ).first()
        if positive_count in (0, total_count):
            # With fewer than two classes there is nothing to fit; use the smoothed base rate.
            return F.lit((positive_count + 1) / (total_count + 2))
        model = LogisticRegression(weightCol="count", regParam=_REGULARISATION).fit(
            examples
        )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
