"""Imputation of missing payment methods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.grouping import argmax, sum_counts_where
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.schemas import UNKNOWN
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

TRAINING_CUTOFF = date(2026, 3, 17)

_CONTEXT_COLUMNS = ["country", "device_type"]
_PREDICTION_KEY = ["user_id", *_CONTEXT_COLUMNS]


def with_predicted_method(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``predicted_method`` to rows with a buyer, a country and a device.

    Predicts the buyer's most frequent payment method. New buyers fall back to the mode for their
    country and device, then to the global mode. The prediction is null if ``history`` has no
    known payment method.
    """
    counts = materialize(
        drop_unknown(history, "payment_method")
        .groupBy(*_PREDICTION_KEY, "payment_method")
        .count()
    )

    def get_modal_method(group_columns: list[str], alias: str) -> DataFrame:
        method_counts = counts.groupBy(*group_columns, "payment_method").agg(
            F.sum("count").alias("uses")
        )
        return method_counts.groupBy(group_columns).agg(
            argmax("payment_method", F.col("uses")).alias(alias)
        )

    global_mode = get_modal_method([], "_overall").scalar()
    return (
        df.join(get_modal_method(["user_id"], "_own"), "user_id", "left")
        .join(
            materialize(get_modal_method(_CONTEXT_COLUMNS, "_local")),
            _CONTEXT_COLUMNS,
            "left",
        )
        .select(
            *df.columns,
            F.coalesce("_own", "_local", global_mode).alias("predicted_method")
        )
    )


def impute_payment_methods(lake: DataFrame, start: date) -> DataFrame:
    """Predict the payment method per buyer, country and device from ``start`` onward.

    Earlier rows are used for training. Holdout rows with a known method measure accuracy.
    """
    method = F.col("payment_method")
    holdout_counts = (
        filter_by_date_range(lake, since=start)
        .groupBy(*_PREDICTION_KEY, method)
        .count()
    )
    return (
        with_predicted_method(holdout_counts, filter_by_date_range(lake, before=start))
        .groupBy(*_PREDICTION_KEY, "predicted_method")
        .agg(
            sum_counts_where(method == UNKNOWN).alias("unknown_rows"),
            sum_counts_where(method != UNKNOWN).alias("known_rows"),
            sum_counts_where(method == F.col("predicted_method")).alias("correct_rows"),
        )
        .select(
            *_PREDICTION_KEY,
            "unknown_rows",
            "known_rows",
            "predicted_method",
            "correct_rows"
        )
    )


def payment_method_imputation(
    spark: SparkSession, data_dir: str, start: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict payment methods for the holdout period and count the correct predictions."""
    return impute_payment_methods(read_lake(spark, data_dir), start)
