"""Approximate quantiles and heavy hitters using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.purchases import filter_by_date_range
from tillflow.sources.tables import read_lake

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Values that appear in at least this fraction of rows are always reported.
HEAVY_HITTER_THRESHOLD = 0.01
# The frequent-items sketch's error is at most 3.5 / MAX_TRACKED_VALUES of all rows (under 0.1%).
MAX_TRACKED_VALUES = 4096


def estimate_amount_quantiles(lake: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of amounts per category and week."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_by_date_range(lake)
        .filter(F.col("total_amount").isNotNull())
        .groupBy("category", F.trunc("purchase_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("total_amount").alias("min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("total_amount").alias("max_amount"),
        )
    )


def find_heavy_hitters(
    lake: DataFrame, columns: tuple[str, ...] = ("user_id", "product")
) -> DataFrame:
    """Find values that appear in about 1% of rows or more, in one pass without shuffling raw values.

    The threshold is lowered by the sketch's maximum error to avoid false negatives.
    """
    threshold = HEAVY_HITTER_THRESHOLD - 3.5 / MAX_TRACKED_VALUES
    max_items = F.lit(int(1 / (threshold - 3.5 / MAX_TRACKED_VALUES)))
    top_k_aggs = (
        F.call_function(
            "approx_top_k", F.col(name), max_items, F.lit(MAX_TRACKED_VALUES)
        ).alias(name)
        for name in columns
    )
    return (
        lake.agg(F.count("*").alias("total_rows"), *top_k_aggs)
        .unpivot("total_rows", list(columns), "column_name", "leaders")
        .select(
            "column_name",
            F.inline("leaders").alias("item", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per category and week."""
    return estimate_amount_quantiles(read_lake(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent users and products in the lake, with approximate row counts."""
    return find_heavy_hitters(read_lake(spark, data_dir))
