"""Metrics by category and calendar period, and the overcount caused by duplicate rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.functions.times import enclosing_periods
from tillflow.operators.grouping import sum_counts_where
from tillflow.operators.metrics import (
    DISTINCT_COUNTS,
    TOTALS_SCHEMA,
    doc_id,
    aggregate_measures,
    total_aggregates,
    with_sums_and_means,
)
from tillflow.operators.purchases import filter_by_date_range
from tillflow.schemas import ENRICHED_SCHEMA, MEASURES_SCHEMA, UNKNOWN
from tillflow.sources.tables import read_lake

GRAINS = ("week", "month", "year")

_ID_KINDS = tuple(enumerate(DISTINCT_COUNTS))


def compute_category_metrics(lake: DataFrame) -> DataFrame:
    """Compute the six measures per day and category. Sums are additive; distinct counts are not."""
    metrics = aggregate_measures(
        filter_by_date_range(lake), "purchase_date", "category"
    )
    return metrics.select(doc_id().alias("doc_id"), "category", *MEASURES_SCHEMA.names)


def compute_period_metrics(lake: DataFrame) -> DataFrame:
    """Compute the six measures per week, month and year.

    Each ID is counted on the first day it appears in a period, so one pass covers all three grains.
    """
    purchases = filter_by_date_range(lake)
    periods = enclosing_periods(F.col("purchase_date"), GRAINS)
    period_totals = (
        purchases.groupBy("purchase_date")
        .agg(*total_aggregates())
        .select(F.inline(periods), *TOTALS_SCHEMA.names)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in TOTALS_SCHEMA.names))
    )
    previous_date = F.col("seen_before")
    distinct_counts = (
        _count_id_occurrences(purchases)
        .select("*", F.inline(periods))
        .filter(previous_date.isNull() | (previous_date < F.col("period_start")))
        .groupBy("grain", "period_start")
        .agg(
            *(
                sum_counts_where(F.col("kind") == kind).alias(name)
                for kind, name in _ID_KINDS
            )
        )
    )
    metrics = with_sums_and_means(period_totals).join(
        distinct_counts, ["grain", "period_start"]
    )
    return metrics.select("grain", "period_start", *MEASURES_SCHEMA.names)


def compute_replay_overcount(lake: DataFrame) -> DataFrame:
    """Compute the daily row count, revenue and quantity attributable to duplicate rows.

    Duplicates match on every column except price, which varies between them. Rows without a
    purchase ID cannot be identified as duplicates.
    """
    dedup_columns = [name for name in ENRICHED_SCHEMA.names if name != "price"]
    row_count = F.col("count")
    duplicate_count = F.when(F.col("purchase_id") != UNKNOWN, row_count - 1).otherwise(
        0
    )
    return (
        filter_by_date_range(lake.groupBy(dedup_columns).count())
        .groupBy("purchase_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            from_cents(F.sum(to_cents() * row_count)).alias("revenue"),
            F.sum(duplicate_count).alias("surplus_rows"),
            from_cents(F.sum(to_cents() * duplicate_count)).alias("surplus_revenue"),
            F.sum(F.zeroifnull("quantity") * duplicate_count).alias("surplus_quantity"),
            from_cents(F.sum(to_cents() * (row_count - duplicate_count))).alias(
                "net_revenue"
            ),
        )
    )


def category_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily metrics by category."""
    return compute_category_metrics(read_lake(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metrics by week, month and year, with exact distinct counts."""
    return compute_period_metrics(read_lake(spark, data_dir))


def daily_replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much resent messages and replayed batches inflate each day's metrics."""
    return compute_replay_overcount(read_lake(spark, data_dir))


def _count_id_occurrences(purchases: DataFrame) -> DataFrame:
    """Count distinct IDs by ``kind``, purchase date and previous occurrence (``seen_before``).

    Deduplicating first limits window skew: even the most frequent ID has only one row per day.
    """
    exploded_ids = F.posexplode(F.array(*DISTINCT_COUNTS.values())).alias("kind", "id")
    id_window = Window.partitionBy("id", "kind").orderBy("purchase_date")
    return (
        purchases.select("purchase_date", exploded_ids)
        .distinct()
        .withColumn("seen_before", F.lag("purchase_date").over(id_window))
        .groupBy("kind", "purchase_date", "seen_before")
        .count()
    )
