"""Data quality checks for the lake: completeness, freshness and volume anomalies."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import (
    HOUR,
    floor_div,
    lake_date,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from tillflow.operators.ordering import pair_with_previous
from tillflow.operators.purchases import filter_valid_event_time, with_event_time
from tillflow.plans.monitoring.heartbeats import STALE_AFTER_SECONDS
from tillflow.schemas import ENRICHED_SCHEMA, PURCHASE_SCHEMA, STRING, UNKNOWN
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

EXPORT_CHECKED_AT = datetime(2026, 3, 31, 9, tzinfo=timezone.utc)
BASELINE_DAYS = 14

_HOURS_PER_DAY = 24
_HOURS_PER_YEAR = 365 * _HOURS_PER_DAY


def count_missing_values(lake: DataFrame) -> DataFrame:
    """Count 'Unknown' or null values per day and column. Rows without a date form one group."""
    missing_conditions = {
        name: (
            F.col(name) == UNKNOWN
            if ENRICHED_SCHEMA[name].dataType == STRING
            else F.col(name).isNull()
        )
        for name in (*PURCHASE_SCHEMA.names, "total_amount")
    }
    return (
        lake.groupBy(lake_date().alias("purchase_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(is_missing).alias(name)
                for name, is_missing in missing_conditions.items()
            ),
        )
        .unpivot(
            ["purchase_date", "row_count"],
            list(missing_conditions),
            "column_name",
            "missing_count",
        )
        .select("purchase_date", "column_name", "row_count", "missing_count")
        .withColumn("missing_share", F.col("missing_count") / F.col("row_count"))
    )


def compute_freshness(
    lake: DataFrame, at: datetime, stale_after: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Compute data freshness per country as of ``at``, ignoring later events as clock skew."""
    valid_event_time = F.when(F.col("event_at") <= F.lit(at), F.col("event_at"))
    return (
        with_event_time(lake)
        .groupBy("country")
        .agg(F.max(valid_event_time).alias("last_event_at"))
        .withColumn("age_seconds", seconds_between(F.col("last_event_at"), F.lit(at)))
        .withColumn(
            "fresh", F.coalesce(F.col("age_seconds") < stale_after, F.lit(False))
        )
    )


def find_empty_hours(lake: DataFrame) -> DataFrame:
    """Find gaps of consecutive UTC hours with no purchases, between the first and last purchase."""
    active_hours = _count_rows_per_hour(lake).select("hour_number")
    year_bucket = floor_div(F.col("hour_number"), _HOURS_PER_YEAR)
    gap_start = F.col("previous.hour_number") + 1
    gap_end = F.col("hour_number")
    return (
        pair_with_previous(
            active_hours, key=[], block=year_bucket, order=["hour_number"]
        )
        .filter(gap_end > gap_start)
        .select(
            time_bucket_start(gap_start, HOUR).alias("gap_start"),
            time_bucket_start(gap_end, HOUR).alias("gap_end"),
            (gap_end - gap_start).alias("empty_hours"),
        )
    )


def compute_volume_z_scores(
    lake: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the z-score of each UTC hour's row count against the same hour on preceding days.

    Hours with no rows are included with a count of 0.
    """
    hourly_counts = materialize(_count_rows_per_hour(lake))
    first_hour = F.col("first")
    last_hour = F.col("last")
    hour = F.col("hour_number")
    first_day_hours = F.sequence(
        first_hour, F.least(last_hour, first_hour + _HOURS_PER_DAY - 1)
    )
    hour_spine = (
        hourly_counts.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
        .withColumn("start", F.explode(first_day_hours))
        .withColumn(
            "hour_number",
            F.explode(F.sequence("start", last_hour, F.lit(_HOURS_PER_DAY))),
        )
    )
    baseline_window = (
        Window.partitionBy("start").orderBy(hour).rowsBetween(-baseline_days, -1)
    )
    return (
        hour_spine.join(hourly_counts, "hour_number", "left")
        .fillna({"row_count": 0})
        .withColumn("expected", F.avg("row_count").over(baseline_window))
        .withColumn("deviation", F.stddev_samp("row_count").over(baseline_window))
        .filter(hour >= first_hour + baseline_days * _HOURS_PER_DAY)
        .select(
            time_bucket_start(hour, HOUR).alias("hour_start"),
            "row_count",
            "expected",
            "deviation",
        )
        .withColumn(
            "z_score", F.try_divide(F.col("row_count") - F.col("expected"), "deviation")
        )
    )


def lake_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values were defaulted or left null during cleaning, per day and column."""
    return count_missing_values(read_lake(spark, data_dir))


def lake_freshness_by_country(
    spark: SparkSession, data_dir: str, at: datetime = EXPORT_CHECKED_AT
) -> DataFrame:
    """Report whether each country had a purchase in the five minutes before ``at``."""
    return compute_freshness(read_lake(spark, data_dir), at)


def lake_empty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hour ranges for which the lake has no purchases."""
    return find_empty_hours(read_lake(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly volume against the same hour of the previous two weeks to reveal spikes and drops."""
    return compute_volume_z_scores(read_lake(spark, data_dir))


def _count_rows_per_hour(lake: DataFrame) -> DataFrame:
    # The stored calendar columns mix time zones, so derive the hour from the timestamp string.
    hour = time_bucket(F.col("event_at"), HOUR).alias("hour_number")
    return (
        filter_valid_event_time(lake).groupBy(hour).agg(F.count("*").alias("row_count"))
    )
