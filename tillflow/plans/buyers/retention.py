"""Buyer retention reports: active users, weekly cohorts and repurchase intervals.

Each report first reduces a buyer's purchases to distinct days or weeks, so even a heavily skewed
account contributes only one row per day to a window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.operators.grouping import sum_counts_where
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.operators.quantiles import percentile_position
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def count_active_users(
    lake: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return exact active buyer counts per day for each trailing window in ``window_days``.

    Each purchase date counts only until the buyer's next one, so a buyer is counted once per day.
    Only aggregated counts, never individual buyers, are exploded across the calendar.
    """
    max_window_days = max(window_days)
    day = F.col("purchase_date")
    user_window = Window.partitionBy("user_id").orderBy(day)
    days_covered = F.least(
        F.datediff(F.lead(day).over(user_window), day), F.lit(max_window_days)
    )
    visit_counts = materialize(
        filter_by_date_range(drop_unknown(lake, "user_id"))
        .select("user_id", day)
        .distinct()
        .select(
            day,
            days_covered.alias("days"),
            F.lag(day).over(user_window).isNull().alias("is_first"),
        )
        .groupBy(day, "days", "is_first")
        .count()
    )
    age = F.col("age")
    active_counts = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add(day, age).alias("purchase_date"))
        .agg(
            *(
                sum_counts_where(age < days).alias(f"users_{days}d")
                for days in window_days
            ),
            sum_counts_where((age == 0) & F.col("is_first")).alias("new_users"),
        )
    )
    date_spine = visit_counts.select(
        F.explode(F.sequence(F.min(day), F.max(day))).alias("purchase_date")
    )
    return date_spine.join(active_counts, "purchase_date", "left").fillna(0)


def compute_cohort_retention(lake: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by week of first purchase."""
    week = F.col("week")
    activity = materialize(
        filter_by_date_range(drop_unknown(lake, "user_id"))
        .groupBy("user_id", F.trunc("purchase_date", "week").alias("week"))
        .agg(F.sum(to_cents()).alias("cents"))
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week)
        .agg(F.count("*").alias("active_users"), F.sum("cents").alias("cents"))
    )
    return (
        activity.filter(week == F.col("cohort_week"))
        .select("cohort_week", F.col("active_users").alias("cohort_size"))
        .withColumn("last_week", activity.agg(F.max(week)).scalar())
        .withColumn("days", F.datediff("last_week", "cohort_week"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "days", F.lit(7))))
        .withColumn("week", F.date_add("cohort_week", "days_later"))
        .join(activity, ["cohort_week", "week"], "left")
        .fillna({"active_users": 0})
        .select(
            "cohort_week",
            (F.col("days_later") / 7).cast("int").alias("weeks_later"),
            "cohort_size",
            "active_users",
            (F.col("active_users") / F.col("cohort_size")).alias("retention"),
            from_cents(F.col("cents")).alias("revenue"),
        )
    )


def compute_purchase_intervals(lake: DataFrame) -> DataFrame:
    """Summarize the days between a buyer's consecutive purchase dates within each category."""
    visit_window = Window.partitionBy("user_id", "category").orderBy("purchase_date")
    gap, visit_number = F.col("gap"), F.col("visit")
    gap_counts = (
        filter_by_date_range(drop_unknown(lake, "user_id"))
        .select("user_id", "category", "purchase_date")
        .distinct()
        .withColumn("visit", F.row_number().over(visit_window))
        .withColumn(
            "gap",
            F.datediff("purchase_date", F.lag("purchase_date").over(visit_window)),
        )
        .groupBy("category", gap)
        .agg(
            F.count_if(visit_number == 1).alias("first_visits"),
            F.count_if(visit_number == 2).alias("second_visits"),
            F.count(gap).alias("intervals"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("upto") >= percentile_position(percent)(F.col("total")), gap)
        )

    category_window = Window.partitionBy("category")
    interval_count = F.sum("intervals")
    return (
        gap_counts.withColumn("upto", interval_count.over(category_window.orderBy(gap)))
        .withColumn("total", interval_count.over(category_window))
        .groupBy("category")
        .agg(
            F.sum("first_visits").alias("buyers"),
            F.sum("second_visits").alias("repeat_buyers"),
            interval_count.alias("interval_count"),
            F.try_divide(F.sum(gap * F.col("intervals")), interval_count).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active buyers, and new buyers, for each day."""
    return count_active_users(read_lake(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many buyers in each weekly cohort purchase again in later weeks."""
    return compute_cohort_retention(read_lake(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days between repeat purchases in each category."""
    return compute_purchase_intervals(read_lake(spark, data_dir))
