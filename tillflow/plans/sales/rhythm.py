"""Sales over time: weekly seasonality and daily trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, sum_revenue, to_cents
from tillflow.functions.times import WEEKDAYS
from tillflow.operators.calendar import fill_missing_dates
from tillflow.operators.purchases import filter_by_date_range
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize


def aggregate_by_hour_of_week(lake: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue for all 168 hours of the week, in the shop's local time."""
    grid = (
        lake.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.lit(list(WEEKDAYS))).alias("index", "day_of_week"))
        .select(
            "day_of_week",
            F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
            (F.col("index") + 1).alias("weekday_number"),
        )
    )
    hourly_sales = lake.groupBy("day_of_week", "hour").agg(
        F.count("*").alias("row_count"), sum_revenue().alias("revenue")
    )
    global_window = Window.partitionBy()
    return (
        grid.join(hourly_sales, ["day_of_week", "hour"], "left")
        .fillna({"row_count": 0, "revenue": 0.0})
        .withColumn(
            "share", F.try_divide("row_count", F.sum("row_count").over(global_window))
        )
    )


def compute_revenue_trend(lake: DataFrame) -> DataFrame:
    """Compute daily revenue and trailing metrics per category, filling missing dates with zero."""
    daily_revenue = materialize(
        filter_by_date_range(lake)
        .groupBy("category", "purchase_date")
        .agg(sum_revenue().alias("revenue"))
    )
    date_window = Window.partitionBy("category").orderBy("purchase_date")
    month_window = Window.partitionBy("category", F.trunc("purchase_date", "month"))
    total_cents = F.sum(to_cents("revenue"))
    revenue_7d = from_cents(total_cents.over(date_window.rowsBetween(-6, 0)))
    return (
        fill_missing_dates(daily_revenue, ["category"])
        .fillna({"revenue": 0.0})
        .withColumns(
            {
                "mean_7d": F.when(
                    F.row_number().over(date_window) >= 7, revenue_7d / 7
                ),
                "month_to_date": from_cents(
                    total_cents.over(month_window.orderBy("purchase_date"))
                ),
                "week_ago_revenue": F.lag("revenue", 7).over(date_window),
            }
        )
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases and revenue by weekday and hour, as a complete grid."""
    return aggregate_by_hour_of_week(read_lake(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per category with a 7-day moving average, month-to-date total and 7-day lag."""
    return compute_revenue_trend(read_lake(spark, data_dir))
