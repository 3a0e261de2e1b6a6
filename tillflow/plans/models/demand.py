"""Daily order forecasting by category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.operators.purchases import filter_by_date_range
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

FORECAST_FROM = date(2026, 3, 24)
HORIZON_DAYS = 7
# Training uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 14


def forecast_orders(
    lake: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily orders per category from ``start``, with actuals and a mean baseline.

    A category's forecast is its weighted share of historical orders times the shop-wide forecast,
    because individual categories are too noisy to fit their own trend and weekly seasonality.
    """
    day_offset = F.col("ahead")
    orders = F.col("orders")
    daily_orders = materialize(
        filter_by_date_range(lake, before=start + timedelta(days=horizon_days))
        .groupBy("category", F.datediff("purchase_date", F.lit(start)).alias("ahead"))
        .agg(F.count_distinct("purchase_id").alias("orders"))
    )
    history = daily_orders.filter(day_offset < 0)
    weight = F.pow(2.0, day_offset / half_life_days)
    weighted_orders = F.sum(weight * orders)
    first_day_offset, total_weighted_orders = history.agg(
        F.min(day_offset), weighted_orders
    ).first()
    history_days = -(first_day_offset or -1)
    category_stats = history.groupBy("category").agg(
        (F.sum(orders) / history_days).alias("baseline_orders"),
        F.try_divide(weighted_orders, F.lit(total_weighted_orders)).alias("share"),
    )
    return (
        category_stats.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(
            _forecast_total_demand(history, range(-history_days, horizon_days), weight),
            "ahead",
        )
        .join(daily_orders, ["category", "ahead"], "left")
        .select(
            "category",
            F.date_add(F.lit(start), day_offset).alias("purchase_date"),
            F.zeroifnull(orders).alias("actual_orders"),
            "baseline_orders",
            F.zeroifnull(F.col("share") * F.col("shop_forecast")).alias(
                "forecast_orders"
            ),
        )
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return one week of forecast and actual orders per category."""
    return forecast_orders(read_lake(spark, data_dir), start)


def _forecast_total_demand(
    history: DataFrame, day_offsets: range, weight: Column
) -> DataFrame:
    """Fit a linear trend times a weekday factor, returning one row per history and horizon day."""
    day_offset = F.col("ahead")
    orders = F.col("orders")
    centred_offset = F.col("centred")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.pmod(day_offset, F.lit(7)))

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        history_weight = F.when(day_offset < 0, weight)
        return F.try_divide(
            F.sum(history_weight * value).over(window),
            F.sum(history_weight).over(window),
        )

    series = (
        history.sparkSession.range(day_offsets.start, day_offsets.stop, numPartitions=1)
        .select(F.col("id").cast("int").alias("ahead"))
        .join(
            history.groupBy(day_offset).agg(F.sum(orders).alias("orders")),
            "ahead",
            "left",
        )
        .fillna({"orders": 0})
    )
    # Estimate the slope within weekdays so a history ending on a weekend shows no spurious growth.
    slope = F.try_divide(
        weighted_mean(centred_offset * orders, global_window),
        weighted_mean(centred_offset**2, global_window),
    )
    trend_delta = F.zeroifnull(slope) * (
        day_offset - weighted_mean(day_offset, global_window)
    )
    seasonality = F.try_divide(
        weighted_mean(orders, weekday_window),
        weighted_mean(F.col("trend"), weekday_window),
    )
    return (
        series.withColumn(
            "centred",
            F.round(day_offset - weighted_mean(day_offset, weekday_window), 9),
        )
        .withColumn(
            "trend",
            F.greatest(weighted_mean(orders, global_window) + trend_delta, F.lit(0.0)),
        )
        .select(
            day_offset,
            (F.col("trend") * F.coalesce(seasonality, F.lit(1.0))).alias(
                "shop_forecast"
            ),
        )
    )
