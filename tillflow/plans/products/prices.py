"""Product price reports.

The lake's ``price`` has a variation factor applied, so actual unit prices are derived from amounts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div
from tillflow.operators.grouping import most_frequent
from tillflow.operators.purchases import (
    filter_by_date_range,
    drop_unknown,
    filter_sales,
    with_unit_price,
)
from tillflow.operators.quantiles import get_order_statistics
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize


def get_modal_prices(lake: DataFrame, *group_columns: str) -> DataFrame:
    """Return the most frequent ``unit_price`` per product and ``group_columns``, taking the lowest on ties."""
    sales = with_unit_price(filter_sales(drop_unknown(lake, "product")))
    return most_frequent(sales, ["product", *group_columns], "unit_price").drop(
        "agreement"
    )


def build_price_periods(lake: DataFrame) -> DataFrame:
    """Collapse each product's daily modal prices into validity periods (SCD Type 2).

    Days without sales don't end a period.
    """
    date_window = Window.partitionBy("product").orderBy("purchase_date")
    next_start = F.coalesce(F.lead("number").over(date_window), F.col("all_days") + 1)
    return (
        get_modal_prices(filter_by_date_range(lake), "purchase_date")
        .withColumns(
            {
                "number": F.row_number().over(date_window),
                "all_days": F.count("*").over(Window.partitionBy("product")),
                "price_before": F.lag("unit_price").over(date_window),
            }
        )
        .filter(~F.col("unit_price").eqNullSafe(F.col("price_before")))
        .select(
            "product",
            F.col("purchase_date").alias("valid_from"),
            F.lead("purchase_date").over(date_window).alias("valid_to"),
            "unit_price",
            (next_start - F.col("number")).alias("selling_days"),
        )
    )


def compute_price_spread(lake: DataFrame) -> DataFrame:
    """Compute each product's exact median unit price and the spread of ``price`` relative to unit price."""
    unit_price = F.col("unit_price")
    price_histogram = materialize(
        filter_sales(lake)
        .filter(F.col("price").isNotNull())
        .groupBy(
            "product", (F.col("total_amount") / F.col("quantity")).alias("unit_price")
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    row_count = F.sum("count")
    metrics = {
        "mean_price": F.sum("price_sum") / row_count,
        "min_factor": F.min(F.col("lowest") / unit_price),
        "mean_factor": F.sum(F.col("price_sum") / unit_price) / row_count,
        "max_factor": F.max(F.col("highest") / unit_price),
    }
    spread = price_histogram.groupBy("product").agg(
        row_count.alias("row_count"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    median_ranks = {
        "lower": lambda n: floor_div(n + 1, 2),
        "upper": lambda n: floor_div(n, 2) + 1,
    }
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_unit_price")
    stats = spread.join(
        get_order_statistics(price_histogram, ["product"], "unit_price", median_ranks),
        "product",
    )
    return stats.select("product", "row_count", median, *metrics)


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's ``price`` with the unit price implied by its revenue."""
    return compute_price_spread(read_lake(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's list price history as validity periods."""
    return build_price_periods(read_lake(spark, data_dir))
