"""Product rankings by revenue, with ties broken by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_revenue, to_cents
from tillflow.operators.grouping import top_per_group
from tillflow.operators.ordering import with_running_sums
from tillflow.operators.purchases import drop_unknown
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize


def rank_best_sellers(lake: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by revenue in each country."""
    products = (
        drop_unknown(lake, "product")
        .groupBy("country", "product")
        .agg(
            sum_revenue().alias("revenue"),
            F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
        )
    )
    top_products = top_per_group(
        products, ["country"], [F.desc("revenue"), "product"], places
    )
    return top_products.select(
        "country", "place", "product", "revenue", "total_quantity"
    )


def compute_revenue_shares(lake: DataFrame) -> DataFrame:
    """Rank all products by revenue, with their individual and cumulative shares of the total."""
    products = materialize(
        drop_unknown(lake, "product")
        .groupBy("product")
        .agg(sum_revenue().alias("revenue"))
    )
    revenue_cents = to_cents("revenue")
    total_cents = products.agg(F.sum(revenue_cents)).scalar()
    ranked = with_running_sums(
        products,
        {"place": F.lit(1), "cents_so_far": revenue_cents},
        order=[F.desc("revenue"), "product"],
    )
    return ranked.select(
        "product",
        "place",
        "revenue",
        F.try_divide(revenue_cents, total_cents).alias("share"),
        F.try_divide("cents_so_far", total_cents).alias("cumulative_share"),
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue in each country."""
    return rank_best_sellers(read_lake(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration across products (Pareto analysis)."""
    return compute_revenue_shares(read_lake(spark, data_dir))
