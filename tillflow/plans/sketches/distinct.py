"""Approximate distinct counts using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_revenue
from tillflow.functions.times import enclosing_periods
from tillflow.operators.ordering import with_running_sums
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.schemas import BINARY, DATE, STRING, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize, generate_scratch_path

# 2**14 registers or retained hashes give a standard error of about 0.8 percent.
SKETCH_BITS = 14

BUYER_SUMMARY_SCHEMA = build_schema(purchase_date=DATE, country=STRING, buyers=BINARY)


def estimate_daily_metrics(lake: DataFrame) -> DataFrame:
    """Compute exact daily row counts and revenue, and estimate orders and users without shuffling IDs."""
    return (
        filter_by_date_range(lake)
        .groupBy("purchase_date")
        .agg(
            F.count("*").alias("row_count"),
            sum_revenue().alias("revenue"),
            F.hll_sketch_estimate(_hll_sketch("purchase_id")).alias("approx_orders"),
            F.hll_sketch_estimate(_hll_sketch("user_id")).alias("approx_users"),
        )
    )


def open_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the buyer summary table, keyed by date and country so reprocessing a day replaces its rows."""
    return KeyedTable(spark, path, BUYER_SUMMARY_SCHEMA, ["purchase_date", "country"])


def build_buyer_summaries(lake: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of ``buyers`` per day and country."""
    grouped = filter_by_date_range(lake).groupBy("purchase_date", "country")
    return grouped.agg(_hll_sketch("user_id").alias("buyers"))


def estimate_buyers_per_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and monthly buyer estimates, per country and overall (null country)."""
    period_columns = ["grain", "period_start"]
    return (
        summaries.select(
            "*", F.inline(enclosing_periods(F.col("purchase_date"), ("week", "month")))
        )
        .groupingSets(
            [[*period_columns, "country"], period_columns], *period_columns, "country"
        )
        .agg(
            F.size(F.collect_set("purchase_date")).cast("long").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_users"),
        )
    )


def estimate_buyer_overlap(lake: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Each category is reduced to one theta sketch first, so the self-join produces only result rows.
    """
    sketches = (
        drop_unknown(lake, "user_id", "category")
        .groupBy("category")
        .agg(F.theta_sketch_agg(_hash_to_long("user_id"), SKETCH_BITS).alias("buyers"))
    )
    numbered = materialize(
        with_running_sums(sketches, {"number": F.lit(1)}, order=["category"])
    )
    preceding_numbers = F.sequence(F.lit(1), F.col("number_b") - 1)
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return (
        numbered.toDF("category_b", "buyers_b", "number_b")
        .filter(F.col("number_b") > 1)
        .withColumn("number_a", F.explode(preceding_numbers))
        .join(numbered.toDF("category_a", "buyers_a", "number_a"), "number_a")
        .withColumn("approx_either", union_size)
        .withColumn("approx_both", F.least(intersection_size, "approx_either"))
        .select("category_a", "category_b", "approx_either", "approx_both")
    )


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics with approximate order and user counts, at lower cost than the exact job."""
    return estimate_daily_metrics(read_lake(spark, data_dir))


def approx_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly distinct buyers using only stored daily sketches."""
    summary_table = open_summary_table(spark, generate_scratch_path(spark, "summaries"))
    summary_table.upsert(build_buyer_summaries(read_lake(spark, data_dir)))
    return estimate_buyers_per_period(summary_table.read())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return estimate_buyer_overlap(read_lake(spark, data_dir))


def _hash_to_long(column: str) -> Column:
    # Hash first because sketches skip empty strings, which are valid IDs here.
    return F.xxhash64(column)


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(_hash_to_long(column), SKETCH_BITS)
