"""Buyer profiles and RFM (recency, frequency, monetary) scores, with one row per buyer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, sum_revenue, to_cents
from tillflow.functions.text import fill_unknown
from tillflow.operators.grouping import argmax
from tillflow.operators.ordering import with_running_sums
from tillflow.operators.purchases import (
    filter_by_date_range,
    drop_unknown,
    with_event_time,
)
from tillflow.schemas import UNKNOWN
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

MAX_RFM_SCORE = 5


def build_buyer_profiles(lake: DataFrame) -> DataFrame:
    """Compute each buyer's orders, revenue, first and last purchase, top category and last country.

    Category and country are 'Unknown' only if the buyer has no known value. A single scan
    pre-aggregates by order, category and country, spreading a high-volume buyer across tasks.
    """

    def argmax_known(column: str, score: Column) -> Column:
        return fill_unknown(argmax(column, F.when(F.col(column) != UNKNOWN, score)))

    purchases = with_event_time(drop_unknown(lake, "user_id"))
    dimensions = ["purchase_id", "category", "country"]
    grouping_sets = [["user_id", dimension] for dimension in dimensions]
    dimension_stats = purchases.groupingSets(grouping_sets, "user_id", *dimensions).agg(
        F.count("*").alias("rows"),
        F.when(F.grouping("category") == 0, F.sum(to_cents())).alias("category_cents"),
        F.min("event_at").alias("first_seen"),
        F.max("event_at").alias("last_seen"),
    )
    return dimension_stats.groupBy("user_id").agg(
        F.count("purchase_id").alias("orders_count"),
        from_cents(F.sum("category_cents")).alias("revenue"),
        F.min("first_seen").alias("first_at"),
        F.max("last_seen").alias("last_at"),
        argmax_known("category", F.col("rows")).alias("top_category"),
        argmax_known("country", F.unix_micros("last_seen")).alias("last_country"),
    )


def compute_rfm_metrics(lake: DataFrame) -> DataFrame:
    """Compute each buyer's days since last purchase, order count and revenue from dated rows.

    Recency is relative to the latest purchase date across all buyers, not the current date.
    """
    buyers = materialize(
        filter_by_date_range(drop_unknown(lake, "user_id"))
        .groupBy("user_id")
        .agg(
            F.max("purchase_date").alias("last_date"),
            F.count_distinct("purchase_id").alias("orders_count"),
            sum_revenue().alias("revenue"),
        )
    )
    recency = F.datediff(buyers.agg(F.max("last_date")).scalar(), "last_date")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "orders_count", "revenue"
    )


def compute_rfm_scores(lake: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 by the fraction ranked strictly lower; ties get the same score.

    Only distinct values are ranked. Each buyer is then compared against the resulting score
    thresholds, of which there are at most fifteen.
    """
    buyers = compute_rfm_metrics(lake)
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders_count"),
        "money_score": F.col("revenue"),
    }
    counts = (
        buyers.select(
            *(value.cast("double").alias(name) for name, value in score_inputs.items())
        )
        .unpivot([], list(score_inputs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_sums(
        counts, {"upto": F.col("count")}, key=["measure"], order=["merit"]
    )
    buyers_below = F.col("upto") - F.col("count")
    total_buyers = buyers.groupBy().count().scalar()
    thresholds = (
        ranked.withColumn(
            "score",
            F.call_function("div", MAX_RFM_SCORE * buyers_below, total_buyers) + 1,
        )
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("begins_at"))
        .agg(F.collect_list(F.struct("measure", "score", "begins_at")))
    )

    def assign_score(name: str) -> Column:
        thresholds_met = F.filter(
            "_steps",
            lambda t: (t["measure"] == name) & (t["begins_at"] <= score_inputs[name]),
        )
        return F.array_max(thresholds_met["score"]).cast("int").alias(name)

    return buyers.withColumn("_steps", thresholds.scalar()).select(
        *buyers.columns, *map(assign_score, score_inputs)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per buyer."""
    return build_buyer_profiles(read_lake(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary scores."""
    return compute_rfm_scores(read_lake(spark, data_dir))
