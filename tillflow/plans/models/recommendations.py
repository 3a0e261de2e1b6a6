"""Personalised recommendations of products that a buyer has not yet purchased."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import fill_unknown
from tillflow.operators.grouping import top_per_group
from tillflow.operators.ordering import with_running_sums
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.plans.lake.repair import get_modal_categories
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

TRAINING_CUTOFF = date(2026, 3, 17)

# Pseudocount, in products, that smooths each buyer's preferences toward global popularity.
PRIOR_WEIGHT = 2.0


def recommend(lake: DataFrame, before: date, places: int = 10) -> DataFrame:
    """Return each buyer's top ``places`` products, excluding those they bought before the cutoff.

    ``score`` is the probability of choosing a product, assuming a buyer picks a category by their
    own preferences (smoothed with a global prior) and then a product in it by popularity. All
    buyers share the same ranking within a category, so only the top products in the buyer's own
    categories and in the shop overall need to be scored as candidates.
    """
    history = filter_by_date_range(
        drop_unknown(lake, "user_id", "product"), before=before
    )
    user_products = materialize(history.select("user_id", "product").distinct())
    products = materialize(
        user_products.groupBy("product")
        .agg(F.count("*").alias("buyers"))
        .join(get_modal_categories(history), "product", "left")
        .select("product", "buyers", fill_unknown("category").alias("category"))
    )
    # Rank each product in two groups ("shelf"): its category and the whole shop (null category).
    ranking_groups = F.explode(
        F.array(F.struct("category"), F.struct(F.lit(None).alias("category")))
    )
    group_products = products.withColumn("shelf", ranking_groups).drop("category")
    ranked_products = with_running_sums(
        group_products,
        {"rank": F.lit(1)},
        key=["shelf"],
        order=[F.desc("buyers"), "product"],
    )
    group_totals = group_products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    catalogue = materialize(
        ranked_products.join(group_totals, "shelf").select(
            "shelf",
            "rank",
            "product",
            (F.col("buyers") / products.agg(F.sum("buyers")).scalar()).alias(
                "shop_share"
            ),
            (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
        )
    )
    user_group_counts = (
        user_products.join(group_products, "product")
        .groupBy("user_id", "shelf")
        .count()
    )
    preference_score = F.when(
        F.col("shelf.category").isNotNull(), F.col("count") * F.col("shelf_share")
    )
    raw_score = F.zeroifnull(preference_score) + PRIOR_WEIGHT * F.col("shop_share")
    candidates = (
        user_group_counts.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("count") + places))
        )
        .join(catalogue, ["shelf", "rank"])
        .groupBy("user_id", "product")
        .agg(F.max(raw_score).alias("appeal"))
        .join(user_products, ["user_id", "product"], "left_anti")
    )
    top_candidates = top_per_group(
        candidates, ["user_id"], [F.desc("appeal"), "product"], places
    )
    score = F.col("appeal") / (F.col("count") + PRIOR_WEIGHT)
    return top_candidates.join(
        user_products.groupBy("user_id").count(), "user_id"
    ).select("user_id", "place", "product", score.alias("score"))


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new products per buyer, based on purchases before the cutoff."""
    return recommend(read_lake(spark, data_dir), before)
