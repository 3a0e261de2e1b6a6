"""Item-to-item co-purchase rankings based on shared buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.columns import on_all_tasks
from tillflow.operators.grouping import argmax, top_per_group
from tillflow.operators.purchases import drop_unknown
from tillflow.plans.products.numbering import assign_product_numbers
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

# Approximate number of products per slice when splitting a buyer's products for pairing.
SLICE_SIZE = 256
# A product's pairs are generated and aggregated in one task. Products with more buyers than this
# are salted across several tasks.
_BUYERS_PER_TASK = 10_000


def rank_co_purchases(
    lake: DataFrame, places: int = 5, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return each product's top co-purchases and their lift, ranked by shared buyers, then name.

    Counts are exact, but avoid a pair explosion for an account that has bought nearly everything.
    Each product's candidates are generated without its largest buyer (the one with the most
    distinct products), whose contribution is then added with a lookup per candidate. A candidate
    shared only through that buyer has a count of 1, so it can only rank in the top ``places`` if
    it is among that buyer's first few products by name.
    """
    purchases = materialize(
        drop_unknown(lake, "user_id", "product").select("user_id", "product").distinct()
    )
    product_lookup = assign_product_numbers(purchases.groupBy("product").count()).toDF(
        "name", "users", "number"
    )
    user_products = materialize(
        purchases.toDF("user_id", "name")
        .join(product_lookup, "name")
        .select("user_id", F.col("number").alias("product"))
    )
    buyers = user_products.groupBy("user_id").agg(F.count("*").alias("breadth"))
    interactions = user_products.join(buyers, "user_id")
    product_stats = materialize(
        interactions.groupBy("product").agg(
            F.count("*").alias("users"),
            argmax("user_id", F.col("breadth")).alias("widest"),
        )
    )
    candidates = (
        _candidates_from_other_buyers(interactions, product_stats, slice_size)
        .unionByName(
            _candidates_from_largest_buyer(user_products, product_stats, places + 1)
        )
        .filter(F.col("product") != F.col("other_product"))
        .groupBy("product", "other_product", "widest", "users")
        .agg(F.sum("witnesses").alias("witnesses"))
    )
    largest_buyer_lookup = user_products.toDF("widest", "other_product").withColumn(
        "found", F.lit(1)
    )
    pair_counts = candidates.join(
        largest_buyer_lookup, ["widest", "other_product"], "left"
    ).withColumn("shared_users", F.col("witnesses") + F.zeroifnull("found"))
    top_pairs = top_per_group(
        pair_counts, ["product"], [F.desc("shared_users"), "other_product"], places
    )
    expected_shared_users = (
        F.col("users") / buyers.groupBy().count().scalar() * F.col("other_users")
    )
    named_pairs = top_pairs.join(
        product_lookup.select("name", F.col("number").alias("product")), "product"
    ).join(
        product_lookup.toDF("other_name", "other_users", "other_product"),
        "other_product",
    )
    return named_pairs.select(
        F.col("name").alias("product"),
        "place",
        F.col("other_name").alias("other_product"),
        "shared_users",
        (F.col("shared_users") / expected_shared_users).alias("lift"),
    )


def products_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five products that share the most buyers with each product."""
    return rank_co_purchases(read_lake(spark, data_dir))


def _candidates_from_other_buyers(
    interactions: DataFrame, product_stats: DataFrame, slice_size: int
) -> DataFrame:
    slice_count = F.ceil(F.col("breadth") / slice_size)
    salt_count = F.ceil(F.col("users") / _BUYERS_PER_TASK)
    slices = interactions.groupBy(
        "user_id", F.pmod(F.xxhash64("product"), slice_count).alias("slice")
    ).agg(F.collect_list("product").alias("others"))
    salted_interactions = (
        interactions.join(product_stats, "product")
        .filter(F.col("user_id") != F.col("widest"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), slice_count - 1)))
        .withColumn("part", F.pmod(F.xxhash64("user_id"), salt_count))
    )
    with_slices = on_all_tasks(salted_interactions, "user_id", "slice").join(
        slices, ["user_id", "slice"]
    )
    return (
        on_all_tasks(with_slices, "product", "part")
        .select(*product_stats.columns, F.explode("others").alias("other_product"))
        .withColumn("witnesses", F.lit(1))
    )


def _candidates_from_largest_buyer(
    user_products: DataFrame, product_stats: DataFrame, limit: int
) -> DataFrame:
    first_products = top_per_group(user_products, ["user_id"], ["product"], limit).drop(
        "place"
    )
    candidates = product_stats.join(
        first_products.toDF("widest", "other_product"), "widest"
    )
    return candidates.withColumn("witnesses", F.lit(0))
