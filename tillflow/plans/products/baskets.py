"""Frequent itemset mining, where a basket is one buyer's purchases on one day."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.columns import on_all_tasks
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.plans.products.numbering import assign_product_numbers
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

MIN_SUPPORT = Fraction(1, 1000)
MIN_BASKETS = 3
MAX_SET_SIZE = 4

_BASKET_KEY = ["user_id", "purchase_date"]


def find_frequent_itemsets(
    lake: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
    max_size: int = MAX_SET_SIZE,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that meet both thresholds, with items in name order.

    The search is level-wise (Apriori-style): an itemset is extended one product at a time, and only
    by products that were frequent with its prefix at the previous level. Baskets are never
    truncated, only filtered to frequent products, of which there are at most the mean basket size
    divided by ``min_support``, regardless of lake size. Products are integer-encoded during the
    search, and each level is materialized and repartitioned across all tasks before it is extended.
    """
    items = materialize(
        filter_by_date_range(drop_unknown(lake, "user_id", "product"))
        .select(*_BASKET_KEY, "product")
        .distinct()
    )
    basket_count = items.select(_BASKET_KEY).distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count * min_support))

    frequent_items = assign_product_numbers(
        items.groupBy("product").count().filter(F.col("count") >= threshold)
    )
    product_lookup = frequent_items.select("number", "product")

    candidates = _build_weighted_baskets(items.join(product_lookup, "product"))
    levels = []
    for _ in range(2, max_size + 1):
        prefixes = _grow(on_all_tasks(materialize(candidates), "members", "later"))
        level_itemsets = materialize(
            prefixes.select("members", F.explode("later").alias("last"), "weight")
            .groupBy("members", "last")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= threshold)
        )
        levels.append(level_itemsets)
        candidates = _prune_infrequent(prefixes, level_itemsets)

    members = F.array_append("members", F.col("last"))
    itemsets = reduce(DataFrame.union, levels)
    product_columns = [f"product_{n + 1}" for n in range(max_size)]
    for index, column in enumerate(product_columns):
        with_number = itemsets.withColumn("number", F.get(members, index))
        itemsets = with_number.join(
            product_lookup.toDF("number", column), "number", "left"
        )
    return itemsets.select(
        *product_columns,
        F.size(members).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sets of two to four products that are frequently bought together."""
    return find_frequent_itemsets(read_lake(spark, data_dir))


def _build_weighted_baskets(items: DataFrame) -> DataFrame:
    """Deduplicate multi-product baskets, recording each one's frequency as ``weight``.

    The ``members`` prefix starts empty, with all products in the ``later`` suffix.
    """
    return (
        items.groupBy(_BASKET_KEY)
        .agg(F.sort_array(F.collect_list("number")).alias("later"))
        .filter(F.size("later") > 1)
        .groupBy("later")
        .agg(F.count("*").alias("weight"))
        .withColumn("members", F.array().cast("array<int>"))
    )


def _grow(prefixes: DataFrame) -> DataFrame:
    """Extend the ``members`` prefix with each product in ``later``, keeping the suffix after it."""
    return prefixes.select("*", F.posexplode("later").alias("index", "next")).select(
        F.array_append("members", F.col("next")).alias("members"),
        F.slice("later", F.col("index") + 2, F.size("later")).alias("later"),
        "weight",
    )


def _prune_infrequent(prefixes: DataFrame, level_itemsets: DataFrame) -> DataFrame:
    """Filter ``later`` to frequent extensions of ``members``, dropping rows with fewer than two."""
    extensions = level_itemsets.groupBy("members").agg(
        F.collect_list("last").alias("frequent")
    )
    return (
        prefixes.join(materialize(extensions), "members")
        .withColumn("later", F.sort_array(F.array_intersect("later", "frequent")))
        .filter(F.size("later") > 1)
        .drop("frequent")
    )
