"""Fuzzy matching of product names that differ only by typos."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.columns import on_all_tasks
from tillflow.operators.graph import connected_components
from tillflow.operators.grouping import argmax
from tillflow.operators.purchases import drop_unknown
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize

# Two independent 64-bit hashes make a pattern's 128-bit fingerprint.
_HASH_LANES = ("low", "high")


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) that connect ``name`` values within edit distance 1.

    Two names are within one edit if and only if both match the same pattern "prefix ? suffix",
    where ? is zero or one character. All names matching a pattern are within one edit of each
    other, so linking each to the minimum node ID is enough and avoids pairwise comparison.
    """
    patterns = materialize(_fingerprint_patterns(names))
    shared_patterns = (
        patterns.groupBy(*_HASH_LANES)
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter(F.col("other") != F.col("greatest"))
    )
    return patterns.join(shared_patterns, list(_HASH_LANES)).select("node", "other")


def cluster_product_names(lake: DataFrame) -> DataFrame:
    """Map each product name to the most frequent name reachable through a chain of single edits.

    Matching is case-insensitive, and names are not truncated.
    """
    products = materialize(
        drop_unknown(lake, "product")
        .filter(F.col("product") != "")
        .groupBy("product")
        .agg(F.count("*").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = build_single_edit_edges(
        products.select("node", F.lower("product").alias("name"))
    )
    members = products.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        argmax("product", F.col("row_count")).alias("canonical_product"),
        F.count("*").alias("cluster_names"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return members.join(clusters, "component").drop("component", "node")


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled product names under their most common spelling."""
    return cluster_product_names(read_lake(spark, data_dir))


def _fingerprint_patterns(names: DataFrame) -> DataFrame:
    """Fingerprint the 2n + 1 wildcard patterns that a name of n characters matches.

    A fingerprint is the XOR of one hash per character, indexed from the left in the prefix and from
    the right in the suffix. Cumulative XORs compute them all without copying the name 2n + 1 times.
    """
    # Position 0 is a sentinel before the first character and doesn't affect which patterns match.
    characters = on_all_tasks(names, "node").select(
        "node",
        F.length("name").alias("length"),
        F.posexplode(F.array_prepend(F.split("name", ""), "")).alias(
            "position", "character"
        ),
    )
    position = F.col("position")
    name_window = Window.partitionBy("node")
    prefix_window = name_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    insertion_hashes, substitution_hashes = [], []
    for lane in _HASH_LANES:
        left_hash = F.xxhash64(F.lit(lane), "character", position)
        right_hash = F.xxhash64(
            F.lit(lane), "character", position - F.col("length") - 1
        )
        prefix = F.bit_xor(left_hash).over(prefix_window)
        suffix = (
            F.bit_xor(right_hash)
            .over(name_window)
            .bitwiseXOR(F.bit_xor(right_hash).over(prefix_window))
        )
        characters = characters.withColumn(lane, prefix.bitwiseXOR(suffix))
        insertion_hashes.append(F.col(lane))
        substitution_hashes.append(F.col(lane).bitwiseXOR(left_hash).alias(lane))
    fingerprints = F.array(
        F.struct(*insertion_hashes),
        F.when(position > 0, F.struct(*substitution_hashes)),
    )
    return characters.select("node", F.inline(fingerprints)).dropna()
