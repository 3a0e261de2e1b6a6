"""Skew-resistant grouped aggregations and ranking."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024


def argmax(value: Column | str, score: Column) -> Column:
    """Aggregate to the highest-scoring ``value`` (the smallest on ties), ignoring null scores."""
    candidate = F.named_struct(F.lit("rank"), -score, F.lit("value"), value)
    return F.min(F.when(score.isNotNull(), candidate))["value"]


def sum_counts_where(condition: Column) -> Column:
    """Sum the ``count`` column over pre-aggregated rows that match ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def most_frequent(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's mode (the smallest on ties) and its relative frequency as ``agreement``."""
    counts = df.groupBy(*key_cols, value_col).count()
    return counts.groupBy(*key_cols).agg(
        argmax(value_col, F.col("count")).alias(value_col),
        (F.max("count") / F.sum("count")).alias("agreement"),
    )


def top_per_group(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, numbered from 1 in ``place``.

    For small limits, Spark applies the window group limit before the shuffle. For larger ones, the
    limit is first applied per salt bucket, so no single task has to sort an entire group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df, *key_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return take_top_n(df, *key_cols)


def count_distinct_in_groups(
    df: DataFrame,
    cell_cols: Sequence[str],
    groups_fn: Callable[[Column], Column],
    count_cols: dict[str, str],
) -> DataFrame:
    """Compute exact distinct counts for overlapping groups, such as those of a cube.

    ``groups_fn`` maps a struct of ``cell_cols`` to an array of structs identifying every group that
    contains the cell. ``count_cols`` maps each output column to the ID column it counts. Null
    counts as one distinct ID.

    IDs are shuffled once to collect their cells and are never replicated per group. Instead, IDs
    with the same set of cells are counted together, and that count is added to each group containing
    any of those cells. Even a hot ID needs only one entry per cell, regardless of its row count.
    """
    cells = F.sort_array(F.collect_set(F.struct(*cell_cols))).alias("_cells")
    cells_per_id = (
        df.groupBy(id_col).agg(cells).select(F.lit(i).alias("_kind"), "_cells")
        for i, id_col in enumerate(count_cols.values())
    )
    sorted_groups = F.sort_array(F.flatten(F.transform("_cells", groups_fn)))
    partial_counts = (
        reduce(DataFrame.unionByName, cells_per_id)
        .groupBy("_kind", "_cells")
        .count()
        .withColumn("_groups", sorted_groups)
        .select("_kind", "count", F.inline(_deduplicate_sorted(F.col("_groups"))))
    )
    return partial_counts.groupBy(*partial_counts.drop("_kind", "count").columns).agg(
        *(
            sum_counts_where(F.col("_kind") == i).alias(name)
            for i, name in enumerate(count_cols)
        )
    )


def _deduplicate_sorted(sorted_array: Column) -> Column:
    """Deduplicate a sorted struct array, avoiding the quadratic cost of ``array_distinct``."""
    return F.filter(
        sorted_array, lambda item, i: ~item.eqNullSafe(F.get(sorted_array, i - 1))
    )
