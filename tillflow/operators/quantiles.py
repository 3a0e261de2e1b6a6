"""Exact order statistics without a full sort of each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div

Position = Callable[[Column], Column]

# Bins are logarithmic, with a width of 1/4096 of their values' magnitude, so neither the bins
# per group nor the distinct values per bin grow with the row count.
_BINS_PER_E_FOLD = 4096


def percentile_position(percent: int) -> Position:
    """Return a function computing the nearest rank, ``ceil(n * percent / 100)``, for n values."""
    return lambda n: floor_div(n * percent + 99, 100)


def get_order_statistics(
    counts: DataFrame,
    key: Sequence[str],
    value_col: str,
    positions: dict[str, Position],
) -> DataFrame:
    """Return the values at the given 1-based positions in ascending order, per ``key``.

    ``counts`` has one row per key and non-null ``value_col``, with its frequency in ``count``.
    ``positions`` maps each output column to a function of the group size. A histogram locates the
    bin containing each position; only the values in those bins are sorted.
    """
    magnitude = F.floor(F.log1p(F.abs(value_col)) * _BINS_PER_E_FOLD)
    binned = counts.withColumn(
        "_bin", F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude)
    )
    target_ranks = {
        name: position_fn(F.col("_size")) for name, position_fn in positions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("_below") + 1, F.col("_below") + F.col("count"))

    group_window = Window.partitionBy(*key)
    target_bins = (
        binned.groupBy(*key, "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
        )
        .withColumn("_size", F.sum("count").over(group_window))
        .filter(F.exists(F.array(*target_ranks.values()), contains_rank))
        .drop("count")
    )
    bin_running_count = F.sum("count").over(
        Window.partitionBy(*key, "_bin").orderBy(value_col)
    )
    return (
        binned.join(target_bins, [*key, "_bin"])
        .withColumn("_below", F.col("_below") + bin_running_count - F.col("count"))
        .groupBy(*key)
        .agg(
            *(
                F.max(F.when(contains_rank(rank), F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
