"""Ordered window operations for groups that are too large for one task.

A plain window sorts a whole group in one task. These operators split each group into blocks,
process them in parallel, and pass at most two rows per block through a second, small window.
``block`` must be non-decreasing in ``order``, e.g. a minute bucket or an offset block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.workspace import materialize

Aggregate = Callable[[str], Column]


def pair_with_previous(
    df: DataFrame, *, key: Sequence[str], block: Column, order: Sequence[str]
) -> DataFrame:
    """Add the preceding row in each group as the struct ``previous``, dropping rows with none."""
    row = F.struct(*(name for name in df.columns if name not in key))
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    lagged = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(row).over(block_window),
            "_closes_block": F.lead("_block").over(block_window).isNull(),
        }
    )
    is_block_start = F.col("previous").isNull()
    boundary_window = Window.partitionBy(*key).orderBy("_block", ~is_block_start)
    block_starts = (
        lagged.filter(is_block_start | F.col("_closes_block"))
        .withColumn("_before", F.lag(row).over(boundary_window))
        .filter(is_block_start)
        .select(*df.columns, F.col("_before").alias("previous"))
    )
    pairs = lagged.select(*df.columns, "previous").unionByName(block_starts)
    return pairs.filter(F.col("previous").isNotNull())


def with_running_aggregates(
    df: DataFrame,
    aggregates: dict[str, tuple[Aggregate, Column]],
    *,
    key: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add running aggregates over each group, up to and including the current row.

    ``aggregates`` maps each output column to an aggregate function and its input. The function
    must be able to merge its own partial results, like sum, min and max. ``df`` is read twice.
    """
    with_blocks = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    prior_blocks_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        with_blocks.groupBy(*key, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            {
                name: agg_fn(name).over(prior_blocks_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .withColumn("_carry", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(F.col("_carry").asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_blocks.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter(F.col("_carry").isNull())
        .drop("_block", "_carry")
    )


def with_running_sums(
    df: DataFrame,
    sums: dict[str, Column],
    *,
    order: Sequence[Column | str],
    key: Sequence[str] = (),
) -> DataFrame:
    """Add running sums over an ordering that has no natural blocks, such as a ranking.

    Range partitions serve as blocks. Their boundaries are sampled, so the result is materialized
    before use to keep them stable. Summing ``lit(1)`` gives row numbers.
    """
    partitioned = df.repartitionByRange(*key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    summed = with_running_aggregates(
        materialize(partitioned),
        aggregates,
        key=key,
        block=F.col("_range"),
        order=order,
    )
    return summed.drop("_range")
