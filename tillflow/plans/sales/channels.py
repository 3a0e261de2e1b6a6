"""Sales by country, payment method and device."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.operators.grouping import count_distinct_in_groups
from tillflow.operators.metrics import DISTINCT_COUNTS
from tillflow.operators.purchases import filter_by_date_range
from tillflow.sources.tables import read_lake

DIMENSIONS = ("country", "payment_method", "device_type")


def build_segment_cube(lake: DataFrame) -> DataFrame:
    """Aggregate rows, revenue, orders and users over a cube of the dimensions. Null marks a subtotal."""
    additive_metrics = (
        lake.groupBy(*DIMENSIONS)
        .agg(F.count("*").alias("row_count"), F.sum(to_cents()).alias("cents"))
        .select(
            F.inline(_expand_cube_segments(F.struct(*DIMENSIONS))), "row_count", "cents"
        )
    )
    distinct_counts = count_distinct_in_groups(
        lake, DIMENSIONS, _expand_cube_segments, DISTINCT_COUNTS
    )
    return (
        additive_metrics.unionByName(distinct_counts, allowMissingColumns=True)
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("row_count").alias("row_count"),
            from_cents(F.sum("cents")).alias("revenue"),
            *(F.sum(name).alias(name) for name in DISTINCT_COUNTS),
        )
    )


def compute_payment_shares(lake: DataFrame) -> DataFrame:
    """Compute each payment method's weekly and previous-week share of purchases per device type.

    ``previous_share`` is 0 if the device type had purchases that week but none with this method,
    and null if it had no purchases at all.
    """
    week_start_day = F.unix_date("week_start")
    device_window = Window.partitionBy("device_type").orderBy(week_start_day)
    method_window = Window.partitionBy("device_type", "payment_method").orderBy(
        week_start_day
    )
    total_rows = F.sum("row_count")
    previous_share = F.zeroifnull(
        total_rows.over(method_window.rangeBetween(-7, -7))
    ) / total_rows.over(device_window.rangeBetween(-7, -7))
    return (
        filter_by_date_range(lake)
        .groupBy(
            F.trunc("purchase_date", "week").alias("week_start"),
            "device_type",
            "payment_method",
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count") / total_rows.over(device_window.rangeBetween(0, 0)),
        )
        .withColumn("previous_share", previous_share)
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for every combination of country, payment method and device, with all subtotals."""
    return build_segment_cube(read_lake(spark, data_dir))


def payment_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly payment method mix for each device type."""
    return compute_payment_shares(read_lake(spark, data_dir))


def _expand_cube_segments(cell: Column) -> Column:
    """Expand a struct of dimension values into its own cube segment and all of its subtotals."""
    dimension_options = [
        (cell[name].alias(name), F.lit(None).cast("string").alias(name))
        for name in DIMENSIONS
    ]
    return F.array(*(F.struct(*values) for values in product(*dimension_options)))
