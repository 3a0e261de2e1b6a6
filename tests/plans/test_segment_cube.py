"""Test that the segment cube's counts are exact and its cost doesn't scale with the number of subtotals."""

from collections import defaultdict
from itertools import product
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import make_lake_df, lake_row
from tests.support.work import logged_tasks
from tillflow.plans.sales.channels import DIMENSIONS, build_segment_cube

NUM_ROWS = 20_000


def make_orders_df(spark: SparkSession, user: Column, country: Column) -> DataFrame:
    return spark.range(NUM_ROWS, numPartitions=4).select(
        F.col("id").cast("string").alias("purchase_id"),
        user.cast("string").alias("user_id"),
        country.cast("string").alias("country"),
        F.lit("card").alias("payment_method"),
        F.lit("mobile").alias("device_type"),
        F.lit(1.0).alias("total_amount"),
    )


def test_ids_are_shuffled_once_and_not_expanded_per_subtotal(spark, tmp_path):
    lake_df = make_orders_df(spark, user=F.col("id"), country=F.col("id") % 3)
    num_ids = 2 * NUM_ROWS

    with logged_tasks(spark, tmp_path / "log") as tasks:
        cube = collect_rows(build_segment_cube(lake_df))

    assert cube[0] == (None, None, None, NUM_ROWS, NUM_ROWS, NUM_ROWS, NUM_ROWS)
    assert 0 < max(task.rows_of_largest_step for task in tasks) <= num_ids
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * num_ids


def test_distinct_id_counts_are_exact_for_every_segment(spark):
    rng = Random(5)
    ids = ["Unknown", "", *map(str, range(150))]
    rows = [
        lake_row(
            purchase_id=rng.choice(ids),
            user_id=rng.choice(ids[:60]),
            total_amount=rng.choice([None, 0.25, 12.5]),
            **{name: rng.choice(["Unknown", "", "a", "A"]) for name in DIMENSIONS},
        )
        for _ in range(300)
    ]
    rows += rows[:40]
    rows_by_segment = defaultdict(list)
    for row in rows:
        for segment in product(*((row[name], None) for name in DIMENSIONS)):
            rows_by_segment[segment].append(row)

    cube = collect_rows(build_segment_cube(make_lake_df(spark, rows).repartition(3)))

    assert len(cube) == len(rows_by_segment)
    assert {row[:3]: row[3:] for row in cube} == {
        segment: (
            len(segment_rows),
            sum(row["total_amount"] or 0 for row in segment_rows),
            len({row["purchase_id"] for row in segment_rows}),
            len({row["user_id"] for row in segment_rows}),
        )
        for segment, segment_rows in rows_by_segment.items()
    }


def test_buyer_in_many_segments_is_counted_once_per_segment(spark):
    cube = collect_rows(
        build_segment_cube(
            make_orders_df(spark, user=F.lit("guest"), country=F.col("id"))
        )
    )

    assert len(cube) == 4 * NUM_ROWS + 4
    assert {row[3:] for row in cube[:4]} == {(NUM_ROWS, NUM_ROWS, NUM_ROWS, 1)}
    assert {row[3:] for row in cube[4:]} == {(1, 1, 1, 1)}


def test_empty_lake_has_no_segments(spark):
    assert collect_rows(build_segment_cube(make_lake_df(spark, []))) == []
