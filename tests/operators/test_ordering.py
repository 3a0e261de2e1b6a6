"""Check that the block-partitioned operators match the results of fully sorting each group."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tillflow.functions.times import floor_div
from tillflow.operators.ordering import (
    pair_with_previous,
    with_running_aggregates,
    with_running_sums,
)
from tillflow.schemas import LONG, STRING, build_schema
from tillflow.session import settings

READING_SCHEMA = build_schema(group=STRING, at=LONG, value=LONG)


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return time-sorted groups: hot (many rows per block), sparse (empty blocks) and single-row."""
    rng = Random(1)
    return [
        [
            (name, timestamp, rng.randint(-9, 9))
            for timestamp in sorted(rng.sample(range(-100, 200), size))
        ]
        for name, size in (("hot", 200), ("sparse", 12), ("single", 1))
    ]


@pytest.fixture(scope="module")
def readings(spark, groups):
    return make_df(
        spark, READING_SCHEMA, [row for group in groups for row in reversed(group)]
    )


def test_finds_previous_row_within_and_across_blocks(readings, groups):
    pairs = pair_with_previous(
        readings, key=["group"], block=floor_div(F.col("at"), 10), order=["at"]
    )

    assert collect_rows(pairs, "group", "at", "previous.value") == sorted(
        (name, timestamp, previous[2])
        for group in groups
        for previous, (name, timestamp, _) in pairwise(group)
    )


def test_running_aggregates_accumulate_across_blocks(readings, groups):
    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}

    result = with_running_aggregates(
        readings,
        aggregates,
        key=["group"],
        block=floor_div(F.col("at"), 10),
        order=["at"],
    )

    expected = []
    for group in groups:
        values = [value for *_, value in group]
        running_stats = zip(accumulate(values), accumulate(values, max))
        expected += [row + stats for row, stats in zip(group, running_stats)]
    assert collect_rows(result) == sorted(expected)


def test_running_sums_number_rows_across_range_partitions(spark, readings, groups):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        order = [F.desc("value"), "group", "at"]
        ranked = with_running_sums(readings, {"place": F.lit(1)}, order=order)

    sorted_rows = sorted(
        (row for group in groups for row in group), key=lambda row: (-row[2], row)
    )
    assert collect_rows(ranked) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )
