import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_query_plan, collect_rows
from tests.support.rows import make_df
from tillflow.operators.grouping import most_frequent, top_per_group
from tillflow.operators.quantiles import percentile_position, get_order_statistics
from tillflow.schemas import DOUBLE, LONG, STRING, build_schema


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    votes = [("tie", "b"), ("tie", "a"), ("clear", "a"), *[("clear", "z")] * 3]

    modes = most_frequent(
        make_df(spark, build_schema(key=STRING, vote=STRING), votes), ["key"], "vote"
    )

    assert collect_rows(modes) == [("clear", "z", 0.75), ("tie", "a", 0.5)]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_per_group_for_small_and_large_limits(spark, limit):
    numbers = spark.range(4000).withColumn("is_low", F.col("id") < 2)

    top_rows = top_per_group(numbers, ["is_low"], [F.desc("id")], limit)

    expected_high = [(4000 - rank, False, rank) for rank in range(1, limit + 1)]
    assert collect_rows(top_rows) == sorted(
        [(1, True, 1), (0, True, 2), *expected_high]
    )


def test_group_limit_is_applied_before_shuffle(spark):
    numbers = spark.range(100).withColumn("is_low", F.col("id") < 2)

    assert "3, Partial" in get_query_plan(top_per_group(numbers, ["is_low"], ["id"], 3))


def test_order_statistics_match_sorted_list(spark):
    rng = Random(2)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 9) for _ in range(500)],
        "narrow": [1000 + rng.randrange(50) / 1e6 for _ in range(501)],
        "constant": [0.0] * 10,
        "single": [-4.0],
    }
    count_rows = [
        (name, *pair)
        for name, group in groups.items()
        for pair in Counter(group).items()
    ]
    counts = make_df(
        spark, build_schema(group=STRING, value=DOUBLE, count=LONG), count_rows
    )
    percents = (1, 50, 99, 100)

    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    result = get_order_statistics(counts, ["group"], "value", positions)

    assert collect_rows(result) == sorted(
        (
            name,
            *(
                sorted(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for name, group in groups.items()
    )
