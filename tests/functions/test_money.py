from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import make_df
from tillflow.functions.money import (
    divide_cents,
    line_amount,
    price_factor,
    sum_revenue,
    sent_price,
)
from tillflow.schemas import DOUBLE, INT, STRING, build_schema


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_parse_price_accepts_only_plain_decimals(spark):
    valid = {"900": 900.0, " 2.50 ": 2.5, "+3": 3.0, "-0.5": -0.5, "007": 7.0}
    invalid = [
        "",
        " ",
        "abc",
        "12,50",
        "€12.50",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "\t5",
        "5\n",
        "٥",
    ]
    prices_df = make_df(
        spark, build_schema(text=STRING), [(text,) for text in [*valid, *invalid, None]]
    )

    parsed = dict(
        collect_rows(prices_df.withColumn("price", sent_price(F.col("text"))))
    )

    assert parsed == valid | dict.fromkeys([*invalid, None])


def test_line_amount_rounds_exact_decimals_half_up(spark):
    line_items = [
        ("1.005", 1),
        ("1.005", -1),
        ("0.335", 3),
        ("1.115", 3),
        ("12345678901234.5", 2),
    ]
    line_items += [
        ("10000000000.005", 3),
        ("10000000001.115", 3),
        ("-0.005", 1),
        (" +07 ", 2**31 - 1),
    ]
    line_items += [("1.004999999999999999999999", 1), ("1" + "0" * 20, 1)]
    df = make_df(
        spark,
        build_schema(price=STRING, quantity=INT),
        [*line_items, ("abc", 1), ("5", None)],
    )

    amounts_df = df.withColumn("amount", line_amount(F.col("price"), F.col("quantity")))

    expected = {
        (price, quantity, round_half_up(Decimal(price) * quantity))
        for price, quantity in line_items
    }
    assert set(collect_rows(amounts_df)) == expected | {
        ("abc", 1, None),
        ("5", None, None),
    }


def test_sum_revenue_is_exact_to_the_cent_and_zero_for_all_null_amounts(spark):
    amounts = [("many", 0.1)] * 1000 + [("many", 1e11), ("many", -0.07), ("none", None)]
    df = make_df(spark, build_schema(group=STRING, total_amount=DOUBLE), amounts)

    totals_df = df.groupBy("group").agg(sum_revenue())

    assert collect_rows(totals_df) == [("many", 100_000_000_099.93), ("none", 0.0)]


def test_divide_cents_rounds_half_away_from_zero(spark):
    pairs = [
        (float(cents), divisor)
        for cents in range(-205, 206, 5)
        for divisor in (2, 3, 10)
    ]
    df = make_df(spark, build_schema(cents=DOUBLE, divisor=INT), [*pairs, (1.0, 0)])

    means_df = df.withColumn("mean", divide_cents(F.col("cents"), F.col("divisor")))

    expected = {
        (cents, divisor, round_half_up(Decimal(cents) / divisor / 100))
        for cents, divisor in pairs
    }
    assert set(collect_rows(means_df)) == expected | {(1.0, 0, None)}


def test_price_factor_is_uniform_and_independent_of_partitioning(spark):
    def collect_factors(num_partitions: int) -> list[float]:
        ids_df = spark.range(0, 4000, numPartitions=num_partitions)
        return collect_column(ids_df.withColumn("factor", price_factor("id")), "factor")

    factors = collect_factors(1)

    bin_counts = Counter((factor - 0.2) // 0.45 for factor in factors)
    assert sorted(bin_counts) == [0, 1, 2, 3]
    assert all(900 < count < 1100 for count in bin_counts.values())
    assert collect_factors(7) == factors
