"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import collect_rows, run_duckdb
from tillflow.crosscheck import build_duckdb_sql
from tillflow.plans.sketches import distinct, distributions


@pytest.fixture(scope="module", params=["odd", "large"])
def export(request, odd_export, samples) -> str:
    return odd_export if request.param == "odd" else str(samples / "sf0.1")


@pytest.fixture(scope="module")
def lake(export) -> pd.DataFrame:
    return run_duckdb(
        export,
        f"""SELECT
            purchase_id, user_id, product, category, country, total_amount, purchase_date,
            date_trunc('week', purchase_date)::DATE AS week,
            date_trunc('month', purchase_date)::DATE AS month
        FROM ({build_duckdb_sql("lake_rows")})""",
    ).to_pandas()


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(0.05 * (scale or count), 2))


def test_daily_distinct_counts_are_within_tolerance(spark, export, lake):
    assert collect_rows(distinct.approx_daily_distinct(spark, export)) == [
        (
            day,
            len(rows),
            round(rows.total_amount.sum(), 2),
            approx_count(rows.purchase_id.nunique()),
            approx_count(rows.user_id.nunique()),
        )
        for day, rows in lake.groupby("purchase_date")
    ]


def test_buyer_rollup_from_merged_daily_sketches_is_within_tolerance(
    spark, export, lake
):
    expected = {
        (grain, start, country): (
            rows.purchase_date.nunique(),
            approx_count(rows.user_id.nunique()),
        )
        for grain in ("week", "month")
        for start, period_rows in lake.groupby(grain)
        for country, rows in [(None, period_rows), *period_rows.groupby("country")]
    }

    estimates = collect_rows(distinct.approx_users_rollup(spark, export))

    assert {row[:3]: row[3:] for row in estimates} == expected


def test_category_buyer_overlap_is_within_tolerance(spark, export, lake):
    known_rows = lake[(lake.user_id != "Unknown") & (lake.category != "Unknown")]
    buyers_by_category = known_rows.groupby("category").user_id.agg(set)

    assert collect_rows(distinct.approx_category_overlap(spark, export)) == [
        (
            category_a,
            category_b,
            approx_count(len(ids_a | ids_b)),
            approx_count(len(ids_a & ids_b), len(ids_a | ids_b)),
        )
        for (category_a, ids_a), (category_b, ids_b) in combinations(
            buyers_by_category.items(), 2
        )
    ]


def test_quantiles_are_observed_amounts_within_rank_error(spark, export, lake):
    groups = (
        lake.dropna(subset="total_amount").groupby(["category", "week"]).total_amount
    )

    estimates = collect_rows(distributions.approx_amount_quantiles(spark, export))

    assert len(estimates) == groups.ngroups
    for category, week, count, min_amount, *quantiles, max_amount in estimates:
        amounts = np.sort(groups.get_group((category, week)))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(
    spark, export, lake
):
    total = len(lake)
    counts = {
        (column, item): count
        for column in ("user_id", "product")
        for item, count in lake[column].value_counts().items()
    }

    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(distributions.approx_heavy_hitters(spark, export))
    }

    assert heavy_hitters.keys() >= {
        item for item, count in counts.items() if count >= 0.01 * total
    }
    for item, metrics in heavy_hitters.items():
        assert counts[item] >= 0.005 * total
        assert metrics == (
            pytest.approx(counts[item], abs=max(0.002 * total, 1)),
            total,
        )
