"""Test that the models outperform simple baselines on held-out purchases, without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, run_duckdb
from tests.support.rows import make_lake_df, lake_row
from tillflow.crosscheck import build_duckdb_sql
from tillflow.functions.times import on_or_after
from tillflow.plans.models import (
    demand,
    payment_methods,
    recommendations,
    repeat_purchase,
    segments,
)
from tillflow.sources.tables import read_lake

CUTOFF_DATE = date(2026, 3, 17)


@pytest.fixture(scope="module")
def export(samples) -> str:
    return str(samples / "sf0.01")


def get_user_product_pairs(export: str, date_condition: str) -> pd.DataFrame:
    """Return the distinct (user_id, product) pairs whose purchase date satisfies ``date_condition``."""
    return run_duckdb(
        export,
        f"""SELECT DISTINCT user_id, product FROM ({build_duckdb_sql("lake_rows")})
        WHERE 'Unknown' NOT IN (user_id, product) AND purchase_date {date_condition}""",
    ).to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def k_means_labels(points: np.ndarray, seed: int) -> np.ndarray:
    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < segments.NUM_SEGMENTS:
        min_distances = squared_distances(centroids).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(200):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return labels


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 1.0), ("sf0.1", 0.6)])
def test_forecast_outperforms_historical_mean_baseline(spark, samples, size, ratio):
    forecast = (
        demand.category_demand_forecast(spark, str(samples / size))
        .toArrow()
        .to_pandas()
    )

    absolute_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        absolute_error
        < ratio * (forecast.baseline_orders - forecast.actual_orders).abs().sum()
    )
    assert (forecast.forecast_orders >= 0).all()


def test_forecast_reproduces_weekly_seasonality_without_leakage(spark):
    training_dates = [
        CUTOFF_DATE - timedelta(days=days_ago) for days_ago in range(1, 29)
    ]
    orders = [
        (day, order_id) for day in training_dates for order_id in range(day.weekday())
    ]
    orders += [(CUTOFF_DATE, order_id) for order_id in range(50)]
    rows = [
        lake_row(f"{day}T10:00:00", purchase_id=str(order_id))
        for day, order_id in orders * 2
    ]

    forecast_df = demand.forecast_orders(
        make_lake_df(spark, [*rows, lake_row("pending")]), CUTOFF_DATE
    )

    forecast_dates = [CUTOFF_DATE + timedelta(days=days) for days in range(7)]
    assert collect_rows(forecast_df) == [
        ("Lighting", day, 50 * (day == CUTOFF_DATE), 3.0, pytest.approx(day.weekday()))
        for day in forecast_dates
    ]


def test_forecast_uses_long_term_history(spark):
    def run_forecast(num_old_orders: int) -> float:
        daily_orders = [(days_ago, 0) for days_ago in range(1, 91)]
        orders = daily_orders + [(77, order_id) for order_id in range(num_old_orders)]
        dated_orders = [
            (CUTOFF_DATE - timedelta(days=days_ago), str(order_id))
            for days_ago, order_id in orders
        ]
        rows = [
            lake_row(f"{day}T10:00:00", purchase_id=order_id)
            for day, order_id in dated_orders
        ]
        return collect_rows(
            demand.forecast_orders(make_lake_df(spark, rows), CUTOFF_DATE)
        )[0][-1]

    assert (
        run_forecast(num_old_orders=1)
        == pytest.approx(1.0)
        != run_forecast(num_old_orders=50)
    )


def test_payment_method_imputation_outperforms_mode_baseline(spark, export):
    lake_df = read_lake(spark, export).where("payment_method <> 'Unknown'")
    mode = (
        lake_df.where(~on_or_after(CUTOFF_DATE))
        .agg(F.mode("payment_method"))
        .first()[0]
    )
    matches_mode = (F.col("payment_method") == mode).cast("int")
    baseline_accuracy = (
        lake_df.where(on_or_after(CUTOFF_DATE)).agg(F.avg(matches_mode)).first()[0]
    )

    imputations = (
        payment_methods.payment_method_imputation(spark, export).toArrow().to_pandas()
    )

    assert (
        imputations.correct_rows.sum() / imputations.known_rows.sum()
        >= baseline_accuracy + 0.05
    )


def test_payment_method_imputation_falls_back_from_buyer_to_segment_to_global_mode(
    spark,
):
    holdout_time = f"{CUTOFF_DATE}T10:00:00"
    rows = [
        *[lake_row(user_id="other", payment_method="card")] * 3,
        *[lake_row(user_id="old", payment_method="Unknown")] * 5,
        lake_row(user_id="old", country="FRA", payment_method="wallet"),
        *[lake_row(holdout_time, user_id="old", payment_method="cash")] * 9,
        lake_row(holdout_time, user_id="new", country="FRA", payment_method="wallet"),
        lake_row(holdout_time, user_id="new", country="JPN", payment_method="Unknown"),
    ]

    assert collect_rows(
        payment_methods.impute_payment_methods(make_lake_df(spark, rows), CUTOFF_DATE)
    ) == [
        ("new", "FRA", "mobile", 0, 1, "wallet", 1),
        ("new", "JPN", "mobile", 1, 0, "card", 0),
        ("old", "ESP", "mobile", 0, 9, "wallet", 0),
    ]


def test_recommendations_outperform_popularity_baseline(spark, export):
    training_pairs = get_user_product_pairs(export, f"< DATE '{CUTOFF_DATE}'")
    holdout_pairs = set(
        get_user_product_pairs(export, f">= DATE '{CUTOFF_DATE}'").itertuples(
            index=False
        )
    )
    buyer_counts = training_pairs["product"].value_counts()
    popular_products = sorted(
        buyer_counts.index, key=lambda name: (-buyer_counts[name], name)
    )
    baseline_pairs = {
        (user, name)
        for user, purchased in training_pairs.groupby("user_id")["product"]
        .agg(set)
        .items()
        for name in [name for name in popular_products if name not in purchased][:10]
    }

    recommendations_df = recommendations.product_recommendations(spark, export)

    hits = holdout_pairs.intersection(
        collect_rows(recommendations_df, "user_id", "product")
    )
    assert len(hits) >= 1.1 * len(baseline_pairs & holdout_pairs)


def test_recommends_up_to_top_n_unpurchased_products_per_buyer(spark, odd_export):
    training_pairs = get_user_product_pairs(odd_export, f"< DATE '{CUTOFF_DATE}'")

    recommended = collect_rows(
        recommendations.recommend(read_lake(spark, odd_export), CUTOFF_DATE, places=3)
    )

    assert {row[0] for row in recommended} <= set(training_pairs.user_id)
    for user, purchased in (
        training_pairs.groupby("user_id")["product"].agg(set).items()
    ):
        candidates, rows = set(training_pairs["product"]) - purchased, [
            row for row in recommended if row[0] == user
        ]
        scores = [score for *_, score in rows]
        assert [rank for _, rank, _, _ in rows] == [1, 2, 3][: len(candidates)]
        assert len({product for _, _, product, _ in rows} & candidates) == len(rows)
        assert scores == sorted(scores, reverse=True)


def test_repeat_purchase_model_outperforms_order_count_baseline_without_leakage(
    spark, export
):
    predicted = repeat_purchase.repeat_purchase_model(spark, export).toArrow()
    training_df = read_lake(spark, export).where(~on_or_after(CUTOFF_DATE))
    predicted_without_holdout = repeat_purchase.predict_repeat_purchases(
        training_df, CUTOFF_DATE
    ).toArrow()

    buyers = predicted.to_pandas()
    baseline_auc = area_under_roc(buyers.earlier_orders, buyers.bought_again)
    assert (
        area_under_roc(buyers.probability, buyers.bought_again) >= baseline_auc + 0.03
    )
    assert buyers.probability.mean() == pytest.approx(
        buyers.bought_again.mean(), abs=0.1
    )
    assert_same_rows(
        predicted_without_holdout.drop_columns("bought_again"),
        predicted.drop_columns("bought_again"),
    )


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    rows = [
        lake_row("2026-03-16T10:00:00"),
        lake_row("2026-03-30T10:00:00"),
        lake_row("pending"),
    ]

    predictions_df = repeat_purchase.predict_repeat_purchases(
        make_lake_df(spark, rows), CUTOFF_DATE
    )

    assert collect_rows(predictions_df) == [("7", 1, True, 0.5)]


def test_segment_inertia_is_close_to_best_of_ten_k_means_runs(spark, export):
    buyers = segments.buyer_segments(spark, export).toArrow().to_pandas()

    points = buyers[list(segments.FEATURES)].to_numpy()
    best_inertia = min(
        within_cluster_sum_of_squares(points, k_means_labels(points, seed))
        for seed in range(10)
    )
    assert (
        within_cluster_sum_of_squares(points, buyers.segment.to_numpy())
        <= 1.2 * best_inertia
    )
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)


def test_buyers_with_identical_features_form_one_segment(spark):
    rows = [
        lake_row(user_id=user, total_amount=-5.0) for user in ("a", "b", "c", "Unknown")
    ]

    buyers_df = segments.segment_buyers(make_lake_df(spark, rows))

    assert collect_rows(buyers_df) == [(user, 0.0, 0.0, 0.0, 0) for user in "abc"]
