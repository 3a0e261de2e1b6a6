"""Test the buyer, sales, price and monitoring reports against hand-calculated results."""

from datetime import date

import pytest

from tests.support.compare import get_query_plan, collect_rows
from tests.support.rows import (
    offset_commit_row,
    make_df,
    make_lake_df,
    lake_row,
    message,
    make_messages_df,
    utc,
)
from tillflow.plans.buyers import profiles, retention, travel
from tillflow.plans.metrics import blind_spots, breakdowns
from tillflow.plans.monitoring import consumers, lake_health, reconcile
from tillflow.plans.products import baskets, prices
from tillflow.plans.sales import channels, rankings, rhythm
from tillflow.schemas import COMMIT_SCHEMA


def march_lake_row(day: int, time: str = "10:00:00", **columns: object) -> dict:
    return lake_row(f"2026-03-{day:02d}T{time}+00:00", **columns)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_buyer_profiles_ignore_unknown_values_and_break_ties_by_name(spark):
    rows = [
        march_lake_row(2, purchase_id="a", category="Toys", country="FRA"),
        march_lake_row(
            3, purchase_id="a", category="Garden", country="Unknown", total_amount=None
        ),
        lake_row("pending", purchase_id="Unknown", category="Unknown", country="JPN"),
        march_lake_row(2, user_id="Unknown"),
    ]

    assert collect_rows(profiles.build_buyer_profiles(make_lake_df(spark, rows))) == [
        (
            "7",
            2,
            20.0,
            utc("2026-03-02T10:00"),
            utc("2026-03-03T10:00"),
            "Garden",
            "FRA",
        )
    ]


def test_profiles_query_plan_has_single_scan_and_no_join(spark, odd_export):
    plan = get_query_plan(profiles.user_profiles(spark, odd_export), "simple")

    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_rfm_scores_count_only_strictly_lower_ranked_buyers(spark):
    rows = [
        march_lake_row(1, user_id="a", total_amount=30.0),
        march_lake_row(5, user_id="b"),
        march_lake_row(5, user_id="c"),
    ]
    lake_df = make_lake_df(
        spark, [*rows, march_lake_row(4, user_id="c", purchase_id="second")]
    )

    assert collect_rows(profiles.compute_rfm_scores(lake_df)) == [
        ("a", 4, 1, 30.0, 1, 1, 4),
        ("b", 0, 1, 10.0, 2, 1, 1),
        ("c", 0, 2, 20.0, 2, 4, 2),
    ]


def test_weekly_active_users_exclude_buyer_seven_days_after_purchase(spark):
    lake_df = make_lake_df(
        spark,
        [
            march_lake_row(1, user_id="a"),
            march_lake_row(2, user_id="b"),
            march_lake_row(8, user_id="b"),
        ],
    )

    assert collect_rows(retention.count_active_users(lake_df)) == [
        (march_date(1), 1, 1, 1, 1),
        (march_date(2), 1, 2, 2, 1),
        *((march_date(day), 0, 2, 2, 0) for day in range(3, 8)),
        (march_date(8), 1, 1, 2, 0),
    ]


def test_country_switch_is_flagged_only_within_ten_minutes(spark):
    country_by_time = {
        "10:00:00": "ESP",
        "10:01:00": " esp",
        "10:11:00": "fra",
        "10:21:01": "JPN",
    }
    lake_df = make_lake_df(
        spark,
        [
            march_lake_row(2, time, country=country)
            for time, country in country_by_time.items()
        ],
    )

    assert collect_rows(travel.find_country_switches(lake_df)) == [
        ("7", utc("2026-03-02T10:11"), "p1", "FRA", utc("2026-03-02T10:01"), "ESP")
    ]


def test_best_sellers_break_revenue_ties_by_name(spark):
    sales = [
        ("Rake", 0.1),
        ("Rake", 0.2),
        ("Mug", 0.3),
        ("Kite", 0.29),
        ("Unknown", 9.0),
    ]
    lake_df = make_lake_df(
        spark,
        [
            march_lake_row(2, product=name, total_amount=amount)
            for name, amount in sales
        ],
    )

    best_sellers_df = rankings.rank_best_sellers(lake_df, places=2)

    assert collect_rows(best_sellers_df) == [
        ("ESP", 1, "Mug", 0.3, 1),
        ("ESP", 2, "Rake", 0.3, 2),
    ]


def test_previous_payment_share_is_zero_for_new_method_and_null_after_empty_week(spark):
    payments = [(8, "card"), (9, "card"), *[(15, "cash")] * 3, (23, "card")]
    lake_df = make_lake_df(
        spark, [march_lake_row(day, payment_method=method) for day, method in payments]
    )

    assert collect_rows(
        channels.compute_payment_shares(lake_df).drop("device_type")
    ) == [
        (march_date(2), "card", 1, 1.0, None),
        (march_date(9), "card", 1, 0.25, 1.0),
        (march_date(9), "cash", 3, 0.75, 0.0),
        (march_date(23), "card", 1, 1.0, None),
    ]


def test_heatmap_uses_shop_timezone(spark):
    heatmap_df = rhythm.aggregate_by_hour_of_week(
        make_lake_df(
            spark,
            [
                march_lake_row(1, "23:30:00"),
                *[march_lake_row(3)] * 3,
                lake_row("pending"),
            ],
        )
    )

    expected = [("Monday", 0, 1, 1, 10.0, 0.25), ("Tuesday", 11, 2, 3, 30.0, 0.75)]
    assert collect_rows(heatmap_df.filter("row_count > 0")) == expected


def test_duplicate_detection_ignores_price_and_requires_purchase_id(spark):
    rows = [
        march_lake_row(2),
        march_lake_row(2, price=3.0),
        march_lake_row(2, quantity=2),
        *[march_lake_row(2, purchase_id="Unknown")] * 2,
    ]

    overcount_df = breakdowns.compute_replay_overcount(make_lake_df(spark, rows))

    assert collect_rows(overcount_df) == [(march_date(2), 5, 50.0, 1, 10.0, 1, 40.0)]


def test_missed_message_counts_include_runs_without_messages(spark):
    late_message = message(
        1, sent_at="2026-04-04T08:00", timestamp="2026-03-30T08:00:00Z"
    )
    messages_df = make_messages_df(
        spark, [message(0, sent_at="2026-04-01T09:59"), late_message]
    )

    assert collect_rows(blind_spots.count_missed_per_run(messages_df)) == [
        (date(2026, 4, 1), None, 1, 0, 0.0, 0),
        (date(2026, 4, 2), date(2026, 4, 1), 0, 0, 0.0, 0),
        (date(2026, 4, 3), date(2026, 4, 1), 0, 0, 0.0, 0),
        (date(2026, 4, 4), date(2026, 4, 1), 1, 1, 10.0, 2),
    ]


def test_frequent_itemsets_require_three_baskets_and_include_subsets(spark):
    daily_baskets = ["abc", "abc", "abcd", "abd", "ee"]
    rows = [
        march_lake_row(day, product=name)
        for day, names in enumerate(daily_baskets, start=1)
        for name in names
    ]

    assert collect_rows(baskets.find_frequent_itemsets(make_lake_df(spark, rows))) == [
        ("a", "b", None, None, 2, 4, 0.8),
        ("a", "b", "c", None, 3, 3, 0.6),
        ("a", "c", None, None, 2, 3, 0.6),
        ("b", "c", None, None, 2, 3, 0.6),
    ]


def test_price_spread_excludes_refunds(spark):
    sales = [
        march_lake_row(2, price=5.0),
        march_lake_row(2, price=30.0, quantity=2, total_amount=40.0),
    ]
    lake_df = make_lake_df(
        spark,
        [
            *sales,
            march_lake_row(2, quantity=-1, total_amount=-10.0),
            march_lake_row(2, price=None),
        ],
    )

    ((_, *metrics),) = collect_rows(prices.compute_price_spread(lake_df))

    assert metrics == pytest.approx([2, 15.0, 17.5, 0.5, 1.0, 1.5])


def test_consumer_lag_counts_messages_not_offsets(spark):
    sent_times = {3: "2026-04-01T10:00", 4: "2026-04-01T12:00", 9: "2026-04-01T11:00"}
    messages_df = make_messages_df(
        spark,
        [message(offset, sent_at=sent_at) for offset, sent_at in sent_times.items()],
    )
    commits_df = make_df(
        spark,
        COMMIT_SCHEMA,
        [offset_commit_row(0, 9, "2026-04-02"), offset_commit_row(0, 4, "2026-04-03")],
    )

    lag_df = consumers.compute_consumer_lag(messages_df, commits_df)

    assert collect_rows(lag_df) == [
        ("raw_drain", 0, 4, 10, 2, utc(sent_times[9]), True)
    ]
    assert collect_rows(consumers.find_offset_gaps(messages_df)) == [
        (0, 5, 8, 4, utc(sent_times[4]), utc(sent_times[9]))
    ]


def test_empty_hours_are_reported_only_between_populated_hours(spark):
    lake_df = make_lake_df(
        spark,
        [
            march_lake_row(2, "09:00:00"),
            march_lake_row(2, "10:59:59"),
            march_lake_row(2, "13:00:00"),
        ],
    )

    gaps_df = lake_health.find_empty_hours(lake_df)

    assert collect_rows(gaps_df) == [
        (utc("2026-03-02T11:00"), utc("2026-03-02T13:00"), 2)
    ]


def test_sink_reconciliation_reports_all_four_mismatch_types(spark):
    lake_rows = [
        *(march_lake_row(20, purchase_id=purchase_id) for purchase_id in "accde"),
        march_lake_row(15, purchase_id="too old"),
    ]
    index_rows = [march_lake_row(20, purchase_id=purchase_id) for purchase_id in "bce"]
    index_rows.append(march_lake_row(20, purchase_id="d", total_amount=1.0))

    mismatches_df = reconcile.reconcile_sinks(
        make_lake_df(spark, lake_rows), make_lake_df(spark, index_rows), march_date(16)
    )

    assert collect_rows(mismatches_df) == [
        ("a", "missing_in_index", 1, 0, 10.0, 0.0),
        ("b", "missing_in_lake", 0, 1, 0.0, 10.0),
        ("c", "count_differs", 2, 1, 20.0, 10.0),
        ("d", "amount_differs", 1, 1, 10.0, 1.0),
    ]
