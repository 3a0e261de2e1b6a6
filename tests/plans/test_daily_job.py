from datetime import date
from unittest.mock import patch

import pytest

from tests.support.compare import collect_rows
from tests.support.rows import (
    make_df,
    make_lake_df,
    lake_row,
    message,
    make_messages_df,
)
from tillflow.operators.metrics import daily_metrics
from tillflow.plans.metrics import daily
from tillflow.plans.metrics.blind_spots import count_missed_per_run
from tillflow.schemas import JOB_STATE_SCHEMA


@pytest.fixture
def store(spark, folder):
    return daily.open_metrics_store(spark, f"{folder}/store")


@pytest.fixture
def state(spark, folder):
    return daily.open_job_state(spark, f"{folder}/state")


def make_daily_sales(spark, *days):
    """Build a lake DataFrame with one sale of 10.00 for each given day of March."""
    return make_lake_df(spark, [lake_row(f"2026-03-{day:02}T10:00:00") for day in days])


def test_duplicates_count_in_sums_but_not_in_distinct_counts(spark):
    rows = [
        *[lake_row(purchase_id="a", total_amount=0.01, quantity=1)] * 2,
        *[
            lake_row(
                purchase_id="Unknown", user_id="Unknown", total_amount=2.0, quantity=2
            )
        ]
        * 2,
        lake_row(purchase_id="b", total_amount=None, quantity=None),
        lake_row("pending"),
    ]

    metrics = daily_metrics(make_lake_df(spark, rows))

    assert collect_rows(metrics) == [
        (2026, 3, 2, 4.02, 1.01, 6, 1.5, 3, 2, "2026-03-02")
    ]


def test_incremental_run_reprocesses_last_day_and_repair_backfills_earlier_days(
    spark, store, state
):
    daily.publish_days(
        make_daily_sales(spark, 1, 2, 4),
        store,
        state,
        daily.get_resume_date(state.read()),
    )
    updated_lake = make_daily_sales(spark, 1, 2, 2, 3, 4, 4, 5)

    daily.publish_days(updated_lake, store, state, daily.get_resume_date(state.read()))
    assert collect_rows(store.read(), "day", "total_revenue") == [
        (1, 10),
        (2, 10),
        (4, 20),
        (5, 10),
    ]

    repairs = daily.repair_past_days(updated_lake, store, state.read())
    assert collect_rows(repairs, "day", "action") == [(2, "update"), (3, "insert")]
    assert collect_rows(store.read()) == collect_rows(daily_metrics(updated_lake))
    assert daily.repair_past_days(updated_lake, store, state.read()).isEmpty()
    assert daily.get_last_processed_date(state.read()) == date(2026, 3, 5)


def test_state_does_not_advance_when_store_upsert_fails(spark, store, state):
    with patch.object(store, "upsert", side_effect=OSError), pytest.raises(OSError):
        daily.publish_days(make_daily_sales(spark, 1), store, state)

    assert not state.exists()


def test_retry_after_failed_state_write_is_idempotent(spark, store, state):
    lake = make_daily_sales(spark, 1, 2)
    with patch.object(state, "upsert", side_effect=OSError), pytest.raises(OSError):
        daily.publish_days(lake, store, state)

    assert daily.publish_days(lake, store, state) == date(2026, 3, 2)
    assert collect_rows(store.read(), "day", "total_revenue") == [(1, 10), (2, 10)]


def test_nothing_is_written_if_no_row_qualifies(spark, store, state):
    assert (
        daily.publish_days(make_daily_sales(spark, 1), store, state, date(2026, 3, 2))
        is None
    )
    assert not store.exists() and not state.exists()


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ("\t2026-03-24\n", date(2026, 3, 22)),
        ("2026-02-30", None),
        ("2026-3-4", None),
        (None, None),
    ],
)
def test_resume_date_applies_lookback_or_is_none_for_invalid_state(
    spark, stored, expected
):
    state_df = make_df(
        spark, JOB_STATE_SCHEMA, [("other_job", "2020-01-01"), (daily.JOB_NAME, stored)]
    )

    assert daily.get_resume_date(state_df, lookback_days=2) == expected


def test_future_dated_purchase_causes_earlier_days_to_be_skipped(spark):
    messages = [
        message(0, sent_at="2026-04-01T09:59:59", timestamp="2026-04-05T09:00:00Z"),
        message(1, sent_at="2026-04-01T10:00:00", timestamp="2026-04-01T10:00:00Z"),
        message(2, sent_at="2026-04-02T08:00:00", timestamp="2026-04-02T08:00:00Z"),
    ]

    assert collect_rows(
        count_missed_per_run(make_messages_df(spark, messages), lookback_days=3)
    ) == [
        (date(2026, 4, 1), None, 1, 0, 0.0, 0),
        (date(2026, 4, 2), date(2026, 4, 5), 2, 1, 10.0, 4),
    ]
