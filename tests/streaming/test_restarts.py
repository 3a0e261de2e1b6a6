"""Test that every live table is correct after several micro-batches, one of which is replayed."""

import pytest

from tests.support.compare import assert_same_rows, run_duckdb
from tests.support.session import side_by_side
from tests.support.streams import crash_in_second_batch
from tillflow.crosscheck import build_duckdb_sql
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_lake, read_topic
from tillflow.streaming.catalog import LAKE_JOBS, TOPIC_JOBS

SQL_NAME_BY_JOB = {
    "bursts": "stream_purchase_bursts",
    "closed-hours": "hours_of_orderly_topic",
    "country-sales": "stream_sliding_country_sales",
    "daily-metrics": "stream_daily_metrics",
    "hourly-revenue": "stream_hourly_category_revenue",
    "late-messages": "stream_late_messages",
    "lifetime-totals": "stream_user_totals",
    "price-check": "stream_price_check",
    "quarantine": "topic_quarantine",
    "retries": "purchase_versions",
    "sessions": "stream_user_sessions",
}


@pytest.fixture(scope="module")
def restarted_jobs(request, spark, odd_export, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restart(session, name):
        def create_job():
            if name in LAKE_JOBS:
                return LAKE_JOBS[name](
                    session, f"{root}/{name}", read_lake(session, odd_export)
                )
            return TOPIC_JOBS[name](session, f"{root}/{name}")

        topic = Replay.in_batches(
            read_topic(session, odd_export), f"{root}/{name}-topic"
        )
        crash_in_second_batch(create_job(), topic)
        return create_job().follow(topic).toArrow()

    with side_by_side(request, spark, run_with_restart) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_NAME_BY_JOB)
def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    request, restarted_jobs, odd_export, name
):
    expected = run_duckdb(odd_export, build_duckdb_sql(SQL_NAME_BY_JOB[name]))
    if name == "closed-hours":
        expected = expected.filter(expected["closed"]).drop_columns("closed")

    result = restarted_jobs[request.node.name].result()

    assert_same_rows(result.select(expected.column_names), expected)
