"""Test that the cost of a small micro-batch does not grow with a live table's history."""

from datetime import datetime, timedelta

import pytest

from tests.support.compare import collect_rows
from tests.support.rows import make_lake_df, lake_row, message
from tests.support.streams import publish_and_read_stream
from tests.support.work import logged_tasks
from tillflow.operators.enrich import enrich_messages
from tillflow.sinks.lake import Lake
from tillflow.streaming.catalog import LAKE_JOBS, TOPIC_JOBS
from tillflow.streaming.ingest import start_ingest
from tillflow.streaming.live_metrics import LiveDailyMetrics
from tillflow.streaming.runner import StreamRun
from tillflow.workspace import materialize


def make_purchase(index: int) -> dict:
    event_time = datetime(2026, 4, 1) + timedelta(seconds=index * 977 % 250_000)
    return {"timestamp": f"{event_time.isoformat()}+00:00", "user_id": str(index)}


@pytest.mark.parametrize(
    "name", ["bursts", "daily-metrics", "lifetime-totals", "sessions"]
)
def test_small_batch_cost_is_stable_with_10x_history(spark, tmp_path, name):
    def count_rows_processed(history_size: int) -> int:
        folder = tmp_path / str(history_size)
        rows = (
            lake_row(purchase_id=f"l{i}", **make_purchase(i))
            for i in range(history_size)
        )
        if name in LAKE_JOBS:
            job = LAKE_JOBS[name](
                spark, str(folder), materialize(make_lake_df(spark, rows))
            )
        else:
            job = TOPIC_JOBS[name](spark, str(folder))
        initial_messages = [message(i, **make_purchase(i)) for i in range(history_size)]
        job.catch_up(publish_and_read_stream(spark, str(folder), *initial_messages))
        late_messages = [
            message(history_size + i, **make_purchase(i)) for i in (20, 120, 220)
        ]
        stream_df = publish_and_read_stream(spark, str(folder), *late_messages)
        with logged_tasks(spark, folder / "log") as tasks:
            job.catch_up(stream_df)
        return sum(task.rows_read + task.rows_shuffled for task in tasks)

    assert count_rows_processed(history_size=20_000) < 1.5 * count_rows_processed(
        history_size=2_000
    )


def test_live_metrics_count_all_orders_after_restart_with_new_lake_rows(spark, folder):
    lake = Lake(spark, f"{folder}/lake")

    def run_metrics_job(stream_df):
        metrics_df = LiveDailyMetrics(spark, f"{folder}/metrics", lake.read()).catch_up(
            stream_df
        )
        return collect_rows(metrics_df, "orders_count", "total_revenue")

    assert run_metrics_job(publish_and_read_stream(spark, folder, message(0))) == [
        (1, 10.0)
    ]
    stream_df = publish_and_read_stream(spark, folder, message(1))
    start_ingest(
        enrich_messages(stream_df), StreamRun.catch_up(folder), lake
    ).awaitTermination()

    assert run_metrics_job(stream_df) == [(2, 20.0)]
