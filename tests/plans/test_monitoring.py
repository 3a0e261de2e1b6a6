from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support.compare import collect_rows
from tests.support.rows import make_df, heartbeat_row, message, make_messages_df, utc
from tillflow.errors import JobError
from tillflow.plans.monitoring.capacity import simulate_drain_backlog
from tillflow.plans.monitoring.heartbeats import require_healthy
from tillflow.schemas import HEARTBEAT_SCHEMA

CHECKED_AT = utc("2026-04-01T12:00")


def test_health_check_passes_with_heartbeat_just_under_five_minutes_old(spark):
    heartbeats = [
        heartbeat_row(1, 0, "2026-04-01T11:55:00.000001"),
        heartbeat_row(2, 0, "2026-04-01T12:00"),
    ]

    require_healthy(make_df(spark, HEARTBEAT_SCHEMA, heartbeats), CHECKED_AT)


def test_health_check_reports_stale_streams(spark):
    heartbeats = [
        heartbeat_row(1, 0, "2026-04-01T11:59"),
        heartbeat_row(2, 0, "2026-04-01T11:55"),
        heartbeat_row(3, 0, "2026-04-01T12:01"),
    ]

    with pytest.raises(JobError, match="from stream 2, 3$"):
        require_healthy(make_df(spark, HEARTBEAT_SCHEMA, heartbeats), CHECKED_AT)


def test_health_check_fails_without_heartbeats(spark):
    with pytest.raises(JobError, match="no stream has written"):
        require_healthy(make_df(spark, HEARTBEAT_SCHEMA, []), CHECKED_AT)


def test_drain_backlog_matches_sequential_simulation(spark):
    rng = Random(4)
    start = datetime(2026, 4, 1)
    interval = timedelta(minutes=5)
    arrivals = Counter({3: 40, 280: 900, 287: 5, 1000: 700, 1151: 3})
    arrivals.update(rng.randrange(576) for _ in range(200))
    sent_times = [start + run * interval for run in arrivals.elements()]
    messages = [
        message(offset, sent_at=sent_at.isoformat())
        for offset, sent_at in enumerate(sent_times)
    ]

    backlog_df = simulate_drain_backlog(make_messages_df(spark, messages), limit=2)

    backlog, end_of_day_backlog = 0, {}
    for run in range(5 * 288):
        backlog = max(backlog + arrivals[run] - 2, 0)
        end_of_day_backlog[(start + run * interval).date()] = backlog
    assert collect_rows(backlog_df, "sent_date", "backlog") == list(
        end_of_day_backlog.items()
    )


def test_backlog_decreases_on_days_without_messages(spark):
    messages = [message(offset, sent_at="2026-04-01T23:50") for offset in range(700)]

    daily_rows = collect_rows(
        simulate_drain_backlog(make_messages_df(spark, messages), limit=1)
    )

    actual = [
        (day.day, message_count, backlog)
        for day, message_count, _, _, backlog in daily_rows
    ]
    assert actual == [(1, 700, 698), (2, 0, 410), (3, 0, 122), (4, 0, 0)]
