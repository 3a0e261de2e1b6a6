"""Test how late-arriving purchases update the live tables."""

from tests.support.compare import collect_rows
from tests.support.rows import message, utc
from tests.support.streams import publish_and_read_stream
from tillflow.streaming.bursts import BurstDetector
from tillflow.streaming.sessions import Sessionizer

DAY = "2026-04-01"


def make_purchase_message(offset: int, time: str, **fields) -> dict:
    return message(
        offset, sent_at=f"{DAY}T{time}", timestamp=f"{DAY}T{time}Z", **fields
    )


def at(time: str):
    return utc(f"{DAY}T{time}")


def test_late_purchase_merges_sessions_without_stale_rows(spark, folder):
    job = Sessionizer(spark, folder)
    first_batch = [
        make_purchase_message(0, "10:00:00"),
        make_purchase_message(1, "11:00:00"),
        make_purchase_message(2, "11:30:00.000001"),
    ]
    assert (
        job.catch_up(publish_and_read_stream(spark, folder, *first_batch)).count() == 3
    )

    sessions_df = job.catch_up(
        publish_and_read_stream(spark, folder, make_purchase_message(3, "10:30:00"))
    )

    assert collect_rows(sessions_df) == [
        ("7", at("10:00"), at("11:00"), 3, 30.0),
        ("7", at("11:30:00.000001"), at("11:30:00.000001"), 1, 10.0),
    ]


def test_late_purchase_triggers_burst_alert_but_duplicate_does_not(spark, folder):
    job = BurstDetector(spark, folder, min_purchases=3)
    duplicates = [
        make_purchase_message(offset, "10:01:00", purchase_id="same")
        for offset in (0, 1)
    ]
    min_timestamp_message = message(9, timestamp="0001-01-01T00:00:00Z")
    first_batch = [
        *duplicates,
        make_purchase_message(2, "10:02:00"),
        make_purchase_message(3, "09:57:00"),
        min_timestamp_message,
    ]
    assert job.catch_up(publish_and_read_stream(spark, folder, *first_batch)).isEmpty()

    alerts_df = job.catch_up(
        publish_and_read_stream(spark, folder, make_purchase_message(4, "09:59:00"))
    )

    assert collect_rows(alerts_df) == [("7", at("10:01"), 3), ("7", at("10:02"), 3)]


def test_late_purchase_extends_session_started_weeks_earlier(spark, folder):
    job = Sessionizer(spark, folder, max_pause=30 * 86_400)
    initial_message = message(0, timestamp="2026-03-05T10:00:00Z")
    job.catch_up(
        publish_and_read_stream(
            spark, folder, initial_message, make_purchase_message(1, "10:00:00")
        )
    )

    late_message = message(2, timestamp="2026-02-10T10:00:00Z")
    sessions_df = job.catch_up(publish_and_read_stream(spark, folder, late_message))

    assert collect_rows(sessions_df) == [
        ("7", utc("2026-02-10T10:00"), at("10:00"), 3, 30.0)
    ]
