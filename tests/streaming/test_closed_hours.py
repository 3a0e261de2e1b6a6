import pytest

from tests.support.compare import collect_rows
from tests.support.rows import message, utc
from tests.support.streams import publish_and_read_stream
from tillflow.operators.purchases import decode_timestamped_sales
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.closed_hours import ClosedHourRevenue


def make_purchase_message(
    offset: int, time: str, sent: str | None = None, partition: int = 0, day: int = 1
):
    date = f"2026-04-{day:02d}"
    return message(
        offset, partition, f"{date}T{sent or time}", timestamp=f"{date}T{time}:00Z"
    )


def at(time: str, day: int = 1):
    return utc(f"2026-04-{day:02d}T{time}")


@pytest.fixture
def job(spark, folder):
    return ClosedHourRevenue(spark, folder, lateness=600, slack=60, idle_after=2)


@pytest.fixture
def closed_after(spark, folder, job):
    return lambda *messages: collect_rows(
        job.catch_up(publish_and_read_stream(spark, folder, *messages))
    )


def test_counts_purchase_as_dropped_after_window_closes(closed_after):
    on_time = [
        make_purchase_message(0, "10:10"),
        make_purchase_message(1, "10:20", sent="11:09"),
    ]
    first_window = (at("10:00"), 2, 20.0, 0, 0, 0.0)
    assert closed_after(
        *on_time, *(make_purchase_message(offset, "11:30") for offset in (2, 3, 4))
    ) == [first_window]

    sent_late = make_purchase_message(5, "10:30", sent="11:40")
    future_dated = make_purchase_message(6, "23:00", sent="11:41")
    delivered_late = make_purchase_message(7, "10:40")
    next_hour_messages = [
        make_purchase_message(offset, "12:15") for offset in (8, 9, 10)
    ]

    closed_windows = closed_after(
        sent_late, future_dated, delivered_late, *next_hour_messages
    )

    assert closed_windows == [first_window, (at("11:00"), 3, 30.0, 2, 1, 30.0)]


def test_lagging_partition_keeps_window_open_until_idle(closed_after):
    assert (
        closed_after(
            make_purchase_message(0, "10:10", partition=1),
            make_purchase_message(0, "15:00"),
        )
        == []
    )
    assert closed_after(make_purchase_message(1, "10:20", partition=1)) == []
    assert closed_after(make_purchase_message(1, "15:01")) == []

    assert closed_after(make_purchase_message(2, "15:02")) == [
        (at("10:00"), 2, 20.0, 0, 0, 0.0)
    ]


def test_producer_clock_skew_does_not_close_windows(job, closed_after):
    assert closed_after(make_purchase_message(0, "10:00", day=9)) == []
    assert (
        closed_after(
            make_purchase_message(1, "10:10"),
            make_purchase_message(2, "10:11"),
            make_purchase_message(3, "10:00", day=9),
        )
        == []
    )
    assert (
        closed_after(
            *(make_purchase_message(offset, "10:30") for offset in range(4, 14))
        )
        == []
    )

    open_windows = collect_rows(job.open_hours(), "window_start", "messages")
    assert open_windows == [(at("10:00"), 12), (at("10:00", day=9), 2)]


def test_accounts_for_all_purchases_when_partitions_arrive_sequentially(
    spark, samples, folder, job
):
    messages_df = read_topic(spark, str(samples / "sf0.01"))

    closed_df = job.follow(
        Replay.of_size(messages_df, f"{folder}/topic", batch_size=1300)
    )

    counts = collect_rows(
        closed_df.union(job.open_hours()), "messages", "dropped_late", "dropped_early"
    )
    assert sum(map(sum, counts)) == decode_timestamped_sales(messages_df).count()
    assert not closed_df.isEmpty()
