from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.support.compare import collect_column, collect_rows
from tests.support.rows import message, make_messages_df, raw_message
from tests.support.streams import publish_and_read_stream, crash_in_second_batch
from tests.support.work import written_plans
from tillflow.errors import JobError
from tillflow.operators.enrich import enrich_messages
from tillflow.operators.offsets import position_key
from tillflow.schemas import ENRICHED_SCHEMA, POSITION_SCHEMA
from tillflow.sinks.lake import Lake
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.ingest import create_index_table, start_ingest
from tillflow.streaming.progress import MessageArchiver
from tillflow.streaming.quarantine import Quarantine
from tillflow.streaming.recovery_drill import (
    run_recovery_drill,
    stream_restart_recovery,
)
from tillflow.streaming.runner import StreamRun


def test_ingests_new_messages_and_resumes_from_checkpoint(spark, folder):
    lake = Lake(spark, f"{folder}/lake")
    index = create_index_table(spark, f"{folder}/index")
    heartbeats = []

    def start_query(run, *messages):
        purchases_df = enrich_messages(
            publish_and_read_stream(spark, folder, *messages)
        )
        return start_ingest(purchases_df, run, lake, index, heartbeats.append)

    query = start_query(StreamRun(f"{folder}/checkpoint"), message(0))
    try:
        query.processAllAvailable()
        publish_and_read_stream(spark, folder, raw_message(1, None))
        query.processAllAvailable()
    finally:
        query.stop()
    start_query(StreamRun.catch_up(folder), message(2)).awaitTermination()

    assert heartbeats == [0, 1, 2]
    assert collect_column(index.read(), "doc_key") == ["0-0", "0-1", "0-2"]
    assert collect_rows(index.read(), *ENRICHED_SCHEMA.names) == collect_rows(
        lake.purchases()
    )


def test_sinks_stay_consistent_when_cache_is_cleared_between_writes(spark, folder):
    class CacheClearingLake(Lake):
        def append(self, df):
            super().append(df)
            spark.catalog.clearCache()

    lake = CacheClearingLake(spark, f"{folder}/lake")
    index = create_index_table(spark, f"{folder}/index")
    purchases_df = enrich_messages(
        publish_and_read_stream(spark, folder, *map(message, range(20)))
    )

    start_ingest(
        purchases_df, StreamRun.catch_up(folder), lake, index
    ).awaitTermination()

    assert index.read().count() == 20
    assert collect_rows(index.read(), *ENRICHED_SCHEMA.names) == collect_rows(
        lake.purchases()
    )


def test_writes_exactly_once_despite_outage_between_sink_writes(spark, odd_export):
    rows = collect_rows(stream_restart_recovery(spark, odd_export))

    lake_rows = [row[1:] for row in rows if row[0] == "lake"]
    assert [row[:2] for row in lake_rows] == collect_rows(
        read_topic(spark, odd_export), *POSITION_SCHEMA.names
    )
    assert [row[1:] for row in rows if row[0] == "index"] == lake_rows


def test_restart_skips_join_when_sink_has_all_or_none_of_batch(spark, folder):
    topic = Replay.in_batches(
        make_messages_df(spark, map(message, range(9))), f"{folder}/topic"
    )

    with written_plans() as plans:
        sinks_df = run_recovery_drill(spark, topic, folder)

    write_plans = [plan for session_plans in plans.values() for plan in session_plans]
    assert not any("Join" in plan for plan in write_plans)
    assert len(write_plans) == 2 * len(topic)
    assert collect_column(sinks_df, "msg_offset") == sorted([*range(9)] * 2)


@pytest.mark.parametrize(
    ("stored", "replayed", "added"),
    [
        ([(0, 1), (1, 0)], [(0, 0), (0, 2), (0, 2)], [(0, 0), (0, 2), (0, 2)]),
        ([(0, 0), (0, 1), (0, 2)], [(0, 0), (0, 2), (0, 2)], []),
        ([(0, 0), (0, 0), (0, 1)], [(0, 0), (0, 2), (1, 0)], [(0, 2), (1, 0)]),
        (
            [(0, 0), (0, None), (None, 0)],
            [(0, 0), (0, None), (None, 0)],
            [(0, None), (None, 0)],
        ),
        ([(0, 0)], [], []),
    ],
    ids=[
        "none held",
        "all held",
        "as many but others held",
        "null positions",
        "empty batch",
    ],
)
def test_replayed_batch_appends_only_missing_rows(
    spark, folder, stored, replayed, added
):
    def make_messages(positions):
        return [message(offset, partition) for partition, offset in positions]

    lake = Lake(spark, f"{folder}/lake")
    index = create_index_table(spark, f"{folder}/index")
    existing_df = enrich_messages(make_messages_df(spark, make_messages(stored)))
    lake.append(existing_df)
    index.append(existing_df.withColumn("doc_key", position_key()))
    purchases_df = enrich_messages(
        publish_and_read_stream(spark, folder, *make_messages(replayed))
    )

    start_ingest(
        purchases_df, StreamRun.catch_up(folder), lake, index
    ).awaitTermination()

    expected = collect_rows(
        make_messages_df(spark, make_messages(stored + added)), *POSITION_SCHEMA.names
    )
    assert collect_rows(lake.read(), *POSITION_SCHEMA.names) == expected
    assert collect_rows(index.read(), *POSITION_SCHEMA.names) == expected


def test_recovery_drill_fails_if_outage_is_not_triggered(spark, folder):
    topic = Replay.in_batches(make_messages_df(spark, [message(0)]), f"{folder}/topic")

    with patch("tillflow.streaming.recovery_drill.start_ingest"):
        with pytest.raises(JobError, match="never met the outage"):
            run_recovery_drill(spark, topic, folder)

    assert collect_column(run_recovery_drill(spark, topic, folder), "sink") == [
        "index",
        "lake",
    ]


def test_progress_rows_account_for_all_messages_after_replay(spark, odd_export, folder):
    messages_df = read_topic(spark, odd_export)
    topic = Replay.in_batches(messages_df, f"{folder}/topic")
    job = MessageArchiver(spark, folder)
    crash_in_second_batch(job, topic)

    progress = collect_rows(job.follow(topic))

    source_rows = collect_rows(messages_df, *POSITION_SCHEMA.names, "sent_at")
    assert (
        collect_rows(job.messages.read(), *POSITION_SCHEMA.names, "sent_at")
        == source_rows
    )
    assert sum(row[4] for row in progress) == len(source_rows)
    assert all(previous[-1] <= current[-1] for previous, current in pairwise(progress))
    for _, partition, first_offset, last_offset, count, max_sent_at, _ in progress:
        timestamps = [
            ts
            for part, offset, ts in source_rows
            if part == partition and first_offset <= offset <= last_offset
        ]
        assert (len(timestamps), max(timestamps)) == (count, max_sent_at)


def test_every_message_is_either_accepted_or_quarantined(spark, folder):
    job = Quarantine(spark, folder)
    messages = [message(0, price=-1, product=None), message(1, price="", quantity=None)]

    rejected_df = job.catch_up(publish_and_read_stream(spark, folder, *messages))

    assert collect_rows(rejected_df) == [(0, 1, "bad_price", messages[1]["payload"])]
    assert collect_rows(job.accepted.read(), "msg_offset", "price", "product") == [
        (0, "-1", None)
    ]
