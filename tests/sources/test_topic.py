import os
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support.compare import collect_rows
from tests.support.rows import make_df, message, make_messages_df, utc
from tillflow.schemas import (
    BINARY,
    INT,
    LONG,
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillflow.sources.replay import Replay
from tillflow.sources.topic import FileTopic, KafkaTopic
from tillflow.streaming.runner import StreamRun

PAYLOAD_SCHEMA = build_schema(payload=BINARY)
KAFKA_RECORD_SCHEMA = build_schema(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestampType=INT,
)
# Placeholder address; the tests never connect to it.
BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092"}


def test_reads_kafka_records_as_messages_from_earliest_offset(spark):
    sent_at = utc("2026-04-01T10:00")
    records_df = make_df(
        spark, KAFKA_RECORD_SCHEMA, [(None, b"{}", "purchases", 3, 17, sent_at, 0)]
    )

    with patch.object(DataFrameReader, "load", return_value=records_df) as mock_load:
        messages_df = KafkaTopic(spark, "purchases", BROKER_OPTIONS).read()

    expected_options = {
        "subscribe": "purchases",
        "startingOffsets": "earliest",
        **BROKER_OPTIONS,
    }
    assert mock_load.call_args.kwargs.items() >= expected_options.items()
    assert collect_rows(messages_df) == [(3, 17, "purchases", None, b"{}", sent_at, 0)]


def test_kafka_backlog_is_clamped_to_retained_offsets(spark):
    topic = KafkaTopic(spark, "purchases", BROKER_OPTIONS)
    retained = dict.fromkeys(range(4), range(10, 30))

    with patch.object(topic, "retained", return_value=retained):
        backlog = topic.backlog({1: 17, 2: 3, 3: 99, 4: 0})

    bounds = {
        partition: (offsets.start, offsets.stop)
        for partition, offsets in backlog.items()
    }
    assert bounds == {0: (10, 30), 1: (17, 30), 2: (10, 30), 3: (30, 30)}


def test_kafka_publish_requires_acks_from_all_replicas(spark):
    with patch.object(DataFrameWriter, "save") as mock_save:
        KafkaTopic(spark, "purchases", BROKER_OPTIONS).publish(
            make_df(spark, PAYLOAD_SCHEMA, [(b"{}",)])
        )

    expected_options = {"topic": "purchases", "kafka.acks": "all", **BROKER_OPTIONS}
    assert mock_save.call_args.kwargs.items() >= expected_options.items()


def test_file_topic_assigns_unique_offsets_per_partition(spark, folder):
    topic = FileTopic(spark, f"{folder}/purchases")

    for payload in (b"first", b"second"):
        topic.publish(make_df(spark, PAYLOAD_SCHEMA, [(payload,)] * 20))

    assert len(set(collect_rows(topic.read(), "msg_partition", "msg_offset"))) == 40


def collect_micro_batches(topic: Replay, folder: str) -> list[list[tuple]]:
    """Return (partition, offset) pairs per micro-batch, reversing mtimes so order can't rely on them."""
    for age, file in enumerate(sorted(Path(folder).rglob("*.parquet"))):
        os.utime(file, (1e9 - age, 1e9 - age))
    batches = []
    for stream_df in topic:
        StreamRun.catch_up(folder).for_each_batch(
            stream_df,
            lambda batch: batches.append(
                collect_rows(batch.rows, *POSITION_SCHEMA.names)
            ),
        ).awaitTermination()
    return batches


def test_replay_delivers_all_messages_in_order_in_bounded_batches(spark, folder):
    offsets = [i * 5000 for i in range(50)]
    messages_df = make_messages_df(
        spark, [message(offset, offset % 3) for offset in reversed(offsets)]
    )

    batches = collect_micro_batches(
        Replay.of_size(messages_df, f"{folder}/topic", batch_size=12), folder
    )

    batch_offsets = [sorted(offset for _, offset in batch) for batch in batches]
    assert batch_offsets == [offsets[start : start + 12] for start in range(0, 50, 12)]


def test_replay_splits_each_partition_across_batches(spark, folder):
    positions = [(0, 1), (0, 2), (0, 3), (0, 10**12), (1, 70), (1, 71)]
    messages_df = make_messages_df(
        spark, [message(offset, partition) for partition, offset in positions]
    )

    batches = collect_micro_batches(
        Replay.in_batches(messages_df, f"{folder}/topic", batches=2), folder
    )

    assert batches == [[(0, 1), (0, 2), (1, 70)], [(0, 3), (0, 10**12), (1, 71)]]
