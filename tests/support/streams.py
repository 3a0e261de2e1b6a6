"""Helpers for publishing test messages and injecting failures into streaming queries."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import make_messages_df
from tillflow.sources.replay import Replay
from tillflow.sources.topic import FileTopic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun

CRASH_MESSAGE = "crashed on purpose"


def publish_and_read_stream(
    spark: SparkSession, folder: str, *messages: dict
) -> DataFrame:
    """Append messages to a file topic under ``folder`` and return the whole topic as a stream."""
    make_messages_df(spark, messages).coalesce(1).write.parquet(
        f"{folder}/topic", mode="append"
    )
    return FileTopic(spark, f"{folder}/topic").stream()


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A run that fails after writing the second batch, before committing it to the checkpoint."""

    until_caught_up: bool = True

    def for_each_batch(self, stream_df, process_batch, output_mode="append"):
        def process_and_crash(batch: MicroBatch) -> None:
            process_batch(batch)
            if batch.id == 1:
                raise RuntimeError(CRASH_MESSAGE)

        return super().for_each_batch(stream_df, process_and_crash, output_mode)


def crash_in_second_batch(job: StreamJob, topic: Replay) -> None:
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        for stream_df in topic:
            job.start(stream_df, CrashingRun(job.checkpoint)).awaitTermination()
