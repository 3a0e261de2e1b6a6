"""Progress tracking: the offsets processed by each micro-batch, recorded as a job heartbeat."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import LONG, MESSAGE_SCHEMA, TIMESTAMP, build_schema
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

PROGRESS = build_schema(
    batch_id=LONG,
    msg_partition=LONG,
    first_offset=LONG,
    last_offset=LONG,
    messages=LONG,
    max_sent_at=TIMESTAMP,
    committed_at=TIMESTAMP,
)


class MessageArchiver(StreamJob):
    """Archive messages and record each batch's offset range per partition."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = AppendTable(spark, f"{folder}/messages", MESSAGE_SCHEMA)
        key_columns = ["batch_id", "msg_partition"]
        self.table = KeyedTable(spark, f"{folder}/progress", PROGRESS, key_columns)
        self._finished_micros = 0

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        last_commit_micros = F.zeroifnull(F.unix_micros(F.max("committed_at")))
        self._finished_micros = self.table.read().agg(last_commit_micros).first()[0]
        return run.for_each_batch(messages, self._write)

    def _write(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as messages:
            batch.append(self.messages, messages)
            offset_ranges = messages.groupBy("msg_partition").agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count("*").alias("messages"),
                F.max("sent_at").alias("max_sent_at"),
            )
            self.table.upsert(
                offset_ranges.withColumns(
                    {"batch_id": F.lit(batch.id), "committed_at": self._now()}
                )
            )

    def _now(self) -> Column:
        # Keep commit timestamps monotonic even if the system clock moves backwards.
        self._finished_micros = max(self._finished_micros, time.time_ns() // 1000)
        return F.timestamp_micros(F.lit(self._finished_micros))


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges and commit time of each micro-batch."""
    topic = Replay.in_batches(
        read_topic(spark, data_dir), generate_scratch_path(spark, "topic")
    )
    return MessageArchiver(spark, generate_scratch_path(spark, "archive")).follow(topic)
