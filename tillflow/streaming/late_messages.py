"""Detect late messages that lag far behind their partition's latest event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import HOUR, seconds_between
from tillflow.operators.decode import decode
from tillflow.operators.offsets import offset_block
from tillflow.operators.ordering import with_running_aggregates
from tillflow.operators.purchases import filter_valid_event_time
from tillflow.schemas import DOUBLE, POSITION_SCHEMA, STRING, TIMESTAMP, build_schema
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

LATE_MESSAGE = build_schema(
    POSITION_SCHEMA,
    purchase_id=STRING,
    event_at=TIMESTAMP,
    newest_seen_at=TIMESTAMP,
    behind_seconds=DOUBLE,
)
# The maximum offset and event time seen so far in a partition.
_HIGH_WATER_MARK = build_schema(POSITION_SCHEMA, event_at=TIMESTAMP)


class LateMessageDetector(StreamJob):
    """Record messages whose event time is over ``tolerance`` seconds behind an earlier offset's.

    The stream must deliver each partition in offset order. Previous batches are summarized by one
    high-water mark row per partition, which is prepended to the new messages.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = HOUR):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/late", LATE_MESSAGE)
        self._fronts = KeyedTable(
            spark, f"{folder}/fronts", _HIGH_WATER_MARK, ["msg_partition"]
        )
        self._tolerance = tolerance

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        events = filter_valid_event_time(decode(messages, ["purchase_id", "timestamp"]))
        return run.for_each_batch(
            events.select(*_HIGH_WATER_MARK.names, "purchase_id"), self._write
        )

    def _write(self, batch: MicroBatch) -> None:
        if self._fronts.has_applied(batch.id):
            return
        previous_state = self._fronts.read()
        with cached(
            previous_state.unionByName(batch.rows, allowMissingColumns=True)
        ) as events:
            batch.append(self.table, self._late_among(events))
            high_water_marks = events.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("msg_offset"),
                F.max("event_at").alias("event_at"),
            )
            self._fronts.upsert(high_water_marks, batch_id=batch.id)

    def _late_among(self, events: DataFrame) -> DataFrame:
        with_running_max = with_running_aggregates(
            events,
            {"newest_seen_at": (F.max, F.col("event_at"))},
            key=["msg_partition"],
            block=offset_block(),
            order=["msg_offset"],
        )
        lag_seconds = seconds_between(F.col("event_at"), F.col("newest_seen_at"))
        return with_running_max.withColumn("behind_seconds", lag_seconds).filter(
            lag_seconds > self._tolerance
        )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived over an hour behind their partition's latest event time."""
    topic = Replay.in_batches(
        read_topic(spark, data_dir), generate_scratch_path(spark, "topic")
    )
    return LateMessageDetector(spark, generate_scratch_path(spark, "late")).follow(
        topic
    )
