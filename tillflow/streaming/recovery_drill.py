"""Fault-injection drill that verifies the ingest job recovers from an index outage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.errors import JobError
from tillflow.operators.enrich import enrich_messages
from tillflow.schemas import POSITION_SCHEMA
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.lake import Lake
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.ingest import create_index_table, start_ingest
from tillflow.streaming.runner import StreamRun
from tillflow.workspace import generate_scratch_path


class _FailingIndex(AppendTable):
    """An index sink that accepts a fixed number of batches, then fails on every append."""

    def __init__(self, index: AppendTable, batches: int):
        super().__init__(index.spark, index.path, index.schema)
        self._batches_left = batches
        self.has_failed = False

    def append(self, df: DataFrame) -> None:
        if self._batches_left == 0:
            self.has_failed = True
            raise ConnectionError("the recovery drill has taken the index down")
        self._batches_left -= 1
        super().append(df)


def run_recovery_drill(spark: SparkSession, topic: Replay, folder: str) -> DataFrame:
    """Ingest a topic with an injected failure, restart, and return the rows of both sinks.

    The middle batch fails between the lake and index writes. Raises ``JobError`` if the topic is
    not empty but the failure was never triggered.
    """
    run = StreamRun.catch_up(folder)
    lake = Lake(spark, f"{folder}/lake")
    index = create_index_table(spark, f"{folder}/index")

    def ingest(index_sink: AppendTable) -> None:
        for messages in topic:
            start_ingest(
                enrich_messages(messages), run, lake, index_sink
            ).awaitTermination()

    failing_index = _FailingIndex(index, batches=len(topic) // 2)
    try:
        ingest(failing_index)
    except StreamingQueryException:
        if not failing_index.has_failed:
            raise
    if len(topic) > 0 and not failing_index.has_failed:
        raise JobError("the job never met the outage, so the drill has shown nothing")
    ingest(index)

    def read_sink(name: str, sink: AppendTable) -> DataFrame:
        columns = [*POSITION_SCHEMA.names, "purchase_id", "price", "total_amount"]
        return sink.read().select(F.lit(name).alias("sink"), *columns)

    return read_sink("lake", lake).unionByName(read_sink("index", index))


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake and index rows after recovering from a failure between the two writes."""
    folder = generate_scratch_path(spark, "drill")
    topic = Replay.in_batches(read_topic(spark, data_dir), f"{folder}/topic")
    return run_recovery_drill(spark, topic, folder)
