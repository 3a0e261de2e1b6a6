"""Helpers for starting streaming queries and processing micro-batches idempotently."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sources.files import Location


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Only the first batch of a run may already have been partially written."""

    id: int
    rows: DataFrame
    may_be_replay: bool

    def append(
        self,
        sink: AppendTable | Connector,
        df: DataFrame,
        offset_ranges: DataFrame | None = None,
    ) -> None:
        """Idempotently append rows derived from this batch's messages.

        ``offset_ranges`` makes replaying cached rows cheaper; see ``AppendTable.append_missing``.
        """
        if self.may_be_replay:
            sink.append_missing(df, offset_ranges)
        else:
            sink.append(df)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    By default the job runs until stopped, triggering as fast as possible or once per ``interval``.
    With ``until_caught_up`` it stops after processing the messages available at startup.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str = "0 seconds"

    @classmethod
    def catch_up(cls, folder: str) -> "StreamRun":
        """Create an ``availableNow`` run with its checkpoint under ``folder``."""
        return cls(f"{folder}/checkpoint", until_caught_up=True)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` configured with this run's checkpoint and trigger."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start ``stream`` and call ``handler`` with each micro-batch."""
        may_be_replay = not self._ended_cleanly(stream.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            handler(MicroBatch(batch_id, batch_df, may_be_replay))
            may_be_replay = False

        return (
            self.writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def _ended_cleanly(self, spark: SparkSession) -> bool:
        """Return whether a previous run exists and committed every batch it started."""
        checkpoint = Location(spark, self.checkpoint)
        started, committed = (
            set((checkpoint / log).children()) for log in ("offsets", "commits")
        )
        return bool(started) and started <= committed
