"""Replay stored messages in offset order, which a broker guarantees but an export does not."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div
from tillflow.operators.offsets import OFFSET_ORDER, offset_block
from tillflow.operators.ordering import with_running_aggregates
from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.sources.files import Location
from tillflow.sources.topic import MESSAGES_PER_TASK, FileTopic
from tillflow.workspace import materialize


class Replay:
    """Stage messages by offset range and release them to a file topic one range at a time.

    Iterating yields the topic's stream once per range. A job that fully consumes the stream each
    time gets one range per micro-batch, regardless of file modification times. Iterating again
    after a failure resumes from the most recently released range.
    """

    def __init__(self, messages: DataFrame, path: str, range_index: Column):
        spark = messages.sparkSession
        ranges = messages.select(
            *MESSAGE_SCHEMA.names, F.lpad(range_index, 19, "0").alias("range")
        )
        ranges.write.partitionBy("range").parquet(f"{path}/waiting")
        self._waiting = Location(spark, f"{path}/waiting")
        self._released = Location(spark, f"{path}/released")
        self._released.make_folder()
        options = {"recursiveFileLookup": "true", "maxFileAge": "9999d"}
        self._topic = FileTopic(spark, f"{path}/released", options)

    @classmethod
    def in_batches(cls, messages: DataFrame, path: str, batches: int = 3) -> "Replay":
        """Split each partition evenly across batches, adding batches to fit cluster capacity."""
        cores = messages.sparkSession.sparkContext.defaultParallelism
        batches = max(
            batches, math.ceil(messages.count() / (cores * MESSAGES_PER_TASK))
        )
        quantiles = [i / batches for i in range(1, batches + 1)]
        end_offsets = messages.groupBy("msg_partition").agg(
            F.percentile_approx("msg_offset", quantiles).alias("ends")
        )
        range_index = F.size(F.filter("ends", lambda end: end < F.col("msg_offset")))
        return cls(
            messages.join(materialize(end_offsets), "msg_partition"), path, range_index
        )

    @classmethod
    def of_size(cls, messages: DataFrame, path: str, batch_size: int) -> "Replay":
        """Split messages into batches of exactly ``batch_size``; the last may be smaller."""
        aggregates = {"number": (F.sum, F.lit(1))}
        numbered = with_running_aggregates(
            messages, aggregates, key=[], block=offset_block(), order=OFFSET_ORDER
        )
        return cls(numbered, path, floor_div(F.col("number") - 1, batch_size))

    def __len__(self) -> int:
        return len(self._waiting.children()) + len(self._released.children())

    def __iter__(self) -> Iterator[DataFrame]:
        pending_ranges = self._waiting.children()
        if self._released.children() or not pending_ranges:
            yield self._topic.stream()
        for name in pending_ranges:
            (self._waiting / name).move_to(self._released / name)
            yield self._topic.stream()
