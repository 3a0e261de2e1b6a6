"""Base class for streaming jobs that maintain a single result table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.runner import StreamRun


class StreamJob(ABC):
    """A job that consumes the topic and stores its tables and checkpoint under one directory.

    A new instance using the same directory resumes without data loss or duplicates.
    """

    table: AppendTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the streaming query that processes ``messages``."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all currently available messages and return the result."""
        return self.follow([messages])

    def follow(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Catch up on each successive stream of a growing topic, and return the result."""
        run = StreamRun(self.checkpoint, until_caught_up=True)
        for messages in streams:
            self.start(messages, run).awaitTermination()
        return self.result()
