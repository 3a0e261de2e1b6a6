"""Heartbeats written by streaming jobs for the health check."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.columns import create_single_row_df
from tillflow.schemas import HEARTBEAT_SCHEMA, LONG, TIMESTAMP, build_schema
from tillflow.sinks.append_table import AppendTable
from tillflow.sources.files import Location

_HEARTBEAT_FILE_SCHEMA = build_schema(batch_id=LONG, beat_at=TIMESTAMP)


class HeartbeatLog:
    """A Parquet heartbeat log, partitioned by stream and UTC date so many jobs can share it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = AppendTable(spark, path, HEARTBEAT_SCHEMA)

    def beat(
        self, stream_id: int, batch_id: int, beat_at: datetime | None = None
    ) -> None:
        """Record the start of a stream's micro-batch. ``beat_at`` defaults to the current time."""
        beat_at = (beat_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        partition_path = (
            f"{self._table.path}/stream_id={stream_id}/beat_date={beat_at.date()}"
        )
        heartbeat_df = create_single_row_df(
            self._spark, batch_id=batch_id, beat_at=beat_at
        )
        AppendTable(self._spark, partition_path, _HEARTBEAT_FILE_SCHEMA).append(
            heartbeat_df
        )

    def read(self) -> DataFrame:
        """Read the full heartbeat history."""
        return self._table.read()

    def latest(self) -> DataFrame:
        """Read the two most recent date partitions of each stream.

        Two are needed because a new partition is briefly empty before its first heartbeat appears.
        """
        root = Location(self._spark, self._table.path)
        partition_dirs = [
            f"{stream_dir}/{date_dir}"
            for stream_dir in root.children()
            for date_dir in (root / stream_dir).children()[-2:]
        ]
        return self._table.read_folders(partition_dirs)
