"""Append-only Parquet tables."""

import uuid
from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.operators.columns import conform_to_schema, create_empty_df
from tillflow.operators.offsets import (
    count_stored_and_missing,
    get_offset_ranges,
    filter_by_offset_ranges,
)
from tillflow.schemas import POSITION_SCHEMA
from tillflow.session import settings
from tillflow.sources.files import Location
from tillflow.workspace import cached

# Rebalancing requires adaptive query execution. The cost of writing many small partitions depends
# on file count rather than data size, so avoid coalescing small tasks.
_PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Parquet has its own page checksums, so .crc sidecar files are unnecessary on a local file system.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a partitioned directory; each task writes one file per partition it holds."""
    with settings(df.sparkSession, _PARTITIONED_WRITE_CONF):
        writer = df.write.options(**_NO_CHECKSUM_CONF).partitionBy(*partition_by)
        writer.parquet(path, mode="append")


class AppendTable:
    """An append-only Parquet directory with an explicit schema, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist yet."""
        return self.read_folders([""] if self.exists() else [])

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given existing subdirectories without listing the rest of the table."""
        if not subdirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs))
        return df.select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per small partition and splitting large ones over tasks."""
        df = conform_to_schema(df, self.schema)
        if self.partition_by:
            rebalanced_df = df.hint("rebalance", *self.partition_by)
            write_partitions(rebalanced_df, self.path, self.partition_by)
        else:
            df.write.parquet(self.path, mode="append")

    def create(self, df: DataFrame) -> None:
        """Create the table atomically by writing to a staging directory and renaming it."""
        staging_table = copy(self)
        staging_table.path = f"{self.path}.draft-{uuid.uuid4().hex}"
        staging_table.append(df)
        Location(self.spark, staging_table.path).move_to(
            Location(self.spark, self.path)
        )

    def append_missing(
        self, df: DataFrame, offset_ranges: DataFrame | None = None
    ) -> None:
        """Append the rows whose message partition and offset are not already in the table.

        This makes the write idempotent, even after a partially written attempt. Only existing rows
        within the offset ranges of ``df`` are compared.

        If ``df`` is cached, pass the cached result of ``get_offset_ranges`` as ``offset_ranges``.
        Offsets are then compared first, and the rows are shuffled for an anti join only if some,
        but not all, of them are already in the table.
        """
        if not self.exists():
            self.append(df)
        elif offset_ranges is None:
            with cached(get_offset_ranges(df)) as offset_ranges:
                self._append_except(df, self._stored_within(df, offset_ranges))
        else:
            stored_offsets = self._stored_within(df, offset_ranges)
            stored_count, missing_count = count_stored_and_missing(df, stored_offsets)
            if not stored_count:
                self.append(df)
            elif missing_count:
                self._append_except(df, stored_offsets)

    def _append_except(self, df: DataFrame, stored_offsets: DataFrame) -> None:
        self.append(df.join(stored_offsets, POSITION_SCHEMA.names, "left_anti"))

    def _stored_within(self, df: DataFrame, offset_ranges: DataFrame) -> DataFrame:
        return filter_by_offset_ranges(self._stored_near(df), offset_ranges).select(
            *POSITION_SCHEMA.names
        )

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Read the part of the table that could contain duplicates of the rows in ``df``."""
        return self.read()
