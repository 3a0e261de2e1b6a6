"""Partitioned data lake table for enriched purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.errors import JobError
from tillflow.operators.columns import conform_to_schema, add_missing_columns
from tillflow.schemas import ENRICHED_SCHEMA, POSITION_SCHEMA, build_schema
from tillflow.sinks.append_table import AppendTable, write_partitions
from tillflow.sinks.folder_swap import FolderSwap
from tillflow.sources.files import Location
from tillflow.workspace import generate_scratch_path

HOUR_PARTITION = ("year", "month", "day", "hour")

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def hour_partition_path() -> Column:
    """Return a row's partition path, e.g. year=2026/month=3/day=31/hour=9.

    Filters on this expression support partition pruning.
    """
    segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
        )
        for name in HOUR_PARTITION
    )
    return F.concat_ws("/", *segments)


class Lake(AppendTable):
    """Parquet table of enriched purchases, partitioned by year, month, day and hour.

    Undated rows go to the null partition. Rows ingested from the topic also store their message
    position (partition and offset), which is used to detect replayed batches; it is null for other
    rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, build_schema(ENRICHED_SCHEMA, POSITION_SCHEMA), HOUR_PARTITION
        )

    @classmethod
    def holding(cls, df: DataFrame) -> "Lake":
        """Create a lake in the shared scratch directory and populate it with ``df``."""
        lake = cls(df.sparkSession, generate_scratch_path(df.sparkSession, "lake"))
        lake.append(df)
        return lake

    def purchases(self) -> DataFrame:
        """Read all purchases without the message position columns."""
        return self.read().select(*ENRICHED_SCHEMA.names)

    def read_folders(self, partition_paths: Sequence[str]) -> DataFrame:
        self._require_whole()
        return super().read_folders(partition_paths)

    def read_since(self, start_date: date | None) -> DataFrame:
        """Read rows dated ``start_date`` or later, without listing files in earlier partitions."""
        if start_date is None:
            return self.read()
        root = Location(self.spark, self.path)
        parent = ""
        partition_paths = []
        for level, bound in (
            ("year", start_date.year),
            ("month", start_date.month),
            ("day", start_date.day),
        ):
            for name in (root / parent).children():
                value = name.removeprefix(f"{level}=")
                if value.isdigit() and int(value) > bound:
                    partition_paths.append(parent + name)
            parent += f"{level}={bound}/"
        if (root / parent).exists():
            partition_paths.append(parent)
        return self.read_folders(partition_paths)

    def read_hours(self, partitions: DataFrame) -> DataFrame:
        """Read the hourly partitions named in the ``folder`` column, without listing any others."""
        root = Location(self.spark, self.path)
        partition_paths = partitions.agg(F.collect_set("folder")).first()[0]
        return self.read_folders(
            [path for path in partition_paths if (root / path).exists()]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. The message position columns are optional."""
        self._require_whole()
        super().append(add_missing_columns(df, POSITION_SCHEMA))

    def replace_hours(self, partitions: DataFrame, df: DataFrame) -> None:
        """Overwrite the hourly partitions named in the ``folder`` column with ``df``.

        Other partitions are unchanged, and ``df`` must not contain rows for them. Each task writes
        one file per hour in its data, so the caller is responsible for repartitioning.
        """
        self._require_whole()
        swap = FolderSwap.latest(self.spark, self.path).successor()
        write_partitions(
            conform_to_schema(df, self.schema), swap.new_path, HOUR_PARTITION
        )
        swap.decide(partitions.select("folder"))
        swap.finish()

    def move_days(self, days: Sequence[date], target: "Lake") -> list[date]:
        """Move daily partitions to another lake by renaming them, and return the days moved."""
        self._require_whole()
        source_root = Location(self.spark, self.path)
        target_root = Location(self.spark, target.path)
        moved_days = []
        for day in days:
            month_path = f"year={day.year}/month={day.month}"
            if (source := source_root / f"{month_path}/day={day.day}").exists():
                (target_root / month_path).make_folder()
                source.merge_into(target_root / f"{month_path}/day={day.day}")
                moved_days.append(day)
        return moved_days

    def recover(self) -> None:
        """Complete an interrupted ``replace_hours``, if any."""
        FolderSwap.latest(self.spark, self.path).finish()

    def _require_whole(self) -> None:
        if FolderSwap.latest(self.spark, self.path).is_pending():
            raise JobError(
                f"hours of {self.path} are being replaced; if that job has stopped, run it again"
            )

    def _stored_near(self, df: DataFrame) -> DataFrame:
        return self.read_hours(df.select(hour_partition_path().alias("folder")))
