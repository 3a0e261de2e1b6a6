"""Compact the small files that micro-batches write to the lake."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_revenue
from tillflow.sinks.lake import HOUR_PARTITION, Lake, hour_partition_path
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize, generate_scratch_path

TARGET_FILE_BYTES = 128 * 2**20

_PARTITION_PATH_PATTERN = "/({})/[^/]+$".format(
    "/".join(rf"{name}=[\w-]+" for name in HOUR_PARTITION)
)


def count_files_per_hour(lake: Lake) -> DataFrame:
    """Count ``files`` and ``bytes`` per hourly partition ``folder`` without opening any file."""
    listing = lake.spark.read.format("binaryFile").load(
        lake.path, recursiveFileLookup=True
    )
    return (
        listing.groupBy(
            F.regexp_extract("path", _PARTITION_PATH_PATTERN, 1).alias("folder")
        )
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(F.col("folder") != "")
    )


def compact(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions with too many files for their size; return pre-compaction file stats.

    A large partition is written by one task per output file. An interrupted run loses no data,
    and the next run resumes where it stopped.
    """
    lake.recover()
    file_stats = materialize(count_files_per_hour(lake))
    file_targets = file_stats.withColumn(
        "needed", F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented = file_targets.filter(F.col("files") > F.col("needed"))
    total_bytes = fragmented.agg(F.sum("bytes")).first()[0]
    if total_bytes:
        parallelism = lake.spark.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(total_bytes / target_bytes), parallelism)
        repartitioned = _repartition_by_output_file(
            lake.read_hours(fragmented), fragmented, num_tasks
        )
        lake.replace_hours(fragmented, repartitioned)
    return file_stats


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a lake written in two appends; report rows, revenue and file counts per hour."""
    purchases = read_lake(spark, data_dir)
    lake = Lake(spark, generate_scratch_path(spark, "lake"))
    in_first_append = F.xxhash64("purchase_id", "timestamp") < 0
    lake.append(purchases.filter(in_first_append))
    lake.append(purchases.filter(~in_first_append))
    stats_before = compact(lake)
    stats_after = (
        lake.read()
        .groupBy(*HOUR_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            sum_revenue().alias("revenue"),
            F.count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    return stats_after.join(
        stats_before, hour_partition_path() == F.col("folder")
    ).select(
        *HOUR_PARTITION,
        "row_count",
        "revenue",
        F.col("files").alias("files_before"),
        "files_after",
    )


def _repartition_by_output_file(
    df: DataFrame, file_targets: DataFrame, num_tasks: int
) -> DataFrame:
    """Distribute each hour's rows across consecutive tasks, one per ``needed`` output file."""
    # Salt by file name and row index, which distinguish duplicates and are stable across retries.
    salted = df.withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    partition_id = F.pmod(
        F.hash("folder") + F.pmod("place", "needed"), F.lit(num_tasks)
    )
    return salted.join(
        file_targets, hour_partition_path() == F.col("folder")
    ).repartitionById(num_tasks, partition_id.cast("int"))
