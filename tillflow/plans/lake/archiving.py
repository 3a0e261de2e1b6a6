"""Limit the lake's size by moving old date partitions to an archive with the same layout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_revenue
from tillflow.functions.times import lake_date
from tillflow.plans.metrics.daily import get_last_processed_date
from tillflow.sinks.lake import Lake
from tillflow.sources.tables import read_lake, read_table
from tillflow.workspace import generate_scratch_path

ARCHIVE_BEFORE = date(2026, 3, 16)


def archive_days(
    lake: Lake,
    archive: Lake,
    cutoff: date,
    published_metrics: DataFrame,
    state: DataFrame,
) -> list[date]:
    """Archive dates before ``cutoff`` that the daily job has published and won't reprocess.

    Does nothing if ``state`` has no valid date, and never archives undated rows. Partitions are
    renamed without being read, so the archive must be on the lake's file system. If interrupted,
    each row is in exactly one of the two locations. Returns the archived dates.
    """
    last_processed_date = get_last_processed_date(state)
    if last_processed_date is None:
        return []
    doc_date = F.col("doc_id").try_cast("date")
    is_iso_date = doc_date.cast("string") == F.col("doc_id")
    archivable = published_metrics.filter(
        is_iso_date & (doc_date < min(cutoff, last_processed_date))
    )
    dates = archivable.agg(F.sort_array(F.collect_set(doc_date))).first()[0]
    return lake.move_days(dates, archive)


def lake_retention(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive old dates in a copy of the lake; report location, row count and revenue per day."""
    lake = Lake.holding(read_lake(spark, data_dir))
    archive = Lake(spark, generate_scratch_path(spark, "archive"))
    published_metrics = read_table(spark, data_dir, "daily_metrics_store")
    archive_days(
        lake,
        archive,
        cutoff,
        published_metrics,
        read_table(spark, data_dir, "metrics_state"),
    )
    retained = lake.read().withColumn("location", F.lit("lake"))
    archived = archive.read().withColumn("location", F.lit("archive"))
    by_date = retained.union(archived).groupBy(
        lake_date().alias("purchase_date"), "location"
    )
    return by_date.agg(F.count("*").alias("row_count"), sum_revenue().alias("revenue"))
