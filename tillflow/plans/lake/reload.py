"""Sync the lake with the messages retained in the topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import sum_revenue
from tillflow.functions.times import lake_date
from tillflow.operators.enrich import enrich_messages
from tillflow.operators.grouping import top_per_group
from tillflow.operators.offsets import SEND_ORDER, has_position
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.schemas import POSITION_SCHEMA
from tillflow.sinks.lake import HOUR_PARTITION, Lake, hour_partition_path
from tillflow.sources.tables import read_lake, read_topic
from tillflow.workspace import cached

BACKFILL_FROM = date(2026, 3, 31)


def merge_missing(lake: Lake, messages: DataFrame) -> None:
    """Append the earliest message for each purchase not found in any lake partition.

    Messages without an id can't be matched and are skipped. Existing rows are never updated.
    """
    purchases = drop_unknown(enrich_messages(messages), "purchase_id")
    earliest = top_per_group(purchases, ["purchase_id"], SEND_ORDER, 1)
    existing_ids = lake.read().select("purchase_id").distinct()
    lake.append(earliest.join(existing_ids, "purchase_id", "left_anti"))


def backfill(lake: Lake, messages: DataFrame, since: date) -> None:
    """Overwrite the lake's partitions from ``since`` on in place, with one row per message.

    Hourly partitions with no messages end up empty, so topic retention must cover the whole range.
    """
    lake.recover()
    with cached(
        filter_by_date_range(enrich_messages(messages), since=since)
    ) as rebuilt:
        existing = filter_by_date_range(lake.read_since(since))
        partitions = (
            existing.select(*HOUR_PARTITION)
            .union(rebuilt.select(*HOUR_PARTITION))
            .distinct()
        )
        lake.replace_hours(
            partitions.withColumn("folder", hour_partition_path()),
            rebuilt.hint("rebalance", *HOUR_PARTITION),
        )


def topic_merge_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into a copy of the lake and return the inserted purchases."""
    lake = Lake.holding(read_lake(spark, data_dir))
    merge_missing(lake, read_topic(spark, data_dir))
    inserted = (
        lake.read().filter(has_position()).withColumn("purchase_date", lake_date())
    )
    return inserted.select(
        "purchase_id",
        *POSITION_SCHEMA.names,
        "user_id",
        "purchase_date",
        "quantity",
        "total_amount"
    )


def lake_backfill_from_topic(
    spark: SparkSession, data_dir: str, since: date = BACKFILL_FROM
) -> DataFrame:
    """Backfill a lake copy from the topic starting at ``since``; report daily rows and revenue."""
    lake = Lake.holding(read_lake(spark, data_dir))
    backfill(lake, read_topic(spark, data_dir), since)
    by_date = lake.read().groupBy(lake_date().alias("purchase_date"))
    return by_date.agg(F.count("*").alias("row_count"), sum_revenue().alias("revenue"))
