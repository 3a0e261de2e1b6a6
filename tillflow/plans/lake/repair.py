"""Repair jobs that write a cleaned copy of the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import SHOP_ZONE
from tillflow.operators.enrich import fill_unknown, with_calendar
from tillflow.operators.grouping import most_frequent, top_per_group
from tillflow.operators.purchases import drop_unknown, with_event_time
from tillflow.schemas import ENRICHED_SCHEMA, UNKNOWN
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.lake import HOUR_PARTITION, Lake
from tillflow.sources.tables import read_lake
from tillflow.workspace import materialize, generate_scratch_path


def without_copies(lake: DataFrame) -> DataFrame:
    """Deduplicate purchases, keeping the latest row; break ties by highest amount, then row value.

    Rows without an id can't be matched and are all retained.
    """
    order = [
        F.desc(name) for name in ("event_at", "total_amount", *ENRICHED_SCHEMA.names)
    ]
    purchases_with_id = with_event_time(drop_unknown(lake, "purchase_id"))
    deduplicated = top_per_group(purchases_with_id, ["purchase_id"], order, 1).select(
        lake.columns
    )
    return deduplicated.unionByName(lake.filter(F.col("purchase_id") == UNKNOWN))


def in_one_zone(lake: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Recompute all calendar columns in ``zone``; ``moved`` flags rows that change partition."""
    partition = F.struct(*HOUR_PARTITION)
    normalized = fill_unknown(
        with_calendar(lake.withColumn("_stored", partition), zone)
    )
    return normalized.select(
        *lake.columns, (~partition.eqNullSafe(F.col("_stored"))).alias("moved")
    )


def get_modal_categories(lake: DataFrame) -> DataFrame:
    """Return each named product's most frequent known category, with its share as ``agreement``."""
    categorized = drop_unknown(lake, "product", "category").filter(
        F.col("product") != ""
    )
    return most_frequent(categorized, ["product"], "category")


def with_categories_filled(lake: DataFrame) -> DataFrame:
    """Impute unknown categories with the product's mode; only imputed rows have an ``agreement``.

    Rows with a known category skip the join, which avoids shuffling most of the lake.
    """
    modal_categories = materialize(get_modal_categories(lake))
    imputed = (
        lake.filter(F.col("category") == UNKNOWN)
        .drop("category")
        .join(modal_categories, "product", "left")
        .fillna({"category": UNKNOWN})
    )
    return drop_unknown(lake, "category").unionByName(imputed, allowMissingColumns=True)


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new lake without duplicates from resends and replayed batches; return its rows."""
    return Lake.holding(without_copies(read_lake(spark, data_dir))).purchases()


def lake_single_zone_calendar(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE, output: str | None = None
) -> DataFrame:
    """Write a new lake partitioned in a single time zone; return each row's calendar columns."""
    normalized = _write_and_read_back(
        in_one_zone(read_lake(spark, data_dir), zone), output
    )
    calendar_cols = ["year", "month", "month_string", "day", "hour", "day_of_week"]
    return normalized.select(
        "purchase_id", "timestamp", *calendar_cols, "total_amount", "moved"
    )


def category_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new lake with unknown categories imputed; return the imputed rows."""
    repaired = _write_and_read_back(
        with_categories_filled(read_lake(spark, data_dir)), output
    )
    imputed = repaired.filter(F.col("agreement").isNotNull())
    return imputed.select(
        "purchase_id", "timestamp", "product", "category", "agreement"
    )


def _write_and_read_back(repaired: DataFrame, output: str | None) -> DataFrame:
    """Write the rows to a new lake, including the repair indicator column, and read them back."""
    spark = repaired.sparkSession
    lake = AppendTable(
        spark,
        output or generate_scratch_path(spark, "lake"),
        repaired.schema,
        HOUR_PARTITION,
    )
    lake.create(repaired)
    return lake.read()
