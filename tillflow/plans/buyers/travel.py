"""Impossible travel detection: buyers who change country implausibly fast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE, seconds_between, time_bucket
from tillflow.operators.ordering import pair_with_previous
from tillflow.operators.purchases import drop_unknown, filter_valid_event_time
from tillflow.sources.tables import read_lake


def find_country_switches(
    lake: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find purchases made shortly after the buyer's previous one, from a different country.

    Country comparison ignores case and leading or trailing spaces.
    """
    order = ["event_at", "purchase_id", "country"]
    events = (
        filter_valid_event_time(drop_unknown(lake, "user_id", "country"))
        .withColumn("country", F.upper(F.trim("country")))
        .filter(F.col("country") != "")
        .select("user_id", *order)
        .distinct()
    )
    minute_bucket = time_bucket(F.col("event_at"), MINUTE)
    return (
        pair_with_previous(events, key=["user_id"], block=minute_bucket, order=order)
        .select(
            *events.columns,
            F.col("previous.event_at").alias("previous_at"),
            F.col("previous.country").alias("previous_country"),
        )
        .filter(F.col("country") != F.col("previous_country"))
        .filter(
            seconds_between(F.col("previous_at"), F.col("event_at")) <= within_seconds
        )
    )


def country_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive purchases by one buyer from different countries within ten minutes."""
    return find_country_switches(read_lake(spark, data_dir))
