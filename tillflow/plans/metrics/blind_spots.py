"""Late-arriving purchases that the daily job misses because they predate its resume date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.functions.times import SHOP_ZONE, to_local_timestamp, parse_local_date
from tillflow.operators.grouping import sum_counts_where
from tillflow.operators.purchases import decode_timestamped_sales
from tillflow.sources.tables import read_topic
from tillflow.workspace import materialize

# Hour at which the daily job is scheduled, in the shop's time zone.
RUN_HOUR = 12


def count_missed_per_run(messages: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Count, for each daily run, the newly arrived messages dated before its resume date.

    The resume date is the latest purchase date seen by earlier runs, so a single future-dated
    purchase causes every day before it to be skipped. ``lookback_needed`` is the minimum lookback
    at which nothing is missed. Returns one row per run, from the first message to the last.
    """
    local_sent_at = to_local_timestamp(F.col("sent_at"), SHOP_ZONE)
    purchase_date = F.col("purchase_date")
    next_run_date = F.date_add(
        local_sent_at.cast("date"), (F.hour(local_sent_at) >= RUN_HOUR).cast("int")
    )
    arrivals = materialize(
        decode_timestamped_sales(messages)
        .withColumn(
            "purchase_date", parse_local_date(F.col("timestamp"), F.col("event_at"))
        )
        .groupBy(next_run_date.alias("run_date"), purchase_date)
        .agg(F.count("*").alias("count"), F.sum(to_cents()).alias("cents"))
    )
    # These windows process only one row per day. Runs without messages are forward-filled.
    run_date = F.col("run_date")
    prior_runs_window = Window.orderBy(run_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = (
        arrivals.groupBy("run_date")
        .agg(F.max(purchase_date).alias("latest"))
        .withColumn(
            "idle_until",
            F.coalesce(F.lead(run_date).over(Window.orderBy(run_date)) - 1, run_date),
        )
        .withColumn("run_date", F.explode(F.sequence(run_date, "idle_until")))
        .withColumn("resumes_from", F.max("latest").over(prior_runs_window))
    )
    days_behind = F.datediff("resumes_from", purchase_date)
    is_missed = days_behind > lookback_days
    return (
        runs.join(arrivals, "run_date", "left")
        .groupBy("run_date", "resumes_from")
        .agg(
            F.zeroifnull(F.sum("count")).alias("messages"),
            sum_counts_where(is_missed).alias("missed_messages"),
            from_cents(F.sum(F.when(is_missed, F.col("cents")))).alias(
                "missed_revenue"
            ),
            F.greatest(F.max(days_behind), F.lit(0)).alias("lookback_needed"),
        )
    )


def daily_job_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages and revenue that each run of the daily job leaves unpublished."""
    return count_missed_per_run(read_topic(spark, data_dir))
