"""Checks for topic partition skew and drain job capacity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import DAY, MINUTE, floor_div, time_bucket
from tillflow.plans.topic.drain import MESSAGES_PER_RUN
from tillflow.sources.tables import read_topic
from tillflow.workspace import materialize

DRAIN_INTERVAL_SECONDS = 5 * MINUTE

_RUNS_PER_DAY = DAY // DRAIN_INTERVAL_SECONDS


def compute_partition_loads(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per partition. A ``load`` of 2 is twice the mean message count."""
    partition_stats = materialize(
        messages.groupBy("msg_partition").agg(
            F.count("*").alias("messages"),
            F.count("msg_key").alias("keyed_messages"),
            F.zeroifnull(F.sum(F.length("payload"))).alias("payload_bytes"),
        )
    )
    mean_messages = partition_stats.agg(F.avg("messages")).scalar()
    return partition_stats.withColumn("load", F.col("messages") / mean_messages)


def simulate_drain_backlog(
    messages: DataFrame, limit: int = MESSAGES_PER_RUN
) -> DataFrame:
    """Simulate the backlog at the end of each UTC day when draining ``limit`` messages per run.

    Returns one row per day, from the first message until the last one has been drained.
    The backlog is the cumulative surplus of messages over capacity minus its running minimum, so it
    needs only running sums and minima: first over each day's runs, then over one row per day.
    """
    run = F.col("run")
    message_count = F.col("messages")
    surplus = F.col("surplus")
    intraday_window = Window.partitionBy("day").orderBy(run)
    daily_window = Window.orderBy("day")
    end_of_day_surplus = (
        F.col("sent_so_far") - (F.col("day") + 1) * _RUNS_PER_DAY * limit
    )
    min_surplus = F.min(F.col("sent_so_far") - message_count + surplus).over(
        daily_window
    )
    active_days = (
        messages.groupBy(
            time_bucket(F.col("sent_at"), DRAIN_INTERVAL_SECONDS).alias("run")
        )
        .agg(F.count("*").alias("messages"))
        .withColumn("day", floor_div(run, _RUNS_PER_DAY))
        .withColumn(
            "surplus",
            F.sum(message_count).over(intraday_window) - message_count - run * limit,
        )
        .groupBy("day")
        .agg(
            F.sum(message_count).alias("messages"),
            F.max(message_count).alias("busiest_run"),
            F.count_if(message_count > limit).alias("overfull_runs"),
            F.min(surplus).alias("surplus"),
        )
        .withColumn("sent_so_far", F.sum(message_count).over(daily_window))
        .withColumn("backlog", F.greatest(end_of_day_surplus - min_surplus, F.lit(0)))
        .withColumn("gap", F.lead("day").over(daily_window) - F.col("day") - 1)
    )
    day_offset = F.col("days_later")
    daily_capacity = _RUNS_PER_DAY * limit
    idle_days = F.coalesce("gap", F.ceil(F.col("backlog") / daily_capacity))
    count_columns = ["messages", "busiest_run", "overfull_runs"]
    return active_days.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), idle_days))
    ).select(
        F.date_from_unix_date((F.col("day") + day_offset).cast("int")).alias(
            "sent_date"
        ),
        *(
            F.when(day_offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
        F.greatest(F.col("backlog") - day_offset * daily_capacity, F.lit(0)).alias(
            "backlog"
        ),
    )


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message skew across the topic's partitions."""
    return compute_partition_loads(read_topic(spark, data_dir))


def drain_capacity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic and backlog at a drain rate of 200 messages every five minutes."""
    return simulate_drain_backlog(read_topic(spark, data_dir))
