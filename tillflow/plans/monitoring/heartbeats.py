"""Heartbeat-based health checks, availability and outage detection for streaming jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.errors import JobError
from tillflow.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from tillflow.sources.tables import read_table

# A heartbeat at least this old is stale. The scheduled health check runs at the same interval.
STALE_AFTER_SECONDS = 5 * MINUTE

EXPORT_CHECKED_AT = datetime(2026, 4, 13, 23, 55, tzinfo=timezone.utc)

_CHECKS_PER_DAY = DAY // STALE_AFTER_SECONDS


def get_stream_health(
    heartbeats: DataFrame, at: datetime, stale_after: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Return each stream's latest heartbeat and health status as of ``at``."""
    heartbeat = F.when(F.col("beat_at") <= F.lit(at), F.struct("beat_at", "batch_id"))
    age_seconds = seconds_between(F.col("last.beat_at"), F.lit(at))
    return (
        heartbeats.groupBy("stream_id")
        .agg(F.max(heartbeat).alias("last"))
        .select(
            "stream_id",
            F.col("last.beat_at").alias("last_beat_at"),
            F.col("last.batch_id").alias("last_batch_id"),
            age_seconds.alias("age_seconds"),
            F.coalesce(age_seconds < stale_after, F.lit(False)).alias("healthy"),
        )
    )


def require_healthy(
    heartbeats: DataFrame, at: datetime, stale_after: int = STALE_AFTER_SECONDS
) -> None:
    """Raise ``JobError`` if there are no heartbeats or any streams are stale, listing their IDs."""
    stale_ids_expr = F.sort_array(
        F.collect_list(F.when(~F.col("healthy"), F.col("stream_id")))
    )
    stream_count, stale_ids = (
        get_stream_health(heartbeats, at, stale_after)
        .agg(F.count("*"), stale_ids_expr)
        .first()
    )
    if not stream_count:
        raise JobError("no stream has written a heartbeat")
    if stale_ids:
        raise JobError(
            f"no heartbeat in the {stale_after} seconds up to {at.isoformat()} "
            f"from stream {', '.join(map(str, stale_ids))}"
        )


def compute_daily_availability(heartbeats: DataFrame) -> DataFrame:
    """Compute availability per stream and UTC day by simulating the scheduled health checks.

    A stream is checked from its first heartbeat until the last one of any stream. Each heartbeat
    satisfies exactly one check, the first at or after it, which avoids a range join between checks
    and heartbeats.
    """
    interval_micros = STALE_AFTER_SECONDS * MICROS_PER_SECOND
    next_check = floor_div(
        F.unix_micros("beat_at") + interval_micros - 1, interval_micros
    )
    passed_checks = (
        heartbeats.select("stream_id", next_check.alias("check"))
        .distinct()
        .groupBy("stream_id", floor_div(F.col("check"), _CHECKS_PER_DAY).alias("day"))
        .agg(F.collect_list("check").alias("passed"))
    )
    global_last_check = heartbeats.agg(
        time_bucket(F.max("beat_at"), STALE_AFTER_SECONDS)
    ).scalar()
    first_check = F.col("first")
    last_check = F.col("last")
    day_start = F.col("day") * _CHECKS_PER_DAY
    days = F.sequence(
        floor_div(first_check, _CHECKS_PER_DAY), floor_div(last_check, _CHECKS_PER_DAY)
    )
    scheduled_checks = F.sequence(
        F.greatest(first_check, day_start),
        F.least(last_check, day_start + _CHECKS_PER_DAY - 1),
    )
    return (
        heartbeats.groupBy("stream_id")
        .agg(F.min(next_check).alias("first"))
        .withColumn("last", global_last_check)
        .filter(first_check <= last_check)
        .withColumn("day", F.explode(days))
        .join(passed_checks, ["stream_id", "day"], "left")
        .withColumn("due", scheduled_checks)
        .withColumn("failed", F.coalesce(F.array_except("due", "passed"), "due"))
        .select(
            "stream_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("check_date"),
            F.size("due").cast("long").alias("checks"),
            F.size("failed").cast("long").alias("failed_checks"),
            time_bucket_start(F.array_min("failed"), STALE_AFTER_SECONDS).alias(
                "first_failed_at"
            ),
            ((F.size("due") - F.size("failed")) / F.size("due")).alias("availability"),
        )
    )


def find_outages(
    heartbeats: DataFrame, min_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Find heartbeat gaps of at least ``min_seconds``, labelled as resumed, replayed or reset.

    Two heartbeats in the same time bucket of that length are too close to form an outage, so only
    each bucket's first and last heartbeats are compared.
    """
    heartbeat = F.struct("beat_at", "batch_id")
    before_gap = F.col("before")
    after_gap = F.col("after")
    gap_seconds = seconds_between(before_gap["beat_at"], after_gap["beat_at"])
    recovery_type = (
        F.when(after_gap["batch_id"] > before_gap["batch_id"], "resumed")
        .when(after_gap["batch_id"] == before_gap["batch_id"], "replayed")
        .otherwise("reset")
    )
    return (
        heartbeats.groupBy(
            "stream_id", time_bucket(F.col("beat_at"), min_seconds).alias("slot")
        )
        .agg(F.min(heartbeat).alias("after"), F.max(heartbeat).alias("last"))
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("stream_id").orderBy("slot")),
        )
        .filter(gap_seconds >= min_seconds)
        .select(
            "stream_id",
            before_gap["beat_at"].alias("silent_from"),
            after_gap["beat_at"].alias("silent_until"),
            gap_seconds.alias("silent_seconds"),
            before_gap["batch_id"].alias("batch_before"),
            after_gap["batch_id"].alias("batch_after"),
            recovery_type.alias("comeback"),
        )
    )


def stream_health_check(
    spark: SparkSession, data_dir: str, at: datetime = EXPORT_CHECKED_AT
) -> DataFrame:
    """Check whether each streaming job sent a heartbeat in the five minutes up to ``at``."""
    return get_stream_health(read_table(spark, data_dir, "stream_heartbeats"), at)


def health_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streaming job's daily availability, based on the five-minute health check."""
    return compute_daily_availability(read_table(spark, data_dir, "stream_heartbeats"))


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaming job outages of five minutes or more."""
    return find_outages(read_table(spark, data_dir, "stream_heartbeats"))
