"""Finalized hourly revenue, written once when each window closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sum_revenue
from tillflow.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from tillflow.operators.grouping import top_per_group
from tillflow.operators.purchases import decode_timestamped_sales
from tillflow.schemas import DOUBLE, LONG, POSITION_SCHEMA, TIMESTAMP, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

ALLOWED_LATENESS_SECONDS = 2 * HOUR
MAX_CLOCK_SKEW_SECONDS = 10 * MINUTE
IDLE_AFTER_BATCHES = 1000

CLOSED_HOUR_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    messages=LONG,
    revenue=DOUBLE,
    dropped_late=LONG,
    dropped_early=LONG,
    dropped_revenue=DOUBLE,
)

# A partition's watermark is the median send time of this many of its latest purchases.
_WATERMARK_SAMPLE_SIZE = 5
_WATERMARK_SAMPLE_SCHEMA = build_schema(
    POSITION_SCHEMA, sent_at=TIMESTAMP, batch_id=LONG, first_open_hour=LONG
)


class ClosedHourRevenue(StreamJob):
    """Write each UTC hour's revenue once it is final, then evict the hour from state.

    An hour closes once the lowest partition watermark is ``lateness`` seconds past its end. The
    watermark tolerates one or two outlier timestamps, and partitions idle for ``idle_after``
    batches are ignored. The stream must deliver each partition in offset order.

    A purchase is dropped as early if its event time is over ``slack`` seconds after its send time,
    and as late if it was sent ``lateness`` seconds or more after its hour ended or that hour is
    already closed. Dropped purchases are counted under the hour in which they were sent, or the
    first open hour if that is later. Every timestamped purchase is therefore counted in exactly one
    row of ``result`` or ``open_hours``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: int = ALLOWED_LATENESS_SECONDS,
        slack: int = MAX_CLOCK_SKEW_SECONDS,
        idle_after: int = IDLE_AFTER_BATCHES,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/closed", CLOSED_HOUR_SCHEMA, ["window_start"]
        )
        self._open = KeyedTable(
            spark, f"{folder}/open", CLOSED_HOUR_SCHEMA, ["window_start"]
        )
        self._witnesses = KeyedTable(
            spark,
            f"{folder}/witnesses",
            _WATERMARK_SAMPLE_SCHEMA,
            POSITION_SCHEMA.names,
        )
        self._lateness = lateness
        self._slack = slack
        self._idle_after = idle_after

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        columns = [*POSITION_SCHEMA.names, "sent_at", "event_at", "total_amount"]
        return run.for_each_batch(
            decode_timestamped_sales(messages).select(columns), self._write
        )

    def open_hours(self) -> DataFrame:
        """Return the partial aggregates for hours that are still open."""
        return self._open.read()

    def _write(self, batch: MicroBatch) -> None:
        # Write each table before the tables it is derived from, so that replays are idempotent.
        if self._witnesses.has_applied(batch.id):
            return
        previous_samples = self._witnesses.read()
        previous_first_open = previous_samples.agg(F.max("first_open_hour")).first()[0]
        with (
            cached(batch.rows.withColumn("batch_id", F.lit(batch.id))) as purchases,
            cached(_get_latest_per_partition(previous_samples, purchases)) as samples,
        ):
            first_open = F.greatest(
                _hour_literal(previous_first_open),
                _hour_literal(self._reached_hour(samples, batch.id)),
            )
            if not self._open.has_applied(batch.id):
                is_closed = F.col("window_start") < time_bucket_start(first_open, HOUR)
                with cached(
                    self._hours(purchases, _hour_literal(previous_first_open))
                ) as hourly_totals:
                    self.table.upsert(hourly_totals.filter(is_closed))
                    self._open.replace(
                        hourly_totals.filter(~is_closed.eqNullSafe(True)),
                        batch_id=batch.id,
                    )
            watermark_state = samples.withColumn("first_open_hour", first_open)
            self._witnesses.replace(watermark_state, batch_id=batch.id)

    def _reached_hour(self, samples: DataFrame, batch_id: int) -> int | None:
        """Return the slowest active partition's first open hour, or None with under two samples."""
        send_times = F.sort_array(F.collect_list(F.unix_seconds("sent_at")))
        partition_watermarks = samples.groupBy("msg_partition").agg(
            send_times[F.shiftright(F.size(send_times) - 1, 1)].alias("time"),
            F.count("*").alias("witnesses"),
            F.max("batch_id").alias("heard_in"),
        )
        active = partition_watermarks.filter(
            F.col("heard_in") > batch_id - self._idle_after
        )
        watermark, sample_count = active.agg(
            F.min("time"), F.zeroifnull(F.sum("witnesses"))
        ).first()
        return (watermark - self._lateness) // HOUR if sample_count > 1 else None

    def _hours(self, purchases: DataFrame, first_open: Column) -> DataFrame:
        """Return the open hourly aggregates with ``purchases`` merged in."""
        event_at, sent_at, amount = map(F.col, ["event_at", "sent_at", "total_amount"])
        event_hour = time_bucket(event_at, HOUR)
        sent_late = (
            seconds_between(time_bucket_start(event_hour + 1, HOUR), sent_at)
            >= self._lateness
        )
        is_early = seconds_between(sent_at, event_at) > self._slack
        is_dropped = is_early | sent_late | (event_hour < first_open).eqNullSafe(True)
        hour = F.when(
            is_dropped, F.greatest(time_bucket(sent_at, HOUR), first_open)
        ).otherwise(event_hour)
        increments = purchases.select(
            time_bucket_start(hour, HOUR).alias("window_start"),
            (~is_dropped).cast(LONG).alias("messages"),
            F.when(~is_dropped, amount).alias("revenue"),
            (is_dropped & ~is_early).cast(LONG).alias("dropped_late"),
            is_early.cast(LONG).alias("dropped_early"),
            F.when(is_dropped, amount).alias("dropped_revenue"),
        )
        counts = [
            F.sum(name).alias(name)
            for name in ("messages", "dropped_late", "dropped_early")
        ]
        amounts = [
            sum_revenue(name).alias(name) for name in ("revenue", "dropped_revenue")
        ]
        return (
            self._open.read()
            .unionByName(increments)
            .groupBy("window_start")
            .agg(*counts, *amounts)
        )


def stream_closed_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and dropped purchases per hour; the latest hours are not yet ``closed``."""
    scratch_dir = generate_scratch_path(spark, "closed-hours")
    job = ClosedHourRevenue(spark, scratch_dir)
    closed_hours = job.follow(
        Replay.in_batches(read_topic(spark, data_dir), f"{scratch_dir}/topic")
    )
    return closed_hours.withColumn("closed", F.lit(True)).unionByName(
        job.open_hours().withColumn("closed", F.lit(False))
    )


def _hour_literal(hour: int | None) -> Column:
    return F.lit(hour).cast(LONG)


def _get_latest_per_partition(
    previous_samples: DataFrame, purchases: DataFrame
) -> DataFrame:
    columns = [*POSITION_SCHEMA.names, "sent_at", "batch_id"]
    combined = previous_samples.select(columns).union(purchases.select(columns))
    return top_per_group(
        combined, ["msg_partition"], [F.desc("msg_offset")], _WATERMARK_SAMPLE_SIZE
    )
