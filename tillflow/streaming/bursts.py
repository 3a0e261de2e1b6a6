"""Detect bursts of purchases by the same buyer within a few minutes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    time_bucket,
)
from tillflow.operators.decode import decode
from tillflow.operators.ordering import with_running_aggregates
from tillflow.operators.purchases import filter_valid_event_time
from tillflow.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

WINDOW_SECONDS = 5 * MINUTE
MIN_PURCHASES = 5

ALERT_SCHEMA = build_schema(user_id=STRING, event_at=TIMESTAMP, purchases=LONG)
_EVENT_SCHEMA = build_schema(
    cell=STRING, hour=LONG, user_id=STRING, purchase_id=STRING, event_at=TIMESTAMP
)

_BUYER_SLOT_KEY = ["user_id", "slot"]


class BurstDetector(StreamJob):
    """Alert when a buyer makes at least ``min_purchases`` distinct purchases in five minutes.

    The trailing window is evaluated at each purchase time. Events are bucketed into window-sized
    slots. A purchase only affects the counts in its own slot and the next, so a batch recomputes
    just those slots, and only if they have enough events to trigger an alert. It loads stored
    events only for its own buyers, in the same or adjacent slots. Late messages and replays
    therefore need no special handling.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_purchases: int = MIN_PURCHASES
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/alerts", ALERT_SCHEMA, ["user_id", "event_at"]
        )
        self._seen = KeyedTable(
            spark, f"{folder}/seen", _EVENT_SCHEMA, _EVENT_SCHEMA.names, order=["cell"]
        )
        self._min_purchases = min_purchases

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        events = (
            filter_valid_event_time(
                decode(messages, ["purchase_id", "timestamp", "user_id"])
            )
            .withColumns(
                {
                    "cell": _slot_sort_key(0),
                    "hour": time_bucket(F.col("event_at"), HOUR),
                }
            )
            .select(*_EVENT_SCHEMA.names)
            .dropna()
        )
        return run.for_each_batch(events, self._write)

    def _write(self, batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as new_events:
            lookup_keys = new_events.select(
                F.explode(F.array(*map(_slot_sort_key, [-1, 0, 1]))).alias("cell")
            )
            hour_filter = F.col("hour").isin(_get_surrounding_hours(new_events))
            with self._seen.matching(
                lookup_keys, "cell", among=hour_filter
            ) as stored_events:
                flagged_events = new_events.withColumn("is_new", F.lit(True))
                self._alert(
                    flagged_events.unionByName(stored_events, allowMissingColumns=True)
                )
            self._seen.upsert(new_events)

    def _alert(self, events: DataFrame) -> None:
        with cached(_explode_to_slots(events)) as slot_events:
            slot_flags = slot_events.groupBy(_BUYER_SLOT_KEY).agg(
                F.bool_or("is_new").alias("changed"),
                (F.count("*") >= self._min_purchases).alias("busy"),
            )
            with (
                cached(
                    slot_flags.filter(F.col("changed") & F.col("busy")), measure=True
                ) as slots,
                cached(
                    _compute_count_deltas(
                        slot_events.join(slots, _BUYER_SLOT_KEY, "left_semi")
                    )
                ) as deltas,
            ):
                self.table.upsert(
                    _compute_running_counts(deltas).filter(
                        F.col("purchases") >= self._min_purchases
                    )
                )


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event times at which a buyer had made five or more purchases in five minutes."""
    return BurstDetector(spark, generate_scratch_path(spark, "bursts")).catch_up(
        stream_topic(spark, data_dir)
    )


def _slot_sort_key(slot_offset: int) -> Column:
    """Build a string key for a buyer's slot that sorts by hour, then by buyer."""
    slot = time_bucket(F.col("event_at"), WINDOW_SECONDS) + slot_offset
    return F.concat_ws(" ", floor_div(slot, HOUR // WINDOW_SECONDS), "user_id", slot)


def _get_surrounding_hours(events: DataFrame) -> list[int]:
    """Return the UTC hours covering the slots of ``events`` and their adjacent slots."""
    seconds = F.unix_seconds("event_at")
    bounds = F.explode(
        F.array(seconds - WINDOW_SECONDS, seconds + WINDOW_SECONDS)
    ).alias("edge")
    return (
        events.select(bounds)
        .agg(F.collect_set(floor_div(F.col("edge"), HOUR)))
        .first()[0]
    )


def _explode_to_slots(events: DataFrame) -> DataFrame:
    """Emit each event twice: for its own ``slot`` (``is_purchase`` is true) and for the next."""
    return events.withColumn("ahead", F.explode(F.lit([0, 1]))).select(
        "user_id",
        "purchase_id",
        "is_new",
        (time_bucket(F.col("event_at"), WINDOW_SECONDS) + F.col("ahead")).alias("slot"),
        F.unix_micros("event_at").alias("at"),
        (F.col("ahead") == 0).alias("is_purchase"),
    )


def _compute_count_deltas(events: DataFrame) -> DataFrame:
    """Compute the changes to each slot's distinct purchase count at microsecond resolution.

    Within a slot, a purchase ID counts until its last event in the previous slot expires, and again
    from its first event in the current slot. If the two intervals overlap, it counts throughout.
    """
    window_micros = WINDOW_SECONDS * MICROS_PER_SECOND
    event_micros = F.col("at")
    expires_at = F.col("expires")
    enters_at = F.col("enters")
    has_gap = ~F.coalesce(enters_at <= expires_at, F.lit(False))

    def build_delta(timestamp: Column, change: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(change).alias("change"))

    deltas = F.array(
        build_delta(F.when(expires_at.isNotNull(), F.col("slot") * window_micros), 1),
        build_delta(F.when(has_gap, expires_at), -1),
        build_delta(F.when(has_gap, enters_at), 1),
    )
    return (
        events.groupBy(*_BUYER_SLOT_KEY, "purchase_id")
        .agg(
            F.max(F.when(~F.col("is_purchase"), event_micros + window_micros)).alias(
                "expires"
            ),
            F.min(F.when(F.col("is_purchase"), event_micros)).alias("enters"),
        )
        .select(*_BUYER_SLOT_KEY, F.inline(deltas))
        .filter(event_micros.isNotNull())
        .unionByName(events.filter("is_purchase"), allowMissingColumns=True)
        .groupBy(*_BUYER_SLOT_KEY, event_micros)
        .agg(
            F.sum("change").alias("change"),
            F.bool_or("is_purchase").alias("is_purchase"),
        )
    )


def _compute_running_counts(deltas: DataFrame) -> DataFrame:
    """Compute the count at each purchase time, in one-second blocks to reduce hot-key skew."""
    running_counts = with_running_aggregates(
        deltas,
        {"purchases": (F.sum, F.col("change"))},
        key=_BUYER_SLOT_KEY,
        block=floor_div(F.col("at"), MICROS_PER_SECOND),
        order=["at"],
    )
    return running_counts.filter("is_purchase").withColumn(
        "event_at", F.timestamp_micros("at")
    )
