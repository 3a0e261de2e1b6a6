"""Sessionization of each user's purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sum_revenue
from tillflow.functions.times import DAY, MINUTE, seconds_between, time_bucket
from tillflow.operators.purchases import decode_timestamped_sales
from tillflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

SESSION_GAP_SECONDS = 30 * MINUTE

SESSION = build_schema(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    messages=LONG,
    revenue=DOUBLE,
)
_SESSION_KEY = ("user_id", "session_start", "session_end")

# Sessions are sorted by the period in which they end, then by user. Even late purchases mostly fall
# in the last two periods, so a batch reads only the data pages for its users in those periods.
_PERIOD_SECONDS = 16 * DAY


class Sessionizer(StreamJob):
    """Maintain each user's open and closed sessions, split on gaps over ``max_pause`` seconds.

    Spark's session windows emit either only closed sessions or all sessions in every batch. This
    job instead merges each batch with its users' stored sessions and writes only the changes. When
    a late purchase merges two sessions, the superseded rows are deleted in the same upsert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_pause: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        sort_keys = [time_bucket(F.col("session_end"), _PERIOD_SECONDS), "user_id"]
        self.table = KeyedTable(
            spark, f"{folder}/sessions", SESSION, _SESSION_KEY, order=sort_keys
        )
        self._max_pause = max_pause

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        purchases = decode_timestamped_sales(messages, "user_id").filter(
            F.col("user_id").isNotNull()
        )
        columns = ["user_id", "event_at", "total_amount"]
        return run.for_each_batch(purchases.select(columns), self._write)

    def _write(self, batch: MicroBatch) -> None:
        if self.table.has_applied(batch.id):
            return
        with cached(self._spans(batch.rows)) as partial_sessions:
            min_start_seconds = partial_sessions.agg(
                F.unix_seconds(F.min("session_start"))
            ).first()[0]
            cutoff = F.timestamp_seconds(
                F.lit(min_start_seconds).cast(LONG) - self._max_pause
            )
            with (
                self.table.matching(
                    partial_sessions, "user_id", F.col("session_end") >= cutoff
                ) as existing,
                cached(self._merged(existing, partial_sessions)) as sessions,
            ):
                superseded_keys = sessions.select(F.inline("absorbed"))
                self.table.upsert(sessions, removed=superseded_keys, batch_id=batch.id)

    def _spans(self, purchases: DataFrame) -> DataFrame:
        """Pre-aggregate purchases into one partial session per user and time bucket.

        Buckets are too short to contain a session gap, and they bound the row count per user.
        """
        bucket = time_bucket(F.col("event_at"), self._max_pause)
        partial_sessions = purchases.groupBy("user_id", bucket).agg(
            F.min("event_at").alias("session_start"),
            F.max("event_at").alias("session_end"),
            F.count("*").alias("messages"),
            sum_revenue().alias("revenue"),
        )
        return partial_sessions.select(*SESSION.names)

    def _merged(self, existing: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        """Return new and updated sessions, with the keys of the stored sessions they supersede."""
        combined = existing.withColumn(
            "stored_as", F.struct(*_SESSION_KEY)
        ).unionByName(partial_sessions, allowMissingColumns=True)
        user_window = Window.partitionBy("user_id").orderBy(
            "session_start", "stored_as"
        )
        prev_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            combined.withColumn(
                "pause", seconds_between(prev_max_end, F.col("session_start"))
            )
            .withColumn(
                "session",
                F.count_if(F.col("pause") > self._max_pause).over(user_window),
            )
            .groupBy("user_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("messages").alias("messages"),
                sum_revenue("revenue").alias("revenue"),
                F.collect_list("stored_as").alias("absorbed"),
                F.bool_or(F.col("stored_as").isNull()).alias("changed"),
            )
            .filter("changed")
        )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each user's shopping sessions."""
    return Sessionizer(spark, generate_scratch_path(spark, "sessions")).catch_up(
        stream_topic(spark, data_dir)
    )
