"""Sales aggregated by event-time window, updated as late purchases arrive.

There is no watermark, because purchases must be counted no matter how late they arrive. State has
one row per window and group, so it grows with the time range covered rather than message volume.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sum_revenue
from tillflow.functions.text import fill_unknown, normalize_name
from tillflow.operators.purchases import decode_timestamped_sales
from tillflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tillflow.session import limit_state_partitions
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import StreamRun
from tillflow.workspace import generate_scratch_path

HOURLY_CATEGORY_REVENUE = build_schema(
    window_start=TIMESTAMP,
    category=STRING,
    messages=LONG,
    total_quantity=LONG,
    revenue=DOUBLE,
)
SLIDING_COUNTRY_SALES = build_schema(
    window_start=TIMESTAMP, country=STRING, messages=LONG, revenue=DOUBLE
)


class _WindowedSales(StreamJob):
    """Base job that upserts the full totals of each updated window, making replays idempotent."""

    @abstractmethod
    def _totals(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages by ``window`` and any additional grouping keys."""

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        totals = self._totals(messages).withColumn(
            "window_start", F.col("window.start")
        )
        with limit_state_partitions(messages.sparkSession):
            return run.for_each_batch(
                totals, lambda batch: self.table.upsert(batch.rows), "update"
            )


class HourlyCategoryRevenue(_WindowedSales):
    """Maintain revenue per category in hourly event-time windows (UTC)."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_columns = ["window_start", "category"]
        self.table = KeyedTable(
            spark, f"{folder}/revenue", HOURLY_CATEGORY_REVENUE, key_columns
        )

    def _totals(self, messages: DataFrame) -> DataFrame:
        category = normalize_name(fill_unknown("category")).alias("category")
        grouped = decode_timestamped_sales(messages, "category").groupBy(
            F.window("event_at", "1 hour"), category
        )
        return grouped.agg(
            F.count("*").alias("messages"),
            F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
            sum_revenue().alias("revenue"),
        )


class SlidingCountrySales(_WindowedSales):
    """Maintain sales per country in 15-minute windows that slide every 5 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_columns = ["window_start", "country"]
        self.table = KeyedTable(
            spark, f"{folder}/sales", SLIDING_COUNTRY_SALES, key_columns
        )

    def _totals(self, messages: DataFrame) -> DataFrame:
        grouped = decode_timestamped_sales(messages, "country").groupBy(
            F.window("event_at", "15 minutes", "5 minutes"),
            fill_unknown("country").alias("country"),
        )
        return grouped.agg(
            F.count("*").alias("messages"), sum_revenue().alias("revenue")
        )


def stream_hourly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return revenue per purchase hour and category."""
    job = HourlyCategoryRevenue(spark, generate_scratch_path(spark, "hourly-revenue"))
    return job.catch_up(stream_topic(spark, data_dir))


def stream_sliding_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return sales per country in 15-minute windows with a 5-minute slide."""
    job = SlidingCountrySales(spark, generate_scratch_path(spark, "country-sales"))
    return job.catch_up(stream_topic(spark, data_dir))
