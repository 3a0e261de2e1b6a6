"""Lifetime totals per user, bootstrapped from the lake and updated from the purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sum_revenue
from tillflow.operators.columns import add_missing_columns
from tillflow.operators.decode import decode
from tillflow.operators.purchases import drop_unknown, with_amount
from tillflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tillflow.session import use_disk_state_store
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake, stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

LIFETIME_TOTALS = build_schema(
    user_id=STRING,
    lake_rows=LONG,
    new_messages=LONG,
    revenue=DOUBLE,
    last_sent_at=TIMESTAMP,
)


class LifetimeTotals(StreamJob):
    """Maintain per-user totals, skipping messages whose purchase was already in the lake.

    The first run snapshots the totals and purchase IDs from ``lake``. Restarts don't reread the
    lake, so it can safely keep growing. The IDs are loaded into the state store with the first
    batch; each later batch looks up only its own purchase IDs and users.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: DataFrame):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/totals", LIFETIME_TOTALS, ["user_id"], order=["user_id"]
        )
        self._lake_ids = AppendTable(
            spark, f"{folder}/lake_ids", build_schema(purchase_id=STRING)
        )
        self._lake = lake

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        if not self._lake_ids.exists():
            self._take_from_lake()
        decoded = decode(messages, ["purchase_id", "user_id", "price", "quantity"])
        columns = ["user_id", "purchase_id", "total_amount", "sent_at"]
        purchases = with_amount(drop_unknown(decoded, "user_id")).select(columns)
        with use_disk_state_store(messages.sparkSession):
            combined = purchases.unionByName(
                self._ids_in_lake(messages), allowMissingColumns=True
            )
            return run.for_each_batch(combined, self._write, "update")

    def _take_from_lake(self) -> None:
        by_user = drop_unknown(self._lake, "user_id").groupBy("user_id")
        initial_totals = by_user.agg(
            F.count("*").alias("lake_rows"),
            F.lit(0).alias("new_messages"),
            sum_revenue().alias("revenue"),
        )
        self.table.replace(add_missing_columns(initial_totals, LIFETIME_TOTALS))
        self._lake_ids.create(drop_unknown(self._lake, "purchase_id"))

    def _ids_in_lake(self, messages: DataFrame) -> DataFrame:
        """Return a stream of each batch's purchase IDs that are also in the lake snapshot."""
        lake_ids = self.spark.readStream.schema(self._lake_ids.schema).parquet(
            self._lake_ids.path
        )
        incoming_ids = decode(messages, ["purchase_id"]).select(
            "purchase_id", F.lit(False).alias("stored")
        )
        return (
            incoming_ids.union(lake_ids.withColumn("stored", F.lit(True)))
            .groupBy("purchase_id")
            .agg((F.bool_or("stored") & ~F.bool_and("stored")).alias("in_both"))
            .filter("in_both")
        )

    def _write(self, batch: MicroBatch) -> None:
        # The state store commits only if the batch is computed, so a replay must compute it too.
        with cached(batch.rows, measure=True) as batch_df:
            if self.table.has_applied(batch.id):
                return
            per_purchase = (
                batch_df.filter(F.col("in_both").isNull())
                .groupBy("user_id", "purchase_id")
                .agg(
                    F.lit(0).alias("lake_rows"),
                    F.count("*").alias("new_messages"),
                    sum_revenue().alias("revenue"),
                    F.max("sent_at").alias("last_sent_at"),
                )
            )
            per_user = _aggregate_by_user(
                per_purchase.join(
                    batch_df.filter("in_both"), "purchase_id", "left_anti"
                )
            )
            with cached(per_user) as deltas, self.table.matching(
                deltas, "user_id"
            ) as existing:
                self.table.upsert(
                    _aggregate_by_user(existing.unionByName(deltas)), batch_id=batch.id
                )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user totals over the lake and any streamed purchases not already in it."""
    job = LifetimeTotals(
        spark, generate_scratch_path(spark, "totals"), read_lake(spark, data_dir)
    )
    return job.catch_up(stream_topic(spark, data_dir))


def _aggregate_by_user(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("user_id").agg(
        F.sum("lake_rows").alias("lake_rows"),
        F.sum("new_messages").alias("new_messages"),
        sum_revenue("revenue").alias("revenue"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
