"""Deduplication of producer retries in the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.payload import payload_digest
from tillflow.operators.decode import decode
from tillflow.operators.purchases import with_amount
from tillflow.schemas import DOUBLE, INT, POSITION_SCHEMA, STRING, build_schema
from tillflow.session import use_disk_state_store
from tillflow.sinks.append_table import AppendTable
from tillflow.sources.tables import stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.streaming.sightings import deduplicate_stream
from tillflow.workspace import cached, generate_scratch_path

PURCHASE_VERSION = build_schema(
    build_schema(
        purchase_id=STRING,
        timestamp=STRING,
        user_id=STRING,
        quantity=INT,
        total_amount=DOUBLE,
    ),
    POSITION_SCHEMA,
)


class MessageDeduplicator(StreamJob):
    """Deduplicate byte-identical messages, no matter how far apart they arrive.

    A resend with a different payload is kept as a new version. Messages without a purchase ID are
    always kept. State holds only each payload's digest and the position of its first occurrence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/purchases", PURCHASE_VERSION)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        fields = ["purchase_id", "timestamp", "user_id", "price", "quantity"]
        purchases = with_amount(decode(messages, fields)).select(
            *PURCHASE_VERSION.names
        )
        digests = messages.withColumn("digest", payload_digest(F.col("payload")))
        # A replayed batch must keep the same duplicate, since stored rows are matched by position.
        min_position = F.min(F.struct(*POSITION_SCHEMA.names)).alias("first_copy")
        first_positions = deduplicate_stream(digests, ["digest"], min_position).select(
            "first_copy"
        )
        with use_disk_state_store(messages.sparkSession):
            combined = purchases.unionByName(first_positions, allowMissingColumns=True)
            return run.for_each_batch(combined, self._write, "update")

    def _write(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            purchases = batch_df.filter(F.col("first_copy").isNull()).drop("first_copy")
            first_positions = batch_df.filter(F.col("first_copy").isNotNull()).select(
                "first_copy.*"
            )
            is_missing_id = F.col("purchase_id").isNull()
            deduplicated = purchases.filter(~is_missing_id).join(
                first_positions, POSITION_SCHEMA.names, "left_semi"
            )
            batch.append(
                self.table, deduplicated.unionByName(purchases.filter(is_missing_id))
            )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's purchases with byte-identical retries removed."""
    return MessageDeduplicator(spark, generate_scratch_path(spark, "retries")).catch_up(
        stream_topic(spark, data_dir)
    )
