"""Quarantine for invalid messages that would produce 'Unknown' or null values in the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import sent_price
from tillflow.functions.times import parse_event_time
from tillflow.operators.decode import decode
from tillflow.schemas import (
    BINARY,
    POSITION_SCHEMA,
    PURCHASE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillflow.sinks.append_table import AppendTable
from tillflow.sources.tables import stream_topic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

ACCEPTED = build_schema(
    POSITION_SCHEMA, build_schema(sent_at=TIMESTAMP), PURCHASE_SCHEMA
)
REJECTED = build_schema(POSITION_SCHEMA, reason=STRING, payload=BINARY)


def validate(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``: the first check that fails, or null if all pass."""
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("purchase_id").isNull(), "no_id")
        .when(parse_event_time(F.col("timestamp")).isNull(), "bad_timestamp")
        .when(sent_price(F.col("price")).isNull(), "bad_price")
        .when(F.col("quantity").isNull(), "bad_quantity")
    )
    return decode(messages).withColumn("reason", reason)


class Quarantine(StreamJob):
    """Write valid messages decoded, and quarantine the rest with their reason and raw payload."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = AppendTable(spark, f"{folder}/accepted", ACCEPTED)
        self.table = AppendTable(spark, f"{folder}/quarantine", REJECTED)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias(
            "payload"
        )
        validated = validate(messages).select(
            *ACCEPTED.names, "reason", rejected_payload
        )
        return run.for_each_batch(validated, self._write)

    def _write(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as validated:
            batch.append(self.accepted, validated.filter(F.col("reason").isNull()))
            batch.append(self.table, validated.filter(F.col("reason").isNotNull()))


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail validation, with their rejection reason and raw payload."""
    job = Quarantine(spark, generate_scratch_path(spark, "quarantine"))
    return job.catch_up(stream_topic(spark, data_dir))
