"""Publish purchase records to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.payload import to_payload
from tillflow.functions.times import format_iso_utc
from tillflow.operators.decode import decode
from tillflow.schemas import PURCHASE_SCHEMA
from tillflow.sources.tables import read_table
from tillflow.sources.topic import FileTopic, KafkaTopic
from tillflow.workspace import generate_scratch_path


def encode(purchases: DataFrame) -> DataFrame:
    """Serialize each record to a JSON ``payload`` without cleaning its values.

    ``created_at`` is written to the ``timestamp`` field as an ISO 8601 UTC string.
    """
    timestamped_df = purchases.withColumn(
        "timestamp", format_iso_utc(F.col("created_at"))
    )
    return timestamped_df.select(
        to_payload(F.struct(*PURCHASE_SCHEMA.names)).alias("payload")
    )


def publish_purchases(purchases: DataFrame, topic: KafkaTopic | FileTopic) -> None:
    """Publish each purchase record to the topic as one message."""
    topic.publish(encode(purchases))


def purchases_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending purchases to a new topic, then read them back and decode them."""
    topic = FileTopic(spark, f"{generate_scratch_path(spark, 'topic')}/purchases")
    publish_purchases(read_table(spark, data_dir, "pending_purchases"), topic)
    return decode(topic.read()).select(
        *PURCHASE_SCHEMA.names, F.col("payload").cast("string")
    )
