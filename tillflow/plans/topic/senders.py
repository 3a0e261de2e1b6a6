"""Producer data quality reports: schema drift, spelling variants, resends and latency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tillflow.functions.payload import (
    json_schema_key,
    mark_strings,
    member_types,
    unwrap_padded,
    parse_padded,
    payload_digest,
    payload_text,
)
from tillflow.functions.text import normalize_name
from tillflow.functions.times import DAY, seconds_between, utc_date
from tillflow.operators.columns import with_computed_once
from tillflow.operators.decode import decode
from tillflow.operators.grouping import argmax, sum_counts_where
from tillflow.operators.purchases import with_event_time
from tillflow.operators.quantiles import percentile_position, get_order_statistics
from tillflow.schemas import PURCHASE_SCHEMA, STRING
from tillflow.sources.tables import read_topic
from tillflow.workspace import materialize


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, flagging those in the schema.

    Messages are grouped by JSON structure, and only one sample per group is parsed into fields.
    """
    json_text = payload_text(F.col("payload"))
    schema_samples = messages.groupBy(json_schema_key(json_text)).agg(
        F.first(json_text).alias("example"),
        F.count("*").alias("messages"),
        *_sent_at_bounds(),
    )
    marked_json = mark_strings(F.col("example"))
    return (
        with_computed_once(
            schema_samples,
            "members",
            parse_padded(marked_json, MapType(STRING, STRING)),
        )
        .withColumn("members", unwrap_padded(F.col("members"), marked_json))
        .select("*", F.inline(member_types(F.col("members"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(PURCHASE_SCHEMA.names).alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def find_resent_purchases(messages: DataFrame) -> DataFrame:
    """Find purchase ids sent more than once; ``versions`` is 1 if all payloads are identical.

    Payloads are compared by digest, and only for the few ids that an initial count shows to be
    duplicated.
    """
    message_digests = materialize(
        decode(messages, ["purchase_id"])
        .filter(F.col("purchase_id").isNotNull())
        .withColumn("digest", payload_digest(F.col("payload")))
        .select("purchase_id", "msg_partition", "sent_at", "digest")
    )
    duplicate_ids = materialize(
        message_digests.groupBy("purchase_id").count().filter(F.col("count") > 1)
    )
    return (
        message_digests.join(duplicate_ids, "purchase_id", "left_semi")
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("digest").alias("versions"),
            F.count_distinct("msg_partition").alias("partition_count"),
            *_sent_at_bounds(),
        )
    )


def count_product_spellings(messages: DataFrame) -> DataFrame:
    """Count the raw spellings of each normalized product name and find the most frequent one."""
    spelling = F.col("spelling")
    count = F.col("count")
    return (
        decode(messages, ["product"])
        .groupBy(F.col("product").alias("spelling"))
        .count()
        .filter(spelling.isNotNull())
        .withColumn("product", normalize_name(spelling))
        .groupBy("product")
        .agg(
            F.sum(count).alias("messages"),
            F.count("*").alias("spellings"),
            sum_counts_where(spelling != F.col("product")).alias("changed_messages"),
            argmax(spelling, count).alias("top_spelling"),
        )
    )


def compute_daily_send_latency(messages: DataFrame) -> DataFrame:
    """Compute purchase-to-send latency in seconds per UTC send date, with exact percentiles."""
    delay = F.col("delay")
    delay_counts = materialize(
        with_event_time(decode(messages, ["timestamp"]))
        .groupBy(
            utc_date(F.col("sent_at")).alias("sent_date"),
            seconds_between(F.col("event_at"), F.col("sent_at")).alias("delay"),
        )
        .count()
    )
    daily_counts = delay_counts.groupBy("sent_date").agg(
        F.sum("count").alias("messages"),
        sum_counts_where(delay.isNull()).alias("untimed"),
        sum_counts_where(delay < 0).alias("ahead"),
        sum_counts_where(delay > DAY).alias("over_one_day"),
    )
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    positions = {
        name: percentile_position(percentile)
        for name, percentile in percentiles.items()
    }
    daily_percentiles = get_order_statistics(
        delay_counts.filter(delay.isNotNull()), ["sent_date"], "delay", positions
    )
    return daily_counts.join(daily_percentiles, "sent_date", "left")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the topic's payloads."""
    return profile_payload_fields(read_topic(spark, data_dir))


def topic_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchases that were sent more than once."""
    return find_resent_purchases(read_topic(spark, data_dir))


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spelling variants of each normalized product name."""
    return count_product_spellings(read_topic(spark, data_dir))


def ingest_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase-to-topic latency, used to size the daily job's lookback window."""
    return compute_daily_send_latency(read_topic(spark, data_dir))


def _sent_at_bounds() -> list[Column]:
    return [
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    ]
