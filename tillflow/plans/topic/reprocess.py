"""Batch decoding and enrichment of stored messages and documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import price_factor, sent_price, apply_price_factor
from tillflow.functions.text import fill_unknown
from tillflow.operators.decode import decode
from tillflow.operators.enrich import enrich
from tillflow.schemas import INDEX_DOCUMENT_SCHEMA, POSITION_SCHEMA, PURCHASE_SCHEMA
from tillflow.sources.tables import read_table, read_topic


def purchase_price_factor() -> Column:
    """Derive a price factor from the purchase id alone, so resends are priced consistently."""
    return price_factor(fill_unknown("purchase_id"))


def enrich_documents(documents: DataFrame) -> DataFrame:
    """Decode raw JSON documents and enrich them with the same rules as the streaming job."""
    enriched_df = enrich(decode(documents, source="document"), price_factor("doc_key"))
    return enriched_df.select(*INDEX_DOCUMENT_SCHEMA.names)


def compute_purchase_prices(messages: DataFrame) -> DataFrame:
    """Return each message's original price, per-purchase price factor and adjusted price."""
    factors = decode(messages, ["purchase_id", "price"]).select(
        *POSITION_SCHEMA.names,
        fill_unknown("purchase_id").alias("purchase_id"),
        sent_price(F.col("price")).alias("sent_price"),
        purchase_price_factor().alias("factor"),
    )
    return factors.withColumn(
        "price", apply_price_factor(F.col("sent_price"), F.col("factor"))
    )


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed columns without cleaning the values."""
    decoded_df = decode(read_topic(spark, data_dir))
    return decoded_df.select(
        *POSITION_SCHEMA.names, "sent_at", "readable", *PURCHASE_SCHEMA.names
    )


def raw_index_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the ingested raw documents into enriched purchases."""
    return enrich_documents(read_table(spark, data_dir, "raw_index"))


def repeatable_price_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices that are deterministic across resends, replays and backfills."""
    return compute_purchase_prices(read_topic(spark, data_dir))
