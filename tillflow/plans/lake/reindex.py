"""Sync the search index with the topic and the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.columns import on_all_tasks, add_missing_columns
from tillflow.operators.enrich import enrich_messages
from tillflow.operators.grouping import top_per_group
from tillflow.operators.offsets import SEND_ORDER, has_position
from tillflow.operators.purchases import filter_by_date_range, drop_unknown
from tillflow.plans.monitoring.reconcile import INDEX_RETENTION_START
from tillflow.schemas import (
    ENRICHED_SCHEMA,
    INDEX_DOCUMENT_SCHEMA,
    POSITION_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake, read_table, read_topic
from tillflow.workspace import materialize, generate_scratch_path

# Store the source message's position and send time so older messages can't overwrite a document.
KEYED_DOCUMENT_SCHEMA = build_schema(
    ENRICHED_SCHEMA, POSITION_SCHEMA, sent_at=TIMESTAMP
)

_RESTORED_KEY_PREFIX = "restored-"
_COPIES_PER_TASK = 100_000


def open_keyed_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open an index keyed by ``purchase_id``."""
    return KeyedTable(spark, path, KEYED_DOCUMENT_SCHEMA, ["purchase_id"])


def load_documents(index: KeyedTable, documents: DataFrame) -> None:
    """Load a keyed index from an append-only one, keeping the highest ``doc_key`` per purchase."""
    documents_with_id = drop_unknown(documents, "purchase_id")
    deduplicated = top_per_group(
        documents_with_id, ["purchase_id"], [F.desc("doc_key")], 1
    )
    index.replace(add_missing_columns(deduplicated, KEYED_DOCUMENT_SCHEMA))


def upsert_messages(index: KeyedTable, messages: DataFrame) -> None:
    """Upsert each purchase's latest message, unless the indexed document is at least as recent."""
    purchases = drop_unknown(enrich_messages(messages), "purchase_id")
    latest = top_per_group(
        purchases, ["purchase_id"], [F.desc(name) for name in SEND_ORDER], 1
    )
    version = F.struct(*SEND_ORDER)
    indexed_versions = (
        index.read()
        .filter(has_position())
        .select("purchase_id", version.alias("_applied"))
    )
    joined = latest.join(indexed_versions, "purchase_id", "left")
    index.upsert(
        joined.filter(F.col("_applied").isNull() | (version > F.col("_applied")))
    )


def build_missing_documents(
    lake: DataFrame, documents: DataFrame, since: date
) -> DataFrame:
    """Build a document for each unindexed lake row from ``since`` on, including duplicates.

    Rows are compared by digest, which also detects missing versions and rows without an id.
    Each document is keyed by its digest and copy number, so resending it is idempotent.
    """

    def with_digest(df: DataFrame) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(*ENRICHED_SCHEMA.names)), 256)
        return filter_by_date_range(df, since=since).select(
            F.unhex(digest).alias("digest"), *ENRICHED_SCHEMA.names
        )

    def count_by_digest(df: DataFrame, count_col: str) -> DataFrame:
        return with_digest(df).groupBy("digest").agg(F.count("*").alias(count_col))

    first_copy = F.col("first")
    last_copy = F.col("in_lake")
    counts = count_by_digest(lake, "in_lake").join(
        count_by_digest(documents, "in_index"), "digest", "left"
    )
    missing = counts.withColumn("first", F.zeroifnull("in_index") + 1).filter(
        first_copy <= last_copy
    )
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + _COPIES_PER_TASK - 1, last_copy)
    )
    doc_key = F.concat(
        F.lit(_RESTORED_KEY_PREFIX), F.lower(F.hex("digest")), F.lit("-"), "copy"
    )
    return (
        with_digest(lake)
        .join(materialize(missing), "digest")
        .distinct()
        .withColumn(
            "first",
            F.explode(F.sequence(first_copy, last_copy, F.lit(_COPIES_PER_TASK))),
        )
        .transform(on_all_tasks, "digest", "first")
        .withColumn("copy", F.explode(copy_numbers))
        .select(doc_key.alias("doc_key"), *ENRICHED_SCHEMA.names)
    )


def index_upsert_by_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a search index keyed by purchase and return its documents."""
    index = open_keyed_index(spark, generate_scratch_path(spark, "index"))
    load_documents(index, read_table(spark, data_dir, "purchase_index"))
    upsert_messages(index, read_topic(spark, data_dir))
    source = F.when(has_position(), "topic").otherwise("index").alias("source")
    return index.read().select(
        "purchase_id", source, "timestamp", "user_id", "quantity", "total_amount"
    )


def index_repair_from_lake(
    spark: SparkSession, data_dir: str, since: date = INDEX_RETENTION_START
) -> DataFrame:
    """Restore purchases missed by failed batches to a copy of the index and return them."""
    index = AppendTable(
        spark, generate_scratch_path(spark, "index"), INDEX_DOCUMENT_SCHEMA
    )
    index.append(read_table(spark, data_dir, "purchase_index"))
    index.append(
        build_missing_documents(read_lake(spark, data_dir), index.read(), since)
    )
    return (
        index.read()
        .filter(F.col("doc_key").startswith(_RESTORED_KEY_PREFIX))
        .drop("doc_key")
    )
