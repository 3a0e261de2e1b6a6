"""Reconciliation checks for the sinks.

Both sides are unioned and aggregated by ID instead of joined. This needs only one shuffle of
partial aggregates and avoids skew from the placeholder IDs that many rows share.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.operators.decode import with_raw_id
from tillflow.operators.offsets import filter_consumed, get_group_offsets
from tillflow.operators.purchases import filter_by_date_range
from tillflow.plans.topic.drain import DRAIN_GROUP
from tillflow.sources.tables import read_lake, read_table, read_topic
from tillflow.workspace import materialize

INDEX_RETENTION_START = date(2026, 3, 16)


def reconcile_sinks(lake: DataFrame, index: DataFrame, since: date) -> DataFrame:
    """Return purchases from ``since`` onward whose row counts or amounts differ between lake and index."""

    def tag_source(df: DataFrame, is_lake: bool) -> DataFrame:
        tagged = filter_by_date_range(df, since=since).withColumn(
            "in_lake", F.lit(is_lake)
        )
        return tagged.select("purchase_id", "total_amount", "in_lake")

    in_lake = F.col("in_lake")
    status = (
        F.when(F.col("index_rows") == 0, "missing_in_index")
        .when(F.col("lake_rows") == 0, "missing_in_lake")
        .when(F.col("lake_rows") != F.col("index_rows"), "count_differs")
        .when(F.col("lake_amount") != F.col("index_amount"), "amount_differs")
    )
    metrics = {
        "lake_rows": F.count_if(in_lake),
        "index_rows": F.count_if(~in_lake),
        "lake_amount": from_cents(F.sum(F.when(in_lake, to_cents()))),
        "index_amount": from_cents(F.sum(F.when(~in_lake, to_cents()))),
    }
    return (
        tag_source(lake, True)
        .unionByName(tag_source(index, False))
        .groupBy("purchase_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("purchase_id", status.alias("status"), *metrics)
        .filter(F.col("status").isNotNull())
    )


def reconcile_drain(
    messages: DataFrame,
    commits: DataFrame,
    documents: DataFrame,
    consumer_group: str = DRAIN_GROUP,
) -> DataFrame:
    """Return IDs with fewer ('lost') or more ('surplus') documents than messages the drain consumed.

    Only readable messages are expected to have been indexed.
    """
    committed_offsets = materialize(get_group_offsets(commits, consumer_group))
    expected = with_raw_id(filter_consumed(messages, committed_offsets)).filter(
        "readable"
    )
    indexed = with_raw_id(documents, source="document")
    message_count = F.count_if("is_message")
    document_count = F.count_if(~F.col("is_message"))
    return (
        expected.select("purchase_id", F.lit(True).alias("is_message"))
        .unionByName(indexed.select("purchase_id", F.lit(False).alias("is_message")))
        .groupBy("purchase_id")
        .agg(
            F.when(document_count < message_count, "lost")
            .otherwise("surplus")
            .alias("status"),
            message_count.alias("messages"),
            document_count.alias("document_count"),
        )
        .filter(F.col("messages") != F.col("document_count"))
    )


def lake_index_reconcile(
    spark: SparkSession, data_dir: str, since: date = INDEX_RETENTION_START
) -> DataFrame:
    """Report purchases that differ between the stream's two sinks."""
    index = read_table(spark, data_dir, "purchase_index")
    return reconcile_sinks(read_lake(spark, data_dir), index, since)


def raw_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases that the drain committed but never indexed, or indexed too many times."""
    return reconcile_drain(
        read_topic(spark, data_dir),
        read_table(spark, data_dir, "consumer_commits"),
        read_table(spark, data_dir, "raw_index"),
    )
