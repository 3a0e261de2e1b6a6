"""Anonymize inactive buyers by masking their ids while retaining their purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import fill_unknown
from tillflow.functions.times import has_lake_date, on_or_after
from tillflow.operators.decode import decode
from tillflow.operators.purchases import filter_by_date_range
from tillflow.schemas import INDEX_DOCUMENT_SCHEMA
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.lake import Lake
from tillflow.sources.tables import read_lake, read_table, read_topic
from tillflow.workspace import materialize, generate_scratch_path

ACTIVE_FROM = date(2026, 3, 24)


def anonymize_inactive_buyers(
    lake: DataFrame,
    documents: DataFrame,
    messages: DataFrame,
    cutoff: date,
    output: str,
) -> tuple[Lake, AppendTable]:
    """Copy the lake and the index to ``output``, replacing inactive buyer ids with 'Unknown'.

    A buyer is active if they have a row dated ``cutoff`` or later in either, or any message. Only
    active ids are ever written, even to the shared directory. Each copy is created atomically,
    and a rerun writes only missing copies. The originals must be removed separately.
    """
    spark = lake.sparkSession
    lake_ids, index_ids = (
        filter_by_date_range(df, since=cutoff).select("user_id")
        for df in (lake, documents)
    )
    topic_ids = decode(messages, ["user_id"]).select("user_id")
    active_ids = materialize(lake_ids.union(index_ids).union(topic_ids).distinct())
    sinks = Lake(spark, f"{output}/lake"), AppendTable(
        spark, f"{output}/index", documents.schema
    )
    for sink, df in zip(sinks, (lake, documents)):
        if not sink.exists():
            sink.create(_mask_inactive_ids(df, active_ids, cutoff))
    return sinks


def lapsed_buyer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVE_FROM
) -> DataFrame:
    """Return copies of the lake and index rows with all inactive buyer ids masked."""
    lake, index = anonymize_inactive_buyers(
        read_lake(spark, data_dir),
        read_table(spark, data_dir, "purchase_index"),
        read_topic(spark, data_dir),
        cutoff,
        generate_scratch_path(spark, "erasure"),
    )
    documents = index.read().select(
        F.lit("index").alias("sink"), *INDEX_DOCUMENT_SCHEMA.names
    )
    lake_rows = lake.purchases().withColumn("sink", F.lit("lake"))
    return documents.unionByName(lake_rows, allowMissingColumns=True)


def _mask_inactive_ids(df: DataFrame, active_ids: DataFrame, cutoff: date) -> DataFrame:
    """Mask inactive ids. Recent rows skip the join, as their buyers are active by definition."""
    is_recent = (has_lake_date() & on_or_after(cutoff)).eqNullSafe(True)
    is_active = F.col("user_id") == F.col("_id")
    older_rows = df.filter(~is_recent).join(active_ids.toDF("_id"), is_active, "left")
    masked = older_rows.withColumn("user_id", fill_unknown("_id")).drop("_id")
    return df.filter(is_recent).unionByName(masked)
