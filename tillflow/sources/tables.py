"""Readers for exported tables, each a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.sources.topic import FileTopic

TABLE_SCHEMAS = {
    "purchase_topic": schemas.MESSAGE_SCHEMA,
    "purchase_lake": schemas.ENRICHED_SCHEMA,
    "purchase_index": schemas.INDEX_DOCUMENT_SCHEMA,
    "raw_index": schemas.RAW_DOCUMENT_SCHEMA,
    "consumer_commits": schemas.COMMIT_SCHEMA,
    "pending_purchases": schemas.PENDING_PURCHASE_SCHEMA,
    "stream_heartbeats": schemas.HEARTBEAT_SCHEMA,
    "daily_metrics_store": schemas.DAILY_METRICS_SCHEMA,
    "metrics_state": schemas.JOB_STATE_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported lake of enriched purchases."""
    return read_table(spark, data_dir, "purchase_lake")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported messages as a batch DataFrame."""
    return read_table(spark, data_dir, "purchase_topic")


def open_exported_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the exported messages as a topic, for jobs that read offset ranges."""
    return FileTopic(spark, _path(data_dir, "purchase_topic"))


def stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exported messages, unordered, in batches of about one input split per core."""
    path = _path(data_dir, "purchase_topic")
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return FileTopic(spark, path, {"maxBytesPerTrigger": str(batch_bytes)}).stream()


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
