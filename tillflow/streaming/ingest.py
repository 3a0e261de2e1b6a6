"""Main streaming job: enrich topic messages and write them to the lake and the search index."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.enrich import enrich_messages
from tillflow.operators.offsets import get_offset_ranges, position_key
from tillflow.plans.metrics.daily import publish_to_new_store
from tillflow.schemas import INDEX_DOCUMENT_SCHEMA, POSITION_SCHEMA, build_schema
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sinks.heartbeat_log import HeartbeatLog
from tillflow.sinks.lake import Lake
from tillflow.sources.tables import stream_topic
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import cached, generate_scratch_path

DEFAULT_STREAM_ID = 1

log = logging.getLogger(__name__)


def create_index_table(spark: SparkSession, path: str) -> AppendTable:
    """Create a Parquet table for search index documents."""
    return AppendTable(
        spark, path, build_schema(INDEX_DOCUMENT_SCHEMA, POSITION_SCHEMA)
    )


def start_ingest(
    purchases: DataFrame,
    run: StreamRun,
    lake: Lake,
    index: AppendTable | Connector | None = None,
    heartbeat: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch of enriched messages to the lake, then to the index.

    ``heartbeat`` is called with the batch ID at the start of each batch. A document's ``doc_key``
    is its message's partition and offset. Restarting after a failure at any point leaves every
    message in each sink exactly once, with the same price in both.
    """

    def write_batch(batch: MicroBatch) -> None:
        if heartbeat:
            heartbeat(batch.id)
        # Offset ranges are only evaluated on replay, and are cached for reuse by both sinks.
        with cached(batch.rows) as batch_df, cached(
            get_offset_ranges(batch_df)
        ) as offset_ranges:
            batch.append(lake, batch_df, offset_ranges)
            if index:
                batch.append(
                    index, batch_df.withColumn("doc_key", position_key()), offset_ranges
                )
        log.info("wrote batch %d", batch.id)

    return run.for_each_batch(purchases, write_batch)


def stream_enrich_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into a new lake and index, and return the lake's purchases."""
    scratch_dir = generate_scratch_path(spark, "ingest")
    lake = Lake(spark, f"{scratch_dir}/lake")
    start_ingest(
        enrich_messages(stream_topic(spark, data_dir)),
        StreamRun.catch_up(scratch_dir),
        lake,
        create_index_table(spark, f"{scratch_dir}/index"),
        partial(
            HeartbeatLog(spark, f"{scratch_dir}/heartbeats").beat, DEFAULT_STREAM_ID
        ),
    ).awaitTermination()
    return lake.purchases()


def topic_to_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and daily metrics jobs end to end, and return the stored metrics."""
    scratch_dir = generate_scratch_path(spark, "ingest")
    lake = Lake(spark, f"{scratch_dir}/lake")
    purchases = enrich_messages(stream_topic(spark, data_dir))
    start_ingest(purchases, StreamRun.catch_up(scratch_dir), lake).awaitTermination()
    return publish_to_new_store(lake.read())
