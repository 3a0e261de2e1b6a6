"""Daily job that aggregates the lake by day and upserts the results into the metrics store."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.columns import create_single_row_df
from tillflow.operators.metrics import daily_metrics
from tillflow.schemas import DAILY_METRICS_SCHEMA, JOB_STATE_SCHEMA, MEASURES_SCHEMA
from tillflow.sinks.connector import Connector
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import read_lake, read_table
from tillflow.workspace import cached, materialize, generate_scratch_path

JOB_NAME = "daily_metrics"

_STORED_DATE_PATTERN = r"\A\s*((?!0000)\d{4}-\d{2}-\d{2})\s*\z"

log = logging.getLogger(__name__)


def open_metrics_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the published metrics table, which has one row per day."""
    return KeyedTable(spark, path, DAILY_METRICS_SCHEMA, ["doc_id"])


def open_job_state(spark: SparkSession, path: str) -> KeyedTable:
    """Open the state table that stores each job's last processed date."""
    return KeyedTable(spark, path, JOB_STATE_SCHEMA, ["job_name"])


def get_last_processed_date(state: DataFrame) -> date | None:
    """Return the daily job's last processed date, or None if missing or not a yyyy-MM-dd date."""
    parsed_date = F.regexp_extract("last_date", _STORED_DATE_PATTERN, 1).try_cast(
        "date"
    )
    row = state.filter(F.col("job_name") == JOB_NAME).select(parsed_date).first()
    return row[0] if row else None


def get_resume_date(state: DataFrame, lookback_days: int = 0) -> date | None:
    """Return the start date for a scheduled run, or None to process the full history.

    The last processed date is recomputed because its data was probably incomplete.
    ``lookback_days`` moves the start further back to include late-arriving purchases.
    """
    last_date = get_last_processed_date(state)
    return None if last_date is None else last_date - timedelta(days=lookback_days)


def publish_days(
    lake: DataFrame,
    store: KeyedTable | Connector,
    state: KeyedTable,
    since: date | None = None,
) -> date | None:
    """Compute and upsert daily metrics from ``since`` onward, then record the latest date.

    A failure between the two writes is safe: the next run upserts the same days again. Returns
    the recorded date, or None if no row qualified, in which case nothing is written.
    """
    with cached(daily_metrics(lake, since=since)) as metrics:
        latest_date = metrics.agg(F.max("doc_id")).first()[0]
        if latest_date is None:
            log.info(
                "no dated purchases since %s; store and state are unchanged", since
            )
            return None
        store.upsert(metrics)
    state.upsert(
        create_single_row_df(state.spark, job_name=JOB_NAME, last_date=latest_date)
    )
    log.info("published the days from %s to %s", since or "the beginning", latest_date)
    return date.fromisoformat(latest_date)


def find_outdated_days(
    lake: DataFrame, stored_metrics: DataFrame, before: date | None
) -> DataFrame:
    """Find days before the cutoff with missing ('insert') or stale ('update') stored metrics."""
    measures = F.struct(*MEASURES_SCHEMA.names)
    stored_measures = F.col("_stored")
    return (
        daily_metrics(lake, before=before)
        .join(
            stored_metrics.select("doc_id", measures.alias("_stored")), "doc_id", "left"
        )
        .filter(~measures.eqNullSafe(stored_measures))
        .select(
            *DAILY_METRICS_SCHEMA.names,
            F.when(stored_measures.isNull(), "insert")
            .otherwise("update")
            .alias("action"),
            stored_measures["total_revenue"].alias("stored_revenue"),
            stored_measures["orders_count"].alias("stored_orders"),
        )
    )


def repair_past_days(lake: DataFrame, store: KeyedTable, state: DataFrame) -> DataFrame:
    """Backfill and return the outdated days that scheduled runs no longer process."""
    repairs = materialize(
        find_outdated_days(lake, store.read(), get_last_processed_date(state))
    )
    if not repairs.isEmpty():
        store.upsert(repairs)
    return repairs


def publish_to_new_store(lake: DataFrame) -> DataFrame:
    """Build a metrics store and job state in the shared scratch directory from the full lake."""
    spark = lake.sparkSession
    store = open_metrics_store(spark, generate_scratch_path(spark, "metrics"))
    publish_days(
        lake, store, open_job_state(spark, generate_scratch_path(spark, "state"))
    )
    return store.read()


def daily_metrics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the full lake and return the resulting metrics."""
    return publish_to_new_store(read_lake(spark, data_dir))


def daily_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one incremental run to a copy of the exported store and return its contents."""
    store = _copy_store(spark, data_dir)
    state = open_job_state(spark, generate_scratch_path(spark, "state"))
    state.replace(read_table(spark, data_dir, "metrics_state"))
    publish_days(
        read_lake(spark, data_dir), store, state, get_resume_date(state.read())
    )
    return store.read()


def daily_metrics_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outdated days in a copy of the exported store and return the repaired rows."""
    state = read_table(spark, data_dir, "metrics_state")
    return repair_past_days(
        read_lake(spark, data_dir), _copy_store(spark, data_dir), state
    )


def _copy_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    store = open_metrics_store(spark, generate_scratch_path(spark, "metrics"))
    store.replace(read_table(spark, data_dir, "daily_metrics_store"))
    return store
