"""Migration from a legacy deployment with metrics in plain Parquet and job state in a text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import lake_date
from tillflow.operators.columns import create_single_row_df
from tillflow.plans.metrics.daily import (
    JOB_NAME,
    open_job_state,
    get_last_processed_date,
    open_metrics_store,
)
from tillflow.schemas import DATE, STRING
from tillflow.sinks.connector import Connector
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.files import Location
from tillflow.sources.tables import read_table
from tillflow.workspace import generate_scratch_path


def read_date_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as the daily job's state row. The date is null if the file is missing."""
    file = Location(spark, path)
    text = file.read_text() if file.exists() else None
    return create_single_row_df(
        spark, job_name=JOB_NAME, last_date=F.lit(text).cast(STRING)
    )


def migrate_legacy_job(
    legacy_metrics: DataFrame,
    legacy_state: DataFrame,
    store: KeyedTable | Connector,
    state: KeyedTable,
) -> None:
    """Upsert the legacy metrics unchanged, then record the legacy job's last processed date.

    The date is never inferred from the metrics. If it is missing or invalid, the next run
    processes the full history.
    """
    store.upsert(legacy_metrics)
    state.upsert(
        create_single_row_df(
            state.spark,
            job_name=JOB_NAME,
            last_date=get_last_processed_date(legacy_state),
        )
    )


def daily_job_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated metrics with the job's resume date, flagging earlier days as settled."""
    scratch_dir = generate_scratch_path(spark, "takeover")
    date_file = f"{scratch_dir}/last_date.txt"
    exported_state = read_table(spark, data_dir, "metrics_state").filter(
        F.col("job_name") == JOB_NAME
    )
    if row := exported_state.dropna().first():
        Location(spark, date_file).write_text(row.last_date)

    store = open_metrics_store(spark, f"{scratch_dir}/metrics")
    state = open_job_state(spark, f"{scratch_dir}/state")
    legacy_metrics = read_table(spark, data_dir, "daily_metrics_store")
    migrate_legacy_job(legacy_metrics, read_date_file(spark, date_file), store, state)
    resume_date = F.lit(get_last_processed_date(state.read())).cast(DATE)
    is_settled = (lake_date() < resume_date).eqNullSafe(True)
    return store.read().withColumns({"resume_date": resume_date, "settled": is_settled})
