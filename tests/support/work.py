"""Helpers for capturing a job's task metrics and the query plans of its writes."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

from tests.support.compare import get_query_plan

# Disable automatic broadcast joins, AQE partition coalescing and AQE skew join handling.
UNOPTIMIZED_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_shuffled: int
    rows_fetched: int
    rows_of_largest_step: int


@contextmanager
def logged_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[Task]]:
    """Log Spark events to ``log_dir`` and yield a list that is filled with task metrics on exit."""
    log_dir.mkdir(parents=True)
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    tasks = []
    config = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        config.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            rows_read = metrics["Input Metrics"]["Records Read"]
            rows_shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            rows_fetched = metrics["Shuffle Read Metrics"]["Total Records Read"]
            operator_row_counts = [
                int(accumulator["Update"])
                for accumulator in event["Task Info"]["Accumulables"]
                if accumulator.get("Name") == "number of output rows"
            ]
            tasks.append(
                Task(
                    event["Stage ID"],
                    rows_read,
                    rows_shuffled,
                    rows_fetched,
                    max(operator_row_counts, default=0),
                )
            )


def max_task_row_share(tasks: list[Task], min_rows: int) -> float:
    """Return the largest per-task share of a stage's shuffle read, skipping stages below ``min_rows``."""
    counts_by_stage = defaultdict(list)
    for task in tasks:
        counts_by_stage[task.stage].append(task.rows_fetched)
    return max(
        max(counts) / sum(counts)
        for counts in counts_by_stage.values()
        if sum(counts) >= min_rows
    )


@contextmanager
def written_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the query plan of every Parquet write in the block, grouped by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans[writer._spark].append(get_query_plan(writer._df, "simple"))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans
