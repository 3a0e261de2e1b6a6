"""Drain a consumer group's entire backlog in size-limited batches."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.topic.drain import Drain, create_drain_from_export
from tillflow.sources.replay import Replay
from tillflow.sources.tables import open_exported_topic
from tillflow.streaming.runner import MicroBatch, StreamRun
from tillflow.workspace import generate_scratch_path


class _BatchLimitReached(Exception):
    """Raised to stop a stream before a batch is processed, leaving it for the next run."""


def catch_up(
    messages: DataFrame,
    run: StreamRun,
    drain: Drain,
    max_batches: int | None = None,
    *,
    settled: bool = False,
) -> int:
    """Write unread messages to the landing table, committing after each batch; return the count.

    The stream must deliver each partition in offset order, and its source sets the batch size.
    ``max_batches`` stops the run early; the next call with the same checkpoint resumes from there.

    Calling ``drain.is_settled`` scans the landing table. A settled drain remains settled after this
    returns, so callers that resume repeatedly can check once and pass the result as ``settled``.
    """
    batch_counts: list[int] = []
    settled, limit_reached = settled or drain.is_settled(), False

    def write_batch(batch: MicroBatch) -> None:
        nonlocal limit_reached
        if len(batch_counts) == max_batches:
            limit_reached = True
            raise _BatchLimitReached(f"stopping after {max_batches} batches, as asked")
        batch_counts.append(drain.take_unread(batch.rows, settled=settled))

    try:
        run.for_each_batch(messages, write_batch).awaitTermination()
    except StreamingQueryException:
        if not limit_reached:
            raise
    return sum(batch_counts)


def raw_drain_catch_up(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Drain the entire backlog, one batch per streaming run, and return the landing table."""
    scratch_dir = generate_scratch_path(spark, "catch-up")
    drain = create_drain_from_export(spark, data_dir)
    run = StreamRun.catch_up(scratch_dir)
    topic = open_exported_topic(spark, data_dir)
    staging_path = f"{scratch_dir}/topic"
    pending = topic.read_ranges(topic.backlog(dict(drain.positions().collect())))
    if batch_size:
        backlog = Replay.of_size(pending, staging_path, batch_size)
    else:
        backlog = Replay.in_batches(pending, staging_path)
    settled = drain.is_settled()
    for messages in backlog:
        catch_up(messages, run, drain, settled=settled)
    return drain.landing.read()
