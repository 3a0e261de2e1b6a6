"""Commands that consume the topic with Structured Streaming."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from tillflow.cli import options
from tillflow.cli.batch import add_drain_options, drain_from_args
from tillflow.operators.enrich import enrich_messages
from tillflow.plans.topic.reprocess import purchase_price_factor
from tillflow.sinks.heartbeat_log import HeartbeatLog
from tillflow.sinks.lake import Lake
from tillflow.streaming.catalog import LAKE_JOBS, TOPIC_JOBS
from tillflow.streaming.catch_up import catch_up
from tillflow.streaming.ingest import DEFAULT_STREAM_ID, start_ingest
from tillflow.streaming.job import StreamJob
from tillflow.streaming.runner import StreamRun


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Enrich topic messages and write them to the lake and search index until stopped."""
    factor = purchase_price_factor() if args.price_factor == "purchase" else None
    start_ingest(
        enrich_messages(
            options.topic_from_args(spark, args).stream(), factor, args.calendar_zone
        ),
        StreamRun(args.checkpoint, args.until_caught_up, args.interval),
        Lake(spark, args.lake),
        options.index_from_args(spark, args),
        args.heartbeats
        and partial(HeartbeatLog(spark, args.heartbeats).beat, args.stream_id),
    ).awaitTermination()


def drain_backlog(spark: SparkSession, args: Namespace) -> None:
    """Drain a consumer group's backlog to the landing sink, committing offsets after each batch."""
    messages_df = options.topic_from_args(spark, args).stream()
    run_config = StreamRun(args.checkpoint, until_caught_up=True)
    catch_up(messages_df, run_config, drain_from_args(spark, args), args.max_batches)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output table from the topic until stopped."""
    job = _job_from_args(spark, args)
    run_config = StreamRun(job.checkpoint, args.until_caught_up, args.interval)
    job.start(
        options.topic_from_args(spark, args).stream(), run_config
    ).awaitTermination()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of a streaming job's output table to a new Parquet directory."""
    _job_from_args(spark, args).result().write.parquet(args.output)


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the streaming subcommands."""
    parser = options.add_command(subparsers, ingest)
    options.add_topic_options(parser)
    options.add_lake_option(parser)
    options.add_sink_options(parser, "index", required=False)
    options.add_trigger_options(parser)
    parser.add_argument("--checkpoint", metavar="PATH", required=True)
    parser.add_argument(
        "--heartbeats", metavar="PATH", help="the table that health-check reads"
    )
    parser.add_argument(
        "--stream-id",
        type=int,
        default=DEFAULT_STREAM_ID,
        help="this job's id in the heartbeats",
    )
    parser.add_argument(
        "--price-factor",
        choices=["message", "purchase"],
        default="message",
        help="whether each message has its own price factor, or resends share one",
    )
    parser.add_argument(
        "--calendar-zone", metavar="ZONE", help="derive the whole calendar in ZONE"
    )

    parser = options.add_command(subparsers, drain_backlog)
    add_drain_options(parser)
    parser.add_argument("--checkpoint", metavar="PATH", required=True)
    parser.add_argument(
        "--max-batches", type=int, help="stop after this many; a rerun goes on"
    )

    parser = options.add_command(subparsers, stream)
    _add_job_options(parser)
    options.add_topic_options(parser)
    options.add_trigger_options(parser)

    parser = options.add_command(subparsers, snapshot)
    _add_job_options(parser)
    parser.add_argument("--output", metavar="PATH", required=True)


def _add_job_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=sorted({**TOPIC_JOBS, **LAKE_JOBS}))
    parser.add_argument(
        "--folder", required=True, help="holds the job's tables and checkpoint"
    )
    options.add_lake_option(parser, required=False)


def _job_from_args(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job in LAKE_JOBS:
        return LAKE_JOBS[args.job](
            spark, args.folder, options.require_existing_lake(spark, args).read()
        )
    return TOPIC_JOBS[args.job](spark, args.folder)
