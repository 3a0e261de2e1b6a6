"""Batch commands for publishing, draining the topic, daily metrics and health checks."""

from argparse import ArgumentParser, Namespace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tillflow.cli import options
from tillflow.errors import JobError
from tillflow.plans.metrics import daily, takeover
from tillflow.plans.monitoring.heartbeats import STALE_AFTER_SECONDS, require_healthy
from tillflow.plans.topic.documents import SEARCH_DOCUMENT_SCHEMA, index_messages
from tillflow.plans.topic.drain import (
    DRAIN_GROUP,
    LANDING_SCHEMA,
    MESSAGES_PER_RUN,
    Drain,
)
from tillflow.plans.topic.publish import publish_purchases
from tillflow.schemas import (
    COMMIT_SCHEMA,
    DAILY_METRICS_SCHEMA,
    JOB_STATE_SCHEMA,
    PENDING_PURCHASE_SCHEMA,
)
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sinks.heartbeat_log import HeartbeatLog
from tillflow.sinks.keyed_table import KeyedTable


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of purchase records to the topic."""
    purchases_df = spark.read.schema(PENDING_PURCHASE_SCHEMA).parquet(args.purchases)
    publish_purchases(purchases_df, options.topic_from_args(spark, args))


def drain(spark: SparkSession, args: Namespace) -> None:
    """Write the next batch of raw messages to the landing sink and commit the new offsets."""
    drain_from_args(spark, args).run_once(
        options.topic_from_args(spark, args), args.limit
    )


def index_raw(spark: SparkSession, args: Namespace) -> None:
    """Index every retained message as a document with searchable payload fields."""
    connector = options.connector_from_args(
        args, "index", SEARCH_DOCUMENT_SCHEMA, "doc_key"
    )
    index = connector or AppendTable(spark, args.index, SEARCH_DOCUMENT_SCHEMA)
    index_messages(options.topic_from_args(spark, args).read(), index)


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Import another deployment's metrics and last date, so that daily-metrics resumes there."""
    if args.old_date_file:
        legacy_state_df = takeover.read_date_file(spark, args.old_date_file)
    else:
        legacy_state_df = spark.read.schema(JOB_STATE_SCHEMA).parquet(args.old_state)
    legacy_metrics_df = spark.read.schema(DAILY_METRICS_SCHEMA).parquet(args.old_store)
    state = daily.open_job_state(spark, args.state)
    takeover.migrate_legacy_job(
        legacy_metrics_df, legacy_state_df, _store_from_args(spark, args), state
    )


def daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish daily metrics incrementally, resuming from the last run."""
    lake = options.require_existing_lake(spark, args)
    store = _store_from_args(spark, args)
    state = daily.open_job_state(spark, args.state)
    start_date = args.since
    if start_date is None and not args.rebuild:
        start_date = daily.get_resume_date(state.read(), args.lookback_days)
    daily.publish_days(lake.read_since(start_date), store, state, start_date)


def repair_metrics(spark: SparkSession, args: Namespace) -> None:
    """Republish past days whose stored metrics are missing or stale."""
    lake_df = options.require_existing_lake(spark, args).read()
    state_df = daily.open_job_state(spark, args.state).read()
    daily.repair_past_days(
        lake_df, daily.open_metrics_store(spark, args.store), state_df
    ).show()


def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of the metrics store to a new Parquet directory."""
    store = daily.open_metrics_store(spark, args.store)
    if not store.exists():
        raise JobError(f"there is no metrics store at {args.store}")
    store.read().write.parquet(args.output)


def health_check(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every streaming job has a recent heartbeat."""
    heartbeat_log = HeartbeatLog(spark, args.heartbeats)
    heartbeats_df = heartbeat_log.read() if args.at else heartbeat_log.latest()
    require_healthy(
        heartbeats_df, args.at or datetime.now(timezone.utc), args.stale_after
    )


def add_drain_options(parser: ArgumentParser) -> None:
    """Add the topic, landing sink, commit log and consumer group options for a drain."""
    options.add_topic_options(parser)
    options.add_sink_options(parser, "landing")
    parser.add_argument(
        "--commits", metavar="PATH", required=True, help="the log of positions"
    )
    parser.add_argument("--group", default=DRAIN_GROUP, help="the consumer group")


def drain_from_args(spark: SparkSession, args: Namespace) -> Drain:
    """Build a Drain from the parsed arguments."""
    connector = options.connector_from_args(
        args, "landing", SEARCH_DOCUMENT_SCHEMA, "doc_key"
    )
    landing_sink = connector or AppendTable(spark, args.landing, LANDING_SCHEMA)
    return Drain(
        landing_sink, AppendTable(spark, args.commits, COMMIT_SCHEMA), args.group
    )


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the batch subcommands."""
    parser = options.add_command(subparsers, publish)
    parser.add_argument("--purchases", metavar="PATH", required=True)
    options.add_topic_options(parser)

    parser = options.add_command(subparsers, drain)
    add_drain_options(parser)
    parser.add_argument(
        "--limit", type=int, default=MESSAGES_PER_RUN, help="messages per run"
    )

    parser = options.add_command(subparsers, index_raw)
    options.add_topic_options(parser)
    options.add_sink_options(parser, "index")

    parser = options.add_command(subparsers, take_over)
    parser.add_argument(
        "--old-store", metavar="PATH", required=True, help="the days as Parquet"
    )
    legacy_state_group = parser.add_mutually_exclusive_group(required=True)
    legacy_state_group.add_argument(
        "--old-date-file", metavar="PATH", help="the last date as a text file"
    )
    legacy_state_group.add_argument(
        "--old-state", metavar="PATH", help="or Parquet: job_name, last_date"
    )
    options.add_sink_options(parser, "store")
    parser.add_argument("--state", metavar="PATH", required=True)

    parser = options.add_command(subparsers, daily_metrics)
    options.add_lake_option(parser)
    options.add_sink_options(parser, "store")
    parser.add_argument("--state", metavar="PATH", required=True)
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--lookback-days", type=int, default=0, help="also redo this many days"
    )
    start_group.add_argument(
        "--since", type=date.fromisoformat, help="start here, whatever the state"
    )
    start_group.add_argument(
        "--rebuild", action="store_true", help="redo the whole history"
    )

    parser = options.add_command(subparsers, repair_metrics)
    options.add_lake_option(parser)
    parser.add_argument("--store", metavar="PATH", required=True)
    parser.add_argument("--state", metavar="PATH", required=True)

    parser = options.add_command(subparsers, export_metrics)
    parser.add_argument("--store", metavar="PATH", required=True)
    parser.add_argument("--output", metavar="PATH", required=True)

    parser = options.add_command(subparsers, health_check)
    parser.add_argument("--heartbeats", metavar="PATH", required=True)
    parser.add_argument(
        "--at", type=options.instant, help="the time of the check; default: now"
    )
    parser.add_argument(
        "--stale-after", type=int, default=STALE_AFTER_SECONDS, metavar="SECONDS"
    )


def _store_from_args(spark: SparkSession, args: Namespace) -> KeyedTable | Connector:
    connector = options.connector_from_args(
        args, "store", DAILY_METRICS_SCHEMA, "doc_id"
    )
    return connector or daily.open_metrics_store(spark, args.store)
