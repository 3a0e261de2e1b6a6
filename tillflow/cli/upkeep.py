"""Manual maintenance and repair commands for the lake and search index."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tillflow.cli import options
from tillflow.errors import JobError
from tillflow.operators.columns import add_missing_columns
from tillflow.plans.lake import archiving, compaction, erasure, reindex, reload, repair
from tillflow.plans.metrics import daily
from tillflow.schemas import INDEX_DOCUMENT_SCHEMA, POSITION_SCHEMA
from tillflow.sinks.lake import Lake

_REPAIRS = {
    "categories": repair.with_categories_filled,
    "copies": repair.without_copies,
    "time-zone": repair.in_one_zone,
}


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the lake. Stop all jobs that write to the lake first."""
    compaction.compact(
        options.require_existing_lake(spark, args), args.target_mb * 2**20
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake from retained topic messages, starting at the given date."""
    messages_df = options.topic_from_args(spark, args).read()
    reload.backfill(options.require_existing_lake(spark, args), messages_df, args.since)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge missing purchases from the topic into the lake to recover from a lost checkpoint."""
    reload.merge_missing(
        options.require_existing_lake(spark, args),
        options.topic_from_args(spark, args).read(),
    )


def repair_lake(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired copy of the lake without modifying the original."""
    target_lake = Lake(spark, args.output)
    if target_lake.exists():
        raise JobError(f"{args.output} exists already")
    target_lake.append(
        _REPAIRS[args.repair](options.require_existing_lake(spark, args).read())
    )


def repair_index(spark: SparkSession, args: Namespace) -> None:
    """Index lake purchases that are missing from an export of the search index."""
    lake_df = options.require_existing_lake(spark, args).read_since(args.since)
    documents_df = spark.read.schema(INDEX_DOCUMENT_SCHEMA).parquet(args.documents)
    missing_df = reindex.build_missing_documents(lake_df, documents_df, args.since)
    options.index_from_args(spark, args).append(
        add_missing_columns(missing_df, POSITION_SCHEMA)
    )


def archive_days(spark: SparkSession, args: Namespace) -> None:
    """Move old daily partitions with published metrics to an archive. Stop lake writers first."""
    lake = options.require_existing_lake(spark, args)
    archive = Lake(spark, args.archive)
    store = daily.open_metrics_store(spark, args.store)
    state = daily.open_job_state(spark, args.state)
    archiving.archive_days(lake, archive, args.before, store.read(), state.read())


def erase_lapsed(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the lake and search index with inactive buyers' IDs anonymized."""
    lake = options.require_existing_lake(spark, args)
    topic = options.topic_from_args(spark, args)
    documents_df = spark.read.parquet(args.documents)
    erasure.anonymize_inactive_buyers(
        lake.read(), documents_df, topic.read(), args.active_since, args.output
    )


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the maintenance subcommands."""
    parser = options.add_command(subparsers, compact)
    options.add_lake_option(parser)
    parser.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )

    parser = options.add_command(subparsers, backfill)
    options.add_lake_option(parser)
    options.add_topic_options(parser)
    parser.add_argument("--since", type=date.fromisoformat, required=True)

    parser = options.add_command(subparsers, merge)
    options.add_lake_option(parser)
    options.add_topic_options(parser)

    parser = options.add_command(subparsers, repair_lake)
    parser.add_argument("repair", choices=_REPAIRS)
    options.add_lake_option(parser)
    parser.add_argument("--output", metavar="PATH", required=True)

    parser = options.add_command(subparsers, repair_index)
    options.add_lake_option(parser)
    options.add_sink_options(parser, "index")
    parser.add_argument(
        "--documents", metavar="PATH", required=True, help="the index as Parquet"
    )
    parser.add_argument("--since", type=date.fromisoformat, required=True)

    parser = options.add_command(subparsers, archive_days)
    options.add_lake_option(parser)
    parser.add_argument(
        "--archive", metavar="PATH", required=True, help="on the same file system"
    )
    parser.add_argument("--before", type=date.fromisoformat, required=True)
    parser.add_argument("--store", metavar="PATH", required=True)
    parser.add_argument("--state", metavar="PATH", required=True)

    parser = options.add_command(subparsers, erase_lapsed)
    options.add_lake_option(parser)
    options.add_topic_options(parser)
    parser.add_argument(
        "--documents", metavar="PATH", required=True, help="the index as Parquet"
    )
    parser.add_argument("--active-since", type=date.fromisoformat, required=True)
    parser.add_argument(
        "--output", metavar="PATH", required=True, help="gets lake and index"
    )
