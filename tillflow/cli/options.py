"""Shared CLI options and helpers that build sources and sinks from them."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillflow.errors import JobError
from tillflow.schemas import INDEX_DOCUMENT_SCHEMA
from tillflow.sinks.append_table import AppendTable
from tillflow.sinks.connector import Connector
from tillflow.sinks.lake import Lake
from tillflow.sources.topic import FileTopic, KafkaTopic
from tillflow.streaming.ingest import create_index_table
from tillflow.streaming.runner import StreamRun

Command = Callable[[SparkSession, Namespace], None]
Subparsers = _SubParsersAction

_ENV_PREFIX = "env:"


def add_command(subparsers: Subparsers, handler: Command) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def connector_option(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE. KEY=env:NAME reads an environment variable, which is useful for secrets."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    if not value.startswith(_ENV_PREFIX):
        return key, value
    env_var = value.removeprefix(_ENV_PREFIX)
    if env_var not in os.environ:
        raise ArgumentTypeError(f"the environment variable {env_var} isn't set")
    return key, os.environ[env_var]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def add_topic_options(parser: ArgumentParser) -> None:
    """Add options to select and configure the topic."""
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka-topic", metavar="NAME", help="a topic on a Kafka cluster"
    )
    topic_group.add_argument(
        "--topic-files", metavar="PATH", help="a topic kept as Parquet"
    )
    _add_connector_options(parser, "topic")


def topic_from_args(spark: SparkSession, args: Namespace) -> KafkaTopic | FileTopic:
    """Build a Kafka or file-backed topic from the parsed arguments."""
    options = dict(args.topic_option)
    if args.kafka_topic:
        return KafkaTopic(spark, args.kafka_topic, options)
    return FileTopic(spark, args.topic_files, options)


def add_sink_options(
    parser: ArgumentParser, name: str, *, required: bool = True
) -> None:
    """Add options to configure a sink: a directory, an Elasticsearch index or another connector."""
    sink_group = parser.add_mutually_exclusive_group(required=required)
    sink_group.add_argument(
        f"--{name}", metavar="PATH", help=f"keep the {name} in this folder"
    )
    sink_group.add_argument(
        f"--{name}-elasticsearch", metavar="INDEX", help="or in this search index"
    )
    sink_group.add_argument(
        f"--{name}-format", metavar="FORMAT", help="or write it with this connector"
    )
    _add_connector_options(parser, name)


def connector_from_args(
    args: Namespace, name: str, schema: StructType, id_column: str
) -> Connector | None:
    """Build the connector for the named sink, or return None if no connector is configured."""
    options = dict(getattr(args, f"{name}_option"))
    if index := getattr(args, f"{name}_elasticsearch"):
        return Connector.elasticsearch(index, schema, id_column, options)
    if source_format := getattr(args, f"{name}_format"):
        return Connector(source_format, schema, options)
    return None


def index_from_args(
    spark: SparkSession, args: Namespace
) -> AppendTable | Connector | None:
    """Build the search index sink, or return None if no index is configured."""
    if args.index:
        return create_index_table(spark, args.index)
    return connector_from_args(args, "index", INDEX_DOCUMENT_SCHEMA, "doc_key")


def add_trigger_options(parser: ArgumentParser) -> None:
    """Add options to configure the micro-batch trigger."""
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end after the messages that are there now",
    )
    trigger_group.add_argument(
        "--interval", default=StreamRun.interval, help="such as '1 minute'"
    )


def add_lake_option(parser: ArgumentParser, *, required: bool = True) -> None:
    """Add the ``--lake`` path option."""
    parser.add_argument(
        "--lake", metavar="PATH", required=required, help="the lake's folder"
    )


def require_existing_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Return the input lake. Raise JobError if it is missing, so a bad path isn't read as empty."""
    if args.lake is None:
        raise JobError("this job needs --lake")
    lake = Lake(spark, args.lake)
    if not lake.exists():
        raise JobError(f"there is no lake at {args.lake}")
    return lake


def _add_connector_options(parser: ArgumentParser, name: str) -> None:
    parser.add_argument(
        f"--{name}-option",
        type=connector_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to the connector; repeatable; KEY=env:NAME reads the environment",
    )
