"""Command for running any registered job or report on a directory of exported tables."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from tillflow.catalog import QUERIES
from tillflow.cli import options


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report on exported tables without modifying them."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def add_commands(subparsers: options.Subparsers) -> None:
    """Register the query subcommand."""
    parser = options.add_command(subparsers, query)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:32}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in sorted(QUERIES.items())
    )
    parser.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    parser.add_argument(
        "--tables", metavar="PATH", required=True, help="the folder of the tables"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder; default: print a preview"
    )
