"""Run one corpus operator on a folder of exported tables and write its report as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillflow.llm import queries
from tillflow.session import build_session

REPORTS = (
    queries.toxicity_scores,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.boilerplate_removal,
    queries.personal_data,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
    queries.warc_round_trip,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the selected report."""
    parser = ArgumentParser(prog="python -m tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables", metavar="PATH", required=True, help="the tables' folder"
        )
        subparser.add_argument(
            "--output", metavar="PATH", required=True, help="a new folder"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(f"tillflow {args.name}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
