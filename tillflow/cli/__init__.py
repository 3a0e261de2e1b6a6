"""Command-line interface with one subcommand per scheduled or manually run job."""

import argparse
import logging
from collections.abc import Sequence

from tillflow.cli import batch, reports, streams, upkeep
from tillflow.errors import JobError
from tillflow.session import build_session

log = logging.getLogger("tillflow")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, batch, upkeep, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if a check fails or a job rejects its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"tillflow {args.command}"), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
