"""CLI entry point: `txnsieve <command>`, `python -m txnsieve <command>` or `spark-submit txnsieve/__main__.py`."""

import logging
from collections.abc import Sequence

from txnsieve.cli.arguments import parse_arguments


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status of the process."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnsieve").setLevel(args.log_level)
    return args.command(args) or 0
