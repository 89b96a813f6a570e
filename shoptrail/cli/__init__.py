"""Command-line interface. Each command is a single schedulable task and exits with 1 on failure."""

import logging
import sys
from collections.abc import Sequence

from shoptrail.cli.parser import build_parser
from shoptrail.operators.expectations import DataQualityError
from shoptrail.session import open_session
from shoptrail.sources.sinks import CheckpointMismatchError
from shoptrail.sources.tables import MissingColumnsError
from shoptrail.streaming.ingest import IncompatibleSchemaError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        with open_session(f"shoptrail {args.command}", dict(args.conf)) as spark:
            args.run(spark, args)
    except (
        DataQualityError,
        CheckpointMismatchError,
        MissingColumnsError,
        IncompatibleSchemaError,
    ) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
