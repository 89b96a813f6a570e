"""Runs one of the corpus jobs on a data folder: ``python -m shoptrail.llm JOB --data-dir DIR``."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from shoptrail.llm.jobs import JOBS
from shoptrail.session import open_session
from shoptrail.sources.tables import create_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows, or write the full result to ``--output``."""
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = ArgumentParser(
        prog="python -m shoptrail.llm",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument("--output", metavar="PATH", help="a new folder for the result")
    args = parser.parse_args(argv)
    with open_session(f"shoptrail {args.job}") as spark:
        result_df = JOBS[args.job](spark, args.data_dir)
        if args.output is None:
            result_df.show()
        else:
            create_table(result_df, args.output)


if __name__ == "__main__":
    main()
