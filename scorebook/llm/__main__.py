"""The command line for the corpus jobs: ``python -m scorebook.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from scorebook.llm import jobs
from scorebook.session import open_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.backoff_scores,
    jobs.duplicate_classes,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.nearest_neighbours,
    jobs.archived_pages,
    jobs.token_file_checksums,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m scorebook.llm",
        description="Prepare text for language-model training.",
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__)
        command.add_argument(
            "--data",
            required=True,
            help="folder of input tables, each named <table>.parquet",
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(args.cores), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
