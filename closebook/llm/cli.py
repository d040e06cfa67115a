"""Run a corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from closebook.llm import queries
from closebook.session import build_session

JOBS = (
    queries.language_id,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.quality_rules,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.sentence_pieces,
    queries.formatted_chats,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. An existing output folder is never overwritten."""
    args = _build_parser().parse_args(argv)
    args.job(spark or build_session(), args.tables).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m closebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "tables",
            help="the folder that holds documents.parquet and the other tables",
        )
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    return parser
