"""Prepare training data for language models with Spark."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledewire.llm import jobs
from ledewire.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.language_scores,
        jobs.duplicate_groups,
        jobs.top_neighbours,
        jobs.byte_token_digests,
        jobs.stored_tokens,
        jobs.packed_pieces,
        jobs.balanced_shards,
    )
}


def main(argv: Sequence[str] | None = None, job: Job | None = None) -> None:
    """Run ``job``, or the job named on the command line, and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=job.__doc__ if job else __doc__)
    if job is None:
        parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--out", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    args = parser.parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf or []))
    (job or JOBS[args.job])(spark, args.data).write.parquet(args.out)
