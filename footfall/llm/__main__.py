"""Run one of the ready-made corpus jobs: python -m footfall.llm JOB --data FOLDER --output FOLDER."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import queries
from footfall.session import build_session

REPORTS = (
    queries.duplicate_classes,
    queries.source_mix,
    queries.document_fingerprints,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.benchmark_leaks,
    queries.document_licences,
    queries.toxicity_scores,
)
FILE_WRITERS = (queries.archived_pages, queries.stored_tokens)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="footfall.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*REPORTS, *FILE_WRITERS):
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="the folder that holds the tables",
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        if job in FILE_WRITERS:
            job_parser.add_argument(
                "--folder", required=True, help="a new folder for the files"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(spark or build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
