"""Command-line interface for the corpus jobs. See ``python -m tablelens.llm --help``."""

import argparse
import inspect

from tablelens.llm import jobs
from tablelens.plans.catalog import discover_jobs
from tablelens.session import build_session
from tablelens.sources.workspace import temporary_tables, write_table


def main() -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="tablelens.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(jobs).items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="the folder of Parquet tables")
        job_parser.add_argument("out_dir", help="a new folder for the result")
        job_parser.add_argument(
            "--cores", type=int, help="run locally on so many cores"
        )
        job_parser.set_defaults(job=job, labelled=None)
        if "labelled" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--labelled", required=True, help="the Parquet table to learn from"
            )

    arguments = parser.parse_args()
    spark = build_session(arguments.cores)
    job_kwargs = (
        {"labelled": spark.read.parquet(arguments.labelled)}
        if arguments.labelled
        else {}
    )
    with temporary_tables(spark):
        write_table(
            arguments.job(spark, arguments.data_dir, **job_kwargs), arguments.out_dir
        ).show()


if __name__ == "__main__":
    main()
