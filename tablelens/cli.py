"""Command-line interface. See ``python -m tablelens --help``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.delimited import Dialect
from tablelens.plans.catalog import JOBS
from tablelens.plans.inclusions import report_folder
from tablelens.plans.puzzles import recover_files
from tablelens.session import build_session
from tablelens.sources.workspace import new_folder_path, temporary_tables, write_table

# Puzzle records may have any number of hints, so skip_ragged is not exposed as an option.
_DIALECT_OPTION_FIELDS = [
    field for field in fields(Dialect) if field.name != "skip_ragged"
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    spark_conf = dict(setting.split("=", 1) for setting in arguments.conf)
    spark = spark or build_session(
        arguments.cores, {"spark.log.level": "ERROR"} | spark_conf
    )
    out_dir = arguments.out or new_folder_path(spark, arguments.command)
    with temporary_tables(spark):
        arguments.run(spark, arguments, out_dir)
    print(f"The whole output is in {out_dir}")


def _run_inclusions(
    spark: SparkSession, arguments: argparse.Namespace, out_dir: str
) -> None:
    report_df = report_folder(
        spark, arguments.path, out_dir, arguments.qualified, arguments.in_parts
    )
    _print_report_preview(report_df.orderBy("dependent"), arguments.show)


def _run_recover(
    spark: SparkSession, arguments: argparse.Namespace, out_dir: str
) -> None:
    dialect = Dialect(
        **{
            field.name: getattr(arguments, field.name)
            for field in _DIALECT_OPTION_FIELDS
        }
    )
    results_df = recover_files(spark, arguments.path, dialect, out_dir)
    _print_report_preview(
        results_df.where("status = 'solved'").orderBy("puzzle_id"), arguments.show
    )
    for status, n_records in sorted(results_df.groupBy("status").count().collect()):
        print(f"{status}: {n_records}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace, out_dir: str) -> None:
    job = JOBS[arguments.job]
    job_kwargs = (
        {"out_dir": f"{out_dir}/tables"}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    write_table(job(spark, arguments.data_dir, **job_kwargs), f"{out_dir}/result").show(
        arguments.show
    )


def _print_report_preview(report_df: DataFrame, n_lines: int) -> None:
    for row in report_df.take(n_lines):
        print(row.report_line)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out",
        help="a new folder for the output (default: under spark.checkpoint.dir)",
    )
    common.add_argument("--cores", type=int, help="run locally on so many cores")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show",
        type=int,
        default=100,
        help="how many lines to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="tablelens")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    inclusions = subparsers.add_parser(
        "inclusions", parents=[common], help="report the inclusions in a CSV folder"
    )
    inclusions.add_argument("path")
    inclusions.add_argument(
        "--qualified",
        action="store_true",
        help="keep same-named columns apart by table",
    )
    inclusions.add_argument(
        "--in-parts",
        action="store_true",
        help="each table is a subfolder of files with headers",
    )
    inclusions.set_defaults(run=_run_inclusions)

    recover = subparsers.add_parser(
        "recover", parents=[common], help="solve the puzzles in a file or folder"
    )
    recover.add_argument("path")
    for field in _DIALECT_OPTION_FIELDS:
        action = argparse.BooleanOptionalAction if field.type is bool else "store"
        flag = "--" + field.name.replace("_", "-")
        recover.add_argument(
            flag, action=action, default=field.default, help="(default: %(default)s)"
        )
    recover.set_defaults(run=_run_recover)

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.set_defaults(run=_run_job)
    return parser
