"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from ridedesk.jobs import JOBS, JOB_MODULES
from ridedesk.runtime.session import build_session
from ridedesk.sources.csv_files import open_csv_tables
from ridedesk.sources.schemas import SCHEMAS
from ridedesk.sources.store import TableStore
from ridedesk.sources.tables import Source


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    try:
        options = _parse_job_options(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ridedesk").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = JOBS[args.job](spark, _open_source(spark, args), **options)
    if args.output:
        result_df = (
            TableStore(spark, args.output).within("results").write(args.job, result_df)
        )
    if args.sort:
        result_df = result_df.orderBy(args.sort, ascending=not args.descending)
    result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridedesk", description="Support analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", help="folder with a <table>.parquet file or folder per table"
    )
    source.add_argument(
        "--stored", help="output folder in which an earlier load stored the tables"
    )
    source.add_argument(
        "--csv", nargs="+", type=_parse_table_path, metavar="TABLE=PATH"
    )
    run.add_argument(
        "--output", help="folder for the job's tables, and its result under results/"
    )
    run.add_argument(
        "--set", nargs="+", default=[], metavar="OPTION=VALUE", help="job options"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    run.add_argument(
        "--rows", type=int, default=30, help="rows to show (default: %(default)s)"
    )
    run.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="order of the rows shown"
    )
    run.add_argument(
        "--descending", action="store_true", help="show the highest values first"
    )
    run.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    return parser


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    parameters = list(inspect.signature(JOBS[args.job]).parameters.values())
    defaults = {parameter.name: parameter.default for parameter in parameters[2:]}
    options = {"output": args.output} if "output" in defaults else {}
    if "pace" in defaults:
        if not args.input:
            raise ValueError("a stream reads its feed from --input")
        options["pace"] = replace(defaults["pace"], interval=args.every)
    elif args.every:
        raise ValueError("--every is for streams only")

    allowed_options = [name for name in defaults if name not in options]
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in allowed_options:
            raise ValueError(
                f"{args.job} has no option {name!r}, only {allowed_options}"
            )
        options[name] = _parse_option_value(text, get_type_hints(JOBS[args.job])[name])
    return options


def _parse_option_value(text: str, type_hint: object) -> object:
    """Parse an option value according to its type hint. Sequences are comma-separated."""
    if date in (type_hint, *get_args(type_hint)):
        return date.fromisoformat(text)
    if get_origin(type_hint) is Sequence:
        return tuple(filter(None, text.split(",")))
    if type_hint is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"expected true or false, not {text!r}")
        return text.lower() == "true"
    return int(text) if type_hint is int else text


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.input:
        return args.input
    if args.stored:
        return TableStore(spark, args.stored)
    return open_csv_tables(spark, dict(args.csv))


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name in module.__all__:
            print(f"  {name:34}{_get_doc_summary(JOBS[name])}")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
