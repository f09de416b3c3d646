"""Command-line interface: list jobs, run a job, or import CSV files into an input table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from seedline.catalog import JOBS
from seedline.session import build_session
from seedline.sources.csv_files import import_table, write_csv
from seedline.sources.schemas import SCHEMAS
from seedline.sources.store import StoredTable
from seedline.streaming.runner import MicroBatchConfig


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_json_or_string(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(prog="seedline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")
    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument("--save", help="stored table to replace with the result")
    run_parser.add_argument(
        "--csv", help="new folder in which to write the result as CSV"
    )
    run_parser.add_argument(
        "--set", help="an option of the job, such as passes=64", **key_value_kwargs
    )
    run_parser.add_argument(
        "--every",
        help="keep a streaming job running, with this pause, such as '1 minute'",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    import_parser = subparsers.add_parser(
        "import-csv",
        parents=[common_parser],
        help="create an input table from CSV files",
    )
    import_parser.add_argument("table", choices=SCHEMAS)
    import_parser.add_argument(
        "path", help="a CSV file, or a folder of files with the same header"
    )
    return parser


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace, job: Callable
) -> dict[str, object]:
    supported_options = list(inspect.signature(job).parameters)[2:]
    options = {name: _parse_json_or_string(value) for name, value in args.set}
    if args.every:
        options["pace"] = MicroBatchConfig(interval=args.every)
    if args.output:
        options["output_dir"] = args.output
    if unknown_options := sorted(set(options) - set(supported_options)):
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    return options


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seedline").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import-csv":
        import_table(_create_session(args), args.path, args.data, args.table)
    else:
        options = _parse_job_options(parser, args, jobs[args.job])
        spark = _create_session(args)
        result_df = jobs[args.job](spark, args.data, **options)
        if args.save:
            result_df = StoredTable(spark, args.save).replace(result_df).read()
        if args.csv:
            write_csv(result_df, args.csv)
        result_df.show(args.show, truncate=40)
