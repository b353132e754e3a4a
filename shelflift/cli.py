"""Command-line interface: ``python -m shelflift JOB INPUT [--output FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from shelflift import jobs
from shelflift.functions.dates import Period
from shelflift.plans.publishing import publish_reports
from shelflift.plans.quality.gate import OK
from shelflift.plans.warehouse.sql_access import register_warehouse_views
from shelflift.session import build_session
from shelflift.sources.store import Store
from shelflift.streaming.runner import TriggerConfig

# These jobs report failures in a status column, which the CLI converts to an exit code.
_STATUS_JOBS = ("daily_measurement_run", "input_gate")

# Job parameters exposed as CLI options: (flag, metavar, converter, help text).
_OPTIONS = {
    "period": (
        "--year",
        "YYYY",
        lambda text: Period.year(int(text)),
        "the year to report on",
    ),
    "run_date": (
        "--run-date",
        "DATE",
        date.fromisoformat,
        "the day to run for (default: today)",
    ),
    "pace": (
        "--every",
        "INTERVAL",
        lambda text: TriggerConfig(interval=text),
        "keep running at this pace",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflift").setLevel(logging.INFO)
    spark = build_session()

    if args.command == "tables":
        snapshot = Store(spark, args.folder).snapshot()
        for name in sorted(snapshot.tables):
            print(name, *snapshot.folders(name), sep="\t")
        return 0
    if args.command == "superseded":
        for path in Store(spark, args.folder).superseded():
            print(path)
        return 0
    if args.command == "sql":
        register_warehouse_views(spark, args.folder)
        spark.sql(args.statement).show(args.rows, truncate=False)
        return 0
    if args.command == "publish":
        outputs = publish_reports(spark, args.folder, args.output or args.folder)
        outputs.show(truncate=False)
        return int(not outputs.filter(F.col("row_count").isNull()).isEmpty())

    job = getattr(jobs, args.command)
    job_kwargs = {
        name: value for name in _OPTIONS if (value := getattr(args, name, None))
    }
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **job_kwargs)
    else:
        result = job(spark, args.input, **job_kwargs)
        if args.output:
            with Store(spark, args.output).change() as transaction:
                transaction.replace(args.command, result)
            result = transaction.read(args.command)

    result.show(args.rows, truncate=False)
    failed = (
        args.command in _STATUS_JOBS
        and not result.filter(F.col("status") != OK).isEmpty()
    )
    return int(failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflift", description="Measure what ads do to sales."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    folder_commands = {
        "tables": "List an output folder's tables and where their files are.",
        "superseded": "List the files and folders that an output folder no longer uses.",
        "sql": "Run a SQL statement on a loaded warehouse.",
        "publish": "Write a loaded warehouse's reports and extract to their fixed paths.",
    }
    for name, summary in folder_commands.items():
        subparsers.add_parser(name, help=summary, description=summary).add_argument(
            "folder"
        )
    subparsers.choices["sql"].add_argument("statement")
    subparsers.choices["sql"].add_argument(
        "--rows", type=int, default=20, help="how many to print"
    )
    subparsers.choices["publish"].add_argument(
        "--output", metavar="FOLDER", help="another folder"
    )

    for name in jobs.__all__:
        job = getattr(jobs, name)
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        job_parser.add_argument("input", help="the folder of input tables")
        job_parser.add_argument(
            "--output", metavar="FOLDER", help="where to keep the results"
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        for parameter in sorted(
            inspect.signature(job).parameters.keys() & _OPTIONS.keys()
        ):
            flag, metavar, converter, help_text = _OPTIONS[parameter]
            job_parser.add_argument(
                flag, dest=parameter, metavar=metavar, type=converter, help=help_text
            )
    return parser
