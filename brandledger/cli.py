"""Command-line interface for jobs, warehouse imports and reports, and data corrections."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brandledger.jobs import JOBS, Job, get_option_names, stores_output
from brandledger.plans.brand_history import restate_brand_history
from brandledger.plans.corrections import apply_sales_corrections
from brandledger.plans.named_reports import REPORTS, run_reports
from brandledger.session import build_session
from brandledger.settings import Settings
from brandledger.sources.schemas import SchemaError
from brandledger.sources.warehouse import (
    WAREHOUSE_SCHEMAS,
    import_warehouse,
    read_table_or_path,
    open_warehouse,
)

type Work = Callable[[SparkSession], DataFrame]

# For CSV, escape quotes by doubling them, as spreadsheets expect, and preserve leading and
# trailing whitespace, which is significant in names.
EXPORT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        run_command = args.prepare(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    try:
        result_df = run_command(build_session(args.master))
    except SchemaError as error:
        parser.exit(1, f"the tables don't fit: {error}\n")
    if args.export:
        result_df.write.options(**EXPORT_OPTIONS[args.format]).save(
            args.export, args.format
        )
    else:
        result_df.show(args.rows, truncate=False)


def _prepare_run(args: argparse.Namespace) -> Work:
    job = JOBS[args.job]
    settings = _resolve_settings(args)
    options = _resolve_job_options(job, args)
    source = args.input if len(args.input) > 1 else args.input[0]
    return lambda spark: job(spark, source, settings, **options)


def _prepare_import(args: argparse.Namespace) -> Work:
    table_names = _resolve_table_names(args)
    return lambda spark: import_warehouse(
        spark, open_warehouse(spark, table_names, args.names), args.output
    )


def _prepare_report(args: argparse.Namespace) -> Work:
    table_names = _resolve_table_names(args)
    settings = _resolve_settings(args)
    selected = dict(entry.partition("=")[::2] for entry in args.reports or REPORTS)
    if unknown := selected.keys() - REPORTS:
        raise ValueError(f"there is no report {min(unknown)}; see {list(REPORTS)}")
    targets = {
        report: table or args.publish.format(report)
        for report, table in selected.items()
    }
    return lambda spark: run_reports(spark, targets, settings, table_names, args.names)


def _prepare_correction(args: argparse.Namespace) -> Work:
    sources = dict(entry.partition("=")[::2] for entry in args.receive)
    if not all(sources.values()) or len(sources) < len(args.receive):
        raise ValueError(
            "give each delivery to receive once, as NAME=PATH or NAME=TABLE"
        )

    def apply_corrections(spark: SparkSession) -> DataFrame:
        deliveries = {
            name: read_table_or_path(spark, source) for name, source in sources.items()
        }
        return apply_sales_corrections(spark, args.output, deliveries, args.withdraw)

    return apply_corrections


def _restate(args: argparse.Namespace) -> Work:
    settings = _resolve_settings(args)
    return lambda spark: restate_brand_history(spark, args.input, settings, args.output)


def _resolve_settings(args: argparse.Namespace) -> Settings:
    defaults = {"as_of": date.today()}
    settings = (
        Settings.from_toml(args.settings, **defaults)
        if args.settings
        else Settings(**defaults)
    )
    return replace(settings, as_of=args.as_of or settings.as_of)


def _resolve_table_names(args: argparse.Namespace) -> dict[str, str]:
    table_names = dict(entry.partition("=")[::2] for entry in args.table)
    if unknown := table_names.keys() - WAREHOUSE_SCHEMAS.keys():
        raise ValueError(
            f"no table has the role {min(unknown)}; see {sorted(WAREHOUSE_SCHEMAS)}"
        )
    return table_names


def _resolve_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    options = tomllib.loads("\n".join(args.option))
    if unknown := options.keys() - get_option_names(job):
        raise ValueError(
            f"{args.job} has no option {min(unknown)}; it takes {get_option_names(job)}"
        )
    if stores_output(job) != bool(args.output):
        raise ValueError(
            f"{args.job} {'takes no' if args.output else 'needs an'} --output folder"
        )
    return {**options, "output_dir": args.output} if args.output else options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="brandledger", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    def add_command(
        name: str, prepare: Callable[..., Work], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(prepare=prepare)
        return subparser

    run_cmd = add_command(
        "run", _prepare_run, "run a job and show or export its result"
    )
    run_cmd.add_argument(
        "job", choices=sorted(JOBS), metavar="JOB", help="a name from `list`"
    )
    run_cmd.add_argument(
        "--output", help="folder for the tables of a job that stores or streams"
    )
    run_cmd.add_argument(
        "--option", action="append", default=[], help="the job's own, as NAME=VALUE"
    )
    import_cmd = add_command(
        "import", _prepare_import, "store a normalised warehouse as flat tables"
    )
    report_cmd = add_command(
        "report",
        _prepare_report,
        "publish reports as tables, straight from a warehouse",
    )
    report_cmd.add_argument(
        "reports", nargs="*", metavar="REPORT[=TABLE]", help="all six by default"
    )
    report_cmd.add_argument(
        "--publish", default="{}", help="pattern of their names, like reports.{}"
    )
    correct_cmd = add_command(
        "correct",
        _prepare_correction,
        "add, replace or withdraw deliveries of stored sales",
    )
    correct_cmd.add_argument(
        "--receive", action="append", default=[], help="a delivery, as NAME=PATH"
    )
    correct_cmd.add_argument(
        "--withdraw", action="append", default=[], help="a delivery's name"
    )
    restate_cmd = add_command(
        "restate", _restate, "apply the catalog to the stored day-by-brand history"
    )
    for command in (run_cmd, restate_cmd):
        command.add_argument(
            "--input", action="append", required=True, help="a data folder"
        )
    for command in (import_cmd, correct_cmd, restate_cmd):
        command.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
    for command in (import_cmd, report_cmd):
        command.add_argument(
            "--names", default="{}", help="names or paths, like shop.{}"
        )
        command.add_argument(
            "--table", action="append", default=[], help="exception, as ROLE=NAME"
        )
    for command in (run_cmd, report_cmd, restate_cmd):
        command.add_argument(
            "--as-of", type=date.fromisoformat, help="reporting day, else today"
        )
        command.add_argument("--settings", help="TOML file of settings to change")
    for command in (run_cmd, import_cmd, report_cmd, correct_cmd, restate_cmd):
        command.add_argument("--export", help="new folder to write the whole result to")
        command.add_argument("--format", choices=EXPORT_OPTIONS, default="parquet")
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show when not exporting"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser
