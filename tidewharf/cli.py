"""CLI to load, update, check or maintain a warehouse, or run a job. Exits with 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tidewharf.plans.catalog import AUDIT_COLUMNS, TABLES
from tidewharf.plans.load import (
    STEPS,
    LoadFailed,
    LoadReport,
    load_warehouse,
    update_warehouse,
)
from tidewharf.plans.run import Run, Settings
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality.checks import QualityGateError, require_no_fatal
from tidewharf.quality.differences import compare_tables
from tidewharf.quality.log import summarise_by_layer
from tidewharf.quality.suite import run_and_log_checks
from tidewharf.session import build_session
from tidewharf.sources.compaction import TARGET_FILE_BYTES, compact_table
from tidewharf.sources.schemas import ENTITIES
from tidewharf.sources.tables import read_external

Job = Callable[..., DataFrame]

TOPICS = (
    "profiling",
    "silver",
    "history",
    "gold",
    "quality",
    "revenue",
    "operations",
    "networks",
    "estimates",
    "models",
)

# Parsers for job option values, keyed by type annotation.
OPTION_PARSERS = {
    str: str,
    str | None: str,
    Sequence[str] | None: lambda text: text.split(","),
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def get_topic_jobs(topic: str) -> dict[str, Job]:
    """Return the public functions defined in a :mod:`tidewharf.jobs` module, keyed by name."""
    module = import_module(f"tidewharf.jobs.{topic}")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidewharf").setLevel(logging.INFO)
    try:
        options.command(options)
    except (LoadFailed, QualityGateError, AnalysisException, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewharf", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="rebuild the warehouse from landing CSV files"
    )
    _add_load_options(load)
    load.add_argument(
        "--steps", nargs="+", choices=STEPS, default=STEPS, help="default: all"
    )
    load.add_argument(
        "--deduplicate", action="store_true", help="set repeats and faults aside"
    )
    load.set_defaults(command=_load)

    update = subparsers.add_parser(
        "update", help="carry only newly landed files through all layers"
    )
    _add_load_options(update)
    update.set_defaults(command=_update)

    check = subparsers.add_parser(
        "check", help="run and log the quality checks on a warehouse"
    )
    _add_check_options(check)
    check.set_defaults(command=_check)

    compact = subparsers.add_parser(
        "compact", help="join the small files of a partitioned table"
    )
    compact.add_argument("path", help="the table's folder")
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    compact.set_defaults(command=_compact)

    diff = subparsers.add_parser(
        "diff", help="reconcile a table with one from other software"
    )
    diff.add_argument("table", choices=TABLES, metavar="LAYER.TABLE")
    diff.add_argument("--warehouse", required=True)
    diff.add_argument("--external", required=True, help="folder of the other table")
    diff.add_argument("--file-format", default="parquet", help="of the other table")
    diff.add_argument(
        "--key", required=True, help="a column that is unique on both sides"
    )
    diff.add_argument("--ignore", nargs="+", default=[], metavar="COLUMN")
    diff.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    diff.set_defaults(command=_diff)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument("--source", required=True, help="a warehouse, or Parquet extracts")
    run.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    run.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser


def _add_check_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True)
    parser.add_argument(
        "--minimum-rows", nargs="+", type=_minimum, default=[], metavar="ENTITY=N"
    )
    parser.add_argument(
        "--first-year", type=int, default=Settings.first_year, help="of dim_date"
    )
    parser.add_argument(
        "--last-year", type=int, default=Settings.last_year, help="of dim_date"
    )
    parser.add_argument(
        "--allow-single-day", action="store_true", help="accept one-day versions"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per entity"
    )
    _add_check_options(parser)
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    parser.add_argument(
        "--require-extracts", action="store_true", help="stop unless all landed"
    )
    parser.add_argument(
        "--check-header", action="store_true", help="refuse other CSV headers"
    )
    parser.add_argument(
        "--file-format", default=Settings.file_format, help="such as orc"
    )
    parser.add_argument("--json", action="store_true", help="print the outcome as JSON")


def _minimum(text: str) -> tuple[str, int]:
    entity, _, row_count = text.partition("=")
    if entity not in ENTITIES:
        raise argparse.ArgumentTypeError(f"the entities are {', '.join(ENTITIES)}")
    return entity, int(row_count)


def _build_settings(options: argparse.Namespace) -> Settings:
    values = vars(options) | {"minimum_rows": dict(options.minimum_rows)}
    return Settings(
        **{f.name: values[f.name] for f in fields(Settings) if f.name in values}
    )


def _load(options: argparse.Namespace) -> None:
    _run_and_report(load_warehouse, options, steps=options.steps)


def _update(options: argparse.Namespace) -> None:
    _run_and_report(update_warehouse, options)


def _run_and_report(
    load_fn: Callable[..., LoadReport], options: argparse.Namespace, **kwargs: object
) -> None:
    """Run a load and print its report. With ``--json``, the report is also printed on failure."""
    load_args = (build_session(), options.landing, options.warehouse)
    try:
        report = load_fn(
            *load_args, options.run_date, settings=_build_settings(options), **kwargs
        )
    except LoadFailed as exc:
        if options.json:
            print(exc.report.to_json())
        raise
    print(report.to_json() if options.json else report)


def _check(options: argparse.Namespace) -> None:
    run_context = Run(settings=_build_settings(options))
    results = run_and_log_checks(
        Warehouse(build_session(), options.warehouse, run_context)
    )
    summarise_by_layer(results).show(truncate=False)
    require_no_fatal(results)


def _compact(options: argparse.Namespace) -> None:
    report_df = compact_table(build_session(), options.path, options.target_bytes)
    report_df.groupBy().sum("row_count", "files_before", "files_after").show()


def _diff(options: argparse.Namespace) -> None:
    spark = build_session()
    external_df = read_external(spark, options.external, options.file_format)
    warehouse_df = Warehouse(spark, options.warehouse).read(options.table)
    ignored_columns = [*AUDIT_COLUMNS, *options.ignore]
    _write_or_show(
        compare_tables(external_df, warehouse_df, options.key, ignored_columns),
        options.output,
    )


def _run(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    parsers = _get_option_parsers(job)
    job_kwargs = {}
    for setting in options.set:
        name, _, text = setting.partition("=")
        try:
            job_kwargs[name] = parsers[name](text)
        except (KeyError, ValueError):
            sys.exit(
                f"cannot set {setting}; the options of {options.job} are {list(parsers)}"
            )
    _write_or_show(job(build_session(), options.source, **job_kwargs), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _get_option_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    return {
        name: OPTION_PARSERS[param.annotation]
        for name, param in inspect.signature(job, eval_str=True).parameters.items()
        if param.default is not param.empty and param.annotation in OPTION_PARSERS
    }


def _list(_: argparse.Namespace) -> None:
    for topic in TOPICS:
        print(topic)
        for name, job in get_topic_jobs(topic).items():
            print(f"  {name:<30} {inspect.getdoc(job).splitlines()[0]}")
