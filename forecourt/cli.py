"""Refresh a lake of fuel registries, publish it, and run jobs and reports on it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.entry_points import discover_entry_points
from forecourt.errors import ForecourtError, SettingsError
from forecourt.jobs.database import publish_warehouse
from forecourt.jobs.extract import run_extract
from forecourt.jobs.load import load_lake, open_warehouse
from forecourt.jobs.refresh import LAYERS, LakeRefresh
from forecourt.jobs.transform import transform_lake
from forecourt.plans.intake import (
    DATE_FORMATS_SETTING,
    MODE_SETTING,
    VERIFY_IDS_SETTING,
)
from forecourt.quality.gate import Thresholds
from forecourt.session import build_session, session_settings
from forecourt.sources.raw import MODES
from forecourt.storage.database import URL_SETTING, DatabaseSettings

MAX_DISPLAY_ROWS = 40


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    thresholds = Thresholds() if args.gate else None
    refresh = LakeRefresh(spark, args.sources, args.lake, args.strict, thresholds)
    if args.layer:
        return refresh.run_layer(args.layer)
    refresh.run()
    return refresh.stored_counts()


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_extract(spark, args.sources, args.lake)


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return transform_lake(spark, args.lake)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_lake(spark, args.lake, args.strict)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = DatabaseSettings.configured(spark)
    if not settings:
        raise SettingsError(f"Set {URL_SETTING} to the database to publish to.")
    return publish_warehouse(spark, args.lake, settings)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    open_warehouse(spark, args.lake)
    return spark.sql(args.query)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    entry_point = discover_entry_points().get(args.name)
    if not entry_point:
        raise SettingsError(
            f"There is no job or report {args.name!r}; 'forecourt list' names them all."
        )
    options = {
        name: value
        for name in ("output", "state", "suppliers")
        if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(entry_point).parameters.keys():
        raise SettingsError(f"{args.name} takes no {name}.")
    return entry_point(spark, args.folder, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.set_defaults(mode=None, date_format=None, verify_ids=False)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and reports")

    def add_command(
        name: str, handler: Callable, summary: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "extract, transform and load; continues a stopped run",
        "sources",
        "lake",
    )
    refresh.add_argument("--layer", choices=LAYERS, help="run this layer only")
    refresh.add_argument(
        "--gate",
        action="store_true",
        help="stop before the load if a release check fails",
    )
    extract = add_command(
        "extract",
        _extract,
        "clean the sources into a lake's interim folders",
        "sources",
        "lake",
    )
    add_command(
        "transform",
        _transform,
        "build dimensions and facts from a lake's interim folders",
        "lake",
    )
    load = add_command(
        "load", _load, "load the warehouse from a lake's processed folders", "lake"
    )
    for subparser in (refresh, load):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail if any row breaks a rule of the warehouse",
        )
    add_command(
        "publish",
        _publish,
        "copy a lake's warehouse to the configured database",
        "lake",
    )
    add_command("sql", _sql, "query a lake's warehouse tables by name", "lake", "query")
    run = add_command(
        "run",
        _run,
        "run one job or report on a folder of sources or on a lake",
        "name",
        "folder",
    )
    run.add_argument("--output", help="where a job keeps its tables")
    run.add_argument("--state", help="the state that a map shows")
    run.add_argument(
        "--supplier",
        dest="suppliers",
        action="append",
        help="a supplier that a map shows; repeatable",
    )
    for subparser in (refresh, extract, run):
        subparser.add_argument(
            "--mode",
            choices=MODES,
            help="raw Parquet tables or landed files; by default, what is there",
        )
        subparser.add_argument(
            "--date-format",
            action="append",
            help="pattern of snapshot days; repeat to try several",
        )
        subparser.add_argument(
            "--verify-ids",
            action="store_true",
            help="take ids with wrong check digits as invalid",
        )
    return parser


def _get_source_settings(args: argparse.Namespace) -> dict[str, str]:
    """Convert source read options to session settings, so they apply to every job and report."""
    settings = {
        MODE_SETTING: args.mode,
        DATE_FORMATS_SETTING: ";".join(args.date_format or ()),
        VERIFY_IDS_SETTING: "true" if args.verify_ids else None,
    }
    return {name: value for name, value in settings.items() if value}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, entry_point in discover_entry_points().items():
            print(f"{name:30}{inspect.getdoc(entry_point).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session()
    try:
        with session_settings(spark, _get_source_settings(args)):
            result = args.action(spark, args)
    except ForecourtError as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
