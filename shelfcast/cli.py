"""Command-line interface, run with `python -m shelfcast <command>` or `spark-submit`."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ForecastConfig
from shelfcast.errors import InputError
from shelfcast.functions.cells import DATE_FORMATS
from shelfcast.models.presets import LEARNER_NAMES, PRESETS, get_learner
from shelfcast.plans.forecast_job import run_forecast
from shelfcast.plans.ingest import ingest_folder
from shelfcast.plans.publish import (
    publish_latest_run,
    build_run_overview,
    compute_control_totals,
)
from shelfcast.plans.report import run_report
from shelfcast.plans.retrain import MONTHLY_REFRESH, retrain
from shelfcast.queries.catalog import all_queries
from shelfcast.queries.inputs import Inputs
from shelfcast.queries.streams import STREAM_JOBS
from shelfcast.session import get_session
from shelfcast.sources.run_folder import RunFolder

Command = Callable[[SparkSession, Namespace], DataFrame]

_PATH_ARG_HELP = {
    "sales": "a sales CSV file, a folder of them or a glob",
    "warehouse": "the folder with the Parquet tables of sales and archived runs",
    "run": "the output folder of a finished forecasting run",
    "inbox": "the folder in which new files land",
    "output": "the folder to write to",
}


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a model on a sales CSV, refit it and write the nine output tables."""
    run = run_forecast(
        spark,
        args.sales,
        args.output,
        validate_only=args.validate_only,
        **_settings_from_args(args),
    )
    return (
        run.read_table("validation_metrics")
        if args.validate_only
        else build_run_overview(run)
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report tables for a finished run and show its headline figures."""
    return run_report(spark, args.run, args.output)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on a warehouse's history and uploads, and replace the published run."""
    inputs = Inputs(spark, args.warehouse)
    config = ForecastConfig(**_settings_from_args(args))
    retrain(
        inputs.table("route_sales"), inputs.table("sales_feed"), args.output, config
    )
    return build_run_overview(RunFolder(spark, args.output))


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a warehouse's latest archived run as the nine output tables."""
    return compute_control_totals(
        publish_latest_run(spark, args.warehouse, args.output)
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of sales files into a clean table, and show the files refused."""
    return ingest_folder(
        spark, args.sales, args.output, args.date_formats
    ).refused_files


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a streaming job up to date with its inbox, once or at an interval."""
    job = STREAM_JOBS[args.job](Inputs(spark, args.warehouse), args.inbox, args.output)
    if args.every is None:
        job.catch_up()
    else:
        job.start(processingTime=args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a warehouse."""
    result = all_queries()[args.name](spark, args.warehouse)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _settings_from_args(args: Namespace) -> dict[str, object]:
    return {
        "learner": get_learner(args.learner, args.size),
        "holdout_months": args.holdout_months,
        "horizon": args.horizon,
        "leak_free": args.leak_free,
        "seed_all_months": args.seed_all_months,
        "date_formats": tuple(args.date_formats),
    }


def _add_date_formats_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-formats",
        nargs="+",
        choices=list(DATE_FORMATS),
        default=(),
        help="the spellings of sale dates; by default day-month-year with hyphens only",
    )


def _add_settings_args(parser: ArgumentParser, defaults: ForecastConfig) -> None:
    add = parser.add_argument
    add("--learner", choices=LEARNER_NAMES, default=defaults.learner.name)
    add(
        "--size",
        choices=list(PRESETS),
        default="full",
        help="size of the tree ensembles",
    )
    add(
        "--holdout-months",
        type=int,
        default=defaults.holdout_months,
        help="months to validate on",
    )
    add("--horizon", type=int, default=defaults.horizon, help="months to forecast")
    add(
        "--leak-free",
        action="store_true",
        help="keep the label out of the rolling means",
    )
    add(
        "--seed-all-months",
        action="store_true",
        help="start forecasts from all observed months",
    )
    _add_date_formats_arg(parser)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Forecast demand for perishable goods."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(command: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return subparser

    subparser = add_command(forecast, "sales", "output")
    subparser.add_argument(
        "--validate-only", action="store_true", help="stop before the refit"
    )
    _add_settings_args(subparser, ForecastConfig())

    add_command(report, "run", "output")
    _add_settings_args(add_command(refresh, "warehouse", "output"), MONTHLY_REFRESH)
    add_command(publish, "warehouse", "output")
    _add_date_formats_arg(add_command(ingest, "sales", "output"))

    subparser = add_command(follow, "warehouse", "inbox", "output")
    subparser.add_argument("--job", required=True, choices=list(STREAM_JOBS))
    subparser.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )

    subparser = add_command(query, "warehouse")
    subparser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 2 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.command(get_session(), args).show(truncate=False)
    except InputError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 2
    return 0
