"""Build and maintain a warehouse of city weather and attractions.

Every job prints a one-line JSON summary and can be rerun after an interruption.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators.catalogue import parse_catalogue_files
from fairweather.plans import activities, audit, cities, star_schema, weather
from fairweather.queries.registry import discover_queries
from fairweather.session import build_session
from fairweather.sources import inputs
from fairweather.sources.files import read_files
from fairweather.sources.upserts import UpsertResult
from fairweather.sources.warehouse import Warehouse
from fairweather.streaming import activities as activity_streams
from fairweather.streaming import star_schema as star_streams
from fairweather.streaming import weather as weather_streams

# Each job's CLI options come from its function signature, and its help text from the docstring.
JOBS = {
    "first-run": star_schema.first_run,
    "rebuild": star_schema.rebuild,
    "load-cities": cities.load_bronze,
    "store-catalogue": cities.store_catalogue,
    "revise-catalogue": cities.revise_catalogue,
    "select-cities": cities.select_cities,
    "publish-dimension": cities.publish_dimension,
    "refresh-dimension": cities.refresh_dimension,
    "store-city-versions": cities.store_versions,
    "backfill-weather": weather.backfill,
    "load-last-month": weather.load_previous_month,
    "serve-requests": weather.serve_requests,
    "monthly-run": weather.monthly_run,
    "catch-up": weather.catch_up,
    "rebuild-weather": weather.rebuild,
    "silver-from-hours": weather.build_silver_from_hours,
    "publish-weather": weather.publish_facts,
    "merge-loads": weather.merge_loads,
    "load-units": weather.load_units,
    "quarantine": weather.quarantine,
    "load-activities": activities.land,
    "rebuild-activities": activities.rebuild,
    "publish-all-cities": activities.publish_for_catalogue,
    "publish-landmarks": activities.publish_landmarks,
    "refresh-weather": weather_streams.refresh_from_documents,
    "refresh-attractions": activity_streams.refresh_attractions,
    "refresh": star_streams.refresh,
    "maintain-days": weather_streams.maintain_days,
    "maintain-latest-hours": weather_streams.maintain_latest_hours,
    "monitor-loads": weather_streams.monitor_loads,
    "reconcile": audit.reconcile,
    "profile": audit.profile,
}


def _read_catalogue_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return parse_catalogue_files(read_files(spark, path))


# Maps each DataFrame parameter to its reader function and help text.
SOURCES = {
    "catalogue": (
        inputs.read_catalogue,
        "all cities: Parquet, or CSV if the path ends in .csv",
    ),
    "deliveries": (
        _read_catalogue_deliveries,
        "a folder of CSV files with catalogue records",
    ),
    "gazetteer": (
        partial(inputs.read_as, "gazetteer"),
        "the places that names resolve to, as Parquet",
    ),
    "hourly": (partial(inputs.read_as, "weather_hourly"), "hourly weather, as Parquet"),
    "arriving_hours": (
        inputs.stream_hours,
        "the folder in which Parquet files of hourly weather arrive",
    ),
    "places": (partial(inputs.read_as, "poi_places"), "points of interest, as Parquet"),
    "requests": (
        partial(inputs.read_as, "load_requests"),
        "requested weather loads, as Parquet",
    ),
}

_TYPE_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}
_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fairweather").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession()
        or build_session(f"fairweather {options.command}"),
        options,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one ``query`` subcommand per query."""
    parser = argparse.ArgumentParser(prog="fairweather", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job, _run_job)
        command.add_argument(
            "--warehouse",
            required=True,
            metavar="PATH",
            help="the root folder of the warehouse",
        )
        command.add_argument(
            "--pack-documents",
            action="store_true",
            help="land documents in Parquet, not as files",
        )
        command.add_argument(
            "--key-buckets",
            type=int,
            help="how finely a new warehouse divides tables for upserts",
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, function in discover_queries().items():
        command = _add_command(query_subparsers, name, function, _run_query)
        command.add_argument(
            "--data-dir",
            required=True,
            metavar="PATH",
            help="the folder of input tables",
        )
        _add_output_argument(command)

    sql_parser = subparsers.add_parser(
        "sql", help="Run Spark SQL over the six published tables."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--warehouse",
        required=True,
        metavar="PATH",
        help="the root folder of the warehouse",
    )
    sql_parser.set_defaults(run=_run_sql)
    _add_output_argument(sql_parser)
    return parser


def _add_command(
    subparsers: Any, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(run=partial(handler, function))
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.name in SOURCES:
            command.add_argument(
                flag, required=True, metavar="PATH", help=SOURCES[parameter.name][1]
            )
        elif parameter.default is parameter.empty:
            command.add_argument(
                flag, required=True, type=_TYPE_PARSERS[parameter.annotation]
            )
        else:
            type_parser = _TYPE_PARSERS[parameter.annotation]
            command.add_argument(
                flag,
                default=parameter.default,
                type=type_parser,
                help="default: %(default)s",
            )
    return command


def _add_output_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for all rows as Parquet; else some are shown",
    )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p
        for p in parameters
        if p.name != "data_dir" and (p.name in SOURCES or p.annotation in _TYPE_PARSERS)
    ]


def _resolve_arguments(
    function: Callable, spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    cli_args = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(function)
    }
    return {
        name: SOURCES[name][0](spark, value) if name in SOURCES else value
        for name, value in cli_args.items()
    }


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    layout_options = {
        "pack_documents": options.pack_documents,
        "key_buckets": options.key_buckets,
    }
    warehouse = Warehouse(spark, options.warehouse, **layout_options)
    result = job(warehouse, **_resolve_arguments(job, spark, options))
    print(json.dumps(result.report if isinstance(result, UpsertResult) else result))


def _run_query(
    query: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    _write_or_show(
        query(spark, options.data_dir, **_resolve_arguments(query, spark, options)),
        options.output,
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    star_schema.register_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=40)
