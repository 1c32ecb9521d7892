"""Weather jobs: land raw documents, aggregate them into the daily silver table and publish both fact tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from fairweather.execution import materialize
from fairweather.functions.keys import file_name_from_key
from fairweather.operators import (
    weather_days,
    weather_documents,
    weather_facts,
    weather_loads,
)
from fairweather.operators.bronze import get_file_statuses
from fairweather.operators.geocoding import resolve_places_by_slug
from fairweather.operators.joins import lookup_join
from fairweather.plans.reporting import record_files, side_by_side, store_outcomes
from fairweather.sources import tables
from fairweather.sources.tables import Table
from fairweather.sources.upserts import UpsertResult, upsert
from fairweather.sources.warehouse import Report, Warehouse

LOAD_STATUSES = ("already_landed", "unresolved", "no_data", "unstorable", "landed")
WEATHER_FACTS = (tables.MONTHLY_FACT, tables.SEASONAL_FACT)

_FACT_BUILDERS = {
    tables.MONTHLY_FACT.path: weather_facts.monthly_fact,
    tables.SEASONAL_FACT.path: weather_facts.seasonal_fact,
}


def land(
    warehouse: Warehouse,
    loads: DataFrame,
    gazetteer: DataFrame,
    hourly: DataFrame,
    outcomes_table: Table,
) -> Report:
    """Land one document per planned load, skipping existing documents, unresolved cities and loads without data.

    A skipped load does not block the others. The status of every load is written to ``outcomes_table``.
    """
    places = resolve_places_by_slug(gazetteer).select(
        col("slug").alias("city"), "latitude", "longitude"
    )
    is_resolved = col("latitude").isNotNull()

    def fetch_documents(missing_loads: DataFrame) -> DataFrame:
        # Assembly sorts all hourly rows in a task, so repartition them first and replace the long key with a numeric ID.
        resolved_loads = materialize(
            missing_loads.filter(is_resolved).withColumn(
                "load_id", monotonically_increasing_id()
            )
        )
        hourly_rows = weather_loads.extract_periods(
            hourly, resolved_loads, "load_id", dealt=True
        )
        return weather_documents.assemble(hourly_rows, resolved_loads, "load_id")

    landing_results = warehouse.weather_documents.land(
        lookup_join(loads, places, ["city"], "left"), fetch_documents
    )
    outcomes = landing_results.withColumns(
        {
            "status": coalesce(
                "outcome", when(is_resolved, "no_data").otherwise("unresolved")
            ),
            "file_name": when(col("outcome") == "landed", file_name_from_key()),
            "hours": zeroifnull("hours"),
        }
    )
    return store_outcomes(warehouse, outcomes_table, outcomes, LOAD_STATUSES)


def backfill(
    warehouse: Warehouse,
    gazetteer: DataFrame,
    hourly: DataFrame,
    start: date,
    end: date,
) -> Report:
    """Land historical weather for the selected cities. This is a separate job so that routine runs do not repeat it."""
    loads = weather_loads.plan_backfill(
        warehouse.read(tables.SILVER_CITIES), start, end
    )
    return land(warehouse, loads, gazetteer, hourly, tables.BACKFILL_OUTCOMES)


def load_previous_month(
    warehouse: Warehouse, gazetteer: DataFrame, hourly: DataFrame, run_date: date
) -> Report:
    """Land the last complete month before ``run_date`` for the selected cities."""
    loads = weather_loads.plan_previous_month(
        warehouse.read(tables.SILVER_CITIES), run_date
    )
    return land(warehouse, loads, gazetteer, hourly, tables.MONTHLY_LOAD_OUTCOMES)


def serve_requests(
    warehouse: Warehouse, requests: DataFrame, gazetteer: DataFrame, hourly: DataFrame
) -> Report:
    """Deduplicate the requested loads and land each one once."""
    loads = weather_loads.plan_requests(requests).drop("request_id").distinct()
    return land(warehouse, loads, gazetteer, hourly, tables.REQUESTED_LOAD_OUTCOMES)


def load_units(warehouse: Warehouse) -> Report:
    """Write the reference table of measurement units declared in the documents."""
    return warehouse.replace(
        tables.WEATHER_UNITS,
        weather_documents.extract_declared_units(warehouse.weather_documents.read()),
    )


def quarantine(warehouse: Warehouse) -> Report:
    """Copy documents that fail silver validation to the quarantine table, along with the rejection reason."""
    return warehouse.replace(
        tables.QUARANTINED_WEATHER,
        weather_documents.rejected(warehouse.weather_documents.read()),
    )


def build_silver(warehouse: Warehouse, *next_steps: Callable[[], Report]) -> Report:
    """Rebuild the daily silver table from all bronze documents and report skipped or rejected files.

    Refreshes rely on that report, so it is written after the silver table, concurrently with ``next_steps``.
    """
    documents = warehouse.weather_documents.read()
    parsed_documents = materialize(weather_documents.digest(documents))
    daily = weather_days.silver_days(
        weather_documents.extract_accepted_days(parsed_documents)
    )
    file_statuses = get_file_statuses(
        documents, weather_documents.extract_rejections(parsed_documents)
    )
    write_file_statuses = partial(
        record_files, warehouse, tables.WEATHER_FILES, file_statuses
    )
    return warehouse.replace(tables.SILVER_WEATHER, daily) | side_by_side(
        warehouse, write_file_statuses, *next_steps
    )


def build_silver_from_hours(warehouse: Warehouse, hourly: DataFrame) -> Report:
    """Rebuild the daily silver table directly from hourly rows, for sources that do not provide documents."""
    return warehouse.replace(
        tables.SILVER_WEATHER, weather_days.aggregate_daily_weather(hourly)
    )


def publish_facts(
    warehouse: Warehouse,
    as_of: date,
    facts: Sequence[Table] = WEATHER_FACTS,
    years: int = weather_facts.TRAILING_YEARS,
    daily_table: str = tables.SILVER_WEATHER.path,
) -> Report:
    """Rebuild the weather fact tables from any stored daily table. Only gold is limited to the trailing ``years``."""
    daily = weather_days.to_silver_schema(
        warehouse.read(
            tables.get_table_by_path(daily_table), col("year") >= as_of.year - years
        )
    )
    return side_by_side(
        warehouse,
        *[
            partial(
                warehouse.replace, fact, _FACT_BUILDERS[fact.path](daily, as_of, years)
            )
            for fact in facts
        ]
    )


def rebuild(warehouse: Warehouse, as_of: date) -> Report:
    """Reprocess all weather documents into silver and both fact tables."""
    return build_silver(warehouse, partial(publish_facts, warehouse, as_of))


def monthly_run(
    warehouse: Warehouse, gazetteer: DataFrame, hourly: DataFrame, run_date: date
) -> Report:
    """Run the monthly job: land the previous month, then rebuild. If a stage fails, later stages do not run."""
    return load_previous_month(warehouse, gazetteer, hourly, run_date) | rebuild(
        warehouse, run_date
    )


def catch_up(
    warehouse: Warehouse,
    gazetteer: DataFrame,
    hourly: DataFrame,
    start: date,
    end: date,
    as_of: date,
) -> Report:
    """Backfill each date gap in silver for the selected cities, rebuild, and report what was filled."""

    def read_existing_dates() -> DataFrame:
        return warehouse.read(
            tables.SILVER_WEATHER, col("year").between(start.year, end.year)
        ).select("city", "date")

    warehouse.finish_swap(tables.SILVER_WEATHER)
    report = {} if warehouse.has(tables.SILVER_WEATHER) else build_silver(warehouse)
    gaps = materialize(
        weather_loads.plan_gap_backfills(
            warehouse.read(tables.SILVER_CITIES), read_existing_dates(), start, end
        )
    )
    report |= land(
        warehouse, gaps, gazetteer, hourly, tables.CATCH_UP_OUTCOMES
    ) | rebuild(warehouse, as_of)
    outcomes = warehouse.read(tables.CATCH_UP_OUTCOMES).select(
        "object_key", "status", "hours"
    )
    filled_gaps = weather_loads.count_filled_days(gaps, read_existing_dates()).join(
        outcomes, "object_key"
    )
    return report | warehouse.replace(tables.FILLED_GAPS, filled_gaps)


def store_latest_days(warehouse: Warehouse, daily_with_load_time: DataFrame) -> Report:
    """Overwrite ``LATEST_DAYS`` with the latest ``aggregate_daily_with_load_time`` row for each city and date."""
    latest_daily = weather_days.deduplicate_by_load_time(daily_with_load_time)
    return warehouse.replace(
        tables.LATEST_DAYS, latest_daily.withColumn("change", lit("inserted"))
    )


def upsert_latest_days(
    warehouse: Warehouse, daily_with_load_time: DataFrame
) -> UpsertResult:
    """Upsert additional loads into ``LATEST_DAYS``, rewriting only the affected years and buckets."""
    latest_daily = materialize(
        weather_days.deduplicate_by_load_time(daily_with_load_time)
    )
    return upsert(
        warehouse,
        tables.LATEST_DAYS,
        latest_daily,
        weather_days.merge_newest_days,
        scope=["city"],
    )


def merge_loads(warehouse: Warehouse, hourly: DataFrame) -> UpsertResult:
    """Aggregate hourly rows from complete loads and upsert them into ``LATEST_DAYS``, keeping each day's latest load."""
    return upsert_latest_days(
        warehouse, weather_days.aggregate_daily_with_load_time(hourly)
    )
