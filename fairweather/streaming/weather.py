"""Streaming weather jobs: one consumes landed documents and three consume hourly rows."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairweather.execution import (
    materialize,
    scale_shuffle_partitions,
    use_small_partitions,
)
from fairweather.operators import weather_days, weather_documents, weather_quality
from fairweather.operators.bronze import get_file_statuses
from fairweather.plans.reporting import record_files, side_by_side
from fairweather.plans.weather import WEATHER_FACTS, publish_facts
from fairweather.sources import tables
from fairweather.sources.inputs import BYTES_PER_BATCH
from fairweather.sources.upserts import make_dedup_merge, upsert
from fairweather.sources.warehouse import Report, Warehouse
from fairweather.streaming.batches import (
    process_available_batches,
    process_new_documents,
    republish_if_stale,
    union_unapplied_increments,
)


def refresh_from_documents(
    warehouse: Warehouse, as_of: date, bytes_per_batch: int = BYTES_PER_BATCH
) -> Report:
    """Upsert documents that landed since the last refresh or rebuild into silver, then republish both fact tables.

    Publishing is skipped if neither silver nor ``as_of`` has changed since this job last published the facts.
    """

    def upsert_days(daily_df: DataFrame) -> Report:
        keep_latest_load = make_dedup_merge(weather_days.last_load_wins)
        return upsert(
            warehouse,
            tables.SILVER_WEATHER,
            daily_df,
            keep_latest_load,
            scope=["city", "month"],
        ).report

    def process_batch(documents: DataFrame, batch_id: int) -> Report:
        parsed = materialize(weather_documents.digest(documents))
        file_statuses = get_file_statuses(
            documents, weather_documents.extract_rejections(parsed)
        )
        return side_by_side(
            warehouse,
            partial(
                record_files, warehouse, tables.WEATHER_FILES, file_statuses, batch_id
            ),
            partial(
                upsert_days,
                weather_days.to_silver_schema(
                    weather_documents.extract_accepted_days(parsed)
                ),
            ),
        )

    report = process_new_documents(
        warehouse,
        warehouse.weather_documents,
        tables.WEATHER_FILES,
        process_batch,
        bytes_per_batch,
    )
    publish = partial(publish_facts, warehouse, as_of)
    return report | republish_if_stale(
        warehouse, tables.SILVER_WEATHER, WEATHER_FACTS, publish, as_of.isoformat()
    )


def maintain_days(warehouse: Warehouse, arriving_hours: DataFrame) -> Report:
    """Aggregate a stream of hourly rows into one row per city and date, even when a day spans several batches.

    Only the latest load's totals are stored, since a superseded load can never become the latest for that day again.
    """

    def process_batch(hourly_df: DataFrame, batch_id: int) -> Report:
        def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = union_unapplied_increments(
                stored, incoming, weather_days.DAY_KEY, batch_id
            )
            return weather_days.last_load_wins(
                weather_days.merge_partial_days(combined, _max_batch_id())
            )

        daily_df = materialize(weather_days.aggregate_partial_days(hourly_df))
        return upsert(
            warehouse, tables.RUNNING_DAYS, daily_df, merge_totals, scope=["city"]
        ).report

    return process_available_batches(
        warehouse, "running_days", arriving_hours.drop("loaded_at"), process_batch
    )


def maintain_latest_hours(warehouse: Warehouse, arriving_hours: DataFrame) -> Report:
    """Upsert the latest revision for each city and hour from a stream of hourly rows.

    Partitions are kept small because rows are not aggregated to days and each task sorts all the incoming and stored
    rows it reads.
    """

    def process_batch(hourly_df: DataFrame, _batch_id: int) -> Report:
        keep_latest_revision = make_dedup_merge(weather_days.latest_hours)
        with scale_shuffle_partitions(warehouse.spark, hourly_df):
            return upsert(
                warehouse,
                tables.LATEST_HOURS,
                hourly_df,
                keep_latest_revision,
                scope=["city"],
            ).report

    with use_small_partitions(warehouse.spark):
        return process_available_batches(
            warehouse, "latest_hours", arriving_hours, process_batch
        )


def monitor_loads(warehouse: Warehouse, arriving_hours: DataFrame) -> Report:
    """Update daily arrival metrics. Per-load totals are also stored so that load counts are exact."""
    load_keys = ["load_date", "city", "source_file"]

    def process_batch(hourly_df: DataFrame, batch_id: int) -> Report:
        def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = union_unapplied_increments(stored, incoming, load_keys, batch_id)
            return weather_quality.aggregate_arrivals(
                combined, load_keys, _max_batch_id()
            )

        load_arrivals = materialize(weather_quality.arrivals_per_load(hourly_df))
        result = upsert(
            warehouse,
            tables.LOAD_ARRIVALS,
            load_arrivals,
            merge_totals,
            scope=["load_date"],
        )
        daily_arrivals = weather_quality.arrivals_per_day(
            warehouse.read(tables.LOAD_ARRIVALS, result.touched)
        )
        return result.report | warehouse.replace_partitions(
            tables.DAILY_ARRIVALS, daily_arrivals
        )

    return process_available_batches(
        warehouse,
        "load_monitor",
        arriving_hours.select("city", "source_file", "ts", "loaded_at"),
        process_batch,
    )


def _max_batch_id() -> Column:
    return F.max("batch_id").alias("batch_id")
