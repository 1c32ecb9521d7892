"""Audit jobs that reconcile and profile stored data. They write only report tables."""

import logging

from fairweather.execution import use_small_partitions
from fairweather.operators import activity_documents, profiling, weather_documents
from fairweather.operators.bronze import reconcile_row_counts
from fairweather.operators.ranking import top_n_rows
from fairweather.plans.reporting import store_outcomes
from fairweather.sources import tables
from fairweather.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)


def reconcile(warehouse: Warehouse) -> Report:
    """Re-read all of bronze and report each file whose expected row count differs from its row count in silver."""
    expected_counts = weather_documents.reconcile_files(
        warehouse.weather_documents.read()
    ).unionByName(
        activity_documents.count_expected_rows(warehouse.activity_documents.read())
    )
    weather, activities = (
        warehouse.read(table)
        for table in (tables.SILVER_WEATHER, tables.SILVER_ACTIVITIES)
    )
    reconciliation = reconcile_row_counts(
        expected_counts,
        weather.select("source_file").union(activities.select("source_file")),
    )
    return store_outcomes(
        warehouse, tables.RECONCILIATION, reconciliation, ("agrees", "differs")
    )


def profile(warehouse: Warehouse, table_paths: str, preview_rows: int = 5) -> Report:
    """Describe every column of some stored tables, such as ``silver/cities,gold/dim_city``, and show a few rows."""
    dfs_by_path = {
        path: warehouse.read(tables.get_table_by_path(path))
        for path in table_paths.split(",")
    }
    for path, df in dfs_by_path.items():
        # Coalesce so that a single task stops once it has enough rows. Otherwise every file in the table is opened.
        for row in top_n_rows(df.coalesce(1), n=preview_rows).collect():
            log.info("%s: %s", path, row.asDict())
    # Each task counts the values of all columns at once, so keep the number of files per partition low.
    with use_small_partitions(warehouse.spark):
        return warehouse.replace(
            tables.TABLE_PROFILES,
            profiling.describe_columns(dfs_by_path, identifiers=["city_id"]),
        )
