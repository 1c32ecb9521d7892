"""Collect the metrics of a job's steps into a single report."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from fairweather.execution import run_concurrently
from fairweather.sources.tables import Table
from fairweather.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)

FILE_STATUSES = ("read", "rejected", "skipped")
REBUILD_BATCH_ID = -1


def side_by_side(warehouse: Warehouse, *steps: Callable[[], Report]) -> Report:
    """Run independent steps concurrently and merge their reports."""
    return {
        name: count
        for report in run_concurrently(warehouse.spark, *steps)
        for name, count in report.items()
    }


def store_outcomes(
    warehouse: Warehouse, table: Table, outcomes: DataFrame, statuses: Sequence[str]
) -> Report:
    """Write the outcome of every load or file, and report the row count per ``status``."""
    return _write_with_status_counts(warehouse.replace, table, outcomes, statuses)


def record_files(
    warehouse: Warehouse,
    table: Table,
    outcomes: DataFrame,
    batch_id: int = REBUILD_BATCH_ID,
) -> Report:
    """Record the bronze files processed into silver. A rebuild overwrites the table; a batch only its own partition."""
    write_fn = (
        warehouse.replace
        if batch_id == REBUILD_BATCH_ID
        else warehouse.replace_partitions
    )
    return _write_with_status_counts(
        write_fn, table, outcomes.withColumn("batch_id", lit(batch_id)), FILE_STATUSES
    )


def _write_with_status_counts(
    write_fn: Callable, table: Table, outcomes: DataFrame, statuses: Sequence[str]
) -> Report:
    observation = Observation()
    count_exprs = [
        count_if(col("status") == status).alias(status) for status in statuses
    ]
    report = write_fn(table, outcomes.observe(observation, *count_exprs))
    counts = observation.get if report[table.path] else dict.fromkeys(statuses, 0)
    log.info("%s: %s", table.path, counts)
    return report | {
        f"{table.path}: {status}": count for status, count in counts.items()
    }
