"""Helpers for running a stream over all available data and applying each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, lit

from fairweather.execution import empty_dataframe, small_file_defaults
from fairweather.plans.reporting import REBUILD_BATCH_ID
from fairweather.sources.documents import DocumentStore
from fairweather.sources.tables import Table
from fairweather.sources.warehouse import Report, Warehouse

BatchHandler = Callable[[DataFrame, int], Report]


def process_available_batches(
    warehouse: Warehouse, name: str, stream: DataFrame, on_batch: BatchHandler
) -> Report:
    """Call ``on_batch`` for every available micro-batch and return the sum of its reports.

    An interrupted batch is replayed with the same ID and rows, so ``on_batch`` must be idempotent.
    """
    totals = {"batches": 0}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for metric, count in (on_batch(batch, batch_id) | {"batches": 1}).items():
            totals[metric] = totals.get(metric, 0) + count

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    with small_file_defaults(warehouse.spark):
        writer.start(
            checkpointLocation=warehouse.state_path(f"streams/{name}")
        ).awaitTermination()
    return totals


def process_new_documents(
    warehouse: Warehouse,
    store: DocumentStore,
    file_log: Table,
    on_batch: BatchHandler,
    bytes_per_batch: int,
) -> Report:
    """Process the store's new documents, skipping those that the last rebuild recorded in ``file_log``."""
    warehouse.finish_swap(file_log)
    log_exists = warehouse.has(file_log)
    rebuild_files = empty_dataframe(warehouse.spark, file_log.schema)
    if log_exists:
        rebuild_files = warehouse.read(file_log, col("batch") == REBUILD_BATCH_ID)

    def process_batch(documents: DataFrame, batch_id: int) -> Report:
        return on_batch(
            (
                documents.join(rebuild_files, "object_key", "left_anti")
                if log_exists
                else documents
            ),
            batch_id,
        )

    return process_available_batches(
        warehouse,
        file_log.name,
        store.stream(bytes_per_batch, rebuild_files.select("object_key")),
        process_batch,
    )


def republish_if_stale(
    warehouse: Warehouse,
    source: Table,
    facts: Sequence[Table],
    publish: Callable[[], Report],
    settings: str = "",
) -> Report:
    """Call ``publish`` unless the settings and table versions are unchanged since it last ran."""

    def get_fingerprint() -> str:
        return " ".join([settings, *map(warehouse.version, (source, *facts))])

    for table in facts:
        warehouse.finish_swap(table)
    publish_marker = warehouse.marker(f"published/{source.name}")
    if not warehouse.has(source) or publish_marker.read() == get_fingerprint():
        return {}
    report = publish()
    publish_marker.write(get_fingerprint())
    return report


def union_unapplied_increments(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Union the stored running totals with the incoming rows that have not been applied to them yet.

    Each total stores the ``batch_id`` that last updated it, which distinguishes a replayed batch from a new one.
    """
    combined = stored.withColumn("_is_stored", lit(True)).unionByName(
        incoming.withColumns({"batch_id": lit(batch_id), "_is_stored": lit(False)})
    )
    is_applied = bool_or(col("_is_stored") & (col("batch_id") == batch_id)).over(
        Window.partitionBy(*keys)
    )
    return (
        combined.withColumn("_counts", col("_is_stored") | ~is_applied)
        .filter("_counts")
        .select(*stored.columns)
    )
