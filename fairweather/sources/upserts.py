"""Upserts into partitioned Parquet tables, which do not support ``MERGE``.

Only the partitions that the incoming rows belong to are read and rewritten, once each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    struct,
    xxhash64,
)

from fairweather.execution import materialize_with_metric, empty_dataframe
from fairweather.operators.joins import BYTES_PER_VALUE, choose_join_strategy
from fairweather.sources.tables import Table
from fairweather.sources.warehouse import Report, Warehouse

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert. ``touched`` is a ``Warehouse.read`` filter that selects the rewritten partitions."""

    touched: Column
    report: Report


def upsert(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    merge_fn: MergeFn,
    scope: Sequence[str],
) -> UpsertResult:
    """Replace the stored rows affected by ``incoming`` with ``merge_fn(affected, incoming)``.

    An incoming row can affect stored rows with the same partition and ``scope`` column values. ``merge_fn`` must
    pass other rows through unchanged and must be idempotent. ``incoming`` is evaluated twice, so materialize it
    if it is expensive to compute.
    """
    warehouse.finish_swap(table)

    partition_exprs = warehouse.folders(table)
    scope_hash = xxhash64(*partition_exprs.values(), *scope)
    scopes, (partitions, scope_count) = materialize_with_metric(
        incoming.select(
            concat_ws("/", *partition_exprs.values()).alias("_partition"),
            scope_hash.alias("_scope"),
        ).distinct(),
        struct(collect_set("_partition"), count("*")),
    )
    partition_filter = concat_ws("/", *partition_exprs).isin(list(partitions))

    if not (partitions and warehouse.has(table)):
        merged = merge_fn(
            empty_dataframe(warehouse.spark, warehouse.schema(table)), incoming
        )
        return UpsertResult(
            partition_filter, warehouse.replace_partitions(table, merged)
        )

    affected = warehouse.read(table, partition_filter)
    unaffected = None
    if choose_join_strategy(scope_count * BYTES_PER_VALUE) == "broadcast":
        # Broadcast the scope hashes so a small batch shuffles only the matching stored rows, regardless of table size.
        scopes = broadcast(scopes.select("_scope"))
        in_scope = scope_hash == col("_scope")
        unaffected = _mark_unchanged(affected.join(scopes, in_scope, "left_anti"))
        affected = affected.join(scopes, in_scope, "left_semi")

    return UpsertResult(
        partition_filter,
        warehouse.replace_partitions(table, merge_fn(affected, incoming), unaffected),
    )


def make_dedup_merge(dedup_fn: Callable[[DataFrame], DataFrame]) -> MergeFn:
    """Return a merge function that applies ``dedup_fn`` to the union of stored and incoming rows."""
    return lambda stored, incoming: dedup_fn(stored.unionByName(incoming))


def read_changes(
    warehouse: Warehouse, table: Table, last_upsert: UpsertResult
) -> DataFrame:
    """Read a full table, with its ``change`` column showing how ``last_upsert`` affected each row."""
    return warehouse.read(table, last_upsert.touched).unionByName(
        _mark_unchanged(warehouse.read(table, ~last_upsert.touched))
    )


def _mark_unchanged(df: DataFrame) -> DataFrame:
    return df.withColumn("change", lit("kept")) if "change" in df.columns else df
