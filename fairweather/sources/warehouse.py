"""Warehouse storage: a root directory containing raw documents and the tables built from them.

Every write goes to a staging directory and is swapped in by rename once complete, so a failed write leaves the
existing data intact. Replaced data is moved under ``history``, from where it can be restored.
"""

import json
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from fairweather.execution import small_file_defaults
from fairweather.functions.keys import ACTIVITIES_SOURCE, WEATHER_SOURCE
from fairweather.operators.ranking import to_sort_columns
from fairweather.schemas import BIGINT
from fairweather.sources import filesystem
from fairweather.sources.csv_files import read_csv, write_csv
from fairweather.sources.documents import DocumentStore
from fairweather.sources.tables import Table

log = logging.getLogger(__name__)

# Job metrics: rows written per table path and load counts per outcome.
Report = dict[str, int]

KEY_BUCKETS = 8

_WHOLE_TABLE = "table"
_PARTITIONS = "partitions"
_DONE = "done"


class IncompleteTableError(RuntimeError):
    """Raised when a table may be missing rows, which would silently make downstream results incomplete."""


@dataclass
class Warehouse:
    """Reads and writes tables under ``root``, which can be any path that Spark can write to.

    See ``DocumentStore`` for archives and document packing.

    Upserted tables are hash-partitioned into ``key_buckets`` buckets, and an upsert rewrites only the affected ones.
    The bucket count is fixed when the first such table is written. Concurrent writes to a table are not supported.
    """

    spark: SparkSession
    root: str
    weather_archives: Sequence[str] = ()
    activity_archives: Sequence[str] = ()
    pack_documents: bool = False
    key_buckets: int | None = None

    @cached_property
    def weather_documents(self) -> DocumentStore:
        return DocumentStore(
            self.spark,
            self.root,
            WEATHER_SOURCE,
            self.weather_archives,
            self.pack_documents,
        )

    @cached_property
    def activity_documents(self) -> DocumentStore:
        return DocumentStore(
            self.spark,
            self.root,
            ACTIVITIES_SOURCE,
            self.activity_archives,
            self.pack_documents,
        )

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.path}"

    def state_path(self, name: str) -> str:
        """Return the path for state that a job needs to resume, such as a checkpoint."""
        return f"{self.root}/state/{name}"

    def marker(self, name: str) -> filesystem.MarkerFile:
        return filesystem.MarkerFile(self.spark, self.state_path(name))

    def version(self, table: Table) -> str:
        """Return the table's version ID, which changes on every write and is empty before the first."""
        return self._last_swap(table).read().partition(" ")[2]

    def has(self, table: Table) -> bool:
        """Return whether the table exists or a job has started publishing it."""
        return filesystem.exists(self.spark, self.path(table)) or bool(
            self.version(table)
        )

    def schema(self, table: Table) -> StructType:
        """Return the declared schema, plus any stored extra columns if the table allows them."""
        schema_json = (
            table.keeps_extra_columns and self._schema_file(self.path(table)).read()
        )
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else table.schema
        )

    def folders(self, table: Table) -> dict[str, Column]:
        """Map each partition column name to the expression that computes it."""
        partition_exprs = (
            {table.partitioning.column: expr(table.partitioning.expression)}
            if table.partitioning
            else {}
        )
        if table.bucket_by:
            partition_exprs["bucket"] = pmod(
                xxhash64(table.bucket_by), self._bucket_count
            )
        return partition_exprs

    def read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally limited to partitions matching ``partition_filter``."""
        if self._last_swap(table).read().startswith((_WHOLE_TABLE, _PARTITIONS)):
            raise IncompleteTableError(
                f"The job that writes {table.path} has not finished. Wait or run it again."
            )
        if table.csv:
            return read_csv(self.spark, self.path(table), table.schema)
        schema = StructType(
            [
                *self.schema(table),
                *[StructField(column, BIGINT) for column in table.levels],
            ]
        )
        with small_file_defaults(self.spark):
            df = self.spark.read.schema(schema).parquet(self.path(table))
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            *table.levels
        )

    def replace(self, table: Table, df: DataFrame) -> Report:
        """Overwrite the whole table. Rows are counted during the write."""
        extra_fields = [
            field
            for field in df.schema
            if table.keeps_extra_columns and field.name not in table.columns
        ]
        if conflicts := {field.name.lower() for field in extra_fields} & set(
            table.levels
        ):
            raise ValueError(
                f"{table.path} needs the name {conflicts.pop()} for its folders. Rename that column."
            )
        return self._publish(
            table,
            self._arranged(table, df.to(StructType([*table.schema, *extra_fields]))),
            _WHOLE_TABLE,
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> Report:
        """Overwrite the partitions present in ``df`` and leave the others untouched.

        ``unchanged_df`` holds additional rows read directly from those partitions. They are already grouped by
        partition, so they are written without a shuffle.
        """
        output_df = self._arranged(table, df.to(self.schema(table)), unchanged_df)
        return self._publish(
            table, output_df, _PARTITIONS if self.has(table) else _WHOLE_TABLE
        )

    def finish_swap(self, table: Table) -> None:
        """Move the last fully staged write into place, resuming the swap if it was interrupted."""
        swap_mode, _, version = self._last_swap(table).read().partition(" ")
        if swap_mode not in (_WHOLE_TABLE, _PARTITIONS):
            return
        staging_dir = self._staging(version)
        history_dir = f"{self.root}/history/{table.path}/{version}"
        for subdir in filesystem.list_subfolders(
            self.spark,
            staging_dir,
            len(table.levels) if swap_mode == _PARTITIONS else 0,
        ):
            if filesystem.exists(self.spark, self.path(table) + subdir):
                filesystem.move(
                    self.spark, self.path(table) + subdir, history_dir + subdir
                )
            filesystem.move(self.spark, staging_dir + subdir, self.path(table) + subdir)
        self._last_swap(table).write(f"{_DONE} {version}")

    @cached_property
    def _bucket_count(self) -> int:
        stored_count = int(
            self.marker("key_buckets").write_once(str(self.key_buckets or KEY_BUCKETS))
        )
        if self.key_buckets not in (None, stored_count):
            raise ValueError(
                f"The tables of this warehouse have {stored_count} key buckets, not {self.key_buckets}."
            )
        return stored_count

    def _last_swap(self, table: Table) -> filesystem.MarkerFile:
        """Return the marker file holding the swap state (pending swap mode, or done) and the table version."""
        return self.marker(f"swaps/{table.path.replace('/', '.')}")

    def _staging(self, version: str) -> str:
        return self.state_path(f"staging/{version}")

    def _schema_file(self, directory: str) -> filesystem.MarkerFile:
        return filesystem.MarkerFile(self.spark, f"{directory}/_schema.json")

    def _publish(self, table: Table, df: DataFrame, swap_mode: str) -> Report:
        self.finish_swap(table)
        version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
        observation = Observation()
        df = df.observe(observation, count(lit(1)).alias("rows"))
        with small_file_defaults(df.sparkSession):
            if table.csv:
                write_csv(df, self._staging(version))
            else:
                df.write.parquet(self._staging(version), partitionBy=table.levels)
        if table.keeps_extra_columns:
            self._schema_file(self._staging(version)).write(
                df.drop(*table.levels).schema.toNullable().json()
            )
        self._last_swap(table).write(f"{swap_mode} {version}")
        self.finish_swap(table)
        row_count = observation.get["rows"]
        log.info("%s: %d rows written", table.path, row_count)
        return {table.path: row_count}

    def _arranged(
        self, table: Table, df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition and sort the rows to match the table's file layout."""
        sort_columns = to_sort_columns(table.order)
        partition_exprs = self.folders(table)
        if not partition_exprs:
            return df.orderBy(*sort_columns) if sort_columns else df

        # Rebalancing writes each small partition as one file and splits large partitions across tasks.
        df = df.withColumns(partition_exprs).hint("rebalance", *partition_exprs)
        if unchanged_df is not None:
            df = df.unionByName(unchanged_df.withColumns(partition_exprs))
        return df.sortWithinPartitions(*partition_exprs, *sort_columns)
