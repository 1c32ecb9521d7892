"""Helpers that control query execution: shared scratch space, checkpointing and parallelism."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, explode, lit
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_ROWS_PER_TASK = 20_000
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# During a sort, rows can occupy tens of times their Parquet size and ten times their shuffle size.
SORT_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 3 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_checkpoint_lock = threading.Lock()
_defaults_lock = threading.Lock()

# Per session: the reference count of active small_file_defaults contexts, and the config keys set by the first one.
_defaults_in_use: dict[SparkSession, tuple[int, list[str]]] = {}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="fairweather-", ignore_cleanup_errors=True
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is kept
    until the process exits.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            shared_dir = _get_local_temp_dir().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    with small_file_defaults(df.sparkSession):
        return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    return materialize_with_metric(df, count(lit(1)))


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a materialized DataFrame based on its row count, using the default parallelism as the minimum target.

    Otherwise a small table keeps all of its shuffle partitions, and every downstream read launches a task for each.
    """
    return df.coalesce(
        max(get_parallelism(df.sparkSession), math.ceil(row_count / MIN_ROWS_PER_TASK))
    )


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize a narrow, potentially small DataFrame and apply ``coalesce_by_row_count``."""
    return coalesce_by_row_count(*materialize_with_count(df))


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not push such a
    filter through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(expression)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive work. Larger scans are not shuffled."""
    parallelism = get_parallelism(df.sparkSession)
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *keys)


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply the SQL settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def small_file_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults tuned for many small files, without overriding explicit session settings.

    By default Spark launches one task per directory listed, and adds a 4 MB open cost per file when packing files
    into partitions. Concurrent contexts share the settings, which are unset when the last one exits.
    """
    with _defaults_lock:
        ref_count, applied_keys = _defaults_in_use.get(spark, (0, []))
        if not ref_count:
            applied_keys = set_defaults(
                spark,
                {
                    _LISTING_PARALLELISM_SETTING: str(get_parallelism(spark)),
                    **SMALL_FILE_SETTINGS,
                },
            )
        _defaults_in_use[spark] = ref_count + 1, applied_keys
    try:
        yield
    finally:
        with _defaults_lock:
            ref_count, applied_keys = _defaults_in_use.pop(spark)
            if ref_count > 1:
                _defaults_in_use[spark] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink scan and shuffle partitions so that each task can sort in memory.

    Spark sizes partitions by compressed bytes, which suits tasks that do not buffer rows. Session settings that are
    already lower are kept. A scan cannot split a Parquet row group.
    """
    to_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    overrides = {
        key: size
        for key, size in SORT_PARTITION_SETTINGS.items()
        if size < to_bytes(spark.conf.get(key))
    }
    return _override_conf(spark, overrides)


def scale_shuffle_partitions(
    spark: SparkSession, scan_df: DataFrame
) -> AbstractContextManager[None]:
    """Temporarily use at least as many shuffle partitions as ``scan_df`` has, so shuffles scale with input size."""
    num_partitions = scan_df.rdd.getNumPartitions()
    needs_increase = num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return _override_conf(
        spark, {_SHUFFLE_PARTITIONS_SETTING: num_partitions} if needs_increase else {}
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
