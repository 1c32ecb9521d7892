"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fairweather.execution import set_defaults

BATCH_BYTES = 3 * 2**20
GROUPS_PER_BATCH = 500

ArrayFunction = Callable[[pa.Array], pa.Array]


def _limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size, unless the session already configures it.

    With Spark's default, both the JVM and the Python worker hold several 64 MB buffers per task.
    """
    set_defaults(
        SparkSession.active(),
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )


def _split_into_batches(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= 1.5 * BATCH_BYTES:
        yield values
    else:
        yield from _split_into_batches(values[: len(values) // 2])
        yield from _split_into_batches(values[len(values) // 2 :])


def map_values(
    column: Column, function_factory: Callable[[], ArrayFunction], returns: str
) -> Column:
    """Apply an Arrow UDF to ``column``, producing one result per value.

    ``function_factory`` is called once per task, and the function it returns receives batches of a few megabytes.
    """
    _limit_arrow_batch_size()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for batch in batches:
            yield from map(function, _split_into_batches(batch))
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, returns)(column)


def map_groups(
    rows: DataFrame,
    order: Column | str,
    function: Callable[..., Sequence[np.ndarray]],
    returns: Sequence[str],
) -> DataFrame:
    """Apply ``function`` to each group, keyed by the integer column ``group``. The caller must bound the group size.

    The other columns are passed as keyword arguments, as NumPy arrays sorted by ``order``. ``function`` returns one
    integer array per name in ``returns``. Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    _limit_arrow_batch_size()
    value_cols = [name for name in rows.columns if name != "group"]

    def iter_group_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in value_cols
            ]
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero(group_ids[1:] != group_ids[:-1]) + 1),
                    len(group_ids),
                ]
            ):
                yield group_ids[start], [column[start:end] for column in columns]

    def apply_per_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence[np.ndarray]]:
        for _, slices in groupby(iter_group_slices(batches), itemgetter(0)):
            columns = map(np.concatenate, zip(*map(itemgetter(1), slices)))
            yield function(**dict(zip(value_cols, columns)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_results = apply_per_group(batches)
        while chunk := list(islice(group_results, GROUPS_PER_BATCH)):
            yield pa.record_batch(
                [np.concatenate(parts).astype(np.int64) for parts in zip(*chunk)],
                names=returns,
            )

    schema = ", ".join(f"`{name}` long" for name in returns)
    return (
        rows.repartition("group")
        .sortWithinPartitions("group", order)
        .mapInArrow(process_batches, schema)
    )


def merge_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the (left, right) edges into the union-find ``roots`` and return each node's lowest connected index."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
