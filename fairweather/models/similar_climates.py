"""Approximate nearest neighbours among temperature profiles.

Sorting the profiles along a space-filling curve puts most similar ones side by side, so each needs to be
compared only within a block of fixed size. The curve parts some neighbours, but a rotated curve parts
others, and the search repeats with new rotations until they stop finding anything closer.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from fairweather.execution import materialize_with_count, materialize_with_metric
from fairweather.operators.ranking import top_n_per_group

BLOCK_ROWS = 1024
_BLOCKS_PER_TASK = 16

TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_similar_profiles(
    profiles: DataFrame,
    k: int = 5,
    block_rows: int = BLOCK_ROWS,
    tolerance: float = 0.005,
) -> DataFrame:
    """For each (city, profile), ``k`` other cities by true Euclidean ``distance``, with ``position`` from 1.

    The search ends when a new rotation improves at most ``tolerance`` of the rows. It is exact for up to
    ``block_rows`` cities.
    """
    profiles, cities = materialize_with_count(profiles)
    tasks = max(math.ceil(cities / (block_rows * _BLOCKS_PER_TASK)), 1)

    def search(rotation: int) -> DataFrame:
        keyed = profiles.mapInArrow(
            _make_z_order_mapper(rotation),
            "city string, profile array<double>, key binary",
        )
        along_curve = keyed.repartitionByRange(
            tasks, "key", "city"
        ).sortWithinPartitions("key", "city")
        return along_curve.mapInArrow(
            _make_block_knn_mapper(k, block_rows),
            "city string, similar_city string, distance double",
        )

    def closest(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["city"], ["distance", "similar_city"], k)

    best = closest(search(0))
    for rotation in itertools.count(1):
        both = best.select(
            "city", "similar_city", "distance", lit(True).alias("known")
        ).union(search(rotation).withColumn("known", lit(False)))
        pairs = both.repartition("city").groupBy("city", "similar_city", "distance")
        pooled = pairs.agg(bool_or("known").alias("known"))
        worst_known = F.max(when(col("known"), col("distance"))).over(
            Window.partitionBy("city")
        )
        ranked = closest(
            pooled.withColumn(
                "is_closer", ~col("known") & (col("distance") < worst_known)
            )
        )
        best, improved = materialize_with_metric(ranked, count_if("is_closer"))
        if improved <= tolerance * cities * k:
            break
    return best.select("city", "position", "similar_city", "distance")


def _make_z_order_mapper(rotation: int) -> TaskFunction:
    """A task function that adds each profile's place on a Z-order curve, the same rotation in every task."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["profile"].flatten().to_numpy().reshape(len(batch), -1)
            dimensions = points.shape[1]
            random = np.random.default_rng(rotation)
            axes, _ = np.linalg.qr(random.normal(size=(dimensions, dimensions)))
            # Sixteen bits per axis, in steps of 1/32 degree, hold every climate on Earth many times over.
            steps = (points @ axes + random.uniform(768, 1280, dimensions)) * 32
            bits = np.unpackbits(
                steps.clip(0, 65535).astype(">u2").view(np.uint8), axis=1
            )
            interleaved = (
                bits.reshape(len(batch), dimensions, 16)
                .transpose(0, 2, 1)
                .reshape(len(batch), -1)
            )
            yield batch.append_column(
                "key",
                pa.array(map(bytes, np.packbits(interleaved, axis=1)), pa.binary()),
            )

    return add_keys


def _make_block_knn_mapper(k: int, block_rows: int) -> TaskFunction:
    """A task function that cuts its sorted rows into even blocks and finds the ``k`` nearest within each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        cities = pa.concat_arrays([batch["city"] for batch in batches])
        profiles = np.concatenate(
            [batch["profile"].flatten() for batch in batches]
        ).reshape(len(cities), -1)
        for block in np.array_split(
            np.arange(len(cities)), math.ceil(len(cities) / block_rows)
        ):
            points = profiles[block]
            wanted = min(k, len(block) - 1)
            # Within a row, this orders the others as their distances do.
            remoteness = (points**2).sum(axis=1) - 2 * points @ points.T
            np.fill_diagonal(remoteness, np.inf)
            own = np.repeat(block, wanted)
            other = block[
                np.argpartition(remoteness, wanted, axis=1)[:, :wanted].ravel()
            ]
            distance = np.sqrt(((profiles[own] - profiles[other]) ** 2).sum(axis=1))
            yield pa.record_batch(
                {
                    "city": cities.take(own),
                    "similar_city": cities.take(other),
                    "distance": distance,
                }
            )

    return search
