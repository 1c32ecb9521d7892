"""Weighted range partitioning with sampled splitters, and global row numbering over the resulting ranges.

Only the splitters and per-range totals are collected to the driver. Row numbers are computed per range, so no task
processes more than one range, even if a single skewed key accounts for most of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from fairweather.execution import materialize_with_metric
from fairweather.llm.columns import constant_array, bind_once, uniform
from fairweather.llm.frames import unique_column_name

SAMPLES_PER_RANGE = 12

# A range is considered skewed when its weight exceeds this multiple of its target.
RANGE_SKEW_FACTOR = 2


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges over the sort key (key, tie), with the exact row count and weight of each."""

    place: Column
    weight: Column
    records: DataFrame
    splitters: list[str]
    counts: list[int]
    weights: list[int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, tiebreaker: Column, weight: Column
    ) -> "Ranges":
        """Create a single range of all rows. A hash of ``tiebreaker`` orders equal keys, and weights are integers."""
        sort_key = struct(key.alias("key"), xxhash64(tiebreaker).alias("tie"))
        weight = zeroifnull(weight.cast("long"))
        records_df, (row_count, total_weight) = materialize_with_metric(
            df.select(sort_key.alias("place"), weight.alias("weight")),
            struct(F.count("*"), F.sum("weight")),
        )
        return cls(sort_key, weight, records_df, [], [row_count], [total_weight or 0])

    @property
    def rows_before(self) -> list[int]:
        return list(accumulate(self.counts[:-1], initial=0))

    @property
    def weights_before(self) -> list[int]:
        return list(accumulate(self.weights[:-1], initial=0))

    def subdivided(
        self, targets: Sequence[float | None], max_key_weight: float = 0
    ) -> "Ranges":
        """Split each range into subranges of about its target weight. Ranges without a target are unchanged.

        Records are sampled with probability proportional to their weight, and the sample quantiles become the
        splitters. A key is only split across ranges if its weight exceeds roughly ``max_key_weight``.
        """
        if not any(
            target and target < weight
            for target, weight in zip(targets, self.weights, strict=True)
        ):
            return self
        target = constant_array(targets, "double")[col("range")]
        sample_interval = target / SAMPLES_PER_RANGE
        sampled_df = self._ranged().filter(
            uniform(lit(len(targets)), "place") * sample_interval < col("weight")
        )
        reweighted_df = sampled_df.withColumn(
            "weight", greatest("weight", sample_interval)
        ).repartition("range")

        is_hot_key = (
            F.sum("weight").over(Window.partitionBy("range", "place.key"))
            > max_key_weight
        )
        # A key already split by an existing splitter is a hot key, even if little of it falls in this range.
        for boundary in (
            get(self._splitter_array(), col("range") - offset) for offset in (0, 1)
        ):
            is_hot_key |= boundary["tie"].isNotNull() & boundary["key"].eqNullSafe(
                col("place.key")
            )
        sort_key = struct("place.key", when(is_hot_key, col("place.tie")).alias("tie"))
        key_weights_df = (
            reweighted_df.withColumn("place", sort_key)
            .groupBy("range", "place")
            .agg(F.sum("weight").alias("weight"))
        )
        weight_before = F.sum("weight").over(
            Window.partitionBy("range").orderBy("place")
        ) - col("weight")
        subranges_df = key_weights_df.withColumn(
            "piece", floor(weight_before / target)
        ).filter("piece > 0")
        new_splitters = (
            subranges_df.groupBy("range", "piece")
            .agg(to_json(F.min("place")))
            .collect()
        )

        old_splitters = [
            (index, 0, splitter) for index, splitter in enumerate(self.splitters, 1)
        ]
        return replace(
            self,
            splitters=[
                splitter
                for *_, splitter in sorted([*old_splitters, *map(tuple, new_splitters)])
            ],
        )._measured()

    def balanced(self, target: float) -> "Ranges":
        """Split into ranges of about the target weight, with a second pass for ranges that are still skewed."""
        initial = self.subdivided([target] * len(self.weights))
        return initial.subdivided(
            [
                target if weight > RANGE_SKEW_FACTOR * target else None
                for weight in initial.weights
            ]
        )

    def locate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct (range, rows_before, weight_before) as ``output_col`` to the rows the ranges were built from."""
        sort_col, weight_col, range_col = (
            unique_column_name(df, f"{output_col}_{suffix}")
            for suffix in ("place", "weight", "range")
        )
        df = df.withColumns({sort_col: self.place, weight_col: self.weight}).withColumn(
            range_col, self._index(col(sort_col))
        )
        preceding_window = (
            Window.partitionBy(range_col)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_before = constant_array(self.rows_before, "long")[
            col(range_col)
        ] + F.count("*").over(preceding_window)
        running_weight = coalesce(F.sum(weight_col).over(preceding_window), lit(0))
        weight_before = (
            constant_array(self.weights_before, "long")[col(range_col)] + running_weight
        )
        location = struct(
            col(range_col).alias("range"),
            rows_before.alias("rows_before"),
            weight_before.alias("weight_before"),
        )
        return df.withColumn(output_col, location).drop(sort_col, weight_col, range_col)

    def _splitter_array(self) -> Column:
        return from_json(
            lit(f"[{','.join(self.splitters)}]"),
            ArrayType(self.records.schema["place"].dataType),
        )

    def _index(self, sort_key: Column) -> Column:
        """Return the range index (the number of splitters <= ``sort_key``) using binary search."""
        splitters = self._splitter_array()
        strides = constant_array(
            [2**power for power in range(len(self.splitters).bit_length(), -1, -1)],
            "int",
        )

        def binary_search(value: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(splitters, index + stride - 1) <= value, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return bind_once(sort_key, binary_search)

    def _ranged(self) -> DataFrame:
        return self.records.withColumn("range", self._index(col("place")))

    def _measured(self) -> "Ranges":
        counts = [0] * (len(self.splitters) + 1)
        weights = [0] * (len(self.splitters) + 1)
        for index, count, weight in (
            self._ranged().groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
        ):
            counts[index], weights[index] = count, weight
        return replace(self, counts=counts, weights=weights)
