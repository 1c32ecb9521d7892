"""Replay a stored table through a streaming job, for example to process historical data on its first run."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fairweather.execution import new_scratch_path, small_file_defaults
from fairweather.sources import filesystem
from fairweather.sources.inputs import BYTES_PER_BATCH

MIN_BATCHES = 3
_FILES_PER_BATCH = 4


@dataclass(frozen=True)
class ReplaySource:
    """A directory of Parquet files and the micro-batch size, in bytes, to read it with."""

    folder: str
    bytes_per_batch: int


def prepare_replay_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int = BYTES_PER_BATCH,
) -> ReplaySource:
    """Return a source that replays the table's rows unchanged in several micro-batches, more for larger tables.

    A table with enough files is streamed in place. A stream cannot split a file across batches, so a table with too
    few is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    total_bytes = filesystem.size(spark, path)
    batch_count = max(MIN_BATCHES, math.ceil(total_bytes / max_bytes_per_batch))
    if len(df.inputFiles()) < batch_count:
        path = new_scratch_path(spark, "deliveries")
        rows_per_file = math.ceil(df.count() / (batch_count * _FILES_PER_BATCH))
        with small_file_defaults(spark):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
        total_bytes = filesystem.size(spark, path)
    # A batch stops before the file that would exceed its byte limit, so add half a file of headroom.
    file_count = len(df.inputFiles())
    return ReplaySource(
        path,
        min(
            math.ceil(
                (math.ceil(file_count / batch_count) + 0.5) * total_bytes / file_count
            ),
            max_bytes_per_batch,
        ),
    )
