"""Distributed listing, reading and writing of individual files.

Spark's built-in readers list a directory on a single node and skip files that are empty or whose name starts with
``_`` or a dot, and its writers generate their own file names. Neither suits raw documents, so executors access them
through the Arrow file system API instead.
"""

import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, lit, octet_length, split, when
from pyspark.sql.pandas.types import to_arrow_schema

from fairweather.execution import get_parallelism, materialize_with_metric
from fairweather.schemas import BIGINT, STRING, TIMESTAMP, make_struct
from fairweather.sources import filesystem

LISTING_SCHEMA = make_struct(object_key=STRING, landed_at=TIMESTAMP, size=BIGINT)

BYTES_PER_TASK = 64 * 2**20
FILE_OPEN_COST_BYTES = 16 * 2**10
MAX_FILENAME_BYTES = 255

_ROWS_PER_BATCH = 1000
_BYTES_PER_BATCH = 8 * 2**20


def estimate_read_cost() -> Column:
    """Estimate the read cost in bytes for a ``LISTING_SCHEMA`` row: the file size plus a fixed open cost."""
    return col("size") + FILE_OPEN_COST_BYTES


class Folder:
    """Access to the files under a root directory, each identified by its relative path (``object_key``)."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._uri = re.sub(
            r"\As3[an]:", "s3:", filesystem.qualify_path(spark, root)
        ).removeprefix("file:")

    def listing(self, prefix: str) -> DataFrame:
        """List all files at or under the prefix. One task lists the top level, then subdirectories run in parallel."""
        uri = self._uri
        arrow_schema = to_arrow_schema(LISTING_SCHEMA)

        def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            info = arrow_fs.get_file_info(f"{base}/{prefix}")
            entries = (
                [info]
                if info.is_file
                else arrow_fs.get_file_info(fs.FileSelector(info.path))
            )
            yield pa.record_batch(
                {"path": pa.array([entry.path for entry in entries], pa.string())}
            )

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for info in arrow_fs.get_file_info(batch["path"].to_pylist()):
                    entries = (
                        [info]
                        if info.is_file
                        else arrow_fs.get_file_info(
                            fs.FileSelector(info.path, recursive=True)
                        )
                    )
                    files = [entry for entry in entries if entry.is_file]
                    keys = [entry.path[len(base) :].lstrip("/") for entry in files]
                    mtimes = [
                        (entry.mtime or datetime.min).replace(tzinfo=None)
                        for entry in files
                    ]
                    yield pa.record_batch(
                        [keys, mtimes, [entry.size for entry in files]], arrow_schema
                    )

        top_level_df = self._spark.range(1, numPartitions=1).mapInArrow(
            list_top_level, "path string"
        )
        return top_level_df.repartition(
            get_parallelism(self._spark), "path"
        ).mapInArrow(list_files, LISTING_SCHEMA)

    def read(self, prefix: str) -> DataFrame:
        """Read the current files as (object_key, landed_at, body). Files are only opened if the query uses ``body``."""
        listing_df, total_cost = materialize_with_metric(
            self.listing(prefix), F.sum(estimate_read_cost())
        )
        return self.with_bodies(listing_df, total_cost or 0)

    def with_bodies(self, listing_df: DataFrame, total_cost: int) -> DataFrame:
        """Read the contents of the listed files, given the sum of their ``estimate_read_cost``.

        The listing is repartitioned by key to avoid skew, since one directory may contain most of the files.
        """
        uri = self._uri

        def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            for keys in batches:
                buffer, buffered_bytes = [], 0
                for key in keys.to_pylist():
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.array(buffer, pa.binary())
                        buffer, buffered_bytes = [], 0
                    with arrow_fs.open_input_stream(
                        f"{base}/{key}", compression=None
                    ) as stream:
                        buffer.append(stream.read())
                    buffered_bytes += len(buffer[-1])
                yield pa.array(buffer, pa.binary())

        repartitioned_df = listing_df.repartition(
            max(get_parallelism(self._spark), math.ceil(total_cost / BYTES_PER_TASK)),
            "object_key",
        )
        body = arrow_udf(read_bodies, "binary")("object_key")
        return repartitioned_df.select(
            "object_key", "landed_at", body.cast("string").alias("body")
        )

    def holds(self, key: Column) -> Column:
        """Check whether a file exists for the key, without listing any directory."""
        uri = self._uri

        def check_files_exist(keys: pa.Array) -> pa.Array:
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            exists = [
                key is not None and arrow_fs.get_file_info(f"{base}/{key}").is_file
                for key in keys.to_pylist()
            ]
            return pa.array(exists, pa.bool_())

        return arrow_udf(check_files_exist, "boolean")(when(_is_valid_path(key), key))

    def write(self, chunks_df: DataFrame, drafts: str) -> DataFrame:
        """Return one result row per file. The files are written lazily, when the result is evaluated.

        The ``body`` chunks of an object_key must be consecutive rows in one partition, and are streamed to its file.
        Each result has the other columns of the last chunk (only if landed) and one of these ``outcome`` values:

        - ``landed``: the file contains this body,
        - ``already_landed``: the file exists with different contents and was not overwritten,
        - ``unstorable``: the key is not a valid file path.

        Files are written to the staging directory ``drafts`` and moved into place once complete, so task retries
        are safe.
        """
        uri = self._uri
        result_schema = (
            chunks_df.drop("body").withColumn("outcome", lit("")).schema.toNullable()
        )
        arrow_schema = to_arrow_schema(result_schema)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            created_dirs, results = set(), []

            def write_file(path: str, chunks: Iterator[bytes]) -> str:
                file_type = arrow_fs.get_file_info(path).type
                if file_type == fs.FileType.Directory:
                    return "unstorable"
                if file_type == fs.FileType.File:
                    with arrow_fs.open_input_stream(path, compression=None) as stream:
                        is_identical = all(
                            stream.read(len(chunk)) == chunk for chunk in chunks
                        ) and not stream.read(1)
                    return "landed" if is_identical else "already_landed"
                for directory in {
                    f"{base}/{drafts}",
                    path.rpartition("/")[0],
                } - created_dirs:
                    arrow_fs.create_dir(directory)
                    created_dirs.add(directory)
                staging_path = f"{base}/{drafts}/{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(
                    staging_path, compression=None, buffer_size=2**16
                ) as stream:
                    stream.writelines(chunks)
                arrow_fs.move(staging_path, path)
                return "landed"

            def iter_chunks(rows: Iterator[dict], last_row: dict) -> Iterator[bytes]:
                for row in rows:
                    chunk = row.pop("body")
                    last_row.update(row)
                    yield chunk

            all_rows = (row for batch in batches for row in batch.to_pylist())
            for (key, is_valid_path), rows in groupby(
                all_rows, itemgetter("object_key", "is_path")
            ):
                last_row = {"object_key": key}
                outcome = (
                    write_file(f"{base}/{key}", iter_chunks(rows, last_row))
                    if is_valid_path
                    else "unstorable"
                )
                results.append(
                    (last_row if outcome == "landed" else {"object_key": key})
                    | {"outcome": outcome}
                )
                if len(results) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results.clear()
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

        prepared_df = chunks_df.withColumns(
            {
                "body": col("body").cast("binary"),
                "is_path": _is_valid_path(col("object_key")),
            }
        )
        return prepared_df.mapInArrow(write_files, result_schema)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, or all files under a directory, as (object_key, landed_at, body) rows."""
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return Folder(spark, f"{parent}/").read(name)


def _is_valid_path(key: Column) -> Column:
    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (octet_length(segment) <= MAX_FILENAME_BYTES)
        )

    return forall(split(key, "/"), is_valid_segment)
