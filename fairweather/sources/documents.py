"""The bronze layer: an append-only store of raw documents."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    convert_timezone,
    current_timestamp,
    lit,
    max_by,
    raise_error,
    sort_array,
    struct,
    when,
)

from fairweather import schemas
from fairweather.execution import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    empty_dataframe,
)
from fairweather.operators.joins import union_all
from fairweather.sources import filesystem
from fairweather.sources.files import LISTING_SCHEMA, Folder, estimate_read_cost
from fairweather.sources.inputs import build_file_stream_reader


class DocumentStore:
    """Store for the raw documents of one source, exposed as (object_key, landed_at, body) rows.

    A document is either a file at ``{root}/{object_key}``, possibly written by another tool, or a row in a packed
    Parquet dataset. New documents are written as individual files unless ``pack`` is set. Packing suits stores with
    many millions of documents and file systems that Arrow does not support. ``archives`` lists additional read-only
    Parquet datasets that belong to the store.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str,
        archives: Sequence[str] = (),
        pack: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._prefix = f"bronze/{source}"
        self._files = f"{root}/{self._prefix}"
        self._packs = f"{root}/bronze/packed/{source}"
        self._announcements = f"{root}/state/announced/{source}"
        self._archives = list(archives)
        self._pack = pack

    def read(self) -> DataFrame:
        """Read all documents, including hidden and empty files. ``body`` is only read if the query uses it."""
        dfs = self._packed()
        if filesystem.exists(self._spark, self._files):
            dfs.append(self._folder.read(self._prefix))
        return (
            union_all(dfs)
            if dfs
            else empty_dataframe(self._spark, schemas.DOCUMENT_SCHEMA)
        )

    def stream(self, bytes_per_batch: int, processed_keys_df: DataFrame) -> DataFrame:
        """Stream the currently available documents, emitting each once. Archives must be directories.

        Parquet datasets are streamed directly. Individual files are first recorded in manifests, one per micro-batch,
        skipping keys that are already in a manifest or in ``processed_keys_df``.
        """
        for folder in (self._announcements, self._packs):
            filesystem.make_folder(self._spark, folder)
        cost = (
            self._announce(bytes_per_batch, processed_keys_df)
            if filesystem.exists(self._spark, self._files)
            else 0
        )
        manifest_df = build_file_stream_reader(
            self._spark, LISTING_SCHEMA, bytes_per_batch=1
        ).parquet(self._announcements)
        packed_dfs = [
            build_file_stream_reader(
                self._spark, schemas.DOCUMENT_SCHEMA, bytes_per_batch
            ).parquet(path)
            for path in (self._packs, *self._archives)
        ]
        return union_all(
            [
                self._folder.with_bodies(manifest_df, min(cost, bytes_per_batch)),
                *packed_dfs,
            ]
        )

    def add(self, documents_df: DataFrame) -> DataFrame:
        """Write the (object_key, body) rows whose key is not yet stored, and return their keys with an ``outcome``."""
        new_df = self._marked(documents_df.select("object_key", "body")).filter(
            ~col("already_landed")
        )
        return self._store(new_df.drop("already_landed"))

    def land(
        self, loads_df: DataFrame, fetch: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Fetch and write the missing documents for ``loads_df``, which has one row per object_key.

        ``fetch`` receives the missing loads and returns (object_key, body, ...) for those it has data for. A large
        body may be split into chunks on consecutive rows, numbered by ``piece``.

        Return ``loads_df`` joined with the additional columns of each new document and an ``outcome``: landed,
        already_landed, unstorable, or null if there was nothing to fetch.
        """
        flagged_df = materialize(self._marked(loads_df))
        results_df = self._store(fetch(flagged_df.filter(~col("already_landed"))))
        outcome = when(col("already_landed"), "already_landed").otherwise(
            col("outcome")
        )
        return (
            flagged_df.join(results_df, "object_key", "left")
            .withColumn("outcome", outcome)
            .drop("already_landed")
        )

    def _packed(self) -> list[DataFrame]:
        paths = self._archives + (
            [self._packs] if filesystem.exists(self._spark, self._packs) else []
        )
        return [
            self._spark.read.schema(schemas.DOCUMENT_SCHEMA).parquet(path)
            for path in paths
        ]

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add an ``already_landed`` flag. File existence is checked per key, without listing the directory."""
        is_stored = lit(False)
        if packed_dfs := self._packed():
            df = df.join(
                union_all(packed_dfs).select("object_key", lit(True).alias("_packed")),
                "object_key",
                "left",
            )
            is_stored = col("_packed").isNotNull()
        if filesystem.exists(self._spark, self._files):
            is_stored |= self._folder.holds(col("object_key"))
        return df.withColumn("already_landed", is_stored).drop("_packed")

    def _announce(self, bytes_per_batch: int, processed_keys_df: DataFrame) -> int:
        seen_df = (
            self._spark.read.schema(LISTING_SCHEMA)
            .parquet(self._announcements)
            .select("object_key")
            .union(processed_keys_df)
        )
        unseen_df = self._folder.listing(self._prefix).join(
            seen_df, "object_key", "left_anti"
        )
        new_files_df, cost = materialize_with_metric(
            unseen_df, F.sum(estimate_read_cost())
        )
        if cost:
            manifest_df = new_files_df.repartition(
                math.ceil(cost / bytes_per_batch), "object_key"
            )
            manifest_df.write.mode("append").parquet(self._announcements)
        return cost or 0

    def _store(self, chunks_df: DataFrame) -> DataFrame:
        key = col("object_key")
        error = raise_error(concat(lit(f"Not a key below {self._prefix}: "), key))
        chunks_df = chunks_df.withColumn(
            "object_key", when(key.startswith(f"{self._prefix}/"), key).otherwise(error)
        )
        if not self._pack:
            return materialize(
                self._folder.write(chunks_df.drop("piece"), drafts="state/drafts")
            )
        documents_df, count = materialize_with_count(
            _concat_chunks(chunks_df) if "piece" in chunks_df.columns else chunks_df
        )
        if count:
            df = documents_df.withColumn(
                "landed_at", convert_timezone(None, lit("UTC"), current_timestamp())
            )
            df.to(schemas.DOCUMENT_SCHEMA).sortWithinPartitions(
                "object_key"
            ).write.mode("append").parquet(self._packs)
        return documents_df.drop("body").withColumn("outcome", lit("landed"))


def _concat_chunks(df: DataFrame) -> DataFrame:
    body = concat_ws("", sort_array(collect_list(struct("piece", "body")))["body"])
    other_cols = [
        max_by(name, "piece").alias(name)
        for name in df.drop("object_key", "piece", "body").columns
    ]
    return df.groupBy("object_key").agg(body.alias("body"), *other_cols)
