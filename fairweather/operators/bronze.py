"""Metadata derived from the object keys of raw documents, shared by all sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, octet_length, when

from fairweather.execution import repartition_if_needed
from fairweather.functions.keys import (
    WEATHER_SOURCE,
    is_json_key,
    city_from_key,
    key_label,
    source_from_key,
    label_period,
)


def select_json_documents(documents: DataFrame) -> DataFrame:
    """Return (object_key, city, body) for the JSON documents that the silver jobs read, partitioned for parallel parsing."""
    json_documents = repartition_if_needed(
        documents.filter(is_json_key()).select("object_key", "body"), "object_key"
    )
    return json_documents.select("object_key", city_from_key().alias("city"), "body")


def get_file_statuses(
    documents: DataFrame, rejections: DataFrame | None = None
) -> DataFrame:
    """Return each file's city and ``status``: skipped, read, or rejected with the ``reason`` from ``rejections``."""
    files = documents.select("object_key", city_from_key().alias("city"))
    if rejections is None:
        files = files.withColumn("reason", lit(None).cast("string"))
    else:
        files = files.join(
            rejections.select("object_key", "reason"), "object_key", "left"
        )
    status = (
        when(~is_json_key(), "skipped")
        .when(col("reason").isNull(), "read")
        .otherwise("rejected")
    )
    return files.withColumn("status", status)


def reconcile_row_counts(expected_counts: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare each file's expected ``silver_rows`` with the ``stored_rows`` that have it as their ``source_file``.

    The file's input status is renamed to ``outcome``, which is null for source files missing from bronze.
    """
    stored_counts = silver.groupBy(col("source_file").alias("object_key")).agg(
        count("*").alias("stored_rows")
    )
    joined = (
        expected_counts.withColumnRenamed("status", "outcome")
        .join(stored_counts, "object_key", "full")
        .fillna(0)
    )
    status = when(col("silver_rows") == col("stored_rows"), "agrees").otherwise(
        "differs"
    )
    return joined.withColumns({"source": source_from_key(), "status": status})


def build_file_inventory(documents: DataFrame) -> DataFrame:
    """Return each file's source, city and size, plus the load period for weather files with a valid name."""
    labelled = documents.withColumn(
        "label", when(source_from_key() == WEATHER_SOURCE, key_label())
    )
    return labelled.withColumn("period", label_period("label")).select(
        "object_key",
        source_from_key().alias("source"),
        city_from_key().alias("city"),
        (~is_json_key()).alias("skipped"),
        octet_length("body").cast("bigint").alias("size_bytes"),
        "period.*",
    )
