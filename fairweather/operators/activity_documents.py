"""Flatten, summarise and assemble raw feature collections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
)

from fairweather.execution import evaluate_once
from fairweather.functions.payloads import (
    parse_json_object,
    to_json_with_nulls,
    sorted_json_keys,
)
from fairweather.operators.attractions import nullify_empty_strings
from fairweather.operators.bronze import get_file_statuses, select_json_documents
from fairweather.operators.places import SEARCH_LIMIT
from fairweather.schemas import ACTIVITIES_BODY_SCHEMA, ACTIVITY_COLUMNS


def _parse_features(documents: DataFrame) -> DataFrame:
    """Parse the ``features`` array. Only successful searches are landed, so a parse error means corruption and fails the job."""
    features = parse_json_object("body", ACTIVITIES_BODY_SCHEMA, strict_types=True)[
        "features"
    ]
    parse_error = raise_error(
        concat(lit("Unreadable feature collection: "), "object_key")
    )
    return evaluate_once(
        select_json_documents(documents), "features", coalesce(features, parse_error)
    )


def extract_raw_features(documents: DataFrame) -> DataFrame:
    """Return one row per feature of each ``.json`` document, with its 1-based ``position``. Missing fields are null."""
    exploded = _parse_features(documents).select(
        "object_key", "city", posexplode("features").alias("index", "item")
    )
    return exploded.select(
        col("object_key").alias("source_file"),
        "city",
        (col("index") + 1).alias("position"),
        col("item.properties.xid").alias("id"),
        "item.properties.name",
        col("item.type").alias("feature"),
        "item.properties.dist",
        "item.properties.rate",
        "item.properties.kinds",
        get("item.geometry.coordinates", 1).alias("lat"),
        get("item.geometry.coordinates", 0).alias("lon"),
    )


def flatten_features_with_source(documents: DataFrame) -> DataFrame:
    """Return one silver row per feature with its ``source_file``, keeping duplicates. Empty names and tag lists become null."""
    return nullify_empty_strings(
        extract_raw_features(documents).select(*ACTIVITY_COLUMNS, "source_file")
    )


def flatten_features(documents: DataFrame) -> DataFrame:
    """Return the silver rows without ``source_file``."""
    return flatten_features_with_source(documents).drop("source_file")


def count_expected_rows(documents: DataFrame) -> DataFrame:
    """Return ``get_file_statuses`` with each file's feature count. Every feature is written to silver."""
    feature_count = size("features").cast("bigint")
    counts = _parse_features(documents).select(
        "object_key",
        feature_count.alias("input_rows"),
        feature_count.alias("silver_rows"),
    )
    return (
        get_file_statuses(documents)
        .join(counts, "object_key", "left")
        .withColumn("superseded_rows", lit(0))
    )


def summarise_documents(documents: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Return each document's top-level keys, feature count and first feature. ``at_limit`` flags possible truncation."""
    first_properties = get("features", 0)["properties"]
    return _parse_features(documents).select(
        "object_key",
        "city",
        sorted_json_keys("body").alias("top_keys"),
        size("features").alias("feature_count"),
        (size("features") >= limit).alias("at_limit"),
        first_properties["xid"].alias("first_id"),
        first_properties["name"].alias("first_name"),
        first_properties["rate"].alias("first_rate"),
    )


def assemble(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Build a document with ``feature_count`` for each (city_id, object_key) search from its city's ranked matches.

    The search limit bounds the size of each collection. A search without matches gets an empty collection.
    """
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit("Point").alias("type"), array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        struct("xid", "name", "dist", "rate", "kinds").alias("properties"),
    )
    ranked = sort_array(collect_list(struct("position", feature.alias("feature"))))
    features_by_city = matches.groupBy("city_id").agg(
        ranked["feature"].alias("features")
    )

    features = coalesce("features", array())
    return searches.join(features_by_city, "city_id", "left").select(
        "object_key",
        to_json_with_nulls(
            struct(lit("FeatureCollection").alias("type"), features.alias("features"))
        ).alias("body"),
        size(features).cast("bigint").alias("feature_count"),
    )
