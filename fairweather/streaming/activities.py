"""Streaming job that incrementally updates attractions from newly landed feature collections."""

from functools import partial

from pyspark.sql import DataFrame

from fairweather.execution import materialize
from fairweather.operators.activity_documents import flatten_features_with_source
from fairweather.operators.attractions import deduplicate
from fairweather.operators.bronze import get_file_statuses
from fairweather.operators.joins import broadcast_if_small
from fairweather.plans.activities import ACTIVITY_FACTS, publish_facts
from fairweather.plans.reporting import record_files, side_by_side
from fairweather.sources import tables
from fairweather.sources.inputs import BYTES_PER_BATCH
from fairweather.sources.upserts import upsert
from fairweather.sources.warehouse import Report, Warehouse
from fairweather.streaming.batches import process_new_documents, republish_if_stale


def refresh_attractions(
    warehouse: Warehouse, bytes_per_batch: int = BYTES_PER_BATCH
) -> Report:
    """Upsert new features into silver, update the affected cities' attractions, and republish the three fact tables.

    A row dropped as a duplicate by name can reappear if the row that replaced it is later dropped as a duplicate by
    location. Each city in a batch is therefore deduplicated again from all its silver features, not from its stored
    attractions.
    """

    def replace_by_source_file(stored: DataFrame, features: DataFrame) -> DataFrame:
        return stored.join(
            features.select("source_file").distinct(), "source_file", "left_anti"
        ).unionByName(features)

    def upsert_features(features: DataFrame) -> Report:
        result = upsert(
            warehouse,
            tables.SILVER_ACTIVITIES,
            features,
            replace_by_source_file,
            scope=["source_file"],
        )

        def recompute_attractions(stored: DataFrame, _: DataFrame) -> DataFrame:
            cities = broadcast_if_small(features.select("city").distinct())
            city_features = warehouse.read(
                tables.SILVER_ACTIVITIES, result.touched
            ).join(cities, "city", "left_semi")
            return stored.join(cities, "city", "left_anti").unionByName(
                deduplicate(city_features.drop("source_file"))
            )

        return (
            result.report
            | upsert(
                warehouse,
                tables.SILVER_ATTRACTIONS,
                features,
                recompute_attractions,
                scope=["city"],
            ).report
        )

    def process_batch(documents: DataFrame, batch_id: int) -> Report:
        return side_by_side(
            warehouse,
            partial(
                upsert_features, materialize(flatten_features_with_source(documents))
            ),
            partial(
                record_files,
                warehouse,
                tables.ACTIVITY_FILES,
                get_file_statuses(documents),
                batch_id,
            ),
        )

    report = process_new_documents(
        warehouse,
        warehouse.activity_documents,
        tables.ACTIVITY_FILES,
        process_batch,
        bytes_per_batch,
    )
    publish = partial(publish_facts, warehouse)
    return report | republish_if_stale(
        warehouse, tables.SILVER_ATTRACTIONS, ACTIVITY_FACTS, publish
    )
