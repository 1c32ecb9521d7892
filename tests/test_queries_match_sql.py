"""Test every query that has an exact result against its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fairweather.queries import (
    activities,
    activities_sql,
    cities,
    cities_sql,
    climate,
    climate_sql,
    loads,
    loads_sql,
    places,
    places_sql,
    quality,
    quality_sql,
    star,
    star_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    cities.cities_bronze_load: cities_sql.BRONZE_CITIES_SQL,
    cities.cities_silver_top50: cities_sql.SELECTED_CITIES_SQL,
    cities.dim_city: cities_sql.CITY_DIMENSION_SQL,
    cities.cities_in_country: cities_sql.CITIES_IN_COUNTRY_SQL,
    cities.cities_per_country: cities_sql.CITIES_PER_COUNTRY_SQL,
    cities.catalogue_csv_export: cities_sql.WHOLE_CATALOGUE_SQL,
    cities.city_selection_changes: cities_sql.SELECTION_CHANGES_SQL,
    cities.catalogue_upsert: cities_sql.REVISED_CATALOGUE_SQL,
    cities.city_version_history: cities_sql.CITY_VERSIONS_SQL,
    cities.geocode_cities: cities_sql.GEOCODED_CITIES_SQL,
    cities.unresolved_city_names: cities_sql.UNRESOLVED_NAMES_SQL,
    cities.geocode_fallback_match: cities_sql.FALLBACK_MATCHES_SQL,
    cities.geocode_drift: cities_sql.DISTANT_MATCHES_SQL,
    loads.load_request_plan: loads_sql.REQUEST_PLAN_SQL,
    loads.extract_requested_periods: loads_sql.REQUESTED_HOURS_SQL,
    loads.weather_backfill_load: loads_sql.BACKFILLED_HOURS_SQL,
    loads.weather_monthly_load: loads_sql.MONTHLY_LOAD_OUTCOMES_SQL,
    loads.bronze_append_only_landing: loads_sql.REQUESTED_LOAD_OUTCOMES_SQL,
    loads.weather_catchup_run: weather_sql.CAUGHT_UP_GAPS_SQL,
    loads.activities_bronze_load: loads_sql.LANDED_FEATURES_SQL,
    weather.weather_units_load: weather_sql.WEATHER_UNITS_SQL,
    weather.weather_rejected_documents: weather_sql.REJECTED_DOCUMENTS_SQL,
    weather.weather_hours_flatten: weather_sql.DOCUMENT_HOURS_SQL,
    weather.weather_silver: weather_sql.SILVER_DAYS_SQL,
    weather.daily_weather_per_load: weather_sql.DAYS_PER_LOAD_SQL,
    weather.daily_weather: weather_sql.DAILY_WEATHER_SQL,
    weather.daily_weather_upsert: weather_sql.NEWEST_DAYS_SQL,
    weather.fact_weather_monthly_by_year: weather_sql.MONTHLY_FACT_SQL,
    weather.fact_weather_l3y_avg: weather_sql.SEASONAL_FACT_SQL,
    weather.weather_rebuild: weather_sql.STACKED_FACTS_SQL,
    weather.weather_monthly_run: weather_sql.MONTHLY_FACT_AFTER_LOAD_SQL,
    climate.weather_monthly_typical: climate_sql.TYPICAL_MONTHS_SQL,
    climate.seasonal_fact_history: climate_sql.SEASONAL_HISTORY_SQL,
    climate.monthly_weather_anomalies: climate_sql.MONTHLY_ANOMALIES_SQL,
    climate.rolling_weather: climate_sql.ROLLING_WEATHER_SQL,
    climate.dry_spells: climate_sql.DRY_SPELLS_SQL,
    climate.hour_of_day_profile: climate_sql.HOUR_OF_DAY_PROFILE_SQL,
    climate.hourly_gap_fill: climate_sql.FILLED_GAPS_SQL,
    activities.activities_silver: activities_sql.SILVER_FEATURES_SQL,
    activities.fact_city_attractions: activities_sql.ATTRACTIONS_SQL,
    activities.fact_city_activities_by_category: activities_sql.ATTRACTIONS_BY_CATEGORY_SQL,
    activities.fact_activity_counts: activities_sql.ACTIVITY_COUNTS_SQL,
    activities.attractions_sorted_export: activities_sql.NUMBERED_ATTRACTIONS_SQL,
    activities.attractions_for_all_cities: activities_sql.CATALOGUE_ATTRACTIONS_SQL,
    activities.attraction_dedup_audit: activities_sql.DEDUPLICATION_AUDIT_SQL,
    activities.attractions_per_city: activities_sql.ATTRACTIONS_PER_CITY_SQL,
    activities.top_activity_rows: activities_sql.FIRST_FEATURES_SQL,
    activities.city_category_matrix: activities_sql.CATEGORY_MATRIX_SQL,
    activities.shared_attractions: activities_sql.SHARED_POINTS_SQL,
    places.pois_within_radius: places_sql.PLACES_AROUND_CITIES_SQL,
    places.poi_nearest_city: places_sql.NEAREST_CITY_SQL,
    places.nearby_pois: places_sql.SIGHT_NEIGHBOURS_SQL,
    places.metro_areas: places_sql.METRO_AREAS_SQL,
    places.sightseeing_districts: places_sql.SIGHTSEEING_DISTRICTS_SQL,
    places.landmark_clusters: places_sql.LANDMARK_CLUSTERS_SQL,
    places.poi_tags: places_sql.PLACE_TAGS_SQL,
    places.tag_pairs: places_sql.TAG_PAIRS_SQL,
    places.tag_hierarchy_counts: places_sql.HIERARCHY_COUNTS_SQL,
    star.star_schema_first_run: star_sql.SIZES_AFTER_FIRST_RUN_SQL,
    star.star_schema_rebuild: star_sql.SIZES_AFTER_REBUILD_SQL,
    star.star_schema_refresh: star_sql.TOTALS_AROUND_REFRESH_SQL,
    star.star_schema_column_profile: star_sql.PUBLISHED_COLUMN_PROFILE_SQL,
    star.warehouse_profile: star_sql.STORED_TABLE_PROFILE_SQL,
    star.star_schema_join_coverage: star_sql.JOIN_COVERAGE_SQL,
    star.city_seasonal_profile: star_sql.CITY_SEASONAL_PROFILE_SQL,
    star.country_climate_rollup: star_sql.COUNTRY_CLIMATE_SQL,
    star.best_travel_months: star_sql.BEST_MONTHS_SQL,
    star.cities_by_month_and_interest: star_sql.BEST_CITIES_SQL,
    star.top_attractions_by_country: star_sql.BEST_ATTRACTIONS_BY_COUNTRY_SQL,
    star.nearest_weather_city: star_sql.NEAREST_WEATHER_CITY_SQL,
    quality.column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.numeric_summary: quality_sql.NUMERIC_SUMMARY_SQL,
    quality.duplicate_value_counts: quality_sql.REPEATED_VALUES_SQL,
    quality.distinct_column_values: quality_sql.DISTINCT_VALUES_SQL,
    quality.key_uniqueness: quality_sql.KEY_UNIQUENESS_SQL,
    quality.bronze_file_inventory: quality_sql.FILE_INVENTORY_SQL,
    quality.bronze_silver_reconciliation: quality_sql.FILE_RECONCILIATION_SQL,
    quality.weather_document_summary: quality_sql.WEATHER_DOCUMENT_SUMMARY_SQL,
    quality.activity_document_summary: quality_sql.ACTIVITY_DOCUMENT_SUMMARY_SQL,
    quality.load_time_coverage: quality_sql.TIME_COVERAGE_SQL,
    quality.hourly_range_check: quality_sql.IMPOSSIBLE_VALUES_SQL,
    quality.impossible_value_impact: quality_sql.IMPOSSIBLE_VALUE_IMPACT_SQL,
    quality.weather_unit_conflicts: quality_sql.UNIT_CONFLICTS_SQL,
    quality.weather_gap_ranges: quality_sql.MISSING_RANGES_SQL,
    quality.load_overlap_conflicts: quality_sql.OVERLAP_CONFLICTS_SQL,
    quality.city_slug_coverage: quality_sql.SLUG_COVERAGE_SQL,
    streams.stream_weather_refresh: weather_sql.STACKED_FACTS_SQL,
    streams.stream_daily_weather: streams_sql.RUNNING_DAYS_SQL,
    streams.stream_latest_hours: streams_sql.LATEST_HOURS_SQL,
    streams.stream_load_monitor: streams_sql.DAILY_ARRIVALS_SQL,
    streams.stream_attractions_refresh: activities_sql.ATTRACTIONS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a comparison future per selected test. Small queries are latency-bound, so they run concurrently."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, tables): pool.submit(
                compare, query, request.getfixturevalue(tables)
            )
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
