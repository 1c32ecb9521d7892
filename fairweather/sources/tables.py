"""Warehouse table definitions: path, schema and storage layout.

Published tables are stored as CSV for reporting tools; upstream layers are stored as Parquet.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from fairweather.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_COLUMNS,
    BIGINT,
    CITY_SCHEMA,
    CITY_COLUMNS,
    DAILY_MEASURES,
    DATE,
    DOUBLE,
    FACT_MEASURES,
    HOURLY_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    make_struct,
)


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column named ``column``, computed from the SQL ``expression``."""

    column: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are partitioned by ``partitioning``, then by a hash of the ``bucket_by`` column.

    ``order`` is a global sort order for unpartitioned tables and a per-file sort order for partitioned ones.
    """

    path: str
    schema: StructType
    csv: bool = False
    order: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    bucket_by: str | None = None
    keeps_extra_columns: bool = False

    @property
    def levels(self) -> list[str]:
        """The partition column names, outermost first."""
        return ([self.partitioning.column] if self.partitioning else []) + (
            ["bucket"] if self.bucket_by else []
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _partition_by_year(column: str) -> Partitioning:
    return Partitioning("year", f"year({column})")


def _partition_by_month(column: str) -> Partitioning:
    return Partitioning("year_month", f"year({column}) * 100 + month({column})")


def get_table_by_path(path: str) -> Table:
    """Return the table stored at ``path``, relative to the warehouse root."""
    tables_by_path = {
        table.path: table for table in globals().values() if isinstance(table, Table)
    }
    if path not in tables_by_path:
        raise ValueError(
            f"There is no table {path}. Choose from {', '.join(sorted(tables_by_path))}."
        )
    return tables_by_path[path]


_BATCH_PARTITIONING = Partitioning("batch", "batch_id")

# Cities

BRONZE_CITIES = Table("bronze/cities", make_struct(object_key=STRING, **CITY_COLUMNS))
CATALOGUE = Table(
    "silver/catalogue",
    make_struct(**CITY_COLUMNS, change=STRING),
    bucket_by="city_id",
    keeps_extra_columns=True,
)
CITY_VERSIONS = Table(
    "silver/city_versions",
    make_struct(
        **{"city_id": BIGINT, "version": INT} | CITY_COLUMNS,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)
SILVER_CITIES = Table("silver/cities", CITY_SCHEMA, keeps_extra_columns=True)
DIM_CITY = Table(
    "gold/dim_city",
    make_struct(
        city=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        country=STRING,
        country_code=STRING,
        population=BIGINT,
    ),
    csv=True,
)

# Weather

WEATHER_UNITS = Table(
    "bronze/weather_units", make_struct(field=STRING, unit=STRING), csv=True
)
SILVER_WEATHER = Table(
    "silver/weather_daily",
    make_struct(
        city=STRING,
        date=DATE,
        month=INT,
        month_year=STRING,
        **DAILY_MEASURES,
        daily_sunshine_hours=DOUBLE,
        source_file=STRING,
    ),
    order=("city", "date"),
    partitioning=_partition_by_year("date"),
    bucket_by="city",
)
LATEST_DAYS = Table(
    "silver/weather_latest_days",
    make_struct(
        city=STRING,
        date=DATE,
        source_file=STRING,
        **DAILY_MEASURES,
        load_time=TIMESTAMP,
        change=STRING,
    ),
    order=("city", "date"),
    partitioning=_partition_by_year("date"),
    bucket_by="city",
)
RUNNING_DAYS = Table(
    "silver/weather_running_days",
    make_struct(
        city=STRING,
        date=DATE,
        source_file=STRING,
        hour_count=BIGINT,
        **DAILY_MEASURES,
        temperature_count=BIGINT,
        batch_id=BIGINT,
    ),
    order=("city", "date"),
    partitioning=_partition_by_year("date"),
    bucket_by="city",
)
LATEST_HOURS = Table(
    "silver/weather_latest_hours",
    HOURLY_SCHEMA,
    order=("city", "ts"),
    partitioning=_partition_by_month("ts"),
    bucket_by="city",
)
MONTHLY_FACT = Table(
    "gold/fact_weather_monthly_by_year",
    make_struct(city=STRING, month_year=STRING, **FACT_MEASURES),
    csv=True,
)
SEASONAL_FACT = Table(
    "gold/fact_weather_l3y_avg",
    make_struct(city=STRING, month=INT, **FACT_MEASURES),
    csv=True,
)

# Activities

_CATEGORY_COLUMNS = dict(
    name=STRING, kind=STRING, rate=INT, dist=DOUBLE, lat=DOUBLE, lon=DOUBLE
)

SILVER_ACTIVITIES = Table(
    "silver/activities",
    make_struct(**ACTIVITY_COLUMNS, source_file=STRING),
    bucket_by="city",
)
SILVER_ATTRACTIONS = Table("silver/attractions", ACTIVITY_SCHEMA, bucket_by="city")
ATTRACTIONS = Table(
    "gold/fact_city_attractions",
    ACTIVITY_SCHEMA,
    csv=True,
    order=("city", "-rate", "name"),
)
ACTIVITIES_BY_CATEGORY = Table(
    "gold/fact_city_activities_by_category",
    make_struct(city=STRING, **_CATEGORY_COLUMNS),
    csv=True,
    order=("city", "name", "kind", "-rate"),
)
ACTIVITY_COUNTS = Table(
    "gold/fact_activity_counts",
    make_struct(city=STRING, kind=STRING, attraction_count=BIGINT),
    csv=True,
    order=("city", "-attraction_count", "kind"),
)
CATALOGUE_ATTRACTIONS = Table(
    "gold/catalogue_attractions",
    make_struct(
        city_id=BIGINT,
        id=STRING,
        name=STRING,
        dist=DOUBLE,
        rate=INT,
        kinds=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
    ),
)
CATALOGUE_ACTIVITIES_BY_CATEGORY = Table(
    "gold/catalogue_activities_by_category",
    make_struct(city_id=BIGINT, **_CATEGORY_COLUMNS),
)
CATALOGUE_ACTIVITY_COUNTS = Table(
    "gold/catalogue_activity_counts",
    make_struct(city_id=BIGINT, kind=STRING, attraction_count=BIGINT),
)
LANDMARKS = Table(
    "gold/landmarks",
    make_struct(
        landmark_id=STRING,
        name=STRING,
        rate=INT,
        kinds=STRING,
        categories=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        object_count=BIGINT,
        spelling_count=BIGINT,
    ),
)
LANDMARK_OBJECTS = Table(
    "gold/landmark_objects", make_struct(xid=STRING, landmark_id=STRING)
)

STAR_SCHEMA = (
    DIM_CITY,
    MONTHLY_FACT,
    SEASONAL_FACT,
    ATTRACTIONS,
    ACTIVITIES_BY_CATEGORY,
    ACTIVITY_COUNTS,
)

# Ingestion and data quality reports

_PROCESSED_FILE_SCHEMA = make_struct(
    object_key=STRING, city=STRING, status=STRING, reason=STRING, batch_id=BIGINT
)
_WEATHER_LOAD_SCHEMA = make_struct(
    object_key=STRING,
    city=STRING,
    status=STRING,
    file_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    hours=BIGINT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
)
_ARRIVAL_COLUMNS = dict(late_rows=BIGINT, oldest_ts=TIMESTAMP, newest_ts=TIMESTAMP)

CITIES_WITHOUT_ID = Table("reports/cities_without_id", BRONZE_CITIES.schema)
BACKFILL_OUTCOMES = Table("reports/weather_backfill", _WEATHER_LOAD_SCHEMA)
MONTHLY_LOAD_OUTCOMES = Table("reports/weather_monthly_load", _WEATHER_LOAD_SCHEMA)
REQUESTED_LOAD_OUTCOMES = Table("reports/weather_requested_loads", _WEATHER_LOAD_SCHEMA)
CATCH_UP_OUTCOMES = Table("reports/weather_catch_up_loads", _WEATHER_LOAD_SCHEMA)
FILLED_GAPS = Table(
    "reports/weather_filled_gaps",
    make_struct(
        city=STRING,
        start_date=DATE,
        end_date=DATE,
        object_key=STRING,
        status=STRING,
        hours=BIGINT,
        filled_days=BIGINT,
    ),
)
ACTIVITY_LOAD_OUTCOMES = Table(
    "reports/activities_load",
    make_struct(city_id=BIGINT, city=STRING, status=STRING, feature_count=BIGINT),
)
WEATHER_FILES = Table(
    "reports/weather_files", _PROCESSED_FILE_SCHEMA, partitioning=_BATCH_PARTITIONING
)
ACTIVITY_FILES = Table(
    "reports/activity_files", _PROCESSED_FILE_SCHEMA, partitioning=_BATCH_PARTITIONING
)
RECONCILIATION = Table(
    "reports/reconciliation",
    make_struct(
        **dict.fromkeys(("object_key", "source", "city", "outcome", "reason"), STRING),
        **dict.fromkeys(
            ("input_rows", "silver_rows", "superseded_rows", "stored_rows"), BIGINT
        ),
        status=STRING,
    ),
)
TABLE_PROFILES = Table(
    "reports/table_profiles",
    make_struct(
        table_name=STRING,
        column_name=STRING,
        **dict.fromkeys(
            ("row_count", "value_count", "distinct_count", "duplicate_count"), BIGINT
        ),
        **dict.fromkeys(
            ("mean_value", "std_dev", "min_value", "p25", "p50", "p75", "max_value"),
            DOUBLE,
        ),
    ),
)
QUARANTINED_WEATHER = Table(
    "reports/quarantined_weather",
    make_struct(object_key=STRING, city=STRING, reason=STRING, body=STRING),
)
LOAD_ARRIVALS = Table(
    "reports/load_arrivals",
    make_struct(
        load_date=DATE,
        city=STRING,
        source_file=STRING,
        row_count=BIGINT,
        **_ARRIVAL_COLUMNS,
        batch_id=BIGINT,
    ),
    partitioning=_partition_by_month("load_date"),
)
DAILY_ARRIVALS = Table(
    "reports/daily_arrivals",
    make_struct(
        load_date=DATE, row_count=BIGINT, load_count=BIGINT, **_ARRIVAL_COLUMNS
    ),
    partitioning=_partition_by_month("load_date"),
)
