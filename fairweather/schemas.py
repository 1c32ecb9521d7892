"""Schemas for the input tables and raw documents, plus column definitions shared by several tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def make_struct(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The four measures of an hourly weather reading.
MEASURES = ("temperature_2m", "rain", "uv_index", "sunshine_duration")

CITY_COLUMNS = dict(
    city_id=BIGINT,
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    country=STRING,
    iso2=STRING,
    admin_name=STRING,
    population=BIGINT,
)
ACTIVITY_COLUMNS = dict(
    id=STRING,
    city=STRING,
    name=STRING,
    feature=STRING,
    dist=DOUBLE,
    rate=INT,
    kinds=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
)
DAILY_MEASURES = dict(
    daily_sunshine_seconds=DOUBLE,
    daily_avg_temperature=DOUBLE,
    daily_max_temperature=DOUBLE,
    daily_min_temperature=DOUBLE,
    daily_rain=DOUBLE,
    daily_max_uv=DOUBLE,
)
FACT_MEASURES = dict(
    avg_daily_sunshine_hours=DOUBLE,
    avg_temperature_celsius=DOUBLE,
    max_temperature_celsius=DOUBLE,
    min_temperature_celsius=DOUBLE,
    avg_daily_rainfall_mm=DOUBLE,
    avg_peak_uv_index=DOUBLE,
)

CITY_SCHEMA = make_struct(**CITY_COLUMNS)
ACTIVITY_SCHEMA = make_struct(**ACTIVITY_COLUMNS)
GAZETTEER_SCHEMA = make_struct(
    place_id=BIGINT,
    name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=STRING,
    country_code=STRING,
    population=BIGINT,
)
LOAD_REQUEST_SCHEMA = make_struct(
    request_id=BIGINT,
    city=STRING,
    load_type=STRING,
    run_date=DATE,
    start_date=DATE,
    end_date=DATE,
)
HOURLY_SCHEMA = make_struct(
    city=STRING,
    ts=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    source_file=STRING,
    loaded_at=TIMESTAMP
)
PLACE_SCHEMA = make_struct(
    xid=STRING, name=STRING, rate=INT, kinds=STRING, lat=DOUBLE, lon=DOUBLE
)
KIND_SCHEMA = make_struct(kind=STRING, parent_kind=STRING)

# One row per raw file: its object key, ingestion timestamp and full contents.
DOCUMENT_SCHEMA = make_struct(object_key=STRING, landed_at=TIMESTAMP, body=STRING)

# Weather document body: parallel arrays, one for the timestamps and one per measure.
WEATHER_BODY_SCHEMA = make_struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    hourly_units=MapType(STRING, STRING),
    hourly=make_struct(
        time=ArrayType(STRING), **dict.fromkeys(MEASURES, ArrayType(DOUBLE))
    ),
)

# Activities document body: a GeoJSON feature collection with coordinates in [lon, lat] order.
ACTIVITIES_BODY_SCHEMA = make_struct(
    type=STRING,
    features=ArrayType(
        make_struct(
            type=STRING,
            geometry=make_struct(coordinates=ArrayType(DOUBLE)),
            properties=make_struct(
                xid=STRING, name=STRING, dist=DOUBLE, rate=INT, kinds=STRING
            ),
        )
    ),
)
