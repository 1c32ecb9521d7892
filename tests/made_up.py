"""Test data builders. All cities, places, weather readings and documents in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairweather.schemas import MEASURES
from fairweather.sources.inputs import INPUT_SCHEMAS, input_path

parse_timestamp = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are set to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_inputs(input_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_path(str(input_dir), name),
        )
    return str(input_dir)


def city(
    city_id,
    name,
    population=None,
    lat=None,
    lng=None,
    country="Veldrunia",
    iso2="VD",
    admin_name=None,
) -> dict:
    location = dict(lat=lat, lng=lng, country=country, iso2=iso2, admin_name=admin_name)
    return dict(city_id=city_id, city=name, population=population, **location)


def make_gazetteer_place(
    place_id, name, population=None, latitude=0.0, longitude=0.0, country="Veldrunia"
) -> dict:
    location = dict(
        latitude=latitude, longitude=longitude, country=country, country_code="VD"
    )
    return dict(place_id=place_id, name=name, population=population, **location)


def place(xid, lat=None, lon=None, name=None, rate=3, kinds=None) -> dict:
    return dict(xid=xid, name=name, rate=rate, kinds=kinds, lat=lat, lon=lon)


def hour(
    ts,
    temperature=None,
    rain=None,
    uv=None,
    sunshine=None,
    city="arden",
    file="a",
    loaded="2027-01-01",
) -> dict:
    measures = dict(zip(MEASURES, (temperature, rain, uv, sunshine)))
    return dict(
        city=city,
        ts=parse_timestamp(ts),
        source_file=file,
        loaded_at=parse_timestamp(loaded),
        **measures,
    )


def make_document(key: str, body: str, landed: str = "2026-01-01") -> dict:
    return dict(object_key=key, landed_at=parse_timestamp(landed), body=body)


def write_documents(root: str, *documents: dict) -> None:
    """Write documents as files under the root directory, simulating an external producer."""
    for document in documents:
        path = Path(root, document["object_key"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(document["body"].encode())


def make_weather_body(*hourly_rows: tuple, **overrides) -> str:
    """Build a weather JSON payload from (time, temperature, rain, uv, sunshine) tuples."""
    series = {
        name: [row[index] for row in hourly_rows]
        for index, name in enumerate(("time", *MEASURES))
    }
    return json.dumps({"latitude": 1.5, "longitude": 2.5, "hourly": series} | overrides)


def make_weather_file(slug: str, label: str, body: str) -> dict:
    return make_document(f"bronze/weather/{slug}/{slug}_{label}.json", body)


def make_feature(xid, name, rate, dist, lat, lon, kinds=None) -> dict:
    properties = dict(xid=xid, name=name, dist=dist, rate=rate, kinds=kinds)
    return dict(
        type="Feature", geometry=dict(coordinates=[lon, lat]), properties=properties
    )


def make_activity_file(slug: str, features: list, page: str = "") -> dict:
    body = json.dumps({"type": "FeatureCollection", "features": features})
    return make_document(f"bronze/activities/{slug}/{slug}_activities{page}.json", body)
