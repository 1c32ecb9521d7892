"""Readers that load input tables with their declared schemas. An input directory stores each as ``{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fairweather import schemas
from fairweather.operators.catalogue import conform_city_schema, cast_city_columns
from fairweather.sources.csv_files import read_csv_as_strings

BYTES_PER_BATCH = 64 * 2**30

INPUT_SCHEMAS = {
    "city_catalogue": schemas.CITY_SCHEMA,
    "catalogue_files": schemas.DOCUMENT_SCHEMA,
    "gazetteer": schemas.GAZETTEER_SCHEMA,
    "load_requests": schemas.LOAD_REQUEST_SCHEMA,
    "weather_hourly": schemas.HOURLY_SCHEMA,
    "weather_files": schemas.DOCUMENT_SCHEMA,
    "poi_places": schemas.PLACE_SCHEMA,
    "activity_files": schemas.DOCUMENT_SCHEMA,
    "poi_kinds": schemas.KIND_SCHEMA,
}


def input_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_as(name: str, spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet from any path using the schema of the named input table."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from an input directory."""
    return read_as(name, spark, input_path(folder, name))


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from an input directory, in the order given."""
    return [read_input(spark, folder, name) for name in names]


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the city catalogue from Parquet or, if the path ends in ``.csv``, from a CSV file or directory.

    Columns are resolved by name, so they can be in any order, and extra columns are preserved. ``id`` is accepted as
    an alias for ``city_id``. Both the ID column and ``admin_name`` are optional; see ``conform_city_schema``.
    """
    is_csv = path.endswith(".csv")
    df = read_csv_as_strings(spark, path) if is_csv else spark.read.parquet(path)
    if "city_id" not in df.columns:
        df = df.withColumnRenamed("id", "city_id")
    return conform_city_schema(cast_city_columns(df) if is_csv else df)


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, bytes_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader that reads at least one file per micro-batch and does not skip files by age."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def stream_hours(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream hourly weather from Parquet files as they arrive in a directory."""
    return build_file_stream_reader(
        spark, schemas.HOURLY_SCHEMA, bytes_per_batch
    ).parquet(folder)
