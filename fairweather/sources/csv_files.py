"""CSV I/O in a portable format that round-trips losslessly: a header row, UTF-8 and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from fairweather.execution import materialize
from fairweather.functions.payloads import CSV_QUOTE_OPTIONS

_CSV_OPTIONS = CSV_QUOTE_OPTIONS | {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them when
# nullValue is set to something else, so use Unicode noncharacters, which should not appear in real text.
_NULL_SENTINEL = "\ufdd0\uffff"

# Multiline CSV files are not splittable, so cap the file size to bound the work per read task.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory. Sort order is preserved across files in file name order."""
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, lineSep="\n", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files as string columns named by their shared header. Only empty fields become null."""
    return spark.read.csv(path, multiLine=True, enforceSchema=False, **_CSV_OPTIONS)


def add_record_positions(df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``position`` column to the output of ``read_csv``, numbering records across all files.

    Each file is read sequentially by a single task, so its records get consecutive IDs. Computing the file
    offsets therefore only requires sorting one row per file.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_file": col("_metadata.file_name"), "_id": monotonically_increasing_id()}
        )
    )
    file_stats_df = indexed_df.groupBy("_file").agg(
        count("*").alias("records"), F.max("_id").alias("last_id")
    )
    # Sort numerically because part numbers exceed their zero padding from 100,000 onward.
    part_number = regexp_extract("_file", r"\Apart-(\d+)", 1).try_cast("bigint")
    last_position = F.sum("records").over(Window.orderBy(part_number, "_file"))
    offsets_df = file_stats_df.select(
        "_file", (last_position - col("last_id")).alias("_shift")
    )
    return indexed_df.join(offsets_df, "_file").select(
        (col("_id") + col("_shift")).alias("position"), *df.columns
    )
