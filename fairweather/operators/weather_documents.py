"""Validate, flatten, summarise and assemble raw weather documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    inline,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    map_entries,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fairweather.execution import evaluate_once, materialize
from fairweather.functions.dates import (
    calendar_parts,
    to_local_date,
    format_minute,
    parse_minute,
)
from fairweather.functions.keys import file_name_from_key
from fairweather.functions.payloads import (
    parse_json_object,
    to_json_with_nulls,
    sorted_json_keys,
)
from fairweather.operators.bronze import get_file_statuses, select_json_documents
from fairweather.operators.weather_days import aggregate_daily_per_load, last_load_wins
from fairweather.schemas import (
    DAILY_MEASURES,
    MEASURES,
    WEATHER_BODY_SCHEMA,
    make_struct,
)

# The units in which the weather source reports each hourly field.
HOURLY_UNITS = {
    "time": "iso8601",
    "temperature_2m": "°C",
    "rain": "mm",
    "uv_index": "",
    "sunshine_duration": "s",
}


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse the ``.json`` documents into their top-level fields, parsed ``times`` and a rejection ``reason``.

    The reason is the first failed check, in order: bad_json, missing_array, unequal_lengths, bad_time.
    It is null for valid documents.
    """
    parsed = evaluate_once(
        select_json_documents(documents),
        "content",
        parse_json_object("body", WEATHER_BODY_SCHEMA),
    )
    parsed = evaluate_once(
        parsed,
        "times",
        transform("content.hourly.time", lambda time: parse_minute(time)),
    )

    hourly = col("content.hourly")
    lengths = [array_size(hourly[name]) for name in ("time", *MEASURES)]
    reason = (
        when(col("content").isNull(), "bad_json")
        .when(sum(lengths).isNull(), "missing_array")
        .when(least(*lengths) != greatest(*lengths), "unequal_lengths")
        .when(
            size(array_compact("times")) != size(array_compact(hourly["time"])),
            "bad_time",
        )
    )
    return parsed.select(
        "object_key", "city", "body", "content.*", "times", reason.alias("reason")
    )


def rejected(documents: DataFrame) -> DataFrame:
    """Return the documents that fail validation, with the rejection reason and raw body."""
    return (
        validate_documents(documents)
        .filter(col("reason").isNotNull())
        .select("object_key", "city", "reason", "body")
    )


def _accepted_hours_column() -> Column:
    hours = arrays_zip(
        col("times").alias("ts"),
        *[col(f"hourly.{name}").alias(name) for name in MEASURES],
    )
    return when(col("reason").isNull(), hours)


def flatten_hours(documents: DataFrame) -> DataFrame:
    """Explode accepted documents to one row per 1-based array ``position``, dropping null timestamps."""
    hours = validate_documents(documents).select(
        "object_key",
        "city",
        posexplode(_accepted_hours_column()).alias("index", "hour"),
    )
    valid_hours = hours.select(
        "object_key", (col("index") + 1).alias("position"), "city", "hour.*"
    ).dropna(subset="ts")
    with_dates = valid_hours.withColumn("date", to_local_date("ts")).withColumns(
        calendar_parts("date")
    )
    return with_dates.select(
        "object_key", "position", "city", "ts", "date", "month", "month_year", *MEASURES
    )


def flatten_hours_with_location(documents: DataFrame) -> DataFrame:
    """Explode accepted documents to one row per array position, with the file name and coordinates."""
    return validate_documents(documents).select(
        "city",
        file_name_from_key().alias("file_name"),
        "latitude",
        "longitude",
        inline(_accepted_hours_column()),
    )


def digest(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Compute daily aggregates, rejections and per-document ``extra_columns`` for silver, parsing documents only once.

    An accepted document yields one row per day, and a rejected one a single row with the ``reason``. The object key
    is in ``source_file``. Split the result with ``extract_accepted_days`` and ``extract_rejections``.
    """
    validated = validate_documents(documents).withColumns(
        {"source_file": col("object_key"), **extra_columns}
    )
    hours = validated.select(
        "city",
        "source_file",
        "reason",
        *extra_columns,
        inline_outer(_accepted_hours_column()),
    )
    return aggregate_daily_per_load(hours, carry=["reason", *extra_columns])


def extract_accepted_days(digest_df: DataFrame) -> DataFrame:
    """Return the ``aggregate_daily_per_load`` rows of the accepted documents in the output of ``digest``."""
    return digest_df.filter(col("date").isNotNull()).drop("reason")


def extract_rejections(digest_df: DataFrame) -> DataFrame:
    """Return (object_key, city, reason) for each rejected document in the output of ``digest``."""
    return digest_df.dropna(subset="reason").select(
        col("source_file").alias("object_key"), "city", "reason"
    )


def _count_days_per_document(
    documents: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Count each ``.json`` document's ``days`` and the ``silver_days`` that remain after deduplication.

    The result also includes the rejection reason and any ``extra_columns``.
    """
    digest_df = materialize(digest(documents, **extra_columns).drop(*DAILY_MEASURES))
    day_counts = digest_df.groupBy("source_file", "city", "reason", *extra_columns).agg(
        count("date").alias("days")
    )
    silver_counts = (
        last_load_wins(extract_accepted_days(digest_df))
        .groupBy("source_file")
        .agg(count("*").alias("silver_days"))
    )
    counts = day_counts.join(silver_counts, "source_file", "left").fillna(
        {"silver_days": 0}
    )
    return counts.withColumnRenamed("source_file", "object_key")


def reconcile_files(documents: DataFrame) -> DataFrame:
    """Extend ``get_file_statuses`` with each file's counts of input hours, silver days and superseded days."""
    counts = _count_days_per_document(
        documents, input_rows=when(col("reason").isNull(), size("times").cast("bigint"))
    )
    superseded_rows = (col("days") - col("silver_days")).alias("superseded_rows")
    row_counts = counts.select(
        "object_key",
        "input_rows",
        col("silver_days").alias("silver_rows"),
        superseded_rows,
    )
    return get_file_statuses(documents, counts).join(row_counts, "object_key", "left")


def extract_declared_units(documents: DataFrame) -> DataFrame:
    """Return the distinct (field, unit) pairs declared by well-formed documents. Empty units become null."""
    content = parse_json_object(
        "body", make_struct(hourly_units=WEATHER_BODY_SCHEMA["hourly_units"].dataType)
    )
    declared_units = select_json_documents(documents).select(
        explode(content["hourly_units"]).alias("field", "unit")
    )
    return declared_units.select(
        "field", nullif("unit", lit("")).alias("unit")
    ).distinct()


def find_unit_conflicts(documents: DataFrame) -> DataFrame:
    """Return each field that a document reports in an unexpected unit, with the document's ``silver_days`` count.

    Silver does no unit conversion, so these days can put Fahrenheit values into Celsius fact columns, for example.
    """
    expected_units = create_map(
        *[lit(text) for entry in HOURLY_UNITS.items() for text in entry]
    )
    unexpected_units = F.filter(
        map_entries("hourly_units"),
        lambda entry: entry["value"] != expected_units[entry["key"]],
    )
    conflicts = _count_days_per_document(documents, unexpected=unexpected_units).select(
        "*", inline("unexpected").alias("field", "unit")
    )
    expected_unit = expected_units[col("field")].alias("expected_unit")
    return conflicts.select(
        "object_key", "city", "field", "unit", expected_unit, "silver_days"
    )


def summarise(documents: DataFrame) -> DataFrame:
    """Return the top-level keys, coordinates, temperature unit and unparsed time range of each well-formed document."""
    parsed = evaluate_once(
        select_json_documents(documents),
        "content",
        parse_json_object("body", WEATHER_BODY_SCHEMA),
    )
    times = col("content.hourly.time")
    return parsed.filter(col("content").isNotNull()).select(
        "object_key",
        sorted_json_keys("body").alias("top_keys"),
        "content.latitude",
        "content.longitude",
        col("content.hourly_units")["temperature_2m"].alias("temperature_unit"),
        array_size(times).alias("hours"),
        array_min(times).alias("first_time"),
        array_max(times).alias("last_time"),
    )


def assemble(hours: DataFrame, places: DataFrame, key: str = "object_key") -> DataFrame:
    """Serialize ``hours`` to one JSON document per ``key``, taking object_key, latitude and longitude from ``places``.

    Each document is returned as consecutive rows of ``body`` fragments, numbered by ``piece``. A fragment holds one
    array's values for one day or, for rows with a ``slice``, for one hour and slice. Fragments are serialized in
    parallel, then sorted in a single task per document. The last row has the document's overall ``hours``,
    ``first_ts`` and ``last_ts``.
    """
    if "slice" not in hours.columns:
        hours = hours.withColumn("slice", lit(None).cast("bigint"))
    chunk_start = when(
        col("slice").isNull(), to_local_date("ts").cast("timestamp_ntz")
    ).otherwise(col("ts"))
    # The date is a redundant grouping key, but it avoids a second shuffle when the input is already partitioned by day.
    chunks = hours.groupBy(
        key, to_local_date("ts"), chunk_start.alias("start"), "slice"
    ).agg(sort_array(collect_list(struct("ts", *MEASURES))).alias("series"))
    arrays = [
        transform("series.ts", lambda ts: format_minute(ts)),
        *[col(f"series.{name}") for name in MEASURES],
    ]
    fragments = chunks.select(
        key,
        "start",
        "slice",
        size("series").alias("hours"),
        array_min("series.ts").alias("first_ts"),
        array_max("series.ts").alias("last_ts"),
        posexplode(
            array(*[btrim(to_json_with_nulls(values), lit("[]")) for values in arrays])
        ).alias("array", "values"),
    )

    units_struct = struct(
        *[lit(unit).alias(name) for name, unit in HOURLY_UNITS.items()]
    ).alias("hourly_units")
    header = regexp_replace(
        to_json_with_nulls(struct("latitude", "longitude", units_struct)),
        r"}\z",
        ',"hourly":{"time":[',
    )
    array_prefixes = array(header, *[lit(f'],"{name}":[') for name in MEASURES])
    document_window = Window.partitionBy(key).orderBy("array", "start", "slice")
    cumulative_window = document_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix = when(lag("array").over(document_window) == col("array"), ",").otherwise(
        array_prefixes[col("array")]
    )
    suffix = when(lead("array").over(document_window).isNull(), "]}}")
    locations = places.select(
        *dict.fromkeys([key, "object_key", "latitude", "longitude"])
    )
    return fragments.join(locations, key, "left").select(
        "object_key",
        row_number().over(document_window).alias("piece"),
        concat_ws("", prefix, "values", suffix).alias("body"),
        F.sum(when(col("array") == 0, col("hours")))
        .over(cumulative_window)
        .alias("hours"),
        F.min("first_ts").over(cumulative_window).alias("first_ts"),
        F.max("last_ts").over(cumulative_window).alias("last_ts"),
    )
