"""Type 2 slowly changing dimension (SCD2) history of catalogue cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from fairweather.execution import materialize
from fairweather.operators.joins import lookup_join
from fairweather.operators.ranking import first_per_group
from fairweather.schemas import CITY_COLUMNS, TIMESTAMP

_MIN_DAY_SENTINEL = -(2**31)


def build_city_versions(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """Create a 1-based ``version`` for each city's catalogue row and each later record that changes a value.

    A version is valid from its record's arrival (null for the catalogue row) until the next version's (null if current).
    Records with the same arrival time are deduplicated to the last record of the last file. Changes are detected
    within each day and then across days, so a frequently redelivered city does not skew a single task.
    """
    attributes = struct(*[name for name in CITY_COLUMNS if name != "city_id"]).alias(
        "values"
    )
    deduplicated = first_per_group(
        records.dropna(subset="city_id"),
        ["city_id", "landed_at"],
        ["-object_key", "-record_number"],
    )
    initial = catalogue.select(
        "city_id", lit(None).cast(TIMESTAMP).alias("valid_from"), attributes
    )
    states = initial.union(deduplicated.select("city_id", "landed_at", attributes))
    with_day = states.withColumn(
        "day", coalesce(unix_date(to_date("valid_from")), lit(_MIN_DAY_SENTINEL))
    )

    day_window = Window.partitionBy("city_id", "day").orderBy("valid_from")
    changed = with_day.withColumn(
        "repeats", lag("values").over(day_window).eqNullSafe(col("values"))
    ).filter("!repeats")
    changes = materialize(
        changed.withColumns(
            {
                "step": row_number().over(day_window),
                "valid_to": lead("valid_from").over(day_window),
            }
        )
    )
    versions = lookup_join(
        changes, _summarise_daily_changes(changes), ["city_id", "day"]
    ).filter("step > continued")
    return versions.select(
        "city_id",
        (col("versions_before") + col("step") - col("continued"))
        .cast("int")
        .alias("version"),
        "values.*",
        "valid_from",
        coalesce("valid_to", "next_opening").alias("valid_to"),
    )


def _summarise_daily_changes(changes: DataFrame) -> DataFrame:
    """Return, per city and day, the number of earlier versions and the start of the next version on a later day.

    ``continued`` is 1 if the day's first state equals the last state of the previous day with records, else 0.
    """
    days = changes.groupBy("city_id", "day").agg(
        count("*").alias("steps"),
        min_by(struct("values", "valid_from", "valid_to"), "step").alias("first"),
        max_by("values", "step").alias("last"),
    )
    asc_window, desc_window = (
        Window.partitionBy("city_id").orderBy(order("day")) for order in (asc, desc)
    )
    earlier_days, later_days = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    days = days.withColumn(
        "continued",
        lag("last").over(asc_window).eqNullSafe(col("first.values")).cast("int"),
    )
    first_version_start = when(col("continued") == 1, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    return days.select(
        "city_id",
        "day",
        "continued",
        coalesce(
            F.sum(col("steps") - col("continued")).over(earlier_days), lit(0)
        ).alias("versions_before"),
        F.min(first_version_start).over(later_days).alias("next_opening"),
    )
