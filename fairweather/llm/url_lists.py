"""Point-in-time matching of captures against URL blocklists and allowlists.

Domains change owners and lists are corrected, so the current lists would misclassify an old crawl. Dated list entries
are converted to validity intervals, and an as-of join finds those that were active on each capture's fetch date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    date_sub,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    unix_date,
)

from fairweather.execution import materialize_with_metric
from fairweather.llm.columns import constant_array, row_key
from fairweather.llm.frames import with_lookup_column
from fairweather.operators.joins import lookup_join

# Ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_scope(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert entries of (list_name, pattern, action, listed_on, expires_on) into validity intervals.

    A pattern is a domain with an optional path. An entry is valid from ``listed_on`` (inclusive) until it expires or
    is superseded by the list's next entry for the pattern (exclusive). ``remove`` only closes the previous interval.
    Entries with the same list, pattern and date are deduplicated by strictest action, then latest expiry. Entries
    without a host, a date or one of the ``ACTIONS`` are ignored.
    """
    pattern = col("pattern")
    parsed_df = entries_df.select(
        "list_name",
        _build_scope(_host_labels(pattern), _path_segments(pattern)).alias("scope"),
        size(_host_labels(pattern)).alias("host_depth"),
        size(_path_segments(pattern)).alias("path_depth"),
        array_position(constant_array(ACTIONS, "string"), col("action"))
        .cast("int")
        .alias("strictness"),
        to_date("listed_on").alias("valid_from"),
        to_date("expires_on").alias("expires_on"),
    ).filter("host_depth > 0 AND strictness > 0 AND valid_from IS NOT NULL")
    # Deduplicate to one row per day to bound the window partitions below, even for frequently listed patterns.
    daily_df = parsed_df.groupBy(
        "list_name", "scope", "host_depth", "path_depth", "valid_from"
    ).agg(
        F.max(struct("strictness", isnull("expires_on"), "expires_on")).alias("entry")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("list_name", "scope").orderBy("valid_from")
    )
    action = element_at(constant_array(ACTIONS, "string"), col("entry.strictness"))
    intervals_df = daily_df.withColumns(
        {"valid_to": least(next_valid_from, "entry.expires_on"), "action": action}
    ).drop("entry")
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def flag_blocked_captures(
    captures_df: DataFrame, entries_df: DataFrame, num_periods: int = 16
) -> DataFrame:
    """Add ``blocked`` and the best matching ``entry`` (list_name, scope, action, valid_from, valid_to) to the captures.

    An entry matches a ``url`` on its host or a parent domain, and on a path prefix of whole segments. Among entries
    valid on the ``fetched_at`` date, precedence is: longest host, longest path, ``block`` over ``allow``, latest entry,
    then greatest list name. The crawl's date range is bucketed into ``num_periods`` periods that form part of the join
    key. This spreads a hot host across tasks and avoids joining each capture to most of that host's history.

    A capture with no matching entry, host or timestamp is not blocked and has a null entry. Duplicate captures get the
    same result, existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    url = col("url")
    fetch_date = to_date("fetched_at")
    join_key = row_key("url", url, fetch_date)
    intervals_df, (max_host_depth, max_path_depth) = materialize_with_metric(
        build_validity_intervals(entries_df),
        struct(F.max("host_depth"), F.max("path_depth")),
    )
    fetches_df, (first_day, last_day) = materialize_with_metric(
        captures_df.select(join_key.alias("key"), url, fetch_date.alias("day"))
        .dropna()
        .distinct(),
        struct(unix_date(F.min("day")), unix_date(F.max("day"))),
    )
    period_days = ((last_day or 0) - (first_day or 0)) // num_periods + 1

    def to_period(date: Column) -> Column:
        return floor((unix_date(date) - (first_day or 0)) / period_days)

    first_period = greatest(to_period(col("valid_from")), lit(0))
    last_period = least(to_period(date_sub("valid_to", 1)), lit(num_periods - 1))
    active_df = intervals_df.filter(first_period <= last_period).withColumn(
        "period", explode(sequence(first_period, last_period))
    )
    candidates_df = _explode_candidate_scopes(
        fetches_df, max_host_depth or 1, max_path_depth or 0
    ).withColumn("period", to_period(col("day")))
    matches_df = lookup_join(candidates_df, active_df, ["scope", "period"]).filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )

    entry = struct("list_name", "scope", "action", "valid_from", "valid_to")
    precedence = struct(
        "host_depth", "path_depth", col("action") == "block", "valid_from", "list_name"
    )
    annotated_df = with_lookup_column(
        captures_df,
        join_key,
        matches_df.groupBy("key").agg(max_by(entry, precedence)),
        "entry",
    )
    return annotated_df.withColumn("blocked", col("entry.action").eqNullSafe("block"))


def _explode_candidate_scopes(
    fetches_df: DataFrame, max_host_depth: int, max_path_depth: int
) -> DataFrame:
    """Explode each URL into one row per domain suffix and path prefix, up to the maximum depths used by the lists."""
    labels = col("labels")
    segments = col("segments")
    parsed_df = fetches_df.withColumns(
        {"labels": _host_labels(col("url")), "segments": _path_segments(col("url"))}
    )
    exploded_df = (
        parsed_df.filter(size(labels) > 0)
        .withColumn(
            "in_host",
            explode(sequence(lit(1), least(size(labels), lit(max_host_depth)))),
        )
        .withColumn(
            "in_path",
            explode(sequence(lit(0), least(size(segments), lit(max_path_depth)))),
        )
    )
    scope = _build_scope(
        F.slice(labels, -col("in_host"), col("in_host")),
        F.slice(segments, 1, col("in_path")),
    )
    return exploded_df.select("key", "day", scope.alias("scope"))
