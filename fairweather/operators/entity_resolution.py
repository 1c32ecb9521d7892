"""Entity resolution of map objects into landmarks, tolerant of misspelt, reworded or missing names.

Nearby objects match as one landmark if their names

- have the same tokens in any order ("Tower of Arden", "The Arden Tower"),
- differ by trailing tokens ("Arden Tower", "Arden Tower East Wing"), or
- differ by one edit in a long name ("Arden Tower", "Ardn Tower").

Looser rules apply to objects that are close and share a specific tag: one edit in a short name ("Old Dune", "OldDune"),
or a missing name. An unnamed object is assigned to the nearest such named object, or else clustered with nearby unnamed
ones. It never links two named landmarks. Matches depend only on the objects involved, not on the rest of the table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from fairweather.execution import materialize
from fairweather.functions import geo
from fairweather.functions.names import STOP_WORDS, tokenize_name, remove_stop_words
from fairweather.functions.tags import CATEGORIES, tag_set
from fairweather.operators.components import connected_components, with_sparse_component
from fairweather.operators.joins import approx_semi_join, lookup_join
from fairweather.operators.landmarks import best_rated_value
from fairweather.operators.nearest import prefilter_within_radius, nearest
from fairweather.operators.proximity import cluster_by_proximity
from fairweather.operators.spelling import find_similar_names


@dataclass(frozen=True)
class MatchConfig:
    """Distance and spelling thresholds for matching places.

    The maximum ratio of edits to name length is ``edit_share`` within ``link_m`` and ``close_edit_share`` within
    ``close_m``. The ``vague_tags`` are too generic to indicate a match and are ignored.
    """

    link_m: float = 150
    close_m: float = 60
    edit_share: float = 1 / 8
    close_edit_share: float = 1 / 3
    vague_tags: tuple[str, ...] = (*CATEGORIES, "sights", "unsorted")


def resolve_landmarks(
    places: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate places and assign each the ``component`` ID of its landmark."""
    tokenized = (
        places.distinct()
        .withColumn("words", tokenize_name("name"))
        .withColumn("spelling", _join_words(col("words")))
    )
    points = materialize(
        tokenized.withColumn(
            "label", coalesce(_sorted_token_key(col("words")), lit(""))
        )
    )
    has_coordinates = geo.is_valid_coordinate()
    has_name = col("spelling").isNotNull()
    named = points.filter(has_coordinates & has_name)

    misspellings = materialize(_find_misspellings(named, config.link_m))
    is_strong_match = col("edit_share") <= config.edit_share
    aliases = (
        misspellings.filter(is_strong_match)
        .drop("edit_share")
        .union(_find_prefix_aliases(named))
    )
    named = materialize(
        cluster_by_proximity(
            named.drop("words"), config.link_m, _make_alias_expander(aliases)
        )
    )

    unnamed_matches = _match_unnamed_places(points.filter(~has_name), named, config)
    remaining = materialize(
        points.filter(~(has_coordinates & has_name))
        .drop("words")
        .join(unnamed_matches, "xid", "left")
    )
    group_id = coalesce("component", concat(lit("alone:"), "xid"))
    grouped = named.unionByName(remaining).withColumn("group", group_id)

    weak_matches = misspellings.filter(
        ~is_strong_match & (col("edit_share") <= config.close_edit_share)
    )
    components = connected_components(
        _find_proximity_edges(grouped.filter(has_coordinates), weak_matches, config)
    )
    return with_sparse_component(
        grouped.drop("component", "label"), "group", components
    ).drop("group")


def merge_landmarks(members: DataFrame) -> DataFrame:
    """Merge each ``component`` from ``resolve_landmarks`` into one record, keyed by its minimum xid.

    The record has the most frequent name, the rate and tag list of the best-rated member,
    the union of all members' categories, and their centroid as its position.
    """
    cleaned = members.withColumns(
        {name: when(geo.is_valid_coordinate(), col(name)) for name in ("lat", "lon")}
    )
    category_aggs = [
        when(bool_or(array_contains("tags", category)), category)
        for category in CATEGORIES
    ]
    records = (
        cleaned.withColumns({**geo.to_cartesian(), "tags": tag_set()})
        .groupBy("component")
        .agg(
            F.min("xid").alias("landmark_id"),
            F.max("rate").alias("rate"),
            best_rated_value("kinds").alias("kinds"),
            nullif(concat_ws(",", *category_aggs), lit("")).alias("categories"),
            *geo.centroid(),
            count("*").alias("object_count"),
        )
    )
    return records.join(_select_canonical_names(members), "component", "left").fillna(
        {"spelling_count": 0}
    )


def _join_words(words: Column) -> Column:
    return nullif(array_join(remove_stop_words(words), " "), lit(""))


def _sorted_token_key(words: Column) -> Column:
    """Build a match key that ignores token order and stop words."""
    return array_join(sort_array(remove_stop_words(words)), " ")


def _make_alias_expander(aliases: DataFrame) -> Callable[[DataFrame], DataFrame]:
    aliases = materialize(aliases.distinct())

    def expand_aliases(df: DataFrame) -> DataFrame:
        candidates = approx_semi_join(df, col("label"), aliases.select("label"))
        return df.withColumn("related", col("label")).unionByName(
            lookup_join(candidates, aliases, ["label"])
        )

    return expand_aliases


def _find_misspellings(points: DataFrame, link_m: float) -> DataFrame:
    """Return (label, related, edit_share) for nearby spellings one edit apart, mapping the rarer to the more frequent.

    A common name has misspellings worldwide. In this direction, only the few misspelt rows need an extra lookup.
    """

    def extract_digits(column: str) -> Column:
        return regexp_replace(column, r"\P{N}", "")

    names = points.select(col("spelling").alias("name"), "lat", "lon")
    # Require equal digits: "Pier 12" and "Pier 13" are one edit apart, but neither is misspelt.
    pairs = materialize(find_similar_names(names, names, 1, link_m)).filter(
        extract_digits("name") == extract_digits("similar_name")
    )

    paired_names = approx_semi_join(
        names, col("name"), pairs.select(explode(array("name", "similar_name")))
    )
    name_counts = paired_names.groupBy("name").agg(struct(count("*"), "name"))
    for side in ("name", "similar_name"):
        pairs = lookup_join(pairs, name_counts.toDF(side, f"{side}_usage"), [side])
    labels = [_sorted_token_key(split(side, " ")) for side in ("name", "similar_name")]
    edit_ratio = col("edits") / least(length("name"), length("similar_name"))
    return (
        pairs.filter("name_usage < similar_name_usage")
        .select(*labels, edit_ratio)
        .toDF("label", "related", "edit_share")
    )


def _find_prefix_aliases(points: DataFrame) -> DataFrame:
    """Return (label, related) for each name's token prefixes, dropping most prefixes that match no point's label.

    Names are never truncated next to a stop word, or a plain "Church" would link every nearby "Church of ...".
    """
    splits = points.select(
        "label", "words", posexplode("words").alias("kept", "first_dropped")
    )
    last_prefix_token = get("words", col("kept") - 1)
    valid_splits = splits.filter(
        ~last_prefix_token.isin(*STOP_WORDS) & ~col("first_dropped").isin(*STOP_WORDS)
    )
    prefixes = valid_splits.select(
        "label", _sorted_token_key(F.slice("words", 1, col("kept"))).alias("related")
    )
    return approx_semi_join(prefixes, col("related"), points.select("label"))


def _explode_specific_tags(
    points: DataFrame, config: MatchConfig, *columns: Column | str
) -> DataFrame:
    tags = array_except(tag_set(lower("kinds")), lit(list(config.vague_tags)))
    return points.select(*columns, "lat", "lon", explode(tags).alias("tag"))


def _match_unnamed_places(
    unnamed: DataFrame, named: DataFrame, config: MatchConfig
) -> DataFrame:
    """Map each unnamed xid to the component of the nearest named place within ``close_m`` that shares a specific tag."""
    origins = materialize(_explode_specific_tags(unnamed, config, "xid"))
    targets = _explode_specific_tags(
        named, config, col("xid").alias("host"), "component"
    )
    targets = prefilter_within_radius(targets, origins, config.close_m, on=["tag"])
    matches = nearest(
        origins,
        targets,
        origin_key=["xid"],
        target_key="host",
        radius_m=config.close_m,
        on=["tag"],
    )
    return matches.select("xid", "component")


def _find_proximity_edges(
    points: DataFrame, misspellings: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return (src, dst) edges linking the groups of close points that share a tag and have misspelt or missing names."""

    def prefix_with_tag(column: str) -> Column:
        return concat_ws(",", "tag", column).alias(column)

    fuzzy_labels = misspellings.select(
        explode(array("label", "related")).alias("label")
    )
    fuzzy_points = lookup_join(
        approx_semi_join(points, col("label"), fuzzy_labels),
        fuzzy_labels,
        ["label"],
        "left_semi",
    )
    candidates = fuzzy_points.unionByName(points.filter("component IS NULL"))
    tagged = materialize(_explode_specific_tags(candidates, config, "group", "label"))
    tagged_aliases = lookup_join(
        tagged.select("label", "tag").distinct(), misspellings, ["label"]
    )
    expand_aliases = _make_alias_expander(
        tagged_aliases.select(prefix_with_tag("label"), prefix_with_tag("related"))
    )
    clustered = cluster_by_proximity(
        tagged.withColumn("label", prefix_with_tag("label")),
        config.close_m,
        expand_aliases,
    )
    return clustered.select(col("group").alias("src"), col("component").alias("dst"))


def _select_canonical_names(members: DataFrame) -> DataFrame:
    """Return each component's most frequent ``name`` and its ``spelling_count``.

    Ties are broken by preferring mixed case, then the fewest words, then the most characters.
    """
    name = col("name")
    name_counts = (
        members.filter(col("spelling").isNotNull())
        .groupBy("component", trim(name).alias("name"))
        .count()
    )
    is_single_case = (name == lower(name)) | (name == upper(name))
    sort_key = struct(
        -col("count"), is_single_case, size(split(name, " ")), -length(name), name
    )
    canonical_name = min_by(name, sort_key).alias("name")
    return name_counts.groupBy("component").agg(
        canonical_name, count("*").alias("spelling_count")
    )
