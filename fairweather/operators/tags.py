"""Operators for point-of-interest tags: exploding tag lists, co-occurrence counts and hierarchy rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, size, when

from fairweather.execution import materialize, materialize_with_metric
from fairweather.functions.tags import is_category, tag_array, tag_set
from fairweather.operators.joins import lookup_join

_ANCESTORS_SQL = """
WITH RECURSIVE ancestry (kind, ancestor, above, steps) MAX RECURSION LEVEL {levels} AS (
    SELECT kind, kind, parent_kind, 0 FROM {kinds}
    UNION ALL
    SELECT child.kind, parent.kind, parent.parent_kind, child.steps + 1
    FROM ancestry AS child JOIN {kinds} AS parent ON parent.kind = child.above
)
SELECT kind, ancestor, steps, above IS NULL AS is_root FROM ancestry
"""


def explode_tags(places: DataFrame) -> DataFrame:
    """Return one row per distinct place and element of its tag list, with the element's 1-based ``position``."""
    exploded = (
        places.select("xid", "kinds")
        .distinct()
        .select("xid", posexplode(tag_array()).alias("index", "kind"))
    )
    position = (col("index") + 1).alias("position")
    return exploded.select(
        "xid", position, "kind", is_category("kind").alias("is_category")
    )


def _distinct_tag_sets(places: DataFrame) -> DataFrame:
    """Count the places (``points``) per distinct set of ``tags``, which leaves far fewer rows to explode."""
    place_tags = (
        places.select("xid", "kinds").distinct().select(tag_set().alias("tags"))
    )
    return place_tags.groupBy("tags").agg(count("*").alias("points"))


def count_tag_pairs(places: DataFrame) -> DataFrame:
    """Count the places where each pair of tags co-occurs, and compute the ``lift`` relative to independence."""
    tag_sets, tagged_place_count = materialize_with_metric(
        _distinct_tag_sets(places), F.sum(when(size("tags") > 0, col("points")))
    )
    exploded = tag_sets.select("*", posexplode("tags").alias("index", "tag_a"))
    pairs = exploded.withColumn(
        "tag_b", explode(F.slice("tags", col("index") + 2, size("tags")))
    )
    pair_counts = pairs.groupBy("tag_a", "tag_b").agg(
        F.sum("points").alias("poi_count")
    )

    tag_counts = exploded.groupBy("tag_a").agg(F.sum("points").cast("double"))
    for side in ("a", "b"):
        pair_counts = lookup_join(
            pair_counts,
            tag_counts.toDF(f"tag_{side}", f"total_{side}"),
            [f"tag_{side}"],
        )
    lift = (
        col("poi_count")
        * float(tagged_place_count or 0)
        / (col("total_a") * col("total_b"))
    )
    return pair_counts.select("tag_a", "tag_b", "poi_count", lift.alias("lift"))


def expand_ancestors(kinds: DataFrame) -> DataFrame:
    """Return one row per kind and ``ancestor`` (including itself), with the distance in ``steps`` and an ``is_root`` flag."""
    # The row count bounds the recursion depth of an acyclic hierarchy.
    return kinds.sparkSession.sql(_ANCESTORS_SQL, kinds=kinds, levels=kinds.count() + 1)


def rollup_tag_counts(places: DataFrame, kinds: DataFrame) -> DataFrame:
    """Count, per kind, the places tagged with it directly and those tagged with it or any descendant."""
    ancestors = materialize(expand_ancestors(kinds))
    exploded = _distinct_tag_sets(places).withColumn("kind", explode("tags"))
    tag_set_ancestors = (
        lookup_join(exploded, ancestors, ["kind"])
        .groupBy("tags", "points", "ancestor")
        .agg((F.min("steps") == 0).alias("is_direct"))
    )
    counts = tag_set_ancestors.groupBy(col("ancestor").alias("kind")).agg(
        F.sum(when(col("is_direct"), col("points"))).alias("direct_count"),
        F.sum("points").alias("total_count"),
    )
    roots = (
        ancestors.filter("is_root")
        .select("kind", "ancestor", "steps")
        .toDF("kind", "root_kind", "depth")
    )
    return roots.join(counts, "kind", "left").fillna(0, ["direct_count", "total_count"])
