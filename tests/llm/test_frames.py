from pyspark.sql.functions import lit

from fairweather.llm.frames import fetch, filter_by_bitmap
from fairweather.operators import joins
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-30_000, 30_000)
    keys_df = spark.range(-30_000, 30_000, 20)
    matched_ids = [
        row.id
        for row in filter_by_bitmap(df, keys_df.union(keys_df), "id", pages=3).collect()
    ]
    assert set(range(-30_000, 30_000, 20)) <= set(matched_ids)
    assert len(matched_ids) == len(set(matched_ids)) < 3000 + 0.04 * 57_000


def test_fetch_matches_inner_join_with_and_without_broadcast(spark, monkeypatch):
    ids = [(5,), (5,), (None,), (99,), (-(2**63),), (2**63 - 1,)]
    keys_df = spark.createDataFrame(ids, "doc_id long").withColumn("asked", lit(1))
    expected = collect_sorted_rows(
        make_edge_case_documents(spark).join(keys_df, "doc_id")
    )
    assert (
        collect_sorted_rows(fetch(make_edge_case_documents(spark), keys_df, "doc_id"))
        == expected
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(fetch(make_edge_case_documents(spark), keys_df, "doc_id"))
        == expected
    )
