from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairweather.llm import queries
from fairweather.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, size long",
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The sorted sources B, a, é and null get weights 5, 2, 1 and 5 and share a budget of 3,000.
    # B is capped at 200; null only reaches its cap of 1,200 after B's excess is redistributed.
    documents_df = make_sized_documents(
        spark, {"a": [10] * 60, None: [10] * 60, "é": [10] * 70, "B": [10] * 10}
    )
    plan_df = plan_mix(documents_df, cyclic_weights([5, 2, 1]), budget_ratio=1.5)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(col("copies") * col("size"))
    )
    assert collect_sorted_rows(totals_df) == [
        ("B", 100, 200, 200),
        ("a", 600, pytest.approx(3200 / 3), pytest.approx(3200 / 3, abs=10)),
        ("é", 700, pytest.approx(1600 / 3), pytest.approx(1600 / 3, abs=10)),
        (None, 600, 1200, 1200),
    ]


def test_sources_can_be_weighted_by_name(spark):
    documents_df = make_sized_documents(
        spark,
        {"code": [5] * 100, "spam": [5] * 100, None: [5] * 100, "blank": [0, None]},
    )
    plan_df = plan_mix(documents_df, named_weights({"code": 2, None: 1, "blank": 9}))
    assert collect_sorted_rows(
        plan_df.select("source", "target", "copies").distinct()
    ) == [
        ("blank", 0, 0),
        ("code", 1000, 2),
        ("spam", 0, 0),
        (None, 500, 1),
    ]


def test_each_source_is_within_one_document_of_its_target(spark, medium_tables):
    mixed_df = queries.source_mix(spark, medium_tables)
    documents_by_id = collect_by_id(
        queries.read_table(spark, medium_tables, "documents")
    )
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        assert row.size == len(documents_by_id[row.doc_id].text.encode().split())
        rows_by_source[documents_by_id[row.doc_id].source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * mixed_df.agg(F.sum("size")).first()[0]
    )
    for rows in rows_by_source.values():
        expected_copies = rows[0].target / sum(row.size for row in rows)
        assert expected_copies <= 2 and all(
            abs(row.copies - expected_copies) < 1 for row in rows
        )
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, settings):
    documents_df = make_sized_documents(
        spark, {"hot": [7] * 3000, "cold": list(range(300))}
    )
    baseline = collect_sorted_rows(
        plan_mix(documents_df, cyclic_weights([1])), "doc_id", "copies"
    )
    settings({"spark.sql.shuffle.partitions": "13"})
    assert (
        collect_sorted_rows(
            plan_mix(documents_df.repartition(5), cyclic_weights([1])),
            "doc_id",
            "copies",
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            plan_mix(documents_df, cyclic_weights([1]), seed=1), "doc_id", "copies"
        )
        != baseline
    )


def test_edge_case_rows_are_upsampled_unchanged(spark):
    mixed_df = mix_documents(
        make_edge_case_documents(spark), cyclic_weights([1]), budget_ratio=5
    )
    assert mixed_df.columns == make_edge_case_documents(spark).columns
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(EDGE_CASE_ROWS * 2)
    assert mix_documents(make_documents(spark, []), cyclic_weights([1])).isEmpty()
