import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, md5, when

from fairweather.llm import queries
from fairweather.llm.ranges import Ranges
from fairweather.llm.sharding import (
    assign_shards,
    document_key,
    document_size,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def get_shard_sizes(rows) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return list(sizes.values())


def test_sample_is_split_into_balanced_shards(spark, large_tables):
    sharded_df = queries.document_shards(spark, large_tables)
    rows = sharded_df.collect()
    documents_by_id = collect_by_id(
        queries.read_table(spark, large_tables, "documents")
    )
    assert sorted(row.doc_id for row in rows) == sorted(
        documents_by_id
    ) and not uses_python_udf(sharded_df)
    for row in rows:
        text_bytes = documents_by_id[row.doc_id].text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
    assert_contiguous_slots(rows)
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 24 and max(sizes) < 1.1 * min(sizes)


def test_only_hot_keys_are_split_across_shards(spark):
    key = when(col("id") % 3 == 0, "m").otherwise(
        md5((col("id") % 4000).cast("string"))
    )
    skewed_df = (
        spark.range(30_000)
        .select("id", key, col("id") % 97)
        .toDF("doc_id", "key", "size")
    )
    rows = assign_shards(skewed_df, 12, col("key"), col("size")).collect()
    assert_contiguous_slots(rows)
    assert max(get_shard_sizes(rows)) < 1.02 * min(get_shard_sizes(rows))
    keys = [row.key for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert keys == sorted(keys)
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert shards_per_key.pop("m") >= 4 and set(shards_per_key.values()) == {1}


def test_oversized_ranges_are_subdivided(spark):
    full_range = Ranges.of(spark.range(50_000), lit("same"), col("id"), lit(1))
    coarse_ranges = full_range.subdivided([25_000])
    fine_ranges = coarse_ranges.subdivided(
        [1000] + [None] * len(coarse_ranges.splitters)
    )
    assert (
        sum(fine_ranges.counts) == 50_000
        and fine_ranges.counts[-len(coarse_ranges.splitters) :]
        == coarse_ranges.counts[1:]
    )
    assert max(fine_ranges.counts[: -len(coarse_ranges.splitters)]) < 2500
    assert max(full_range.balanced(100).weights) <= 250


def test_every_edge_case_row_is_assigned_a_slot(spark):
    sharded_df = assign_shards(
        make_edge_case_documents(spark), 3, document_key(), document_size()
    )
    rows = sharded_df.collect()
    assert sharded_df.columns == make_edge_case_documents(spark).columns and len(
        rows
    ) == len(EDGE_CASE_ROWS)
    assert {row.location for row in rows} == {"extra"} and {
        row.shard for row in rows
    } <= {0, 1, 2}
    assert_contiguous_slots(rows)
    assert assign_shards(
        make_documents(spark, []), 3, document_key(), document_size()
    ).isEmpty()


def test_written_shards_contain_every_document(spark, tmp_path):
    texts = [generate_text(seed, 20) for seed in range(200)]
    write_shards(make_documents(spark, texts), str(tmp_path / "shards"), 4)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    assert sorted(
        row.text for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == sorted(texts)
