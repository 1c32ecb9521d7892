"""End-to-end tests for the corpus pipeline. The insult and the password are synthetic test data."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fairweather.llm.bpe import resolve_tokenizer_path
from fairweather.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(n, 200) for n in range(20)]
    texts += [
        texts[0],
        texts[1] + " more",
        f"{generate_text(22, 200)}. You idiot!",
        f"{generate_text(23, 199)} password=madeUp4Test",
    ]
    make_documents(spark, texts, "ba" * 12).write.parquet(
        str(path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_tokenized_output_reflects_every_stage(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert set(copy_counts) == {*range(20), 23}
    # Source a is capped at twice its 2,200 words, leaving 1,900 of the 6,300-word budget for source b's ten documents.
    assert {copy_counts[n] for n in copy_counts if n % 2} == {2} and sum(
        copy_counts[n] for n in range(0, 20, 2)
    ) in (9, 10)
    redacted = f"{generate_text(23, 199)} [SECRET]"
    expected_token_ids = (
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
        .encode(redacted, add_special_tokens=False)
        .ids
    )
    assert [(row.token_ids, row.n_chars) for row in rows if row.doc_id == 23] == [
        (expected_token_ids, len(redacted))
    ] * 2


@pytest.mark.parametrize(
    "name, rows",
    [
        ("toxicity", [10]),
        ("near_dedup", [8]),
        ("secrets", [10]),
        ("mixing", [19, 20]),
        ("bpe", [10]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, make_edge_case_documents(spark), folder)
    assert len(result_df.collect()) in rows
    assert name == "bpe" or result_df.dtypes == make_edge_case_documents(spark).dtypes
    assert not stage(spark, make_documents(spark, []), folder).collect()
