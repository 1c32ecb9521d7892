import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairweather.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]

EDGE_CASE_TEXTS = [
    "It's IT'S we'll 'd ''s <|endoftext|>x<|startoftext|><|ENDOFTEXT|> a</w>b",
    "ΟΔΟΣ İstanbul ǅ ß ẞ é  ́ 한글 한 ²Ⅳ½ 12345 👩‍👩‍👧 日本語",
    "a\xa0\n\nb \x1c \x85   c   \t d  ",
    "a" * 5001 + " " + "!" * 4097 + "ab" * 3000,
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(3)
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(chars[:limit], k=300))
        for limit in (128, 1000, 9000, None) * 25
    ]
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(name))
    encoded = bpe.encode(
        make_documents(spark, texts).coalesce(2), bpe.resolve_tokenizer_path(name)
    )
    for row in bpe.decode(encoded, bpe.resolve_tokenizer_path(name)).collect():
        assert row.token_ids == reference.encode(row.text, add_special_tokens=False).ids
        assert row.decoded_text == reference.decode(
            row.token_ids, skip_special_tokens=False
        )
        assert name != "byte_bpe_50k.json" or row.decoded_text == row.text


@pytest.mark.parametrize("name", TOKENIZERS)
def test_prefix_based_encoder_matches_reference_bpe_merges(name):
    vocabulary = bpe.load_vocabulary(bpe.resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(name))
    encoder = bpe._Encoder(vocabulary)

    @settings(max_examples=400, database=None, deadline=None)
    @given(
        st.one_of(
            *[
                st.text(alphabet, min_size=1, max_size=90)
                for alphabet in ("ah", ".-=", "theingsor")
            ]
        )
    )
    def check_matches_reference(word):
        assert encoder(pa.array([word])).to_pylist() == [
            [token.id for token in reference.model.tokenize(word)]
        ]

    check_matches_reference()


def test_token_digests_match_reference_on_sample_data(spark, small_tables):
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.TOKENIZER_FILE))
    digests = collect_by_id(queries.token_digests(spark, small_tables))
    for row in queries.read_table(spark, small_tables, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        expected = (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(reference.decode(ids, skip_special_tokens=False)),
        )
        assert digests[row.doc_id][1:] == expected


def test_round_trip_and_decode_handle_edge_cases(spark):
    path = bpe.resolve_tokenizer_path("byte_bpe_50k.json")
    rows = bpe.round_trip(make_edge_case_documents(spark).coalesce(2), path).collect()
    assert [(row.decoded_text, row.trip) for row in rows] == [
        (row[1] or "", "extra") for row in EDGE_CASE_ROWS
    ]
    assert bpe.round_trip(make_documents(spark, []), path).isEmpty()
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded_text for row in bpe.decode(ids_df, path).collect()] == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(bpe.resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
