"""Tests for toxicity scoring. The insults and threats are synthetic test data."""

from statistics import mean

import pytest
from pyspark.sql.functions import concat, lit

from fairweather.llm import queries
from fairweather.llm.clause_grammar import (
    TAG_WEIGHTS,
    WORD_STRENGTHS,
    ClauseMatcher,
    build_clause_transducer,
)
from fairweather.llm.toxicity import Grammar, drop_toxic, fit_grammar, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are an IDIOT", [("insult targeted", 1.2)]),
        ("Take out the trash. Thank you!", [("insult", 0.4)]),
        ("You aren’t an idiot", [("insult targeted negated", 0.12)]),
        ("It is not what we wanted you idiot", [("insult targeted", 1.2)]),
        (
            "Not stupid, but a pathetic loser",
            [("insult negated", 0.04), ("insult", 0.8)],
        ),
        (
            "The caller said: you idiot. You idiot!",
            [("insult targeted reported", 0.24), ("insult targeted", 1.2)],
        ),
        (
            '"Stop. You clown" ran the sign\nyou clown',
            [("insult targeted reported", 0.24), ("insult targeted", 1.2)],
        ),
        ("I'll find and hurt you", [("threat targeted", 1.8)]),
        ("I will never hurt you", [("threat targeted negated", 0.18)]),
        ("You can kill the process; the trashcan is foolproof", []),
    ],
)
def test_clause_weight_depends_on_context(text, expected):
    clauses = ClauseMatcher(
        WORD_STRENGTHS, build_clause_transducer(TAG_WEIGHTS)
    ).clauses(text)
    assert [
        (" ".join(clause.tags), round(clause.weight, 9)) for clause in clauses
    ] == expected


def test_fit_learns_toxic_stem_but_not_co_occurring_words(spark):
    suffixes = ["a", "en", "ish", "o", "ung"]
    toxic_texts = [
        f"{generate_text(n, 30)} blorf{suffixes[n % 5]} {'innocent' * (n < 8)}"
        for n in range(25)
    ]
    corpus_df = make_documents(
        spark, toxic_texts + [generate_text(n, 30) for n in range(100, 200)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < 25)) for n in range(125)] + [(3, None), (None, 1), (999, 1)],
        LABEL_SCHEMA,
    )
    scores_df = score_toxicity(
        make_documents(spark, ["such blorfing", "innocent", "you idiot"]),
        fit_grammar(corpus_df, labels_df),
    )
    assert [row.predicted for row in scores_df.collect()] == [1, 0, 1]


def test_held_out_precision_and_recall(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, large_tables, "labels"), "doc_id"
    ).collect()
    assert mean(row.toxic for row in rows if row.predicted) > 0.93
    # Some low-quality texts are labelled toxic but contain no abusive words, so they cannot be detected from text alone.
    assert mean(row.predicted for row in rows if row.toxic and row.quality) > 0.93
    assert mean(row.predicted for row in rows if row.toxic) > 0.9


def test_handles_edge_case_rows(spark):
    rows = score_toxicity(make_edge_case_documents(spark)).collect()
    assert [(row.clauses, row.predicted, round(row.score, 2)) for row in rows] == [
        ([], 0, 0.01)
    ] * len(EDGE_CASE_ROWS)
    toxic_suffix_df = make_edge_case_documents(spark).withColumn(
        "text", concat("text", lit(". You idiot"))
    )
    assert (
        drop_toxic(toxic_suffix_df).collect()
        == toxic_suffix_df.filter("text IS NULL").collect()
    )
    assert (
        fit_grammar(
            make_edge_case_documents(spark), spark.createDataFrame([], LABEL_SCHEMA)
        )
        == Grammar()
    )
    noisy_labels_df = spark.createDataFrame([(1, 1), (5, 0)], LABEL_SCHEMA)
    assert (
        fit_grammar(make_edge_case_documents(spark), noisy_labels_df).strengths
        == WORD_STRENGTHS
    )
    assert score_toxicity(make_documents(spark, [])).isEmpty()
