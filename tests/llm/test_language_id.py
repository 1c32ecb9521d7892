import numpy as np
import pytest
from pyspark.sql.functions import lit

from fairweather.llm import gru, queries
from fairweather.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    SCHEMA,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

GREEK_TRANSLATION_TABLE = str.maketrans("ghijkmpqrstuvwxyz", "αβγδεζηθικλμνξοπρ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 30), "latin", None, None) for n in range(60)]
    rows += [
        (
            100 + n,
            generate_text(n, 30).translate(GREEK_TRANSLATION_TABLE),
            "greek",
            None,
            None,
        )
        for n in range(6)
    ]
    rows += [
        (200, None, "void", None, None),
        (201, "123", "digits", None, None),
        (202, "unlabelled", None, None, None),
    ]
    return fit_language_model(spark.createDataFrame(rows, SCHEMA), steps=30)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *[param.astype(np.float64) for param in gru.init_network(4, 3, rng)]
    )
    windows = rng.integers(5, size=(7, 2))
    labels = np.array([2, 0])
    weights = rng.random((7, 2))

    def compute_loss(perturbed_network: gru.GruNetwork) -> float:
        return -(
            np.log(
                gru.predict_position_probabilities(perturbed_network, windows)[
                    labels, :, [0, 1]
                ]
            ).T
            * weights
        ).sum()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels, weights)._asdict().items()
    ):
        delta = rng.normal(size=gradient.shape) * 1e-6
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_position_predictions_use_bidirectional_context():
    network = gru.init_network(8, 2, np.random.default_rng(0))
    middle_probs = gru.predict_position_probabilities(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[0, 1]
    assert middle_probs[0] != middle_probs[1] and middle_probs[0] != middle_probs[2]


def test_held_out_accuracy(spark, medium_tables):
    labelled_df = queries.read_table(spark, medium_tables, "documents")
    held_out = (
        queries.document_languages(spark, medium_tables)
        .filter("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200 and all(0.25 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 2000)
        + " "
        + generate_text(2, 6000).translate(GREEK_TRANSLATION_TABLE)
    )
    (row,) = identify_languages(make_documents(spark, [text]), model).collect()
    assert row.lang_pred == "greek" and 0.1 < row.probabilities["latin"] < 0.2


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("greek", "latin")
    predictions = collect_by_id(
        identify_languages(make_edge_case_documents(spark), model)
    )
    assert all(
        (predictions[n].lang_pred, predictions[n].score, predictions[n].probabilities)
        == ("und", 0, None)
        for n in (1, 2, 3)
    )
    assert all(
        (predictions[n].lang_pred, predictions[n].pooled) == ("latin", "extra")
        for n in (5, 6, None, 2**63 - 1)
    )
    assert (
        identify_languages(make_documents(spark, ["12 😀 ?"]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    unlabelled_df = make_edge_case_documents(spark).withColumn(
        "lang", lit(None).cast("string")
    )
    assert {
        row.lang_pred
        for row in identify_languages(
            unlabelled_df, fit_language_model(unlabelled_df)
        ).collect()
    } == {"und"}
