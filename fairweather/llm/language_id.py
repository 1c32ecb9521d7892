"""Language identification with a byte-level recurrent network.

Texts of any length are split into consecutive windows, so a task can process hundreds of windows per batch in fixed
memory. The network classifies every byte, and a document's probabilities are mean-pooled over its letter bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    substring,
    when,
)

from fairweather.llm.columns import constant_array, text_or_empty, uniform
from fairweather.llm.frames import unique_column_name
from fairweather.llm.gru import GruNetwork, predict_position_probabilities, train
from fairweather.llm.tasks import map_values
from fairweather.operators.joins import broadcast_if_small

UNDETERMINED = "und"
WINDOW_BYTES = 64

_INFERENCE_BATCH_SIZE = 768

# True for ASCII letters and for every byte of a non-ASCII character.
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: GruNetwork | None


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    example_chars: int = 256,
    hidden_size: int = 16,
    steps: int = 300,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_examples`` rows, sampled with an equal quota per language.

    Each row contributes ``example_chars`` characters from a random offset, which bounds the data collected to the
    driver. Rows with a null language or no letters are ignored. Training is deterministic.
    """
    labelled_df = labelled_df.select("doc_id", "lang", "text").dropna(subset="lang")
    lang_counts_df = broadcast_if_small(labelled_df.groupBy("lang").count())
    quota = max_examples / max(lang_counts_df.count(), 1)
    sample_key = uniform("doc_id") * col("count")
    sampled_df = (
        labelled_df.join(lang_counts_df, "lang")
        .withColumn("draw", sample_key)
        .filter(col("draw") < quota)
    )
    start = (
        floor(uniform("text") * greatest(length("text") - example_chars, lit(0))).cast(
            "int"
        )
        + 1
    )
    snippets_df = sampled_df.select(
        "draw", "lang", substring("text", start, example_chars).alias("text")
    )
    examples = (
        snippets_df.filter(_has_letter())
        .orderBy("draw", "lang", "text")
        .take(max_examples)
    )
    if not examples:
        return LanguageModel((), None)

    languages = tuple(sorted({example.lang for example in examples}))
    labels = np.array([languages.index(example.lang) for example in examples])
    windows, text_indices = _to_byte_windows(
        [example.text.encode() for example in examples]
    )
    return LanguageModel(
        languages,
        train(windows, labels[text_indices], _IS_LETTER[windows], hidden_size, steps),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``probabilities``, a map over all of the model's languages.

    Predictions depend only on the text, which is read in full, so duplicate rows get the same result. If the text is
    null or has no letters, or the model is empty, the language is ``und`` with score 0 and a null map. Ties are broken
    by language name. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    probs_col = unique_column_name(documents, "pooled")
    pooled_probs = lit(None).cast("array<double>")
    if model.languages:
        text = text_or_empty().cast("binary")
        pooled_probs = when(
            _has_letter(),
            map_values(
                text,
                lambda: lambda texts: _predict_pooled_probabilities(model, texts),
                "array<double>",
            ),
        )
    languages = constant_array(model.languages, "string")
    max_prob = array_max(probs_col)
    output_cols = {
        "lang_pred": coalesce(
            get(languages, array_position(probs_col, max_prob).cast("int") - 1),
            lit(UNDETERMINED),
        ),
        "score": coalesce(max_prob, lit(0.0)),
        "probabilities": map_from_arrays(languages, probs_col),
    }
    return (
        documents.withColumn(probs_col, pooled_probs)
        .withColumns(output_cols)
        .drop(probs_col)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _to_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded byte windows, one per array column, and the index of each window's source text."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _predict_pooled_probabilities(model: LanguageModel, texts: pa.Array) -> pa.Array:
    windows, text_indices = _to_byte_windows(texts.to_pylist())
    prob_sums = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        batch = np.ascontiguousarray(windows[:, batch_slice])
        np.add.at(
            prob_sums,
            text_indices[batch_slice],
            (predict_position_probabilities(model.network, batch) * _IS_LETTER[batch])
            .sum(axis=1)
            .T,
        )
    probs = prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-30)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(model.languages), probs.ravel()
    )
