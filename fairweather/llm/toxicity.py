"""Score document toxicity from the clauses matched by a weighted grammar.

Matched clauses are treated as independent evidence (a noisy-OR model), so a total weight of ``w`` gives a score of
``1 - exp(-w)``. Labelled documents can be used to fit the weights and extend the insults to other words and languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    expm1,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fairweather.execution import materialize_with_metric
from fairweather.llm.clause_grammar import (
    ROLE_BY_WORD,
    STEM_LENGTHS,
    STEM_MARKER,
    TAG_WEIGHTS,
    WORD_STRENGTHS,
    ClauseMatcher,
    build_clause_transducer,
)
from fairweather.llm.columns import array_sum, text_or_empty, uniform
from fairweather.llm.shingles import minhash_sketch
from fairweather.llm.tasks import ArrayFunction, map_values

TOXICITY_THRESHOLD = 0.5

MIN_TOXIC_USES = 3
MIN_ODDS_RATIO = 2.0
MIN_LOG_LIKELIHOOD = 5.0
MIN_CLAUSE_WEIGHT = 0.02
NEW_TERM_PENALTY = 1.0
EM_ITERATIONS = 300

_STRING_LIST_TYPE = pa.list_(pa.string())
_CLAUSE_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "words": pa.string(),
            "tags": _STRING_LIST_TYPE,
            "terms": _STRING_LIST_TYPE,
            "weight": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Grammar:
    """Model parameters: abusive term strengths, tag weights, and the background weight of a text with no matches."""

    strengths: Mapping[str, float] = field(default_factory=WORD_STRENGTHS.copy)
    tag_weights: Mapping[str, float] = field(default_factory=TAG_WEIGHTS.copy)
    background: float = 0.01


def score_toxicity(documents_df: DataFrame, grammar: Grammar = Grammar()) -> DataFrame:
    """Add the matched ``clauses`` (words, tags, terms, weight), a ``score`` from 0 to 1, and ``predicted`` (0 or 1).

    Scores depend only on the full text, so duplicate rows get the same result. Null or empty text has no clauses and
    gets the background score. A score of exactly 0.5 is classified as toxic. Existing output columns are overwritten,
    and empty input returns an empty DataFrame.
    """
    scored_df = documents_df.withColumn("clauses", _match_clauses(grammar)).withColumn(
        "score", _score_clauses(col("clauses"), grammar)
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents_df: DataFrame, grammar: Grammar = Grammar()) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, leaving the rest unchanged."""
    return documents_df.filter(
        _score_clauses(_match_clauses(grammar), grammar) < TOXICITY_THRESHOLD
    )


def fit_grammar(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> Grammar:
    """Fit a grammar on at most ``max_examples`` documents whose ``toxic`` label in ``labels_df`` is 0 or 1.

    Up to ``max_terms`` words and stems overrepresented in toxic documents are added as insults. All weights are then
    fitted jointly, which prunes terms that only co-occur with toxic ones. Exact duplicates and most near-duplicates
    are counted once, since all their words would otherwise correlate with the label. Returns the default grammar
    unless both classes are present.
    """
    labels_df = labels_df.filter(col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    presampled_df = labels_df.filter(
        uniform("doc_id") * labels_df.count() < 2 * max_examples
    )
    sampled_df = presampled_df.orderBy(uniform("doc_id"), "toxic").limit(max_examples)
    labelled_df = documents_df.select("doc_id", "text").join(
        broadcast(sampled_df), "doc_id"
    )
    lsh_band = F.slice(
        minhash_sketch(text_or_empty().cast("binary"), width=3)["signature"], 1, 2
    )
    deduplicated_df = (
        labelled_df.withColumn("likeness", lsh_band)
        .groupBy("likeness", "toxic")
        .agg(F.min("text").alias("text"))
    )
    examples_df, (num_examples, num_toxic) = materialize_with_metric(
        deduplicated_df, struct(count("*"), count_if(col("toxic") == 1))
    )
    if num_toxic in (0, num_examples):
        return Grammar()

    candidate_strengths = dict.fromkeys(
        _select_candidate_terms(examples_df, num_toxic / num_examples, max_terms), 0.0
    )
    prior = Grammar(candidate_strengths | WORD_STRENGTHS)
    clauses_df = examples_df.select(
        xxhash64("text", "toxic").alias("example"),
        "toxic",
        inline(_match_clauses(prior)),
    )
    tag_flags = [array_contains("tags", tag).alias(tag) for tag in TAG_WEIGHTS]
    terms_df = clauses_df.select(
        "example", "toxic", *tag_flags, explode("terms").alias("term")
    )
    term_counts = terms_df.groupBy(*terms_df.columns).count().toArrow()
    return _fit_weights(
        prior,
        term_counts.sort_by([(name, "ascending") for name in terms_df.columns]),
        num_examples,
        num_toxic,
    )


def _match_clauses(grammar: Grammar) -> Column:
    strengths = dict(grammar.strengths)
    transducer = build_clause_transducer(grammar.tag_weights)

    def create_matcher() -> ArrayFunction:
        matcher = ClauseMatcher(strengths, transducer)
        return lambda texts: pa.array(
            [list(matcher.clauses(text)) for text in texts.to_pylist()],
            _CLAUSE_LIST_TYPE,
        )

    return map_values(
        text_or_empty(),
        create_matcher,
        from_arrow_type(_CLAUSE_LIST_TYPE).simpleString(),
    )


def _score_clauses(clauses: Column, grammar: Grammar) -> Column:
    return -expm1(-array_sum(clauses["weight"], float(grammar.background)))


def _select_candidate_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Select the words and stems most associated with toxic examples, by log-likelihood ratio against the base rate."""
    word = col("word")
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}_]+"), 0)
    )
    by_word = examples_df.select(
        "toxic", explode(distinct_words).alias("word")
    ).groupBy(word)
    word_counts_df = by_word.agg(
        F.sum("toxic").alias("toxic"), count("*").alias("uses")
    ).filter(~word.isin(list(ROLE_BY_WORD)))
    stems = [
        when(length(word) > size, concat(word.substr(1, size), lit(STEM_MARKER)))
        for size in STEM_LENGTHS
    ]
    by_term = (
        word_counts_df.withColumn("term", explode(array(word, *stems)))
        .dropna()
        .groupBy("term")
    )
    term_counts_df = by_term.agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )

    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    toxic_rate = (toxic_count + base_rate) / (col("uses") + 1)
    llr = toxic_count * log(toxic_rate / base_rate) + clean_count * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_predictive = toxic_rate / (1 - toxic_rate) >= MIN_ODDS_RATIO * base_rate / (
        1 - base_rate
    )
    candidates_df = term_counts_df.filter(
        (toxic_count >= MIN_TOXIC_USES) & is_predictive & (llr > MIN_LOG_LIKELIHOOD)
    )
    count_by_term = dict(
        candidates_df.orderBy(llr.desc(), "term").select("term", "uses").take(max_terms)
    )

    def find_redundant_stems(term: str) -> list[str]:
        """Return the shorter stems that match only this term. Keeping them would only risk false positives."""
        stems = [
            term[:size] + STEM_MARKER
            for size in range(len(term.removesuffix(STEM_MARKER)))
        ]
        return [
            stem for stem in stems if count_by_term.get(stem) == count_by_term[term]
        ]

    return sorted(
        set(count_by_term).difference(*map(find_redundant_stems, count_by_term))
    )


def _fit_weights(
    prior: Grammar, term_counts: pa.Table, num_examples: int, num_toxic: int
) -> Grammar:
    """Fit the grammar's weights by expectation-maximisation (EM).

    The E-step attributes each toxic label to the example's matches in proportion to their weights. The M-step sets
    each weight to its credit per occurrence, counting the prior as one pseudo-observation. New terms get a penalty
    instead, so they shrink towards zero unless they explain labels that no other term does.
    """
    terms = list(prior.strengths)
    term_idx = pc.index_in(term_counts["term"], pa.array(terms)).to_numpy()
    _, first_rows, example_idx = np.unique(
        term_counts["example"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = term_counts["toxic"].to_numpy()[first_rows]
    counts = term_counts["count"].to_numpy()
    # Encode each clause's tags as a bitmask.
    all_masks = np.arange(2 ** len(prior.tag_weights))
    has_tag = {
        tag: all_masks >> bit & 1 == 1 for bit, tag in enumerate(prior.tag_weights)
    }
    row_masks = sum(
        term_counts[tag].to_numpy().astype(np.intp) << bit
        for bit, tag in enumerate(prior.tag_weights)
    )

    prior_strength = np.array(list(prior.strengths.values()))
    prior_credit = np.where(prior_strength > 0, prior_strength, -NEW_TERM_PENALTY)
    strength, tag_weights, background = (
        np.maximum(prior_strength, 0.1),
        dict(prior.tag_weights),
        prior.background,
    )

    def compute_mask_weights(exclude_tag: str | None = None) -> np.ndarray:
        factors = [
            np.where(has_tag[tag], weight, 1.0)
            for tag, weight in tag_weights.items()
            if tag != exclude_tag
        ]
        return np.prod(factors, axis=0)

    for _ in range(EM_ITERATIONS):
        exposure = counts * compute_mask_weights()[row_masks]
        weight = exposure * strength[term_idx]
        credit_rate = is_toxic / -np.expm1(
            -background - np.bincount(example_idx, weight)
        )
        credit = weight * credit_rate[example_idx]
        unmatched_credit_rate = (num_toxic - is_toxic.sum()) / -np.expm1(-background)
        background = (
            background * (credit_rate.sum() + unmatched_credit_rate) + prior.background
        ) / (num_examples + 1)
        term_credit, term_exposure = (
            np.bincount(term_idx, values, len(terms)) for values in (credit, exposure)
        )
        strength = np.maximum(term_credit + prior_credit, 0) / (term_exposure + 1)
        mask_credit, mask_exposure = (
            np.bincount(row_masks, values, len(all_masks))
            for values in (credit, counts * strength[term_idx])
        )
        for tag, is_tagged in has_tag.items():
            tag_exposure = (
                mask_exposure[is_tagged]
                @ compute_mask_weights(exclude_tag=tag)[is_tagged]
            )
            tag_weights[tag] = float(
                (mask_credit[is_tagged].sum() + prior.tag_weights[tag])
                / (tag_exposure + 1)
            )

    is_retained = (prior_strength > 0) | (
        strength * tag_weights["insult"] >= MIN_CLAUSE_WEIGHT
    )
    return Grammar(
        {terms[i]: float(strength[i]) for i in np.flatnonzero(is_retained)},
        tag_weights,
        float(background),
    )
