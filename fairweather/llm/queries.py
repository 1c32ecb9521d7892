"""Preconfigured corpus queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Each query scans its whole table and returns one row per document or vector, with digests in place of long values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, transform

from fairweather.execution import materialize, repartition_if_needed
from fairweather.llm import (
    bpe,
    chosen_path,
    language_id,
    mixing,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from fairweather.llm.columns import text_or_empty, word_count
from fairweather.llm.embedding_dedup import find_near_duplicate_vectors
from fairweather.sources.inputs import input_path

NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
MIX_CONFIG = {
    "weights": mixing.cyclic_weights([5, 2, 1]),
    "budget_ratio": 1.5,
    "max_repeats": 2,
}

# Documents have no repository column, so treat each document as a repository and its source as the owner.
SECRET_SCAN_CONFIG = secret_scan.ScanConfig(owner="source", repository="doc_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def fit_toxicity_grammar(spark: SparkSession, data_dir: str) -> toxicity.Grammar:
    """Fit the toxicity grammar on the ``labels`` table, excluding the 20% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return toxicity.fit_grammar(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size, and include a checksum of its text."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_key().alias("key"),
        sharding.document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(records_df), NUM_SHARDS, col("key"), col("size")
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules after per-source boilerplate removal."""
    quality_df = quality.apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return quality_df.select(
        "doc_id",
        *quality.STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.resolve_tokenizer_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with cyclic source weights 5, 2, 1 and a 150% word budget."""
    sized_df = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.plan_mix(materialize(sized_df), **MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles and a Jaccard threshold of 0.8."""
    return chosen_path.find_near_duplicates(
        _read_documents(spark, data_dir),
        chosen_path.SearchConfig(shingle_words=2, threshold=0.8),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts by kind and by prevalence-based verdict."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    high_confidence_kinds = [
        detector.kind for detector in SECRET_SCAN_CONFIG.detectors if detector.certain
    ]
    return secret_scan.with_secrets(
        read_table(spark, data_dir, "documents"), SECRET_SCAN_CONFIG
    ).select(
        "doc_id",
        *[
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        sha2(format_spans(filter_secrets("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *[
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    model = language_id.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )
    predictions_df = language_id.identify_languages(
        _read_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster, using a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the number of clauses that contribute to it."""
    scored_df = toxicity.score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_grammar(spark, data_dir)
    )
    is_holdout = _is_toxicity_holdout()
    n_clauses = size("clauses").cast("long")
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        "predicted",
        n_clauses.alias("n_clauses"),
    )
