"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet, by default to the shared directory, and
read back, so losing an executor recomputes at most one stage. All stages but the last preserve their input columns,
including extra ones. Every stage processes full texts without truncation and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when, xxhash64

from fairweather.execution import new_scratch_path, repartition_if_needed
from fairweather.llm import bpe, chosen_path, mixing, secret_scan, toxicity
from fairweather.llm.queries import (
    MIX_CONFIG,
    SECRET_SCAN_CONFIG,
    TOKENIZER_FILE,
    read_table,
    fit_toxicity_grammar,
)
from fairweather.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a grammar fitted to the labels in ``sf_dir``.

    Null texts, empty texts and duplicate rows are kept.
    """
    return toxicity.drop_toxic(docs, fit_toxicity_grammar(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest id per cluster.

    Documents with no words or a null id are not clustered and are always kept.
    """
    return chosen_path.drop_near_duplicates(
        repartition_if_needed(docs, "doc_id"),
        chosen_path.SearchConfig(shingle_words=5, threshold=0.8),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    docs_with_digest = docs.withColumn(
        "n_chars", struct("n_chars", xxhash64("text").alias("digest"))
    )
    is_unchanged = xxhash64("text") == col("n_chars.digest")
    n_chars = when(is_unchanged, col("n_chars.n_chars")).otherwise(length("text"))
    return secret_scan.redact_secrets(docs_with_digest, SECRET_SCAN_CONFIG).withColumn(
        "n_chars", n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet its source's target.

    A null source is treated as its own source, and a null text has size 0.
    """
    return mixing.mix_documents(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and a hash of the decoded text. A null text yields no tokens."""
    encoded_df = bpe.round_trip(
        repartition_if_needed(docs, "doc_id"),
        bpe.resolve_tokenizer_path(TOKENIZER_FILE),
    )
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output)


if __name__ == "__main__":
    main()
