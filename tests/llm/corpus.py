"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
    key fact fact_key location location_range share row size shard slot kept statistics removal n_words secrets edit
    trip token_ids score clauses pooled component group node entry _key_hash page bits
""".split()


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijkmpqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(word_count)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], sources: Iterable[str | None] = ()
) -> DataFrame:
    sources = dict(enumerate(sources))
    rows = [
        (doc_id, text, "en", sources.get(doc_id, "web"), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \n\t\r\x0b\x0c ", "en", "web", 7),
    (4, "one", None, "web", 3),
    (5, generate_text(5, 80), "en", None, 1),
    (5, generate_text(5, 80), "en", None, 1),
    (6, generate_text(5, 80), "en", "web", 1),
    (None, generate_text(7, 60), "en", "web", None),
    (-(2**63), "Ünï 😀 çödé\xa0ΟΔΟΣ İ \x00 end", "el", "", 22),
    (2**63 - 1, generate_text(8, 60_000), "en", "books", None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, a duplicate row, extreme IDs and clashing column names."""
    return with_clashing_columns(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
