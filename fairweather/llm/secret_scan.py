"""Detect credentials and classify them as live, weak or example based on corpus frequency and entropy.

Regex detectors extract candidates, and distinct owners and repositories are counted per candidate hash. A string
shared by many unrelated owners was copied from documentation or a test, whereas a high-entropy string limited to a
few owners is probably in use. Only hashes and offsets are shuffled, never plaintext secrets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    inline,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fairweather.execution import materialize
from fairweather.llm.columns import (
    array_sum,
    constant_array,
    bind_once,
    row_key,
    text_or_empty,
)
from fairweather.llm.frames import with_lookup_column, unique_column_name
from fairweather.operators.joins import lookup_join


@dataclass(frozen=True)
class Detector:
    """A regex rule that finds leftmost, non-overlapping matches. Each span covers the full match.

    ``group`` is the capture group containing the secret; secrets shorter than ``min_length`` are dropped. Matches of
    a ``certain`` detector are always reported, while other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        certain=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", "[0-9a-f]{24,}", certain=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)(?:-----END [A-Z ]*-----)?",
        1,
        32,
    ),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=6),
    Detector("vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)[\w-]{16,}"),
    Detector(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]++={0,2}",
    ),
)

PLACEHOLDERS = {
    "live": "[SECRET]",
    "weak": "[WEAK_SECRET]",
    "example": "[EXAMPLE_SECRET]",
}


@dataclass(frozen=True)
class ScanConfig:
    """Detectors, classification thresholds, and the names of the owner and repository columns.

    A candidate is an ``example`` if at least ``example_owners`` owners and ``example_repositories`` repositories
    contain it. Otherwise it is ``live`` if it has at least ``min_entropy`` bits per character, and ``weak`` if not.
    """

    owner: str = "owner"
    repository: str = "repository"
    detectors: Sequence[Detector] = DETECTORS
    example_owners: int = 5
    example_repositories: int = 10
    min_entropy: float = 2.75


def with_secrets(
    documents_df: DataFrame, config: ScanConfig = ScanConfig()
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end, verdict, n_owners, n_repositories).

    Offsets are in code points with an exclusive end, and spans are sorted by start, then detector. Texts are scanned
    without truncation; null or empty text yields no secrets. Null owners count as one owner, and an owner's null
    repositories count as one repository. Duplicate rows are counted once and get the same result, regardless of id.
    An existing ``secrets`` column is overwritten, and empty input returns an empty DataFrame.
    """
    kind = constant_array([detector.kind for detector in config.detectors], "string")[
        col("detector")
    ]
    secret = struct(
        kind.alias("kind"), "start", "end", "verdict", "n_owners", "n_repositories"
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )["secret"]
    annotated_df = with_lookup_column(
        documents_df,
        _document_row_key(),
        _find_secret_spans(documents_df, config).groupBy("key").agg(sorted_secrets),
        "secrets",
    )
    return annotated_df.withColumn("secrets", coalesce("secrets", array()))


def redact_secrets(
    documents_df: DataFrame,
    config: ScanConfig = ScanConfig(),
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each span reported by ``with_secrets`` with the placeholder for its verdict.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are preserved, and texts
    without secrets, including nulls, are unchanged.
    """
    findings_df = _find_secret_spans(documents_df, config)
    if keep_examples:
        findings_df = findings_df.filter(col("verdict") != "example")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = findings_df.withColumn(
        "resume", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    redaction = when(
        col("start") >= col("resume"), struct("start", "resume", "verdict")
    )
    redactions = sort_array(collect_list(redaction)).alias("cuts")
    suffix_start = F.max("end").alias("rest")
    edits_df = gaps_df.groupBy("key").agg(struct(redactions, suffix_start))

    edit_col = unique_column_name(documents_df, "edit")
    edit = col(edit_col)
    placeholder_map = create_map(
        *[lit(value) for item in PLACEHOLDERS.items() for value in item]
    )

    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws("", F.slice(characters, start + 1, end - start))

        segments = transform(
            edit["cuts"],
            lambda span: concat(
                slice_text(span.resume, span.start), placeholder_map[span.verdict]
            ),
        )
        return concat_ws("", segments, slice_text(edit["rest"], size(characters)))

    # Slice a character array, because substring would rescan the text from the start for every span.
    redacted_text = when(edit.isNull(), col("text")).otherwise(
        bind_once(split("text", ""), apply_redactions)
    )
    return (
        with_lookup_column(documents_df, _document_row_key(), edits_df, edit_col)
        .withColumn("text", redacted_text)
        .drop(edit_col)
    )


def _document_row_key() -> Column:
    return row_key("doc_id", "text")


def _shannon_entropy(value: Column) -> Column:
    """Return the Shannon entropy in bits per character."""
    length = F.length(value)
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda char: 1 - F.length(replace(value, char)) / length,
    )
    return array_sum(transform(probabilities, lambda p: -p * log2(p)), 0.0)


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return an array with one struct per regex match.

    Spark does not expose the offsets of all matches, so each struct stores its end relative to the previous match's.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def parse_match(match: Column, position: Column) -> Column:
            def build_struct(secret: Column) -> Column:
                return struct(
                    lit(detector_index).alias("detector"),
                    position.alias("position"),
                    (F.length(gaps[position]) + F.length(match)).alias("advance"),
                    F.length(match).alias("length"),
                    when(
                        F.length(secret) >= detector.min_length,
                        unhex(sha2(secret, 256)),
                    ).alias("digest"),
                    _shannon_entropy(secret).alias("entropy"),
                )

            return bind_once(
                (
                    regexp_extract(match, detector.pattern, detector.group)
                    if detector.group
                    else match
                ),
                build_struct,
            )

        return transform(matches, parse_match)

    def build_if_matched(matches: Column) -> Column:
        match_structs = bind_once(
            split(text, detector.pattern),
            lambda gaps: build_match_structs(matches, gaps),
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(detector.pattern), 0), build_if_matched
    )


def _find_secret_spans(documents_df: DataFrame, config: ScanConfig) -> DataFrame:
    """Return one row per document key and reported span."""
    all_matches = concat(
        *[
            _extract_matches(text_or_empty(), index, detector)
            for index, detector in enumerate(config.detectors)
        ]
    )
    ownership_hashes = xxhash64(config.owner).alias("owner"), xxhash64(
        config.repository
    ).alias("repository")
    keyed_df = documents_df.select(
        _document_row_key().alias("key"), *ownership_hashes, "text"
    )
    matches_df = materialize(
        keyed_df.select("key", "owner", "repository", inline(all_matches))
    )

    candidates_df = matches_df.dropna(subset="digest")
    repo_counts_df = candidates_df.groupBy("digest", "owner").agg(
        count_distinct("repository").alias("held")
    )
    ownership_df = repo_counts_df.groupBy("digest").agg(
        count("*").alias("n_owners"), F.sum("held").alias("n_repositories")
    )

    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy("key", "detector").orderBy("position"))
        .cast("int")
    )
    offsets_df = (
        matches_df.drop("owner", "repository").distinct().withColumn("end", end_offset)
    )
    spans_df = lookup_join(
        offsets_df.withColumn("start", col("end") - col("length")),
        ownership_df,
        ["digest"],
    )

    is_example = (col("n_owners") >= config.example_owners) & (
        col("n_repositories") >= config.example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("entropy") >= config.min_entropy, "live")
        .otherwise("weak")
    )
    is_certain = constant_array(
        [detector.certain for detector in config.detectors], "boolean"
    )[col("detector")]
    return spans_df.withColumn("verdict", verdict).filter(
        is_certain | (col("verdict") == "live")
    )
