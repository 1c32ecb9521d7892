"""Quality rules for repetition within a document and for boilerplate lines shared across a host's documents.

Menus, footers and cookie notices look like prose on a single page and can only be detected by their frequency across
a host. Lines are counted by hash, so detecting them does not shuffle any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from fairweather.execution import evaluate_once, materialize
from fairweather.llm.columns import (
    array_sum,
    bind_once,
    row_key,
    text_or_empty,
    split_words,
)
from fairweather.llm.frames import with_lookup_column, unique_column_name
from fairweather.operators.joins import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]+"
WINDOW_WORDS = 3
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them are repeated.

    A line is removed if it appears in more than ``max_line_documents`` of its host's documents. For small hosts, it
    is also removed if it appears in more than ``max_line_percent`` of them and in at least ``min_line_documents``.
    A document with removed lines is rejected if fewer than ``min_words_left`` or ``min_percent_left`` of its words
    remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 25
    max_line_percent: int = 5
    min_line_documents: int = 4
    min_words_left: int = 20
    min_percent_left: int = 25


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, ``base_failed``, ``n_removed_lines``, ``n_words_left``, ``kept`` and ``clean_text``.

    Lines are normalised for comparison by lowercasing, replacing each number with 0, and trimming and collapsing
    whitespace. Documents with identical text count once, so exact duplicates do not mark each other as boilerplate.

    Null text is treated as empty, so its counts are 0 and it fails. Null hosts form one group, and a null id is treated
    like any other id. Texts are never truncated. Existing columns with the output names are overwritten, and empty
    input gives empty output.
    """
    stats_col = unique_column_name(documents, "statistics")
    removal_col = unique_column_name(documents, "removal")
    join_key = row_key("doc_id", host, "text")
    removals_df = _find_lines_to_remove(
        documents.select(join_key.alias("key"), col(host).alias("host"), "text"), limits
    )
    # Compute the join key here so the text only passes through the join if the caller selects it.
    stats_df = evaluate_once(
        documents,
        stats_col,
        struct(join_key.alias("key"), text_statistics().alias("counts")),
    )
    joined_df = with_lookup_column(
        stats_df, col(stats_col)["key"], removals_df, removal_col
    )

    counts = {name: col(stats_col)["counts"][name] for name in STATISTIC_COLUMNS}
    n_words = counts["n_words"]
    removed_lines = coalesce(col(removal_col)["lines"], array().cast("array<int>"))
    n_words_left = n_words - zeroifnull(col(removal_col)["words"])
    base_failed = (n_words < limits.min_words) | (
        100 * counts["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < n_words) & (
        (n_words_left < limits.min_words_left)
        | (100 * n_words_left < limits.min_percent_left * n_words)
    )
    output_cols = {
        "base_failed": base_failed,
        "n_removed_lines": size(removed_lines).cast("long"),
        "n_words_left": n_words_left,
        "kept": ~base_failed & ~too_few_words_left,
        "clean_text": _remove_lines(col("text"), removed_lines),
    }
    return joined_df.withColumns(counts | output_cols).drop(stats_col, removal_col)


def text_statistics() -> Column:
    """Return a struct of text statistics with the fields in ``STATISTIC_COLUMNS``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_stats(words: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            octet_length(text) - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
            bind_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *[
                count.cast("long").alias(name)
                for name, count in zip(STATISTIC_COLUMNS, counts)
            ]
        )

    return bind_once(split_words(text), compute_stats)


def _filter_duplicated_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                [key_fn(get(sorted_items, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with the hash in the high bits and the position in the low bits. Only those with a
    duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(2**31 - 1).cast("int")

    def unpack_ngram(packed: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(unpack_start(packed))).alias("words"),
            unpack_start(packed).alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return array_sum(non_overlapping_lengths)

    start_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    packed_ngrams = transform(
        start_words,
        lambda _, start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _filter_duplicated_items(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    return bind_once(
        sort_array(
            _filter_duplicated_items(candidates, lambda candidate: candidate["words"])[
                "start"
            ]
        ),
        count_covered_words,
    )


def _line_digests(text: Column) -> Column:
    """Return the hash and word count of each normalised line."""
    normalised_text = regexp_replace(
        regexp_replace(lower(text), "[0-9]+", "0"), r"[\t\x0B\f\r]", " "
    )
    lines = transform(
        split(regexp_replace(normalised_text, "  +", " "), "\n"),
        lambda line: trim(line),
    )

    def compute_digest(line: Column) -> Column:
        num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return struct(
            xxhash64(line).alias("line"),
            when(line == "", 0).otherwise(num_spaces + 1).alias("words"),
        )

    return transform(lines, compute_digest)


def _find_lines_to_remove(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the line numbers and total word count of the boilerplate lines for each document key that has any."""
    text = text_or_empty()
    digests_df = materialize(
        documents.select(
            "key",
            xxhash64("host").alias("host"),
            xxhash64(text).alias("text"),
            _line_digests(text).alias("lines"),
        )
    )
    exploded_df = digests_df.select(
        "key", "host", "text", posexplode("lines").alias("number", "digest")
    )
    lines_df = exploded_df.select("key", "host", "text", "number", "digest.*").filter(
        "words > 0"
    )

    doc_freq_df = lines_df.groupBy("host", "line").agg(
        count_distinct("text").alias("holders")
    )
    candidates_df = doc_freq_df.filter(
        col("holders") >= min(limits.min_line_documents, limits.max_line_documents + 1)
    )
    host_counts_df = digests_df.groupBy("host").agg(
        count_distinct("text").alias("documents")
    )
    boilerplate_df = lookup_join(candidates_df, host_counts_df, ["host"]).filter(
        (col("holders") > limits.max_line_documents)
        | (100 * col("holders") > limits.max_line_percent * col("documents"))
    )
    removed_lines_df = lookup_join(
        lines_df, boilerplate_df.select("host", "line"), ["host", "line"]
    )
    removals_df = removed_lines_df.groupBy("key").agg(
        collect_set(struct("number", "words")).alias("removed")
    )
    return removals_df.select(
        "key",
        struct(
            col("removed.number").alias("lines"),
            array_sum(col("removed.words")).alias("words"),
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(size(line_numbers) == 0, text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
