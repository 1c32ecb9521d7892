import random
import re
from collections import Counter, defaultdict

from fairweather.llm import queries
from fairweather.llm.quality import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)
from fairweather.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    get_shuffled_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def normalize_lines(text: str) -> list[str]:
    lines = re.sub("[0-9]+", "0", text.lower()).split("\n")
    return [
        " ".join(WORD_PATTERN.findall(line))
        for line in lines
        if WORD_PATTERN.search(line)
    ]


def test_sample_matches_brute_force(spark, medium_tables):
    rows = queries.read_table(spark, medium_tables, "documents").collect()
    texts_by_source_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for row in rows:
        texts_by_source[row.source].add(row.text)
        for line in normalize_lines(row.text):
            texts_by_source_line[row.source, line].add(row.text)

    result_df = queries.quality_verdicts(spark, medium_tables)
    results = collect_by_id(result_df)
    for row in rows:
        stats = statistics(row.text)
        max_frequency = min(25, max(3, len(texts_by_source[row.source]) // 20))
        removed_lines = [
            line
            for line in normalize_lines(row.text)
            if len(texts_by_source_line[row.source, line]) > max_frequency
        ]
        remaining_words = stats[0] - sum(len(line.split(" ")) for line in removed_lines)
        base_failed = stats[0] < 50 or 2 * stats[4] > stats[0]
        kept = (
            not base_failed
            and remaining_words >= 20
            and 4 * remaining_words >= stats[0]
        )
        assert tuple(results[row.doc_id]) == (
            row.doc_id,
            *stats,
            base_failed,
            kept,
            len(removed_lines),
            remaining_words,
        )
    assert any(
        result.n_removed_lines for result in results.values()
    ) and not uses_python_udf(result_df)


def test_words_in_repeated_trigrams_are_counted_exactly(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "é\t", "#", "\n"], k=length))
        for length in range(120)
    ]
    texts += ["x x x x", "a b c d a b c", "ab c d a bc d"]
    results = collect_by_id(apply_quality_rules(make_documents(spark, texts)))
    assert [
        tuple(results[n][name] for name in STATISTIC_COLUMNS) for n in range(len(texts))
    ] == list(map(statistics, texts))
    assert [results[n].n_repeat_words for n in (120, 121, 122)] == [4, 6, 0]


def test_removes_boilerplate_per_source_and_rejects_documents_left_too_short(spark):
    boilerplate = generate_text(99, 70)
    pages = [
        f"{generate_text(n, 60)}\n  {boilerplate.upper() if n % 2 else boilerplate}\t{2000 + n} \n\nend {'x' * n}"
        for n in range(5)
    ]
    mostly_boilerplate = f"{boilerplate} 7\nshort rest"
    other_source_text = f"{generate_text(50, 10)}\n{boilerplate} 1"
    duplicate_text = generate_text(60, 80)
    corpus_df = make_documents(
        spark,
        [*pages, mostly_boilerplate, other_source_text, *[duplicate_text] * 9],
        ["shop"] * 6 + ["blog"] + ["shop"] * 9,
    )
    results = collect_by_id(
        apply_quality_rules(
            corpus_df,
            limits=QualityThresholds(max_line_documents=5, min_line_documents=99),
        )
    )
    assert (results[1].clean_text, results[1].n_removed_lines, results[1].kept) == (
        f"{generate_text(1, 60)}\n\nend x",
        1,
        True,
    )
    assert (results[5].clean_text, results[5].base_failed, results[5].kept) == (
        "short rest",
        False,
        False,
    )
    assert all(
        results[n].kept and results[n].clean_text == results[n].text
        for n in range(6, 16)
    )


def test_shuffle_join_fallback_matches_broadcast_join(spark, small_tables, monkeypatch):
    corpus_df = queries.read_table(spark, small_tables, "documents")
    thresholds = QualityThresholds(max_line_documents=1)
    broadcast_results = collect_by_id(apply_quality_rules(corpus_df, limits=thresholds))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = apply_quality_rules(corpus_df, limits=thresholds)
    assert (
        "Broadcast" not in get_executed_plan(shuffled_df)
        and collect_by_id(shuffled_df) == broadcast_results
    )
    assert get_shuffled_columns(shuffled_df.select("doc_id", "kept")) & {
        "doc_id",
        "text",
    } == {"doc_id"}


def test_handles_edge_case_rows(spark):
    rows = apply_quality_rules(make_edge_case_documents(spark)).collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == statistics(row.text)
        assert (row.kept, row.clean_text, row.statistics) == (
            row.n_words >= 50,
            row.text,
            "extra",
        )
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
