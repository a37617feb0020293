"""Test quality signals and boilerplate removal against a reference implementation."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clicktide.llm import queries
from clicktide.llm.quality_rules import (
    QualityThresholds,
    evaluate_quality_rules,
    strip_boilerplate,
)
from clicktide.llm.text_signals import SIGNALS
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdicts(
    rows, thresholds: QualityThresholds = QualityThresholds()
) -> list[tuple]:
    def normalize_lines(text):
        normalized = re.sub("[0-9]+", "0", (text or "").lower())
        return [
            words
            for line in normalized.split("\n")
            if (words := tuple(WORD_PATTERN.findall(line)))
        ]

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _, host, _ in rows:
        for line in normalize_lines(text):
            doc_ids_by_line[host, line].add(doc_id)
    verdicts = []
    max_docs = thresholds.max_line_documents
    for doc_id, text, _, host, _ in rows:
        removed_word_counts = [
            len(line)
            for line in normalize_lines(text)
            if len(doc_ids_by_line[host, line]) > max_docs
        ]
        word_count, *_, repeat_count = signals = reference_signals(text or "")
        base_failed = (
            word_count < thresholds.min_words
            or 100 * repeat_count > thresholds.max_repeat_percent * word_count
        )
        is_kept = not base_failed and word_count - sum(removed_word_counts) >= max(
            thresholds.min_words, word_count / 2
        )
        verdicts.append(
            (
                doc_id,
                *signals,
                base_failed,
                is_kept,
                len(removed_word_counts),
                sum(removed_word_counts),
            )
        )
    return verdicts


def test_edge_case_rows_match_reference(spark):
    thresholds = QualityThresholds(max_line_documents=1)
    result_df = evaluate_quality_rules(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        limits=thresholds,
    )
    removal_columns = [F.size("removed_lines"), "n_removed_words"]
    result_df = result_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", *removal_columns
    )
    assert to_multiset(result_df) == to_multiset(
        reference_verdicts(make_edge_case_rows(), thresholds)
    )


def test_strips_frequent_lines_per_host_and_drops_documents_left_too_short(spark):
    rng = random.Random(1)
    bodies = [
        generate_text(rng, word_count)
        for word_count in (60, 60, 60, 60, 60, 48, 60, 60)
    ]
    hosts = ["shop"] * 6 + ["blog"] * 2
    footers = [f"{' ' * n}Page {n * 7} OF  this\tsite" for n in range(8)]
    rows = [(n, f"{footers[n]}\n{bodies[n]}\n", "en", hosts[n], 0) for n in range(8)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows + rows[6:] * 5))
    cleaned_df = strip_boilerplate(docs_df)
    expected = [(n, f"{bodies[n]}\n") for n in range(5)] + [
        row[:2] for row in rows[6:]
    ] * 6
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    rng = random.Random(2)
    frequent_line, rare_line, body = (generate_text(rng, 60) for _ in range(3))
    texts = [frequent_line] * 6 + [rare_line] * 5 + [f"{body}\nHome"] + ["Home"] * 5
    texts += ["filler"] * (20_000 - len(texts))
    docs_df = make_documents_df(
        spark, [(n, text, "en", "portal", 0) for n, text in enumerate(texts)]
    )
    result_df = (
        evaluate_quality_rules(docs_df)
        .filter("doc_id < 12")
        .select("doc_id", "kept", "n_removed_words")
    )
    expected = [(n, False, 60) for n in range(6)] + [(n, True, 0) for n in range(6, 11)]
    assert to_multiset(result_df) == to_multiset([*expected, (11, True, 1)])


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_archive):
    rows = queries.read_table(spark, sample_archive, "documents").collect()
    assert to_multiset(queries.quality_rules(spark, sample_archive)) == to_multiset(
        reference_verdicts(rows)
    )
