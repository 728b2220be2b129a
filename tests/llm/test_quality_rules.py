"""Tests for line cleaning and document filtering, using a pure-Python reference and examples."""

import re
from collections import Counter

import pytest

from marketweave.llm.jobs import quality_verdicts
from marketweave.llm.quality_rules import (
    QualityRules,
    clean_documents,
    evaluate_documents,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
    generate_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference(spark, tmp_path, small_sample):
    repeated_words = generate_words(25, "half")
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c d y b c d",
        "ab c d a bc d",
        "x y\x0bz\x85w <|> 😀",
        "same\nsame\r\nsame\n\n\n \n ",
        " ".join(repeated_words + generate_words(50, 1) + repeated_words),
        " ".join(repeated_words + generate_words(49, 1) + repeated_words),
        generate_text(49, 2),
        generate_text(50, 2),
        generate_text(200_000, 3),
        "again " * 100_000,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *read_table_rows(small_sample, "documents", "doc_id", "text"),
    ]
    result = quality_verdicts(spark, write_corpus_tables(tmp_path, documents=rows))
    assert_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(i, *compute_expected_metrics(t)) for i, t in rows],
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_text(80, "body")
    violation_by_line = {
        "Home | News | Sport | Contact us.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "» Read more.": "navigation",
        "This site uses cookies.": "boilerplate",
        "© 2020 Nobody. Alle Rechte vorbehalten.": "boilerplate",
        "A heading": "punctuation",
        " ".join(generate_words(31, "keywords")): "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "": "",
        "They asked: “Is that all?”": "",
        "a line of wrapped prose need not hold the end of any sentence at": "",
        "If a > b and b > c then it follows at once that the first exceeds the last.": "",
        "これは文です。": "",
    }
    docs = create_corpus_df(
        spark, enumerate(f"{body}\n{line}" for line in violation_by_line)
    )
    expected = [
        (i, violation, body if violation else f"{body}\n{line}", int(bool(violation)))
        for i, (line, violation) in enumerate(violation_by_line.items())
    ]
    result = evaluate_documents(docs).select(
        "doc_id", "faults", "clean_text", "n_removed_lines"
    )
    assert_rows(result, expected)


@pytest.mark.parametrize(("lost", "kept"), [(30, True), (31, False)])
def test_removed_chars_threshold_is_inclusive(spark, lost, kept):
    text = "x" * (99 - lost) + ".\n" + "y" * (lost - 1)
    result = evaluate_documents(
        create_corpus_df(spark, [(1, text)]), QualityRules(min_words=1)
    )
    assert collect_rows(result, "lost_chars", "kept") == [(lost, kept)]


def test_cleaning_preserves_columns_and_updates_n_chars(spark):
    clean_text = generate_text(60, "good")
    docs = create_corpus_df(
        spark,
        [
            (1, f"Menu\n{clean_text}", "en", "web", 7),
            (2, "a | b | c\n" * 30),
            *EDGE_CASE_ROWS,
        ],
    )
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert collect_rows(cleaned, "doc_id", "text", "n_chars", "kept") == [
        (1, clean_text, len(clean_text), "extra")
    ]


def test_verdicts_match_sample_labels(spark, medium_sample):
    labels = dict(read_table_rows(medium_sample, "labels", "doc_id", "quality"))
    verdicts = quality_verdicts(spark, medium_sample).filter("NOT base_failed")
    is_correct = [
        kept == labels[i]
        for i, kept in collect_rows(verdicts, "doc_id", "kept")
        if i in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
