"""Tests for license detection against a brute-force search and on modified notices."""

import random
import re

import pytest

from marketweave.llm.jobs import license_report
from marketweave.llm.license_templates import NOTICES, Template
from marketweave.llm.licenses import find_licenses
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
    generate_words,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def compute_expected_report(text: str | None) -> tuple:
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return len(tokens), len(matches), first_start, last_start, ",".join(labels)


def test_base_phrase_positions_match_brute_force(spark, tmp_path, medium_sample):
    rng = random.Random(1)
    fragments = (
        "MIT",
        "mit",
        "License",
        "apache",
        "General",
        "public",
        "é",
        "MİT",
        *"  \n_-.",
        " ",
    )
    texts = [
        rng.choice(["", " "]).join(rng.choices(fragments, k=30)) for _ in range(500)
    ]
    texts += [
        "mit license",
        "mit",
        "mit license " * 5_000,
        generate_text(150_000, 1) + " Apache-License",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *read_table_rows(medium_sample, "documents", "doc_id", "text"),
    ]
    rows += [
        (None, "an MIT license"),
        (None, "an MIT license"),
        (None, "general public license"),
    ]
    report = license_report(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).toArrow()
    expected = [(i, *compute_expected_report(text)) for i, text in rows]
    assert_rows(collect_rows(report.drop_columns(["labels", "score"])), expected)
    for base_labels, labels, score in collect_rows(
        report, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)


def test_detects_all_notices_regardless_of_line_wrapping(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (i, f"{generate_text(30, i)}\n# " + "\n# ".join(notice.text.split()))
            for i, notice in enumerate(NOTICES)
        ],
    )
    matches_df = find_licenses(docs_df, NOTICES).select(
        "doc_id", "label", "start_word", "score"
    )
    assert_rows(
        matches_df, [(i, notice.label, 30, 1.0) for i, notice in enumerate(NOTICES)]
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    tokens = generate_words(100, "terms")
    # Insert a word after every tenth, so that no single diagonal has enough votes for a match.
    with_insertions = [
        word for i in range(0, 100, 10) for word in (*tokens[i : i + 10], "put")
    ]
    shuffled = [
        word
        for i in range(0, 100, 10)
        for word in tokens[i + 5 : i + 10] + tokens[i : i + 5]
    ]
    tokenized_docs = [
        ["intro", *with_insertions],
        tokens[:40] + tokens[50:],
        tokens + tokens,
        tokens[:80],
        tokens[:79],
        shuffled,
    ]
    docs_df = create_corpus_df(
        spark, enumerate(" ".join(doc) for doc in tokenized_docs)
    )
    matches_df = find_licenses(docs_df, [Template("own", " ".join(tokens), 0.8)])
    assert_rows(
        matches_df.select("doc_id", "start_word", "end_word", "score"),
        [
            (0, 1, 110, 1.0),
            (1, 0, 90, 0.9),
            (2, 0, 100, 1.0),
            (2, 100, 200, 1.0),
            (3, 0, 80, 0.8),
        ],
    )


def test_template_without_words_raises(spark):
    with pytest.raises(ValueError):
        find_licenses(
            create_corpus_df(spark, EDGE_CASE_ROWS), [Template("none", "...")]
        )
