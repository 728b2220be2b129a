"""Tests for PII detection and masking, using reference regexes. All PII here is synthetic."""

import hashlib
import random
import re

from marketweave.llm.jobs import personal_data_report
from marketweave.llm.personal_data import find_pii, mask_pii
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def compute_expected_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in REFERENCE_DETECTORS]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def collect_pii_spans(spark, texts) -> list[list[tuple]]:
    spans_by_doc = dict(
        collect_rows(find_pii(create_corpus_df(spark, enumerate(texts))))
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in spans_by_doc[i]
        ]
        for i, text in enumerate(texts)
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path, medium_sample):
    rng = random.Random(8)
    parts = [
        *"0159.. -+@()_aé😀\n",
        "255",
        "256",
        "0000",
        "a@b.c",
        "1.2.3.4",
        "+33 1 23 45 67 89",
        "4111 1111 1111 1111",
        "000000000000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "00255.0.1.2",
        "+4111111111119",
        "1.2.3.4@5.6.7.8",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *read_table_rows(medium_sample, "documents", "doc_id", "text"),
    ]
    report = personal_data_report(spark, write_corpus_tables(tmp_path, documents=rows))
    assert_rows(
        report.drop("spans"), [(i, *compute_expected_report(text)) for i, text in rows]
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 BIC": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "to GB83 WEST 1234 5698 7654 32": [],
        "Konto BE68539007547034.": [("iban", "BE68539007547034", 1.0)],
        "4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.7)],
        "Visa 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "Visa 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "SSN: 123-45-6789": [("us_ssn", "123-45-6789", 0.65)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "NIR 1 85 05 78 006 084 91": [("fr_nir", "1 85 05 78 006 084 91", 0.75)],
        "NIR 1 85 05 78 006 084 92": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.55)],
        "call +1 212 555 0100": [("phone", "+1 212 555 0100", 1.0)],
        "hotel 212 555 0100": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, list(cases)))) == cases


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "7" * 1_000_000,
        "a" * 1_000_000 + " @",
        "1 " * 300_000,
        "é x@example.org" * 50_000,
    ]
    masked = dict(
        collect_rows(
            mask_pii(create_corpus_df(spark, enumerate(texts))), "doc_id", "text"
        )
    )
    assert [masked[i] for i in range(4)] == [*texts[:3], "é <EMAIL>" * 50_000]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    clean_text = generate_text(100, "clean")
    rows = [
        (1, "﻿😀 a@example.org, 10.0.0.1"),
        (2, "x 1.2.3.4@example.org y"),
        (3, clean_text),
    ]
    docs = create_corpus_df(spark, [*rows, *EDGE_CASE_ROWS])
    expected = [
        (1, "﻿😀 <EMAIL>, <IP>"),
        (2, "x <EMAIL> y"),
        (3, clean_text),
        *EDGE_CASE_ROWS,
    ]
    masked = mask_pii(docs)
    assert masked.columns == docs.columns
    assert_rows(
        masked.select("doc_id", "text", "n_chars"),
        [(i, text, None if text is None else len(text)) for i, text in expected],
    )
