"""Tests that corpus jobs expressible in SQL match their reference queries."""

import pytest

from marketweave.llm import jobs, sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)

# (job, reference SQL, output columns that the SQL does not cover)
SQL_DEFINED_JOBS = [
    (jobs.archived_pages, sql.ARCHIVED_PAGES, ()),
    (jobs.duplicate_groups, sql.DUPLICATE_GROUPS, ()),
    (jobs.license_report, sql.LICENSE_MENTIONS, ("labels", "score")),
    (
        jobs.quality_verdicts,
        sql.TEXT_METRICS,
        ("kept", "n_removed_lines", "lost_chars", "faults"),
    ),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory, medium_sample) -> str:
    """Write the sample plus edge-case documents and duplicate pages around the revisit size threshold."""
    documents = (
        read_table_rows(medium_sample, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    )
    documents += [
        (-1, "MIT License, mit-license; General\nPublic LICENSE"),
        (-2, "a\n\r\na\n" * 9),
    ]
    bodies = [None, "", "é" * 49, "é" * 50, generate_text(300, "page")]
    pages = [
        (-n, f"https://example.org/{n}", html) for n, html in enumerate(bodies * 3, 1)
    ]
    pages += [pages[-1], (None, None, bodies[-1])]
    pages += read_table_rows(medium_sample, "pages", "page_id", "url", "html")
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, pages=pages
    )


@pytest.mark.parametrize(
    ("job", "definition", "undefined"),
    SQL_DEFINED_JOBS,
    ids=[job.__name__ for job, *_ in SQL_DEFINED_JOBS],
)
def test_job_matches_reference_sql(spark, tables, job, definition, undefined):
    assert_matches_sql(job(spark, tables).drop(*undefined), tables, definition)
