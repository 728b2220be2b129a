"""Tests that operators neither drop nor duplicate rows when Spark retries failed tasks."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketweave.llm.archive_reader import read_packages
from marketweave.llm.archive_writer import write_packages
from marketweave.llm.jobs import PACKING_TOKENIZER, vocabulary_path
from marketweave.llm.near_duplicates import find_near_duplicates
from marketweave.llm.packing import pack_documents
from marketweave.session import settings
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import generate_text, table


@pytest.fixture(autouse=True)
def small_batches(spark) -> Iterator[None]:
    """Use small Arrow batches so that operators process some rows before the task fails."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its last batch."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_pages_are_archived_exactly_once_after_retry(spark, output):
    pages = [(i, f"https://example.org/{i}", generate_text(50, i)) for i in range(30)]
    input_df = fail_first_task_attempt(
        spark.createDataFrame(table("pages", pages)).coalesce(1)
    )
    records = read_packages(write_packages(input_df, output))
    assert_rows(
        records.select("url", "payload"),
        [(url, html.encode()) for _, url, html in pages],
    )


def test_packing_is_deterministic_across_retries(spark):
    rows = [(i, generate_text(10 + i, i)) for i in range(30)] + [
        (30, "a repeated row")
    ] * 10
    docs = spark.createDataFrame(table("documents", rows)).coalesce(1)
    baseline, retried = (
        pack_documents(
            input_df, vocabulary_path(PACKING_TOKENIZER), 2, 64, group_bytes=3_000
        )
        for input_df in (docs, fail_first_task_attempt(docs))
    )
    assert_rows(retried, collect_rows(baseline))


def test_near_duplicates_are_grouped_after_retry(spark):
    rows = [(i, f"{generate_text(200, i // 3)} end{i}") for i in range(18)]
    docs = fail_first_task_attempt(
        spark.createDataFrame(table("documents", rows)).coalesce(1)
    )
    components = find_near_duplicates(docs).select("doc_id", "component_id")
    assert_rows(components, [(i, i - i % 3) for i in range(18)])
