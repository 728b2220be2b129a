"""Integration tests for the corpus pipeline and behaviour shared by all corpus jobs."""

import pytest

import corpus_pipeline
from marketweave.llm import jobs
from marketweave.llm.__main__ import JOBS, main
from marketweave.storage.scratch import written
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus_tables

SPAM_SYLLABLES = "zz", "qx", "vv"


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(i, generate_text(120, i)) for i in range(30)]
    spam_rows = [(i, generate_text(120, i, SPAM_SYLLABLES)) for i in range(30, 60)]
    # The email address is synthetic.
    dirty_rows = [
        (70, clean_rows[0][1] + " More."),
        clean_rows[1],
        (71, f"Menu\n{generate_text(120, 71)} Ask a@example.org."),
    ]
    labels = [(i, int(i < 30)) for i in range(60)]
    data_dir = write_corpus_tables(
        tmp_path,
        documents=[*clean_rows, *spam_rows, *dirty_rows, *EDGE_CASE_ROWS],
        labels=labels,
    )

    docs = original = jobs.read_corpus_table(spark, data_dir)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        row_counts.append(docs.count())
    assert row_counts == [63, 33, 31, 31]
    assert_rows(
        docs.select("doc_id", "text"),
        [*clean_rows, (71, f"{generate_text(120, 71)} Ask <EMAIL>.")],
    )
    assert_rows(
        corpus_pipeline.run(spark, data_dir),
        collect_rows(corpus_pipeline.packing(spark, docs, data_dir)),
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, documents=EDGE_CASE_ROWS)
    docs = jobs.read_corpus_table(spark, data_dir)
    row_counts = [
        len(collect_rows(stage(spark, docs, data_dir)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 9, 8, 9, 9]


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.quality_rules, corpus_pipeline.personal_data]
)
def test_rules_and_masking_avoid_python_udfs_and_shuffles(
    spark, small_sample, stage, capsys
):
    stage(spark, jobs.read_corpus_table(spark, small_sample), small_sample).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_cli_saves_result(spark, small_sample, output):
    main(["document_languages", "--data", small_sample, "--save", output], spark)
    assert (
        spark.read.parquet(output).count()
        == jobs.read_corpus_table(spark, small_sample).count()
    )
