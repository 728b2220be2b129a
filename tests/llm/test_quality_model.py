"""Tests for the factorisation machine and the quality classifier built on it."""

import zlib
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from marketweave.llm.factorisation import FactorisationMachine, SparseRows
from marketweave.llm.jobs import quality_scores
from marketweave.llm.quality_model import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(12, rank=3)
    features = rng.random((5, 12)) * (rng.random((5, 12)) < 0.5)
    model.parameters[:] = rng.normal(0, 0.5, model.parameters.shape)
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    logits = [
        x @ weights
        + sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(12), 2)
        )
        for x in features
    ]
    assert np.allclose(
        model.probabilities(to_sparse_rows(features)),
        1 / (1 + np.exp(-np.array(logits))),
    )


def test_learns_interaction_between_word_and_metadata_features(spark):
    # The label is the XOR of word and source, so neither feature is predictive on its own.
    rows = [(i, ["north", "south"][i % 2], "en", "ab"[i // 2 % 2]) for i in range(200)]
    labels = [(i, i % 2 ^ i // 2 % 2) for i in range(200)]
    docs = create_corpus_df(spark, rows)
    model = train_quality_model(
        docs,
        spark.createDataFrame(labels[:160], "doc_id long, quality int"),
        [col("source")],
    )
    assert_rows(
        score_quality(docs, model).selectExpr("doc_id", "int(score >= 0.7)"), labels
    )


def test_held_out_accuracy_on_sample_data(spark, medium_sample):
    labels = dict(read_table_rows(medium_sample, "labels", "doc_id", "quality"))
    rows = collect_rows(quality_scores(spark, medium_sample))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    is_correct = [
        predicted == labels[i]
        for i, held_out, _, predicted in rows
        if held_out and i in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path_factory
):
    def compute_scores(flipped: bool) -> list[tuple]:
        docs = [
            (i, generate_text(30, i) + "!!" * (i % 2), str(flipped), str(i * flipped))
            for i in range(60)
        ]
        labels = [
            (i, i % 2 ^ (flipped and zlib.crc32(b"%d" % i) % 4 == 2)) for i in range(60)
        ]
        data_dir = write_corpus_tables(
            tmp_path_factory.mktemp("tables"), documents=docs, labels=labels
        )
        return collect_rows(quality_scores(spark, data_dir))

    assert_rows(compute_scores(False), compute_scores(True))


def test_handles_edge_case_rows_and_respects_max_examples(spark):
    rows = [(i, generate_text(60, i) if i % 2 else "spam " * 60) for i in range(80)]
    labels = [(i, i % 2) for i in range(80)] + [
        (1, 1),
        (3, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
    ]
    docs = create_corpus_df(
        spark, [*rows, (81, generate_text(200_000, "long")), *EDGE_CASE_ROWS]
    )
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_examples=50
    )
    scores = collect_rows(score_quality(docs, model))
    assert model.examples == 50 and len(scores) == docs.count()
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[9001] == dict(scores)[9002]
    )
    filtered_docs = filter_by_quality(docs.filter("doc_id < 80"), model)
    assert_rows(
        filtered_docs, collect_rows(docs.filter("doc_id < 80 AND doc_id % 2 = 1"))
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    model = train_quality_model(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert {score for _, score in collect_rows(score_quality(docs, model))} == {0.5}
    assert filter_by_quality(docs, model).count() == len(EDGE_CASE_ROWS)
