"""Tests for language identification on held-out documents and edge cases."""

import zlib

import numpy as np

from marketweave.llm import language_id
from marketweave.llm.jobs import document_languages
from marketweave.llm.language_id import identify_languages, train_language_model
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "im"),
    "cc": ("жи", "ву", "да"),
}


def examples(docs_per_language: int, seed: str) -> list[tuple]:
    languages = list(SYLLABLES) * docs_per_language
    return [
        (i, generate_text(40, (seed, i), SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def test_held_out_accuracy_on_sample(spark, medium_sample):
    labels = dict(read_table_rows(medium_sample, "documents", "doc_id", "lang"))
    rows = collect_rows(document_languages(spark, medium_sample))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 5 == 0) and 0 <= score <= 1
        for i, held_out, _, score in rows
    )
    correct = [predicted == labels[i] for i, held_out, predicted, _ in rows if held_out]
    assert len(rows) == len(labels) and sum(correct) >= 0.97 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, text, "secret" if zlib.crc32(b"%d" % i) % 5 == 0 else lang)
        for i, text, lang in examples(20, "folds")
    ]
    predictions_df = document_languages(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(i, lang) for i, _, lang in examples(20, "folds")],
    )


def test_handles_edge_cases_and_long_texts_without_truncation(spark):
    model = train_language_model(
        create_corpus_df(
            spark, [*examples(10, "train"), *EDGE_CASE_ROWS, (1, None, "aa")]
        )
    )
    mixed_text = (
        generate_text(30_000, 1, SYLLABLES["aa"])
        + " "
        + generate_text(90_000, 2, SYLLABLES["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 !"),
        (4, mixed_text),
        (None, "ЖИВУ"),
        (None, "ЖИВУ"),
    ]
    predictions_df = identify_languages(
        create_corpus_df(spark, rows), model
    ).selectExpr("doc_id", "lang_pred", "score > 0")
    expected = ["und", "und", "und", "bb", "cc", "cc"]
    assert_rows(
        predictions_df,
        [(i, lang, lang != "und") for (i, _), lang in zip(rows, expected)],
    )


def test_scores_are_independent_of_batching_and_window_size(spark, monkeypatch):
    model = train_language_model(create_corpus_df(spark, examples(5, "train")))
    texts = ["k", "", *(text for _, text, _ in examples(2, "test")), "alo"]
    unbatched_scores = np.concatenate([model.log_joint([text]) for text in texts])
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 37)
    assert np.allclose(model.log_joint(texts), unbatched_scores, rtol=1e-12)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs_df = create_corpus_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")]
    )
    assert_rows(
        identify_languages(docs_df, train_language_model(docs_df)),
        [(1, "xx", 0.5), (2, "xx", 0.5)],
    )
    untrained_model = train_language_model(create_corpus_df(spark, EDGE_CASE_ROWS))
    assert_rows(
        identify_languages(docs_df, untrained_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )


def test_likelihood_matrix_size_is_bounded_with_many_languages(spark):
    model = train_language_model(
        create_corpus_df(
            spark, [(i, generate_text(10, i), f"l{i}") for i in range(300)]
        )
    )
    assert (
        len(model.languages) == 300
        and model.log_likelihoods.size <= language_id.MAX_CELLS
    )
