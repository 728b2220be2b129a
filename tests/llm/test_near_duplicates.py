"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from marketweave.llm import buckets, near_duplicates
from marketweave.llm.hashing import word_hashes
from marketweave.llm.jobs import duplicate_groups
from marketweave.llm.minhash import CirculantMinHash
from marketweave.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
    generate_words,
)


def compute_expected_groups(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized_docs
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def find_duplicate_groups(spark, rows: list[tuple], similarity: SimilaritySettings):
    groups_df = near_duplicates.find_near_duplicates(
        create_corpus_df(spark, rows), similarity
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def test_word_hashes_match_iff_lowercased_words_match():
    rng = random.Random(7)
    texts = [
        bytes(rng.choices(b"aAb\x00\x00aaaa \n\xc3", k=rng.randrange(60)))
        for _ in range(3_000)
    ]
    hashes, offsets = word_hashes(texts)
    words = [word for text in texts for word in text.lower().split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_minhash_uses_circulant_shifts_and_estimates_jaccard():
    minhash = CirculantMinHash(coordinates=1_000, bits=16)
    items = np.random.default_rng(0).integers(1 << 64, size=1_500, dtype=np.uint64)
    positions = minhash.first[items >> 48]
    expected_signature = [
        np.roll(minhash.second, -shift)[positions].min() for shift in range(1_000)
    ]
    assert minhash.signature(items).tolist() == expected_signature
    jaccard_estimate = np.mean(
        minhash.signature(items[:1_200]) == minhash.signature(items[300:])
    )
    assert jaccard_estimate == pytest.approx(0.6, abs=0.05)


def test_groups_match_brute_force_on_sample_and_edge_cases(
    spark, tmp_path, medium_sample
):
    base_words = generate_words(104, "base")
    long_doc_words = generate_words(100_000, "long")
    texts = [
        *[
            " ".join(base_words),
            " ".join(base_words[:89]).upper(),
            " ".join(base_words[16:]),
        ],
        *[
            " ".join(long_doc_words),
            apply_random_edits(long_doc_words, 500, 1),
            "few words",
            "Few\twords",
            "few words more",
        ],
        *["É a b c d", "é a b c d", "x " * 5, "x " * 500],
    ]
    rows = [
        *enumerate(texts, -20),
        *read_table_rows(medium_sample, "documents", "doc_id", "text"),
    ]
    rows += [*EDGE_CASE_ROWS, (None, "few words")]
    expected = [
        (i, n_shingles, component_id, i == component_id)
        for i, n_shingles, component_id in compute_expected_groups(rows, 85)
    ]
    assert [component_id for _, _, component_id, _ in expected[:3]] == [-20, -20, -18]
    assert_rows(
        duplicate_groups(spark, write_corpus_tables(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_clusters_and_transitive_chains_near_threshold(
    spark, as_if_large, monkeypatch, percent
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    base_words = generate_words(120, "cloud")
    chain_words = generate_words(900, "chain")
    texts = [apply_random_edits(base_words, 1 + seed % 4, seed) for seed in range(400)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 800, 6)]
    rows = list(enumerate(texts + ["one text with many copies"] * 300))
    similarity = SimilaritySettings(percent, block_shingles=20_000)
    assert_rows(
        find_duplicate_groups(spark, rows, similarity),
        compute_expected_groups(rows, percent),
    )


def test_shared_passage_and_near_identical_copies_skip_tiling(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_tiles", lambda *_: pytest.fail("tiles were needed"))
    passage = generate_text(100, "passage")
    base_words = generate_words(300, "copied")
    texts = [
        f"{passage} {generate_text(25, seed // 2)} {seed % 2}" for seed in range(300)
    ]
    rows = list(
        enumerate(
            texts + [apply_random_edits(base_words, 1, seed) for seed in range(300)]
        )
    )
    assert_rows(
        find_duplicate_groups(spark, rows, SimilaritySettings()),
        compute_expected_groups(rows, 80),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    base_words = generate_words(200, "kept")
    docs_df = create_corpus_df(
        spark,
        [
            (3, apply_random_edits(base_words, 1, 1)),
            (2, apply_random_edits(base_words, 1, 2)),
            (None, " ".join(base_words)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(2, apply_random_edits(base_words, 1, 2)), *set(EDGE_CASE_ROWS)],
    )
