"""Tests for sequence packing: token IDs, non-overlapping placement and padding overhead."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketweave.llm import word_tokenizer
from marketweave.llm.jobs import PACKING_TOKENIZER, packed_pieces, vocabulary_path
from marketweave.llm.packing import (
    ID_TYPE,
    first_fit,
    pack_documents,
    build_padded_sequences,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return vocabulary_path(PACKING_TOKENIZER)


def compute_expected_pieces(
    tokenizer_path: str, rows: list[tuple], sequence_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), sequence_length):
            piece_ids = np.array(ids[start : start + sequence_length], ID_TYPE)
            pieces.append(
                (doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes())
            )
    return pieces


def filled(placements: list[tuple]) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("count", [0, 1, 2, 7, 64, 300])
def test_first_fit_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 21), k=count)
    bin_loads = [0] * count
    expected = []
    for length in lengths:
        bin_index = next(
            idx for idx, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "CACHE_BYTES", 50_000)
    rng = random.Random(2)
    path = vocabulary_path(name)
    parts = [*"aZ7  \n\t.,!'<=é😀Σİ中̸́  \x85\x00\x1c", "'s", "<|endoftext|>", "word"]
    caching_tokenizer = word_tokenizer.WordTokenizer(Path(path).read_text())
    reference = Tokenizer.from_file(path)
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(400)]
        texts.append(f"with\x01 the separator\x01{rng.random()}")
        actual = [
            ids.tolist()
            for ids in caching_tokenizer.encode([text.encode() for text in texts])
        ]
        assert actual == [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]


def test_packs_edge_case_rows_across_multiple_groups(spark, tokenizer_path):
    rows = [(i, generate_text(i, i)) for i in range(120)] + [
        (500, generate_text(20_000, "long")),
        *EDGE_CASE_ROWS,
    ]
    rows += [(501, "a " * 63), (502, "a " * 64)]
    pieces = pack_documents(
        create_corpus_df(spark, rows), tokenizer_path, 2, 64, group_bytes=30_000
    ).toArrow()
    actual = collect_rows(pieces, "doc_id", "start", "length", "doc_tokens", "ids")
    assert_rows(actual, compute_expected_pieces(tokenizer_path, rows, 64))
    assert max(filled(collect_rows(pieces, "sequence_id", "offset", "length"))) == 64


def test_duplicate_rows_do_not_skew_groups(spark, tokenizer_path):
    docs = create_corpus_df(spark, [(1, "the same row")] * 2_000)
    pieces = pack_documents(docs, tokenizer_path, 2, group_bytes=15_200)
    group_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_rows(pieces, "sequence_id")
    )
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 300


def test_packing_efficiency_on_sample_data(spark, tokenizer_path, medium_sample):
    pieces = packed_pieces(spark, medium_sample).toArrow()
    rows = read_table_rows(medium_sample, "documents", "doc_id", "text")
    assert_rows(
        collect_rows(pieces, "doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        [
            (*metadata, zlib.crc32(ids))
            for *metadata, ids in compute_expected_pieces(tokenizer_path, rows, 4096)
        ],
    )
    lengths = filled(collect_rows(pieces, "sequence_id", "offset", "length"))
    assert max(lengths) <= 4096 and sum(lengths) >= 0.995 * 4096 * len(lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def serialize_ids(*values: int) -> bytes:
        return np.array(values, ID_TYPE).tobytes()

    pieces = spark.createDataFrame(
        [
            (0, 2, 1, serialize_ids(3)),
            (0, 0, 2, serialize_ids(1, 2)),
            (1, 0, 2, serialize_ids(4, 5)),
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    expected = [
        (0, 3, [0, 2], serialize_ids(1, 2, 3, 9, 9, 9)),
        (1, 2, [0], serialize_ids(4, 5)),
    ]
    assert_rows(build_padded_sequences(pieces, pad_id=9, sequence_length=6), expected)
