"""Tests that chunked encoding produces the same token IDs as SentencePiece on the full text."""

import random
import struct
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from marketweave.llm.jobs import PIECE_MODEL, piece_encodings, vocabulary_path
from marketweave.llm.piece_model import SentencePieceModel, find_best_state_path
from marketweave.llm.sentence_pieces import decode_ids, encode_documents
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Serialize a unigram model with the given piece scores, encoding the protobuf by hand."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(piece, score, 1) for piece, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    return b"".join(pieces) + encode_field(
        2, bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    )


def assert_matches_sentencepiece(
    spark, model_path: str, rows: list[tuple], chunk_chars: int
) -> None:
    reference = SentencePieceProcessor(model_file=model_path)
    result = encode_documents(
        create_corpus_df(spark, rows), model_path, chunk_chars
    ).select("doc_id", "ids")
    assert_rows(result, [(i, reference.encode(text or "")) for i, text in rows])


@pytest.mark.parametrize("chunks", [1, 2, 3, 5, 6])
def test_best_state_path_matches_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 5, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(m[step] for m, step in zip(matrices, pairwise(path))),
    )
    assert find_best_state_path(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_bpe_encoding_is_independent_of_chunk_boundaries(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    parts = [*"ab =-\n▁é中😀𓀀\x00", "    ", "international", "the", "<s>", "=" * 9]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        unit * count for unit in ("a", " ", "=", "ab", "hah") for count in (63, 64, 777)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, generate_text(500, "copied"))] * 2,
    ]
    assert_matches_sentencepiece(spark, vocabulary_path(PIECE_MODEL), rows, chunk_chars)


def test_chunked_unigram_encoding_finds_optimal_segmentation(spark, tmp_path):
    rng = random.Random(4)
    model_path = tmp_path / "unigram.model"
    pieces = [
        "".join(chars) for size in (1, 2, 3) for chars in product("abc▁", repeat=size)
    ]
    model_path.write_bytes(
        build_unigram_model({piece: -rng.randrange(256, 1024) / 64 for piece in pieces})
    )
    reference = SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "".join(rng.choices("aaaabbbbcccc é", k=rng.randrange(300))) for _ in range(60)
    ]
    result = encode_documents(
        create_corpus_df(spark, enumerate(texts)), str(model_path), chunk_chars=7
    )
    for i, ids in collect_rows(result, "doc_id", "ids"):
        reference_ids = reference.encode(texts[i])
        assert reference.decode(ids) == reference.decode(reference_ids)
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference_ids)
        )


def test_encode_decode_round_trip(spark, tmp_path, small_sample):
    reference = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    rows = [
        *read_table_rows(small_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (-1, generate_text(100_000, "giant")),
        (-2, " " * 100_000),
        (-3, "the ▁ mark"),
    ]
    expected = [(i, reference.encode(text or ""), i != -3) for i, text in rows]
    result = piece_encodings(spark, write_corpus_tables(tmp_path, documents=rows))
    assert_rows(
        result, [(i, len(ids), ids, is_lossless) for i, ids, is_lossless in expected]
    )


def test_decodes_null_and_empty_id_arrays(spark):
    df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert_rows(
        df.select(decode_ids(spark, "ids", vocabulary_path(PIECE_MODEL))),
        [(None,), ("",)],
    )


def test_rejects_unsupported_model_and_too_small_chunk_size(spark):
    with pytest.raises(ValueError, match="byte fallback"):
        SentencePieceModel(build_unigram_model({"a": -1.0}, byte_fallback=False))
    with pytest.raises(ValueError, match="longest"):
        encode_documents(
            create_corpus_df(spark, EDGE_CASE_ROWS),
            vocabulary_path(PIECE_MODEL),
            chunk_chars=8,
        )
