"""SentencePiece encoding (as a max-plus parallel scan) and decoding.

Large documents are split into chunks at fixed offsets, even mid-word, and the chunks' transfer
matrices are computed in parallel. Only these small matrices are grouped by document, where their
products determine the state at each chunk boundary. Each chunk is then encoded independently
between its two boundary states. A document that fits in one chunk has known boundary states, so
it is encoded without a shuffle.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    flatten,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType

from marketweave.llm.columns import select_keyed_texts
from marketweave.llm.piece_model import SentencePieceModel, find_best_state_path
from marketweave.llm.tasks import to_list_array, broadcast_factory, slice_text_batches
from marketweave.storage.parquet import as_schema
from marketweave.storage.scratch import written

CHUNK_CHARS = 1 << 15

SharedModel = Callable[[], SentencePieceModel]

_CHUNK_SCHEMA = "doc_id long, row_key string, document long, chunk long"


def _broadcast_model(spark: SparkSession, model_path: str) -> SharedModel:
    proto = Path(model_path).read_bytes()
    return broadcast_factory(spark, lambda: SentencePieceModel(proto))


def _split_into_chunks(
    texts: DataFrame, model: SharedModel, chunk_chars: int
) -> DataFrame:
    """Normalize and chunk each text.

    A chunk is ``text[begin:end]``, with a margin of the maximum piece length on each side.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = model().longest
        for batch in slice_text_batches(batches):
            chunks = []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                normalized = model().processor.normalize(text)
                for chunk_idx, start in enumerate(
                    range(0, max(len(normalized), 1), chunk_chars)
                ):
                    left = max(start - margin, 0)
                    end = min(start + chunk_chars, len(normalized))
                    chunks.append(
                        (
                            row_idx,
                            chunk_idx,
                            normalized[left : end + margin],
                            start - left,
                            end - left,
                        )
                    )
            row_indices, *columns = zip(*chunks)
            doc_keys = batch.drop_columns("text").take(list(row_indices))
            names = [*doc_keys.schema.names, "chunk", "text", "begin", "end"]
            yield pa.record_batch([*doc_keys.columns, *map(pa.array, columns)], names)

    # The generated ids are materialized with the chunks so that task retries cannot change them.
    indexed = texts.withColumn("document", monotonically_increasing_id())
    return written(
        indexed.mapInArrow(
            chunk_batches, f"{_CHUNK_SCHEMA}, text string, begin long, end long"
        )
    )


def _transfer_matrices(chunks: DataFrame, model: SharedModel) -> DataFrame:
    """Compute each chunk's transfer matrix as row-major ``weights``.

    ``entries`` and ``exits`` hold the start offsets of its entry and exit states.
    """

    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            entries, exits, weights = [], [], []
            for chunk in batch.select(["text", "begin", "end"]).to_pylist():
                entry_states, exit_states = (
                    model().states(chunk["text"], chunk[key])
                    for key in ("begin", "end")
                )
                entries.append([start for start, _ in entry_states])
                exits.append([start for start, _ in exit_states])
                weights.append(
                    model()
                    .transfer_matrix(chunk["text"], entry_states, exit_states)
                    .ravel()
                )
            keys = {name: batch[name] for name in ("document", "chunk")}
            yield pa.record_batch(
                {**keys, "entries": entries, "exits": exits, "weights": weights}
            )

    matrix_schema = "entries array<long>, exits array<long>, weights array<double>"
    return chunks.mapInArrow(
        compute_matrices, f"document long, chunk long, {matrix_schema}"
    )


def _best_path_boundaries(matrices: pa.Table) -> pa.Table:
    """Return the best path's ``start`` and ``stop`` offsets in each chunk of one document."""
    ordered = matrices.sort_by("chunk")
    entries = ordered["entries"].to_pylist()
    exits = ordered["exits"].to_pylist()
    weights = ordered["weights"].to_numpy()
    states = find_best_state_path(
        [flat.reshape(len(rows), -1) for flat, rows in zip(weights, entries)]
    )
    return pa.table(
        {
            "document": ordered["document"],
            "chunk": ordered["chunk"],
            "start": [offsets[state] for offsets, state in zip(entries, states)],
            "stop": [offsets[state] for offsets, state in zip(exits, states[1:])],
        }
    )


def _decode(model: SentencePieceModel, rows: pa.ListArray) -> pa.Array:
    texts = (
        model.processor.decode(row.values.to_numpy()) if row.is_valid else None
        for row in rows
    )
    return pa.array(texts, pa.string(), size=len(rows))


def _encode_rows(
    df: DataFrame, model: SharedModel, normalize: bool = False, decode: bool = False
) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, optionally adding the ``decoded`` text."""
    schema = as_schema(df.drop("text").schema).add("ids", ArrayType(IntegerType()))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            normalized = map(model().processor.normalize, texts) if normalize else texts
            ids = to_list_array(list(map(model().segment, normalized)), np.int32)
            encoded = batch.drop_columns("text").append_column("ids", ids)
            yield (
                encoded.append_column("decoded", _decode(model(), ids))
                if decode
                else encoded
            )

    return df.mapInArrow(
        encode_batches, schema.add("decoded", "string") if decode else schema
    )


def _encode_in_chunks(
    texts: DataFrame, model: SharedModel, chunk_chars: int
) -> DataFrame:
    join_keys = ["document", "chunk"]
    chunks = _split_into_chunks(texts, model, chunk_chars).repartition(*join_keys)
    boundaries = (
        _transfer_matrices(chunks, model)
        .groupBy("document")
        .applyInArrow(
            _best_path_boundaries, "document long, chunk long, start long, stop long"
        )
    )
    aligned_chunks = chunks.join(boundaries, join_keys).selectExpr(
        "doc_id",
        "row_key",
        *join_keys,
        "substring(text, int(start + 1), int(stop - start)) AS text",
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    return (
        _encode_rows(aligned_chunks, model)
        .groupBy("doc_id", "row_key", "document")
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
        .drop("document")
    )


def encode_documents(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row into a row of ``doc_id``, ``row_key`` and token ``ids``.

    The ids match the model's encoding of the full text regardless of ``chunk_chars``, without BOS
    or EOS tokens. The only exception is that ties between a unigram model's segmentations may be
    broken differently. Null or empty text yields no ids. Null document ids and duplicate rows pass
    through.

    ``decode`` adds a ``decoded`` column, computed in the same tasks as the ids.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    min_chars = 2 * SentencePieceModel(Path(model_path).read_bytes()).longest
    if chunk_chars < min_chars:
        raise ValueError(
            f"a chunk must hold two of the longest pieces: {min_chars} characters"
        )
    texts = select_keyed_texts(docs)
    is_large = length("text") > chunk_chars
    encoded_large = _encode_in_chunks(texts.filter(is_large), model, chunk_chars)
    if decode:
        encoded_large = encoded_large.withColumn(
            "decoded", _decode_column("ids", model)
        )
    return _encode_rows(
        texts.filter(~is_large), model, normalize=True, decode=decode
    ).unionByName(encoded_large)


def _decode_column(ids: Column | str, model: SharedModel) -> Column:
    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _decode(model(), rows)

    return decode(ids)


def decode_ids(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    The result is the original text apart from the model's normalization. Every model treats
    U+2581, the SentencePiece whitespace marker, as a space.
    """
    return _decode_column(ids, _broadcast_model(spark, model_path))
