"""Pack documents into fixed-length training sequences using first-fit decreasing.

Documents are tokenized once and split only if they exceed the sequence length. The pieces are
randomly assigned to groups of bounded size, which mixes sources and avoids skew from duplicates
and very large documents. Each group is packed independently, so token ids are shuffled only once.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from marketweave.llm.columns import empty_if_null
from marketweave.llm.hashing import encode_utf8
from marketweave.llm.tasks import (
    ROW_BYTES,
    SLICE_BYTES,
    broadcast_factory,
    slice_text_batches,
)
from marketweave.llm.word_tokenizer import WordTokenizer

SEQUENCE_LENGTH = 4096

# Target bytes of text per group. A group's last sequence is half empty on average, a small
# overhead across its several hundred sequences.
GROUP_BYTES = 8 << 20

# Token ids are output as little-endian uint32, the format that data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_SEQUENCE_BITS = 32
_PIECE_METADATA_COLUMNS = "doc_id", "start", "length", "doc_tokens"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in; return bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum remaining
    capacity in its subtree, so finding the first fit takes one root-to-leaf traversal.
    """
    if any(length > capacity for length in lengths):
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    texts: DataFrame, tokenizer_definition: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text and split it into salted pieces, using the tokenizer's smallest id dtype.

    ``salt`` is 0 for the first occurrence of a piece in a task. Duplicates are numbered
    sequentially, so they spread across groups and get the same assignment if the task is retried.
    """
    get_tokenizer = broadcast_factory(
        texts.sparkSession, lambda: WordTokenizer(tokenizer_definition)
    )
    metadata_fields = [(name, pa.int64()) for name in _PIECE_METADATA_COLUMNS]
    schema = pa.schema([*metadata_fields, ("ids", pa.binary()), ("salt", pa.int64())])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = get_tokenizer()
        seen_counts = Counter()
        partition_id = TaskContext.get().partitionId()
        end_token = np.array([end_id], tokenizer.id_type)
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            pieces = []
            encoded = tokenizer.encode(encode_utf8(batch["text"]))
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.concatenate([token_ids, end_token])
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    key = doc_id, start, xxh3_64_intdigest(piece)
                    salt = seen_counts[key] and (partition_id << 32) + seen_counts[key]
                    seen_counts[key] += 1
                    pieces.append(
                        (doc_id, start, len(piece), len(ids), piece.tobytes(), salt)
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return texts.mapInArrow(tokenize_partition, f"{_PIECE_SCHEMA}, salt long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as ``ID_TYPE``, and is
    placed at ``offset`` in sequence ``sequence_id``. Pieces within a sequence are contiguous from
    offset 0. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. A long text fills whole sequences, and its
    remainder is packed as one piece. Rows with null or duplicate ids are all packed. Pieces of
    equal length are ordered by a seeded hash. Empty input produces empty output.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES)
    ).first()
    num_groups = ceil((total_bytes or 1) / group_bytes)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = first_fit(
            ordered["length"].to_numpy().tolist(), sequence_length
        )
        source_dtype = (
            f"<u{len(ordered['ids'][0].as_py()) // ordered['length'][0].as_py()}"
        )
        ids = [
            np.frombuffer(buffer, source_dtype).astype(ID_TYPE)
            for buffer in ordered["ids"].to_pylist()
        ]
        return pa.table(
            {
                **{name: ordered[name] for name in _PIECE_METADATA_COLUMNS},
                "ids": [token_ids.tobytes() for token_ids in ids],
                "sequence_id": (key[0].as_py() << _SEQUENCE_BITS) + np.array(bins),
                "offset": offsets,
            }
        )

    return (
        _tokenize_and_split(texts, tokenizer_definition, end_id, sequence_length)
        .withColumn(
            "draw", xxhash64(lit(seed), *_PIECE_METADATA_COLUMNS, "ids", "salt")
        )
        .withColumn("group", pmod("draw", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``tokens`` count, piece ``offsets`` and token ``ids``.

    Ids are padded to ``sequence_length`` unless the token count is a power of two, which a trainer
    can batch without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        rpad(
            concatenated_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )
