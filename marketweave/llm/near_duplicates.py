"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The first pass computes a compact sketch of each text map-side. Identical shingle sets collapse into
one node, so exact duplicates add no further cost. The second pass shuffles texts only for nodes
that share a band and computes their full shingle sets, which ``buckets`` verifies and clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from marketweave.llm.buckets import BLOCK_SHINGLES, cluster_similar_nodes
from marketweave.llm.columns import select_keyed_texts, row_key
from marketweave.llm.hashing import encode_utf8
from marketweave.llm.minhash import (
    NUM_HASHES,
    CirculantMinHash,
    band_keys,
    rows_per_band,
    shingle_sets,
)
from marketweave.llm.tasks import to_list_array, broadcast_factory, slice_text_batches
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import materialize_with_metrics, written

# Broadcast up to this many row keys (about 30 MB). Above this, the join shuffles the texts.
MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings. ``percent`` is the minimum Jaccard similarity of word shingles."""

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = NUM_HASHES
    block_shingles: int = BLOCK_SHINGLES
    seed: int = 0


def _sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set hash (``set_key``) and LSH bands."""
    band_size = rows_per_band(settings.percent / 100, settings.coordinates)
    get_minhash = broadcast_factory(
        texts.sparkSession,
        lambda: CirculantMinHash(settings.coordinates, settings.seed),
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(encode_utf8(batch["text"]), settings.shingle_words)
            signatures = np.array(
                [get_minhash().signature(s) for s in sets if len(s)], np.uint32
            )
            lsh_keys = iter(
                band_keys(signatures.reshape(-1, settings.coordinates), band_size)
            )
            # Empty sets must not match each other, so hash the row key instead.
            hash_inputs = [
                s if len(s) else key
                for s, key in zip(sets, encode_utf8(batch["row_key"]))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [xxh3_128_digest(data) for data in hash_inputs],
                    "bands": to_list_array(
                        [next(lsh_keys) if len(s) else s for s in sets], np.int64
                    ),
                }
            )

    schema = "doc_id long, row_key string, n_shingles long, set_key binary, bands array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    materialized, metrics = materialize_with_metrics(keys, written, rows=count("*"))
    return (
        broadcast(materialized)
        if metrics["rows"] <= MAX_BROADCAST_KEYS
        else materialized
    )


def _compute_shingle_sets(
    texts: DataFrame, node_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(node, shingles)`` for each ``(node, row_key)`` in ``node_keys``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(encode_utf8(batch["text"]), shingle_words)
            yield pa.record_batch(
                {"node": batch["node"], "shingles": to_list_array(sets, np.int64)}
            )

    node_texts = texts.join(_broadcast_if_small(node_keys), "row_key").select(
        "node", "text"
    )
    return node_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_partition, "node long, shingles array<long>"
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a near-duplicate cluster, preserving the row count.

    Texts are split on ASCII whitespace, with A-Z lowercased. ``n_shingles`` is the row's distinct
    shingle count, and ``component_id`` is the smallest id in its connected component, including
    its own. ``kept_key`` is the ``row_key`` of the canonical row with that id. Every match is
    verified on the full shingle sets, and the threshold is inclusive.

    Null texts and texts with no words match nothing. Rows that share an id are each compared by
    their own text, and ties for the canonical row go to the smaller ``row_key``. Null ids sort
    last, so ``component_id`` is null only if every id in the cluster is null.
    """
    texts = select_keyed_texts(docs)
    sketches = written(_sketches(texts, settings))
    canonical_row = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    )
    nodes = written(
        sketches.groupBy("set_key")
        .agg(canonical_row.alias("leader"), first("bands").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
    )

    def get_shingle_sets(candidates: DataFrame) -> DataFrame:
        node_keys = nodes.join(candidates, "node", "left_semi").select(
            "node", "leader.row_key"
        )
        return _compute_shingle_sets(texts, node_keys, settings.shingle_words)

    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    clusters = cluster_similar_nodes(
        node_buckets, get_shingle_sets, settings.percent, settings.block_shingles
    )
    clustered_nodes = written(
        nodes.join(clusters, "node", "left").select(
            "set_key", "leader", coalesce("group", "node").alias("group")
        )
    )
    canonical_by_cluster = clustered_nodes.groupBy("group").agg(
        F.min("leader").alias("leader")
    )
    canonical_by_set = spread_join(
        clustered_nodes.drop("leader"), canonical_by_cluster, ["group"]
    )
    return spread_join(
        sketches.drop("bands"), canonical_by_set, ["set_key"]
    ).selectExpr(
        "doc_id",
        "row_key",
        "n_shingles",
        "leader.doc_id AS component_id",
        "leader.row_key AS kept_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``find_near_duplicates``.

    The row with the smallest id is kept. If several share that id and text, any one is kept.
    """
    key_col = f"row_key_{uuid4().hex}"
    key_counts = (
        find_near_duplicates(docs, settings)
        .groupBy(
            col("row_key").alias(key_col), expr("row_key = kept_key").alias("kept")
        )
        .count()
    )
    duplicates = written(key_counts.filter("NOT kept OR count > 1"))
    keyed = docs.withColumn(key_col, row_key())
    unique_docs = keyed.join(
        _broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(key_col)
    if repeated_keys.isEmpty():
        return unique_docs.drop(key_col)
    deduplicated = keyed.join(
        _broadcast_if_small(repeated_keys), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return unique_docs.union(deduplicated).drop(key_col)
