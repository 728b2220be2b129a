"""Score document quality with a factorisation machine over words, structure and metadata.

The features are hashed words, structural text statistics and hashed categorical metadata chosen by
the caller. The model is trained on a bounded sample of labelled rows and has a fixed size. It is
broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
)

from marketweave.llm.columns import empty_if_null
from marketweave.llm.factorisation import RANK, FactorisationMachine, SparseRows
from marketweave.llm.hashing import combine_hashes, encode_utf8, word_hashes
from marketweave.llm.tasks import (
    offsets_to_segment_ids,
    broadcast_factory,
    slice_text_batches,
)

MAX_EXAMPLES = 10_000
MIN_SCORE = 0.7
HASH_BITS = 18

# Character classes whose relative frequencies are included in the text statistics.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>",
    "{}[]()",
)

_NUM_STATISTICS = len(CHARACTER_CLASSES) + 6
# Feature order: the bias term, the statistics, then the hash buckets.
_BUCKET_OFFSET = 1 + _NUM_STATISTICS
_BATCH_ROWS = 32
_MIN_SPREAD = 0.02
_MAX_DEVIATIONS = 5
_STATISTIC_SCALE = 0.25
_FEATURE_SCHEMA = "statistics array<double>, buckets array<int>, amounts array<float>"


@dataclass(frozen=True)
class QualityScorer:
    """A fitted factorisation machine with each statistic's training mean and standard deviation."""

    machine: FactorisationMachine
    centres: np.ndarray
    spreads: np.ndarray

    def rows(self, features: pa.RecordBatch) -> SparseRows:
        """Convert a feature batch to sparse model input, standardizing the statistics."""
        num_rows = len(features)
        z_scores = (_get_statistics_matrix(features) - self.centres) / self.spreads
        scaled = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS) * _STATISTIC_SCALE
        dense = np.column_stack([np.ones(num_rows), scaled]).astype(np.float32)
        dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
        buckets = features["buckets"]
        return SparseRows(
            num_rows,
            np.concatenate(
                [dense_rows, np.repeat(np.arange(num_rows), buckets.value_lengths())]
            ),
            np.concatenate(
                [dense_columns, _BUCKET_OFFSET + buckets.flatten().to_numpy()]
            ),
            np.concatenate([dense.ravel(), features["amounts"].flatten().to_numpy()]),
        )


@dataclass(frozen=True)
class QualityModel:
    """A scorer with its required metadata columns and its number of training examples."""

    scorer: QualityScorer
    metadata: Sequence[Column]
    examples: int


def _bucket_counts(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row id, hash bucket) pairs and their counts."""
    keys = (row_ids << bits) | (hashes >> (64 - bits)).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> bits, keys & ((1 << bits) - 1), counts


def _compute_text_statistics(
    texts: list[bytes], words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute character class ratios, repetition ratios and length statistics for each text."""
    row_ids = offsets_to_segment_ids(offsets)
    word_counts = np.maximum(np.diff(offsets), 1)
    sizes = np.array([max(len(text), 1) for text in texts])
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    ratios = [
        histograms[:, list(char_class.encode())].sum(axis=1) / sizes
        for char_class in CHARACTER_CLASSES
    ]

    def normalize_by_word_count(
        item_row_ids: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(item_row_ids, counts, len(texts)) / word_counts

    same_row = row_ids[1:] == row_ids[:-1]
    bigrams = row_ids[1:][same_row], combine_hashes([words[:-1], words[1:]])[same_row]
    for bucket_row_ids, _, counts in (
        _bucket_counts(row_ids, words, 40),
        _bucket_counts(*bigrams, 40),
    ):
        ratios.append(normalize_by_word_count(bucket_row_ids, counts - 1))
    ratios.append(
        normalize_by_word_count(row_ids[1:][same_row & (words[1:] == words[:-1])])
    )
    lines_per_text = (
        [line for line in text.split(b"\n") if line] or [b""] for text in texts
    )
    ratios.append(
        np.array([1 - len(set(lines)) / len(lines) for lines in lines_per_text])
    )
    return np.column_stack(
        [*np.sqrt(ratios), np.log(word_counts), np.log(sizes / word_counts)]
    )


def _extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the ``_FEATURE_SCHEMA`` columns from ``text`` and hashed ``categories``.

    Each category is treated as an extra word. ``amounts`` holds log counts, L2-normalized per row.
    """
    texts = encode_utf8(batch["text"])
    categories = batch["categories"]
    words, offsets = word_hashes(texts)
    category_row_ids = np.repeat(np.arange(len(batch)), categories.value_lengths())
    row_ids, buckets, counts = _bucket_counts(
        np.concatenate([offsets_to_segment_ids(offsets), category_row_ids]),
        np.concatenate([words, categories.flatten().to_numpy().view(np.uint64)]),
        HASH_BITS,
    )
    term_weights = 1 + np.log(counts)
    term_weights /= np.sqrt(np.bincount(row_ids, np.square(term_weights)))[row_ids]
    row_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "statistics": pa.array(
                list(_compute_text_statistics(texts, words, offsets))
            ),
            "buckets": pa.ListArray.from_arrays(row_offsets, buckets.astype(np.int32)),
            "amounts": pa.ListArray.from_arrays(
                row_offsets, term_weights.astype(np.float32)
            ),
        }
    )


def _get_statistics_matrix(features: pa.RecordBatch) -> np.ndarray:
    return features["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(index), value) for index, value in enumerate(metadata)]
    return array(*hashes).cast("array<long>")


def _fit_scorer(examples: pa.Table, rank: int, seed: int) -> QualityScorer:
    machine = FactorisationMachine(_BUCKET_OFFSET + (1 << HASH_BITS), rank)
    if not len(examples):
        return QualityScorer(
            machine, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
        )
    (rows,) = examples.combine_chunks().to_batches()
    statistics = _get_statistics_matrix(rows)
    std_devs = np.maximum(statistics.std(axis=0), _MIN_SPREAD)
    scorer = QualityScorer(machine, statistics.mean(axis=0), std_devs)

    def get_batch(index: int) -> tuple[SparseRows, np.ndarray]:
        batch = rows.slice(index * _BATCH_ROWS, _BATCH_ROWS)
        return scorer.rows(batch), batch["label"].to_numpy()

    machine.fit(get_batch, ceil(len(rows) / _BATCH_ROWS), seed)
    return scorer


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the 0/1 ``quality`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. Only that sample is broadcast, and
    only its features are collected. Each ``metadata`` expression over ``docs`` is treated as a
    categorical feature.

    Null labels and labels with a null id are ignored. Duplicate ids are merged into one example,
    using the mean label and the first text in sort order. With no training examples, every score
    is 0.5.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(max_examples)
    )
    inputs = struct(
        empty_if_null("text").alias("text"),
        _hash_metadata(metadata).alias("categories"),
    )
    training_docs = (
        docs.select("doc_id", inputs.alias("inputs"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("draw", "label", "inputs.*")
    )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            labelled = _extract_features(batch).append_column("label", batch["label"])
            yield labelled.append_column("draw", batch["draw"])

    examples = training_docs.mapInArrow(
        featurize_partition, f"{_FEATURE_SCHEMA}, label double, draw long"
    ).toArrow()
    examples = examples.sort_by("draw")
    model = QualityModel(_fit_scorer(examples, rank, seed), metadata, len(examples))
    # Release the sample's memory, which Arrow would otherwise hold for the rest of a long job.
    del examples
    pa.default_memory_pool().release_unused()
    return model


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return the probability that the full ``text`` is high quality, treating null as empty."""
    scorer = model.scorer
    get_scorer = broadcast_factory(spark, lambda: scorer)

    @arrow_udf("double")
    def score(text: pa.Array, categories: pa.Array) -> pa.Array:
        local_scorer = get_scorer()
        batches = slice_text_batches(
            [pa.record_batch({"text": text, "categories": categories})]
        )
        scores = [
            local_scorer.machine.probabilities(
                local_scorer.rows(_extract_features(batch))
            )
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(empty_if_null("text"), _hash_metadata(model.metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each document, preserving null ids and duplicate rows."""
    score = quality_score(docs.sparkSession, model)
    return docs.select(col("doc_id").cast("long"), score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, or all rows if the model had no training data."""
    if not model.examples:
        return docs
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)
