"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each partition. The
log-probabilities are stored in a size-limited matrix, which is broadcast. Each batch of texts is
scored by multiplying its sparse n-gram count matrix by the log-probability matrix.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketweave.llm.columns import empty_if_null
from marketweave.llm.tasks import (
    sizes_to_offsets,
    broadcast_factory,
    slice_text_batches,
)

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
HASH_BITS = 18
SMOOTHING = 0.1

# Caps the broadcast matrix at 64 MB. With more than 64 languages, each gets fewer hash buckets.
MAX_CELLS = 1 << 24
_MIN_HASH_BITS = 4

_WINDOW_CHARS = 1 << 17
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: ``log_likelihoods[language, bucket]`` and ``log_priors[language]``.

    Both are indexed by position in the sorted ``languages``.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int
    hash_bits: int

    def log_joint(self, texts: Sequence[str]) -> np.ndarray:
        """Return the joint log-probability of each (text, language) pair."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for rows, starts, buckets in _iter_ngram_windows(
            texts, self.longest_gram, self.hash_bits
        ):
            for lang_idx, weights in enumerate(self.log_likelihoods):
                position_scores = weights.take(buckets).sum(axis=0)
                scores[rows, lang_idx] += np.add.reduceat(
                    position_scores, starts, dtype=np.float64
                )
        return scores


def _letter_code_points(text: str) -> np.ndarray:
    """Return the text's code points, replacing all but letters and combining marks with 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        lookup[code_point] = (
            code_point if unicodedata.category(chr(code_point))[0] in "LM" else 0
        )
    return lookup.take(code_points)


def _iter_ngram_windows(
    texts: Sequence[str], max_n: int, bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield hashed n-grams as sparse rows, one size-limited character window at a time.

    Each window yields ``rows`` (the slice of texts it covers), ``starts`` (their offsets within
    the window) and ``buckets[n - 1, position]``. Padding prevents n-grams from spanning two texts.
    N-grams with no letters hash to bucket 0.
    """
    padding = " " * max_n
    padded = [padding + text.lower() for text in texts]
    offsets = sizes_to_offsets([len(text) for text in padded])
    joined = "".join([*padded, padding])
    for begin in range(0, offsets[-1], _WINDOW_CHARS):
        end = min(begin + _WINDOW_CHARS, offsets[-1])
        code_points = _letter_code_points(joined[begin : end + max_n])
        hashes = np.zeros(end - begin, np.uint32)
        buckets = np.empty((max_n, end - begin), np.intp)
        for shift in range(max_n):
            hashes = (hashes + code_points[shift : shift + end - begin]) * _MULTIPLIER
            buckets[shift] = (hashes * np.uint32(2 * shift + 1)) >> (32 - bits)
        rows = slice(
            np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        )
        yield rows, np.maximum(offsets[rows] - begin, 0), buckets


def _count_ngrams(
    examples: DataFrame, languages: list[str], max_n: int, bits: int
) -> np.ndarray:
    """Count n-grams by language and hash bucket across all examples."""
    lang_to_idx = {language: lang_idx for lang_idx, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_text_batches(batches):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[lang_to_idx[language]].append(text)
            for lang_idx, texts in texts_by_language.items():
                for _, _, buckets in _iter_ngram_windows(texts, max_n, bits):
                    counts[lang_idx] += np.bincount(
                        buckets.ravel(), minlength=1 << bits
                    )
        for lang_idx, row in counts.items():
            nonzero = np.flatnonzero(row)
            yield pa.record_batch(
                {"cell": (lang_idx << bits) + nonzero, "grams": row[nonzero]}
            )

    partial_counts = examples.mapInArrow(count_partition, "cell long, grams long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["grams"].to_numpy()
    return counts


def train_language_model(
    docs: DataFrame,
    max_ngram_size: int = MAX_NGRAM_SIZE,
    hash_bits: int = HASH_BITS,
    smoothing: float = SMOOTHING,
) -> LanguageModel:
    """Train a language classifier on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. If there are no labelled rows, the model has no languages.
    """
    examples = docs.select("lang", empty_if_null("text").alias("text")).filter(
        "lang IS NOT NULL"
    )
    limit = MAX_CELLS >> _MIN_HASH_BITS
    doc_counts = dict(examples.groupBy("lang").count().orderBy("lang").take(limit + 1))
    if len(doc_counts) > limit:
        raise ValueError(
            f"lang has over {limit} values, so it cannot be a column of languages"
        )
    languages = list(doc_counts)
    bits = min(hash_bits, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)

    counts = _count_ngrams(examples, languages, max_ngram_size, bits) + smoothing
    log_likelihoods = np.log(
        counts / counts[:, 1:].sum(axis=1, keepdims=True), dtype=np.float32
    )
    log_likelihoods[:, 0] = 0
    class_counts = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        languages,
        np.log(class_counts / class_counts.sum()),
        log_likelihoods,
        max_ngram_size,
        bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` for each ``(doc_id, text)`` row, with its posterior as ``score``.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties go to the first language in the model. Each text is scored independently
    and without truncation, so null ids and duplicate rows are preserved.
    """
    get_model = broadcast_factory(docs.sparkSession, lambda: model)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        labels = pa.array([UNDETERMINED, *local_model.languages])
        for batch in slice_text_batches(batches):
            label_indices = np.zeros(len(batch), np.intp)
            scores = np.zeros(len(batch))
            if local_model.languages:
                valid_idx = pc.indices_nonzero(
                    pc.match_substring_regex(batch["text"], r"\pL")
                )
                joint = local_model.log_joint(batch["text"].take(valid_idx).to_pylist())
                label_indices[valid_idx] = joint.argmax(axis=1) + 1
                scores[valid_idx] = 1 / np.exp(
                    joint - joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )
