"""License detection using n-gram seeds and diagonal voting.

Each document's word n-grams are hashed and joined to the template n-grams. A hit at word ``p`` of
a document and word ``q`` of a template votes for diagonal ``p - q``, the offset where the match
would start. Insertions and deletions shift the diagonal slightly, so nearby diagonals are merged.
Each candidate is then verified by aligning its words with the template.

Only hits are shuffled. The first of each run of consecutive hits includes an excerpt of the
surrounding words, so full texts are read once and never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    translate,
    when,
)

from marketweave.llm.columns import select_keyed_texts
from marketweave.llm.license_templates import TEMPLATES, Template

# WORD matches digits, a-z and non-ASCII characters in lowercased text. _CASED_WORD also allows A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

NGRAM_SIZE = 4

# Caps the broadcast of template n-grams. All commonly used licenses combined are far smaller.
MAX_TEMPLATE_WORDS = 2_000_000

_SPAN_SCHEMA = (
    "doc_id long, row_key string, template long, label string, "
    "start_word long, end_word long, score double"
)


def word_count(text: Column | str) -> Column:
    """Count the words in a text using the license scanner's tokenization."""
    return regexp_count(text, lit(_CASED_WORD)).cast("long")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _choose_ngram_size(num_words: int, ngram_size: int) -> int:
    """Return ``ngram_size``, falling back to bigrams or unigrams for shorter templates."""
    return ngram_size if num_words >= ngram_size else min(num_words, 2)


def _hash_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into hashed n-grams of size ``width``, with their offset as ``place``."""
    last_start = greatest(size("words") - col("width"), lit(0))
    exploded = df.withColumn("place", explode(sequence(lit(0), last_start)))
    return exploded.withColumn(
        "gram", expr("xxhash64(width, slice(words, place + 1, width))")
    )


def _build_seed_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Index the template n-grams, deriving ``slack`` and ``min_votes`` from each ``min_score``."""
    rows = []
    for template_idx, template in enumerate(templates):
        words = _tokenize(template.text)
        width = _choose_ngram_size(len(words), ngram_size)
        max_edits = len(words) - ceil(template.min_score * len(words))
        # Each edited word invalidates at most `width` n-grams.
        min_votes = max(1, len(words) - width + 1 - max_edits * width)
        rows.append((template_idx, words, width, max_edits, min_votes))
    schema = "template long, words array<string>, width int, slack int, min_votes int"
    return _hash_ngrams(spark.createDataFrame(rows, schema).coalesce(1)).selectExpr(
        "gram",
        "template",
        "slack",
        "min_votes",
        "place AS template_place",
        "size(words) AS template_length",
        "get(words, place - 1) AS word_before",
    )


def _score_diagonals(
    texts: DataFrame, seeds: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Count the votes for each diagonal and extract the ``excerpt`` around its potential match."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lowercased, lit(WORD), 0)
    ).drop("text")
    hits = (
        _hash_ngrams(tokenized.withColumn("width", explode(lit(ngram_sizes))))
        .join(broadcast(seeds), "gram")
        .withColumn("diagonal", expr("place - template_place"))
        .withColumn("excerpt_start", expr("greatest(diagonal - slack, 0)"))
    )
    continues_run = expr("word_before = get(words, place - 1)")
    excerpt = expr(
        "slice(words, excerpt_start + 1, diagonal + template_length + slack - excerpt_start)"
    )
    keys = (
        "doc_id",
        "row_key",
        "template",
        "slack",
        "min_votes",
        "diagonal",
        "excerpt_start",
    )
    return hits.groupBy(*keys).agg(
        size(collect_set("template_place")).alias("votes"),
        first(when(continues_run, None).otherwise(excerpt), ignorenulls=True).alias(
            "excerpt"
        ),
    )


def _select_candidates(diagonals: DataFrame) -> DataFrame:
    """Group nearby diagonals and keep the best of each group whose total reaches ``min_votes``."""
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    starts_run = col("diagonal") - lag("diagonal").over(window) > col("slack")
    best_excerpt = expr(
        "max_by(struct(excerpt_start, excerpt), struct(votes, -diagonal))"
    )
    return (
        diagonals.withColumn("apart", starts_run)
        .withColumn("run", count_if("apart").over(window))
        .groupBy("doc_id", "row_key", "template", "min_votes", "run")
        .agg(F.sum("votes").alias("votes"), best_excerpt.alias("strongest"))
        .filter("votes >= min_votes")
        .select("doc_id", "row_key", "template", "strongest.*")
    )


def _verify_candidates(
    candidates: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    template_words = [_tokenize(template.text) for template in templates]

    def align_excerpt(template_idx: int, offset: int, excerpt: list[str]) -> dict:
        matcher = SequenceMatcher(
            None, excerpt, template_words[template_idx], autojunk=False
        )
        matches = [block for block in matcher.get_matching_blocks() if block.size]
        score = sum(block.size for block in matches) / len(template_words[template_idx])
        return {
            "label": templates[template_idx].label,
            "start_word": offset + min((block.a for block in matches), default=0),
            "end_word": offset
            + max((block.a + block.size for block in matches), default=0),
            "score": score,
            "confirmed": score >= templates[template_idx].min_score,
        }

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = (
                batch.select(["template", "excerpt_start", "excerpt"])
                .to_pydict()
                .values()
            )
            alignments = pa.RecordBatch.from_pylist(list(map(align_excerpt, *inputs)))
            spans = batch.select(["doc_id", "row_key", "template"])
            for name in ("label", "start_word", "end_word", "score"):
                spans = spans.append_column(name, alignments[name])
            yield spans.filter(alignments["confirmed"])

    return candidates.mapInArrow(verify_partition, _SPAN_SCHEMA)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Scan ``(doc_id, text)`` rows for license templates and return one row per match.

    The columns are ``doc_id``, ``row_key``, ``template`` (its index), ``label``, ``start_word``
    and ``end_word`` (zero-based, end exclusive) and ``score``, the fraction of the template's
    words matched in order. Matching ignores ASCII case and ASCII punctuation.

    Null and empty texts produce no matches, and long texts are not truncated. All templates that
    match at the same position are reported. Rows with the same id and text are reported once;
    ``row_key`` distinguishes different texts with a duplicate or null id.
    """
    lengths = [len(_tokenize(template.text)) for template in templates]
    if not lengths or not min(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    ngram_sizes = sorted({_choose_ngram_size(length, ngram_size) for length in lengths})
    seeds = _build_seed_index(docs.sparkSession, templates, ngram_size)
    return _verify_candidates(
        _select_candidates(
            _score_diagonals(select_keyed_texts(docs), seeds, ngram_sizes)
        ),
        templates,
    )
