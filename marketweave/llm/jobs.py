"""Jobs that run the corpus operators on tables stored at ``<data_dir>/<name>.parquet``.

Vocabulary files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
environment variable. They are broadcast, so executors do not need local copies.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    floor,
    log2,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from marketweave.llm.archive_reader import read_packages, with_originals
from marketweave.llm.archive_writer import PAGE_ID_FIELD, write_packages
from marketweave.llm.columns import in_fold, select_keyed_texts, row_key
from marketweave.llm.language_id import identify_languages, train_language_model
from marketweave.llm.license_templates import BASE_PHRASES, TEMPLATES
from marketweave.llm.licenses import find_licenses, word_count
from marketweave.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from marketweave.llm.neighbours import find_nearest_neighbours
from marketweave.llm.packing import pack_documents
from marketweave.llm.personal_data import find_pii
from marketweave.llm.quality_model import (
    MIN_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from marketweave.llm.quality_rules import evaluate_documents
from marketweave.llm.sentence_pieces import encode_documents
from marketweave.storage.scratch import scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"

# PII types that can be detected without context. Each gets its own count in the report.
BASE_PII_KINDS = "email", "ip", "card", "phone"

# (holdout fold, number of folds) for each model.
QUALITY_HOLDOUT = 2, 4
LANGUAGE_HOLDOUT = 0, 5

QUERY_SPACING, NEIGHBOURS = 20, 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table with all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_quality_model_from_corpus(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on the stored labels outside the holdout fold, using a length bucket as metadata."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    # Impute null lengths so that missing metadata cannot distinguish duplicate documents.
    length = when(col("text") != "", coalesce("n_chars", F.length("text")))
    length_bucket = floor(log2(length))
    return train_quality_model(
        read_corpus_table(spark, data_dir), labels, [length_bucket]
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses in each document, with match positions for the three most common."""
    docs = read_corpus_table(spark, data_dir)
    is_base = col("template").isin([TEMPLATES.index(phrase) for phrase in BASE_PHRASES])
    base_start = when(is_base, col("start_word"))

    def concat_distinct(label: Column) -> Column:
        return concat_ws(",", sort_array(collect_set(label)))

    match_stats = (
        find_licenses(docs)
        .groupBy("row_key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_distinct(when(is_base, col("label"))).alias("base_labels"),
            concat_distinct(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = select_keyed_texts(docs).select(
        "doc_id", "row_key", word_count("text").alias("n_words")
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        word_counts.join(match_stats, "row_key", "left")
        .drop("row_key")
        .fillna(defaults)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels and score every document."""
    model = train_quality_model_from_corpus(spark, data_dir)
    return score_quality(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and flag whether its text round-trips."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    is_restored = row_key("decoded") == col("row_key")
    return encode_documents(
        read_corpus_table(spark, data_dir), model_path, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        is_restored.alias("restored"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 80% of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of 5-word shingles and flag the ones to keep."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilaritySettings(percent=85)
    )
    kept_expr = "doc_id <=> component_id AS kept"
    return clusters.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document, without exposing the matched values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents with enough text left after line filtering."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).drop("clean_text")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to web archive packages, read them back and summarise each record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(pages, output or scratch_folder(spark, "archives"))
    records = read_packages(packages).select(
        "record_id",
        "record_type",
        "refers_to_id",
        col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    return with_originals(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
