"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of stored tables, and
processes the full output of the previous stage. All stages except the last preserve the columns of
``docs``, including any extra ones, and keep ``n_chars`` in sync with the text. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marketweave.llm import jobs
from marketweave.llm.near_duplicates import drop_near_duplicates
from marketweave.llm.packing import pack_documents
from marketweave.llm.personal_data import mask_pii
from marketweave.llm.quality_model import filter_by_quality
from marketweave.llm.quality_rules import clean_documents
from marketweave.storage.scratch import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop null, short, repetitive or heavily filtered documents."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7. Nothing is dropped if no stored document has a label.

    The model is trained on the stored corpus because few negative examples reach this stage.
    """
    return filter_by_quality(docs, jobs.train_quality_model_from_corpus(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>``, preserving all rows and null values."""
    return mask_pii(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids in chunks, with their positions in 4,096-token sequences."""
    tokenizer_path = jobs.vocabulary_path(jobs.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, jobs.END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored corpus, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
