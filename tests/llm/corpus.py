"""Helpers for building small test corpora. All text, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "bands",
    "count",
    "digest",
    "group",
    "held_out",
    "ids",
    "kept",
    "label",
    "n_words",
    "node",
    "original",
    "payload",
    "quality",
    "row_key",
    "score",
    "shard",
    "spans",
    "start",
    "words",
)

# Null, empty and whitespace-only texts, duplicate rows, a duplicate id, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "with two texts 😀"),
    (None, "no id at all"),
    (None, None),
]

_SYLLABLES = "ba", "ko", "mi", "ren", "tu", "sha", "lo", "vek", "di", "pa", "nor", "el"


def generate_words(
    count: int, seed: object, syllables: tuple[str, ...] = _SYLLABLES
) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(
    count: int, seed: object, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    """Generate ``count`` words of text, with ten words per sentence and four sentences per line."""
    words = generate_words(count, seed, syllables)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing values with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns with conflicting names."""
    df = spark.createDataFrame(table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_corpus_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet with extra columns; omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, ()))
        for column in CONFLICTING_COLUMNS:
            if column not in arrow_table.column_names:
                arrow_table = arrow_table.append_column(
                    column, pa.repeat("extra", len(arrow_table))
                )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )
