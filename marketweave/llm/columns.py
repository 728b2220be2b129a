"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def row_key(text: Column | str = "text") -> Column:
    """Build a key from ``doc_id`` and a text hash to distinguish rows with null or reused ids."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(empty_if_null(text)))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        empty_if_null("text").alias("text"),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    A column referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Doubling the stride on each pass takes O(n log n) steps; appending would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)
