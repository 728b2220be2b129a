"""Detect new rows in a table that is loaded repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from marketweave.operators.joins import null_safe_semi_join
from marketweave.storage.scratch import written


def compute_batch_digests(df: DataFrame) -> DataFrame:
    """Compute the row count (``rows``) and an order-independent ``digest`` per ``batch_no``."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    digest = F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
    return df.groupBy("batch_no").agg(count("*").alias("rows"), digest.alias("digest"))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` that are not in ``existing``, as a multiset difference.

    Only batches whose digests differ are compared row by row.
    """
    existing = existing.select(*incoming.columns)
    changed = written(
        compute_batch_digests(incoming).exceptAll(compute_batch_digests(existing))
    )
    return null_safe_semi_join(incoming, changed, ["batch_no"]).exceptAll(
        null_safe_semi_join(existing, changed, ["batch_no"])
    )
