"""Null-safe and skew-aware joins."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketweave.functions.lookups import map_lookup

# Salts hash to random partitions, so an even distribution needs many per partition. Each salt
# replicates the key's lookup rows, which is not worth it below MIN_ROWS_PER_SALT rows.
SALTS_PER_PARTITION = 32
MIN_ROWS_PER_SALT = 4

# Lower and upper bounds on the number of counters in the approx_top_k sketch.
_SKETCH_COUNTERS = 10_000, 1_000_000


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    broadcast_bytes: int = -1,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup``, which has few rows per key.

    The lookup is broadcast if it fits within the session's broadcast threshold. Otherwise, one
    extra pass detects hot keys; their rows are salted in proportion to their frequency and only
    their lookup rows are replicated. That pass scans ``census`` if given: a table with the same
    hot keys that is cheaper to read than ``rows``. The salt is a hash of the row, so task retries
    are deterministic. Exact duplicates get the same salt and should be aggregated first.

    ``broadcast_bytes`` raises the threshold for this join, for when ``rows`` is too wide to
    shuffle cheaply.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if _fits_broadcast(lookup, broadcast_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    salt_counts = _compute_salt_counts(
        rows if census is None else census, key_hash, num_partitions
    )
    if not salt_counts:
        return rows.join(lookup, list(keys), how)
    num_salts = map_lookup(key_hash, salt_counts, default=1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, treating nulls as equal."""
    right_keys = right.selectExpr(*[f"`{key}` AS `_other_{key}`" for key in keys])
    condition = " AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    return left.join(right_keys, expr(condition), "left_semi")


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Detect hot keys in one pass and return a predicate matching them, or None if none exist."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    hot_key_hashes = list(_compute_salt_counts(rows, key_hash, num_partitions))
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def _fits_broadcast(lookup: DataFrame, min_threshold_bytes: int) -> bool:
    threshold = max(
        lookup.sparkSession._jconf.autoBroadcastJoinThreshold(), min_threshold_bytes
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _compute_salt_counts(
    rows: DataFrame, key_hash: Column, num_partitions: int
) -> dict[int, int]:
    """Return the number of salts for each key that alone would fill half a partition or more."""
    min_counters, max_counters = _SKETCH_COUNTERS
    num_counters = min(max(16 * num_partitions, min_counters), max_counters)
    max_hot_keys = min(2 * num_partitions, num_counters)
    top_keys = call_function(
        "approx_top_k", key_hash, lit(max_hot_keys), lit(num_counters)
    )
    total_rows, key_counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_salt = max(
        total_rows / (num_partitions * SALTS_PER_PARTITION), MIN_ROWS_PER_SALT
    )
    threshold = max(total_rows / (2 * num_partitions), rows_per_salt)
    return {
        key: ceil(count / rows_per_salt)
        for key, count in key_counts
        if count > threshold
    }
