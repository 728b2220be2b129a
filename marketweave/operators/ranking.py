"""Ranking operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marketweave.storage.scratch import written

SortOrder = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_k(df: DataFrame, k: int, order: SortOrder) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies a rank limit of up to 1,000 both before and after the shuffle, so even a huge
    group shuffles only ``k`` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_global_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global ``rank`` column, using a parallel sort and per-partition offsets."""
    row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
    ordered = written(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_place": row_index}
        )
    )
    sizes = dict(ordered.groupBy("_part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    rank = lit(list(offsets))[col("_part")] + col("_place")
    return ordered.withColumn("rank", rank).drop("_part", "_place")
