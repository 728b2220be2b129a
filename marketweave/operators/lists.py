"""Shuffle arrays intact and explode them afterwards to reduce shuffle size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, ceil, inline

from marketweave.session import choose_partition_count

# A key with more lists than this is salted, with the salt in the ``share`` column.
LISTS_PER_SHARE = 10_000


def explode_and_repartition(
    df: DataFrame, key: str, rows_per_key: Column, total_items: int
) -> DataFrame:
    """Explode the ``items`` array into one row per struct, partitioned by ``key`` and ``share``.

    An aggregation or window whose keys include both columns needs no further shuffle. This shuffle
    moves one plain array per field, which takes a fraction of the bytes of one row per item.

    ``rows_per_key`` estimates the row count of each row's key and must be constant within a key.
    Items of a hot key are salted by their first field, so equal items stay in the same partition.
    ``total_items`` estimates the overall item count and determines the number of partitions.
    """
    other_columns = [name for name in df.columns if name != "items"]
    fields = df.schema["items"].dataType.elementType.names
    salted_items_sql = f"""inline(if(ways <= 1,
        array(struct(0L AS share, items)),
        transform(items, item -> struct(
            pmod(xxhash64(item.{fields[0]}), ways) AS share, array(item) AS items))
    ))"""
    return (
        df.withColumn("ways", ceil(rows_per_key / LISTS_PER_SHARE))
        .selectExpr(*other_columns, salted_items_sql)
        .selectExpr(
            *other_columns, "share", *[f"items.{name} AS {name}" for name in fields]
        )
        # Groups are held in memory twice when partial and final aggregation run in the same task.
        .repartition(
            choose_partition_count(df.sparkSession, 2 * total_items), key, "share"
        )
        .select(*other_columns, "share", inline(arrays_zip(*fields)))
    )
