"""Column expressions for lookups in small Python mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, when


def map_lookup(
    key: Column, mapping: Mapping, default: int | str | None = None
) -> Column:
    """Return the mapped value for ``key``, or ``default``. A missing key costs one set lookup."""
    if not mapping:
        return lit(default)
    map_column = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return when(key.isin(list(mapping)), map_column[key]).otherwise(default)
