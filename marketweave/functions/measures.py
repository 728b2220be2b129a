"""Predicates and aggregates over event columns, shared across reports."""

from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from marketweave.model import INTENT, LIKE, PURCHASE

ACTION_COUNTS = {"likes": LIKE, "intents": INTENT, "purchases": PURCHASE}


def is_action(action: str) -> Column:
    """Check whether ``action_type`` equals ``action``. A null ``action_type`` yields false."""
    return col("action_type").eqNullSafe(action)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_valid_price(price: Column) -> Column:
    """Check whether a price is finite and positive. NaN fails as Spark orders it above infinity."""
    return (price > 0) & (price < inf)


def valid_price_or_zero(price: Column) -> Column:
    """Return the price if it is valid, otherwise zero, for use in revenue totals."""
    return when(is_valid_price(price), price).otherwise(0.0)


def action_counts() -> list[Column]:
    """Return the count aggregates ``likes``, ``intents`` and ``purchases``."""
    return [
        count_if(is_action(action)).alias(name)
        for name, action in ACTION_COUNTS.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return coalesce(count, lit(0))
