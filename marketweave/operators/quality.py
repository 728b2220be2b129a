"""Data quality checks for invalid feed lines, conflicting duplicates and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    expr,
    struct,
    trim,
    when,
)

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.model import ACTIONS, ID_PREFIXES
from marketweave.sources.feed import parse_lines

# An event's natural key, its descriptive attributes, and its free-text fields.
IDENTIFYING_FIELDS = ("event_time", "user_id", "product_id", "action_type")
DESCRIPTIVE_FIELDS = ("user_city", "product_cat", "seller_id", "price")
FREE_TEXT_FIELDS = ("user_city", "product_cat", "action_type")


def rejection_reason() -> Column:
    """Return the first rule that a parsed line fails, or null. A missing field fails its rule."""
    well_formed_ids = " AND ".join(
        f"startswith({name}, '{prefix}')" for name, prefix in ID_PREFIXES.items()
    )
    rules = {
        "broken": ~col("broken"),
        "bad_time": all_not_null("event_time"),
        "bad_id": expr(well_formed_ids),
        "bad_action": col("action_type").isin(*ACTIONS),
        "bad_price": col("price") > 0,
    }
    return coalesce(
        *[
            when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in rules.items()
        ]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into event fields and add a rejection ``reason``, null if valid."""
    parsed = parse_lines(lines).filter("NOT blank")
    return parsed.withColumn("reason", rejection_reason()).drop("blank", "broken")


def conflicting_resends(events: DataFrame) -> DataFrame:
    """Return events with multiple ``versions``, their ``sendings`` and conflicting ``fields``.

    Exact deduplication keeps every version, so these events count more than once in the graph.
    """

    def name_if_conflicting(field: str) -> Column:
        partially_null = count(field).between(1, count("*") - 1)
        return when(partially_null | (F.min(field) != F.max(field)), field)

    return (
        events.filter(all_not_null(*IDENTIFYING_FIELDS))
        .groupBy(*IDENTIFYING_FIELDS, *DESCRIPTIVE_FIELDS)
        .agg(count("*").alias("sendings"))
        .groupBy(*IDENTIFYING_FIELDS)
        .agg(
            *sum_columns("sendings"),
            count("*").alias("versions"),
            concat_ws(",", *map(name_if_conflicting, DESCRIPTIVE_FIELDS)).alias(
                "fields"
            ),
        )
        .filter("versions > 1")
    )


def spelling_variants(events: DataFrame) -> DataFrame:
    """Return ``(field, spelling, cnt, usual)`` for each variant of a more frequent spelling.

    Spellings are equivalent if they differ only in case, padding or Unicode form. Events are
    aggregated by exact spelling first, so the slower collated comparison sees each spelling once.
    """
    spellings = (
        events.unpivot([], list(FREE_TEXT_FIELDS), "field", "spelling")
        .filter(all_not_null("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("cnt"))
        .withColumn("word", collate(trim("spelling"), "UNICODE_CI"))
    )
    most_frequent = F.min(struct(-col("cnt"), "spelling"))["spelling"]
    canonical = spellings.groupBy("field", "word").agg(most_frequent.alias("usual"))
    return (
        spellings.join(canonical, ["field", "word"])
        .filter("spelling != usual")
        .select("field", "spelling", "cnt", "usual")
    )
