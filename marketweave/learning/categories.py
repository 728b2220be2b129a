"""Predict each listing's category from the listings that share its seller, price bin or audience.

Each signal gives a distribution over the categories, and the three are multiplied as in naive
Bayes. All counts exclude the listing's own label (leave-one-out), so a suggestion that differs
from the label is independent evidence against it.

Votes are stored as rows, so the query plan is the same for any number of categories. A category's
*lift* is its likelihood relative to a category with no votes, so such categories need no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, lit, log10, when

from marketweave.functions.measures import (
    is_valid_price,
    zero_if_null,
    all_not_null,
    sum_columns,
)
from marketweave.operators.demand import USER_PRODUCT_KEY
from marketweave.operators.joins import spread_join
from marketweave.operators.ranking import top_k_per_group
from marketweave.storage.scratch import written

# Prices are binned on a log scale, with each bin starting about 33% above the previous one.
PRICE_BINS_PER_DECADE = 8

# Additive smoothing: the total pseudo-count per signal, split evenly across the categories.
PRIOR_VOTES = 1.0

# Per-category and total label counts, excluding the listing's own label.
_LEAVE_ONE_OUT_COUNT = "(tally - int(label <=> category))"
_LEAVE_ONE_OUT_TOTAL = "(total - int(label IS NOT NULL))"


def suggest_categories(
    listings: DataFrame, events: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Return each listing's ``suggested_cat``, chosen from ``price_bands``, and its ``confidence``.

    Ties go to the first category by name. Both columns are null if no listing has a known category.
    """
    price_bin = floor(log10("price") * PRICE_BINS_PER_DECADE)
    known_categories = price_bands.selectExpr("product_cat", "product_cat AS label")
    listing_features = written(
        spread_join(listings, known_categories, ["product_cat"], "left").withColumn(
            "step", when(is_valid_price(col("price")), price_bin)
        )
    )
    if listing_features.filter(all_not_null("label")).isEmpty():
        null_columns = ("string(NULL) AS suggested_cat", "double(NULL) AS confidence")
        return listings.selectExpr("product_id", "product_cat", *null_columns)
    num_categories, first_category = known_categories.agg(
        count("label"), F.min("label")
    ).first()

    def lift(votes_expr: str) -> Column:
        return 1 + zero_if_null(expr(votes_expr)) * (num_categories / PRIOR_VOTES)

    # A category with no seller or audience votes can only rank first through its price bin.
    bin_counts, bin_totals = _count_labels(listing_features, "step")
    top_per_bin = top_k_per_group(bin_counts, ["step"], 2, [desc("tally"), "category"])
    price_candidates = spread_join(listing_features, top_per_bin, ["step"]).select(
        "product_id", "category"
    )
    candidates = (
        price_candidates.union(
            listing_features.select("product_id", lit(first_category))
        )
        .unionByName(_seller_votes(listing_features), allowMissingColumns=True)
        .unionByName(
            _audience_votes(events, listing_features), allowMissingColumns=True
        )
        .groupBy("product_id", "category")
        .agg(*sum_columns("seller_votes", "audience_votes"))
        .join(listing_features, "product_id")
    )
    scored = spread_join(
        written(candidates), bin_counts, ["step", "category"], "left"
    ).withColumn(
        "lift",
        lift(_LEAVE_ONE_OUT_COUNT) * lift("seller_votes") * lift("audience_votes"),
    )
    predictions = scored.groupBy(*listing_features.columns).agg(
        expr("min_by(category, struct(-lift, category)) AS suggested_cat"),
        F.max("lift").alias("lift"),
        F.sum(col("lift") - lift(_LEAVE_ONE_OUT_COUNT)).alias("beyond_price"),
    )
    total_lift = num_categories - 1 + lift(_LEAVE_ONE_OUT_TOTAL) + col("beyond_price")
    return spread_join(
        predictions, bin_totals, ["step"], "left", census=listing_features
    ).select(
        "product_id",
        "product_cat",
        "suggested_cat",
        (col("lift") / total_lift).alias("confidence"),
    )


def _count_labels(df: DataFrame, group_key: str) -> tuple[DataFrame, DataFrame]:
    """Count labels per ``group_key``, both by ``category`` (``tally``) and overall (``total``)."""
    labelled = df.filter(all_not_null(group_key, "label")).withColumnRenamed(
        "label", "category"
    )
    counts = written(
        labelled.groupBy(group_key, "category").agg(count("*").alias("tally"))
    )
    return counts, counts.groupBy(group_key).agg(F.sum("tally").alias("total"))


def _seller_votes(listing_features: DataFrame) -> DataFrame:
    """For each product, count its seller's other listings in each category."""
    counts, _ = _count_labels(listing_features, "seller_id")
    return spread_join(listing_features, counts, ["seller_id"]).selectExpr(
        "product_id", "category", f"{_LEAVE_ONE_OUT_COUNT} AS seller_votes"
    )


def _audience_votes(events: DataFrame, listing_features: DataFrame) -> DataFrame:
    """Return one vote per user-product pair, split by the labels of the user's other products."""
    user_products = (
        events.filter(all_not_null(*USER_PRODUCT_KEY))
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    labelled = written(
        spread_join(
            user_products,
            listing_features.select("product_id", "label"),
            ["product_id"],
            census=events,
        )
    )
    counts, totals = _count_labels(labelled, "user_id")
    share_expr = f"{_LEAVE_ONE_OUT_COUNT} / ({_LEAVE_ONE_OUT_TOTAL} + {PRIOR_VOTES}D)"
    return spread_join(
        labelled, counts.join(totals, "user_id"), ["user_id"]
    ).selectExpr("product_id", "category", f"{share_expr} AS audience_votes")
