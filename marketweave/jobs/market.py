"""Marketplace analytics jobs: demand, sellers, prices and audience overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from marketweave.jobs.support import resolve_output_folder
from marketweave.operators import (
    catalog,
    demand,
    history,
    overlap,
    price_alerts,
    sellers,
    sketches,
)
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage.table import publish

# False negative probability for a pair of similar buyers who share only popular products.
BUYER_MISS_PROBABILITY = 0.01


def listing_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions on each listed product, including products with no interactions."""
    listings = read_table(spark, data_dir, "listings")
    return catalog.listing_engagement(listings, read_interactions(spark, data_dir))


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from like to intent to purchase for each category."""
    listings = read_table(spark, data_dir, "listings")
    return demand.funnel(read_interactions(spark, data_dir), listings)


def city_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by city and category, with subtotals for each and a grand total."""
    return demand.city_category_totals(read_interactions(spark, data_dir))


def demand_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interest and purchases by age group and category."""
    people = read_table(spark, data_dir, "people")
    return demand.demand_by_age(read_interactions(spark, data_dir), people)


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of new users, counting those who return and who buy."""
    return demand.retention(read_interactions(spark, data_dir))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate price drop alerts for users with a like or intent on a product but no purchase."""
    return price_alerts.drop_alerts(read_interactions(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from its events, as intervals of constant price."""
    return history.price_periods(read_interactions(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quantiles of likes, intents and purchases in each category."""
    return sketches.price_quantiles(read_interactions(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's daily activity, audience and revenue."""
    return sellers.scorecard(read_interactions(spark, data_dir))


def buyer_seller_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link users to the sellers whose products they interacted with."""
    return sellers.buyer_seller_links(read_interactions(spark, data_dir))


def self_dealing_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers who interact with their own products, inflating those products' centrality."""
    return sellers.self_dealing(read_interactions(spark, data_dir))


def approx_seller_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily audience sketches per seller and estimate reach from the sketches alone."""
    audiences = sketches.daily_audience_sketches(read_interactions(spark, data_dir))
    return sketches.reach_by_date(
        publish(audiences, resolve_output_folder(spark, output))
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each user how many users share a product with them."""
    return sketches.two_hop_reach(read_interactions(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five related products by shared users (minimum of two users)."""
    related = overlap.most_shared(
        read_interactions(spark, data_dir), "product_id", "user_id", k=5
    )
    return related.toDF("product_id", "rank", "related_id", "common_users")


def seller_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competing sellers with at least two shared users and Jaccard similarity >= 0.1."""
    events = read_interactions(spark, data_dir)
    pairs = overlap.similar_sets(
        events, "seller_id", "user_id", Fraction(1, 10), min_common=2
    )
    return pairs.toDF("seller_a", "seller_b", "common_users", "jaccard")


def approx_similar_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least three shared products and Jaccard similarity >= 0.4."""
    events = read_interactions(spark, data_dir)
    pairs = overlap.similar_sets(
        events,
        "user_id",
        "product_id",
        Fraction(2, 5),
        min_common=3,
        miss_risk=BUYER_MISS_PROBABILITY,
    )
    return pairs.toDF("user_a", "user_b", "common_products", "jaccard")
