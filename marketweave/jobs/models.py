"""Machine learning jobs. Predictive jobs hold out the last day of history for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketweave.jobs.support import resolve_output_folder
from marketweave.learning import buyers, conversion
from marketweave.learning.categories import suggest_categories
from marketweave.learning.forecast import forecast_last_day
from marketweave.learning.holdout import holdout_start
from marketweave.learning.recommendations import recommend
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage.table import publish


def predict_intent_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save an intent-to-purchase conversion model, then score the last day's intents."""
    events = read_interactions(spark, data_dir)
    model_path = resolve_output_folder(spark, output)
    cutoff = holdout_start(events)
    conversion.train_conversion_model(events, cutoff, model_path)
    intents = conversion.label_intents(events.filter(col("event_time") >= cutoff))
    return conversion.score(intents, model_path).select(
        "user_id", "product_id", "intent_time", "converted", "probability"
    )


def recommend_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ten recommendations per user, excluding products in their pre-holdout history."""
    events = read_interactions(spark, data_dir)
    training_events = events.filter(col("event_time") < holdout_start(events))
    return publish(recommend(training_events), resolve_output_folder(spark, output))


def forecast_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's five-minute action counts from earlier days, alongside actuals."""
    return forecast_last_day(read_interactions(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, intent and purchase activity."""
    return buyers.segment_users(read_interactions(spark, data_dir))


def unusual_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per user, to detect crawlers that distort vertex degrees."""
    return buyers.score_user_anomalies(read_interactions(spark, data_dir))


def suggest_listing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each listing, to fill in missing labels and flag likely errors."""
    return suggest_categories(
        read_table(spark, data_dir, "listings"),
        read_interactions(spark, data_dir),
        read_table(spark, data_dir, "price_bands"),
    )
