"""Buyer segmentation and anomaly detection."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from marketweave.functions.measures import ACTION_COUNTS, action_counts, all_not_null
from marketweave.storage.scratch import checkpointed, materialize_with_metrics

SEGMENT_FEATURES = (*ACTION_COUNTS, "products")

# Anomaly detection features. Ratios are smoothed to reduce noise for users with few events.
BEHAVIOUR_FEATURES = {
    "volume": "events",
    "breadth": "products + 1",
    "intent_share": "(intents + 1) / (events + 4)",
    "purchase_share": "(purchases + 1) / (events + 8)",
}

# Features are binned in 1% steps on a log scale, so an exact median needs only a few thousand counts.
_LEVELS_PER_LOG = 100

# Scale factor from median absolute deviation (MAD) to standard deviation, and a lower bound on the
# result, in bins, so that a near-constant feature does not flag every user who differs on it.
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 25


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Count each user's ``events``, actions of each type and distinct ``products``."""
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            *action_counts(),
            count_distinct("product_id").alias("products"),
        )
    )


def segment_users(events: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's counts and k-means ``segment``, numbered from least to most active.

    Many users have identical counts, so the feature vectors are deduplicated and weighted by their
    number of users. This solves the same clustering problem on far fewer rows.
    """
    users = checkpointed(
        aggregate_user_activity(events).select("user_id", *SEGMENT_FEATURES)
    )
    features = array_to_vector(array(*map(log1p, SEGMENT_FEATURES))).alias("features")
    frequencies = (
        users.groupBy(*SEGMENT_FEATURES).count().sortWithinPartitions(*SEGMENT_FEATURES)
    )
    points, metrics = materialize_with_metrics(
        frequencies.select(features, "count"), points=count("*")
    )
    if metrics["points"] < 2:
        return users.withColumn("segment", lit(0))
    model = KMeans(
        k=min(k, metrics["points"]),
        weightCol="count",
        maxIter=100,
        tol=0.005,
        seed=seed,
    ).fit(points)
    cluster_activity = [centroid.sum() for centroid in model.clusterCenters()]
    segment_ids = lit(np.argsort(np.argsort(cluster_activity)).tolist())
    predictions = model.transform(users.select("*", features))
    return predictions.select(
        *users.columns, segment_ids[col("prediction")].alias("segment")
    )


def score_user_anomalies(events: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Return each user's counts and anomaly ``score``, flagged ``unusual`` above ``threshold``.

    Each feature in ``BEHAVIOUR_FEATURES`` is log-scaled and converted to a robust z-score using the
    median and MAD, so crawlers cannot mask themselves or each other until they make up half of all
    users. The score is the Euclidean norm of a user's z-scores.
    ``reason`` names the feature with the largest absolute z-score.
    """
    activity = aggregate_user_activity(events)
    bin_exprs = [
        f"round({_LEVELS_PER_LOG} * ln({expr})) AS {name}"
        for name, expr in BEHAVIOUR_FEATURES.items()
    ]
    users = checkpointed(activity.selectExpr("*", *bin_exprs))
    medians = users.agg(*map(F.median, BEHAVIOUR_FEATURES)).first()
    deviations = [
        F.abs(col(feature) - (median or 0))
        for feature, median in zip(BEHAVIOUR_FEATURES, medians)
    ]
    mads = users.agg(*map(F.median, deviations)).first()
    z_scores = {
        feature: deviation / max(_MAD_TO_STDDEV * (mad or 0), _MIN_STDDEV)
        for feature, deviation, mad in zip(BEHAVIOUR_FEATURES, deviations, mads)
    }
    score = sqrt(sum(z_score**2 for z_score in z_scores.values()))
    feature_scores = [
        struct(z_score.alias("far"), lit(name).alias("trait"))
        for name, z_score in z_scores.items()
    ]
    return users.select(
        *activity.columns,
        score.alias("score"),
        (score > threshold).alias("unusual"),
        greatest(*feature_scores)["trait"].alias("reason"),
    )
