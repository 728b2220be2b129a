"""Predict the probability that a purchase intent converts within an hour.

The model is a logistic regression on price and on the target-encoded user, product, seller and
category. The saved model contains the regression and the conversion statistics used for encoding.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from marketweave.functions.measures import is_action, is_valid_price, all_not_null
from marketweave.functions.times import shift_time
from marketweave.model import INTENT, INTENT_HORIZON, PURCHASE
from marketweave.operators.demand import (
    USER_PRODUCT_KEY,
    distinct_action_times,
    match_intents_to_purchases,
)
from marketweave.operators.joins import spread_join
from marketweave.storage.exports import current_version_path, new_edition
from marketweave.storage.scratch import checkpointed, materialize_with_metrics
from marketweave.storage.table import Table

CATEGORICAL_COLUMNS = ("user_id", "product_id", "seller_id", "product_cat")

# Target encoding is smoothed with this many pseudo-observations at the global conversion rate.
PRIOR_INTENTS = 5

_PRICE_FEATURES = ("coalesce(log10(price), 0D)", "double(price IS NULL)")


def label_intents(events: DataFrame) -> DataFrame:
    """Return deduplicated intents with their seller, category, price and ``converted`` label."""
    price = col("price")
    intents = (
        events.filter(all_not_null(*USER_PRODUCT_KEY, "event_time") & is_action(INTENT))
        .groupBy(*USER_PRODUCT_KEY, col("event_time").alias("intent_time"))
        .agg(
            F.max("seller_id").alias("seller_id"),
            F.max("product_cat").alias("product_cat"),
            F.max(when(is_valid_price(price), price)).alias("price"),
        )
    )
    outcomes = match_intents_to_purchases(
        intents, distinct_action_times(events, PURCHASE, "purchase_time")
    )
    return outcomes.withColumn("converted", all_not_null("purchase_time")).drop(
        "purchase_time"
    )


def train_conversion_model(events: DataFrame, cutoff: Column, path: str) -> None:
    """Train on the events before ``cutoff`` and save the model to ``path``.

    Intents in the last hour before the cutoff are excluded, since their outcome is not yet known.
    """
    spark = events.sparkSession
    labelled = label_intents(events.filter(col("event_time") < cutoff))
    intents, metrics = materialize_with_metrics(
        labelled.filter(shift_time("intent_time", INTENT_HORIZON) < cutoff),
        rate=expr("(count_if(converted) + 1) / (count(*) + 2)"),
    )
    stats = (
        intents.unpivot("converted", list(CATEGORICAL_COLUMNS), "trait", "value")
        .filter(all_not_null("value"))
        .groupBy("trait", "value")
        .agg(count("*").alias("tried"), count_if("converted").alias("won"))
    )
    with new_edition(spark, path) as version_path:
        stats_table = Table(spark, f"{version_path}/records")
        stats_table.replace(stats.sortWithinPartitions("trait"), rate=metrics["rate"])
        examples = _with_features(
            intents, stats_table, own_outcome_included=True
        ).select("features", col("converted").cast("double").alias("label"))
        # Add one all-zero example per class so that fitting works on empty or single-class data.
        zero_vector = array_to_vector(
            array_repeat(lit(0.0), len(CATEGORICAL_COLUMNS) + len(_PRICE_FEATURES))
        )
        synthetic_examples = spark.range(2, numPartitions=1).select(
            zero_vector, col("id").cast("double")
        )
        estimator = LogisticRegression(regParam=1e-4, standardization=False, tol=1e-5)
        estimator.fit(checkpointed(examples.union(synthetic_examples))).save(
            f"{version_path}/regression"
        )


def score(intents: DataFrame, path: str) -> DataFrame:
    """Add a conversion ``probability`` to new intents, using the model saved at ``path``."""
    spark = intents.sparkSession
    version_path = current_version_path(spark, path)
    model = LogisticRegressionModel.load(f"{version_path}/regression")
    stats_table = Table(spark, f"{version_path}/records")
    scored = model.transform(_with_features(checkpointed(intents), stats_table))
    return scored.select(
        *intents.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(
    intents: DataFrame, stats_table: Table, own_outcome_included: bool = False
) -> DataFrame:
    """Add ``features``. Training intents use leave-one-out encoding to avoid target leakage."""
    own_count, own_conversion = (
        ("1", "int(converted)") if own_outcome_included else ("0", "0")
    )
    features = list(_PRICE_FEATURES)
    joined = intents
    stats = stats_table.read()
    global_rate = stats_table.notes["rate"]
    for column in CATEGORICAL_COLUMNS:
        column_stats = stats.filter(col("trait") == column).select(
            "value", "tried", "won"
        )
        column_stats = column_stats.toDF(column, f"{column}_tried", f"{column}_won")
        joined = spread_join(joined, column_stats, [column], "left", census=intents)
        num_intents = f"({column}_tried - {own_count})"
        num_conversions = f"({column}_won - {own_conversion})"
        features.append(
            f"coalesce(({num_conversions} - {global_rate}D * {num_intents}) / ({num_intents} + {PRIOR_INTENTS}), 0D)"
        )
    vector = array_to_vector(array(*map(expr, features)))
    return joined.select(*intents.columns, vector.alias("features"))
