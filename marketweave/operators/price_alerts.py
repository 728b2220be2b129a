"""Price drop alerts for users who are watching a product."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, unix_micros, when

from marketweave.functions.measures import is_valid_price, all_not_null
from marketweave.functions.times import MINUTE, time_bucket_index
from marketweave.model import INTENT, LIKE, PURCHASE
from marketweave.operators.demand import USER_PRODUCT_KEY, distinct_action_times
from marketweave.operators.history import price_quotes
from marketweave.operators.joins import spread_join
from marketweave.storage.parquet import as_schema
from marketweave.storage.scratch import written, materialize_by_kind


def _with_next_lower_price(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``drop_time`` and ``drop_price`` from the next lower quote with the same keys.

    Scans in reverse time order, keeping a monotonic stack of later, lower prices.
    """
    schema = (
        as_schema(quotes.schema).add("drop_time", "long").add("drop_price", "double")
    )

    def append_price_drops(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, stack = None, []
        for batch in batches:
            drops = []
            for *key, time, price in zip(
                *(batch[n].to_pylist() for n in (*keys, "time", "price"))
            ):
                if key != current_key:
                    current_key, stack = key, []
                while stack and stack[-1][1] >= price:
                    stack.pop()
                drops.append(stack[-1] if stack else (None, None))
                stack.append((time, price))
            times, prices = zip(*drops)
            with_drop_time = batch.append_column(
                "drop_time", pa.array(times, pa.int64())
            )
            yield with_drop_time.append_column(
                "drop_price", pa.array(prices, pa.float64())
            )

    latest_first = quotes.repartition(*keys).sortWithinPartitions(*keys, desc("time"))
    return latest_first.mapInArrow(append_price_drops, schema)


def _preceding_min_price(window: WindowSpec) -> Column:
    """Return the minimum price of the preceding rows in ``window``, or infinity if none exist."""
    min_price = F.min("price").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return coalesce(min_price, lit(inf))


def find_next_price_drops(events: DataFrame, bucket: timedelta = MINUTE) -> DataFrame:
    """Return quotes followed by a lower one, with the first such ``alert_time``/``alert_price``.

    Quotes are compared within short time buckets to spread a hot product over many tasks. Only
    ``border`` quotes are then compared across buckets: each new running minimum in a bucket, and
    one quote for every other price with no drop in that bucket. The rest are either ``settled``
    (resolved within their bucket) or ``repeat`` (same price and drop as a border quote). Each kind
    is materialized and read separately.
    """
    keys = ["product_id", "bucket"]
    price_drop_columns = ["drop_time", "drop_price"]
    price = col("price")
    quotes = price_quotes(events).select(
        "product_id",
        time_bucket_index("event_time", bucket).alias("bucket"),
        unix_micros("event_time").alias("time"),
        "price",
    )
    min_before = _preceding_min_price(Window.partitionBy(*keys).orderBy("time"))
    min_after = _preceding_min_price(Window.partitionBy(*keys).orderBy(desc("time")))
    is_border = (price < min_before) | ((price > min_before) & (price < min_after))
    with_local_drops = _with_next_lower_price(
        quotes.withColumn("is_border", is_border), keys
    )
    kind = (
        when(col("is_border"), "border")
        .when(all_not_null("drop_time"), "settled")
        .otherwise("repeat")
    )
    by_kind = materialize_by_kind(
        with_local_drops, kind, ["border", "settled", "repeat"]
    )

    border_quotes = by_kind["border"].select(
        *quotes.columns, isnull("drop_time").alias("waiting")
    )
    border_drops = written(
        _with_next_lower_price(border_quotes, ["product_id"]).filter(
            all_not_null("drop_time")
        )
    )
    cross_bucket_drops = border_drops.filter("waiting").select(
        *keys, "price", *price_drop_columns
    )
    repeat_drops = spread_join(
        by_kind["repeat"].select(*quotes.columns), cross_bucket_drops, [*keys, "price"]
    )
    results = [
        df.select(*quotes.columns, *price_drop_columns)
        for df in (by_kind["settled"], border_drops, repeat_drops)
    ]
    return reduce(DataFrame.unionByName, results).selectExpr(
        "product_id",
        "timestamp_micros(time) AS event_time",
        "price",
        "timestamp_micros(drop_time) AS alert_time",
        "drop_price AS alert_price",
    )


def drop_alerts(events: DataFrame, bucket: timedelta = MINUTE) -> DataFrame:
    """Return the first drop below the initial watch price for each user and watched product.

    A watch starts at the first like or intent with a valid price. Users who bought the product
    between the start of the watch and the drop, inclusive, get no alert.
    """
    is_watch_event = col("action_type").isin(LIKE, INTENT) & is_valid_price(
        col("price")
    )
    watches = written(
        events.filter(all_not_null(*USER_PRODUCT_KEY, "event_time") & is_watch_event)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(F.min("event_time").alias("event_time"))
    )
    alerts = written(
        spread_join(
            watches, find_next_price_drops(events, bucket), ["product_id", "event_time"]
        ).selectExpr(
            *USER_PRODUCT_KEY,
            "event_time AS watch_time",
            "price AS watch_price",
            "alert_time",
            "alert_price"
        )
    )
    purchases = spread_join(
        written(distinct_action_times(events, PURCHASE, "bought_at")),
        alerts,
        USER_PRODUCT_KEY,
    )
    already_purchased = (
        purchases.filter("bought_at BETWEEN watch_time AND alert_time")
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    return alerts.join(already_purchased, list(USER_PRODUCT_KEY), "left_anti")
