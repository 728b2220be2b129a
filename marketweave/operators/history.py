"""How the graph and its prices came to be: latest values, change logs and periods of validity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketweave.functions.measures import is_real_price, present, sums
from marketweave.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    instant,
    shifted,
    step_number,
    step_start,
)
from marketweave.model import ACTIVE_SPAN, EDGE_KEY, OFFER, SLOT
from marketweave.operators.graph import (
    degree_shares,
    edge_mentions,
    mention_label,
    vertex_mentions,
)
from marketweave.operators.joins import is_hot, spread_join
from marketweave.operators.timeline import Timeline, unite_spans
from marketweave.storage.scratch import measured, written

_SIDES = ("old", "new")


def _newest_mention() -> Column:
    return F.max(struct("event_time", "price")).alias("newest")


def latest_vertices(events: DataFrame) -> DataFrame:
    """One row per id with its newest type and label, and the number of ``variants`` it had."""
    variants = (
        events.select("event_time", vertex_mentions())
        .filter(present("id"))
        .groupBy("id", "type", "detail")
        .agg(F.max("event_time").alias("last_seen"))
    )
    newest = F.max(struct("last_seen", "type", mention_label()))
    return (
        variants.groupBy("id")
        .agg(newest.alias("newest"), count("*").alias("variants"))
        .select("id", "newest.type", "newest.label", "newest.last_seen", "variants")
    )


def latest_vertex_degrees(events: DataFrame) -> DataFrame:
    """One row per id with its newest type and label and its all-time ``degree``, from one scan."""
    mention = when(present("type"), struct("event_time", "type", "label"))
    return (
        degree_shares(events, "event_time")
        .filter(present("id"))
        .groupBy("id")
        .agg(
            F.max(mention).alias("newest"),
            expr("sum(in_degree + out_degree) AS degree"),
        )
        .select("id", "newest.type", "newest.label", "degree")
    )


def latest_edges(events: DataFrame) -> DataFrame:
    """One row per source, target and relationship, with the price of its newest mention."""
    return (
        events.select("event_time", "price", edge_mentions())
        .groupBy(*EDGE_KEY)
        .agg(_newest_mention(), count("*").alias("mentions"))
        .selectExpr(
            *EDGE_KEY, "newest.price", "newest.event_time AS last_seen", "mentions"
        )
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys ``added``, ``removed`` or ``changed`` from one table to another with its columns.

    Each table has one row per key, and null is a value. Every other column comes back twice, as
    ``old_<name>`` and ``new_<name>``, null on the side that lacks the key.
    """
    values = [name for name in new.columns if name not in keys]

    def keyed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(struct(*keys).alias("key"), struct(*values).alias(side))

    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    sides = [
        col(side)[name].alias(f"{side}_{name}") for name in values for side in _SIDES
    ]
    return (
        keyed(old, "old")
        .join(keyed(new, "new"), "key", "full")
        .filter("NOT old <=> new")
        .select("key.*", change.alias("change"), *sides)
    )


def degree_changes(
    events: DataFrame, end: int | None, period: timedelta = DAY
) -> DataFrame:
    """The ``differences`` in degree from the last period but one up to ``end`` to the last.

    Each period includes its end and excludes its start, so a steady pace shows as no change.
    """
    time = col("event_time")
    middle = shifted(instant(end), -period)
    mentions = events.filter(
        (time > shifted(middle, -period)) & (time <= instant(end))
    ).select(
        (time > middle).alias("recent"),
        "product_id",
        expr(
            "stack(2, user_id, false, NULL, seller_id, true, price) AS (src, is_offer, price)"
        ),
    )
    degrees = written(
        mentions.groupBy(*mentions.columns)
        .agg(expr("if(is_offer, 1, count(*)) AS degree"))
        .selectExpr("recent", "explode(array(src, product_id)) AS id", "degree")
        .filter(present("id"))
        .groupBy("recent", "id")
        .agg(*sums("degree"))
    )
    old, new = (
        degrees.filter(col("recent") == side).drop("recent") for side in (False, True)
    )
    return differences(old, new, ["id"])


def edge_changes(events: DataFrame, slot: timedelta = SLOT) -> DataFrame:
    """The edges added, removed or repriced from each slot that has events to the next such slot.

    An edge is first reduced to one row per slot, so its window grows only with the calendar.
    Both steps share one shuffle and one sort. Only the edges of a product that would overfill a
    partition are also reduced before that shuffle.
    """
    slotted = events.filter(present("event_time")).withColumn(
        "slot", floor_time("event_time", slot)
    )
    calendar = Timeline([], "slot", bucket=DAY, backwards=True).with_previous(
        slotted.select("slot").distinct(), "slot", "next_slot"
    )
    hot = is_hot(slotted, ["product_id"])
    mention = ("slot", "event_time", "price", edge_mentions())
    if hot is None:
        mentions = slotted.select(*mention)
    else:
        busy, quiet = (slotted.filter(side).select(*mention) for side in (hot, ~hot))
        reduced = busy.groupBy(*EDGE_KEY, "slot").agg(_newest_mention())
        mentions = quiet.unionByName(reduced.select("slot", *EDGE_KEY, "newest.*"))
    # Ids begin much alike, so a leading hash lets the sort settle most comparisons without them.
    of_edge = Window.partitionBy("edge_hash", *EDGE_KEY)
    newest_first = of_edge.orderBy("slot", desc("event_time"), desc("price"))
    presence = (
        mentions.repartition(*EDGE_KEY)
        .withColumn("edge_hash", xxhash64(*EDGE_KEY))
        .withColumn("slot_before", lag("slot").over(newest_first))
        .filter("NOT slot <=> slot_before")
    )
    appearances = of_edge.orderBy("slot")
    compared = spread_join(presence, written(calendar), ["slot"]).withColumns(
        {
            "stayed": lag("next_slot").over(appearances).eqNullSafe(col("slot")),
            "stays": lead("slot").over(appearances).eqNullSafe(col("next_slot")),
            "price_before": lag("price").over(appearances),
        }
    )
    changes = compared.selectExpr(
        *EDGE_KEY,
        """stack(2,
            slot,
                CASE WHEN NOT stayed THEN 'added'
                    WHEN NOT price <=> price_before THEN 'changed' END,
                if(stayed, price_before, NULL), price,
            next_slot, if(stays, NULL, 'removed'), price, NULL
        ) AS (slot_start, change, old_price, new_price)""",
    )
    return changes.filter(present("change")).select(
        "slot_start", *EDGE_KEY, "change", "old_price", "new_price"
    )


def edge_lifetimes(events: DataFrame, span: timedelta = ACTIVE_SPAN) -> DataFrame:
    """The periods ``valid_from`` to ``valid_to`` in which each edge is in the rolling graph."""
    mentions = (
        events.filter(present("event_time", "product_id"))
        .select("event_time", edge_mentions())
        .filter(present("src"))
        .selectExpr(
            "*", "event_time AS first_time", "event_time AS last_time", "1 AS mentions"
        )
    )
    return unite_spans(mentions, EDGE_KEY, span, ["mentions"]).select(
        *EDGE_KEY,
        col("first_time").alias("valid_from"),
        shifted("last_time", span).alias("valid_to"),
        "mentions",
    )


def edges_at(lifetimes: DataFrame, moment: Column) -> DataFrame:
    """The edges of the rolling graph at a past moment, looked up in ``edge_lifetimes``."""
    return lifetimes.filter(moment.between(col("valid_from"), col("valid_to"))).select(
        *EDGE_KEY
    )


def live_edge_counts(lifetimes: DataFrame, every: timedelta = MINUTE) -> DataFrame:
    """The rolling graph's ``edges`` and the ``offers`` among them, at every whole step.

    Steps run from the first with an edge to the last. Those between with an empty graph have zeros.
    """
    steps = sequence(step_number("valid_from", every), step_number("valid_to", every))
    moment = step_start(col("step"), every)
    in_use = (
        lifetimes.withColumn("step", explode(steps))
        .filter(moment >= col("valid_from"))
        .groupBy("step")
        .agg(
            count("*").alias("edges"),
            count_if(col("relationship") == OFFER).alias("offers"),
        )
    )
    in_use, span = measured(in_use, written, start=F.min("step"), end=F.max("step") + 1)
    calendar = lifetimes.sparkSession.range(span["start"] or 0, span["end"] or 0).toDF(
        "step"
    )
    counted = calendar.join(in_use, "step", "left").fillna(0)
    return counted.select(moment.alias("moment"), "edges", "offers")


def price_quotes(events: DataFrame) -> DataFrame:
    """Each product's ``price`` at each ``event_time`` that has a real one: the highest there."""
    return (
        events.filter(present("product_id", "event_time") & is_real_price(col("price")))
        .groupBy("product_id", "event_time")
        .agg(F.max("price").alias("price"))
    )


def price_periods(events: DataFrame) -> DataFrame:
    """Each product's periods of one price, with the price before; the last period has no end.

    Price changes are found inside short buckets. A bucket's opening price, first change and last
    change are all that other buckets depend on, so only they meet under the product, however
    often its price flips.
    """
    quotes = price_quotes(events).withColumnRenamed("event_time", "valid_from")
    timeline = Timeline(["product_id"], "valid_from")
    is_change = "NOT price <=> previous_price"
    near = timeline.within_buckets()
    local_changes = (
        timeline.bucketed(quotes)
        .withColumn("previous_price", lag("price").over(near))
        .filter(is_change)
        .withColumns(
            {"valid_to": lead("valid_from").over(near), "nth": rank().over(near)}
        )
    )
    far = timeline.across_buckets()
    return (
        timeline.with_borders(local_changes, expr("nth <= 2 OR valid_to IS NULL"))
        .withColumn(
            "previous_price", coalesce("previous_price", lag("price").over(far))
        )
        .filter(is_change)
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(far)))
        .select("product_id", "valid_from", "valid_to", "price", "previous_price")
    )
