"""Trending products and category sales, updated after each batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.functions.times import (
    DAY,
    floor_time,
    timestamp_literal,
    time_bucket_index,
)
from marketweave.model import SLOT_DURATION
from marketweave.operators.demand import hourly_sales
from marketweave.operators.joins import spread_join
from marketweave.operators.ranking import top_k_per_group
from marketweave.storage.commits import Step
from marketweave.storage.table import Table
from marketweave.streaming.base import Batch, BatchJob, TableJob

_SLOT_PRODUCT_KEY = ("slot_start", "product_id")


class TrendingProducts(BatchJob):
    """Maintain the top ``k`` products by distinct users per time slot, including late events.

    User counts never decrease, so a slot's new top ``k`` comes from its previous top ``k`` and the
    products in the batch. Only those products are recounted, and only their slots are rewritten.
    State is partitioned by day, and a batch reads only the partitions it has events for.
    """

    columns = ("event_time", "user_id", "product_id")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = 5,
        slot_duration: timedelta = SLOT_DURATION,
    ):
        super().__init__(spark, path)
        self._k = k
        self._slot = slot_duration
        top_k_schema = "slot_start timestamp, rank int, product_id string, users bigint"
        day = time_bucket_index("slot_start", DAY)
        self._leaders = Table(
            spark, self.folder / "leaders", ["slot_start", "rank"], top_k_schema, day
        )
        audience_schema = "slot_start timestamp, product_id string, user_id string"
        self._audiences = Table(
            spark, self.folder / "audiences", schema=audience_schema, part_by=day
        )

    def apply(self, batch: Batch) -> None:
        if batch.oldest is None or self._leaders.covers(batch.step):
            return
        slot_start = floor_time("event_time", self._slot).alias("slot_start")
        valid_events = batch.rows.filter(all_not_null(*self.columns))
        interactions = valid_events.select(slot_start, "product_id", "user_id")
        batch_audiences, days = self._audiences.locate(interactions.distinct())
        in_range = col("slot_start") >= floor_time(
            timestamp_literal(batch.oldest), self._slot
        )

        affected_keys = batch_audiences.select(*_SLOT_PRODUCT_KEY).distinct()
        stored_audiences = self._audiences.read(parts=days).filter(in_range)
        affected_audiences = spread_join(
            stored_audiences, affected_keys, _SLOT_PRODUCT_KEY, "left_semi"
        )
        updated_counts = (
            batch_audiences.unionByName(affected_audiences)
            .groupBy(*_SLOT_PRODUCT_KEY)
            .agg(count_distinct("user_id").alias("users"))
        )
        slots = batch_audiences.select("slot_start").distinct()
        prev_top_k = self._leaders.read(
            lambda df: df.filter(in_range).join(slots, "slot_start", "left_semi"), days
        )
        self._audiences.append(batch_audiences, batch.step)
        self._leaders.upsert(
            self._best(updated_counts.unionByName(prev_top_k.drop("rank"))), batch.step
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy(*_SLOT_PRODUCT_KEY).agg(
            F.max("users").alias("users")
        )
        top_k = top_k_per_group(
            counts, ["slot_start"], self._k, [desc("users"), "product_id"]
        )
        return top_k.select("slot_start", "rank", "product_id", "users")

    def result(self) -> DataFrame:
        return self._leaders.read()


class CategorySales(TableJob):
    """Sum purchases and revenue by hour and category, filling missing values from ``listings``."""

    columns = ("event_time", "product_id", "product_cat", "action_type", "price")

    def __init__(self, spark: SparkSession, path: str, listings: DataFrame):
        super().__init__(spark, path)
        self._listings = listings
        schema = """hour_start timestamp, product_cat string,
            purchases bigint, revenue double, repaired bigint"""
        self._totals = Table(
            spark, self.folder / "totals", ["hour_start", "product_cat"], schema
        )

    def update(self, events: DataFrame, step: Step) -> None:
        batch_sales = hourly_sales(events, self._listings)
        self._totals.merge(
            batch_sales, sum_columns("purchases", "revenue", "repaired"), step
        )

    def result(self) -> DataFrame:
        return self._totals.read()
