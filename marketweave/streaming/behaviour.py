"""User behaviour tables that are updated incrementally and corrected by late events."""

from collections import Counter
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from marketweave.functions.measures import is_action, zero_if_null, all_not_null
from marketweave.functions.times import (
    DAY,
    HOUR,
    get_overlapping_days,
    timestamp_literal,
    shift_time,
    time_bucket_index,
    time_bucket_start,
)
from marketweave.model import ACTIVE_WINDOW, INTENT, INTENT_HORIZON, PURCHASE
from marketweave.operators.demand import (
    USER_PRODUCT_KEY,
    distinct_action_times,
    match_intents_to_purchases,
)
from marketweave.operators.joins import null_safe_semi_join, spread_join
from marketweave.operators.timeline import merge_intervals
from marketweave.storage.parquet import empty_dataframe
from marketweave.storage.scratch import staged
from marketweave.storage.table import Table
from marketweave.streaming.base import Batch, BatchJob

# Sessions are partitioned by start day. The few that last longer than this are always read.
_LONG_SESSION_THRESHOLD = HOUR


class UserSessions(BatchJob):
    """Group each user's events into sessions, with consecutive events at most ``gap`` apart.

    A late event can extend or merge sessions of any age, whereas a watermarked session window
    would drop it. A batch recomputes only the sessions near its events. Products are stored as
    rows per user and time bucket, so an unbounded session never becomes a single large value.
    Both tables are partitioned by day, and a batch reads only the affected sessions' partitions.
    Hot key detection runs only if a (user, time bucket) key in them could be large enough to skew.
    """

    columns = ("event_time", "user_id", "product_id", "action_type")

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = ACTIVE_WINDOW):
        super().__init__(spark, path)
        self._gap = gap
        session_schema = """user_id string, first_time timestamp, last_time timestamp,
            cnt bigint, products bigint, purchases bigint"""
        interaction_schema = "user_id string, time_step bigint, product_id string"
        is_short = col("last_time") <= shift_time("first_time", _LONG_SESSION_THRESHOLD)
        start_day = when(is_short, time_bucket_index("first_time", DAY))
        self._visits = Table(
            spark,
            self.folder / "visits",
            ["user_id", "first_time"],
            session_schema,
            start_day,
        )
        bucket_day = time_bucket_index(time_bucket_start(col("time_step"), gap), DAY)
        self._touches = Table(
            spark,
            self.folder / "touches",
            schema=interaction_schema,
            part_by=bucket_day,
        )

    def apply(self, batch: Batch) -> None:
        if batch.oldest is None or self._visits.covers(batch.step):
            return
        events = batch.rows.filter(all_not_null("user_id", "event_time"))
        time_bucket = time_bucket_index("event_time", self._gap).alias("time_step")
        interactions = events.select("user_id", time_bucket, "product_id").distinct()
        self._touches.append(interactions, batch.step)

        affected_sessions = staged(self._visits_near(events, batch))
        event_intervals = events.select(
            "user_id",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
            lit(1).alias("cnt"),
            is_action(PURCHASE).cast("int").alias("purchases"),
        )
        intervals = event_intervals.unionByName(affected_sessions.drop("products"))
        merged = merge_intervals(
            intervals, ["user_id"], self._gap, ["cnt", "purchases"], with_peak=True
        )
        session_buckets, days, peak = self._steps_of(merged)

        # A time bucket can span batches, so each day's upper bound is the sum of its batch peaks.
        size_bounds = Counter(self._visits.notes.get("step_limits"))
        size_bounds.update(
            {str(day): peak for day in get_overlapping_days(batch.hours, self._gap)}
        )
        num_partitions = int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        check_skew = any(
            size_bounds[str(day)] > batch.size / (2 * num_partitions) for day in days
        )
        sessions = self._with_products(session_buckets, days, check_skew)
        self._visits.upsert(
            sessions, batch.step, instead_of=affected_sessions, step_limits=size_bounds
        )

    def _visits_near(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Return stored sessions within ``gap`` of the time range of their user's new events."""
        user_ranges = events.groupBy("user_id").agg(
            shift_time(F.min("event_time"), -self._gap).alias("earliest"),
            shift_time(F.max("event_time"), self._gap).alias("latest"),
        )

        # Sessions only grow, so an end time filter that matches one version matches all later ones.
        def filter_overlapping(sessions: DataFrame) -> DataFrame:
            return (
                sessions.filter(
                    col("last_time")
                    >= shift_time(timestamp_literal(batch.oldest), -self._gap)
                )
                .join(user_ranges, "user_id")
                .filter("first_time <= latest AND last_time >= earliest")
                .drop("earliest", "latest")
            )

        days = get_overlapping_days(
            batch.hours, _LONG_SESSION_THRESHOLD + self._gap, self._gap
        )
        return self._visits.read(filter_overlapping, days)

    def _steps_of(self, sessions: DataFrame) -> tuple[DataFrame, Collection[int], int]:
        """Stage a row per session and time bucket; return the rows, their days and max ``peak``."""
        first, last = (
            time_bucket_index(name, self._gap) for name in ("first_time", "last_time")
        )
        time_bucket = explode(sequence(first, last))
        observation = Observation()
        observed = sessions.observe(
            observation, zero_if_null(F.max("peak")).alias("peak")
        ).drop("peak")
        session_buckets, days = self._touches.locate(
            observed.withColumn("time_step", time_bucket)
        )
        return session_buckets, days, observation.get["peak"]

    def _with_products(
        self, session_buckets: DataFrame, days: Collection[int], check_skew: bool
    ) -> DataFrame:
        """Count distinct products per session. Each (user, time bucket) maps to one session."""
        interactions = self._touches.read(parts=days)
        skew_check_df = (
            interactions
            if check_skew
            else empty_dataframe(self.spark, interactions.schema)
        )
        return (
            spread_join(
                interactions,
                session_buckets,
                ["user_id", "time_step"],
                census=skew_check_df,
            )
            .groupBy(*session_buckets.drop("time_step").columns)
            .agg(count_distinct("product_id").alias("products"))
            .select(
                "user_id", "first_time", "last_time", "cnt", "products", "purchases"
            )
        )

    def result(self) -> DataFrame:
        return self._visits.read()


class IntentOutcomes(BatchJob):
    """Label purchase intents ``bought`` within ``horizon``, ``abandoned`` after it, or ``open``.

    A batch resolves its own intents, stored intents that its purchases may match, and intents
    that expired as event time advanced. A late purchase can change ``abandoned`` to ``bought``.
    State is partitioned by day, and a batch reads only the partitions around those intents.
    """

    columns = ("event_time", "user_id", "product_id", "action_type")

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = INTENT_HORIZON
    ):
        super().__init__(spark, path)
        self._horizon = horizon
        user_product_ddl = "user_id string, product_id string"
        intent_schema = f"{user_product_ddl}, intent_time timestamp, purchase_time timestamp, outcome string"
        purchase_schema = f"{user_product_ddl}, purchase_time timestamp"
        key = [*USER_PRODUCT_KEY, "intent_time"]
        day = time_bucket_index("intent_time", DAY)
        self._intents = Table(spark, self.folder / "intents", key, intent_schema, day)
        day = time_bucket_index("purchase_time", DAY)
        self._purchases = Table(
            spark, self.folder / "purchases", schema=purchase_schema, part_by=day
        )

    def apply(self, batch: Batch) -> None:
        if batch.newest is None or self._intents.covers(batch.step):
            return
        prev_high_water = self._intents.notes.get("high_water", batch.newest)
        high_water = max(prev_high_water, batch.newest)
        purchases = distinct_action_times(batch.rows, PURCHASE, "purchase_time")
        self._purchases.append(purchases, batch.step)
        days = get_overlapping_days(
            [*batch.hours, (prev_high_water, prev_high_water)],
            self._horizon,
            self._horizon,
        )

        def filter_affected(stored: DataFrame) -> DataFrame:
            eligible = stored.filter(self._within_horizon("intent_time", batch.oldest))
            possible_matches = self._near(
                eligible, "intent_time", purchases, "purchase_time", -1
            )
            expired = stored.filter(
                self._within_horizon("intent_time", prev_high_water)
                & ~self._within_horizon("intent_time", high_water)
            )
            return possible_matches.unionByName(expired)

        intents = staged(
            distinct_action_times(batch.rows, INTENT, "intent_time")
            .unionByName(
                self._intents.read(filter_affected, days).select(*self._intents.keys)
            )
            .distinct()
        )
        recent_purchases = self._purchases.read(parts=days).filter(
            self._within_horizon("purchase_time", min(batch.oldest, prev_high_water))
        )
        candidates = self._near(
            recent_purchases, "purchase_time", intents, "intent_time", 1
        )
        outcome = (
            when(all_not_null("purchase_time"), "bought")
            .when(self._within_horizon("intent_time", high_water), "open")
            .otherwise("abandoned")
        )
        resolved = match_intents_to_purchases(
            intents, candidates, self._horizon
        ).withColumn("outcome", outcome)
        self._intents.upsert(resolved, batch.step, high_water=high_water)

    def _within_horizon(self, time_col: str, as_of: int) -> Column:
        """Check that ``time_col`` is no earlier than ``as_of`` minus the horizon."""
        return col(time_col) >= shift_time(timestamp_literal(as_of), -self._horizon)

    def _near(
        self,
        df: DataFrame,
        time_col: str,
        other_df: DataFrame,
        other_time_col: str,
        direction: int,
    ) -> DataFrame:
        """Keep rows that match ``other_df`` on user, product and the same or adjacent time bucket.

        Buckets are one horizon long. ``direction`` selects the next (1) or previous (-1) bucket.
        """
        bucket = time_bucket_index(other_time_col, self._horizon)
        join_keys = other_df.select(
            *USER_PRODUCT_KEY, explode(array(bucket, bucket + direction)).alias("_step")
        )
        bucketed = df.withColumn("_step", time_bucket_index(time_col, self._horizon))
        return null_safe_semi_join(
            bucketed, join_keys.distinct(), [*USER_PRODUCT_KEY, "_step"]
        ).drop("_step")

    def result(self) -> DataFrame:
        return self._intents.read()
