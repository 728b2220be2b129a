"""Tables maintained by batch jobs through idempotent merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.functions.times import DEFAULT_WINDOWS, SlidingWindows
from marketweave.operators import catalog
from marketweave.operators.joins import null_safe_semi_join
from marketweave.storage.scratch import written
from marketweave.storage.table import Table

WINDOW_KEY = ("window_start", "window_end", "action_type")


class WindowCountLedger:
    """Sliding window counts over historical and backfilled events, counting each event once.

    Events arrive in named input parts, such as files. A journal records each part's contribution
    to each pane, so reprocessing a part applies only the delta, which is zero if it is unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: SlidingWindows = DEFAULT_WINDOWS
    ):
        self._windows = windows
        counts_schema = """window_start timestamp, window_end timestamp, action_type string,
            old_cnt bigint, cnt bigint"""
        journal_schema = """backfill boolean, part string, pane bigint, action_type string,
            cnt bigint, entry_no bigint"""
        self._counts = Table(spark, f"{path}/counts", WINDOW_KEY, counts_schema)
        self._journal = Table(spark, f"{path}/journal", schema=journal_schema)

    def add(self, events: DataFrame, part: str, backfill: bool = False) -> None:
        """Update the counts from ``events``, where the column ``part`` identifies each input part."""
        self._post()
        pane_events = events.filter(all_not_null("event_time")).select(
            lit(backfill).alias("backfill"),
            col(part).cast("string").alias("part"),
            self._windows.pane("event_time").alias("pane"),
            "action_type",
        )
        keys = pane_events.columns
        entry_no = self._journal.notes.get("entries", 0) + 1
        new_counts = written(pane_events.groupBy(*keys).agg(count("*").alias("cnt")))
        previous_counts = null_safe_semi_join(
            self._journal.read(), new_counts, ["backfill", "part"]
        )
        combined = new_counts.unionByName(
            previous_counts.selectExpr(*keys, "-cnt AS cnt")
        )
        deltas = combined.groupBy(*keys).agg(
            *sum_columns("cnt"), lit(entry_no).cast("long").alias("entry_no")
        )
        self._journal.append(deltas.filter("cnt != 0"), entries=entry_no)
        self._post()

    def _post(self) -> None:
        """Merge the latest journal entry into the counts, unless it is already applied."""
        entry_no = self._journal.notes.get("entries")
        if entry_no is None:
            return
        window_index = col("window")
        changes = (
            self._journal.read()
            .filter(col("entry_no") == entry_no)
            .withColumn("window", self._windows.covering(col("pane")))
            .groupBy(
                self._windows.start(window_index),
                self._windows.end(window_index),
                "action_type",
            )
            .agg(expr("sum(if(backfill, 0, cnt)) AS old_cnt"), *sum_columns("cnt"))
        )
        self._counts.merge(changes, sum_columns("old_cnt", "cnt"), (entry_no,))

    def read(self) -> DataFrame:
        """Return each count with its historical ``old_cnt`` and the ``change`` made by backfills."""
        counts = self._counts.read().filter("cnt > 0")
        return counts.selectExpr(
            *WINDOW_KEY,
            "nullif(old_cnt, 0) AS old_cnt",
            "cnt",
            """CASE WHEN old_cnt = 0 THEN 'inserted'
                WHEN cnt > old_cnt THEN 'updated' ELSE 'unchanged' END AS change""",
        )


class ProductCatalog:
    """Product listings with per-field timestamps, so merges keep each field's latest value."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, ["product_id"])

    def add_listings(self, listings: DataFrame) -> None:
        """Insert products missing from the catalog, leaving existing products unchanged."""
        entries = catalog.listings_to_entries(listings)
        if self._table.stored_rows:
            entries = entries.join(self._table.read(), "product_id", "left_anti")
        self._table.upsert(entries)

    def merge(self, events: DataFrame) -> None:
        """Merge events into the catalog. Ordering and duplicates do not affect the result."""
        self._table.merge(
            catalog.events_to_entries(events), catalog.latest_value_aggs()
        )

    def compared_with(self, listings: DataFrame) -> DataFrame:
        """Return the current listings with ``last_seen`` and their ``change`` from ``listings``."""
        return catalog.catalog_changes(self._table.read(), listings)
