"""Maintenance and data quality jobs for the catalog, the event store and arrival times."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.jobs.support import resolve_output_folder
from marketweave.operators import arrivals, quality
from marketweave.operators.catalog import catalog_conflicts
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage.event_store import EventStore
from marketweave.storage.ledgers import ProductCatalog


def upsert_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each product's latest category, seller and price into the catalog."""
    listings = read_table(spark, data_dir, "listings")
    catalog = ProductCatalog(spark, resolve_output_folder(spark, output))
    catalog.add_listings(listings)
    catalog.merge(read_interactions(spark, data_dir))
    return catalog.compared_with(listings)


def check_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's events that conflict with the catalog or the category's price band."""
    return catalog_conflicts(
        read_interactions(spark, data_dir),
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "price_bands"),
    )


def archive_expired_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition events by hour, archive expired partitions, and list the live and archived data."""
    events = read_interactions(spark, data_dir)
    store = EventStore(spark, resolve_output_folder(spark, output), events.schema)
    store.catch_up(events)
    store.archive_expired()
    return store.inventory()


def batch_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time progress and lateness per batch, for tuning lateness thresholds."""
    return arrivals.arrival_report(read_interactions(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each candidate lateness threshold would drop, to help choose one."""
    return arrivals.count_late_events_by_limit(read_interactions(spark, data_dir))


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with forward clock skew, which evicts other users from the live graph."""
    return arrivals.fast_clocks(read_interactions(spark, data_dir))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events redelivered with conflicting values, which deduplication does not catch."""
    return quality.conflicting_resends(read_interactions(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which split a vertex or count into several, to their canonical form."""
    return quality.spelling_variants(read_interactions(spark, data_dir))
