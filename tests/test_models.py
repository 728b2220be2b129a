"""Models outperform naive baselines on holdout data and are free of data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice
from math import isfinite

import numpy as np
import pytest

from marketweave.jobs import models
from marketweave.learning.recommendations import recommend
from tests.awkward import make_edge_case_events, build_edge_case_tables
from tests.builders import (
    Event,
    time_after_noon,
    create_events_df,
    read_events,
    write_tables,
)
from tests.compare import query_duckdb, assert_rows, collect_rows

DAY = timedelta(days=1)


def get_holdout_start(events: list[Event]) -> datetime:
    return max(event.event_time for event in events if event.event_time) - DAY


def make_two_day_edge_case_events(seed: int) -> list[Event]:
    """Return the edge-case events plus a seeded batch two days later with a fixed end time."""
    later_events = [
        event for event in make_edge_case_events(seed) if event.event_time
    ] + [
        Event(
            time_after_noon(-9), "usr_new", None, "prod_new", None, None, "VOUT", None
        ),
        Event(time_after_noon(-9), action_type="VOUT"),
        Event(time_after_noon(200)),
    ]
    shifted_events = [
        event._replace(event_time=event.event_time + 2 * DAY) for event in later_events
    ]
    return make_edge_case_events() + shifted_events


def get_holdout_intents(events: list[Event]) -> set[tuple]:
    times_by_key = defaultdict(list)
    for event in events:
        if None not in (event.user_id, event.product_id, event.event_time):
            times_by_key[event.user_id, event.product_id, event.action_type].append(
                event.event_time
            )

    def is_converted(user: str, product: str, time: datetime) -> bool:
        purchase_times = times_by_key.get((user, product, "ACHAT"), [])
        return any(
            time <= purchase_time <= time + timedelta(hours=1)
            for purchase_time in purchase_times
        )

    holdout_start = get_holdout_start(events)
    return {
        (user, product, time, is_converted(user, product, time))
        for (user, product, action), event_times in times_by_key.items()
        for time in event_times
        if action == "VOUT" and time >= holdout_start
    }


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, medium_sample):
    actual = collect_rows(models.predict_intent_conversion(spark, medium_sample))
    assert_rows(
        [row[:4] for row in actual], get_holdout_intents(read_events(medium_sample))
    )

    converted, probability = (
        np.array([row[index] for row in actual]) for index in (3, 4)
    )
    margins = np.subtract.outer(probability[converted], probability[~converted])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.68
    assert abs(probability.mean() - converted.mean()) <= 0.08


def test_conversion_predictions_do_not_depend_on_later_events(spark, tmp_path):
    first_predictions = []
    for seed in (1, 2):
        events = make_two_day_edge_case_events(seed)
        tables = write_tables(tmp_path / str(seed), interactions=events)
        actual = collect_rows(models.predict_intent_conversion(spark, tables))
        assert_rows([row[:4] for row in actual], get_holdout_intents(events))
        assert all(0 <= row[4] <= 1 for row in actual)
        first_predictions.append(
            {
                row[0]: row[4]
                for row in actual
                if row[2] == time_after_noon(-9) + 2 * DAY
            }
        )
    assert first_predictions[0].keys() == {"usr_new", "usr_1"}
    assert first_predictions[0] == pytest.approx(first_predictions[1])


def split_user_baskets(events: list[Event]) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's products into training and holdout (last day) baskets."""
    holdout_start = get_holdout_start(events)
    baskets = (defaultdict(set), defaultdict(set))
    for event in events:
        if None not in (event.user_id, event.product_id, event.event_time):
            baskets[event.event_time >= holdout_start][event.user_id].add(
                event.product_id
            )
    return baskets


def validate_recommendations(
    rows: list[tuple], baskets: dict[str, set]
) -> dict[str, set]:
    """Assert that recommendations are complete and ordered, then return the products per user."""
    catalog = set().union(*baskets.values())
    entries_by_user = {user: [] for user in baskets}
    for user, *entry in sorted(rows):
        entries_by_user[user].append(entry)
    for user, entries in entries_by_user.items():
        unseen = catalog - baskets[user]
        ranks, products, scores = (
            [entry[index] for entry in entries] for index in range(3)
        )
        assert ranks == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(products) & unseen) == len(products)
        assert all(map(isfinite, scores)) and scores == sorted(scores, reverse=True)
    return {
        user: {entry[1] for entry in entries}
        for user, entries in entries_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, medium_sample):
    train_baskets, holdout_baskets = split_user_baskets(read_events(medium_sample))
    actual = collect_rows(models.recommend_products(spark, medium_sample))
    recommended = validate_recommendations(actual, train_baskets)

    user_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    ranked_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, basket in train_baskets.items():
        popular = islice(
            (product for product in ranked_products if product not in basket), 10
        )
        baseline_hits += not holdout_baskets[user].isdisjoint(popular)
        hits += not holdout_baskets[user].isdisjoint(recommended[user])
    assert hits >= 1.1 * baseline_hits > 0


def test_recommendations_ignore_holdout_events(spark, tmp_path):
    results = []
    for seed in (1, 2):
        tables = write_tables(
            tmp_path / str(seed), interactions=make_two_day_edge_case_events(seed)
        )
        results.append(collect_rows(models.recommend_products(spark, tables)))
    validate_recommendations(
        results[0], split_user_baskets(make_two_day_edge_case_events(1))[0]
    )
    assert_rows(*results)


def test_recommends_remaining_unseen_products_to_crawler(spark):
    baskets = {f"usr_{n}": {f"prod_{n}"} for n in range(40)}
    baskets["usr_crawler"] = {f"prod_{n}" for n in range(37)}
    events = [
        Event(user_id=user, product_id=p) for user in baskets for p in baskets[user]
    ]
    recommended = validate_recommendations(
        collect_rows(recommend(create_events_df(spark, events))), baskets
    )
    assert recommended["usr_crawler"] == {"prod_37", "prod_38", "prod_39"}


USER_COUNTS_SQL = """
    SELECT user_id, count(*) FILTER (action_type = 'AIME'), count(*) FILTER (action_type = 'VOUT'),
        count(*) FILTER (action_type = 'ACHAT'), count(DISTINCT product_id)
    FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def test_segments_have_low_within_cluster_variance(spark, medium_sample):
    actual = collect_rows(models.buyer_segments(spark, medium_sample))
    assert_rows(
        [row[:5] for row in actual], query_duckdb(medium_sample, USER_COUNTS_SQL)
    )

    points = np.log1p([row[1:5] for row in actual])
    segments = np.array([row[5] for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        np.choose(segments, squared_distances.T).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    events = [
        Event(),
        Event(user_id="usr_2"),
        Event(user_id="", action_type=None, product_id=None),
    ]
    actual_df = models.buyer_segments(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert_rows(
        actual_df.select("user_id", "segment"), [("", 0), ("usr_1", 1), ("usr_2", 1)]
    )


def test_forecast_beats_mean_baseline(spark, medium_sample):
    interval, counts = timedelta(minutes=5), Counter()
    for event in read_events(medium_sample):
        if event.event_time:
            counts[
                (event.event_time - time_after_noon()) // interval, event.action_type
            ] += 1
    start = min(slot for slot, _ in counts)
    end = max(slot for slot, _ in counts) + 1
    actions = ("AIME", "VOUT", "ACHAT")
    horizon = range(end - 288, end)
    means = {
        a: np.mean([counts[n, a] for n in range(start, horizon.start)]) for a in actions
    }

    forecast_rows = collect_rows(models.forecast_action_counts(spark, medium_sample))
    actuals = [
        (time_after_noon() + n * interval, action, counts[n, action])
        for n in horizon
        for action in actions
    ]
    assert_rows([row[:3] for row in forecast_rows], actuals)
    absolute_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert absolute_error <= 0.75 * sum(
        abs(actual - means[action]) for _, action, actual, _ in forecast_rows
    )


def test_forecast_ignores_holdout_events(spark, tmp_path):
    forecasts = []
    for seed in (1, 2):
        tables = write_tables(
            tmp_path / str(seed), interactions=make_two_day_edge_case_events(seed)
        )
        forecasts.append(
            collect_rows(models.forecast_action_counts(spark, tables).drop("actual"))
        )
    assert len(forecasts[0]) == 3 * 288 and all(row[2] >= 0 for row in forecasts[0])
    assert_rows(*forecasts)


@pytest.mark.parametrize(("last_minute", "rows"), [(1_439, 0), (1_440, 3 * 288)])
def test_forecast_requires_at_least_one_training_slot(
    spark, tmp_path, last_minute, rows
):
    tables = write_tables(
        tmp_path, interactions=[Event(), Event(time_after_noon(last_minute))]
    )
    assert (
        models.forecast_action_counts(spark, tables).filter("forecast >= 0").count()
        == rows
    )


def test_suggested_categories_meet_accuracy_threshold(spark, medium_sample):
    categories = {
        name
        for (name,) in query_duckdb(
            medium_sample, "SELECT product_cat FROM price_bands"
        )
    }
    actual = collect_rows(models.suggest_listing_category(spark, medium_sample))
    listings = query_duckdb(
        medium_sample, "SELECT product_id, product_cat FROM listings"
    )
    assert_rows([row[:2] for row in actual], listings)
    assert all(
        suggested in categories and 0 <= confidence <= 1
        for *_, suggested, confidence in actual
    )
    matches = [
        label == suggested for _, label, suggested, _ in actual if label in categories
    ]
    assert np.mean(matches) >= 0.6


def test_category_suggestion_does_not_leak_target_label(spark, tmp_path):
    tables, suggestions = build_edge_case_tables(), []
    for label in ("Mode", "Maison", None):
        listings = [("prod_1", label, "sel_1", 10.0), *tables["listings"][1:]]
        data_dir = write_tables(
            tmp_path / str(label), **tables | {"listings": listings}
        )
        actual_df = models.suggest_listing_category(spark, data_dir).filter(
            "product_id = 'prod_1'"
        )
        suggestions.append(collect_rows(actual_df, "suggested_cat", "confidence"))
    assert_rows(suggestions[0], suggestions[1])
    assert_rows(suggestions[0], suggestions[2])


def test_confidence_is_top_score_normalised_over_all_categories(spark, tmp_path):
    listings = [
        ("p1", "A", "s", 1.0),
        ("p2", "A", "s", 1.0),
        ("p3", "B", "t", 1.0),
        ("p4",),
    ]
    bands = [(name, 1.0, 2.0) for name in "ABC"]
    tables = write_tables(tmp_path, listings=listings, price_bands=bands)
    # With three categories, one with n matching listings is 1 + 3n times as likely as one with none.
    expected = [
        ("p1", "A", 16 / 21),
        ("p2", "A", 16 / 21),
        ("p3", "A", 7 / 9),
        ("p4", "A", 1 / 3),
    ]
    assert_rows(
        models.suggest_listing_category(spark, tables).drop("product_cat"), expected
    )


def test_category_suggestion_handles_thousands_of_categories(spark, tmp_path):
    bands = [(f"cat_{n}", 1.0, 2.0) for n in range(5_000)]
    listings = [
        (f"prod_{n}", f"cat_{n // 3}", f"sel_{n // 3}", 9.0) for n in range(15_000)
    ]
    tables = write_tables(tmp_path, listings=listings, price_bands=bands)
    actual_df = models.suggest_listing_category(spark, tables)
    assert actual_df.filter("suggested_cat = product_cat").count() == len(listings)


def test_no_suggestion_without_any_labelled_listing(spark, tmp_path):
    listings = [("prod_1", "mode", None, None)]
    bands = [("Mode", 1.0, 2.0)]
    tables = write_tables(tmp_path, listings=listings, price_bands=bands)
    assert_rows(
        models.suggest_listing_category(spark, tables), [("prod_1", "mode", None, None)]
    )


def test_crawler_has_highest_anomaly_score(spark, medium_sample):
    users = query_duckdb(medium_sample, USER_COUNTS_SQL)
    crawler_id = max(users, key=lambda row: row[4])[0]
    actual = collect_rows(
        models.unusual_buyers(spark, medium_sample), "score", "user_id", "unusual"
    )
    assert len(actual) == len(users)
    assert max(actual)[1:] == (crawler_id, True)
    assert sum(is_anomaly for *_, is_anomaly in actual) <= 0.01 * len(actual)


def test_multiple_crawlers_are_all_flagged_as_anomalies(spark, medium_sample, tmp_path):
    events = read_events(medium_sample)
    crawler_id = max(
        query_duckdb(medium_sample, USER_COUNTS_SQL), key=lambda row: row[4]
    )[0]
    clone_ids = [f"crawler_{n}" for n in range(9)]
    events += [
        e._replace(user_id=clone_id)
        for e in events
        if e.user_id == crawler_id
        for clone_id in clone_ids
    ]
    actual_df = models.unusual_buyers(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert_rows(
        actual_df.filter("unusual").select("user_id"), zip([crawler_id, *clone_ids])
    )


def test_anomaly_scores_are_norms_of_robust_z_scores(spark, awkward):
    actual = collect_rows(models.unusual_buyers(spark, awkward))
    assert_rows(
        [(row[0], *row[2:6]) for row in actual], query_duckdb(awkward, USER_COUNTS_SQL)
    )

    events, _, intents, purchases, products, scores = np.array(
        [row[1:7] for row in actual]
    ).T
    features = [
        events,
        products + 1,
        (intents + 1) / (events + 4),
        (purchases + 1) / (events + 8),
    ]
    log_features = np.round(100 * np.log(features)).T
    deviations = np.abs(log_features - np.median(log_features, axis=0))
    scaled_mad = np.maximum(1.4826 * np.median(deviations, axis=0), 25)
    assert scores == pytest.approx(np.linalg.norm(deviations / scaled_mad, axis=1))


def test_identical_users_are_not_flagged_as_anomalies(spark, tmp_path):
    events = [
        Event(user_id=user, product_id=None) for user in ("usr_1", "usr_2", "", None)
    ]
    actual_df = models.unusual_buyers(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert_rows(actual_df.select("score", "unusual"), [(0.0, False)] * 3)
