"""Test column expressions on hand-picked values. Malformed lines and documents are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from marketweave.functions import labels
from marketweave.functions.json_text import parse_iso_time
from marketweave.functions.times import HOUR, SlidingWindows, floor_time, utc_date
from marketweave.sources.feed import parse_lines
from marketweave.sources.states import parse_states
from tests.builders import time_after_noon, create_df
from tests.compare import assert_rows


def assert_function_outputs(
    spark, function, arg_types: str, cases: list[tuple]
) -> None:
    """Check `function` on each case: arguments of `arg_types`, followed by the expected output."""
    schema = ",".join(
        f"argument{n} {data_type}" for n, data_type in enumerate(arg_types.split())
    )
    input_df = create_df(spark, cases, schema)
    assert_rows(input_df.select("*", function(*map(col, input_df.columns))), cases)


def test_parse_iso_time_accepts_only_iso_datetimes(spark):
    valid_cases = [
        ("2024-01-01T12:00:00Z", time_after_noon()),
        ("2024-01-01T12:00:00.000001Z", time_after_noon(0, 1)),
        ("2024-01-01T12:00:00.1234569Z", time_after_noon(0, 123_456)),
        ("2024-01-01T14:00:00+02:00", time_after_noon()),
        ("2024-01-01T06:30:00-0530", time_after_noon()),
        ("2024-01-01T12:00:00", time_after_noon()),
        ("2024-01-01T12:00:00,5", time_after_noon(0, 500_000)),
        ("2024-01-01T12:05", time_after_noon(5)),
    ]
    invalid_inputs = [
        "2024",
        "2024-01-01",
        "2024-02-30T12:00:00Z",
        "2024-01-01T25:00:00Z",
        "now",
        "",
    ]
    cases = valid_cases + [(text, None) for text in [*invalid_inputs, None]]
    assert_function_outputs(spark, parse_iso_time, "string", cases)


def test_invalid_value_nulls_one_field_and_malformed_line_nulls_all(spark):
    time_field = '"timestamp": "2024-01-01T12:00:00Z"'
    cases = [
        (
            f'{{"price": "abc", {time_field}, "user_id": 5}}',
            time_after_noon(),
            "5",
            None,
            False,
            False,
        ),
        ('{"timestamp": "bad", "price": 1}', None, None, 1.0, False, False),
        (
            f'{{{time_field}, "extra": {{"price": 1}}, "Price": 2}}',
            time_after_noon(),
            None,
            None,
            False,
            False,
        ),
        ('{"user_id": "usr_\\u00e9"}', None, "usr_é", None, False, False),
        ("{}", None, None, None, False, False),
        (f'{{{time_field}, "user_id": "usr_1"', None, None, None, False, True),
        (f"{{{time_field}}}{{{time_field}}}", None, None, None, False, True),
        (f'{{{time_field}}}, "price": 1', None, None, None, False, True),
        ("42", None, None, None, False, True),
        (" \t\r", None, None, None, True, False),
    ]
    parsed_df = parse_lines(create_df(spark, cases, "line string"))
    assert_rows(
        parsed_df.select("line", "event_time", "user_id", "price", "blank", "broken"),
        cases,
    )


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_of_truncated_or_corrupt_json_matches_strict_parser(spark):
    vertex = {"id": "usr_1", "label": None, "degree": 12}
    stats = {"active_users_count": None}
    document = json.dumps({"stats": stats, "vertices": [vertex] * 2, "edges": []})
    bodies = {
        document[:pos] + suffix
        for pos in range(len(document) + 1)
        for suffix in [
            "",
            document[pos + 1 :],
            *[char + document[pos:] for char in "{}[]\",:x'\n"],
        ]
    }
    parsed_df = parse_states(create_df(spark, zip(bodies), "body string")).select(
        "body", "readable"
    )
    assert_rows(parsed_df, [(body, is_json_object(body)) for body in bodies])


def test_hours_and_dates_use_utc_before_and_after_the_epoch(spark):
    post_epoch = datetime(2024, 1, 1, 23, 59, 59, 999_999)
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    hour_cases = [
        (post_epoch, datetime(2024, 1, 1, 23)),
        (pre_epoch, datetime(1969, 12, 31, 23)),
        (None, None),
    ]
    assert_function_outputs(
        spark, lambda time: floor_time(time, HOUR), "timestamp", hour_cases
    )
    date_cases = [(post_epoch, date(2024, 1, 1)), (pre_epoch, date(1969, 12, 31))]
    assert_function_outputs(spark, utc_date, "timestamp", date_cases)


@pytest.mark.parametrize(("size", "slide"), [(5, 2), (1, 5), (5, 0)])
def test_window_size_must_be_a_multiple_of_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindows(timedelta(minutes=size), timedelta(minutes=slide))


def test_edge_labels(spark):
    cases = [
        ("AIME", 1.0, "aime"),
        ("VOUT", None, "vouloir acheter"),
        ("PROPOSE", 1.0, "propose"),
        ("ACHAT", 12.5, "achat (12.5 €)"),
        ("ACHAT", 3e7, "achat (30000000 €)"),
        ("ACHAT", None, "achat (null €)"),
        ("achat", 1.0, ""),
        (None, 1.0, ""),
    ]
    assert_function_outputs(spark, labels.edge_label, "string double", cases)


def test_prices_are_formatted_as_shortest_plain_decimal(spark):
    rng = Random(0)
    prices = [0.0, 100.0, -0.05, 1e-7, 1e21, 2e23, 0.1 + 0.2]
    prices += [round(rng.uniform(0, 1e6), 2) * rng.choice([1, 100]) for _ in range(300)]
    cases = [(price, f"{Decimal(repr(price)).normalize():f}") for price in prices]
    assert_function_outputs(spark, labels.plain_decimal, "double", cases)


def test_node_sizes_grow_with_degree_up_to_a_limit(spark):
    cases = [
        ("User", 0, 12),
        ("Seller", 9, 30),
        (None, 2**62, 32),
        ("Product", 3, None),
    ]
    assert_function_outputs(spark, labels.node_size, "string bigint", cases)


def test_unknown_types_default_to_product_label(spark):
    cases = [
        ("User", "Acheteur"),
        ("Seller", "Vendeur"),
        ("user", "Produit"),
        (None, "Produit"),
    ]
    assert_function_outputs(spark, labels.type_label, "string", cases)
