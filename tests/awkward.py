"""Tables made of edge cases. All names, lines and damaged documents are made up for the tests."""

import json
from math import inf, isfinite, nan
from random import Random

from tests.builders import Event, time_after_noon

# The last two ids of each kind sort differently by code point than by UTF-16 code unit.
USERS = [
    "usr_1",
    "usr_2",
    "usr_3",
    "usr_10",
    "sel_1",
    "prod_2",
    "",
    None,
    "usr_￮",
    "usr_😀",
]
PRODUCTS = [
    "prod_1",
    "prod_2",
    "prod_3",
    "prod_10",
    "a: b",
    "",
    None,
    "prod_￮",
    "prod_😀",
]
SELLERS = ["sel_1", "sel_2", "sel_3", "prod_3", None]
CITIES = [
    "Brest",
    "Brest",
    "BREST",
    " Brest ",
    "Orléans",
    "Orléans",
    "",
    None,
    'a"\\\n\r',
]
CATEGORIES = ["Mode", "Mode", "Maison", "mode", "", None]
ACTIONS = [*["AIME", "VOUT", "ACHAT"] * 4, "aime", "PROPOSE", "", None]
PRICES = [10.0, 10.0, 12.5, 0.1 + 0.2, 30_000_000.0, 0.0, -0.0, -5.0, None, nan, inf]

# Batch number -> (event count, candidate event-time minutes). One batch is stale, one has only
# null timestamps, and the others include late events close to the watermark.
BATCHES = {
    0: (60, range(0, 12)),
    1: (90, [0, 1, 2, *range(58, 76)]),
    3: (4, [None]),
    4: (25, range(55, 68)),
    10: (90, [5, 64, 65, 66, *range(125, 137)]),
}


def make_edge_case_events(seed: int = 0) -> list[Event]:
    """Generate events with nulls, duplicates, tied and boundary timestamps, and product skew."""
    rng, events = Random(seed), []
    for batch_no, (count, minutes) in BATCHES.items():
        for _ in range(count):
            minute = rng.choice([*minutes, None])
            offset_micros = rng.choice([0, 0, 0, 1, -1, 30_000_000])
            event = Event(
                None if minute is None else time_after_noon(minute, offset_micros),
                rng.choice(USERS),
                rng.choice(CITIES),
                rng.choice(["prod_1"] * 4 + PRODUCTS),
                rng.choice(CATEGORIES),
                rng.choice(SELLERS),
                rng.choice(ACTIONS),
                rng.choice(PRICES),
                batch_no,
                time_after_noon(batch_no * 13 + 10, rng.randrange(3)),
            )
            events += [event] * rng.choice([1, 1, 1, 2])
    redelivered = [event._replace(batch_no=10) for event in rng.sample(events, 40)]
    repriced = [event._replace(price=99.0) for event in rng.sample(events, 20)]
    burst = [Event(time_after_noon(130, micros), batch_no=10) for micros in range(15)]
    disconnected = [
        Event(time_after_noon(3), "usr_alone", None, None, None, None),
        Event(
            time_after_noon(70),
            "usr_far",
            None,
            "prod_far",
            None,
            "sel_far",
            batch_no=1,
        ),
        Event(*[None] * 8),
    ]
    return events + redelivered + repriced + burst + disconnected


def _make_feed_lines() -> list[tuple]:
    events = [event for event in make_edge_case_events(1) if isfinite(event.price or 0)]
    lines = [(event.batch_no, event.line()) for event in events]
    valid_line = Event(time_after_noon(11)).line()
    edge_case_lines = [
        valid_line,
        f"  {valid_line}\t",
        valid_line[:-9],
        f"{valid_line} and more",
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
        valid_line.replace("12:11:00Z", "14:11:00.000001+02:00"),
        valid_line.replace("12:11:00Z", "12:11:00"),
        valid_line.replace("2024-01-01", "2024-02-30"),
        valid_line.replace('"2024-01-01T12:11:00Z"', "1704111060"),
        valid_line.replace('"usr_1"', "17"),
        valid_line.replace("10.0", '"10.0"'),
        valid_line.replace("user_id", "User_Id"),
        valid_line.replace("{", '{"extra": {"price": [1, {"a": "}"}]}, '),
        "{}",
        "null",
        "not json",
        "",
        " \t",
    ]
    lines += [(0, line) for line in edge_case_lines] + [(2, ""), (2, "  ")]
    return [
        (f"events_{batch}.json", n, batch, line)
        for n, (batch, line) in enumerate(lines, 1)
    ]


def _make_state_document(rng: Random) -> dict:
    def drop_random_keys(entry: dict) -> dict:
        return {key: value for key, value in entry.items() if rng.random() > 0.08}

    def make_vertex() -> dict:
        degrees = {
            name: rng.choice([0, 1, 1, 2, 11, None]) for name in ("in", "out", "degree")
        }
        vertex_type = rng.choice(["User", "Seller", "Product", "user", None])
        return {
            "id": rng.choice(USERS),
            "type": vertex_type,
            "label": rng.choice("ab"),
            **degrees,
        }

    def make_edge() -> dict:
        return {
            "src": rng.choice(USERS[5:]),
            "dst": rng.choice(USERS[5:8]),
            "relationship": rng.choice(ACTIONS),
            "price": rng.choice([10, 12.5, 3e7, -5.0, 0.001, None]),
        }

    counters = (
        "total_active_interactions",
        "active_users_count",
        "active_sellers_count",
    )
    stats = {
        name: rng.choice([0, 1, 2, None])
        for name in (*counters, "active_products_count")
    }
    return drop_random_keys(
        {
            "stats": drop_random_keys({"timestamp": "2024-01-01T12:00:00.5", **stats}),
            "vertices": [
                drop_random_keys(make_vertex()) for _ in range(rng.choice([0, 1, 4, 9]))
            ],
            "edges": [
                drop_random_keys(make_edge()) for _ in range(rng.choice([0, 2, 14]))
            ],
        }
    )


def _build_state_poll_rows() -> list[tuple]:
    rng, polls, body = Random(2), [], None
    for poll_id in rng.sample(range(500), 110):
        new_body = json.dumps(_make_state_document(rng), indent=2)
        body = rng.choice(
            [
                *[new_body] * 8,
                body,
                body,
                new_body[:-2],
                f"{new_body}}}",
                "[]",
                "",
                None,
            ]
        )
        polled_at = time_after_noon(
            rng.choice([0, 0, 0.05, 0.1, 1, 1_500, 1_500.05, 3_000])
        )
        polls.append((poll_id, rng.choice([0] * 8 + list(range(14))), polled_at, body))
    consistent_state = {
        "stats": {
            "total_active_interactions": 1,
            "active_users_count": 1,
            "active_sellers_count": 0,
            "active_products_count": 0,
        },
        "vertices": [{"id": "usr_1", "type": "User", "in": 0, "out": 1, "degree": 1}],
        "edges": [{"src": "usr_1", "dst": None, "relationship": None}],
    }
    null_id_body = '{"vertices": [{"id": null}]}'
    return polls + [
        (500, 20, time_after_noon(), json.dumps(consistent_state)),
        (501, 20, time_after_noon(1_500), null_id_body),
    ]


def build_edge_case_tables() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    return {
        "interactions": make_edge_case_events(),
        "feed_lines": _make_feed_lines(),
        "state_polls": _build_state_poll_rows(),
        "listings": [
            ("prod_1", "Mode", "sel_1", 10.0),
            ("prod_2", None, "sel_2", -1.0),
            ("prod_3", "Maison", None, None),
            ("", "mode", "sel_1", 12.5),
            ("prod_untouched", "Maison", "sel_9", 40.0),
        ],
        "people": [
            ("Ana Roy", 30, "Brest", "usr_1"),
            ("Ana Roy", 31, "Brest", "usr_1"),
            ("Ana Roy", 31, "Brest", "usr_1"),
            (" BO LI ", 999, "BREST", "usr_2"),
            (None, 120, "", "usr_3"),
            ("Cy Om", 0, None, "usr_10"),
            ("Di Ek", -1, None, ""),
            ("Ed Ux", None, "Orléans", "sel_1"),
            ("Fa Im", 64, "Orléans", None),
        ],
        "price_bands": [("Mode", 10.0, 12.0), ("Maison", 0.5, 12.5)],
    }
