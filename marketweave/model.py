"""Marketplace domain constants, schemas and default durations."""

from datetime import timedelta

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Relationship labels used by the feed and the dashboards: three user actions and a seller's offer.
LIKE = "AIME"
INTENT = "VOUT"
PURCHASE = "ACHAT"
OFFER = "PROPOSE"
ACTIONS = (LIKE, INTENT, PURCHASE)

# Vertex types, and the expected id prefix for each event id column.
USER = "User"
SELLER = "Seller"
PRODUCT = "Product"
ID_PREFIXES = {"user_id": "usr_", "seller_id": "sel_", "product_id": "prod_"}

# Event retention in the live graph, the sliding window for counts, and the late-event tolerance.
ACTIVE_WINDOW = timedelta(minutes=5)
WINDOW_SIZE = timedelta(minutes=5)
WINDOW_SLIDE = timedelta(minutes=1)
ALLOWED_LATENESS = timedelta(minutes=10)

# Length of the tumbling windows (slots) that history is bucketed into, and the intent expiry time.
SLOT_DURATION = timedelta(minutes=5)
INTENT_HORIZON = timedelta(hours=1)


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of an interaction event. In JSON, event_time is stored under FEED_TIME_KEY.
FEED_TIME_KEY = "timestamp"
EVENT_SCHEMA = _build_schema(
    {
        "event_time": TimestampType(),
        "user_id": StringType(),
        "user_city": StringType(),
        "product_id": StringType(),
        "product_cat": StringType(),
        "seller_id": StringType(),
        "action_type": StringType(),
        "price": DoubleType(),
    }
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
EVENT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EVENT_SCHEMA
)
EDGE_KEY = ("src", "dst", "relationship")

# The state document that dashboards read: four counters, a vertex list and an edge list.
INTERACTIONS_COUNTER = "total_active_interactions"
VERTEX_COUNTERS = {
    USER: "active_users_count",
    SELLER: "active_sellers_count",
    PRODUCT: "active_products_count",
}
COUNTERS = (INTERACTIONS_COUNTER, *VERTEX_COUNTERS.values())
STATS_SCHEMA = _build_schema(
    {"timestamp": StringType(), **dict.fromkeys(COUNTERS, LongType())}
)
VERTEX_SCHEMA = _build_schema(
    {
        "id": StringType(),
        "type": StringType(),
        "label": StringType(),
        "in": LongType(),
        "out": LongType(),
        "degree": LongType(),
    }
)
EDGE_SCHEMA = _build_schema(
    {
        "src": StringType(),
        "dst": StringType(),
        "relationship": StringType(),
        "price": DoubleType(),
    }
)
STATE_SCHEMA = _build_schema(
    {
        "stats": STATS_SCHEMA,
        "vertices": ArrayType(VERTEX_SCHEMA),
        "edges": ArrayType(EDGE_SCHEMA),
    }
)

# Columns of the three graph sections when represented as tables.
SECTION_COLUMNS = {
    "stats": COUNTERS,
    "vertices": ("id", "type", "label", "in_degree", "out_degree", "degree"),
    "edges": tuple(EDGE_SCHEMA.names),
}
