"""Display labels and sizes for dashboard vertices and edges."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    least,
    lit,
    overlay,
    regexp_replace,
    repeat,
    substring_index,
    try_multiply,
    when,
)

from marketweave.functions.lookups import map_lookup
from marketweave.model import INTENT, LIKE, OFFER, PRODUCT, PURCHASE, SELLER, USER

# Dashboard labels for vertex types and relationships.
TYPE_CAPTIONS = {USER: "Acheteur", SELLER: "Vendeur", PRODUCT: "Produit"}
EDGE_CAPTIONS = {
    LIKE: "aime",
    INTENT: "vouloir acheter",
    PURCHASE: "achat",
    OFFER: "propose",
}
CURRENCY = "€"

# Node display size: base size, increment per edge, and maximum total increment.
NODE_BASE_SIZE = 12
NODE_SIZE_PER_EDGE = 2
NODE_MAX_GROWTH = 20


def type_label(vertex_type: Column) -> Column:
    """Return the display label for a vertex type. Unknown types are shown as products."""
    return map_lookup(vertex_type, TYPE_CAPTIONS, default=TYPE_CAPTIONS[PRODUCT])


def vertex_label(vertex_type: Column, detail: Column) -> Column:
    """Return a vertex's label, where ``detail`` is a user's city or a product's category."""
    buyer_label = concat(lit(f"{TYPE_CAPTIONS[USER]} ("), detail, lit(")"))
    return (
        when(vertex_type == USER, buyer_label)
        .when(vertex_type == SELLER, TYPE_CAPTIONS[SELLER])
        .otherwise(detail)
    )


def node_size(vertex_type: Column, degree: Column) -> Column:
    """Return a node's display size, or null for products, whose boxes are sized to their text."""
    capped_degree = least(degree, lit(NODE_MAX_GROWTH // NODE_SIZE_PER_EDGE))
    growth = try_multiply(capped_degree, lit(NODE_SIZE_PER_EDGE))
    return when(~vertex_type.eqNullSafe(PRODUCT), growth + NODE_BASE_SIZE)


def edge_label(relationship: Column, price: Column) -> Column:
    """Return an edge's label, including the price for purchases. Empty for unknown relationships."""
    amount = coalesce(plain_decimal(price), lit("null"))
    price_suffix = when(
        relationship == PURCHASE, format_string(f"(%s {CURRENCY})", amount)
    )
    return concat_ws(" ", map_lookup(relationship, EDGE_CAPTIONS), price_suffix)


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest decimal form, without an exponent or trailing ``.0``."""
    # JVM formatting can emit more digits than needed. Use 15 significant digits if they round-trip.
    magnitude = F.abs(number)
    rounded = format_string("%.14e", magnitude)
    full_precision = format_string("%.17e", magnitude)
    scientific = when(rounded.try_cast("double") == magnitude, rounded).otherwise(
        full_precision
    )
    digits = regexp_replace(scientific, r"\.|e.*", "")
    exponent = substring_index(scientific, "e", -1).try_cast("int")

    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    with_point = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    unsigned = regexp_replace(with_point, r"\.?0*\z", "")
    return when(exponent.isNull(), number.cast("string")).otherwise(
        concat(when(number < 0, "-").otherwise(""), unsigned)
    )
