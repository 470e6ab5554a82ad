"""Declared schemas of the raw marketplace tables.

The source system fixes these column lists and types; every reader binds to
them instead of inferring.  Money is ``decimal(12,2)`` and timestamps carry
no time zone, so calendar dates never depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


ORDER_COLUMNS = (
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)


@dataclass(frozen=True)
class SourceTable:
    """A raw table: its name, columns, primary key and declared constraints."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    state_columns: tuple[str, ...] = ()
    identity: str | None = None
    multiline_text: bool = False
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Primary-key columns first, then the other NOT NULL columns."""
        out = list(self.primary_key)
        out += [c for c in self.not_null if c not in out]
        return tuple(out)


CUSTOMERS = SourceTable(
    "customers",
    _struct(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    primary_key=("customer_id",),
    not_null=("customer_unique_id",),
    state_columns=("customer_state",),
)

GEOLOCATION = SourceTable(
    "geolocation",
    _struct(
        ("geolocation_id", LONG),
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
    primary_key=("geolocation_id",),
    state_columns=("geolocation_state",),
    identity="geolocation_id",
)

PRODUCTS = SourceTable(
    "products",
    _struct(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    primary_key=("product_id",),
)

SELLERS = SourceTable(
    "sellers",
    _struct(
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    primary_key=("seller_id",),
    state_columns=("seller_state",),
)

ORDERS = SourceTable(
    "market_orders",
    _struct(*ORDER_COLUMNS),
    primary_key=("order_id",),
    not_null=("customer_id",),
)

ORDER_ITEMS = SourceTable(
    "order_items",
    _struct(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    primary_key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = SourceTable(
    "order_payments",
    _struct(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    primary_key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = SourceTable(
    "order_reviews",
    _struct(
        ("review_row_id", LONG),
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    primary_key=("review_row_id",),
    identity="review_row_id",
    multiline_text=True,
)

CATEGORY_TRANSLATION = SourceTable(
    "category_translation",
    _struct(
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ),
    primary_key=("product_category_name",),
)

#: The nine source tables, in load order.
SOURCES: tuple[SourceTable, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    PRODUCTS,
    SELLERS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CATEGORY_TRANSLATION,
)

SOURCES_BY_NAME = {t.name: t for t in SOURCES}

#: The replication change feed of orders: order columns plus a deletion flag
#: and the time the version was synced.
ORDER_CHANGES_SCHEMA = _struct(*ORDER_COLUMNS, ("is_deleted", BOOL), ("synced_at", TS))

ORDER_COLUMN_NAMES = tuple(name for name, _ in ORDER_COLUMNS)

#: Accepted values of the cleaned order status.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)

#: Accepted review scores.
REVIEW_SCORES = (1, 2, 3, 4, 5)
