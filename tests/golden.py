"""A small hand-worked marketplace, built row by row.

All ids, cities and amounts are made up for the tests.  Padding, case and
nulls are deliberate: they exercise the cleaning rules.  All dates are in
2018.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from emporium.schemas import SOURCES_BY_NAME


def ts(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2018, month, day, hour, minute)


CUSTOMERS = [
    ("c1", "u1", None, " sao paulo ", "sp"),
    ("c2", "u1", None, "sao paulo", "SP"),
    ("c3", "u2", None, "niteroi", "rj"),
    ("c4", "u3", None, "betim", "MG"),
    ("c5", "u4", None, None, "BA"),
    ("c6", "u5", None, "salvador", "BA"),
]
PRODUCTS = [
    ("p1", " Cama_Mesa ", None, None, None, None, None, None, None),
    ("p2", "pc_gamer", None, None, None, None, None, None, None),
    ("p3", None, None, None, None, None, None, None, None),
]
TRANSLATION = [("cama_mesa", " Bed_Table"), ("livros", "books")]
SELLERS = [("s1", None, None, "sp"), ("s2", None, None, "PR")]
GEOLOCATION = [
    (1, 1310, -23.5, -46.6, " sao paulo", "sp"),
    (2, 1310, -23.5, -46.6, " sao paulo", "sp"),
]
ORDERS = [
    ("o1", "c1", " Delivered ", ts(1, 1, 23), None, None, ts(1, 3, 1), ts(1, 10)),
    ("o2", "c3", "delivered", ts(1, 1, 8), None, None, ts(1, 10, 15), ts(1, 10)),
    ("o3", "c2", "delivered", ts(2, 5, 12), None, None, None, ts(2, 20)),
    ("o4", "c4", "canceled", ts(2, 5, 9), None, None, ts(2, 25, 10), ts(2, 20)),
    ("o5", "c5", "delivered", ts(1, 1, 10), None, None, ts(1, 5, 10), None),
]
ITEMS = [
    ("o1", 1, "p1", "s1", None, D("50.00"), D("5.00")),
    ("o1", 2, "p1", "s1", None, D("50.00"), D("5.00")),
    ("o1", 3, "p2", "s2", None, D("20.00"), D("2.50")),
    ("o2", 1, "p3", "s2", None, D("30.00"), D("3.00")),
    ("o3", 1, "p1", "s2", None, D("45.00"), D("4.50")),
    ("o5", 1, "p2", "s1", None, D("10.00"), D("1.00")),
]
PAYMENTS = [
    ("o1", 1, "Credit_Card", 3, D("100.00")),
    ("o1", 2, " voucher", 1, D("20.00")),
    ("o1", 3, "VOUCHER", 1, D("12.50")),
    ("o2", 1, "boleto", 1, D("33.00")),
    ("o4", 1, "credit_card", 2, D("40.00")),
    ("o5", 1, "boleto", 1, D("12.00")),
]
REVIEWS = [
    (1, "r1", "o1", 5, None, None, None, None),
    (2, "r2", "o1", 4, None, None, None, None),
    (3, "r2", "o3", 2, None, None, None, None),
    (4, "r3", "o2", 1, None, None, None, None),
]

TABLES = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "market_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "category_translation": TRANSLATION,
}


def golden_raw(spark, changes: dict | None = None) -> dict:
    """The nine raw tables as DataFrames; ``changes`` maps a table name to a
    function that rewrites its list of rows (used for fault injection)."""
    out = {}
    for name, rows in TABLES.items():
        rows = list(rows)
        if changes and name in changes:
            rows = changes[name](rows)
        out[name] = spark.createDataFrame(rows, SOURCES_BY_NAME[name].schema)
    return out


def write_golden(spark, location: str, changes: dict | None = None) -> str:
    for name, df in golden_raw(spark, changes).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{location}/{name}.parquet")
    return location
