"""Row-level source checks: which rows break which of them.

They are the checks of ``source_validation_report`` applied to single rows.
Rows that belong to an order also fail if the order itself does, so what
passes is consistent as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "failed_checks"

#: For each table, the partner row that each row needs: column, and the partner's table.
PARTNER_CHECKS = {
    "market_orders": {"orders_without_customer": ("customer_id", "customers")},
    "order_items": {
        "items_without_order": ("order_id", "market_orders"),
        "items_without_product": ("product_id", "products"),
        "items_without_seller": ("seller_id", "sellers"),
    },
    "order_payments": {"payments_without_order": ("order_id", "market_orders")},
    "order_reviews": {"reviews_without_order": ("order_id", "market_orders")},
}
#: The columns that name a row in reports: its id and its line number, if any.
ROW_NAMES = {
    "market_orders": ("order_id", None),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_row_id", None),
}


def value_checks(table: str) -> dict[str, Column]:
    """Conditions, by check, under which a row's own values are invalid."""
    if table == "order_items":
        return {"negative_item_prices": (F.col("price") < 0) | (F.col("freight_value") < 0)}
    if table == "order_payments":
        return {"negative_payment_values": F.col("payment_value") < 0}
    if table == "order_reviews":
        return {"invalid_review_scores": ~F.col("review_score").between(1, 5)}
    return {}


def with_failed_checks(table: str, rows: DataFrame, partners: dict[str, DataFrame]) -> DataFrame:
    """All ``rows`` with ``failed_checks``, the names of the checks that each
    fails.  ``partners`` holds the clean rows of the tables referred to; a null
    reference counts as one without a partner, a null value as valid."""
    failures = [F.when(broken, F.lit(name)) for name, broken in value_checks(table).items()]
    columns = rows.columns
    for name, (column, partner) in PARTNER_CHECKS.get(table, {}).items():
        known = partners[partner].select(F.col(column).alias(f"_{name}")).distinct()
        rows = rows.join(known, rows[column] == known[f"_{name}"], "left")
        failures.append(F.when(F.col(f"_{name}").isNull(), F.lit(name)))
    return rows.select(*columns, F.array_compact(F.array(*failures)).alias(FAILED))


def failures(table: str, quarantined: DataFrame) -> DataFrame:
    """One row for each quarantined row and check that it fails."""
    row_id, line = ROW_NAMES[table]
    return quarantined.select(
        F.explode(FAILED).alias("check_name"),
        F.col(row_id).cast("string").alias("row_id"),
        (F.col(line) if line else F.lit(None)).cast("int").alias("line_number"),
    )
