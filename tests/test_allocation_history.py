"""Payment shares, seller histories, subtotals and the quarantine, on rows made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from emporium.operators.allocation import allocate_payments_to_items
from emporium.operators.quality import source_validation_report
from emporium.operators.seller_history import seller_record_at_purchase
from emporium.plans.quarantine import clean_sources, quarantine_report, quarantine_sources, quarantined_sources
from emporium.session import scratch_location
from emporium.sources import read_sources


def test_payments_are_split_to_the_cent(spark):
    def money(v):
        return None if v is None else D(v)

    items = [("thirds", i, "1.00", "0.00") for i in (1, 2, 3)]
    items += [("refund", 1, "1.00", None), ("refund", 2, "1.00", None)]
    items += [("free", 1, "0.00", None), ("free", 2, "-5.00", "1.00"), ("unpaid", 1, "3.00", "1.00"), ("weighted", 1, "2.00", "1.00"), ("weighted", 2, "0.50", "0.50")]
    payments = [("thirds", "6.00"), ("thirds", "4.00"), ("refund", "-0.01"), ("free", "0.03"), ("unpaid", None), ("weighted", "10.01"), ("no items", "7.00")]
    got = allocate_payments_to_items(
        spark.createDataFrame([(o, i, money(p), money(f)) for o, i, p, f in items], "order_id string, order_item_id int, price decimal(12,2), freight_value decimal(12,2)"),
        spark.createDataFrame([(o, money(v)) for o, v in payments], "order_id string, payment_value decimal(12,2)"),
    )
    assert {(o, i): a for o, i, a in got.collect()} == {
        ("thirds", 1): D("3.34"), ("thirds", 2): D("3.33"), ("thirds", 3): D("3.33"),
        ("refund", 1): D("0.00"), ("refund", 2): D("-0.01"),  # both round down to -0.01, the first gets a cent back
        ("free", 1): D("0.02"), ("free", 2): D("0.01"),
        ("weighted", 1): D("7.51"), ("weighted", 2): D("2.50"),  # 7.5075 and 2.5025
        ("no items", None): D("7.00"),
    }


def test_sellers_are_known_by_the_past_only(spark):
    def at(day, hour=0):
        return None if day is None else dt.datetime(2018, 3, day, hour)

    # order, purchase, delivery, estimate
    orders = [("a", at(1), at(3), at(2)), ("b", at(3), at(2), at(9)), ("c", at(3), None, None), ("d", at(3, 5), at(4), None), ("e", None, at(3, 4), at(3, 4)), ("f", at(9), at(10), at(11))]
    items = [(o, "s") for o in "abcdef"] + [("a", "s"), ("f", "t"), ("c", None), ("missing", "s")]
    # The review of b is answered before its own purchase; d's at the very time of f's.
    reviews = [("b", 1, at(2)), ("a", 5, at(3)), ("a", 4, at(4)), ("d", 2, at(9)), ("c", None, at(4)), ("e", 3, None)]
    got = seller_record_at_purchase(
        spark.createDataFrame(items, "order_id string, seller_id string"),
        spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
        spark.createDataFrame(reviews, "order_id string, review_score int, review_answer_timestamp timestamp_ntz"),
    )
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == {
        ("a", "s"): (0, 0, 0, 0, None),
        ("b", "s"): (1, 0, 0, 0, None),
        ("c", "s"): (1, 1, 0, 1, 1.0),
        ("d", "s"): (3, 3, 1, 2, 3.0),
        ("f", "s"): (4, 4, 1, 3, 10 / 3),
        ("f", "t"): (0, 0, 0, 0, None),
    }


def test_clean_tables_pass_every_check(spark, odd):
    raw = read_sources(spark, odd)
    root, again = (scratch_location(spark, "quarantine-test") for _ in range(2))
    quarantine_sources(spark, raw, root)
    clean, rejected = clean_sources(spark, root), quarantined_sources(spark, root)
    assert {r["failed_rows"] for r in source_validation_report({**raw, **clean}).collect()} == {0}
    for table, rows in clean.items():
        assert rows.schema.names == raw[table].schema.names
        both = rows.unionByName(rejected[table].drop("failed_checks")) if table in rejected else rows
        assert both.exceptAll(raw[table]).isEmpty() and both.count() == raw[table].count()
    quarantine_sources(spark, clean, again)
    assert quarantine_report(spark, again).isEmpty() and not quarantine_report(spark, root).isEmpty()
