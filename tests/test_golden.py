"""Models, marts and checks on the hand-worked marketplace, and each check
seen failing when one fault is injected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from emporium.operators import quality as Q
from emporium.plans.models import ModelSet
from emporium.plans.pipeline import build_marts
from tests.golden import golden_raw


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def models(spark):
    return ModelSet(golden_raw(spark))


def test_fct_orders_measures(models):
    f = rows_by(models.fct_orders, "order_id")
    expect = {
        # order: delivery days, delay, late, items, products, sellers, price, freight, total,
        #        payments, types, installments, paid, reviews, average
        "o1": (2, -7, False, 3, 2, 2, "120.00", "12.50", "132.50", 3, 2, 3, "132.50", 2, 4.5),
        "o2": (9, 0, True, 1, 1, 1, "30.00", "3.00", "33.00", 1, 1, 1, "33.00", 1, 1.0),
        "o3": (None, None, None, 1, 1, 1, "45.00", "4.50", "49.50", 0, 0, 0, "0.00", 1, 2.0),
        "o4": (20, 5, True, 0, 0, 0, "0.00", "0.00", "0.00", 1, 1, 2, "40.00", None, None),
        "o5": (4, None, False, 1, 1, 1, "10.00", "1.00", "11.00", 1, 1, 1, "12.00", None, None),
    }
    cols = [
        "delivery_days", "delivery_delay_days", "is_late_delivery", "item_count", "distinct_product_count",
        "distinct_seller_count", "total_product_value", "total_freight_value", "total_order_item_value",
        "payment_record_count", "payment_type_count", "max_payment_installments", "total_payment_value",
        "review_count", "average_review_score",
    ]
    for order, values in expect.items():
        got = tuple(f[order][c] for c in cols)
        want = tuple(D(v) if isinstance(v, str) else v for v in values)
        assert got == want, order
    assert f["o1"]["order_status"] == "delivered"
    assert f["o1"]["order_purchase_date"] == dt.date(2018, 1, 1)


def test_mart_daily_sales(models):
    m = rows_by(models.mart_daily_sales, "order_purchase_date")
    jan, feb = m[dt.date(2018, 1, 1)], m[dt.date(2018, 2, 5)]
    assert (jan["order_count"], jan["customer_count"], jan["item_count"]) == (3, 3, 5)
    assert jan["total_revenue"] == D("177.50") and jan["average_order_value"] == D("59.166667")
    assert jan["total_freight_value"] == D("16.50")
    assert jan["average_delivery_days"] == 5.0 and jan["average_review_score"] == 2.75
    assert jan["late_delivery_count"] == 1
    assert (feb["order_count"], feb["customer_count"], feb["item_count"]) == (1, 1, 1)
    assert feb["total_revenue"] == D("0.00") and feb["average_order_value"] == D("0.000000")
    assert feb["average_delivery_days"] is None and feb["average_review_score"] == 2.0
    assert feb["late_delivery_count"] == 0
    assert len(m) == 2


def test_mart_customer_summary(models):
    m = rows_by(models.mart_customer_summary, "customer_unique_id")
    assert set(m) == {"u1", "u2", "u3", "u4"}
    u1, u3 = m["u1"], m["u3"]
    assert (u1["first_order_date"], u1["latest_order_date"]) == (dt.date(2018, 1, 1), dt.date(2018, 2, 5))
    assert (u1["total_order_count"], u1["delivered_order_count"]) == (2, 2)
    assert u1["lifetime_revenue"] == D("132.50") and u1["average_delivered_order_value"] == D("66.250000")
    assert u1["average_review_score"] == 3.25 and u1["late_delivery_count"] == 0
    assert u3["lifetime_revenue"] == D("0.00") and u3["average_delivered_order_value"] is None
    assert u3["late_delivery_count"] == 1 and u3["delivered_order_count"] == 0
    assert m["u4"]["average_review_score"] is None and m["u2"]["late_delivery_count"] == 1


def test_mart_product_category_performance(models):
    m = rows_by(models.mart_product_category_performance, "product_category_name_english")
    assert set(m) == {"bed_table", "unknown"}
    bed, unknown = m["bed_table"], m["unknown"]
    assert (bed["item_count"], bed["order_count"], bed["product_count"], bed["seller_count"]) == (3, 2, 1, 2)
    assert (bed["total_product_revenue"], bed["total_freight_value"], bed["total_item_value"]) == (
        D("145.00"), D("14.50"), D("159.50"))
    assert bed["average_item_price"] == D("48.333333")
    assert (unknown["item_count"], unknown["order_count"], unknown["product_count"]) == (3, 3, 2)
    assert unknown["total_item_value"] == D("66.50") and unknown["average_item_price"] == D("20.000000")


def test_cleaning(models):
    c = rows_by(models.stg_customers, "customer_id")
    assert c["c1"]["customer_city"] == "sao paulo" and c["c1"]["customer_state"] == "SP"
    p = rows_by(models.stg_order_payments, "order_payment_key")
    assert p["o1-2"]["payment_type"] == "voucher" and p["o1-1"]["payment_type"] == "credit_card"
    t = models.stg_product_category_translation.collect()
    assert ("cama_mesa", "bed_table") in [tuple(r) for r in t]
    r = rows_by(models.stg_order_reviews, "order_review_key")
    assert set(r) == {"r1-o1", "r2-o1", "r2-o3", "r3-o2"}


def test_all_checks_pass_on_clean_data(models):
    report = Q.quality_report(models).collect()
    assert len(report) == 110
    assert [tuple(r) for r in report if r["failures"] != 0] == []
    source = Q.source_validation_report(models.raw).collect()
    assert [r["check_name"] for r in source] == sorted(r["check_name"] for r in source)
    assert all(r["failed_rows"] == 0 for r in source) and len(source) == 9
    constraints = Q.source_constraint_violations(models.raw).collect()
    assert len(constraints) == 25 and all(r["failed_rows"] == 0 for r in constraints)


def _report(models):
    return {(r["model_name"], r["column_name"], r["rule"]): r["failures"] for r in Q.quality_report(models).collect()}


def _source(raw):
    return {r["check_name"]: r["failed_rows"] for r in Q.source_validation_report(raw).collect()}


def _drop(key):
    return lambda rows: [r for r in rows if r[0] != key]


def test_fault_missing_customer(spark):
    m = ModelSet(golden_raw(spark, {"customers": _drop("c3")}))
    assert _source(m.raw)["orders_without_customer"] == 1
    persons = [r["customer_unique_id"] for r in m.mart_customer_summary.collect()]
    assert None in persons


def test_fault_missing_order(spark):
    m = ModelSet(golden_raw(spark, {"market_orders": _drop("o1")}))
    s = _source(m.raw)
    assert (s["items_without_order"], s["payments_without_order"], s["reviews_without_order"]) == (3, 3, 2)
    recon = Q.reconcile_payment_totals(m.stg_order_payments, m.fct_orders).collect()
    assert [(r["order_id"], r["actual_total_payment_value"]) for r in recon] == [("o1", None)]


def test_fault_missing_product(spark):
    m = ModelSet(golden_raw(spark, {"products": _drop("p3")}))
    assert _source(m.raw)["items_without_product"] == 1
    cats = {r["product_category_name_english"] for r in m.mart_product_category_performance.collect()}
    assert cats == {"bed_table", "unknown", None}


def test_fault_null_seller(spark):
    def null_seller(rows):
        return [r[:3] + (None,) + r[4:] if r[0] == "o5" else r for r in rows]

    m = ModelSet(golden_raw(spark, {"order_items": null_seller}))
    assert _source(m.raw)["items_without_seller"] == 1
    rep = _report(m)
    assert rep[("stg_order_items", "seller_id", "not_null")] == 1
    assert rep[("stg_order_items", "seller_id", "relationships")] == 0


@pytest.mark.parametrize("score,v7,q3,q1", [(6, 1, 1, 0), (None, 0, 0, 1)])
def test_fault_review_score(spark, score, v7, q3, q1):
    def set_score(rows):
        return [r[:3] + (score,) + r[4:] if r[1] == "r3" else r for r in rows]

    m = ModelSet(golden_raw(spark, {"order_reviews": set_score}))
    assert _source(m.raw)["invalid_review_scores"] == v7
    rep = _report(m)
    assert rep[("stg_order_reviews", "review_score", "accepted_values")] == q3
    assert rep[("stg_order_reviews", "review_score", "not_null")] == q1


def test_fault_negative_price_counts_row_once(spark):
    def negate(rows):
        return [r[:5] + (-r[5], -r[6]) if r[0] == "o2" else r for r in rows]

    assert _source(golden_raw(spark, {"order_items": negate}))["negative_item_prices"] == 1


def test_fault_negative_payment(spark):
    def negate(rows):
        return [r[:4] + (-r[4],) if r[0] == "o5" else r for r in rows]

    assert _source(golden_raw(spark, {"order_payments": negate}))["negative_payment_values"] == 1


def test_fault_null_freight_propagates(spark):
    def null_freight(rows):
        return [r[:6] + (None,) if (r[0], r[1]) == ("o1", 3) else r for r in rows]

    m = ModelSet(golden_raw(spark, {"order_items": null_freight}))
    o1 = rows_by(m.fct_orders, "order_id")["o1"]
    assert (o1["total_product_value"], o1["total_freight_value"], o1["total_order_item_value"]) == (
        D("120.00"), D("10.00"), D("110.00"))


def test_fault_unknown_status(spark):
    def lost(rows):
        return [r[:2] + ("lost",) + r[3:] if r[0] == "o4" else r for r in rows]

    m = ModelSet(golden_raw(spark, {"market_orders": lost}))
    got = [tuple(r) for r in Q.accepted_values_violations(m).collect()]
    assert got == [("stg_orders", "order_status", "lost", 1)]


def test_fault_null_review_id_gives_null_key(spark):
    def null_id(rows):
        return [r[:1] + (None,) + r[2:] if r[1] == "r3" else r for r in rows]

    m = ModelSet(golden_raw(spark, {"order_reviews": null_id}))
    keys = [r["order_review_key"] for r in m.stg_order_reviews.where(F.col("order_id") == "o2").collect()]
    assert keys == [None]


def test_fault_colliding_translation(spark):
    m = ModelSet(golden_raw(spark, {"category_translation": lambda rows: rows + [("CAMA_MESA", "bed table")]}))
    assert all(r["failed_rows"] == 0 for r in Q.source_constraint_violations(m.raw).collect())
    rep = _report(m)
    assert rep[("stg_product_category_translation", "product_category_name", "unique")] == 1
    assert rep[("int_products_enriched", "product_id", "unique")] == 1


def test_fault_repeated_item_breaks_key(spark):
    raw = golden_raw(spark, {"order_items": lambda rows: rows + [rows[0]]})
    bad = {(r["table_name"], r["rule"]): r["failed_rows"] for r in Q.source_constraint_violations(raw).collect()}
    assert bad[("order_items", "primary_key")] == 2


@pytest.mark.parametrize("bump,fails", [("0.01", 0), ("0.02", 1)])
def test_reconciliation_tolerance(models, bump, fails):
    fct = models.fct_orders.withColumn(
        "total_payment_value",
        F.when(F.col("order_id") == "o2", F.col("total_payment_value") + F.lit(D(bump))).otherwise(
            F.col("total_payment_value")
        ).cast("decimal(22,2)"),
    )
    assert Q.reconcile_payment_totals(models.stg_order_payments, fct).count() == fails


def test_violation_listings_agree_with_report(spark, odd, scratch_dir):
    m = build_marts(spark, odd, scratch_dir).models.tested()
    report = {(r["model_name"], r["column_name"], r["rule"]): r["failures"] for r in Q.quality_report(m).collect()}
    listed = {}
    for r in Q.not_null_violations(m).groupBy("model_name", "column_name").count().collect():
        listed[(r[0], r[1], "not_null")] = r[2]
    for r in Q.unique_violations(m).groupBy("model_name", "column_name").count().collect():
        listed[(r[0], r[1], "unique")] = r[2]
    for r in Q.accepted_values_violations(m).groupBy("model_name", "column_name").count().collect():
        listed[(r[0], r[1], "accepted_values")] = r[2]
    for r in Q.relationship_violations(m).groupBy("model_name", "column_name").agg(F.sum("occurrences")).collect():
        listed[(r[0], r[1], "relationships")] = r[2]
    for key, failures in report.items():
        if key[2] != "reconciliation":
            assert listed.get(key, 0) == failures, key
    assert all(key in report for key in listed)
