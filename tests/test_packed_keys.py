"""Keys that are shuffled packed, and tables that are tested together, on rows made
up for the tests."""

from __future__ import annotations

from emporium.functions import packed_key, unpacked_key
from emporium.operators.quality import ModelRules, constraint_violations, quality_report
from emporium.schemas import SOURCES_BY_NAME

DIGITS = "0123456789abcdef" * 2


def test_packed_keys_differ_as_the_keys_do(spark):
    keys = [DIGITS, DIGITS + "-1", DIGITS + "-" + DIGITS, DIGITS.upper(), DIGITS[:31], "", "é\n" + DIGITS, DIGITS + "\n", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", *[c.alias(n) for c, n in zip(packed_key("k"), ("digits", "rest"))])
    got = rows.select("k", "digits", "rest", unpacked_key("digits", "rest").alias("again")).collect()
    assert len({(bytes(r["digits"]), r["rest"]) for r in got}) == len(keys)
    assert all(r["again"] == r["k"] for r in got)
    assert len(got[0]["digits"]) == 16 and got[0]["rest"] == ""


def test_repeated_and_missing_keys_are_counted(spark):
    rows = [(DIGITS, "p", 1, "c", "SP"), (DIGITS, "p", 1, "c", "SPX"), ("x", None, 1, "c", None), (None, "p", 1, "c", None)]
    table = SOURCES_BY_NAME["customers"]
    customers = spark.createDataFrame(rows, table.schema)
    found = constraint_violations(customers, table)
    got = {(r["rule"], r["column_name"]): r["failed_rows"] for r in found.collect()}
    assert got["primary_key", "customer_id"] == 2 and got["not_null", "customer_id"] == 1
    assert got["not_null", "customer_unique_id"] == 1 and got["state_length", "customer_state"] == 1
    assert "_digits_customer_id" in found._jdf.queryExecution().analyzed().toString()


def test_models_that_are_one_table_are_grouped_once(spark):
    """Each keeps its own rules."""
    orders = spark.createDataFrame([(DIGITS, None, 1), (DIGITS, "c", None), (None, "c", 2)], "order_id string, customer_id string, total_payment_value int")
    payments = spark.createDataFrame([(DIGITS, 1)], "order_id string, payment_value int")

    class Models:
        raw = {"orders": orders}

        def model(self, name):
            return payments if name == "stg_order_payments" else orders

    rules = (
        ModelRules("enriched", "order_id", ("customer_id",), relationships=(("customer_id", "fact", "order_id"),)),
        ModelRules("fact", "order_id", ("total_payment_value", "customer_id")),
    )
    report = quality_report(Models(), rules)
    got = {tuple(r[:3]): r["failures"] for r in report.collect()}
    assert got["enriched", "customer_id", "not_null"] == got["fact", "customer_id", "not_null"] == 1
    assert got["fact", "total_payment_value", "not_null"] == 1 and got["enriched", "customer_id", "relationships"] == 2
    for model in ("enriched", "fact"):
        assert got[model, "order_id", "unique"] == got[model, "order_id", "not_null"] == 1
    plan = report._jdf.queryExecution().analyzed().toString()
    grouped = [line for line in plan.splitlines() if "AS _key#" in line]
    assert sum("enriched AS model_name" in line for line in grouped) == 1
    assert not any("fact AS model_name" in line for line in grouped)
