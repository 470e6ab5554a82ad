"""Data-quality checks on raw tables and on models.

Source checks (constraints and the advisory validation report) run on the raw
tables; model tests (not-null, unique, accepted values, relationships and the
payment reconciliation) run on the cleaned models.  Each check is a
DataFrame of failing rows or counts, so a whole report is one Spark job.

The model tests are fused per model: one grouping by the model's key yields
the key's null and duplicate counts together with every other not-null
count, so each model is scanned and shuffled once however many rules it has.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import packed_key, unpacked_key
from emporium.schemas import ORDER_STATUSES, REVIEW_SCORES, SOURCES, SourceTable


@dataclass(frozen=True)
class ModelRules:
    """Declared tests of one model: its unique key, other not-null columns,
    accepted-value lists and relationships ``column -> (parent, field)``."""

    model: str
    key: str | None
    not_null: tuple[str, ...] = ()
    accepted: tuple[tuple[str, tuple], ...] = ()
    relationships: tuple[tuple[str, str, str], ...] = ()
    key_not_null: bool = True

    @property
    def not_null_columns(self) -> tuple[str, ...]:
        key = (self.key,) if self.key and self.key_not_null else ()
        return key + self.not_null


#: The project's declared model tests: 109 distinct rules over 23 models.
MODEL_RULES: tuple[ModelRules, ...] = (
    ModelRules("stg_customers", "customer_id", ("customer_unique_id", "customer_state")),
    ModelRules(
        "stg_orders",
        "order_id",
        ("customer_id", "order_status"),
        accepted=(("order_status", ORDER_STATUSES),),
        relationships=(("customer_id", "stg_customers", "customer_id"),),
    ),
    ModelRules(
        "stg_order_items",
        "order_item_key",
        ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        relationships=(
            ("order_id", "stg_orders", "order_id"),
            ("product_id", "stg_products", "product_id"),
            ("seller_id", "stg_sellers", "seller_id"),
        ),
    ),
    ModelRules("stg_products", "product_id"),
    ModelRules("stg_sellers", "seller_id", ("seller_state",)),
    ModelRules(
        "stg_order_payments",
        "order_payment_key",
        ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        relationships=(("order_id", "stg_orders", "order_id"),),
    ),
    ModelRules(
        "stg_order_reviews",
        "order_review_key",
        ("review_id", "order_id", "review_score"),
        accepted=(("review_score", REVIEW_SCORES),),
        relationships=(("order_id", "stg_orders", "order_id"),),
    ),
    ModelRules("stg_product_category_translation", "product_category_name", ("product_category_name_english",)),
    ModelRules(
        "stg_geolocation",
        None,
        (
            "geolocation_zip_code_prefix",
            "geolocation_latitude",
            "geolocation_longitude",
            "geolocation_city",
            "geolocation_state",
        ),
    ),
    ModelRules("int_products_enriched", "product_id", ("product_category_name_english",)),
    ModelRules(
        "int_order_items_enriched",
        "order_item_key",
        ("order_id", "customer_id", "product_id", "seller_id", "total_item_value"),
    ),
    ModelRules("int_order_payments_aggregated", "order_id", ("total_payment_value",)),
    ModelRules("int_order_items_aggregated", "order_id", ("total_order_item_value",)),
    ModelRules("int_order_reviews_aggregated", "order_id", ("average_review_score",)),
    ModelRules(
        "int_orders_enriched",
        "order_id",
        ("customer_id", "order_status", "item_count", "total_order_item_value", "total_payment_value"),
    ),
    ModelRules("dim_customers", "customer_id", ("customer_unique_id", "customer_state")),
    ModelRules("dim_products", "product_id", ("product_category_name_english",)),
    ModelRules("dim_sellers", "seller_id", ("seller_state",)),
    ModelRules(
        "fct_orders",
        "order_id",
        ("customer_id", "order_status", "total_order_item_value", "total_payment_value"),
        relationships=(("customer_id", "dim_customers", "customer_id"),),
    ),
    ModelRules(
        "fct_order_items",
        "order_item_key",
        ("order_id", "total_item_value"),
        relationships=(
            ("order_id", "fct_orders", "order_id"),
            ("customer_id", "dim_customers", "customer_id"),
            ("product_id", "dim_products", "product_id"),
            ("seller_id", "dim_sellers", "seller_id"),
        ),
    ),
    ModelRules("mart_daily_sales", "order_purchase_date", ("total_revenue",)),
    ModelRules("mart_product_category_performance", "product_category_name_english", ("total_product_revenue",)),
    ModelRules("mart_customer_summary", "customer_unique_id", ("lifetime_revenue",)),
)

RECONCILIATION_MODEL = "fct_orders"
PAYMENT_TOLERANCE = Decimal("0.01")

CHECK_SCHEMA = "model_name string, column_name string, rule string, failures bigint"
VIOLATION_SCHEMA = "model_name string, column_name string, value string, occurrences bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reconcile_payment_totals(payments: DataFrame, orders_fact: DataFrame, tolerance=PAYMENT_TOLERANCE) -> DataFrame:
    """Payment orders whose fact total is missing or off by more than ``tolerance``.

    Starts from the staged payments: fact orders without payments are never
    examined, and a null expected total never fails the tolerance test."""
    expected = payments.groupBy("order_id").agg(F.sum("payment_value").alias("expected_total_payment_value"))
    actual = orders_fact.select(
        F.col("order_id").alias("_fact_order_id"),
        F.col("total_payment_value").alias("actual_total_payment_value"),
    )
    joined = expected.join(actual, expected["order_id"] == actual["_fact_order_id"], "left")
    gap = F.abs(F.coalesce(F.col("actual_total_payment_value"), F.lit(0)) - F.col("expected_total_payment_value"))
    tol = F.lit(Decimal(str(tolerance))).cast("decimal(12,2)")
    return joined.where(F.col("_fact_order_id").isNull() | (gap > tol)).select(
        "order_id", "actual_total_payment_value", "expected_total_payment_value"
    )


# ---------------------------------------------------------------------------
# Model test reports
#
# All models are checked together: each contributes a narrow projection
# (model name, key as text, one null flag per not-null column), the union is
# grouped once by (model, key) and once by model, so the whole report costs
# two shuffles however many rules and models there are.  Relationship rules
# likewise become one anti-join on (rule, value) after the child values are
# counted per value, which collapses hot values before the shuffle.  Models that
# are one table with one key are read once, and keys are shuffled packed.

MAX_NOT_NULL = max(len(r.not_null) for r in MODEL_RULES)


def _read_together(models, rules: tuple[ModelRules, ...]) -> dict[str, ModelRules]:
    """For each model, the rules of all models that are the same table with the
    same key, under the name of the first."""
    tables: dict[tuple, ModelRules] = {}
    table_of = {r.model: (id(models.model(r.model)), r.key) for r in rules}
    for r in rules:
        known = tables.setdefault(table_of[r.model], r)
        tables[table_of[r.model]] = replace(known, not_null=tuple(dict.fromkeys(known.not_null + r.not_null)))
    return {model: tables[table] for model, table in table_of.items()}


def _flags(df: DataFrame, r: ModelRules) -> DataFrame:
    digits, rest = packed_key(r.key if r.key else F.lit(None))
    flags = [F.col(c).isNull().cast("long") for c in r.not_null]
    flags += [F.lit(0).cast("long")] * (MAX_NOT_NULL - len(flags))
    return df.select(
        F.lit(r.model).alias("model_name"),
        digits.alias("_digits"),
        rest.alias("_key"),
        F.array(*flags).alias("_nulls") if flags else F.array().cast("array<bigint>").alias("_nulls"),
    )


def _model_profiles(models, rules: tuple[ModelRules, ...]) -> DataFrame:
    """Per table: ``_key_nulls``, ``_duplicates`` (distinct non-null keys
    seen more than once) and ``_nulls`` (null count per not-null column)."""
    tables = {r.model: r for r in _read_together(models, rules).values()}
    rows = _union([_flags(models.model(name), r) for name, r in tables.items()])
    slots = range(MAX_NOT_NULL)
    per_key = rows.groupBy("model_name", "_digits", "_key").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(F.col("_nulls")[i]).alias(f"_n{i}") for i in slots]
    )
    return per_key.groupBy("model_name").agg(
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).alias("_key_nulls"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("_duplicates"),
        F.array(*[F.sum(f"_n{i}") for i in slots]).alias("_nulls"),
    )


def _rule_table(models, rules: tuple[ModelRules, ...]) -> DataFrame:
    """The declared not-null and unique rules as rows: model, column, rule,
    and which count of which profile answers it (slot -1 is the key)."""
    rows, tables = [], _read_together(models, rules)
    for r in rules:
        table = tables[r.model]
        if r.key is not None:
            rows.append((r.model, r.key, "not_null", table.model, -1))
            rows.append((r.model, r.key, "unique", table.model, -2))
        rows += [(r.model, c, "not_null", table.model, table.not_null.index(c)) for c in r.not_null]
    return _spark(models).createDataFrame(rows, "model_name string, column_name string, rule string, _table string, _slot int")


def _child_values(models, rules: tuple[ModelRules, ...]) -> DataFrame:
    """Non-null child values of every relationship, packed, with their row counts."""
    frames = []
    for r in rules:
        for column, parent, field in r.relationships:
            digits, rest = packed_key(column)
            frames.append(
                models.model(r.model)
                .where(F.col(column).isNotNull())
                .select(F.lit(r.model).alias("model_name"), F.lit(column).alias("column_name"),
                        digits.alias("_digits"), rest.alias("_rest"))
            )
    return _union(frames).groupBy("model_name", "column_name", "_digits", "_rest").agg(F.count(F.lit(1)).alias("occurrences"))


def _parent_values(models, rules: tuple[ModelRules, ...]) -> DataFrame:
    frames = []
    for r in rules:
        for column, parent, field in r.relationships:
            digits, rest = packed_key(field)
            frames.append(
                models.model(parent).select(
                    F.lit(r.model).alias("_p_model"), F.lit(column).alias("_p_column"),
                    digits.alias("_p_digits"), rest.alias("_p_rest"),
                )
            )
    return _union(frames)


def _dangling(models, rules: tuple[ModelRules, ...]) -> DataFrame:
    children = _child_values(models, rules)
    parents = _parent_values(models, rules)
    cond = (
        (children["model_name"] == parents["_p_model"])
        & (children["column_name"] == parents["_p_column"])
        & (children["_digits"] == parents["_p_digits"])
        & (children["_rest"] == parents["_p_rest"])
    )
    dangling = children.join(parents, cond, "left_anti")
    return dangling.select("model_name", "column_name", unpacked_key("_digits", "_rest").alias("value"), "occurrences")


def _relationship_rules(spark, rules: tuple[ModelRules, ...]) -> DataFrame:
    rows = [(r.model, column) for r in rules for column, _, _ in r.relationships]
    return spark.createDataFrame(rows, "model_name string, column_name string")


def _accepted_rows(models, rules: tuple[ModelRules, ...]) -> DataFrame | None:
    frames = []
    for r in rules:
        for column, values in r.accepted:
            col = F.col(column)
            frames.append(
                models.model(r.model)
                .where(col.isNotNull() & ~col.isin(list(values)))
                .select(F.lit(r.model).alias("model_name"), F.lit(column).alias("column_name"),
                        col.cast("string").alias("value"))
            )
    if not frames:
        return None
    return _union(frames).groupBy("model_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def _accepted_rules(spark, rules: tuple[ModelRules, ...]) -> DataFrame:
    rows = [(r.model, column) for r in rules for column, _ in r.accepted]
    return spark.createDataFrame(rows, "model_name string, column_name string")


def _spark(models):
    return next(iter(models.raw.values())).sparkSession


def quality_report(models, rules: tuple[ModelRules, ...] = MODEL_RULES) -> DataFrame:
    """One ``(model_name, column_name, rule, failures)`` row per declared test
    plus the payment reconciliation, zeros included."""
    spark = _spark(models)
    profiles = _model_profiles(models, rules)
    rule_rows = _rule_table(models, rules)
    p = profiles.withColumnRenamed("model_name", "_m")
    slot = F.col("_slot")
    failures = (
        F.when(slot == -1, F.col("_key_nulls"))
        .when(slot == -2, F.col("_duplicates"))
        .otherwise(F.element_at(F.col("_nulls"), slot + 1))
    )
    declared = rule_rows.join(p, rule_rows["_table"] == p["_m"], "left").select(
        "model_name", "column_name", "rule", F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures")
    )
    dangling = _dangling(models, rules).groupBy("model_name", "column_name").agg(
        F.sum("occurrences").alias("_failed")
    )
    relationships = _relationship_rules(spark, rules).join(dangling, ["model_name", "column_name"], "left").select(
        "model_name", "column_name", F.lit("relationships").alias("rule"),
        F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint").alias("failures"),
    )
    frames = [declared, relationships]
    accepted = _accepted_rows(models, rules)
    if accepted is not None:
        bad = accepted.groupBy("model_name", "column_name").agg(F.count(F.lit(1)).alias("_failed"))
        frames.append(
            _accepted_rules(spark, rules).join(bad, ["model_name", "column_name"], "left").select(
                "model_name", "column_name", F.lit("accepted_values").alias("rule"),
                F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint").alias("failures"),
            )
        )
    recon = reconcile_payment_totals(models.model("stg_order_payments"), models.model("fct_orders"))
    frames.append(
        recon.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(RECONCILIATION_MODEL).alias("model_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit("reconciliation").alias("rule"),
            F.col("failures").cast("bigint"),
        )
    )
    return _union(frames)


def not_null_violations(models, rules: tuple[ModelRules, ...] = MODEL_RULES) -> DataFrame:
    """Every model row breaking a not-null rule, with the row's key value.
    Each model is read once; its failing (column, key) pairs are exploded."""
    frames = []
    for r in rules:
        df = models.model(r.model)
        cols = r.not_null_columns
        if not cols:
            continue
        failing = F.array(
            *[
                F.when(
                    F.col(c).isNull(),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.lit(None).cast("string") if r.key is None or c == r.key else F.col(r.key).cast("string"))
                        .alias("row_key"),
                    ),
                )
                for c in cols
            ]
        )
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        frames.append(
            df.where(any_null)
            .select(F.lit(r.model).alias("model_name"), F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("_f"))
            .select("model_name", "_f.column_name", "_f.row_key")
        )
    return _union(frames)


def unique_violations(models, rules: tuple[ModelRules, ...] = MODEL_RULES) -> DataFrame:
    """Every repeated non-null value of a declared unique column."""
    keyed = [r for r in rules if r.key is not None]
    rows = _union(
        [
            models.model(r.model)
            .where(F.col(r.key).isNotNull())
            .select(F.lit(r.model).alias("model_name"), F.lit(r.key).alias("column_name"),
                    F.col(r.key).cast("string").alias("value"))
            for r in keyed
        ]
    )
    return (
        rows.groupBy("model_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values_violations(models, rules: tuple[ModelRules, ...] = MODEL_RULES) -> DataFrame:
    """Every non-null value outside its accepted list, with its row count."""
    return _accepted_rows(models, rules)


def relationship_violations(models, rules: tuple[ModelRules, ...] = MODEL_RULES) -> DataFrame:
    """Every dangling non-null child value, with the number of child rows."""
    return _dangling(models, rules)


# ---------------------------------------------------------------------------
# Source checks


def constraint_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """Declared-constraint failures of one raw table:
    ``(table_name, rule, column_name, failed_rows)``, zeros included.

    One grouping by the primary key yields the duplicate-key rows, every
    not-null count and every state-length count together."""
    pk = list(table.primary_key)
    nn = list(table.required_columns)
    states = list(table.state_columns)
    texts = [f.name for f in df.schema if f.name in pk and f.dataType.typeName() == "string"]
    packed = {c: packed_key(c) for c in texts}
    keyed = df.withColumns({f"_digits_{c}": digits for c, (digits, _) in packed.items()} | {c: rest for c, (_, rest) in packed.items()})
    per_key = keyed.groupBy(*pk, *[f"_digits_{c}" for c in texts]).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in nn if c not in pk],
        *[F.count_if(F.length(F.col(c)) > 2).alias(f"_len_{c}") for c in states],
    )
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk])
    aggs = [F.coalesce(F.sum(F.when(complete & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0)).alias("_pk")]
    for c in nn:
        if c in pk:
            aggs.append(F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_rows"))), F.lit(0)).alias(f"_nn_{c}"))
        else:
            aggs.append(F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_nn_{c}"))
    aggs += [F.coalesce(F.sum(f"_len_{c}"), F.lit(0)).alias(f"_sl_{c}") for c in states]
    counts = per_key.agg(*aggs)
    rows = [("primary_key", ",".join(pk), "_pk")]
    rows += [("not_null", c, f"_nn_{c}") for c in nn]
    rows += [("state_length", c, f"_sl_{c}") for c in states]
    stack = ", ".join(f"'{rule}', '{col}', `{alias}`" for rule, col, alias in rows)
    return counts.selectExpr(
        f"'{table.name}' AS table_name", f"stack({len(rows)}, {stack}) AS (rule, column_name, failed_rows)"
    ).select("table_name", "rule", "column_name", F.col("failed_rows").cast("bigint"))


def source_constraint_violations(raw: dict[str, DataFrame], tables: tuple[SourceTable, ...] = SOURCES) -> DataFrame:
    """Constraint failures of all nine raw tables, one row per constraint."""
    return _union([constraint_violations(raw[t.name], t) for t in tables])


def _orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows without a parent; a null key counts as an orphan."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failed_rows")).select(
        F.lit(name).alias("check_name"), F.col("failed_rows").cast("bigint")
    )


def _count_where(name: str, df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("failed_rows")).select(
        F.lit(name).alias("check_name"), F.col("failed_rows").cast("bigint")
    )


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _count("orders_without_customer", _orphans(orders, "customer_id", customers, "customer_id"))


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    return _count("items_without_order", _orphans(items, "order_id", orders, "order_id"))


def items_without_product(items: DataFrame, products: DataFrame) -> DataFrame:
    return _count("items_without_product", _orphans(items, "product_id", products, "product_id"))


def items_without_seller(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return _count("items_without_seller", _orphans(items, "seller_id", sellers, "seller_id"))


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return _count("payments_without_order", _orphans(payments, "order_id", orders, "order_id"))


def reviews_without_order(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    return _count("reviews_without_order", _orphans(reviews, "order_id", orders, "order_id"))


def invalid_review_scores(reviews: DataFrame) -> DataFrame:
    score = F.col("review_score")
    return _count_where("invalid_review_scores", reviews, score.isNotNull() & ~score.between(1, 5))


def negative_item_prices(items: DataFrame) -> DataFrame:
    """Items whose price or freight is negative, each row once."""
    return _count_where("negative_item_prices", items, (F.col("price") < 0) | (F.col("freight_value") < 0))


def negative_payment_values(payments: DataFrame) -> DataFrame:
    return _count_where("negative_payment_values", payments, F.col("payment_value") < 0)


def source_validation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Nine advisory ``(check_name, failed_rows)`` rows on raw values, sorted by name."""
    orders, customers = raw["market_orders"], raw["customers"]
    items, products, sellers = raw["order_items"], raw["products"], raw["sellers"]
    payments, reviews = raw["order_payments"], raw["order_reviews"]
    frames = [
        orders_without_customer(orders, customers),
        items_without_order(items, orders),
        items_without_product(items, products),
        items_without_seller(items, sellers),
        payments_without_order(payments, orders),
        reviews_without_order(reviews, orders),
        invalid_review_scores(reviews),
        negative_item_prices(items),
        negative_payment_values(payments),
    ]
    return _union(frames).orderBy("check_name")
