"""The 23 marketplace models as one lazily built set.

Nothing here runs a Spark job: each property composes a DataFrame, and
Catalyst plans whatever is finally written or collected as one query, so a
report pulls in exactly the joins and columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import intermediate as I
from emporium.operators import marts as M
from emporium.operators import staging as S
from emporium.sources import read_sources

STAGING = (
    "stg_customers",
    "stg_geolocation",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_products",
    "stg_product_category_translation",
    "stg_sellers",
)
INTERMEDIATE = (
    "int_products_enriched",
    "int_order_items_enriched",
    "int_order_items_aggregated",
    "int_order_payments_aggregated",
    "int_order_reviews_aggregated",
    "int_orders_enriched",
)
DIMENSIONS_AND_FACTS = ("dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items")
REPORTS = ("mart_daily_sales", "mart_customer_summary", "mart_product_category_performance")
MARTS = DIMENSIONS_AND_FACTS + REPORTS
ALL_MODELS = STAGING + INTERMEDIATE + MARTS


class ModelSet:
    """Every model, built on demand from the nine raw tables.

    ``overrides`` replaces a model by an already materialised DataFrame (for
    example the written facts), so the models downstream read that instead.
    """

    def __init__(self, raw: dict[str, DataFrame], overrides: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._overrides = dict(overrides or {})

    @classmethod
    def from_location(cls, spark: SparkSession, location: str) -> "ModelSet":
        return cls(read_sources(spark, location))

    def model(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return getattr(self, name)

    def with_overrides(self, overrides: dict[str, DataFrame]) -> "ModelSet":
        return ModelSet(self.raw, {**self._overrides, **overrides})

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw["customers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return S.stg_geolocation(self.raw["geolocation"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw["market_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return S.stg_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return S.stg_order_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw["products"])

    @cached_property
    def stg_product_category_translation(self) -> DataFrame:
        return S.stg_product_category_translation(self.raw["category_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return S.stg_sellers(self.raw["sellers"])

    # intermediate
    @cached_property
    def int_products_enriched(self) -> DataFrame:
        return I.int_products_enriched(self.model("stg_products"), self.model("stg_product_category_translation"))

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return I.int_order_items_enriched(
            self.model("stg_order_items"),
            self.model("stg_orders"),
            self.model("stg_customers"),
            self.model("int_products_enriched"),
            self.model("stg_sellers"),
        )

    @cached_property
    def int_order_items_aggregated(self) -> DataFrame:
        # The rollup needs the enriched items' rows, not their looked-up
        # columns.  Orders, customers and sellers are unique on their keys
        # (enforced when sources are loaded), so only the product lookup can
        # multiply items; joining just that keeps the rollup to one shuffle.
        if "int_order_items_enriched" in self._overrides:
            return I.int_order_items_aggregated(self.model("int_order_items_enriched"))
        return I.int_order_items_aggregated(
            I.items_with_product_rows(self.model("stg_order_items"), self.model("int_products_enriched"))
        )

    @cached_property
    def int_order_payments_aggregated(self) -> DataFrame:
        return I.int_order_payments_aggregated(self.model("stg_order_payments"))

    @cached_property
    def int_order_reviews_aggregated(self) -> DataFrame:
        return I.int_order_reviews_aggregated(self.model("stg_order_reviews"))

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return I.int_orders_enriched(
            self.model("stg_orders"),
            self.model("stg_customers"),
            self.model("int_order_items_aggregated"),
            self.model("int_order_payments_aggregated"),
            self.model("int_order_reviews_aggregated"),
        )

    # marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(self.model("stg_customers"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.model("int_products_enriched"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return M.dim_sellers(self.model("stg_sellers"))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return M.fct_orders(self.model("int_orders_enriched"))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return M.fct_order_items(self.model("int_order_items_enriched"))

    @cached_property
    def mart_daily_sales(self) -> DataFrame:
        return M.mart_daily_sales(self.model("fct_orders"))

    @cached_property
    def mart_customer_summary(self) -> DataFrame:
        return M.mart_customer_summary(self.model("fct_orders"))

    @cached_property
    def mart_product_category_performance(self) -> DataFrame:
        return M.mart_product_category_performance(self.model("fct_order_items"), self.model("dim_products"))

    def tested(self) -> "ModelSet":
        """The models as the data tests read them, once the marts are written: a
        dimension or fact has the rows of the model it is made from and all of its
        tested columns, so it stands in for that model."""
        marts = {
            "stg_customers": "dim_customers",
            "stg_sellers": "dim_sellers",
            "int_products_enriched": "dim_products",
            "int_orders_enriched": "fct_orders",
            "int_order_items_enriched": "fct_order_items",
        }
        return self.with_overrides({model: self._overrides[mart] for model, mart in marts.items()})

    def register_views(self, names: tuple[str, ...] = STAGING + INTERMEDIATE) -> None:
        """Expose models to SQL as temporary views, without storing them."""
        for name in names:
            self.model(name).createOrReplaceTempView(name)
