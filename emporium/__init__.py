"""Marketplace analytics on Spark.

Loads the nine raw marketplace tables (customers, orders, items, payments,
reviews, products, sellers, geolocation, category translation), cleans them
into staging and intermediate models, builds a star schema with daily-sales,
customer and category reports, and checks every layer with data-quality
tests.  Every step is a DataFrame function, so Catalyst plans the whole
chain as one query and the work scales with the cluster.
"""

__all__ = ["schemas"]
