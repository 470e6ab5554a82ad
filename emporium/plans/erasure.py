"""Erase persons from customer records and reviews.

Orders and revenue stay as they are: each customer record remains, under its own
id in place of the person's, and so do all reviews, without their comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import run_concurrently
from emporium.sources.publish import new_run_id, publish, run_location, write_table

TABLES = ("customers", "order_reviews")


def erased_customers(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """The ids of all records of the requested ``persons``, who may be listed repeatedly."""
    return customers.join(persons.select("customer_unique_id"), "customer_unique_id", "left_semi").select("customer_id")


def erased_reviews(reviews: DataFrame, orders: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The row ids of all reviews of the orders of these customer records."""
    theirs = orders.join(customer_ids, "customer_id", "left_semi")
    return reviews.join(theirs, "order_id", "left_semi").select("review_row_id")


def without_values(rows: DataFrame, key: str, erased: DataFrame, replaced: dict[str, F.Column]) -> DataFrame:
    """All ``rows``, with the ``replaced`` values in those whose key is in ``erased``."""
    marked = rows.join(erased.withColumn("_erased", F.lit(True)), key, "left")
    return marked.select(
        *[F.when(F.col("_erased"), replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in rows.columns]
    )


class PersonTables:
    """Both tables under ``root``, as versions of which the latest is current.

    Every erasure writes and publishes both tables anew, and then removes the
    version before it, in which the persons could still be read.  Only versions
    that this object wrote are removed; those of earlier processes belong to
    whoever keeps that storage, and must be removed there.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, reviews: DataFrame):
        self.spark, self.root = spark, root
        self.version = self._write(customers, reviews)

    def _write(self, customers: DataFrame, reviews: DataFrame) -> str:
        run_id = new_run_id()
        version = run_location(self.root, run_id)
        tables = dict(zip(TABLES, (customers, reviews)))
        run_concurrently({name: lambda name=name: write_table(tables[name], version, name) for name in TABLES})
        publish(self.spark, self.root, run_id, "persons")
        return version

    def _remove(self, version: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(version)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version}/{table}.parquet")

    def erase(self, orders: DataFrame, persons: DataFrame) -> DataFrame:
        """Erase ``persons`` (``customer_unique_id``); ``table_name`` and ``row_id``
        of every erased row."""
        customers, reviews = map(self.read, TABLES)
        # The list is stored first: it can't be worked out once the values are gone.
        found = f"{self.root}/erased/{new_run_id()}"
        write_table(erased_customers(customers, persons), found, "customers")
        customer_ids = self.spark.read.parquet(f"{found}/customers.parquet")
        write_table(erased_reviews(reviews, orders, customer_ids), found, "order_reviews")
        review_ids = self.spark.read.parquet(f"{found}/order_reviews.parquet")

        nothing = F.lit(None)
        before, self.version = self.version, self._write(
            without_values(customers, "customer_id", customer_ids, {
                "customer_unique_id": F.col("customer_id"), "customer_zip_code_prefix": nothing, "customer_city": nothing}),
            without_values(reviews, "review_row_id", review_ids, {
                "review_comment_title": nothing, "review_comment_message": nothing}),
        )
        self._remove(before)
        return customer_ids.select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("row_id")).unionByName(
            review_ids.select(F.lit("order_reviews").alias("table_name"), F.col("review_row_id").cast("string").alias("row_id"))
        )
