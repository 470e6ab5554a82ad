"""Connected components, and the person-seller network of purchases.

Components are found by alternating star steps: every node first hands its
larger neighbours to its smallest neighbour, then its smaller ones.  Each round
at least halves long chains, so the number of rounds grows with the logarithm
of the longest path and needs no limit.  A round is two grouped minima
(combined inside tasks) with joins that adaptive execution splits where a node
is hot.  Every round is stored in the cluster's checkpoint folder, which cuts
lineage and survives lost executors; a round of few links makes few files, however
many partitions its shuffles have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import store

#: Links that a round stores in one file, about, once every core has a file to write.
LINKS_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for both ends of every edge, given as the first two
    columns of ``edges``; the component is its smallest node.

    Edges with a null end are ignored; a node linked only to itself is a
    component of its own.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = store(edges.where(a.isNotNull() & b.isNotNull()).select(a.alias("a"), b.alias("b")).distinct(), "edges")
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    # A round never adds links, so this many files do for all of them.
    files = max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // LINKS_PER_FILE))
    before = None
    while True:
        links = store(_small_star(_large_star(links)).coalesce(files), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("low", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("node", F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("node").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(smallest, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return others.unionByName(smallest.withColumnRenamed("least", "low")).distinct()


def purchase_edges(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs linked by an item of any status whose
    order and customer record exist."""
    o = orders.select("order_id", "customer_id")
    c = customers.select("customer_id", "customer_unique_id")
    return (
        items.where(F.col("seller_id").isNotNull())
        .join(o, "order_id", "inner")
        .join(c, "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull())
        .select(F.col("customer_unique_id").alias("person"), F.col("seller_id").alias("seller"))
        .distinct()
    )


def customer_seller_components(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``(node_type, node_id, component_id)`` of every person and seller; the
    component id is the smallest seller id of the component."""
    # Sellers sort before persons, so the smallest node is always a seller.
    seller, person = F.concat(F.lit("0"), "seller"), F.concat(F.lit("1"), "person")
    found = connected_components(purchase_edges(items, orders, customers).select(seller, person))
    return found.select(
        F.when(F.col("node").startswith("0"), "seller").otherwise("person").alias("node_type"),
        F.substring("node", 2, 1 << 30).alias("node_id"),
        F.substring("component", 2, 1 << 30).alias("component_id"),
    )
