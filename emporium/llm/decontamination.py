"""Benchmark decontamination: find test passages inside training documents.

Both sides are folded to lower-case words.  The benchmark's windows of 13
consecutive words form a hash set that is broadcast; every position of every
document is looked up in it, and a hit counts only if a second hash of the
window agrees.  All of it is built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import store

WINDOW_WORDS = 13
#: Windows that are broadcast at once, about 200 MB; a larger benchmark is
#: handled in several passes.
BROADCAST_WINDOWS = 4_000_000

#: A document is contaminated if hit words times this reach its words.
CONTAMINATED_FROM = 20

SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def folded_words(text: Column) -> Column:
    """Runs of ASCII letters (A-Z as a-z), digits and all non-ASCII characters."""
    folded = F.translate(text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), " "), "")


def with_words(rows: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words`` and ``fours``, a hash of the four words from
    each word on."""
    rows = rows.withColumn("words", folded_words(F.col("text").cast("string"))).withColumn("n_words", F.size("words"))
    four = lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, 4)])
    return rows.withColumn("fours", F.transform("words", four))


def window_hashes(size: int) -> Column:
    """For each word the hash of the ``size`` words from it on.  The size is part
    of the hash, so a window cut short by the end of a text equals none."""
    whole, rest = divmod(size, 4)

    def window(first: Column, i: Column) -> Column:
        parts = [F.get("fours", i + 4 * k) for k in range(whole)]
        return F.xxhash64(F.lit(size), *parts, *[F.get("words", i + 4 * whole + k) for k in range(rest)])

    return F.transform("fours", window)


def check_hashes(size: int) -> Column:
    """For each word a second hash, of words that a window of ``size`` words from it
    on contains."""
    if size >= 4:
        return F.col("fours")
    few = lambda w, i: F.hash(w, *[F.get("words", i + k) for k in range(1, size)]).cast("long")
    return F.transform("words", few)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window``, ``check``, ``size`` and ``item_id`` of every window; an item
    with fewer than 13 words is one window, and one without words has none."""
    items = with_words(benchmark.select("item_id", "text")).where("n_words > 0").withColumn("size", F.least("n_words", F.lit(WINDOW_WORDS)))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # 13 at most
    parts = [
        items.where(F.col("size") == n)
        .select("item_id", "size", "n_words", check_hashes(n).alias("checks"), F.posexplode(window_hashes(n)).alias("at", "window"))
        .where(F.col("at") <= F.col("n_words") - n)
        .select("item_id", "size", "window", F.get("checks", F.col("at")).alias("check"))
        for n in sorted(sizes)
    ]
    if not parts:
        return items.select("item_id", "size", F.lit(0).cast("long").alias("window"), F.lit(0).cast("long").alias("check")).limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: ``n_words``, ``n_hit`` (words inside any occurrence of
    a benchmark window), ``items`` (sorted ids, as strings, of the items with
    occurring windows) and ``contaminated`` (a twentieth of the words or more).

    A null text has no words.  Rows that share a ``doc_id`` give one row.  Items
    with a null id hit words but are not listed.
    """
    windows = store(benchmark_windows(benchmark), "benchmark-windows")
    known = windows.select("window", "check", "size").distinct()
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect()) or [WINDOW_WORDS]
    passes = max(1, -(-known.count() // BROADCAST_WINDOWS))
    texts = (
        with_words(docs.select("doc_id", "text"))
        .withColumn("windows", F.concat(*[window_hashes(n) for n in sizes]))
        .select("doc_id", "n_words", F.arrays_zip("windows", F.concat(*[check_hashes(n) for n in sizes]).alias("checks")).alias("windows"))
    )
    places = texts.select("doc_id", "n_words", F.posexplode_outer("windows").alias("place", "w")).select(
        "doc_id", "n_words", "place", F.col("w.windows").alias("window"), F.col("w.checks").alias("check")
    )
    found = None
    for k in range(passes):
        own = known.where(F.pmod("window", F.lit(passes)) == k)
        # The first place of each document stays, so that none is lost.
        hits = places.join(F.broadcast(own), ["window", "check"], "left").where("size IS NOT NULL OR coalesce(place, 0) = 0")
        found = hits if found is None else found.unionByName(hits)
    found = store(found, "benchmark-hits")

    span = F.when(F.col("size").isNotNull(), F.struct((F.col("place") % F.col("n_words")).alias("at"), (F.col("place") % F.col("n_words") + F.col("size")).alias("end")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = lambda sofar, s: F.struct(
        (sofar["n"] + F.greatest(s["end"] - F.greatest(s["at"], sofar["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], sofar["end"]).alias("end")
    )
    by_doc = found.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"))
    items = (
        found.where("size IS NOT NULL").select(F.col("doc_id").alias("hit_id"), "window", "check", "size").distinct()
        .join(windows, ["window", "check", "size"])
        .groupBy("hit_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    n_hit = F.aggregate("spans", start, covered)["n"].cast("long")
    return (
        by_doc.join(items, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_FROM * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that are not contaminated.  Rows that share an id,
    or have none, are judged by their own texts."""
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"])).alias("doc_id")
    bad = benchmark_overlap(docs.select(key, "text"), benchmark).where("contaminated").select(F.col("doc_id").alias("bad"))
    return docs.join(bad, key.eqNullSafe(bad["bad"]), "left_anti")
