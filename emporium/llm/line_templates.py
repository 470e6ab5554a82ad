"""Line deduplication by a tree of line templates.

Every line is sorted into a tree of fixed depth: by its number of tokens, then
by its leading tokens, then by the parts of it that stay constant.  Tokens with
digits are variable, and beyond those a template leaves one quarter of the line
open, so lines that differ in one field meet in one template.  A template that
recurs across unrelated documents is boilerplate or a copied passage: its lines
are dropped everywhere but in the document with the smallest id, so no text is
lost altogether.

Copies of one document repeat its lines too, but that is no boilerplate.  A
document counts as copied if less than a seventh of it is its own, for two such
documents share three quarters of their text.  Each of n copies counts as one
nth of a source, so a group of copies counts once, however large it is, and a
page with text of its own counts fully, however many lines it shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import store

#: Tokens that lead to a leaf after the token count.
LEADING_TOKENS = 2
#: Shorter lines are only compared as a whole.
OPEN_FROM_TOKENS = 12
#: Sources in which a long line's template recurs before it is dropped.  Short
#: lines may agree by chance and need more; shorter ones than MIN_TOKENS stay.
LONG_LINE_TOKENS = 20
LONG_LINE_SOURCES = 3
SHORT_LINE_SOURCES = 50
MIN_TOKENS = 3
#: A document with a smaller share of text of its own is a copy.
OWN_SHARE = 1 / 7


def with_template_keys(lines: DataFrame) -> DataFrame:
    """Add ``size``, the number of tokens of ``line``, and ``keys``, the hashes of
    its templates: the whole line, and the line without each of its quarters.
    Lines of too few tokens have no keys."""
    digits = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"[^\s0-9]*+[0-9]\S*+", "<*>")).otherwise(F.col("line"))
    kept = [c for c in lines.columns if c != "line"]
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    sized = lines.select(*kept, digits.alias("line")).select("*", (spaces + 1).alias("size"))
    # The parts are cut out of the line as text, which spares an array of tokens.
    first = lambda text, n: F.call_function("substring_index", text, F.lit(" "), n)
    quarter = F.ceil(F.col("size") / 4).cast("int")
    halves = sized.select(
        *kept, "size", "line", quarter.alias("quarter"),
        first(F.col("line"), 2 * quarter).alias("left"), first(F.col("line"), 2 * quarter - F.col("size")).alias("right"),
    )
    parts = [first(F.col("left"), F.col("quarter")), first(F.col("left"), -F.col("quarter")),
             first(F.col("right"), F.col("quarter")), first(F.col("right"), 3 * F.col("quarter") - F.col("size"))]
    # A template's key is the exclusive or of its parts' hashes, each with its place.
    hashed = halves.select(
        *kept, "size", F.xxhash64("size", "line").alias("whole"), F.xxhash64("size", F.substring_index("left", " ", LEADING_TOKENS)).alias("lead"),
        *[F.xxhash64(p, F.lit(k)).alias(f"part{k}") for k, p in enumerate(parts)],
    )
    without = [reduce(Column.bitwiseXOR, [F.col(f"part{i}") for i in range(4) if i != k], F.col("lead")) for k in range(4)]
    keys = F.when(F.col("size") >= OPEN_FROM_TOKENS, F.array("whole", *without)).when(F.col("size") >= MIN_TOKENS, F.array("whole"))
    return hashed.select(*kept, "size", keys.alias("keys"))


def copied_documents(parsed: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc_id`` of copied documents, and ``surplus``, what each of them counts
    less than one source.  Its copies are as many as the documents that have the
    rarest seventh of its shared text."""
    lines = shared.groupBy("doc_id", "at").agg(F.max("size").alias("size"), F.max("documents").alias("documents"))
    common = lines.groupBy("doc_id").agg(F.sum("size").alias("common"), F.percentile("documents", F.lit(OWN_SHARE), F.col("size")).alias("copies"))
    whole = parsed.where("keys IS NOT NULL").groupBy("doc_id").agg(F.sum("size").alias("tokens"))
    return common.join(whole, "doc_id").where(F.col("tokens") - F.col("common") < OWN_SHARE * F.col("tokens")).select("doc_id", (1 - 1 / F.col("copies")).alias("surplus"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``, the sorted positions of the lines to drop, of
    every document that has some."""
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.split(F.col("text").cast("string"), "\n").alias("lines"))
    parsed = store(with_template_keys(texts.select("doc_id", F.posexplode_outer("lines").alias("at", "line"))), "line-templates")
    keyed = parsed.withColumn("key", F.explode("keys"))
    # Two steps, so that one template with a third of all lines is spread out.
    templates = (
        keyed.groupBy("key", "doc_id").agg(F.max("size").alias("size"))
        .groupBy("key").agg(F.count("*").alias("documents"), F.max("size").alias("size"), F.min("doc_id").alias("first_id"))
        .where("documents > 1")
    )
    shared = store(keyed.select("doc_id", "at", "key").join(templates, "key"), "shared-lines")
    needed = F.when(F.col("size") >= LONG_LINE_TOKENS, LONG_LINE_SOURCES).otherwise(SHORT_LINE_SOURCES)
    frequent = shared.where(F.col("documents") >= needed)
    surplus = (
        frequent.select("key", "doc_id").distinct().join(copied_documents(parsed, shared), "doc_id")
        .groupBy("key").agg(F.round(F.sum("surplus"), 3).alias("surplus"))
    )
    return (
        frequent.join(surplus, "key", "left").where(F.col("documents") - F.coalesce("surplus", F.lit(0)) >= needed)
        .where("NOT doc_id <=> first_id").groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents with recurring lines cut out of ``text``; all rows and other
    columns stay, and ``n_dropped`` counts the lines.

    A null text stays null.  Of rows that share a ``doc_id`` each loses the lines
    at the positions found for any of them.
    """
    found = recurring_lines(docs).withColumnRenamed("doc_id", "__id")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
        .withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)))
        .drop("__id", "dropped")
    )
