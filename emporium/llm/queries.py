"""Corpus jobs over a folder of tables: each takes the session and the folder.

Every job applies one operator with production settings to a whole table and
derives compact columns (counts and digests) from the operator's output.
"""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    backoff, bpe, conversations, decontamination, lexical_search, line_templates, near_duplicates, neighbours, quality, token_shards, toxicity, warc,
)
from emporium.session import scratch_location


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    return bpe.map_encoded(
        read_table(spark, location, "documents"),
        {
            "n_tokens": ("long", lambda codec, ids: len(ids)),
            "ids_sha256": ("string", lambda codec, ids: sha256_hex(" ".join(map(str, ids)))),
            "decoded_sha256": ("string", lambda codec, ids: sha256_hex(codec.decode(ids))),
        },
    )


def token_shard_contents(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token shards, read the files back, and return
    where each document's ids start, how many there are and their checksum."""
    folder = scratch_location(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, location, "documents"), folder)
    return token_shards.scan_token_shards(spark, folder, {"ids_crc32": ("long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))})


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document.  A third of the documents, by a checksum of
    their id, is held out: the model never sees their labels."""
    docs = read_table(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_on_tables(docs, read_table(spark, location, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of similar documents that each document belongs to; the one
    with the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, from how
    many items, with a digest of the items' ids."""
    found = decontamination.benchmark_overlap(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def documents_without_templates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, location, "documents")).select("doc_id", "n_dropped", "text")


def maximal_conversations(spark: SparkSession, location: str) -> DataFrame:
    """All logged conversations that no longer one continues, as chat text."""
    return conversations.format_conversations(read_table(spark, location, "conversations"))


def warc_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's
    record says of its payload."""
    folder = scratch_location(spark, "archives")
    warc.write_archives(read_table(spark, location, "pages"), folder)
    page = lambda c: F.try_to_number(F.regexp_replace(c, "^urn:page:", ""), F.lit("S9999999999999999999")).cast("long")
    return warc.read_archives(spark, folder, payloads=False).where("record_type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url"
    )


def quality_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts and verdicts of every document; documents labelled as good
    are the trusted ones."""
    docs = read_table(spark, location, "documents")
    trusted = read_table(spark, location, "labels").where("quality = 1")
    return quality.score_quality(docs, quality.fit_ratio(docs, trusted))


def backoff_scores(spark: SparkSession, location: str) -> DataFrame:
    """How predictable each document is to a language model of the corpus."""
    return backoff.backoff_scores(read_table(spark, location, "documents"))


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by its terms."""
    return lexical_search.search(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)
