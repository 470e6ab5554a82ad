"""Ranked search of all documents for many items, by weighted term frequencies.

Only the terms of the items matter for a rank, and with them a document is a bag:
how often it holds each of these terms, and a length norm.  Documents with equal
bags score alike for every item.  So equal bags form classes, each class is scored
once, and the best classes of an item are replaced by their documents with the
smallest ids.  A group of copies costs as much as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.vector_blocks import best
from emporium.llm.words import FOLDED_CODES, blocks, find_words, word_hashes
from emporium.session import store

#: Bytes between terms: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Share of the length norm that is the same for all documents, in hundredths.
FIXED_PERCENT = 10
#: Items are searched in blocks of about so many terms; the documents are scored
#: against so many items at once.
BLOCK_TERMS = 200_000
ITEMS_AT_ONCE = 64
CLASSES_AT_ONCE = 1_024


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``terms``, the hashes of its distinct terms."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, SEPARATORS)
                ids = batch.column(0).take(pa.array(words.text + block.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(word_hashes(block, words, FOLDED_CODES).view(np.int64))], ["item_id", "term"])

    source = items.select("item_id", F.col("text").cast("string").alias("text"))
    terms = source.mapInArrow(read, source.select("item_id", F.lit(0).cast("long").alias("term")).schema)
    return terms.distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` and ``bag``: pairs of a term's place in the sorted
    ``vocabulary`` and how often the document holds it, as 32-bit integers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, SEPARATORS)
                hashes = word_hashes(block, words, FOLDED_CODES)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                keys, often = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
                text, term = np.divmod(keys, len(vocabulary))
                pairs = np.stack([term, often], 1).astype("<i4").tobytes()
                ends = 8 * np.searchsorted(text, np.arange(block.size + 1))
                bag = pa.Array.from_buffers(pa.binary(), block.size, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pairs)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.size), pa.array(np.diff(words.first)), bag], ["doc_id", "n_terms", "bag"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(count, "doc_id long, n_terms long, bag binary")


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every pair in a column of bags."""
    raw = column.to_pylist()
    pairs = np.frombuffer(b"".join(raw), "<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(raw)), [len(b) // 8 for b in raw]), pairs[:, 0], pairs[:, 1]


def document_frequencies(bagged: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of a vocabulary of that size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(unpack(batch.column(0))[1], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    found = np.zeros(size, np.int64)
    for row in bagged.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).toLocalIterator():
        found[row[0]] = row[1]
    return found


def score_classes(classes: DataFrame, items: list[np.ndarray], ids: pa.Array, weights: np.ndarray, k: int, id_type: str) -> DataFrame:
    """``item_id``, ``score`` and the class: for each task and item, the ``k``
    classes that score highest, by the smallest id of their documents where equal.

    ``items`` has the places of each item's terms in the vocabulary.  All sums are
    whole numbers below 2**53, so floating-point products are exact.
    """
    groups = [items[i : i + ITEMS_AT_ONCE] for i in range(0, len(items), ITEMS_AT_ONCE)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for group in groups:
            terms = np.unique(np.concatenate([t for t in group]))
            place = np.full(len(weights), -1)
            place[terms] = np.arange(len(terms))
            holds = np.zeros((len(terms), len(group)))
            for i, own in enumerate(group):
                holds[place[own], i] = 1
            tables.append((place, holds))
        least = np.ones(len(items), np.int64)
        kept, bags_kept = np.zeros((4, 0), np.int64), np.zeros(0, object)  # item, score, first id, norm
        for whole in batches:
            for start in range(0, whole.num_rows, CLASSES_AT_ONCE):
                batch = whole.slice(start, CLASSES_AT_ONCE)
                norm, first = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                row, term, often = unpack(batch.column(0))
                parts = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * norm[row]))
                scores = []
                for place, holds in tables:
                    dense, column = np.zeros((len(norm), len(holds))), place[term]
                    dense[row[column >= 0], column[column >= 0]] = parts[column >= 0]
                    scores.append(dense @ holds)
                scores = np.concatenate(scores, axis=1).astype(np.int64)
                c, item = np.nonzero(scores >= least)
                if not len(c):
                    continue
                texts = np.array([*batch.column(0).to_pylist(), b""], object)[:-1]
                kept = np.concatenate([kept, np.stack([item, scores[c, item], first[c], norm[c]])], axis=1)
                bags_kept = np.concatenate([bags_kept, texts[c]])
                order = np.lexsort((kept[2], -kept[1], kept[0]))
                kept, bags_kept = kept[:, order], bags_kept[order]
                begin = np.searchsorted(kept[0], np.arange(len(items) + 1))
                top = np.arange(kept.shape[1]) - begin[kept[0]] < k
                full = np.flatnonzero(np.diff(begin) >= k)
                least[full] = kept[1, begin[full] + k - 1]
                kept, bags_kept = kept[:, top], bags_kept[top]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(kept[0])), *map(pa.array, kept[1:]), pa.array(bags_kept.tolist(), pa.binary())], ["item_id", "score", "first_id", "norm", "bag"])

    return classes.select("bag", "norm", "first_id").mapInArrow(score, f"item_id {id_type}, score long, first_id long, norm long, bag binary")


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for each item of a block; ``items`` has its terms."""
    own = items.toArrow().combine_chunks()
    found = [np.array(t, np.int64).view(np.uint64) for t in own["terms"].to_pylist()]
    vocabulary = np.unique(np.concatenate(found))
    bagged = store(bags(docs, vocabulary), "bags")
    n_docs, n_terms = bagged.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = document_frequencies(bagged, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
    norm = F.expr(f"{FIXED_PERCENT} + ({100 - FIXED_PERCENT} * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    members = bagged.where("doc_id IS NOT NULL AND length(bag) > 0").select("doc_id", "bag", norm.alias("norm"))
    classes = members.groupBy("bag", "norm").agg(F.min("doc_id").alias("first_id"))
    placed = [np.searchsorted(vocabulary, t) for t in found]
    ids, id_type = own["item_id"].combine_chunks(), items.schema["item_id"].dataType.simpleString()
    scored = score_classes(classes, placed, ids, weights, k, id_type)
    chosen = store(best(scored, ["item_id"], [F.desc("score"), F.asc("first_id")], k).drop("rank", "first_id"), "classes")
    # At most k classes for each item of the block.
    first = members.join(F.broadcast(chosen.select("bag", "norm").distinct()), ["bag", "norm"], "left_semi")
    first = best(first, ["bag", "norm"], [F.asc("doc_id")], k).drop("rank")
    return best(chosen.join(first, ["bag", "norm"]), ["item_id"], [F.desc("score"), F.asc("doc_id")], k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` documents that
    score highest for each item, equal ones in order of their ids.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    taken as a-z.  Each distinct term of an item that a document holds adds to its
    score, more if few documents hold the term, if this one holds it often and if
    it is short.  Documents that score nothing are not returned, so an item may
    have fewer, and one without terms (or with a null text) has none.  Rows of
    ``items`` with one id are one item; rows of ``docs`` with one id are documents
    of their own.  Documents with a null id count as documents, but are never
    returned.
    """
    terms = store(item_terms(items), "items")
    total = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    n = max(1, -(-total // BLOCK_TERMS))
    found = docs.sparkSession.createDataFrame([], terms.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score").schema)
    for i in range(n if total else 0):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i)
        if not block.isEmpty():
            found = found.unionByName(search_block(docs, block, k).select("item_id", "rank", "doc_id", "score"))
    return found
