"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its five-word shingles.  Equal sets are grouped first
and go on as one.  Each remaining document enters several trees, and each tree
sorts all documents by its own run of MinHash values.  Documents that share the
first values of a tree lie in one region, where those with the longest common
prefix are neighbours; so in a crowded region candidates agree to a greater
depth than in a sparse one, and no region is ever compared as a whole.  A
sketch of each set discards hopeless candidates, and the rest are decided on their
full shingle sets.  For that, candidates are gathered in blocks by the component of
one side, so a text travels once for each block that it is compared with, however
many of its documents are candidates.

The search runs three times.  The first two passes link each document to its
next similar neighbour, which joins large groups of copies into few components;
the last searches all trees for any links between different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import BASE, FOLDED_CODES, Block, blocks, find_words, scramble, window_hashes, word_hashes
from emporium.operators.graph import connected_components
from emporium.session import store

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 24
#: Each tree starts so many values further on, and sorts by so many: where many
#: documents share the first values, the later ones tell the nearest apart.
DEPTH, LENGTH = 5, 10
#: Documents with so many equal first values in a tree are in one region.
REGION_DEPTH = 2
#: A set's shingles fall into so many bins by hash, and its sketch has two bits for
#: each: 0 for an empty bin, else one of three values of the bin's least hash.
BINS = 512
#: In each tree a document meets so many neighbours on either side.  A pair at
#: the least similarity shares a region in 13 of 24 trees on average, so it is
#: lost only if the region is more crowded than this in all of them.
NEIGHBOURS = 64
#: Estimated similarity from which a pair is compared: five standard errors
#: below the least similarity for long texts, more for others.
LEAST_ESTIMATE = 0.625
#: Members of a large component that are compared as one block, on average.
BLOCK_MEMBERS = 256
#: Trees, least estimate, and whether documents only meet their next similar
#: neighbour in another component.
PASSES = [(6, 0.8, True), (TREES // 2, LEAST_ESTIMATE, True), (TREES, LEAST_ESTIMATE, False)]

MULTIPLIERS = (scramble(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * BASE) | np.uint64(1)).astype(np.uint32)


def sketch(shingles: np.ndarray) -> bytes:
    """The sketch of a set, given as sorted hashes."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    codes = np.zeros(BINS, np.uint8)
    codes[bins[least]] = shingles[least] % np.uint64(3) + np.uint64(1)
    return (codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6).tobytes()


def sketch_weights(similarity: float) -> np.ndarray:
    """For each two bytes of two sketches a weight; the weights of all bytes add up
    to 0 or more if the estimated similarity is that or more.

    Of the bins filled on both sides, those with the same least shingle always agree
    and the others in a third of cases.  So with m bins that agree, b filled in both
    and u filled in either, the similarity is about (3m - b) / 2u."""
    codes = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
    x, y = codes[:, None], codes[None, :]
    both, either = (x > 0) & (y > 0), (x > 0) | (y > 0)
    return (3.0 * (both & (x == y)) - both - 2 * similarity * either).sum(2).astype(np.float32).ravel()


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z, a text
    of fewer than five words is one shingle, and one without words has none."""
    words = find_words(block)
    hashes = word_hashes(block, words, FOLDED_CODES)
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(shingles[a : b - SHINGLE_WORDS + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function, as 16 bits."""
    low = shingles.astype(np.uint32)
    least = np.full(len(MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 2048):
        np.minimum(least, (low[k : k + 2048, None] * MULTIPLIERS).min(0), out=least)
    return (scramble(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (a digest of the whole set, null if
    it is empty), ``values`` (the trees' values) and ``sketch``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                for s in shingle_sets(block):
                    if not len(s):
                        rows.append((0, None, None, None))
                        continue
                    same = np.array([s.sum(), np.bitwise_xor.reduce(scramble(s)), len(s)], np.uint64).tobytes()
                    rows.append((len(s), same, min_hashes(s).astype(">u2").tobytes(), sketch(s)))
            made = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(made[0], pa.int64()), *[pa.array(c, pa.binary()) for c in made[1:]]],
                ["doc_id", "n_shingles", "same", "values", "sketch"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    empty = F.lit(None).cast("binary")
    schema = source.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), empty.alias("same"), empty.alias("values"), empty.alias("sketch")).schema
    return source.mapInArrow(sign, schema)


def neighbour_pairs(forest: DataFrame, least: float, next_only: bool) -> DataFrame:
    """Neighbours in the trees' sorted orders that differ in ``label`` and whose
    estimated similarity is ``least`` or more; with ``next_only``, just the next
    such neighbour of each document.

    Each row has a document and its ``partners`` in one block of a component that is
    as large as its own or larger, with the component's label, ``home``.  A large
    component is cut into blocks, and so are the documents that meet it."""
    weights = sketch_weights(least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            region = np.array([(t << 32) | int.from_bytes(v[: 2 * REGION_DEPTH], "big") for t, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            rows = [region, *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4)),
                    np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8).reshape(batch.num_rows, -1)]
            old = len(tail[0]) if tail else 0
            region, ids, labels, sizes, sketches = rows = [np.concatenate(x) for x in zip(tail, rows)] if tail else rows
            at, pairs = np.arange(len(region)), []
            for step in range(1, NEIGHBOURS + 1):
                at = at[at + step < len(region)]
                at = at[region[at] == region[at + step]]
                if not len(at):
                    break
                asked = at[(at + step >= old) & (labels[at] != labels[at + step])]
                hits = [asked[:0]]
                for k in range(0, len(asked), 10_000):
                    i = asked[k : k + 10_000]
                    both = sketches[i].astype(np.uint16) << 8 | sketches[i + step]
                    hits.append(i[weights[both].sum(1) >= 0])
                hit = np.concatenate(hits)
                pairs.append((hit, hit + step))
                if next_only:
                    at = np.setdiff1d(at, hit, assume_unique=True)
            if pairs:
                yield group_partners(*(np.concatenate(x) for x in zip(*pairs)), ids, labels, sizes)
            tail = [x[-NEIGHBOURS:] for x in rows]

    ordered = forest.repartitionByRange("tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")
    ordered = ordered.select("tree", "prefix", "doc_id", "label", "size", "sketch")
    return ordered.mapInArrow(scan, "home long, block_a long, block_b long, doc_id long, partners array<long>")


def group_partners(first: np.ndarray, last: np.ndarray, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """The pairs of rows ``first`` and ``last``, by document and block."""
    larger = (sizes[first] > sizes[last]) | ((sizes[first] == sizes[last]) & (labels[first] > labels[last]))
    a, b = np.where(larger, last, first), np.where(larger, first, last)
    n = (-(-sizes[b] // BLOCK_MEMBERS)).astype(np.uint64)
    block_a, block_b = ((scramble(ids[x].astype(np.uint64)) % n).astype(np.int64) for x in (a, b))
    order = np.lexsort((block_b, labels[b], ids[a]))
    columns = [c[order] for c in (labels[b], block_a, block_b, ids[a])]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    start = np.flatnonzero(new)
    partners = pa.ListArray.from_arrays(pa.array(np.r_[start, len(order)].astype(np.int32)), pa.array(ids[b][order]))
    return pa.RecordBatch.from_arrays([*(pa.array(c[start]) for c in columns), partners], ["home", "block_a", "block_b", "doc_id", "partners"])


def confirm_links(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    key = ["home", "block_a", "block_b"]
    together = F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners")
    asked = store(candidates.groupBy(*key, "doc_id").agg(together), "candidates")
    members = asked.groupBy(*key).agg(together).select(*key, F.explode("partners").alias("doc_id"), F.lit(None).cast("array<long>").alias("partners"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Candidates grow with the documents, so they are never broadcast.
    rows = members.unionByName(asked).join(texts.hint("merge"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block starts with its members; the documents after them name those
        that they are to be compared with."""
        current, sets = None, {}
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                batch, found = whole.slice(k, 200), []
                own = (s for block in blocks(batch.column(5)) for s in shingle_sets(block))
                keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
                for at, doc, partners, x in zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist(), own):
                    if at != current:
                        current, sets = at, {}
                    if partners is None:
                        sets.setdefault(doc, []).append(x)
                        continue
                    for other in partners:
                        for y in sets[other]:
                            both = np.sort(np.concatenate([x, y]))
                            common = int((both[1:] == both[:-1]).sum())
                            if 100 * common >= SIMILARITY_PERCENT * (len(both) - common):
                                found.append((doc, other))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    ordered = rows.repartition(*key).sortWithinPartitions(*key, F.col("partners").isNotNull())
    return ordered.select(*key, "doc_id", "partners", "text").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    smallest id that it reaches over links between similar documents.

    Documents without words (or with a null text) are linked with nothing.  Ids
    are integers; rows that share one are one document with several texts, and
    a document with a null id has a null component.
    """
    signed = store(sign_documents(docs), "signatures")
    first = signed.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    signed = signed.join(first, "same", "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    members = store(signed.select("doc_id", "n_shingles", "first_id", "values", "sketch"), "members")
    single = members.where("doc_id = first_id AND n_shingles > 0")
    values = F.concat("values", "values")
    prefixes = [F.struct(F.lit(t).alias("tree"), F.substring(values, 1 + 2 * DEPTH * t, 2 * LENGTH).alias("prefix")) for t in range(TREES)]

    def forest(rows: DataFrame, trees: int) -> DataFrame:
        at = rows.withColumn("at", F.explode(F.array(*prefixes[:trees])))
        return at.select(F.col("at.tree").alias("tree"), F.col("at.prefix").alias("prefix"), F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("long").alias("label"), "size", "sketch")

    links, labelled = None, single.withColumn("label", F.col("doc_id")).withColumn("size", F.lit(1).cast("long"))
    for trees, estimate, next_only in PASSES:
        found = store(confirm_links(neighbour_pairs(forest(labelled, trees), estimate, next_only), docs), "links")
        links = found if links is None else links.unionByName(found)
        if (trees, estimate, next_only) != PASSES[-1]:
            labels = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
            labels = labels.join(labels.groupBy("label").agg(F.count("*").alias("size")), "label")
            labelled = single.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")).withColumn("size", F.coalesce("size", F.lit(1)))
    shared = members.where("doc_id != first_id").join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    found = connected_components(links.unionByName(shared.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return (
        members.join(found.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those similar to one with a smaller
    id; documents with a null id stay."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
