"""Language-model scores by stupid backoff.

A word after another scores c(both) / c(first) if the corpus has the pair at
least twice, and 0.4 * c(word) / N otherwise.  The counts come to the texts: texts
are dealt into groups of about the same size, and a group asks once for each
pair and rare word in it, however many of its texts have it.  The questions are
partitioned by hash; each partition adds up what the groups have of its pairs and
words, and answers every group in the order in which it asked.  The group then
scores its texts.  As groups do not grow with the corpus, questions and answers
grow as the text does.

The counts of frequent words, which are few at any corpus size, go to every task,
so nobody asks for them.  So do those of pairs that may make up more than
HOT_SHARE of the corpus, which a small table names in which pairs share entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import FOLDED_CODES, Words, blocks, find_words, window_hashes, windows_within, word_hashes
from emporium.session import store

BACKOFF = np.log(0.4)
#: Entries of the table that names hot pairs.
ENTRIES = 1 << 19
#: Words whose counts go to every task, at most.
FREQUENT_WORDS = 1 << 20
CHUNKS = 32
#: Text in a group, on average.
GROUP_BYTES = 8 << 20
#: Groups for each core, at least, so that small corpora are shared out as well.
GROUPS_PER_CORE = 4
HOT_SHARE = 1e-4
#: Pairs that occur less often are no burden for a partition.
HOT_COUNT = 10_000
LEAST_COUNT = 2
#: Pairs of the corpus for which a partition answers, on average.
PAIRS_PER_PART = 2_000_000


def count_entries(texts: DataFrame) -> np.ndarray:
    """The corpus counts of pairs, by table entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTRIES, np.int64)
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block)
                hashes = word_hashes(block, words, FOLDED_CODES)
                pairs = window_hashes(hashes, 2)[windows_within(words, 2)]
                np.add.at(total, (pairs % np.uint64(ENTRIES)).astype(np.int64), 1)
        parts = total.reshape(CHUNKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_py(), np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(CHUNKS, "chunk").mapInArrow(add, schema).collect()
    total = np.zeros((CHUNKS, ENTRIES // CHUNKS), np.int64)
    for r in rows:
        total[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    return total.ravel()


def count_exactly(texts: DataFrame, named: np.ndarray) -> DataFrame:
    """``hash`` and ``n`` of every word, and, where ``is_pair``, of the pairs in
    the ``named`` table entries."""
    shipped = texts.sparkSession.sparkContext.broadcast(named)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered = ([], [])
            for block in blocks(batch.column(1)):
                words = find_words(block)
                hashes = word_hashes(block, words, FOLDED_CODES)
                pairs = window_hashes(hashes, 2)[windows_within(words, 2)]
                gathered[0].append(hashes)
                gathered[1].append(pairs[shipped.value[(pairs % np.uint64(ENTRIES)).astype(np.int64)]])
            for is_pair, found in enumerate(gathered):
                if found:
                    values, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), is_pair, bool)), pa.array(values.view(np.int64)), pa.array(counts)], ["is_pair", "hash", "n"])

    return texts.mapInArrow(count, "is_pair boolean, hash long, n long").groupBy("is_pair", "hash").agg(F.sum("n").alias("n"))


def rare_count(words: DataFrame, total: int) -> int:
    """The least count that at most FREQUENT_WORDS words exceed."""
    limit = total // FREQUENT_WORDS  # so few words exceed this in any corpus
    sizes = dict(words.where(F.col("n") <= limit + 1).groupBy("n").count().collect())
    room = FREQUENT_WORDS - words.where(F.col("n") > limit + 1).count()
    for n in range(limit + 1, 0, -1):
        room -= sizes.get(n, 0)
        if room < 0:
            return n
    return 0


def collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes, and their counts."""
    table = counts.select("hash", "n").toArrow()
    hashes, n = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def find_counts(hashes: np.ndarray, *tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The count of each hash in the first table that has it, else zero."""
    order = np.argsort(hashes)  # large tables are searched much faster in order
    counts = np.zeros(len(hashes), np.int64)
    for known, n in tables:
        left = order[counts[order] == 0]
        if len(known) and len(left):
            wanted = hashes[left]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            counts[left] = np.where(known[at] == wanted, n[at], 0)
    return counts


def hashed_blocks(texts: pa.ChunkedArray) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block its words, their hashes, the words that have a next one in
    their text, and the hashes of these pairs."""
    for chunk in texts.chunks:
        for block in blocks(chunk):
            words = find_words(block)
            hashes = word_hashes(block, words, FOLDED_CODES)
            at = windows_within(words, 2)
            yield words, hashes, at, window_hashes(hashes, 2)[at]


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean logarithm of the words'
    backoff scores; the first word of a text has only its own frequency.

    A text without words, or a null text, has a null score.  Rows that share a
    ``doc_id`` are scored together; null ids are taken as one document.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    entries = count_entries(texts)
    n_pairs = int(entries.sum())
    parts = max(1, -(-n_pairs // PAIRS_PER_PART))
    least_hot = max(HOT_COUNT, int(HOT_SHARE * n_pairs))
    counts = store(count_exactly(texts, entries > least_hot), "word-counts")
    words = counts.where("NOT is_pair")
    total = words.agg(F.sum("n")).first()[0] or 1
    frequent_words = collect_counts(words.where(F.col("n") > rare_count(words, total)))
    shipped = context.broadcast((frequent_words, collect_counts(counts.where("is_pair").where(F.col("n") > least_hot))))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(GROUPS_PER_CORE * context.defaultParallelism, -(-n_bytes // GROUP_BYTES))
    grouped = texts.withColumn("text_group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))).groupBy("text_group")

    def find_unknown(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of the words and pairs whose counts a group has to
        ask for, and how often it has each."""
        frequent, hot = shipped.value
        found = [np.zeros(0, np.uint64)]
        for _, hashes, _, pairs in hashed_blocks(column):
            found += [hashes[find_counts(hashes, frequent) == 0], pairs]
        hashes, n = np.unique(np.concatenate(found), return_counts=True)
        is_unknown = find_counts(hashes, hot) == 0
        return hashes[is_unknown], n[is_unknown]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """A group's hashes and counts, cut into the ranges of the partitions."""
        hashes, n = find_unknown(table["text"])
        edges = np.searchsorted(hashes, np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64))
        asked = [(part, h.tobytes(), c.tobytes()) for part, (h, c) in enumerate(zip(np.split(hashes, edges), np.split(n, edges))) if len(h)]
        columns = [pa.array([row[i] for row in asked], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
        return pa.table([pa.array([key[0].as_py()] * len(asked), pa.int64()), *columns], ["text_group", "part", "hashes", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        """The corpus counts of the hashes that each group asked for."""
        hashes, n = ([np.frombuffer(v.as_py(), kind) for v in table[name]] for name, kind in (("hashes", np.uint64), ("counts", np.int64)))
        _, index = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.bincount(index, np.concatenate(n)).astype(np.int64)[index]
        answers = np.split(sums, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table([table["text_group"], table["part"], pa.array([a.tobytes() for a in answers], pa.binary())], ["text_group", "part", "counts"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, hot = shipped.value
        told = b"".join(answers.sort_by("part")["counts"].to_pylist())
        asked = find_unknown(table["text"])[0], np.frombuffer(told, np.int64)
        n_words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for found, hashes, at, pairs in hashed_blocks(table["text"]):
            own, both = np.log(find_counts(hashes, frequent, asked)), find_counts(pairs, hot, asked)
            scores = own - np.log(total)
            scores[at + 1] += BACKOFF
            seen = both >= LEAST_COUNT
            first, second = at[seen], at[seen] + 1
            # Rounded to 32 bits, so that scores equal those already published.
            scores[second] += np.log(both[seen]) + (-own[first] - scores[second]).astype(np.float32)
            n_words.append(np.diff(found.first))
            sums.append(np.bincount(found.text, scores, len(n_words[-1])))
        return pa.table([table["doc_id"], pa.array(np.concatenate(n_words)), pa.array(np.concatenate(sums))], ["doc_id", "n_words", "score"])

    asked = grouped.applyInArrow(ask, "text_group long, part long, hashes binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "text_group long, part long, counts binary")
    scored = grouped.cogroup(answers.groupBy("text_group")).applyInArrow(score, "doc_id long, n_words long, score double")
    by_doc = scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("score"))
    return by_doc.select("doc_id", "n_words", (F.col("score") / F.nullif("n_words", F.lit(0))).alias("score"))
