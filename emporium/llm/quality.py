"""Document quality: simple rules and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed three-byte n-grams: one of
trusted documents, one of the whole raw corpus.  A document's log-likelihood
ratio, divided by its number of n-grams, is above zero if it reads like the
trusted documents and below if it holds what only the rest of the corpus has,
such as shouting, markup or tables.  Every document is kept or not by a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import Block, blocks, find_words, scramble, window_hashes, windows_within, word_hashes

BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is fitted to, at most.
TARGET_DOCUMENTS = 50_000
KEPT_FROM = -0.4
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def gram_buckets(block: Block) -> np.ndarray:
    """The bucket of the three bytes from each byte on (two less than bytes)."""
    d = block.data.astype(np.uint32)
    return ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def gram_range(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The first n-gram of each text and the one after its last."""
    starts = block.starts[:-1]
    return starts, np.maximum(starts, block.starts[1:] - 2)


def count_grams(docs: DataFrame, trusted: list[int]) -> np.ndarray:
    """Counts by bucket over all documents, and over the trusted ones."""
    ids = docs.sparkSession.sparkContext.broadcast(np.array(sorted(trusted), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), ids.value)
            for block in blocks(batch.column(1)):
                if len(block.data) < 3:
                    continue
                grams = gram_buckets(block)
                for text, (a, b) in enumerate(zip(*gram_range(block))):
                    if b > a:
                        own = np.bincount(grams[a:b], minlength=BUCKETS) if b - a > BUCKETS // 8 else None
                        for k in range(1 + good[block.first_row + text]):
                            if own is None:
                                np.add.at(total[k], grams[a:b], 1)
                            else:
                                total[k] += own
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["bucket", "raw", "target"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = source.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas()
    out = np.zeros((2, BUCKETS))
    out[:, rows["bucket"].to_numpy()] = rows.iloc[:, 1:].to_numpy().T
    return out


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log ratio of the two multinomials for each bucket; zero where there
    are no trusted documents.  ``trusted`` has a ``doc_id``."""
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    raw, target = count_grams(docs, [r["doc_id"] for r in ids.collect()])
    if not target.sum():
        return np.zeros(BUCKETS)
    share = raw / raw.sum()
    # The raw shares weigh as much as one n-gram in a thousand trusted ones.
    prior = 0.001 * target.sum()
    return np.log((target + prior * share + 1e-9) / (target.sum() + prior)) - np.log(share + 1e-9 / target.sum())


def text_measures(block: Block) -> dict[str, np.ndarray]:
    """Counts for each text of a block, as the columns of ``score_quality``."""
    words = find_words(block)
    n = block.size
    sums = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][block.starts])
    space_free = np.zeros(len(block.data) + 1, np.int8)
    space_free[words.starts] += 1
    np.subtract.at(space_free, words.ends, 1)
    inside = np.cumsum(space_free[:-1]) > 0
    # Windows of three words that occur again in their text cover their words.
    at = windows_within(words, 3)
    windows = window_hashes(word_hashes(block, words), 3)[at] ^ scramble(words.text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
    covered = np.zeros(len(words.text), bool)
    for k in range(3):
        covered[again + k] = True
    duplicate_lines = []
    raw = block.data.tobytes()
    for a, b in zip(block.starts[:-1].tolist(), block.starts[1:].tolist()):
        lines = [x for x in raw[a:b].split(b"\n") if x and not x.isspace()]
        duplicate_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": np.diff(words.first), "word_chars": sums(inside & STARTS_CHARACTER[block.data]), "n_symbols": sums(IS_SYMBOL[block.data]),
        "n_dup_lines": np.array(duplicate_lines, np.int64), "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def score_quality(docs: DataFrame, ratio: np.ndarray, kept_from: float = KEPT_FROM) -> DataFrame:
    """For every document: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``ratio`` and the verdicts
    ``base_failed`` and ``kept``.  A null text has no words; a text of fewer than
    three bytes has the ratio zero."""
    shipped = docs.sparkSession.sparkContext.broadcast(ratio)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = text_measures(block)
                mean = np.zeros(block.size)
                if len(block.data) > 2:
                    first, end = gram_range(block)
                    sums = np.r_[0, np.cumsum(shipped.value[gram_buckets(block)])]
                    some = end > first
                    mean[some] = (sums[end[some]] - sums[first[some]]) / (end - first)[some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.size), *[pa.array(found[c], pa.int64()) for c in counts], pa.array(mean)],
                    ["doc_id", *counts, "ratio"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = source.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in counts], F.lit(0.0).alias("ratio")).schema
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return source.mapInArrow(score, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= kept_from))
