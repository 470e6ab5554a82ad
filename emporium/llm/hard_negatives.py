"""Hard negatives for contrastive training, with exact integer scores.

An anchor's positives are the rows of its own label that score highest.  Its hard
negatives are rows of other labels whose scores come near to a positive's, but
stay far enough below it not to be unlabelled positives.

Scores are inner products of integers, found by the method of the Four Russians.
The components of an anchor are cut into groups of eight, and for each group a
table holds the sum of every subset.  A row is cut into bit planes; a plane's bits
in a group of eight components are one byte, which is an index into the group's
table.  Shifting and adding what the planes find gives the whole product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.vector_blocks import best, matrices, search_blocks, store_rows, usable
from emporium.session import store

SCALE = 256
#: Scaled components must be smaller in size, so that products fit 64 bits.
LARGEST = 1 << 24
POSITIVES = 5
NEGATIVES = 10
#: A negative scores at least and at most so many hundredths of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors and rows that are scored at once: their tables and sums stay in the
#: processor's cache.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 64, 2_048

FOUND = "anchor long, anchor_id long, found_id long, score long"
MINED = "anchor long, anchor_id long, positive int, positive_id long, positive_score long, negative_id long, negative_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components: a row for each byte, with the sum of
    the components whose bits it sets, for every anchor."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, :, bit].T[:, None, :]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bytes of each bit plane: planes x groups x rows.  The last plane holds
    the signs."""
    planes = int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(((rows >> p) & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The product of every row with every anchor."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    looked_up = np.empty_like(total)
    for p in reversed(range(len(planes))):
        total <<= 1
        for group, index in zip(sums, planes[p]):
            np.take(group, index, axis=0, out=looked_up, mode="clip")
            if p == len(planes) - 1:
                total -= looked_up
            else:
                total += looked_up
    return total


def score_blocks(anchors: pa.Table, rows: pa.Table):
    """For each anchor: its index, and the scores of all rows."""
    a, x = matrices(anchors["values"], rows["values"], dtype=np.int64)
    planes = bit_planes(x)
    for start in range(0, len(a), ANCHORS_AT_ONCE):
        sums = subset_sums(a[start : start + ANCHORS_AT_ONCE])
        scores = np.concatenate([inner_products(sums, planes[:, :, k : k + ROWS_AT_ONCE]) for k in range(0, len(x), ROWS_AT_ONCE)])
        for i, column in enumerate(np.ascontiguousarray(scores.T)):
            yield start + i, column


def in_id_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("vec_id", "ascending"), ("position", "ascending")])


def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The rows of the same label that score highest for each anchor."""
    rows = in_id_order(rows)
    ids, labels, positions = (rows[c].to_numpy() for c in ("vec_id", "label", "position"))
    anchor_labels, anchor_positions, anchor_ids = (anchors[c].to_numpy() for c in ("label", "position", "vec_id"))
    found = []
    for i, scores in score_blocks(anchors, rows):
        same = np.flatnonzero((labels == anchor_labels[i]) & (positions != anchor_positions[i]))
        top = same[np.argsort(-scores[same], kind="stable")[:POSITIVES]]
        found.append((np.full(len(top), i), top, scores[top]))
    at, row, score = (np.concatenate(c) for c in zip(*found))
    return pa.table({"anchor": anchor_positions[at], "anchor_id": anchor_ids[at], "found_id": ids[row], "score": score})


def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor and positive: the highest scores of other labels within
    the range that the positive sets."""
    rows = in_id_order(rows)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_labels, positives = anchors["label"].to_numpy(), anchors["positives"].to_pylist()
    found = []
    for i, scores in score_blocks(anchors, rows):
        others = np.flatnonzero(labels != anchor_labels[i])
        others = others[np.argsort(-scores[others], kind="stable")]
        falling = -scores[others]
        for p in positives[i]:
            most, least = MOST_PERCENT * p["score"] // 100, -(-LEAST_PERCENT * p["score"] // 100)
            first, end = np.searchsorted(falling, -most, "left"), np.searchsorted(falling, -least, "right")
            top = others[first : min(end, first + NEGATIVES)]
            found.append((np.full(len(top), i), np.full(len(top), p["rank"]), np.full(len(top), p["found_id"]), np.full(len(top), p["score"]), ids[top], scores[top]))
    at, rank, positive, score, negative, reached = (np.concatenate(c) for c in zip(*found))
    return pa.table({
        "anchor": anchors["position"].to_numpy()[at], "anchor_id": anchors["vec_id"].to_numpy()[at],
        "positive": rank.astype(np.int32), "positive_id": positive, "positive_score": score,
        "negative_id": negative, "negative_score": reached,
    })


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``: the first NEGATIVES hard negatives for each anchor and
    each of its first POSITIVES positives.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Components are scaled by SCALE and rounded down.  Rows with a null
    id, label or vector, or with a component that is null, not finite or LARGEST
    after scaling, take no part.  Rows that share an id are rows of their own.
    Equal scores are ordered by id.  An anchor without positives, or a positive
    without negatives in its range, gives no rows.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = (
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
        .where(F.forall("embedding", lambda x: F.abs(x.cast("double") * SCALE) < LARGEST))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("values"), is_anchor.alias("is_anchor"))
    )
    kept = store_rows(kept, "scaled-vectors")
    anchors, kept = kept.where("is_anchor").drop("is_anchor"), kept.drop("is_anchor")
    order = [F.desc("score"), F.asc("found_id")]
    positives = best(search_blocks(anchors, kept, find_positives, FOUND), ["anchor"], order, POSITIVES)
    positives = positives.groupBy("anchor").agg(F.collect_list(F.struct("rank", "found_id", "score")).alias("positives"))
    anchors = store(anchors.join(positives, anchors["position"] == positives["anchor"]).drop("anchor"), "anchors")
    mined = search_blocks(anchors, kept, find_negatives, MINED)
    order = [F.desc("negative_score"), F.asc("negative_id")]
    return best(mined, ["anchor", "positive"], order, NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
