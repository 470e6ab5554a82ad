"""Searches over texts and vectors, against brute force on rows made up for the
tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import hard_negatives, lexical_search, neighbours, vector_blocks

NAN, INF = float("nan"), float("inf")


def ranked_by_hand(docs, items, k=10):
    """``(item_id, rank, doc_id, score)`` of every item."""
    split = lambda t: [w.translate(str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = [(i, collections.Counter(split(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = collections.Counter(w for _, b in bags for w in b)
    wanted = collections.defaultdict(set)
    for i, t in items:
        wanted[i] |= set(split(t))
    out = []
    for item, terms in wanted.items():
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) for w in terms}
        scores = []
        for (doc, bag), size in zip(bags, sizes):
            m = 10 + (90 * size * n) // max(1, total)
            score = sum(weight[w] * ((10**9 * bag[w]) // (1000 * bag[w] + 8 * m)) for w in terms & bag.keys())
            if doc is not None and score > 0:
                scores.append((-score, doc))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block_terms", [200_000, 20])
def test_ranked_search(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CLASSES_AT_ONCE", 7)
    rng = random.Random(1)
    words = ["Kara", "lo9", "Éso", "éso", "mi", "nu_te", "漢字", "vi", "du", "x"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" .,\n-\x00") for _ in range(n))
    docs = [(i, text(rng.choice([3, 10, 40]))) for i in range(150)]
    docs += [(150 + i, docs[i % 3][1]) for i in range(60)]  # copies, more than are asked for
    docs += [(300, None), (301, ""), (302, "... !"), (303, text(20_000)), (None, text(10)), (5, text(10)), (304, "KARA kara"), (305, "kara KARA")]
    items = [(i, text(12)) for i in range(8)] + [(20, None), (21, "?"), (22, "nowhere"), (1, "du du"), (None, "kara vi"), (23, docs[0][1]), (24, text(3000))]
    rows = spark.createDataFrame([(i, t, "7", 1) for i, t in docs], "doc_id long, text string, bag string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, rank string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, lexical_search.search(rows, asked).collect()), key=key) == sorted(ranked_by_hand(docs, items), key=key)
    assert lexical_search.search(rows.limit(0), asked).count() == 0
    assert lexical_search.search(rows, asked.limit(0)).count() == 0


def vector_rows(n, width=12, groups=5, seed=1):
    """Clusters of vectors with copies; ids and labels in no order."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    rows = []
    for i in rng.permutation(n).tolist():
        label = int(rng.integers(groups))
        v = rng.normal(size=width) + centres[label] if i % 10 else centres[0]
        rows.append((i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), label if i % 4 else (label + 1) % groups, "x"))
    odd = [(None, [1.0] * width), (9001, None), (9002, []), (9003, [1.0, None]), (9004, [NAN] * width), (9005, [1.0, INF]), (9006, [0.0] * width), (9007, [0.5, -0.5])]
    return rows + [(i, v, 0, None) for i, v in odd] + [(9008, [1.0] * width, None, None), (1, rows[0][1], 0, None)]


def usable(rows):
    width = max(len(v or []) for _, v, *_ in rows)
    good = [(i, v, label) for i, v, label, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [r[0] for r in good], np.array([r[1] + [0.0] * (width - len(r[1])) for r in good], np.float64), [r[2] for r in good]


def mined_by_hand(rows, every):
    ids, x, labels = usable(rows)
    keep = [i for i, label in enumerate(labels) if label is not None]
    ids, x, labels = [ids[i] for i in keep], np.floor(x[keep] * 256).astype(int), [labels[i] for i in keep]
    products, out = (x @ x.T).tolist(), []
    for a in range(len(ids)):
        if ids[a] % every:
            continue
        ranked = sorted((-products[a][b], ids[b], labels[b]) for b in range(len(ids)) if b != a)
        for p, positive, _ in [r for r in ranked if r[2] == labels[a]][:5]:
            fit = [(-n, i) for n, i, label in ranked if label != labels[a] and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(ids[a], positive, r, i, -p, n) for r, (n, i) in enumerate(fit[:10], 1)]
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 100)
    monkeypatch.setattr(vector_blocks, "QUERIES", 20)
    rows = vector_rows(600)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, position string").repartition(3)
    mined = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 15 == 0)
    got = sorted(map(tuple, mined.collect()))
    assert got == sorted(mined_by_hand(rows, 15)) and len(got) > 500
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bit_planes_give_inner_products():
    rng = np.random.default_rng(2)
    for largest in (1, 2, 300, (1 << 24) - 1):
        a, x = (rng.integers(-largest, largest, (n, 13)) for n in (9, 40))
        a[0], x[0] = largest, -largest
        products = hard_negatives.inner_products(hard_negatives.subset_sums(a), hard_negatives.bit_planes(np.pad(x, ((0, 0), (0, 3)))))
        assert (products == x @ a.T).all()


@pytest.mark.parametrize("width", [1, 12, 80])
def test_nearest_neighbours(spark, monkeypatch, width):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 200)
    monkeypatch.setattr(vector_blocks, "QUERIES", 25)
    rows = vector_rows(900, width)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string").repartition(3)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 15 == 0).collect()
    ids, x, _ = usable(rows)
    keep = [i for i in range(len(ids)) if x[i].any()]
    ids, x = [ids[i] for i in keep], x[keep]
    hits = wanted = 0
    for a in (i for i in range(len(ids)) if ids[i] % 15 == 0):
        distances = np.sqrt(((x - x[a]) ** 2).sum(1))
        exact = sorted((d, i) for b, (d, i) in enumerate(zip(distances.tolist(), ids)) if b != a)
        got = sorted((r for r in found if r["query_id"] == ids[a]), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert all((r["score"], r["vec_id"]) in exact for r in got)
        assert [(r["score"], r["vec_id"]) for r in got] == sorted((r["score"], r["vec_id"]) for r in got)
        hits, wanted = hits + len(set(exact[:10]) & {(r["score"], r["vec_id"]) for r in got}), wanted + 10
    assert hits >= 0.95 * wanted
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 2)
    assert few.count() == df.where("vec_id < 4").count() - 1
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
