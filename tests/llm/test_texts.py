"""Operators on texts, against brute force on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from emporium.llm import backoff, bpe, conversations, decontamination, line_templates, near_duplicates, quality, token_shards, toxicity
from emporium.session import scratch_location

SCHEMA = "doc_id long, text string, label string, score string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "Ér", "te") for b in ("ra", "so", "vi", "ße", "du", "ne", "x", "po")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts with nulls, an empty one, a very long one, copies, and
    columns whose names the operators use themselves."""
    texts = {i: prose(i, 60 + i) for i in range(40)}
    texts |= {40: None, 41: "", 42: " \n\t ", 43: "one two", 44: "ONE two", 45: prose(45, 30_000), 46: texts[3], 47: texts[3].replace("kara", "other", 1), 48: "x" * 3000}
    df = spark.createDataFrame([(i, t, None, "7") for i, t in texts.items()], SCHEMA).repartition(5)
    return df, texts


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


ODD_TEXTS = [
    "Hello  World<|endoftext|> it's É \n 12½", "ΣΑΣ İstanbul é \x1c a\x85b", "don't's' we're...", "漢字テ सि", "a" * 500 + "b" * 400, "<|ENDOFTEXT|>", " x　y", "",
]


def test_encoding_equals_the_library():
    library = Tokenizer.from_str(bpe.vocabulary_text())
    ours, shards = bpe.WordCodec(bpe.vocabulary_text()), token_shards.LibraryEncoder(bpe.vocabulary_text())
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abcΣİéÉ \n'<|>12½字सिß.,sREd") for _ in range(40)) for _ in range(500)]
    for text in ODD_TEXTS + mixed:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)
        assert shards.encode(text) == b"".join(i.to_bytes(2, "little") for i in ids)


def test_encode_texts(docs):
    df, texts = docs
    got, codec = by_id(bpe.encode_texts(df)), bpe.WordCodec(bpe.vocabulary_text())
    assert {i: r["ids"] for i, r in got.items()} == {i: codec.encode(t) for i, t in texts.items()}
    assert bpe.encode_texts(df.limit(0)).count() == 0


def test_workers_forget_pieces_after_a_task(spark, docs):
    assert bpe.encode_texts(docs[0]).agg({"doc_id": "count"}).first()[0] == len(docs[1])

    def remembered(batches):
        for batch in batches:
            sizes = [len(codec.pieces) for codec in bpe._codecs.values()]
            yield pa.RecordBatch.from_pydict({"codecs": [len(sizes)], "pieces": [sum(sizes)]})

    found = spark.range(0, 64, 1, 16).mapInArrow(remembered, "codecs long, pieces long").collect()
    assert any(r["codecs"] for r in found)
    assert not any(r["pieces"] for r in found)


@pytest.mark.parametrize("n", [0, 1, 2, 9, 1000, 20_000])
def test_perfect_hash_gives_every_key_its_own_slot(n):
    keys = np.sort(np.random.default_rng(n).integers(-(2**60), 2**60, n))
    displacements, slots = token_shards.minimal_perfect_hash(keys)
    assert sorted(slots) == list(range(n))
    if n:
        bucket = (token_shards.mix(keys, 0) % np.uint64(len(displacements))).astype(np.int64)
        assert (token_shards.mix(keys, displacements[bucket]) % np.uint64(n) == slots.astype(np.uint64)).all()


def test_token_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 2000)
    df, texts = docs
    folder = scratch_location(spark, "shards-test")
    token_shards.write_token_shards(df.unionByName(spark.createDataFrame([(None, "kara", None, None)], SCHEMA)), folder)
    rows = token_shards.scan_token_shards(spark, folder, {"ids": ("array<long>", lambda ids: ids.tolist())}).orderBy("start").collect()
    codec, start = bpe.WordCodec(bpe.vocabulary_text()), 0
    assert [r["doc_id"] for r in rows] == [None, *sorted(texts)]
    for r in rows:
        want = codec.encode("kara" if r["doc_id"] is None else texts[r["doc_id"]]) + [1]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(want), want)
        start += len(want)
    found = {r["doc_id"]: r["ids"] for r in token_shards.fetch_documents(spark, folder, [0, 7, 43, 48, 999]).collect()}
    assert found == {k: codec.encode(texts[k]) + [1] for k in (0, 7, 43, 48)}


def test_shard_writers_keep_their_encoder_for_the_next_task(spark, docs):
    token_shards.write_token_shards(docs[0], scratch_location(spark, "shards-test"))

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [sum(map(len, token_shards._encoders.values()))]})

    found = spark.range(0, 64, 1, 16).mapInArrow(remembered, "words long").collect()
    assert max(r["words"] for r in found) > 0


def test_portions_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(token_shards, "TEXTS_AT_ONCE", 10)
    for texts in ([], [None], ["a" * 25, None, "", "bcd", "e" * 9, "f" * 9, "g"]):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
        found = list(token_shards.portions(batch))
        assert [t for b in found for t in b.column(1).to_pylist()] == texts
        assert len(texts) < 2 or len(found) > 2


def test_near_duplicates(docs):
    df, texts = docs
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = {k: new if v == old else v for k, v in parent.items()}
    got = by_id(near_duplicates.near_duplicate_groups(df))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), parent[i]) for i in sets}
    assert parent[46] == parent[47] == 3 and parent[44] == 43
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns and kept.count() == len(set(parent.values()))


def test_benchmark_overlap(spark, docs):
    df, texts = docs
    words = texts[45].split()
    items = [(1, " ".join(words[100:130]).upper().replace("É", "é")), (2, texts[5]), (10, "one TWO!"), (3, None), (4, "..."), (None, "kara")]
    got = by_id(decontamination.benchmark_overlap(df, spark.createDataFrame(items, "item_id long, text string")))
    assert (got[43]["n_hit"], got[43]["items"], got[44]["n_words"]) == (2, ["10"], 2)
    assert got[5]["n_hit"] == got[5]["n_words"] and "2" in got[5]["items"] and got[5]["contaminated"]
    assert got[40]["n_words"] == 0 and not got[40]["contaminated"] and got[40]["items"] == []
    none = by_id(decontamination.benchmark_overlap(df, spark.createDataFrame([], "item_id long, text string")))
    assert len(none) == len(texts) and not any(r["n_hit"] for r in none.values())


def overlap_by_hand(docs, items):
    """Words, hit words, items found and verdict of each document."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    out = {}
    for doc, text in docs.items():
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (own := windows.get(tuple(words[k : k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= own
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_benchmark_overlap_by_item_length(spark):
    """Items of 1 to 16 words at the start, in the middle and at the end of texts."""
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 17)] + [(20, "i3w0 i3w1"), (21, "")]
    texts = {}
    for n, item in items[:16]:
        for place, (before, after) in enumerate([("", " so many other words"), ("Some words, ", " and more of them"), ("it ends with ", "")]):
            texts[10 * n + place] = before + item.upper() + after
        texts[10 * n + 5] = "cut short: " + " ".join(item.split()[:-1])
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    got = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for i, r in got.items()} == overlap_by_hand(texts, items)


def test_contaminated_rows_with_shared_ids(spark):
    rows = [(None, "clean words"), (None, "a bad item"), (1, "a bad item"), (1, "other words"), (2, None), (3, "")]
    docs = spark.createDataFrame([(i, t, 5, ["x"]) for i, t in rows], "doc_id long, text string, n_words int, items array<string>")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, "bad item")], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, "clean words"), (1, "other words"), (2, ""), (3, "")]


def test_recurring_lines(spark):
    passage = " ".join(prose(99, 60).split())
    log = "user 4711 logged in from host alpha at noon and then left the building again by door {} quickly enough for all of us"
    texts = {i: f"{prose(i, 50)}\n{passage}\n{log.format('abcdefghij'[i])}\n{i}" for i in range(10)}
    texts |= {20: texts[0], 21: None, 22: "", 23: passage}
    df = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    got = by_id(line_templates.drop_recurring_lines(df))
    assert passage in got[0]["text"] and "logged in" in got[0]["text"]
    for i in range(1, 10):
        assert passage not in got[i]["text"] and "logged in" not in got[i]["text"]
        assert got[i]["text"] == f"{prose(i, 50)}\n{i}"
    assert (got[21]["text"], got[22]["text"], got[22]["n_dropped"]) == (None, "", 0)


def test_recurring_lines_of_crowded_sources(spark):
    """Pages made up for the test: most lines of a source are shared, and one
    template stands many times on each page.  Copies of a page keep their lines."""
    line = lambda seed: " ".join(prose(seed, 25).split())
    menu, entry = [line(500 + i) for i in range(8)], "entry {} of the list that every page of this source repeats for each of its many readers who may want to look at it"
    texts = {i: "\n".join([*menu, *[entry.format(k) for k in range(6)], *[line(1000 + 10 * i + k) for k in range(4)]]) for i in range(12)}
    article = [line(5000 + i) for i in range(20)]
    texts |= {100 + i: "\n".join([*article[:i], line(6000 + i), *article[i + 1 :]]) for i in range(20)}
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)))
    assert got[0]["text"] == texts[0]
    assert all(got[i]["text"] == "\n".join(texts[i].split("\n")[-4:]) for i in range(1, 12))
    assert all(got[i]["text"] == texts[i] for i in range(100, 120))


def test_backoff_scores(docs):
    import math

    df, texts = docs
    words = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    one = collections.Counter(w for s in words.values() for w in s)
    two = collections.Counter(p for s in words.values() for p in zip(s, s[1:]))
    total = sum(one.values())
    got = by_id(backoff.backoff_scores(df))
    for i, s in words.items():
        assert got[i]["n_words"] == len(s)
        if not s:
            assert got[i]["score"] is None
            continue
        logs = [math.log(one[s[0]] / total)]
        logs += [math.log(two[a, b] / one[a]) if two[a, b] > 1 else math.log(0.4 * one[b] / total) for a, b in zip(s, s[1:])]
        assert got[i]["score"] == pytest.approx(sum(logs) / len(logs), abs=0.01)


def test_backoff_scores_with_more_words_than_entries(docs, monkeypatch):
    monkeypatch.setattr(backoff, "ENTRIES", 64)
    monkeypatch.setattr(backoff, "FREQUENT_WORDS", 64)
    monkeypatch.setattr(backoff, "HOT_COUNT", 3)
    test_backoff_scores(docs)


def test_backoff_scores_with_many_partitions(spark, docs, monkeypatch):
    """Four times the texts, counted in four times the partitions, make these
    return about four times as much."""
    monkeypatch.setattr(backoff, "PAIRS_PER_PART", 500)
    test_backoff_scores(docs)
    monkeypatch.setattr(backoff, "GROUPS_PER_CORE", 0)
    monkeypatch.setattr(backoff, "GROUP_BYTES", 10_000)
    apply, made = GroupedData.applyInArrow, spark.sparkContext.accumulator(0)

    def measure(batches):
        for batch in batches:
            made.add(batch.nbytes)
            yield batch

    def measured(grouped, *args):
        rows = apply(grouped, *args)
        return rows.mapInArrow(measure, rows.schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)

    def returned(n: int) -> int:
        before = made.value
        backoff.backoff_scores(spark.createDataFrame([(i, prose(i, 60), None, None) for i in range(n)], SCHEMA)).collect()
        return made.value - before

    assert 0 < returned(400) < 5 * returned(100)


def test_quality(spark, docs):
    df, texts = docs
    shouting = spark.createDataFrame([(100 + i, " ".join(f"{w.upper()}!!" for w in prose(i, 80).split()), None, None) for i in range(10)], SCHEMA)
    every = df.unionByName(shouting)
    got = by_id(quality.score_quality(every, quality.fit_ratio(every, spark.range(20).withColumnRenamed("id", "doc_id"))))
    assert all(got[i]["kept"] for i in range(40)) and not any(got[100 + i]["kept"] for i in range(10))
    assert got[40]["n_words"] == 0 and got[40]["base_failed"]
    small = spark.createDataFrame([(1, "a b c a b c #x\n\nà à\n a\n a\nà à", None, None)], SCHEMA)
    r = by_id(quality.score_quality(small, quality.fit_ratio(small, small.limit(0))))[1]
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["ratio"]) == (13, 14, 1, 2, 6, 0.0)


def test_toxicity(spark, docs):
    """The insults are made up, so nothing but the labels can tell them."""
    rng, insults = random.Random(3), ["zorblax", "quimfek", "grutwod"]
    rows = [(i, prose(i, 60) + (" " + " ".join(rng.sample(insults, 2)) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train([t for _, t, _ in rows], [y for *_, y in rows])
    clean, plain, gapped = model.score([prose(1000, 60), prose(1001, 60) + " zorblax quimfek", prose(1001, 60) + " z.o.r.b.l.a.x quimfeks"])
    assert clean < 0.3 and plain > 0.7 and gapped > 0.5
    df, texts = docs
    scored = by_id(toxicity.score_toxicity(df, model))
    assert set(scored) == set(texts) and all(0 <= r["score"] <= 1 for r in scored.values())
    assert toxicity.drop_toxic(df, model).columns == df.columns
    mislabelled = rows + [(1000 + i, prose(2000 + i, 60) + " zorblax quimfek grutwod", 0) for i in range(3)]
    model = toxicity.train([t for _, t, _ in mislabelled], [y for *_, y in mislabelled])
    new = [prose(3000 + i, 60) + " " + " ".join(rng.sample(insults, 2)) * (i % 2) for i in range(40)]
    assert [s >= toxicity.TOXIC_FROM for s in model.score(new)] == [i % 2 == 1 for i in range(40)]
    one_label = toxicity.train(["a text"], [0])
    assert 0 < one_label.score([""])[0] < 0.7


def test_conversations(spark, monkeypatch):
    """Chat turns made up for the test."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 2)
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(5)]
    rows = long + [(2, *r[1:]) for r in long[:3]] + [(3, *r[1:]) for r in long] + [(4, 0, "user", "t0"), (4, 1, "assistant", "other")]
    rows += [(5, None, None, None), (None, 0, "user", "t0"), long[0]]
    got = conversations.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in got] == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (4, 0, 2), (5, 0, 1)]
    assert got[3]["text"] == "<|im_start|>user\nt0<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
