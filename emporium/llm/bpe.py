"""Byte-pair encoding and decoding with a public word-level vocabulary.

Text is normalised (NFC, lower case), cut at white space, and each piece is
cut into words by the vocabulary's pattern.  A word starts as single symbols
with the rank of every adjacent pair in one contiguous array.  The lowest rank
is found by scanning, its boundary is deleted, and the two neighbouring ranks
are refreshed, until no pair can merge.  Corpora repeat most of their words,
so every task keeps a bounded table of the pieces it has encoded.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

NO_RANK = 1 << 60
#: Words with more symbols than this take a heap instead of repeated scans.
LONG_WORD = 200
#: Pieces that a task remembers before it starts anew; about 250 bytes each.
REMEMBERED_PIECES = 1_600_000
REMEMBERED_LENGTH = 64

#: Unicode white space; str.split() also cuts at the four separators below.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NOT_WHITE_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's JSON; ``path`` defaults to ``word_bpe_49k.json``
    in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def split_white_space(text: str) -> list[str]:
    """The pieces between runs of Unicode white space."""
    if any(c in text for c in NOT_WHITE_SPACE):
        return [x for x in WHITE_SPACE.split(text) if x]
    return text.split()


def normalise(piece: str) -> str:
    """NFC and lower case, letter by letter: str.lower() on the whole would
    write a final sigma differently."""
    return piece.lower() if piece.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", piece)))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def merge_by_scan(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge a short word: always the leftmost pair of the lowest rank."""
    none = (NO_RANK, 0)
    pairs = [merges.get(p, none) for p in zip(ids, ids[1:])]
    while pairs:
        best = min(pairs)
        if best[0] == NO_RANK:
            break
        at = pairs.index(best)
        ids[at : at + 2] = [best[1]]
        del pairs[at]
        if at < len(pairs):
            pairs[at] = merges.get((ids[at], ids[at + 1]), none)
        if at:
            pairs[at - 1] = merges.get((ids[at - 1], ids[at]), none)
    return ids


def merge_by_heap(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The same merges for a long word, in n log n steps."""
    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    heap = [(m[0], i, *p, m[1]) for i, p in enumerate(zip(ids, ids[1:])) if (m := merges.get(p))]
    heapq.heapify(heap)
    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j < 0 or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = merged, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0 and (m := merges.get(pair := (ids[k], ids[after[k]]))):
                heapq.heappush(heap, (m[0], k, *pair, m[1]))
    return [x for x in ids if x >= 0]


class PieceIds(dict):
    """Token ids by white-space-free piece, made when first asked for."""

    def __init__(self, codec: WordCodec):
        self.codec = codec

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = tuple(self.codec.encode_piece(piece))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = found
        return found


class WordCodec:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        model = settings["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab[s] for s in byte_symbols()]
        self.last = [vocab[s + suffix] for s in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pieces = PieceIds(self)

    def encode_piece(self, piece: str) -> list[int]:
        out: list[int] = []
        for word in self.words.findall(normalise(piece)):
            raw = word.encode()
            ids = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
            out += (merge_by_scan if len(ids) <= LONG_WORD else merge_by_heap)(ids, self.merges)
        return out

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; special tokens spelled out in it keep their id."""
        if not text:
            return []
        parts = self.special_pattern.split(text) if any(s in text for s in self.special) else [text]
        out: list[int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            else:
                out.extend(chain.from_iterable(map(self.pieces.__getitem__, split_white_space(part))))
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; the vocabulary file names
        no decoder, so word ends stay visible as ``</w>``."""
        return " ".join(map(self.tokens.__getitem__, ids))


_codecs: dict[str, WordCodec] = {}


def worker_codec(vocabulary: str) -> WordCodec:
    """One codec for each vocabulary and Python worker, kept between tasks."""
    if vocabulary not in _codecs:
        _codecs[vocabulary] = WordCodec(vocabulary)
    return _codecs[vocabulary]


def map_encoded(docs: DataFrame, columns: dict[str, tuple[str, callable]], vocabulary_path: str | None = None,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and return ``key`` with one column for each
    entry of ``columns``: a name, its SQL type and a function of (codec, ids).

    Null and empty texts have no tokens; other columns of ``docs`` are ignored
    and repeated keys keep their rows.
    """
    spark: SparkSession = docs.sparkSession
    shipped = spark.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    source = docs.select(F.col(key), F.col(text).cast("string").alias("__text"))
    schema = source.select(key, *[F.lit(None).cast(kind).alias(n) for n, (kind, _) in columns.items()]).schema
    kinds = {f.name: to_arrow_type(f.dataType) for f in schema.fields[1:]}
    makers = {name: make for name, (_, make) in columns.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shipped.value)
        try:
            for whole in batches:
                for start in range(0, whole.num_rows, 500):
                    batch = whole.slice(start, 500)
                    made: dict[str, list] = {name: [] for name in makers}
                    for value in batch.column(1):
                        ids = codec.encode(value.as_py())
                        for name, make in makers.items():
                            made[name].append(make(codec, ids))
                    yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v, kinds[n]) for n, v in made.items()]], [key, *made])
        finally:
            # The worker lives on and serves tasks of other kinds, which need the memory.
            codec.pieces.clear()
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(encode, schema)


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document."""
    return map_encoded(docs, {"ids": ("array<int>", lambda codec, ids: ids)}, vocabulary_path)
