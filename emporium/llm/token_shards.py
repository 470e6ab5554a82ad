"""Token-id shards: raw ids on disk with constant-time access by document key.

Documents are range-partitioned by key and each task streams its ids into
shard files.  A shard holds, in this order:

* the ids of its documents in key order, little-endian, 2 bytes each if the
  vocabulary allows and 4 otherwise;
* the keys (int64, the smallest value for null) and the end offset of each
  document in ids (int64);
* a minimal perfect hash of the distinct keys: one displacement for each
  bucket (uint32), then for each slot a fingerprint and the document's row
  (uint32 both);
* a footer of six int64: id width, ids, documents, buckets, slots, ``MAGIC``.

A manifest table names the files that finished tasks wrote, so what a lost
task left behind is never read.
"""

from __future__ import annotations

import os
import string
import uuid
from array import array
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.bpe import NOT_WHITE_SPACE, REMEMBERED_LENGTH, byte_symbols, normalise, vocabulary_text

MAGIC = 0x5348415244303031
NULL_KEY = np.iinfo(np.int64).min
#: A task starts another file once its payload has so many bytes.
SHARD_BYTES = 64 << 20
#: Words that a worker remembers before it starts anew; about 150 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text that are encoded together.
TEXTS_AT_ONCE = 16 << 20
KEYS_PER_BUCKET = 4
#: Keys hashed in one step while the index is built.
TRIED_AT_ONCE = 4096
MANIFEST_SCHEMA = "part int, sequence int, file string, documents long, ids long, first_key long, last_key long"


class LibraryEncoder(dict):
    """The tokenizers library, with the raw ids of the words it has encoded.

    Words of letters are normalised, so that all their spellings share an entry."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.whole = (*NOT_WHITE_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> bytes:
        """A normalised word of letters needs the library's model alone; other
        pieces take the whole library."""
        if word.isalpha():
            symbols = word if word.isascii() else "".join(map(self.symbols.__getitem__, word.encode()))
            found = self.pack([t.id for t in self.model.tokenize(symbols)])
        else:
            found = self.encode_fully(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode_fully(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_piece(self, piece: str) -> bytes:
        """The ids of text without white space: often a word with signs behind it."""
        core = piece.rstrip(string.punctuation)
        if not core.isalpha():
            return self[piece]
        word = normalise(core)
        if not word.isalpha():
            return self.encode_fully(piece)
        return self[word] if core == piece else self[word] + self[piece[len(core) :]]

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as raw bytes.  No merge crosses white space, so
        each distinct piece between it is encoded once for all texts."""
        whole = {i for i, text in enumerate(texts) if any(s in text for s in self.whole)}
        pieces = pc.utf8_split_whitespace(pa.array(["" if i in whole else text for i, text in enumerate(texts)], pa.string()))
        distinct = pieces.flatten().dictionary_encode()
        ids, found = list(map(self.encode_piece, distinct.dictionary.to_pylist())), distinct.indices.to_numpy()
        for i, (start, end) in enumerate(pairwise(pieces.offsets.to_pylist())):
            if i in whole:
                yield self.encode_fully(texts[i])
            else:
                yield b"".join(map(ids.__getitem__, found[start:end].tolist()))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


_encoders: dict[str, LibraryEncoder] = {}


def worker_encoder(vocabulary: str) -> LibraryEncoder:
    """One encoder for each vocabulary and Python worker, kept between tasks."""
    if vocabulary not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[vocabulary] = LibraryEncoder(vocabulary)
    return _encoders[vocabulary]


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``TEXTS_AT_ONCE`` bytes in the second column."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(sizes // TEXTS_AT_ONCE)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of int64 keys under a seed (the splitmix64 finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def minimal_perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements by bucket, and the slot of each of the distinct ``keys``.

    Buckets are placed from the largest to the smallest, all of one size at
    once.  Each tries displacements until all its keys have free slots of their
    own; of buckets that want the same slot, the first one gets it."""
    n = len(keys)
    displacements = np.zeros(max(1, -(-n // KEYS_PER_BUCKET)), np.uint32)
    slots = np.zeros(n, np.int64)
    bucket = (mix(keys, 0) % np.uint64(len(displacements))).astype(np.int64)
    by_bucket, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=len(displacements))
    starts = np.cumsum(sizes) - sizes
    taken = np.zeros(n, bool)
    for size in range(int(sizes.max()), 0, -1):
        waiting = np.flatnonzero(sizes == size)
        following = np.ones(len(waiting), np.int64)
        while len(waiting):
            members = by_bucket[starts[waiting][:, None] + np.arange(size)]
            width = max(1, TRIED_AT_ONCE // members.size)
            tried = following[:, None] + np.arange(width)
            at = (mix(keys[members][:, None, :], tried[:, :, None]) % np.uint64(n)).astype(np.int64)
            fits = ~taken[at].any(2) & (np.diff(np.sort(at, 2), axis=2) != 0).all(2)
            chosen, found = fits.argmax(1), fits.any(1)
            wanted = at[np.arange(len(waiting)), chosen]
            _, first = np.unique(wanted[found], return_index=True)
            placed = found.copy()
            placed[found] = np.bincount(first // size, minlength=int(found.sum())) == size
            displacements[waiting[placed]] = (following + chosen)[placed]
            slots[members[placed]] = wanted[placed]
            taken[wanted[placed]] = True
            following = np.where(found, following + chosen + 1, following + width)[~placed]
            waiting = waiting[~placed]
    return displacements, slots


class ShardWriter:
    """Streams documents into one file and adds the index when closed."""

    def __init__(self, folder: str, width: int):
        self.filesystem, path = fs.FileSystem.from_uri(folder)
        self.file, self.width = f"shard-{uuid.uuid4().hex}.ids", width
        self.filesystem.create_dir(path, recursive=True)
        self.out = self.filesystem.open_output_stream(f"{path}/{self.file}")
        self.keys: list[int] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.size += len(ids)
        self.keys.append(NULL_KEY if key is None else key)
        self.ends.append(self.size // self.width)

    def close(self, part: int, sequence: int) -> dict:
        keys = np.array(self.keys, np.int64)
        distinct, rows = np.unique(keys, return_index=True)
        rows, distinct = rows[distinct != NULL_KEY], distinct[distinct != NULL_KEY]
        displacements, slots = minimal_perfect_hash(distinct)
        index = np.zeros((len(distinct), 2), "<u4")
        index[slots, 0] = fingerprints(distinct)
        index[slots, 1] = rows
        footer = [self.width, self.ends[-1], len(keys), len(displacements), len(distinct), MAGIC]
        for part_of_file in (keys.astype("<i8"), np.array(self.ends, "<i8"), displacements.astype("<u4"), index, np.array(footer, "<i8")):
            self.out.write(part_of_file.tobytes())
        self.out.close()
        return {"part": part, "sequence": sequence, "file": self.file, "documents": len(keys), "ids": self.ends[-1],
                "first_key": self.keys[0], "last_key": self.keys[-1]}


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard file: all documents, or single ones, by key."""

    def __init__(self, folder: str, file: str):
        filesystem, path = fs.FileSystem.from_uri(folder)
        self.source = filesystem.open_input_file(f"{path}/{file}")
        size = self.source.size()
        self.width, self.n_ids, self.documents, self.buckets, self.slots, magic = np.frombuffer(self.source.read_at(48, size - 48), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{file} is not a complete token shard")
        self.keys_at = self.n_ids * self.width
        self.ends_at = self.keys_at + 8 * self.documents
        self.buckets_at = self.ends_at + 8 * self.documents
        self.index_at = self.buckets_at + 4 * self.buckets

    def _numbers(self, at: int, n: int, kind: str) -> np.ndarray:
        return np.frombuffer(self.source.read_at(n * np.dtype(kind).itemsize, at), kind)

    def ids(self, start: int, end: int) -> np.ndarray:
        return self._numbers(start * self.width, end - start, f"<u{self.width}")

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key by the index, which is loaded once for all of
        them; -1 for keys whose fingerprint the index lacks."""
        if not self.slots:
            return np.full(len(keys), -1)
        displacements = self._numbers(self.buckets_at, self.buckets, "<u4")
        index = self._numbers(self.index_at, 2 * self.slots, "<u4").reshape(-1, 2)
        bucket = (mix(keys, 0) % np.uint64(self.buckets)).astype(np.int64)
        marks, rows = index[(mix(keys, displacements[bucket]) % np.uint64(self.slots)).astype(np.int64)].T
        return np.where(marks == fingerprints(keys), rows.astype(np.int64), -1)

    def documents_by_key(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(key, start in the shard, ids) of each document, one at a time, found
        through the index; rows with a null key and repeats of a key, which it
        doesn't hold, are read in place."""
        keys = self._numbers(self.keys_at, self.documents, "<i8")
        bounds = np.concatenate([[0], self._numbers(self.ends_at, self.documents, "<i8")])
        indexed = keys != NULL_KEY
        indexed[1:] &= keys[1:] != keys[:-1]
        rows = np.where(indexed, self.rows(keys), np.arange(len(keys)))
        if (rows < 0).any():
            raise ValueError("the index of a token shard lacks some of its keys")
        for key, start, end in zip(keys.tolist(), bounds[rows].tolist(), bounds[rows + 1].tolist()):
            yield None if key == NULL_KEY else key, start, self.ids(start, end)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document in a fixed number of small reads; None if
        the shard lacks the key (a fingerprint lets 1 in 4 billion others pass,
        so the stored key decides)."""
        if not self.slots:
            return None
        one = np.array([key], np.int64)
        bucket = int(mix(one, 0)[0] % np.uint64(self.buckets))
        displacement = int(self._numbers(self.buckets_at + 4 * bucket, 1, "<u4")[0])
        slot = int(mix(one, displacement)[0] % np.uint64(self.slots))
        mark, row = self._numbers(self.index_at + 8 * slot, 2, "<u4").tolist()
        if mark != int(fingerprints(one)[0]) or int(self._numbers(self.keys_at + 8 * row, 1, "<i8")[0]) != key:
            return None
        ends = self._numbers(self.ends_at + 8 * max(0, row - 1), 2 if row else 1, "<i8").tolist()
        return self.ids(ends[0] if row else 0, ends[-1])


def write_token_shards(docs: DataFrame, folder: str, end_id: int | None = 1, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write shards in
    ascending ``doc_id`` order into the new ``folder``; returns the manifest.

    A null text is empty; a row with a null ``doc_id`` comes first and is not
    in the index; of rows that share a ``doc_id`` the index finds the first.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(vocabulary_text(vocabulary_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(shipped.value), TaskContext.get().partitionId()
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        shard, done = None, []
        for whole in batches:
            for portion in portions(whole):
                keys, texts = (c.to_pylist() for c in portion.columns)
                for key, ids in zip(keys, encoder.encode_all([t or "" for t in texts])):
                    shard = shard or ShardWriter(folder, encoder.dtype.itemsize)
                    shard.add(key, ids + end)
                    if shard.size >= SHARD_BYTES:
                        done.append(shard.close(part, len(done)))
                        shard = None
        if shard:
            done.append(shard.close(part, len(done)))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema(
                [("part", pa.int32()), ("sequence", pa.int32()), ("file", pa.string()), ("documents", pa.int64()),
                 ("ids", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())]))

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each shard, with the number of ids in all shards before it."""
    before = Window.orderBy("part", "sequence").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def scan_token_shards(spark: SparkSession, folder: str, columns: dict[str, tuple[str, callable]]) -> DataFrame:
    """Read all shards back through their indexes: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens``, and a column for each entry of ``columns``: a name, its
    SQL type and a function of the document's ids."""
    makers = {n: make for n, (_, make) in columns.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(*(c.to_pylist() for c in batch.columns)):
                documents = Shard(folder, file).documents_by_key()
                while rows := [(k, before + at, len(ids), *[f(ids) for f in makers.values()]) for k, at, ids in islice(documents, 1000)]:
                    made = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in made[:3]] + [pa.array(c) for c in made[3:]], names)

    names = ["doc_id", "start", "n_tokens", *columns]
    schema = "doc_id long, start long, n_tokens long" + "".join(f", {n} {kind}" for n, (kind, _) in columns.items())
    files = read_manifest(spark, folder).select("file", "ids_before")
    return files.repartition(spark.sparkContext.defaultParallelism * 2, "file").mapInArrow(read, schema)


def fetch_documents(spark: SparkSession, folder: str, keys: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the listed documents, found by the shards'
    indexes without reading other payloads; unknown keys have no row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                shard = Shard(folder, file)
                found = {k: ids for k in set(keys) if first <= k <= last and (ids := shard.get(k)) is not None}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int64()), pa.array([v.astype(np.int64) for v in found.values()], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return read_manifest(spark, folder).select("file", "first_key", "last_key").mapInArrow(find, "doc_id long, ids array<long>")
