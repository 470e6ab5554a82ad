"""Toxicity scores from a subsequence string kernel.

Two words are alike if they share subsequences of three letters; each
subsequence counts less the further its letters lie apart, so gapped insults
and insults with inserted letters stay close to the plain ones, and inserted
signs are skipped.  A support vector machine is trained on labelled sentences,
each word of which is described by its kernel with landmark words (a Nyström
map).  A sentence of a toxic document need not be toxic itself, so training
alternates between choosing the words that make the toxic documents toxic and
fitting them against the words of clean sentences.

The trained function is linear in the subsequences, so it folds into one table
of weights, and scoring is a few array lookups for each letter of a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that training reads at most, taken in the order of a hash
#: of their key.
TRAINING_DOCUMENTS = 4000
#: A word counts as clean unless it is in so many times as many toxic documents as
#: clean ones, so that a few wrong labels do little harm.
MOSTLY_TOXIC = 4
LANDMARKS = 400
#: Letters of a subsequence lie within so many positions; each further position
#: multiplies its weight by DECAY.
SPAN = 6
DECAY = 0.6
CLASSES = 64
OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
#: Words far outside the margin count as if they had this one.
LEAST = -0.5
#: Texts that score this or more are toxic.
TOXIC_FROM = 0.7
#: Letters of texts that are handled at once.
BLOCK_LETTERS = 1 << 19


def letter_classes() -> np.ndarray:
    """A class below 64 for each UTF-16 code unit: 0 for white space, 1 for
    signs (skipped), a-z, digits that stand for letters as those, and the rest
    of the letters by their code."""
    table = (np.arange(1 << 16) % 34 + 30).astype(np.uint8)
    table[:192] = 1
    table[[*range(9, 14), *range(28, 33), 0x85, 0xA0]] = 0
    table[0x2000:0x200B] = 0
    table[0x200B:0x2070] = 1
    for i in range(26):
        table[[97 + i, 65 + i]] = 2 + i
    for sign, letter in zip("013457$@", "oieastsa"):
        table[ord(sign)] = 2 + ord(letter) - 97
    for upper in range(192, 223):  # accented capitals as the small letters
        table[upper] = table[upper + 32]
    return table


LETTER_CLASS = letter_classes()


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter classes of all words without signs, where each word starts,
    and the text that each word is from.  Runs of three or more single letters
    ("i d i o t") count as one word."""
    units = LETTER_CLASS[np.frombuffer("\n".join(texts).encode("utf-16-le", "surrogatepass"), np.uint16)]
    lengths = np.array([len(t.encode("utf-16-le", "surrogatepass")) // 2 + 1 for t in texts], np.int64)
    text_of = np.repeat(np.arange(len(texts)), lengths)[: len(units)]
    word_of = np.cumsum(units == 0)
    kept = units > 1
    units, word_of, text_of = units[kept], word_of[kept], text_of[kept]
    if not len(units):
        return units, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
    sizes, texts_of_words = np.diff(np.r_[starts, len(units)]), text_of[starts]
    single = sizes == 1
    joined = np.zeros(len(starts), bool)
    follows = single[1:] & single[:-1] & (texts_of_words[1:] == texts_of_words[:-1])
    edges = np.flatnonzero(np.diff(np.r_[False, follows, False].astype(np.int8)))
    for a, b in zip(edges[::2], edges[1::2]):
        if b - a >= 2:
            joined[a + 1 : b + 1] = True
    return units, starts[~joined], texts_of_words[~joined]


def subsequences(units: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the letters at which a subsequence within one
    word starts, the subsequences' indexes, and their weight."""
    word = np.zeros(len(units), np.int32)
    word[starts[1:]] = 1
    word = np.cumsum(word)
    code = units.astype(np.int32)
    for a, b in OFFSETS:
        if len(units) > b:
            at = np.flatnonzero(word[:-b] == word[b:])
            yield at, (code[at] * CLASSES + code[at + a]) * CLASSES + code[at + b], DECAY ** (b - 2)


def word_sizes(starts: np.ndarray, total: int) -> np.ndarray:
    """What a word's sums are divided by: the root of its kernel with itself,
    if no subsequence repeats in it."""
    n = np.diff(np.r_[starts, total])
    return np.sqrt(sum(np.maximum(n - b, 0) * DECAY ** (2 * (b - 2)) for _, b in OFFSETS) + 1.0)


def apply_weights(units: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The kernel function given by ``table`` for each word."""
    sums = np.zeros(len(units), np.float32)
    for at, index, weight in subsequences(units, starts):
        sums[at] += weight * table[index]
    return np.add.reduceat(sums, starts) / word_sizes(starts, len(units)) if len(starts) else np.zeros(0)


def kernel_rows(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel of each word with each landmark."""
    units, starts, _ = letters(landmarks)
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(units)]))
    found = [(word[at], index, np.full(len(at), weight)) for at, index, weight in subsequences(units, starts)]
    word, index, weight = map(np.concatenate, zip(*found))
    # Only the landmarks' own subsequences matter; row 0 stands for all others.
    known, row = np.unique(index, return_inverse=True)
    row_of = np.zeros(CLASSES**3, np.int32)
    row_of[known] = np.arange(1, len(known) + 1)
    marks = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(marks, (row + 1, word), weight / word_sizes(starts, len(units))[word])
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for k in range(0, len(words), 1000):
        units, starts, _ = letters(words[k : k + 1000])
        word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(units)]))
        for at, index, weight in subsequences(units, starts):
            rows = row_of[index]
            used = np.flatnonzero(rows)
            if len(used):
                of = word[at[used]]
                first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
                out[k + of[first]] += weight * np.add.reduceat(marks[rows[used]], first)
        out[k : k + len(starts)] /= word_sizes(starts, len(units))[:, None]
    return out


def weight_table(landmarks: list[str], weights: np.ndarray) -> np.ndarray:
    """The weighted sum of landmarks as one weight for each subsequence."""
    table = np.zeros(CLASSES**3)
    units, starts, _ = letters(landmarks)
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(units)]))
    scale = weights / word_sizes(starts, len(units))
    for at, index, weight in subsequences(units, starts):
        np.add.at(table, index, weight * scale[word[at]])
    return table.astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps
    on the examples inside the margin; the last coefficient is the bias."""
    ridge = np.eye(x.shape[1] + 1) * penalty
    ridge[-1, -1] = 1e-6
    w, inside = np.zeros(x.shape[1] + 1), np.ones(len(x), bool)
    for _ in range(30):
        square, right = ridge.copy(), np.zeros(len(w))
        for k in range(0, len(x), 2000):  # in blocks, so that no copy of x is made
            own = inside[k : k + 2000]
            xi, ci = x[k : k + 2000][own], weight[k : k + 2000][own]
            xi = np.c_[xi, np.ones(len(xi))]
            square += xi.T @ (xi * ci[:, None])
            right += xi.T @ (ci * y[k : k + 2000][own])
        w = np.linalg.solve(square, right)
        now = y * (x @ w[:-1].astype(x.dtype) + w[-1]) < 1
        if (now == inside).all():
            break
        inside = now
    return w


@dataclass
class ToxicityModel:
    """Weights of the subsequences, the bias, and the logistic scale of a text's
    score in its three strongest words."""

    table: np.ndarray
    bias: float
    scale: np.ndarray

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The margins of each text's three most toxic words, highest first,
        from LEAST (also for lacking words) to 1."""
        units, starts, text = letters(texts)
        margin = np.clip(apply_weights(units, starts, self.table) + self.bias, LEAST, 1)
        out = np.full((len(texts), 3), LEAST)
        order = np.lexsort((-margin, text))
        first = np.searchsorted(text[order], np.arange(len(texts)))
        for k in range(3):
            at = np.minimum(first + k, max(0, len(order) - 1))
            if len(order):
                own = (first + k < len(order)) & (text[order[at]] == np.arange(len(texts)))
                out[own, k] = margin[order[at[own]]]
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.c_[self.strongest(texts), np.ones(len(texts))] @ self.scale, -30, 30)))


def sentence_words(text: str) -> set[str]:
    """The distinct words of a text's sentences, as the kernel sees them."""
    return {w for w in text.lower().replace(".", " ").replace(",", " ").split() if 3 <= len(w) <= 40}


def single_words(words: list[str]) -> list[str]:
    """Those that the kernel sees as exactly one word."""
    seen = np.bincount(letters(words)[2], minlength=len(words))
    return [w for w, n in zip(words, seen) if n == 1]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the model to labelled texts; without both labels every text scores
    by the share of toxic ones.  Only a text's words matter, not their order, and
    of a repeated word no more than three."""
    y = np.array(toxic, bool)
    share = (y.sum() + 1) / (len(y) + 2)
    constant = np.array([0, 0, 0, np.log(share / (1 - share))])
    bags = [sorted(sentence_words(t)) for t in texts]
    clean = Counter(w for b, bad in zip(bags, y) if not bad for w in b)
    seen_bad = Counter(w for b, bad in zip(bags, y) if bad for w in b)
    bad_bags = [[w for w in b if MOSTLY_TOXIC * clean[w] <= seen_bad[w]] for b, bad in zip(bags, y) if bad]
    for w in seen_bad:
        if MOSTLY_TOXIC * clean[w] <= seen_bad[w]:
            clean.pop(w, None)
    if not clean or not any(bad_bags):
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), 0.0, constant)
    # First guess: words with stems that many toxic and few clean documents have.
    stems = lambda words: {w[i : i + n] for w in words for n in (4, 5, 6) for i in range(len(w) - n + 1)}
    in_bad = Counter(s for b in bad_bags for s in stems(b))
    in_clean = Counter(s for b, bad in zip(bags, y) if not bad for s in stems(b) if in_bad.get(s, 0) > 1)
    ratio = y.sum() / max(1, (~y).sum())
    value = {s: n * np.log((n + 0.1) / (in_clean.get(s, 0) * ratio + 0.5)) for s, n in in_bad.items() if n > 1}
    guess = lambda w: max((value.get(s, 0) for s in stems([w])), default=0)
    witnesses = Counter()
    for b in bad_bags:
        witnesses.update(sorted(b, key=lambda w: (-guess(w), w))[:4])
    del in_bad, in_clean, bags, seen_bad

    common = [w for w, _ in clean.most_common(4000)]
    rare = single_words(sorted(clean.keys() - set(common)))
    negatives = common + rare[:: max(1, len(rare) // 16000)]
    for step in range(4):
        positives = [w for w, _ in witnesses.most_common(4000)]
        chosen = positives[: LANDMARKS // 2] + negatives[:: max(1, len(negatives) * 2 // LANDMARKS)]
        landmarks = single_words(list(dict.fromkeys(chosen)))
        among = kernel_rows(landmarks, landmarks).astype(float)
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        root = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
        words = single_words(positives + negatives)
        is_bad = np.array([w in witnesses for w in words])
        counts = np.array([witnesses[w] if bad else min(clean[w], 20) for w, bad in zip(words, is_bad)], float)
        counts[is_bad] *= 0.5 * counts[~is_bad].sum() / counts[is_bad].sum()
        w = fit_svm(kernel_rows(words, landmarks) @ root.astype(np.float32), np.where(is_bad, 1.0, -1.0), counts / counts.mean(), 1.0)
        model = ToxicityModel(weight_table(landmarks, root @ w[:-1]), float(w[-1]), constant)
        # Next: the words by which the machine would tell the toxic documents.
        witnesses = Counter()
        for b in bad_bags:
            if b:
                units, starts, at = letters(b)
                margins = np.full(len(b), -9.0)
                np.maximum.at(margins, at, apply_weights(units, starts, model.table) + model.bias)
                best = np.argsort(-margins, kind="stable")[:5]
                witnesses.update(b[i] for i in best if margins[i] > 0 or i == best[0])
        margins = apply_weights(*letters(rare)[:2], model.table) + model.bias
        hard = [rare[i] for i in np.flatnonzero(margins > -0.5)]
        negatives = list(dict.fromkeys(negatives + hard[:4000]))

    x, target = np.concatenate([model.strongest(t) for t in text_blocks(texts)]), y.astype(float)
    x = np.c_[x, np.ones(len(x))]
    scale = np.zeros(4)
    for _ in range(50):  # ridge logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (p - target) + 0.3 * scale * [1, 1, 1, 0]
        scale -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-4)[:, None]) + 0.3 * np.diag([1, 1, 1, 1e-3]), slope)
    return ToxicityModel(model.table, model.bias, scale)


def few_copies(text: str) -> str:
    """The words of a text, each three times at most."""
    return " ".join(w for word, n in Counter(text.split()).items() for w in [word] * min(n, 3))


def train_on_tables(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model to at most ``documents`` labelled documents; rows with a null
    label or text are left out.  Whole texts are read, and tasks reduce them to their
    distinct words before these go to the driver."""

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(few_copies, batch.column(0).to_pylist()), pa.string()), batch.column(1)], ["text", "toxic"])

    chosen = (
        labels.select("doc_id", F.col("toxic").alias("__toxic")).where("__toxic IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("__text")).where("__text IS NOT NULL")
    rows = texts.join(chosen, "doc_id").orderBy("doc_id", "__toxic", "__text").select("__text", F.col("__toxic").cast("int"))
    table = rows.mapInArrow(reduce_texts, "text string, toxic int").toArrow()
    return train(table.column(0).to_pylist(), table.column(1).to_pylist())


def text_blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of a bounded number of letters; a longer text is alone."""
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= BLOCK_LETTERS:
            size += len(texts[end])
            end += 1
        yield texts[start:end]
        start = end


def score_batch(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """The scores of a column of texts, a bounded number of letters at a time."""
    return np.concatenate([np.zeros(0), *map(model.score, text_blocks([t or "" for t in column.to_pylist()]))])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold``
    on) for every whole text; null and empty texts score as texts without any
    toxic word."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_batch(shipped.value, batch.column(1)))], ["doc_id", "score"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = source.select("doc_id", F.lit(0.0).alias("score")).schema
    return source.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents, all columns, that score below ``threshold``."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_batch(shipped.value, batch.column(text)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
