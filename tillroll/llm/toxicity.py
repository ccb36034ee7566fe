"""Toxicity scores from a bag of subword embeddings.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself; a text's is the mean over its words, and a linear softmax turns it
into the probability of the label. Embeddings and softmax are trained together.
A misspelt word never seen in training shares most n-grams with the right
spelling, and so its vector. Insults are a small part of most toxic texts, so
the mean is scaled before the softmax to keep a single word's share visible.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import labelled_sample
from tillroll.llm.words import plain_words, text_bytes

BUCKETS = 1 << 18
DIMENSIONS = 4
SCALE = 100.0
#: Labelled rows to learn from, at most, and the largest text among them in bytes.
MOST_ROWS = 6000
MOST_BYTES = 1 << 16
#: A word is learnt from if it is in this part of the texts, or parts the labels by this many standard errors.
COMMON = 0.1
CLEAR = 5.0
#: Most words held near zero, and how firmly.
MOST_PLAIN = 30_000
NEUTRAL = 100.0
#: Neutral words added to every text's mean, so that one odd word does not decide over a text of a few.
PADDING = 30
CACHED_WORDS = 1 << 18
#: A run of letters over so many bytes is taken as pieces of so many characters, which share the longest n-gram less one.
LONG = 64
PIECE = 24


class Model(NamedTuple):
    """Per bucket its vector's two softmax logits, and the softmax's bias."""

    logits: np.ndarray
    bias: float


def pieced_words(text: bytes | None) -> list[bytes]:
    """The text's words, with long ones in pieces.

    Where a script sets no spaces, a whole sentence is one run of letters. Its
    pieces count as words, so that an insult weighs as much there as elsewhere.
    A piece starts with a space and has the run's borders marked.
    """
    words = plain_words(text)
    if not words or max(map(len, words)) <= LONG:
        return words
    found = []
    for word in words:
        if len(word) <= LONG:
            found.append(word)
            continue
        marked = "<" + word.decode("utf-8", "ignore") + ">"
        found += [b" " + marked[k : k + PIECE].encode() for k in range(0, len(marked) - 4, PIECE - 4)]
    return found


def grams(word: bytes) -> list[int]:
    """Buckets of the character n-grams of 3 to 5 of a word with its borders marked, or of a piece, and of the whole."""
    marked = word[1:].decode() if word.startswith(b" ") else "<" + word.decode("utf-8", "ignore") + ">"
    parts = {marked[k : k + n] for n in (3, 4, 5) for k in range(len(marked) - n + 1)} | {marked + "="}
    return [xxhash.xxh3_64_intdigest(part) % BUCKETS for part in sorted(parts)]


def _taught(bags: list[Counter], labels: np.ndarray) -> set[bytes]:
    """Words to learn from: those in many texts, and rarer ones that clearly go with a label.

    The others could only recall the labels of the few texts that hold them.
    """
    spread, toxic = Counter(w for bag in bags for w in bag), Counter(w for bag, y in zip(bags, labels, strict=True) if y for w in bag)
    n, n1 = len(bags), int(labels.sum())
    taught = set()
    for word, count in spread.items():
        part = count / n
        error = np.sqrt(max(part * (1 - part), 1e-12) * (1 / n1 + 1 / (n - n1)))
        apart = abs(toxic[word] / n1 - (count - toxic[word]) / (n - n1)) / error
        if part >= COMMON or (count >= 3 and apart >= CLEAR):
            taught.add(word)
    return taught


def fit(texts: list[bytes], labels: list[int], epochs: int = 100, rate: float = 0.05, decay: float = 1e-5) -> Model:
    """Train embeddings and softmax together by Adam over all given texts at once.

    Words that are not taught are held near a logit of zero, by how often they
    occur, so that n-grams they share with insults don't count against them.
    """
    classes = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 4.0 if classes.any() else -4.0)
    known: dict[bytes, bytes] = {}  # one copy of every word, however many texts have it
    bags = [Counter(known.setdefault(word, word) for word in pieced_words(text)) for text in texts]
    taught = _taught(bags, classes)
    ids: dict[bytes, int] = {}
    docs, words, shares = [0], [0], [0.0]
    ids[b""] = 0
    for k, bag in enumerate(bags):
        total = sum(bag.values()) + PADDING
        for word in taught.intersection(bag):
            docs.append(k)
            words.append(ids.setdefault(word, len(ids)))
            shares.append(bag[word] / total)
    docs, words, shares = np.array(docs), np.array(words), np.array(shares, np.float32)
    rest = Counter()
    for bag in bags:
        total = sum(bag.values()) + PADDING
        for word in bag.keys() - taught:
            rest[word] += bag[word] / total
    plain = np.zeros(len(ids) + min(len(rest), MOST_PLAIN), np.float32)
    for word, part in rest.most_common(MOST_PLAIN):
        plain[ids.setdefault(word, len(ids))] = part / len(texts)
    del bags, known, rest
    own = [grams(word) for word in ids]
    sizes = np.array([len(g) for g in own])
    flat = np.concatenate([np.array(g) for g in own])
    owner, part = np.repeat(np.arange(len(own)), sizes), np.repeat(1.0 / sizes, sizes).astype(np.float32)

    random = np.random.default_rng(11)
    table = np.zeros((DIMENSIONS, BUCKETS), np.float32)
    weight = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)[classes]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, weight, bias)]

    def gather(row: np.ndarray) -> np.ndarray:
        return np.bincount(owner, part * row[flat], len(own))

    def scatter(row: np.ndarray) -> np.ndarray:
        return np.bincount(flat, part * row[owner], BUCKETS)

    for step in range(1, epochs + 1):
        vectors = np.stack([gather(row) for row in table], 1)
        means = SCALE * np.stack([np.bincount(docs, shares * v[words], len(texts)) for v in vectors.T], 1)
        scores = means @ weight + bias
        odds = np.exp(scores - scores.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) / len(texts)
        back = SCALE * (error @ weight.T)
        pull = np.stack([np.bincount(words, shares * row[docs], len(own)) for row in back.T], 1)
        pull += NEUTRAL * plain[:, None] * (vectors @ weight @ weight.T)
        slopes = (np.stack([scatter(row) for row in pull.T]) + decay * table, means.T @ error, error.sum(0))
        for value, slope, (mean, square) in zip((table, weight, bias), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    apart = weight[:, 1] - weight[:, 0]
    return Model((SCALE * apart @ table).astype(np.float32), float(bias[1] - bias[0]))


class _WordLogits(dict):
    """What a word adds to a text's logit before averaging, kept for a bounded number of words."""

    def __init__(self, model: Model):
        super().__init__()
        self.logits = model.logits

    def __missing__(self, word: bytes) -> float:
        value = float(self.logits[grams(word)].mean())
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def _scores(texts: pa.Array, of: _WordLogits, bias: float) -> np.ndarray:
    logits = []
    for text in text_bytes(texts):
        words = pieced_words(text)
        logits.append(sum(map(of.__getitem__, words)) / (len(words) + PADDING) + bias)
    return 1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -500, 500)))


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_rows: int = MOST_ROWS,
    most_bytes: int = MOST_BYTES,
) -> Model:
    """Fit a model on at most about `most_rows` labelled documents of at most `most_bytes` bytes.

    Toxic and other documents are taken in equal numbers where there are enough.
    Rows without a label (0 or 1) or text teach nothing.
    """
    asked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, label_column)
    sample = labelled_sample(asked, label_column, id_column, most_rows)
    texts = documents.select(id_column, text_column).where(F.octet_length(text_column) <= most_bytes)
    rows = texts.join(F.broadcast(sample), id_column).select(id_column, text_column, label_column).collect()
    rows.sort(key=lambda row: row[0])
    return fit([row[1].encode() for row in rows], [row[2] for row in rows])


def score_toxicity(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per document, from 0 to 1; a null or wordless text gets the score of the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _WordLogits(shared.value)
        for batch in batches:
            scores = pa.array(_scores(batch.column(1), of, shared.value.bias), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, "id long, score double")


def without_toxic(documents: DataFrame, model: Model, threshold: float, text_column: str = "text") -> DataFrame:
    """The documents that score below the threshold, in their own columns. Nothing is shuffled."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _WordLogits(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), of, shared.value.bias) < threshold))

    return documents.mapInArrow(run, documents.schema)
