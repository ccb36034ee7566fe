"""Language-model scores: word counts, and a context-mixing model that reads every text in order.

Both learn from tables that grow with the corpus. The mixing model codes a text's
bytes one after the other, bit by bit. Several predictors, each with its own
context (up to five bytes before, across words; the beginning of the word after
the word before), know how often each byte followed their context in training.
Weights combine their opinions, and a last stage corrects the result by how such
predictions have turned out. Every text starts with weights learnt from all training
texts and goes on refining its own as it is read.

Contexts are counted by 55-bit hashes, none of which share a count but by chance.
Texts travel in blocks. A block lists its distinct pairs of context and next byte,
cut into parts by hash. All lists of a part meet in one task, which adds up the
counts and answers each block with the opinions on its own pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved
from tillroll.llm.words import lowered_words, text_bytes

#: Contexts of so many bytes before the predicted one; one more is the word's beginning with the word before.
ORDERS = (0, 1, 2, 3, 5)
PREDICTORS = len(ORDERS) + 1
#: Bytes of text in a block, and for each part of the hashed pairs. Small corpora are cut into so many blocks.
BLOCK_BYTES = 1 << 20
PART_BYTES = 1 << 19
LEAST_BLOCKS = 32
CELLS = 33
#: Bytes of a text after which its weights are refined, and how far.
SPAN = 16
RATE = 0.003
#: Steps of an opinion (log-odds) per unit, as it is kept in a byte.
STEPS = 8
#: Distinct words whose counts are sent to every task.
FREQUENT = 100_000
END = b""

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


class Mixer(NamedTuple):
    """Mixing weights per predictor and bit of a byte, and corrections per bit and cell."""

    weights: np.ndarray
    corrections: np.ndarray


def fresh_mixer() -> Mixer:
    """Equal weights and no corrections."""
    centres = 1 / (1 + np.exp(-(np.arange(CELLS) - CELLS // 2) / 2))
    return Mixer(np.full((PREDICTORS, 8), 1.5 / PREDICTORS, np.float32), np.tile(centres, (8, 1)).astype(np.float32))


def coded(text: bytes | None) -> bytes:
    """What the mixing model reads: each word with a space, then the end."""
    return b"".join(word + b" " for word in lowered_words(text)) + b"\n"


def _stirred(value: np.ndarray) -> np.ndarray:
    value = value * _PRIME
    return (value ^ (value >> np.uint64(31))) * _PRIME


def context_pairs(texts: list[bytes]) -> np.ndarray:
    """Per predictor and byte of the joined texts: the hashed context, with the byte itself in the low 8 bits."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(flat)) - np.repeat(begin, sizes)
    symbols = flat.astype(np.uint64)
    pairs = np.empty((PREDICTORS, len(flat)), np.uint64)

    def put(k: int, context: np.ndarray) -> None:
        mixed = _stirred(context + np.uint64(k + 1))
        pairs[k] = (mixed ^ (mixed >> np.uint64(32))) >> np.uint64(9) << np.uint64(8) | symbols

    context = np.zeros(len(flat), np.uint64)
    for back in range(max(ORDERS) + 1):
        if back:
            before = np.zeros(len(flat), np.uint64)
            before[back:] = symbols[:-back] + np.uint64(1)
            before[place < back] = 0
            context = _stirred(context + before)
        if back in ORDERS:
            put(ORDERS.index(back), context)

    starts = place == 0
    starts[1:] |= flat[:-1] == 32
    first = np.flatnonzero(starts)
    word = np.cumsum(starts) - 1
    inside = np.arange(len(flat)) - first[word]
    powers = np.cumprod(np.full(int(inside.max()) + 1, _PRIME, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[flat] * powers[inside])])
    whole = sums[np.append(first[1:], len(flat))] - sums[first]
    previous = np.concatenate([np.zeros(1, np.uint64), whole[:-1]])
    previous[place[first] == 0] = 0
    put(PREDICTORS - 1, _stirred(previous)[word] + sums[:-1] - sums[first][word])
    return pairs


def path_counts(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For sorted distinct pairs, how often their context was followed by a byte with the same first 0 to 8 bits."""
    counts = np.empty((9, len(pairs)), np.int64)
    for bits in range(9):
        group = pairs >> np.uint64(8 - bits)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        counts[bits] = np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(pairs))))
    return counts


def opinions(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each bit of a pair's byte, the surer the more often the context was seen; zero if it never was."""
    least = np.float32(0.05)
    odds = np.log((counts[1:].astype(np.float32) + least) / ((counts[:-1] - counts[1:]).astype(np.float32) + least))
    return np.ascontiguousarray(np.clip(np.rint(STEPS * odds), -127, 127).astype(np.int8).T)


def _order(pairs: np.ndarray) -> np.ndarray:
    """Indices that sort pairs: by as many high bits as leave room for the place, then the few rows still out of order."""
    room = np.uint64(max(1, int(len(pairs) - 1).bit_length()))
    keys = np.sort(pairs << np.uint64(1) >> room << room | np.arange(len(pairs), dtype=np.uint64))
    order = (keys & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64)
    return order[np.argsort(pairs[order], kind="stable")]


def read_texts(texts: list[bytes], which: np.ndarray, known: np.ndarray, mixer: Mixer, together: bool = False) -> tuple[np.ndarray, Mixer]:
    """Log10 probability of every text, read in order, and the mixer as the longest text leaves it.

    `which` has, per byte of the joined texts and predictor, the row of `known` with its
    opinions. Each text refines weights and corrections of its own, or all the same ones if `together`.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-sizes, kind="stable")
    begin, end = (np.cumsum(sizes) - sizes)[order], np.cumsum(sizes)[order]
    flat = np.frombuffer(b"".join(texts), np.uint8)
    active = len(texts) - np.searchsorted(np.sort(sizes), np.arange(0, sizes.max(), SPAN), "right")
    weights = np.repeat(mixer.weights[None], len(texts), 0)
    corrections = np.repeat(mixer.corrections[None], len(texts), 0).reshape(-1)
    cells = (np.arange(len(texts) * 8).reshape(-1, 1, 8) * CELLS + CELLS // 2).astype(np.int32)
    costs = np.zeros(len(texts))
    for step, n in enumerate(active.tolist()):
        at = begin[:n, None] + np.arange(step * SPAN, (step + 1) * SPAN)
        there = at < end[:n, None]
        at = np.minimum(at, end[:n, None] - 1)
        bits = _BITS[flat[at]]
        views = known[which[at]] * np.float32(1 / STEPS)
        total = np.clip(np.einsum("tskb,tkb->tsb", views, weights[:n]), -16, 16)
        plain = 1 / (1 + np.exp(-total))
        # Opinions are on the bit that came; corrections are kept for a 1.
        cell = cells[:n] + np.clip(np.rint(np.where(bits, total, -total) * 2), -(CELLS // 2), CELLS // 2).astype(np.int32)
        corrected = corrections[cell]
        chance = 0.5 * plain + 0.5 * np.where(bits, corrected, 1 - corrected)
        costs[:n] += (np.log10(np.clip(chance, 1e-6, 1 - 1e-6)).sum(2) * there).sum(1)
        weights[:n] += np.einsum("tskb,tsb->tkb", views, np.float32(RATE) * (1 - plain) * there[:, :, None])
        corrections[cell] = corrected + np.float32(0.02) * there[:, :, None] * (bits - corrected)
        if together:
            weights[:n] = weights[:n].mean(0)
            shared = corrections.reshape(len(texts), -1)
            shared[:n] = shared[:n].mean(0)
    scores = np.empty(len(texts))
    scores[order] = costs
    return scores, Mixer(weights[0], corrections.reshape(-1, 8, CELLS)[0])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    for batch in batches:
        for text, training in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            words = [*lowered_words(text), END]
            counts.update(words if training else dict.fromkeys(words, 0))
            if len(counts) >= 1_000_000:
                yield held()
                counts.clear()
    yield held()


def learn_counts(documents: DataFrame, training: Column, text_column: str = "text") -> DataFrame:
    """(word, n): every word of all texts and how often it is in those where `training` holds, which may be never.

    The end of a text is the empty word. A null text is only its end.
    """
    counted = documents.select(text_column, F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(_count_words, "word binary, n long")
    return saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")


def _cut_blocks(most: int):
    """Texts as the mixing model reads them, many to a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, taught, size, number = [], [], [], 0, TaskContext.get().partitionId() << 32

        def held() -> pa.RecordBatch:
            columns = [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())), pa.array([taught], pa.list_(pa.bool_()))]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "texts", "taught"])

        for batch in batches:
            for own, text, training in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                ids.append(own)
                texts.append(coded(text))
                taught.append(training)
                size += len(texts[-1])
                if size >= most:
                    yield held()
                    ids, texts, taught, size, number = [], [], [], 0, number + 1
        if ids:
            yield held()

    return run


def _list_pairs(parts: int):
    """Per block and part its distinct pairs, sorted, and how often they are in its training texts."""
    bounds = np.array([(k << 63) // parts for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, taught = batch.column(2)[row].as_py(), batch.column(3)[row].as_py()
                flags = np.repeat(np.array(taught, np.uint64), [len(text) for text in texts])
                keys = np.sort((context_pairs(texts) << np.uint64(1) | flags).reshape(-1))
                pairs = keys >> np.uint64(1)
                first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
                n = np.add.reduceat((keys & np.uint64(1)).astype(np.int32), first, dtype=np.int32)
                pairs = pairs[first]
                cuts = np.concatenate([[0], np.searchsorted(pairs, bounds), [len(pairs)]])
                filled = np.flatnonzero(np.diff(cuts))
                columns = [
                    pa.array(filled, pa.int32()),
                    pa.array([batch.column(0)[row].as_py()] * len(filled), pa.int64()),
                    pa.array([pairs[cuts[k] : cuts[k + 1]].tobytes() for k in filled], pa.binary()),
                    pa.array([n[cuts[k] : cuts[k + 1]].tobytes() for k in filled], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "pairs", "n"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Opinions on the pairs of every block in a part, with and without the block's own texts."""
    lists = [np.frombuffer(data, np.uint64) for data in asked["pairs"].to_pylist()]
    counts = [np.frombuffer(data, np.int32) for data in asked["n"].to_pylist()]
    joined = np.concatenate(lists)
    order = _order(joined)
    ranked = joined[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    first = np.flatnonzero(new)
    paths = path_counts(ranked[first], np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), first))
    known = opinions(paths)
    place = np.empty(len(joined), np.int64)
    place[order] = np.cumsum(new) - 1
    full, left, start = [], [], 0
    for pairs, n in zip(lists, counts, strict=True):
        own = place[start : start + len(pairs)]
        full.append(known[own].tobytes())
        left.append(opinions(paths[:, own] - path_counts(pairs, n.astype(np.int64))).tobytes())
        start += len(pairs)
    columns = [asked["part"], asked["block"], pa.array(full, pa.binary()), pa.array(left, pa.binary())]
    return pa.table(columns, names=["part", "block", "known", "left"])


def _opened(block: pa.Table, answers: pa.Table, column: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A block's texts, the opinions on its pairs, and which of them each byte and predictor has."""
    texts = block["texts"][0].as_py()
    answers = answers.sort_by("part")
    known = np.frombuffer(b"".join(answers[column].to_pylist()), np.int8).reshape(-1, 8)
    pairs = context_pairs(texts)
    order = _order(pairs.reshape(-1))
    ranked = pairs.reshape(-1)[order]
    which = np.empty(len(order), np.int32)
    which[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
    return texts, np.ascontiguousarray(which.reshape(pairs.shape).T), known


def _teach(block: pa.Table, answers: pa.Table) -> pa.Table:
    texts, which, known = _opened(block, answers, "left")
    taught = block["taught"][0].as_py()
    which = which[np.repeat(taught, [len(text) for text in texts])]
    texts = [text for text, training in zip(texts, taught, strict=True) if training]
    mixer = read_texts(texts, which, known, fresh_mixer(), together=True)[1] if texts else fresh_mixer()
    columns = [pa.array([float(len(which))]), *(pa.array([part.astype(np.float32).tobytes()], pa.binary()) for part in mixer)]
    return pa.table(columns, names=["size", "weights", "corrections"])


def learn_mixer(blocks: DataFrame, answers: DataFrame) -> Mixer:
    """The mixer that texts start with: the mean of what the training texts of each block arrive at, by their size."""
    left = answers.select("part", "block", "left").groupBy("block")
    taught = blocks.groupBy("block").cogroup(left).applyInArrow(_teach, "size double, weights binary, corrections binary")
    rows = taught.where("size > 0").collect()
    if not rows:
        return fresh_mixer()
    sizes = [row["size"] for row in rows]
    mean = lambda name, like: np.average([np.frombuffer(row[name], np.float32) for row in rows], 0, sizes).astype(np.float32).reshape(like.shape)
    return Mixer(*(mean(name, like) for name, like in zip(Mixer._fields, fresh_mixer(), strict=True)))


def _frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Counts of the most frequent words, at most `most`: all words above the least count that allows it."""
    level = F.floor(F.log2("n") * 4)
    least, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    rows = counts.where(level >= least).collect() if least is not None else []
    return {bytes(word): n for word, n in rows}


def _score(frequent, mixer: Mixer):
    """Per document the mixing model's score, the sum of count logarithms over its frequent words, and its rarer words."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts, which, known = _opened(block, answers, "known")
        scores, _ = read_texts(texts, which, known, mixer)
        counts, rows = frequent.value, []
        for own, text, score in zip(block["ids"][0].as_py(), texts, scores.tolist(), strict=True):
            words = [*text.split(), END]
            rare, n_rare, logs = [], [], 0.0
            for word, n in Counter(words).items():
                if (seen := counts.get(word)) is None:
                    rare.append(word)
                    n_rare.append(n)
                else:
                    logs += math.log10(seen + 1) * n
            rows.append((own, len(words), len(words) - sum(n_rare), logs, score, rare, n_rare))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.table(
            [pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)],
            names=["id", "n_tokens", "n_known", "logs", "score", "rare", "n_rare"],
        )

    return run


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document, learning from the rows where `training` holds.

    Tokens are a text's words (split at ASCII white space, A-Z lower-cased) and one end.
    Returns per document: id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word counts with one added to
    each, one word more than the known ones being possible) and score (log10
    probability by the mixing model). A null text is only its end.
    """
    spark = documents.sparkSession
    words = learn_counts(documents, training, text_column)
    counts = words.where("n > 0")
    size, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    held = documents.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0]
    docs = documents.select(F.col(id_column).cast("long").alias("id"), text_column, F.coalesce(training, F.lit(False)).alias("taught"))
    cut = _cut_blocks(min(BLOCK_BYTES, held // LEAST_BLOCKS + 1))
    blocks = saved(docs.mapInArrow(cut, "block long, ids array<long>, texts array<binary>, taught array<boolean>"), "blocks")
    parts = held // PART_BYTES + 8
    asked = blocks.mapInArrow(_list_pairs(parts), "part int, block long, pairs binary, n binary")
    schema = "part int, block long, known binary, left binary"
    answers = saved(asked.groupBy("part").applyInArrow(_answer, schema), "opinions", compression="zstd")

    frequent = spark.sparkContext.broadcast(_frequent(counts, FREQUENT))
    schema = "id long, n_tokens long, n_known long, logs double, score double, rare array<binary>, n_rare array<long>"
    read = _score(frequent, learn_mixer(blocks, answers))
    scored = saved(blocks.groupBy("block").cogroup(answers.select("part", "block", "known").groupBy("block")).applyInArrow(read, schema), "scored")
    rare = scored.select("id", F.explode(F.arrays_zip("rare", "n_rare")).alias("x")).select("id", "x.rare", "x.n_rare")
    found = (
        rare.join(counts.withColumnRenamed("word", "rare"), "rare")
        .groupBy("id")
        .agg(F.sum("n_rare").alias("more"), F.sum(F.log10(F.col("n") + 1) * F.col("n_rare")).alias("more_logs"))
    )
    nothing = F.lit(0)
    return scored.join(found, "id", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", nothing)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", nothing) - F.col("n_tokens") * F.log10(F.lit(float(total + size + 1)))).alias("base_score"),
        "score",
    )
