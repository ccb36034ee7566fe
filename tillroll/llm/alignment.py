"""Which tokens of two tokenizers cover the same text, and how often pairs of them meet in a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text can be cut for both. These shared cuts are found by divide and conquer:
look for one close to the middle of a stretch by bisecting the other tokenizer's
ends, cut there and go on with both halves. A stretch without a shared cut is a
group: the smallest run of tokens that stands for the same bytes in both. All
stretches of a batch of texts are halved together, so the work is done on arrays.

How many documents hold two tokens over common bytes is counted for the whole corpus.
Documents are kept in blocks of bounded size. A block asks once for each pair it
holds; the counts are joined to the pairs asked for and go back to their block. So
a pair that every document holds is as many rows as there are blocks, not documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boundary_bpe import BoundaryBpe
from tillroll.llm.store import saved

#: Texts aligned at a time, and their bytes; a longer text is aligned alone.
ROWS, BATCH_BYTES = 200, 1 << 20
#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Blocks in a file. Parquet gathers a hundred rows before it looks at their size, and reads thousands at once.
BLOCKS_PER_FILE = 2
SEPARATORS = ",|;"


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    ids = range(model.get_piece_size())
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in zip(ids, map(model.id_to_piece, ids))
    ]


class Cuts(NamedTuple):
    """Shared cuts of two tokenizers: how many tokens of each come before every cut."""

    first: np.ndarray
    second: np.ndarray


def shared_cuts(ends: np.ndarray, others: np.ndarray, known: Cuts) -> Cuts:
    """All places where a token of both tokenizers ends.

    `ends` and `others` are the rising byte offsets at which their tokens end. `known`
    holds cuts to start from, the last one after the last token of both.
    """
    found = [known]
    low, high = (np.concatenate([[0], known.first])[:-1], known.first)
    low_other, high_other = (np.concatenate([[0], known.second])[:-1], known.second)
    while True:
        divisible = (high - low > 1) & (high_other - low_other > 1)
        low, high, low_other, high_other = (x[divisible] for x in (low, high, low_other, high_other))
        if not len(low):
            return Cuts(*(np.sort(np.concatenate(side)) for side in zip(*found, strict=True)))
        cut, cut_other = _cuts_near_middle(ends, others, low, high)
        has = cut > 0
        low, high, low_other, high_other, cut, cut_other = (
            x[has] for x in (low, high, low_other, high_other, cut, cut_other)
        )
        found.append(Cuts(cut, cut_other))
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
        low_other, high_other = np.concatenate([low_other, cut_other]), np.concatenate([cut_other, high_other])


def _cuts_near_middle(ends: np.ndarray, others: np.ndarray, low: np.ndarray, high: np.ndarray) -> Cuts:
    """For stretches of tokens [low, high) the shared cut closest to the middle; 0 where there is none inside."""
    middle, cut, cut_other = (low + high - 2) // 2, np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
    left, away = np.arange(len(low)), 0
    while len(left):
        for place in (middle[left] + away, middle[left] - away) if away else (middle[left],):
            inside = (place >= low[left]) & (place < high[left] - 1)
            at, place = left[inside], place[inside]
            other = np.searchsorted(others, ends[place])
            same = others[other] == ends[place]
            cut[at[same]], cut_other[at[same]] = place[same] + 1, other[same] + 1
        away += 1
        left = left[(cut[left] == 0) & ((middle[left] + away < high[left] - 1) | (middle[left] - away >= low[left]))]
    return Cuts(cut, cut_other)


class Aligned(NamedTuple):
    """A batch of texts: tokens of both tokenizers in a row, with how many of each come before the end of every text."""

    first: np.ndarray
    second: np.ndarray
    texts: Cuts
    cuts: Cuts
    ends: np.ndarray
    other_ends: np.ndarray


class Aligner:
    """Encodes texts with a byte-level vocabulary and a sentencepiece model, and aligns the tokens."""

    def __init__(self, vocabulary_path: str, model_path: str):
        self.coder = BoundaryBpe(vocabulary_path, special=False)
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.pieces = piece_bytes(self.model)
        self.sizes = np.array([*map(len, self.coder.tokens)], np.int64)
        self.other_sizes = np.array([*map(len, self.pieces)], np.int64)
        self.most = max(len(self.sizes), len(self.other_sizes))
        self.names = [f"{k}{separator}" for separator in SEPARATORS for k in range(self.most)]

    def align(self, texts: list[str | None]) -> Aligned:
        """Align texts, each behind one space. A text that one of the tokenizers doesn't give back has no tokens."""
        spaced = [f" {text}" if text else "" for text in texts]
        first = [self.coder.encode(text) for text in spaced]
        second = self.model.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(spaced):
            whole = text.encode()
            same = b"".join(map(self.coder.tokens.__getitem__, first[k])) == whole
            if not same or b"".join(map(self.pieces.__getitem__, second[k])) != whole:
                first[k], second[k] = [], []
        ends = Cuts(*(np.cumsum([*map(len, side)], dtype=np.int64) for side in (first, second)))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n[-1]) for side, n in zip((first, second), ends))
        ends_a, ends_b = np.cumsum(self.sizes[a]), np.cumsum(self.other_sizes[b])
        filled = np.diff(ends.first, prepend=0) > 0
        return Aligned(a, b, ends, shared_cuts(ends_a, ends_b, Cuts(*(n[filled] for n in ends))), ends_a, ends_b)

    def groups(self, batch: Aligned) -> list[str]:
        """The groups of every text: ids of both sides with a bar between, and a semicolon between groups."""
        a, b, cuts = batch.first, batch.second, batch.cuts
        kind_a, kind_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        kind_a[cuts.first - 1], kind_b[cuts.second - 1] = 1, 2
        group_a, group_b = np.cumsum(kind_a) - kind_a, (np.cumsum(kind_b) - kind_b) // 2
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], cuts.second])[group_a]] = a + kind_a * self.most
        order[np.arange(len(b)) + cuts.first[group_b]] = b + kind_b * self.most
        stops = [0, *(batch.texts.first + batch.texts.second).tolist()]
        named = [*map(self.names.__getitem__, order.tolist())]
        return ["".join(named[k:stop])[:-1] for k, stop in zip(stops, stops[1:])]

    def links(self, batch: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that share bytes: the number of their text, and first id x `most` + second id.

        Between two neighbouring ends of any token lies exactly one such pair.
        """
        inner = np.ones(len(batch.first), bool)
        inner[batch.cuts.first - 1] = False
        places = np.sort(np.concatenate([batch.ends[inner], batch.other_ends]), kind="stable")
        at = np.searchsorted(batch.ends, places)
        pairs = batch.first[at] * self.most + batch.second[np.searchsorted(batch.other_ends, places)]
        return np.searchsorted(batch.texts.first, at, side="right"), pairs


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None], int]]:
    """Ids and texts, so many at a time, with the bytes they take."""
    for batch in (part.slice(k, ROWS) for part in batches for k in range(0, part.num_rows, ROWS)):
        ids, texts, held, size = batch.column(0).to_pylist(), batch.column(1).to_pylist(), [], 0
        for k, text in enumerate(texts):
            held.append(k)
            size += len(text or "")
            if size >= BATCH_BYTES or k == len(texts) - 1:
                yield [ids[i] for i in held], [texts[i] for i in held], size
                held, size = [], 0


def _docs(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))


def aligned_groups(
    documents: DataFrame, vocabulary_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The groups of every text as (id, groups), written `a1,a2|b1;a3|b2,b3`; empty where there are no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(Aligner(vocabulary_path, model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in _batches(batches):
            groups = shared.value.groups(shared.value.align(texts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(groups, pa.string())], ["id", "groups"])

    return _docs(documents, id_column, text_column).mapInArrow(run, "id long, groups string")


#: A block: its documents with their figures, its pairs with how many documents hold each, and per document
#: (`held` many, in a row) the places of its pairs in that list and how often it has them.
BLOCK = (
    "block long, id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, held array<int>, place array<int>, times array<int>, pair array<long>, holders array<int>"
)
FIGURES = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
SCORED = (
    "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
)


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def _blocks(shared):
    """Align texts and put them in blocks."""

    def block(number: int, parts: list[tuple]) -> pa.RecordBatch:
        *figures, held, pairs, times = zip(*parts, strict=True)
        distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
        numbers = [*figures, held, [places], times, [distinct], [np.bincount(places, minlength=len(distinct))]]
        names = [field.split()[0] for field in BLOCK.split(", ")]
        columns = [pa.array([number], pa.int64())]
        for name, values in zip(names[1:], numbers, strict=True):
            flat = pa.array(np.concatenate(values).tolist() if name == "groups_sha256" else np.concatenate(values))
            kind = flat.type if name == "groups_sha256" else pa.int32() if name in ("held", "place", "times", "holders") else pa.int64()
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat.cast(kind)))
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, parts, size, number = shared.value, [], 0, TaskContext.get().partitionId() << 32
        for ids, texts, more in _batches(batches):
            batch = aligner.align(texts)
            n_a, n_b = (np.diff(side, prepend=0) for side in batch.texts)
            n_groups = np.diff(np.searchsorted(batch.cuts.first, batch.texts.first, side="right"), prepend=0)
            text, pairs = aligner.links(batch)
            keys, times = np.unique(text * aligner.most**2 + pairs, return_counts=True)
            held = np.bincount(keys // aligner.most**2, minlength=len(ids))
            digests = np.array([*map(_digest, aligner.groups(batch))], object)
            parts.append((ids, n_a, n_b, n_groups, n_a + n_b - n_groups, digests, held, keys % aligner.most**2, times))
            size += more
            if size >= BLOCK_BYTES:
                yield block(number, parts)
                parts, size, number = [], 0, number + 1
        if parts:
            yield block(number, parts)

    return run


def _score(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Figures of a block's documents, from the corpus-wide counts of its pairs."""
    value = lambda name: block.column(name).combine_chunks().flatten()
    counts, best = (np.zeros(len(value("pair")), np.int64) for _ in range(2))
    at = answers.column("at").to_numpy()
    counts[at], best[at] = answers.column("n").to_numpy(), answers.column("best").to_numpy()
    place, times, held = (value(name).to_numpy().astype(np.int64) for name in ("place", "times", "held"))
    ends = np.cumsum(held)
    total = lambda of: np.diff(np.concatenate([[0], np.cumsum(times * of[place])])[ends], prepend=0)
    columns = [*map(value, FIGURES), pa.array(total(best)), pa.array(total(counts))]
    return pa.table(columns, names=[*FIGURES, "n_best", "count_sum"])


def alignment_counts(
    documents: DataFrame, vocabulary_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Figures of the alignment of every text.

    Returns (id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum). Links
    are all pairs of tokens of the two sides that share bytes. A pair of ids counts
    once per document that holds it linked; `n_best` are the links whose count is the
    highest of their first id, ties included, and `count_sum` adds up the counts of
    all links. Null and empty texts, and texts that a tokenizer changes, have zeros
    and an empty digest. Repeated rows count each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(aligner := Aligner(vocabulary_path, model_path))
    blocks = saved(_docs(documents, id_column, text_column).mapInArrow(_blocks(shared), BLOCK), "alignment", maxRecordsPerFile=BLOCKS_PER_FILE)
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pair", "holders")).alias("at", "asked")).select(
        "block", "at", "asked.pair", "asked.holders"
    )
    counts = saved(asked.groupBy("pair").agg(F.sum("holders").alias("n")), "pair-counts")
    first = F.floor(F.col("pair") / aligner.most).alias("first")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))
    # One row per id of the first vocabulary at most, so it is always small enough to broadcast.
    ranked = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    answers = asked.join(ranked.select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair")
    answers = answers.select(F.col("block").alias("of"), "at", "n", "best").groupBy("of")
    return blocks.groupBy("block").cogroup(answers).applyInArrow(_score, SCORED)
