"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every run of words of every benchmark item. Training text
streams through it word by word; the state always stands for the longest run of
words ending here that also occurs in some item. Where that run reaches the
window length, the words of the window are hit.

The items are cut into automata of a bounded number of words, which every task
holds one after the other, so memory does not grow with the benchmark.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import plain_words, text_bytes

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Most benchmark words held by one automaton (about 500 bytes of memory each).
MAX_WORDS = 200_000


class WindowAutomaton:
    """Finds the windows of benchmark items in a stream of words.

    A window is `size` consecutive words of an item, or a whole item that has
    fewer. `next`, `link` and `length` are the automaton's transitions, suffix
    links and longest run per state.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], size: int):
        self.size = size
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = array("q", [-1]), array("q", [0])
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item, words in items:
            self._mark(item, words)
        self.nearest = array("q", [0]) * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _add(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for `word` after `state`'s longest run, parted from longer runs that share its state."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, item: int, words: list[bytes]) -> None:
        """Note the item at the states that stand for its windows."""
        size, state, matched = min(self.size, len(words)), 0, 0
        for word in words:
            state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if matched >= size:
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Merged [start, end) word ranges inside windows, and the items whose windows occur."""
        state = matched = 0
        spans: list[list[int]] = []
        items: set[int] = set()
        moves, link, length, nearest = self.next, self.link, self.length, self.nearest
        for at, word in enumerate(words, 1):
            to = moves[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = moves[state].get(word)
                matched = length[state]
                if to is None:
                    matched = 0
                    continue
            state, matched = to, matched + 1
            found = nearest[state]
            while found > 0:
                for size, owners in self.windows[found].items():
                    if size <= matched:
                        start = at - size
                        items |= owners
                        while spans and spans[-1][0] >= start:
                            spans.pop()
                        if spans and spans[-1][1] >= start:
                            spans[-1][1] = at
                        else:
                            spans.append([start, at])
                found = nearest[link[found]] if link[found] > 0 else 0
        return spans, items


def _automata(benchmark: DataFrame, size: int, most: int) -> list:
    """Automata over the benchmark's items, each with at most `most` words (one item at least), as broadcasts."""
    spark, shards, held, count = benchmark.sparkSession, [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where("text is not null").toLocalIterator()
    for item, text in rows:
        words = plain_words(text.encode())
        if held and count + len(words) > most:
            shards.append(spark.sparkContext.broadcast(held))
            held, count = [], 0
        if words:
            held.append((item, words))
            count += len(words)
    return [*shards, spark.sparkContext.broadcast(held)] if held else shards


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the given ranges of words and what stands between those words."""
    bounds = [m.span() for m in _WORD.finditer(text)]
    kept, start = [], 0
    for first, end in spans:
        kept.append(text[start : bounds[first][0]])
        start = bounds[end - 1][1]
    return b"".join([*kept, text[start:]])


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scan(shards: list, size: int, cleaned: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WindowAutomaton(shards[0].value, size) if len(shards) == 1 else None
        for batch in batches:
            texts = text_bytes(batch.column(1))
            spans: list[list[list[int]]] = [[] for _ in texts]
            items: list[set[int]] = [set() for _ in texts]
            counts = [0] * len(texts)
            for shard in shards or [None]:
                own = automaton or (WindowAutomaton(shard.value, size) if shard else None)
                for k, text in enumerate(texts):
                    words = plain_words(text)
                    counts[k] = len(words)
                    if own:
                        found, owners = own.hits(words)
                        spans[k] += found
                        items[k] |= owners
            spans = [_merged(s) for s in spans]
            columns = [
                batch.column(0).cast(pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                pa.array([sorted(i) for i in items], pa.list_(pa.int64())),
            ]
            names = ["id", "n_words", "n_hit", "items"]
            if cleaned:
                clean = [t and (_without(t, s) if s else t) for t, s in zip(texts, spans, strict=True)]
                columns.append(pa.array(clean, pa.binary()).cast(pa.string()))
                names.append("clean")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    cleaned: bool = False,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Words of each document that lie inside a window of a benchmark item.

    `benchmark` has integer item_id and text; `documents` unique integer ids.
    Returns (id, n_words, n_hit, items) and, if `cleaned`, `clean`: the text
    without its hit words. `items` are the sorted distinct ids of items with a
    window in the document. A null text has no words (and stays null); null,
    wordless or missing items never match.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_words long, n_hit long, items array<long>" + ", clean string" * cleaned
    return docs.mapInArrow(_scan(_automata(benchmark, window, max_words), window, cleaned), schema)


def decontaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text_column: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Hit words are cut out of the text. A document of which more than
    `max_coverage` of the words are hit is dropped whole. Rows are changed where
    they are; nothing is shuffled.
    """
    place = documents.columns.index(text_column)
    shards = _automata(benchmark, window, max_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tried() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held.append(batch)
                yield pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column(place)], ["id", "text"])

        held: list[pa.RecordBatch] = []
        for found in _scan(shards, window, True)(tried()):
            batch = held.pop()
            columns = batch.columns
            columns[place] = found.column("clean").cast(batch.column(place).type)
            counts = zip(found.column("n_words").to_pylist(), found.column("n_hit").to_pylist(), strict=True)
            kept = pa.array([hit <= max_coverage * words for words, hit in counts], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(kept)

    return documents.mapInArrow(run, documents.schema)
