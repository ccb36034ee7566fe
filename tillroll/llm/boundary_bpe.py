"""Byte-level BPE of whole texts, cut where no token can reach across.

Two bytes that never stand next to each other inside any token of the vocabulary
mark a forced boundary: whatever surrounds them, no merge ever joins them. Pieces
of text are cut there, the fragments are encoded on their own and their ids put
in a row. Fragments are short and repeat a lot, so each task remembers a bounded
number of them, and a long run without spaces costs no more than its length.

Texts are read where they lie: nothing is shuffled, and a lost task is just run again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import PATTERN

#: Pieces and fragments that a task remembers, each.
REMEMBERED = 1 << 19
#: Texts handled at a time.
ROWS = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next after 255."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BoundaryBpe:
    """Encoder and decoder for a byte-level vocabulary file with ranked merges.

    With `special`, the strings of special tokens in a text become those tokens;
    else they are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        model, split = layout["model"], layout["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or layout["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        letters, ids = byte_letters(), model["vocab"]
        added = {token["content"]: token["id"] for token in layout["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, number in ids.items():
            if token not in added:
                self.tokens[number] = bytes(map(letters.__getitem__, token))
        self.joins = {pair for token in self.tokens for pair in zip(token, token[1:])}
        for token, number in added.items():
            self.tokens[number] = token.encode()
        self.special = added if special else {}
        self.single = [ids[letter] for letter in sorted(letters, key=letters.get)]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        self._start()

    def _start(self) -> None:
        self.pieces, self.fragments = {}, {}
        self.find = regex.compile(PATTERN).findall
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.around = regex.compile(f"({specials})").split if specials else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pieces", "fragments", "find", "around")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def cut(self, piece: bytes) -> list[bytes]:
        """The fragments of a piece between forced boundaries."""
        joins = self.joins
        places = [k for k, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in joins]
        return [piece[a:b] for a, b in zip([0, *places], [*places, len(piece)], strict=True)]

    def merge(self, fragment: bytes) -> list[int]:
        """Ids of a fragment: its bytes, joined pair by pair in the order of the merges' ranks."""
        ids, ranks, size = [self.single[b] for b in fragment], self.ranks, len(fragment)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        waiting = [(ranks[pair], k) for k, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            rank, k = heappop(waiting)
            gone = after[k]
            if gone >= size or ranks.get((ids[k], ids[gone])) != rank:
                continue  # one of the two has been joined with another since
            ids[k], ids[gone] = self.merged[rank], -1
            after[k] = right = after[gone]
            before[right] = k
            left = before[k]
            if right < size and (pair := (ids[k], ids[right])) in ranks:
                heappush(waiting, (ranks[pair], k))
            if left >= 0 and (pair := (ids[left], ids[k])) in ranks:
                heappush(waiting, (ranks[pair], left))
        return [i for i in ids if i >= 0]

    def _new_piece(self, piece: str) -> list[int]:
        ids, fragments = [], self.fragments
        for fragment in self.cut(piece.encode()):
            found = fragments.get(fragment)
            if found is None:
                if len(fragments) >= REMEMBERED:
                    fragments.clear()
                found = fragments[fragment] = self.merge(fragment)
            ids += found
        if len(self.pieces) >= REMEMBERED:
            self.pieces.clear()
        self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        ids, known, new = [], self.pieces.get, self._new_piece
        parts = self.around(text) if self.around else [text]
        for k, part in enumerate(parts):
            if k % 2:
                ids.append(self.special[part])
                continue
            for piece in self.find(part):
                ids += known(piece) or new(piece)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def lists(rows: list[list[int]]) -> pa.ListArray:
    """Lists of ids as an Arrow column."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode_whole_texts(
    documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text", special: bool = True
) -> DataFrame:
    """Token ids of every text and the text decoded from them: (id, ids, decoded).

    `vocabulary_path` is a file the calling process can read; its content is sent to
    the tasks. A null text is empty and has no ids; other columns are ignored, and
    repeated rows are encoded each.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(BoundaryBpe(vocabulary_path, special))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in (part.slice(k, ROWS) for part in batches for k in range(0, part.num_rows, ROWS)):
            ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
            decoded = pa.array([coder.decode(row) for row in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(ids), decoded], ["id", "ids", "decoded"])

    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, "id long, ids array<int>, decoded string")
