"""Byte-level BPE: encoding to token ids by ranked merges, and decoding back.

Texts are split into pieces by the tokenizer's pattern. A piece is encoded by
Spark's higher-order functions: its bytes are an array of token ids, and a fold
merges the adjacent pair of the lowest rank until none is left. The ranks are
one literal array, a hash table without collisions, so looking up a pair reads
two places.

Pieces repeat, so they are encoded once where that pays: all pieces are counted,
a bounded number of the most frequent ones is encoded up front, and only rarer
ones are encoded within their document. No text is ever shuffled.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved

#: Splits text into pieces, which are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces encoded up front, at most.
FREQUENT = 600_000
#: Texts handled at a time.
ROWS = 200
#: The fold takes a step per byte over all pairs left; longer pieces are left to the tokenizer library.
LONGEST = 48
SLOTS = 1 << 17
_GROUPS_PRIME, _PLACES_PRIME, _STRIDE = 32_749, 1_000_003, 7_919


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def pair_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """Rank of every two tokens that join to a token, by first id x 65536 + second id."""
    return {
        (ranks[token[:k]] << 16) + ranks[token[k:]]: rank
        for token, rank in ranks.items()
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    }


def hash_table(pairs: dict[int, int]) -> tuple[list[int], list[int]]:
    """A table without collisions: pair p stands at (p mod a prime + shift of its group) mod slots, with its rank.

    Large groups choose their shift first, pairs alone in their group take what is left.
    """
    groups: dict[int, list[int]] = {}
    for pair in pairs:
        groups.setdefault(pair % _GROUPS_PRIME, []).append(pair)
    slots = max(SLOTS, 1 << (len(pairs) * 9 // 8).bit_length())
    shifts, table, last = [0] * _GROUPS_PRIME, [-(1 << 20)] * slots, 0
    for group in sorted(groups, key=lambda g: -len(groups[g])):
        starts, shift = [pair % _PLACES_PRIME for pair in groups[group]], 0
        if len(starts) == 1:
            last = next(k for k in range(last, slots) if table[k] < 0)
            shift = (last - starts[0]) % slots
        while any(table[(k + shift) % slots] >= 0 for k in starts) or len({(k + shift) % slots for k in starts}) < len(starts):
            shift = (shift + _STRIDE) % slots
        shifts[group] = shift
        for pair, start in zip(groups[group], starts, strict=True):
            table[(start + shift) % slots] = (pair << 16) + pairs[pair]
    return shifts, table


def _literal(values: list[int], kind: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


class Merges:
    """The ranked merges as a Spark expression."""

    def __init__(self, ranks: dict[bytes, int]):
        shifts, table = hash_table(pair_ranks(ranks))
        self.slots = len(table)
        self.shifts, self.table = _literal(shifts, "int"), _literal(table, "bigint")
        self.bytes = _literal([ranks[bytes([b])] for b in range(256)], "bigint")

    def _rank(self, pair: Column) -> Column:
        """Rank of a pair of adjacent tokens; null if they don't join."""
        shift = F.get(self.shifts, (pair % _GROUPS_PRIME).cast("int"))
        found = F.get(self.table, ((pair % _PLACES_PRIME + shift) % self.slots).cast("int")) - pair * 65536
        return _let(found, lambda r: F.when((r >= 0) & (r < 65536), r))

    def _step(self, state: Column) -> Column:
        """Merge the leftmost pair of the lowest rank. Where none joins, the state is marked by a last null."""
        size = F.size(state)
        pairs = F.zip_with(
            F.slice(state, 1, size - 1), F.slice(state, 2, size), lambda a, b: a * F.lit(65536).cast("bigint") + b
        )

        def merged(ranks: Column) -> Column:
            lowest = F.array_min(ranks)
            joined = lambda at: F.concat(
                F.slice(state, 1, at - 1), F.array(F.get(ranks, at - 1)), F.slice(state, at + 2, size)
            )
            ended = F.array_append(state, F.lit(None).cast("bigint"))
            return F.when(lowest.isNull(), ended).otherwise(_let(F.array_position(ranks, lowest).cast("int"), joined))

        return F.when(F.element_at(state, -1).isNull(), state).otherwise(_let(F.transform(pairs, self._rank), merged))

    def encode(self, piece: Column) -> Column:
        """Token ids of a piece given as the array of its bytes."""
        start = F.transform(piece, lambda b: F.get(self.bytes, b))
        return F.array_compact(F.aggregate(piece, start, lambda state, _: self._step(state))).cast("array<int>")


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, counts = regex.compile(PATTERN).findall, Counter()

    def held() -> pa.RecordBatch:
        rows = [(piece.encode(), n) for piece, n in counts.items() if n > 1]
        pieces, n = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(n, pa.int64())], ["piece", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(find(text or ""))
            if len(counts) >= 500_000:
                yield held()
                counts.clear()
    yield held()


def _nested(rows: list[list[bytes]]) -> pa.ListArray:
    """Lists of pieces as an Arrow column of lists of arrays of bytes."""
    pieces = [piece for row in rows for piece in row]
    flat = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32)
    inner = pa.ListArray.from_arrays(_ends(pieces), pa.array(flat))
    return pa.ListArray.from_arrays(_ends(rows), inner)


def _ends(rows: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())


def _split(frequent):
    """Per document its pieces: places in the list of frequent ones or, below zero, in its own list of others.

    Others come as arrays of bytes for the fold; longer ones than it takes come apart, as text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, known = regex.compile(PATTERN).findall, {piece: k for k, piece in enumerate(frequent.value[0].to_pylist())}
        for batch in (part.slice(k, ROWS) for part in batches for k in range(0, part.num_rows, ROWS)):
            codes, short, long = [], [], []
            for text in batch.column(1).to_pylist():
                others: dict[str, int] = {}
                places = [
                    k if (k := known.get(piece)) is not None else others.setdefault(piece, -1 - len(others))
                    for piece in find(text or "")
                ]
                coded = [piece.encode() for piece in others]
                codes.append(np.array(places, np.int32).tobytes())
                short.append([piece if len(piece) <= LONGEST else b"" for piece in coded])
                long.append([piece for piece in coded if len(piece) > LONGEST])
            columns = [batch.column(0), pa.array(codes, pa.binary()), _nested(short), pa.array(long, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "codes", "short", "long"])

    return run


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An array of id lists as all ids in a row, and where each list starts and how long it is."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes


def _gather(places: np.ndarray, lists: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of the lists at `places`, in a row."""
    flat, starts, sizes = lists
    length = sizes[places]
    ends = np.cumsum(length)
    return flat[np.arange(length.sum()) + np.repeat(starts[places] - ends + length, length)]


def _join(frequent, shared_ranks, digests: bool):
    """Put each document's token ids together, and decode them by joining the tokens' bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = shared_ranks.value, _flat(frequent.value[1])
        tokens, library = [b""] * (max(ranks.values()) + 1), None
        for token, rank in ranks.items():
            tokens[rank] = token
        kinds = [pa.string()] * 2 if digests else [pa.list_(pa.int32()), pa.binary()]
        for batch in (part.slice(k, ROWS) for part in batches for k in range(0, part.num_rows, ROWS)):
            _, codes, short, long = batch.columns
            own, starts, sizes = _flat(short.flatten())
            if longer := [piece for pieces in long.to_pylist() for piece in pieces]:
                library = library or tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
                encoded = [library.encode_ordinary(piece.decode()) for piece in longer]
                at, lengths = np.flatnonzero(sizes == 0), np.array([*map(len, encoded)])
                starts[at], sizes[at] = len(own) + np.cumsum(lengths) - lengths, lengths
                own = np.concatenate([own, *encoded])
            per_text = np.array([len(text) // 4 for text in codes.to_pylist()], np.int64)
            places = np.frombuffer(b"".join(codes.to_pylist()), np.int32).astype(np.int64)
            others = short.value_lengths().to_numpy().astype(np.int64)
            rare = places < 0
            own_places = (np.repeat(np.cumsum(others) - others, per_text) - places - 1)[rare]
            length = np.empty(len(places), np.int64)
            length[~rare], length[rare] = known[2][places[~rare]], sizes[own_places]
            ids = np.empty(length.sum(), np.int32)
            is_rare = np.repeat(rare, length)
            ids[~is_rare], ids[is_rare] = _gather(places[~rare], known), _gather(own_places, (own, starts, sizes))
            stops = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(per_text)])].tolist()
            listed = ids.tolist()
            rows = [listed[a:b] for a, b in zip(stops, stops[1:])]
            decoded = [b"".join(map(tokens.__getitem__, row)) for row in rows]
            if digests:
                rows = [hashlib.sha256(" ".join(map(str, row)).encode()).hexdigest() for row in rows]
                decoded = [hashlib.sha256(text).hexdigest() for text in decoded]
            columns = [batch.column(0), pa.array(np.diff(stops), pa.int64()), pa.array(rows, kinds[0]), pa.array(decoded, kinds[1])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"])

    return run


def _frequent(docs: DataFrame, merges: Merges, most: int) -> tuple[pa.Array, pa.ListArray]:
    """The most frequent pieces of all texts, at most `most`, and their token ids."""
    counted = docs.select("text").mapInArrow(_count_pieces, "piece binary, n long")
    pieces = saved(counted.where(F.octet_length("piece") <= LONGEST).groupBy("piece").agg(F.sum("n").alias("n")), "pieces")
    level, least, total = F.floor(F.log2("n") * 8), None, 0
    for row in pieces.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    chosen = pieces.where(F.lit(False) if least is None else level >= least).select("piece")
    as_bytes = F.transform(
        F.sequence(F.lit(1), F.octet_length("piece")), lambda k: F.conv(F.hex(F.substring("piece", k, F.lit(1))), 16, 10).cast("int")
    )
    encoded = chosen.select(F.col("piece").cast("string").alias("text"), merges.encode(as_bytes).alias("ids")).toArrow()
    return tuple(pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type) for column in encoded.columns)


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digests: bool = False,
    most_frequent: int = FREQUENT,
) -> DataFrame:
    """Encode every text and decode it again.

    `ranks_path` is a rank file the calling process can read. Returns (id, n_tokens,
    ids, decoded) per document: the token ids and the decoded bytes, or with
    `digests` the SHA-256 of the ids as decimals joined by spaces and that of the
    decoded bytes. Special tokens are ordinary text; a null text is empty.
    """
    spark, ranks = documents.sparkSession, load_ranks(ranks_path)
    merges = Merges(ranks)
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequent, shared_ranks = map(spark.sparkContext.broadcast, (_frequent(docs, merges, most_frequent), ranks))
    split = docs.mapInArrow(_split(frequent), "id long, codes binary, short array<array<int>>, long array<binary>")
    folded = split.withColumn("short", F.transform("short", merges.encode))
    kinds = "ids string, decoded string" if digests else "ids array<int>, decoded binary"
    return folded.mapInArrow(_join(frequent, shared_ranks, digests), f"id long, n_tokens long, {kinds}")
