"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches the
threshold; the answer is every document's connected component. The join works
on inverted lists (one per shingle) of the sets' prefixes:

* **Order.** Shingles are ordered from rare to common, so a set's prefix holds
  its rarest ones. Any fixed order gives the same links; a good one gives short
  lists. Shingles seen in several documents of one block are counted over all
  blocks, and a bounded number of the commonest goes last.
* **Skipping by position.** A list entry carries how many shingles of its set
  remain from there on. Two entries are compared only if both remainders could
  still hold the overlap that the sizes ask for.
* **Answers from a similar set.** Each list is first compared with one leader,
  the set with the fewest shingles of its own (the text that copies were made
  from). Sets linked to the leader share its component, so pairs among them
  need no comparison at all: a group of a million copies costs a million
  comparisons. Only pairs of different components are compared afterwards.

Equal sets are one node from the start. Comparisons stream sorted rows, with one
leader's set in memory at a time, and a leader's rows are dealt over slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.store import saved
from tillroll.llm.words import WordHashes, lowered_words, shingle_set, text_bytes

#: Shingles counted together before their repeats are written out.
BLOCK = 4_000_000
#: Most shingles whose counts are sent to every task (16 bytes each).
MAX_COMMON = 500_000
#: Slices over which the sets compared with one leader are dealt.
SLICES = 16


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _describe(size: int):
    """Per document its set's size and id; per block of documents the shingles that repeat in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block, held = WordHashes(), [], 0

        def repeats() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(block), return_counts=True) if block else (np.empty(0, np.uint64),) * 2
            found, n = found[n > 1].view(np.int64), n[n > 1].astype(np.int64)
            none = pa.nulls(len(found), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, pa.array(found), pa.array(n)], ["id", "n_shingles", "set_id", "shingle", "n"]
            )

        for batch in batches:
            sizes, sets = [], []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(lowered_words(text), hashes, size)
                sizes.append(len(shingles))
                sets.append(_set_id(shingles))
                block.append(shingles)
                held += len(shingles)
                if held >= BLOCK:
                    yield repeats()
                    block, held = [], 0
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), none, none],
                ["id", "n_shingles", "set_id", "shingle", "n"],
            )
        yield repeats()

    return run


def _prefixes(size: int, percent: int, common):
    """List entries of each set's prefix, rarest shingles first; a set repeated in one task is entered once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_of, count_of = common.value
        hashes, entered = WordHashes(), set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(lowered_words(text), hashes, size)
                n = len(shingles)
                if not n or (key := _set_id(shingles)) in entered:
                    continue
                if len(entered) < 1 << 20:
                    entered.add(key)
                if len(shingle_of):
                    at = np.minimum(np.searchsorted(shingle_of, shingles), len(shingle_of) - 1)
                    counts = np.where(shingle_of[at] == shingles, count_of[at], 0)
                else:
                    counts = np.zeros(n, np.int64)
                length = n - -(-percent * n // 100) + 1
                first = np.lexsort((shingles, counts))[:length]
                columns[0].append(shingles[first].view(np.int64))
                columns[1].append(np.full(length, key, np.int64))
                columns[2].append(np.full(length, n, np.int32))
                columns[3].append(np.arange(n, n - length, -1, dtype=np.int32))
                columns[4].append(np.full(length, 1000 * np.count_nonzero(counts == 0) // n, np.int32))
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], ["shingle", "set_id", "n", "remain", "own"]
                )

    return run


def _compare(size: int, percent: int):
    """Streams rows sorted by leader, the leader's own first, and keeps the members similar enough to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, leader, own = WordHashes(), None, None
        for batch in batches:
            a, b = [], []
            for one, member, text in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2)), strict=True
            ):
                shingles = shingle_set(lowered_words(text), hashes, size)
                if member is None:
                    leader, own = one, shingles
                elif one == leader:
                    shared = len(np.intersect1d(own, shingles, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(shingles) - shared):
                        a.append(one)
                        b.append(member)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids whose similarity, from the whole texts, reaches the threshold."""
    pairs = pairs.withColumn("slice", F.pmod("b", F.lit(SLICES)))
    members = pairs.join(texts.withColumnRenamed("set_id", "b"), "b").select("a", "b", "text", "slice")
    leaders = (
        pairs.select("a", "slice")
        .distinct()
        .join(texts.withColumnRenamed("set_id", "a"), "a")
        .select("a", F.lit(None).cast("long").alias("b"), "text", "slice")
    )
    dealt = members.union(leaders).repartition("a", "slice").sortWithinPartitions("a", "slice", "b")
    return dealt.select("a", "b", "text").mapInArrow(_compare(size, percent), "a long, b long")


def jaccard_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Set size and connected component of every document.

    Returns (id, n_shingles, component_id), one row per input row. Ids are unique
    integers. Texts are compared by their distinct runs of `size` words (split at
    ASCII white space, A-Z lower-cased); a shorter text is one run. A null or
    blank text has an empty set, links with nothing and is its own component.
    Shingles and sets are identified by 64-bit hashes.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = saved(
        docs.mapInArrow(_describe(size), "id long, n_shingles long, set_id long, shingle long, n long"), "sets"
    )
    sets = described.where("id is not null").select("id", "n_shingles", "set_id")

    repeated = described.where("id is null").groupBy("shingle").agg(F.sum("n").alias("n"))
    levels = repeated.groupBy(F.floor(F.log2("n") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = None, 0
    for level, count in levels:
        total += count
        if total > MAX_COMMON:
            break
        least = level
    rows = repeated.where(F.floor(F.log2("n") * 4) >= least).toPandas() if least is not None else None
    if rows is None:
        known = (np.empty(0, np.uint64), np.empty(0, np.int64))
    else:
        shingle_of = rows["shingle"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(shingle_of)
        known = (shingle_of[order], rows["n"].to_numpy(np.int64)[order])
    common = spark.sparkContext.broadcast(known)

    entries = docs.select("id", "text").mapInArrow(
        _prefixes(size, percent, common), "shingle long, set_id long, n int, remain int, own int"
    )
    ranked = Window.partitionBy("shingle").orderBy("own", "set_id")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leader = F.first(F.struct("set_id", "n", "remain")).over(whole)
    lists = saved(
        entries.withColumn("leader", leader)
        .withColumn("next", F.lead("set_id").over(ranked))
        .where("leader.set_id <> set_id or next <> set_id")
        .drop("next", "own"),
        "lists",
    )

    nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("node"))
    wanted = lists.select("set_id").distinct().join(nodes, "set_id").select("set_id", F.col("node").alias("id"))
    texts = saved(docs.join(wanted, "id").select("set_id", "text"), "texts")

    def reachable(remain, n, other_remain, other_n):
        return (100 + percent) * F.least(remain, other_remain) >= percent * (n + other_n)

    stars = (
        lists.where("leader.set_id <> set_id")
        .where(reachable(F.col("remain"), F.col("n"), F.col("leader.remain"), F.col("leader.n")))
        .select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b"))
        .distinct()
    )
    links = saved(_linked(stars, texts, size, percent), "stars")
    roots = connected_components(links)

    def rooted(rows: DataFrame, column: str, name: str) -> DataFrame:
        named = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
        return rows.join(named, column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")

    placed = rooted(
        rooted(lists.withColumn("leader_id", F.col("leader.set_id")).drop("leader"), "set_id", "component"),
        "leader_id",
        "leader_component",
    ).select("shingle", "set_id", "n", "remain", "component", "leader_component")
    apart = saved(placed, "placed")
    left = apart.where("component <> leader_component").alias("x")
    right = apart.alias("y")
    crossing = (
        left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
            & reachable(F.col("x.remain"), F.col("x.n"), F.col("y.remain"), F.col("y.n")))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    more = _linked(crossing.join(stars, ["a", "b"], "left_anti"), texts, size, percent)
    final = connected_components(links.union(more))

    grouped = (
        nodes.join(final.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "node", F.coalesce("root", "set_id").alias("root"))
    )
    least_id = grouped.groupBy("root").agg(F.min("node").alias("component_id"))
    named = grouped.join(least_id, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def without_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of every group of near copies, the one with the smallest id, in its own columns."""
    placed = jaccard_components(documents, id_column, text_column)
    dropped = placed.where(F.col("component_id") != F.col(id_column)).select(id_column)
    return documents.join(dropped, id_column, "left_anti").select(documents.columns)
