"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) that is not the smallest of its component.

    Alternates two star steps: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of steps grows with
    the logarithm of the component size. Every step is a grouped minimum, which
    is combined before the shuffle, and a join back on the node; no node's
    neighbours are ever gathered in one place.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        edges = saved(
            small.where("root <> low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest.select("node", F.col("low").alias("root")))
            .distinct(),
            "links",
        )
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges
