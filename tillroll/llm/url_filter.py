"""URL filters as a temporal join of captures with dated list entries.

A list is a history: on a date, a pattern was listed with a verdict or taken off.
The dated entries become validity intervals, and each capture is judged by the
entries that were in force when it was fetched. A pattern is a host, which also
covers its subdomains, or a host with the beginning of a path. Hosts are compared
in any case, paths as they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.rtrim(host, F.lit(".")))


def url_patterns(url: Column, deepest: int | None = None) -> Column:
    """All patterns that cover an address, the most specific first; none for null or host-less ones.

    Patterns with more than `deepest` path parts are left out, if it is given.
    """
    host = _host(url)
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    path = F.regexp_extract(url, r"^[^/]*//[^/?#]+/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    depth = F.size(parts) if deepest is None else F.least(F.size(parts), F.lit(deepest))
    deep = F.when(
        depth > 0,
        F.transform(
            F.sequence(depth, F.lit(1), F.lit(-1)),
            lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, k), "/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.concat(deep, parents)).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, verdict, valid_from, valid_to) from dated entries (pattern, verdict, dated).

    An entry holds until the pattern's next one; a null verdict takes the pattern
    off the list. Entries without pattern or date are ignored. Of entries of one
    moment the verdict last in alphabetical order holds. Repeated verdicts are
    joined into one interval. `valid_to` is exclusive and null while in force.
    """
    known = entries.where("pattern is not null and dated is not null")
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))
    daily = known.groupBy(pattern.alias("pattern"), "dated").agg(F.max("verdict").alias("verdict"))
    history = Window.partitionBy("pattern").orderBy("dated")
    changes = daily.withColumn("before", F.lag("verdict").over(history)).where(~F.col("verdict").eqNullSafe(F.col("before")))
    closed = changes.withColumn("valid_to", F.lead("dated").over(history))
    return closed.where("verdict is not null").select("pattern", "verdict", F.col("dated").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str, url_column: str, fetched_column: str) -> DataFrame:
    """(id, pattern, verdict) per capture: the most specific pattern in force when it was fetched.

    Captures that no pattern covers, or without address or time, have null pattern
    and verdict. Distinct (address pattern, time) pairs are joined, not captures, so a
    host that holds a third of all captures is judged once per moment. Addresses are
    followed as deep as the list's deepest pattern.
    """
    deepest = entries.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    patterns = F.posexplode_outer(url_patterns(F.col(url_column), deepest)).alias("rank", "pattern")
    asked = captures.select(F.col(id_column).alias("id"), F.col(fetched_column).alias("fetched"), patterns)
    moments = asked.where("pattern is not null and fetched is not null").select("pattern", "fetched").distinct()
    lists = validity_intervals(entries).withColumnRenamed("pattern", "listed")
    in_force = (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to")))
    judged = moments.join(lists, (F.col("pattern") == F.col("listed")) & in_force).select("pattern", "fetched", "verdict")
    hits = asked.join(judged, ["pattern", "fetched"])
    best = hits.groupBy("id").agg(F.min(F.struct("rank", "pattern", "verdict")).alias("best"))
    return captures.select(F.col(id_column).alias("id")).join(best, "id", "left").select("id", "best.pattern", "best.verdict")
