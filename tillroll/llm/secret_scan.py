"""Secret scans: fixed patterns, and random-looking strings by two character models.

Patterns find passwords and tokens assigned to a name, access keys and long
hexadecimal strings. Beyond them, long runs of key characters are read by two
Markov models of character pairs, one of random strings and one of ordinary
identifiers; where the first explains a run better by a clear margin, the run is
reported as `random`. Everything is a built-in Spark expression. The texts are
read once; models and verdicts work on the few strings found there.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 8
#: Asking for the least length within the pattern finds the same matches as dropping shorter ones afterwards.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

#: Strings that the models judge hold a digit and a letter; those without a digit are samples of identifiers.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
NAME = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{12,}(?![A-Za-z0-9+/_=-])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The first so many characters are letters and digits.
LETTERS = 62
#: Random strings found by patterns are mostly hexadecimal. So much of the random model is any character after any other.
EVEN = 0.5
#: One labelled sample in so many is kept from learning, to choose the limit by.
HELD_OUT = 5
#: Parts of the held-out identifiers that the limit must clear, and of the random strings that it may miss.
CLEARED, MISSED = 0.999, 0.05
#: The limit where no random or no ordinary sample is held out, in natural logarithms per character pair.
DEFAULT_LIMIT = 0.5

_SPAN = "struct<start:int,place:int,end:int,value:string>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """The pattern's leftmost non-overlapping matches as spans in code points.

    Splitting at the pattern gives the gaps between the matches, so every match
    starts after the gaps and matches before it.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )
    none = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.char_length(part["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), part["value"].alias("value")
        )
        grown = F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), grown.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def _strings(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document the spans of the fixed patterns, the runs to judge and the names to learn from."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNED, "assign"),
        lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= ASSIGNED_LEAST,
    )
    fixed = F.concat(assigned, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"))
    runs = F.filter(_matches(text, RUN, "random"), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    names = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    found = documents.select(F.col(id_column).alias("id"), fixed.alias("fixed"), runs.alias("runs"), names.alias("names"))
    apart = F.filter(
        "runs", lambda r: ~F.exists("fixed", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
    )
    return found.withColumn("runs", apart)


class Ratios(NamedTuple):
    """Log-likelihood ratio, random against ordinary, of every pair of characters, and the mean from which a run is random."""

    values: list[float]
    limit: float


def learn_ratios(strings: DataFrame) -> Ratios:
    """Learn both character models, and the limit between them from samples they haven't seen.

    The values that the fixed patterns found are the labelled samples of random
    strings, long runs of letters those of identifiers, from all documents. The limit
    is half-way between the ratios that nearly all held-out samples of each kind keep to;
    evenly drawn letters and digits count as random too, as their ratio is lower than that
    of hexadecimal strings.
    Only the counts per pair reach the driver, at most one for each two characters.
    """
    value = F.regexp_replace("span.value", r"""^[^:=]*[:=]\x20*["']?""", "")
    secret = strings.select(F.explode("fixed").alias("span")).select(value.alias("run"), F.lit(1).alias("random"))
    ordinary = strings.select(F.explode("names").alias("run")).distinct().select("run", F.lit(0).alias("random"))
    held = F.pmod(F.xxhash64("run"), F.lit(HELD_OUT)) == 0
    samples = secret.where(F.col("run").rlike("[0-9]")).union(ordinary).where(F.col("run").rlike(f"^[{ALPHABET}]{{2,}}$"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("run") - 1), lambda k: F.substring("run", k, F.lit(2)))
    counted = samples.where(~held).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()
    counts = {(row["random"], row["pair"]): row["count"] for row in counted.collect()}
    size = len(ALPHABET)
    after = {kind: {b: sum(counts.get((kind, a + b), 0) for a in ALPHABET) + 1 for b in ALPHABET} for kind in (0, 1)}
    before = {kind: {a: sum(counts.get((kind, a + b), 0) for b in ALPHABET) for a in ALPHABET} for kind in (0, 1)}

    def likely(kind: int, a: str, b: str) -> float:
        usual = after[kind][b] / sum(after[kind].values())  # where the first character is rare, the second counts alone
        seen = (counts.get((kind, a + b), 0) + size * usual) / (before[kind][a] + size)
        return math.log((1 - EVEN) * seen + EVEN / size if kind else seen)

    values = [likely(1, a, b) - likely(0, a, b) for a in ALPHABET for b in ALPHABET]
    ratio = _mean_ratio(F.col("run"), values)
    of_kind = lambda kind, part: F.percentile_approx(F.when(F.col("random") == kind, F.col("ratio")), part)
    kept = samples.where(held).select("random", ratio.alias("ratio"))
    ends = kept.agg(of_kind(0, CLEARED).alias("ordinary"), of_kind(1, MISSED).alias("random")).first()
    plain = [values[i * size + k] for i in range(LETTERS) for k in range(LETTERS)]
    random = min(ends["random"] or math.inf, sum(plain) / len(plain))
    return Ratios(values, DEFAULT_LIMIT if None in ends else (ends["ordinary"] + random) / 2)


def _mean_ratio(run: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a run."""
    table, places = F.array(*map(F.lit, ratios)), F.lit(ALPHABET)
    place = lambda k: F.position(F.substring(run, k, F.lit(1)), places)
    each = F.transform(
        F.sequence(F.lit(1), F.char_length(run) - 1),
        lambda k: F.element_at(table, ((place(k) - 1) * len(ALPHABET) + place(k + 1)).cast("int")),
    )
    return F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / F.size(each)


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) per document; a span is (start, place, end, value), `place` indexing KINDS.

    Spans are sorted by start, then kind, and may overlap between kinds; starts
    and ends count code points, ends exclusive. A null text has none. Random
    strings that touch another kind's span are not reported again.
    """
    strings = saved(_strings(documents, id_column, text_column), "strings")
    ratios = learn_ratios(strings)
    random = F.filter("runs", lambda r: _mean_ratio(r["value"], ratios.values) > ratios.limit)
    return strings.select("id", F.array_sort(F.concat("fixed", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["place"] + 1), s["start"], s["end"])), ","
    )
