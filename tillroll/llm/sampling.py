"""Bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = 1 << 31


def not_in_fold(id_column: str, folds: int, held_out: int) -> Column:
    """Whether a row's fold, the CRC-32 of its id written as text modulo `folds`, is another than `held_out`."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds != held_out


def labelled_sample(rows: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """About `most` rows at most, as many of each label as there are, up to an equal share.

    Rows are chosen by a hash of their id, so the same table gives the same
    sample on any cluster, and no row is moved to choose it.
    """
    counts = {value: n for value, n in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = most / len(counts)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(_SPACE))
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < F.lit(int(min(1.0, share / n) * _SPACE))))
    return rows.where(chosen)
