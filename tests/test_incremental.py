"""Folding snapshot runs in any order, or twice, ends at the full rebuild."""

from __future__ import annotations

import random
from helpers import cart, raw
from hypothesis import strategies as st

from tillroll.operators import staging


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


FILES = [f"carts_2024010{d}_000000.json" for d in range(1, 5)]

lines = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([5, 6]), st.integers(-1, 3)), max_size=3)
records = st.lists(
    st.tuples(st.sampled_from(FILES), st.sampled_from([10, 11, None]), st.sampled_from([7, 8, None]), lines),
    min_size=1,
    max_size=12,
)


def test_only_the_newest_copy_of_a_repeated_cart_is_staged(spark):
    data = [cart(f, 10, 7, "2024-01-01", [(1, 2), (1, 2)]) for f in FILES for _ in range(2)]
    data += [cart(FILES[0], 10, 7, "2024-01-01", [(1, 3)]), cart(FILES[1], None, None, None, None)]
    kept = staging.newest_carts(raw(spark, "carts", data)).collect()
    found = {(r.source_file, r.id, len(r.products or [])) for r in kept}
    assert len(kept) == 3 and found == {(FILES[0], 10, 1), (FILES[1], None, 0), (FILES[3], 10, 2)}


def staged(products):
    return staging.stage_product_rows(staging.product_rows(products), keep_version=True)
