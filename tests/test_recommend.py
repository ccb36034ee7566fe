"""Recommendations: complete lists of unbought products that follow each buyer's taste."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from conftest import data_dir

from tillroll.operators import recommend
from tillroll.plans import selling
from tillroll.plans.tables import Tables

ITEMS = "user_id long, product_id long, quantity long"
# Keys beyond 32 bits, as the feeds allow.
FAR = 10**12


def lists(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        found[row.user_id].append(row)
    return found


def check_lists(found, bought, k=10):
    sold = set().union(*bought.values())
    assert set(found) == set(bought)
    for user, rows in found.items():
        chosen = [r.product_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(set(chosen)) == len(chosen) == min(k, len(sold - bought[user]))
        assert set(chosen) <= sold - bought[user]
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_lists_follow_taste_and_leave_out_what_was_bought(spark, fresh_root):
    bought = {}
    for user in range(60):  # two tastes, each with thirty products of its own
        first = FAR + 30 * (user % 2)
        bought[FAR + user] = set(random.Random(user).sample(range(first, first + 30), 12))
    bought[1] = set(range(FAR, FAR + 57))  # has nearly everything: three products are left
    bought[2] = set()
    rows = [(user, product, product % 3 - 1) for user, products in bought.items() for product in products]
    rows += [(2, None, 1), (None, FAR, 1), (FAR, min(bought[FAR]), 5)]
    path = f"{fresh_root}/purchases"
    recommend.purchases(spark.createDataFrame(rows, ITEMS)).write.parquet(path)
    result = recommend.recommend(spark.read.parquet(path)).collect()
    found = lists(result)
    check_lists(found, bought)
    own = [(r.product_id - FAR) // 30 == (user - FAR) % 2 for user, rows in found.items() if user >= FAR for r in rows]
    assert sum(own) / len(own) > 0.9
    assert sorted(recommend.recommend(spark.read.parquet(path)).collect()) == sorted(result)


def test_search_misses_no_product():
    draw = np.random.default_rng(5)
    buyers = draw.normal(size=(600, 8)).astype(np.float32)
    products = (draw.normal(size=(9000, 8)) * draw.gamma(1, 1, size=(9000, 1))).astype(np.float32)
    products = products[np.argsort(-np.linalg.norm(products, axis=1))]
    bought = draw.integers(0, 600, 20_000), draw.integers(0, 200, 20_000)
    who, what, score = recommend.best_unbought(buyers, products, bought, 12)
    scores = buyers @ products.T
    scores[bought] = -np.inf
    assert who.tolist() == np.repeat(np.arange(600), 12).tolist()
    assert np.isfinite(scores[who, what]).all() and len(set(zip(who.tolist(), what.tolist()))) == len(who)
    assert np.allclose(score.reshape(600, 12), -np.sort(-scores, axis=1)[:, :12], atol=1e-5)


def test_lists_do_not_depend_on_blocks(spark, fresh_root, monkeypatch):
    rows = [(user, FAR + product, 1) for user in range(50) for product in random.Random(user).sample(range(40), 5 + user % 30)]
    path = f"{fresh_root}/purchases"
    recommend.purchases(spark.createDataFrame(rows, ITEMS)).write.parquet(path)
    whole = sorted(recommend.recommend(spark.read.parquet(path)).collect())
    monkeypatch.setattr(recommend, "BUYER_BLOCK", 20)
    monkeypatch.setattr(recommend, "PRODUCT_BLOCK", 7)
    assert sorted(recommend.recommend(spark.read.parquet(path)).collect()) == whole


def test_no_purchases(spark):
    empty = recommend.purchases(spark.createDataFrame([], ITEMS))
    assert recommend.recommend(empty).collect() == []


def test_real_purchases(spark):
    folder = data_dir("sf0.01")
    tables = Tables(spark, folder)
    bought, category = defaultdict(set), {}
    for row in tables.order_items.where("user_id IS NOT NULL").collect():
        bought[row.user_id].add(row.product_id)
        category[row.product_id] = row.category
    favorite = {r.user_id: r.favorite_category for r in tables.user_purchase_summary.collect()}
    result = selling.recommend_products(spark, folder).collect()
    check_lists(lists(result), bought)
    hits = sum(category[r.product_id] == favorite[r.user_id] for r in result)
    dealt = sum(category[a.product_id] == favorite[b.user_id] for a in result for b in result) / len(result)
    assert hits > dealt
