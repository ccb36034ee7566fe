"""Product recommendations: what each buyer is likely to want next, learnt from everybody's purchases.

An alternating-least-squares model factorises which buyer bought which product
in how many carts. Buyers are scored against the catalogue in blocks; products
a buyer already has are left out, and the best k of the rest are kept.

A score is at most the product of the lengths of both factors. Each block's products
are taken in falling order of length, and a buyer is done with a block once no later
product can reach the best ones found. The larger the catalogue, the smaller the part
that has to be scored, and no product is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = 10
INDEX_BUCKETS = 1024
SCORE_DIGITS = 4
# Products kept for each buyer beyond k, as scores may become equal when they are rounded.
SPARE = 10
# Buyers and products that meet in one task. Within it, so many buyers are scored at a time, with so many products at most.
BUYER_BLOCK, PRODUCT_BLOCK = 1 << 13, 1 << 17
BUYERS_AT_ONCE, LEAST_PRODUCTS, MOST_PRODUCTS = 256, 64, 4096
# Blocks the model is trained in: by the number of purchases, as every block of buyers writes to every block of products.
ROWS_PER_BLOCK, MOST_BLOCKS = 200_000, 1000
RECOMMENDED = "user_id long, rank long, product_id long, score double"


def dense_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the distinct keys numbered 0, 1, 2, ... as integers, which the model needs in place of 64-bit keys.

    Keys are numbered within hash buckets, so only the bucket sizes meet in one task.
    """
    keys = df.select(key).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(INDEX_BUCKETS)))
    numbered = keys.withColumn("_row", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    return numbered.join(starts, "_bucket").select(key, (F.col("_start") + F.col("_row") - 1).cast("int").alias(name))


def purchases(order_items: DataFrame) -> DataFrame:
    """One row per buyer and product with a line, whatever its quantity: its carts, and both keys as integers.

    A buyer whose lines all lack a product keeps one row without a product.
    """
    bought = (
        order_items.where("user_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(F.count("*").cast("float").alias("carts"))
    )
    buyers = dense_index(bought, "user_id", "buyer")
    products = dense_index(bought.where("product_id IS NOT NULL"), "product_id", "product")
    return bought.join(buyers, "user_id").join(products, "product_id", "left")


def train(bought: DataFrame, seed: int = 42) -> ALSModel:
    """Factorise the purchases; repeated purchases count as stronger evidence, not as higher ratings."""
    blocks = min(MOST_BLOCKS, 1 + bought.count() // ROWS_PER_BLOCK)
    model = ALS(
        userCol="buyer", itemCol="product", ratingCol="carts", implicitPrefs=True,
        rank=8, alpha=1.0, regParam=0.1, maxIter=8, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return model.fit(bought.select("buyer", "product", "carts"))


def best_unbought(buyers: np.ndarray, products: np.ndarray, bought: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buyer, product, score): for each row of `buyers` the k rows of `products` with the greatest inner products.

    `bought` lists pairs of buyer and product that are left out. `products` come in falling order of length.
    """
    lengths, reach = np.linalg.norm(products, axis=1), np.linalg.norm(buyers, axis=1) * np.float32(1.0001)
    by_buyer = np.argsort(bought[0], kind="stable")
    owners, owned = bought[0][by_buyer], bought[1][by_buyer]
    found = []
    for begin in range(0, len(buyers), BUYERS_AT_ONCE):
        n = min(BUYERS_AT_ONCE, len(buyers) - begin)
        own = slice(*np.searchsorted(owners, [begin, begin + n]))
        who, what, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        least, start = np.full(n, -np.inf, np.float32), 0
        while start < len(products):
            live = np.flatnonzero(reach[begin : begin + n] * lengths[start] >= least)
            if not len(live):
                break
            stop = min(len(products), start + min(max(start, LEAST_PRODUCTS), MOST_PRODUCTS))
            scores = buyers[begin + live] @ products[start:stop].T
            here = (owned[own] >= start) & (owned[own] < stop)
            row = np.full(n, -1)
            row[live] = np.arange(len(live))
            rows = row[owners[own][here] - begin]
            scores[rows[rows >= 0], owned[own][here][rows >= 0] - start] = -np.inf
            hits = np.flatnonzero(scores > least[live, None])
            if len(hits):
                who = np.concatenate([who, live[hits // (stop - start)]])
                what = np.concatenate([what, start + hits % (stop - start)])
                score = np.concatenate([score, scores.reshape(-1)[hits]])
                order = np.lexsort((-score, who))
                who, what, score = who[order], what[order], score[order]
                place = np.arange(len(who)) - np.searchsorted(who, who)
                who, what, score, place = (column[place < k] for column in (who, what, score, place))
                least[who[place == k - 1]] = score[place == k - 1]
            start = stop
        found.append((begin + who, what, score))
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def _unpacked(block: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The rows of a block and their factors."""
    rows = pc.list_flatten(block["rows"]).combine_chunks()
    return rows, pc.list_flatten(pc.struct_field(rows, "features")).to_numpy().reshape(len(rows), -1)


def _score_blocks(k: int):
    """The best k products of one block for each buyer of another."""

    def run(buyers: pa.Table, products: pa.Table) -> pa.Table:
        (people, tastes), (goods, factors) = _unpacked(buyers), _unpacked(products)
        order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
        numbers = pc.struct_field(goods, "id").to_numpy()
        place = np.full(numbers.max() + 1, -1)
        place[numbers[order]] = np.arange(len(order))
        lists = pc.struct_field(people, "products")
        owned = pc.list_flatten(lists).to_numpy()
        owners = np.repeat(np.arange(len(people)), pc.list_value_length(lists).to_numpy())
        inside = owned < len(place)
        owners, owned = owners[inside], place[owned[inside]]
        who, what, score = best_unbought(tastes, factors[order], (owners[owned >= 0], owned[owned >= 0]), k)
        keys = pc.struct_field(people, "user_id").take(pa.array(who)), pc.struct_field(goods, "product_id").take(pa.array(order[what]))
        return pa.table([*keys, pa.array(score)], names=["user_id", "product_id", "rating"])

    return run


def _scored(model: ALSModel, bought: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, rating): each buyer's best k products, at least, among those they have not bought."""
    people = bought.groupBy("buyer", "user_id").agg(F.collect_list("product").alias("products"))
    buyers = model.userFactors.join(people.withColumnRenamed("buyer", "id"), "id")
    goods = bought.select(F.col("product").alias("id"), "product_id").distinct()
    products = model.itemFactors.join(goods, "id")
    n_buyers, n_products = (1 + factors.count() // size for factors, size in ((model.userFactors, BUYER_BLOCK), (model.itemFactors, PRODUCT_BLOCK)))

    def blocks(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Rows packed into n blocks, each repeated for every block of the other side."""
        packed = rows.groupBy((F.col("id") % n).alias(own)).agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
        repeated = packed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
        return repeated.repartition(n_buyers * n_products, "buyers", "products").groupBy("buyers", "products")

    left = blocks(buyers, "buyers", n_buyers, "products", n_products)
    right = blocks(products, "products", n_products, "buyers", n_buyers)
    return left.cogroup(right).applyInArrow(_score_blocks(k), "user_id long, product_id long, rating float")


def _popular(bought: DataFrame, k: int) -> DataFrame:
    """The k products with the most buyers, with the share of buyers who have them, for buyers without any product."""
    with_product = bought.where("product IS NOT NULL")
    unknown = bought.groupBy("user_id").agg(F.count("product").alias("n")).where("n = 0").select("user_id")
    top = with_product.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(k).collect()
    buyers = with_product.select("buyer").distinct().count()
    rows = [F.struct(F.lit(r["product_id"]).alias("product_id"), F.lit(r["count"] / buyers).alias("score")) for r in top]
    return unknown.select("user_id", F.inline(F.array(*rows)))


def recommend(bought: DataFrame, k: int = K, seed: int = 42) -> DataFrame:
    """(user_id, rank, product_id, score): each buyer's k best products among those that others have bought.

    `bought` is the stored result of `purchases`. Fewer than k rows appear only where fewer products are left. Scores
    are rounded, as sums of floating-point numbers may differ in their last digits between runs; ties go to the
    smaller product_id. Buyers without any known product get the products with the most buyers.
    """
    with_product = bought.where("product IS NOT NULL")
    if with_product.isEmpty():
        return bought.sparkSession.createDataFrame([], RECOMMENDED)
    scored = _scored(train(with_product, seed), with_product, k + SPARE)
    score = F.round(F.col("rating").cast("double"), SCORE_DIGITS).alias("score")
    rows = scored.select("user_id", "product_id", score).unionByName(_popular(bought, k))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "score")
