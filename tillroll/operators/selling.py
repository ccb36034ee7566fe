"""Selling over time and together: cohorts, sale prices, reported history and products bought together.

All of these first reduce the order lines to one row per buyer and month, product
and day, or key and snapshot, so that a busy buyer, a best seller or a cart that
every snapshot repeats is a few rows by the time windows and joins see it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_amount, rounded_amount, to_double
from tillroll.functions.stamps import stamp_day, stamp_time
from tillroll.operators.staging import PRODUCT_COLUMNS, flatten_cart_lines, latest_per_key, product_rows


def month_of(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def customer_cohorts(items: DataFrame) -> DataFrame:
    """Buyers by the month of their first cart, and how many of them bought in each month since.

    Lines without a buyer or date are left out. Every cohort has a row for each
    calendar month up to the latest one with any line, also where nobody bought.
    """
    lines = items.where(F.col("user_id").isNotNull() & F.col("cart_date").isNotNull())
    active = lines.select("user_id", month_of(F.col("cart_date")).alias("month")).distinct()
    joined = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    counts = active.select(joined, "month").groupBy("cohort_month", "month").agg(F.count("*").alias("active_buyers"))
    sizes = counts.where("cohort_month = month").select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    latest = active.agg(F.max("month")).scalar()
    months = F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("month")
    grid = sizes.select("cohort_month", "cohort_size", months)
    found = F.coalesce("active_buyers", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", found.alias("active_buyers"), (found / F.col("cohort_size")).alias("share")
    )


def products_bought_together(items: DataFrame, k: int = 10) -> DataFrame:
    """For each product the `k` others that share most carts with it, ties by id.

    Each pair of a cart is formed once, smaller id first, and counted where it is
    formed; a very large cart is split over tasks as any skewed join key is.
    """
    held = items.where(F.col("cart_id").isNotNull()).select("cart_id", "product_id").distinct()
    carts = held.groupBy("product_id").agg(F.count("*").alias("carts"))
    everything = held.agg(F.count_distinct("cart_id")).scalar()
    other = held.select("cart_id", F.col("product_id").alias("companion_id"))
    pairs = (
        held.join(other, "cart_id").where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count("*").alias("carts_together"))
    )
    seen_from = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("companion_id"))
    ends = F.array(seen_from("product_id", "companion_id"), seen_from("companion_id", "product_id"))
    both = pairs.select("carts_together", F.inline(ends))
    order = Window.partitionBy("product_id").orderBy(F.desc("carts_together"), "companion_id")
    best = both.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    companions = carts.select(F.col("product_id").alias("companion_id"), F.col("carts").alias("companion_carts"))
    together = F.col("carts_together").cast("double")
    return best.join(carts, "product_id").join(companions, "companion_id").select(
        "product_id",
        "rank",
        "companion_id",
        "carts_together",
        (together / F.col("carts")).alias("share"),
        (together * everything / (F.col("carts").cast("double") * F.col("companion_carts"))).alias("lift"),
    )


def price_days(raw_products: DataFrame) -> DataFrame:
    """(product_id, from_day, price): each product's price from a day on; without a day, its very first price."""
    rows = latest_per_key(product_rows(raw_products), ["product_id", "source_file"], list(PRODUCT_COLUMNS[1:]), "source_file")
    days = (
        rows.withColumn("from_day", stamp_day(F.col("source_file")))
        .groupBy("product_id", "from_day")
        .agg(F.max_by("price", "source_file").alias("price"))
    )
    first = rows.groupBy("product_id").agg(F.min_by("price", "source_file").alias("price"))
    return days.unionByName(first.select("product_id", F.lit(None).cast("date").alias("from_day"), "price"))


def revenue_at_sale_prices(items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Monthly revenue as reported, at today's prices, and at the prices of the carts' own days.

    An as-of join: prices and sales of one product are put in the order of their days,
    and every sale takes the last price before it. Lines are first added up per
    product and day, so a best seller is no larger than the calendar.
    """
    sold = items.groupBy("product_id", "cart_date", "unit_price").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
    )
    prices = price_days(raw_products).select("product_id", F.col("from_day").alias("day"), F.struct("price").alias("set"))
    sales = sold.withColumn("day", F.col("cart_date")).withColumn("sold", F.lit(True))
    timeline = prices.unionByName(sales, allowMissingColumns=True)
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("day"), F.asc_nulls_first("sold"))
    dated = F.col("cart_date").isNotNull()
    in_force = F.last("set", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    priced = timeline.withColumn("sale_price", F.when(dated, in_force["price"])).where("sold")
    repriced = F.when(dated & ~F.col("sale_price").eqNullSafe(F.col("unit_price")), F.col("lines")).otherwise(0)
    return priced.groupBy(month_of(F.col("cart_date")).alias("month")).agg(
        rounded_amount(F.sum(line_amount(F.col("quantity"), F.col("unit_price")))).alias("reported_revenue"),
        rounded_amount(F.sum(line_amount(F.col("quantity"), F.col("sale_price")))).alias("sale_revenue"),
        F.sum(repriced).alias("repriced_lines"),
    )


def _stamp(file_name: str = "source_file") -> Column:
    return F.regexp_extract(file_name, r"_(\d{8}_\d{6})\.", 1).alias("stamp")


def _present(spans: DataFrame, key: str, name: str) -> DataFrame:
    """(stamp, name): by how much the number of distinct keys with any line changes at each stamp."""
    steps = F.explode(F.array(F.struct("stamp", F.lit(1).alias("step")), F.struct(F.col("ends").alias("stamp"), F.lit(-1).alias("step"))))
    changes = (
        spans.where(F.col(key).isNotNull()).select(key, steps.alias("s")).where("s.stamp is not null")
        .groupBy(key, F.col("s.stamp").alias("stamp")).agg(F.sum("s.step").alias("step"))
    )
    after = F.sum("step").over(Window.partitionBy(key).orderBy("stamp"))
    turned = changes.withColumn("after", after).select(
        "stamp", ((F.col("after") > 0).cast("long") - (F.col("after") - F.col("step") > 0).cast("long")).alias("turned")
    )
    return turned.groupBy("stamp").agg(F.sum("turned").alias(name))


def reported_kpi_history(raw_carts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """The headline figures as a full refresh would have shown them after every run.

    A log of changes takes the place of one refresh per run. A line counts from the
    stamp that delivered it until one that changes it; what each stamp adds to and
    takes from every figure is summed, and runs add up what came before them.
    """
    key = Window.partitionBy("cart_id", "product_id").orderBy("stamp")
    lines = (
        flatten_cart_lines(raw_carts.where(F.size("products") > 0))
        .where(F.col("product_id").isNotNull())
        .repartition("cart_id", "product_id")
        .groupBy("cart_id", "product_id", _stamp())
        .agg(F.max(F.struct("user_id", "cart_date", "quantity")).alias("line"))
        .select("cart_id", "product_id", "stamp", F.struct("line.user_id", "line.quantity").alias("line"))
        .withColumn("same", F.lag("line").over(key).eqNullSafe(F.col("line")))
        .where(~F.col("same"))
        .withColumn("ends", F.lead("stamp").over(key))
    )
    prices = latest_per_key(product_rows(raw_products), ["product_id", "source_file"], list(PRODUCT_COLUMNS[1:]), "source_file")
    prices = prices.where(F.col("product_id").isNotNull()).select("product_id", _stamp(), "price")
    known = prices.groupBy("product_id").agg(F.min("stamp").alias("known"))
    # A line of a product not known yet counts from the product's first stamp on.
    spans = (
        lines.join(known, "product_id")
        .withColumn("stamp", F.greatest("stamp", "known"))
        .where(F.col("ends").isNull() | (F.col("ends") > F.col("stamp")))
        .select("cart_id", "product_id", "stamp", "ends", "line.user_id", "line.quantity")
    )
    amount = F.coalesce("quantity", F.lit(0).cast("long"))
    counted = F.col("quantity").isNotNull().cast("long")
    begin = F.struct("stamp", F.lit(1).cast("long").alias("lines"), counted.alias("counted"), amount.alias("units"))
    end = F.struct(F.col("ends").alias("stamp"), F.lit(-1).cast("long").alias("lines"), (-counted).alias("counted"), (-amount).alias("units"))
    moved = (
        spans.select("product_id", F.explode(F.array(begin, end)).alias("s")).where("s.stamp is not null")
        .groupBy("product_id", F.col("s.stamp").alias("stamp"))
        .agg(F.sum("s.lines").alias("lines"), F.sum("s.counted").alias("counted"), F.sum("s.units").alias("units"))
    )
    events = moved.join(prices.select("product_id", "stamp", F.struct("price").alias("set")), ["product_id", "stamp"], "full")
    product = Window.partitionBy("product_id").orderBy("stamp")
    price = F.last("set", ignorenulls=True).over(product)["price"]
    worth = events.select(
        "product_id", "stamp", "lines", price.alias("price"), F.sum("counted").over(product).alias("counted"), F.sum("units").over(product).alias("units")
    ).withColumns(
        {
            # Two digits less than the widest decimal, so that a difference keeps all its places.
            "amount": F.coalesce(line_amount(F.col("units"), F.col("price")), F.lit(0)).cast("decimal(36,8)"),
            "priced": F.when(F.col("price").isNotNull(), F.coalesce("counted", F.lit(0))).otherwise(0),
        }
    )
    gained = lambda name: F.col(name) - F.coalesce(F.lag(name).over(product), F.lit(0))
    worth = worth.select("stamp", "lines", gained("amount").alias("amount"), gained("priced").alias("priced"))
    worth = worth.groupBy("stamp").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.sum("priced").alias("priced"))
    runs = raw_carts.select(_stamp()).distinct().union(raw_products.select(_stamp()).distinct()).distinct()
    for part in (worth, _present(spans, "user_id", "buyers"), _present(spans, "cart_id", "carts")):
        runs = runs.join(part, "stamp", "left")
    # One row per run from here on, so a single task can add them up.
    so_far = lambda name: F.coalesce(F.sum(name).over(Window.orderBy("stamp")), F.lit(0))
    return runs.select(
        stamp_time(F.concat(F.lit("_"), "stamp", F.lit("."))).alias("run_at"),
        so_far("buyers").cast("long").alias("total_customers"),
        so_far("carts").cast("long").alias("total_orders"),
        F.when(so_far("priced") > 0, to_double(so_far("amount"))).alias("total_revenue"),
        so_far("lines").cast("long").alias("total_items_sold"),
    )
