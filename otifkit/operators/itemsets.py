"""Products that repeatedly miss OTIF in the same orders, as frequent itemsets.

Sets grow by one product at a time.  An order that holds two frequent sets which
differ in their last product only holds their union, so unions are formed
inside each order, counted over all orders, and kept where they are frequent.  Each
step is a grouping and a join, which Spark divides and spills, so no task holds
a tree of the orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.operators.latest_lines import latest_lines
from otifkit.operators.ordering import sequence_number
from otifkit.operators.star import Star
from otifkit.session import shared_dir


def _unions(lists: DataFrame) -> DataFrame:
    """(basket, items): ``start`` followed by every two of the sorted ``ends``."""
    firsts = lists.where(F.size("ends") > 1).select("basket", "start", "ends", F.posexplode("ends").alias("at", "first"))
    pairs = firsts.select("basket", "start", "first", F.explode(F.slice("ends", F.col("at") + 2, F.size("ends"))).alias("second"))
    return pairs.select("basket", F.concat("start", F.array("first", "second")).alias("items"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, n): every set of two or more items that at least ``least`` baskets hold.

    ``baskets`` has one row for each basket: ``basket``, its number, and ``ends``, its different items in ascending order.
    """
    shared_dir(baskets.sparkSession)
    held = _unions(baskets.select("basket", F.array().cast("array<int>").alias("start"), "ends"))
    levels = []
    while True:
        levels.append(held.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint())
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels)
        size = F.size("items")
        lists = held.join(levels[-1], "items", "left_semi").groupBy("basket", F.slice("items", F.lit(1), size - 1).alias("start")).agg(
            F.array_sort(F.collect_list(F.element_at("items", -1))).alias("ends")
        )
        held = _unions(lists.where(F.size("ends") > 1).checkpoint())


def products_failing_together(star: Star, inbox: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of two or more products that all fail in at least ``min_orders`` orders, with support and lift.

    Products that fail in too few orders are dropped first: they are in no set, and without them even
    a very long order has few candidates.  No order line counts twice, since each is taken from its
    latest report.
    """
    shared_dir(inbox.sparkSession)
    lines = latest_lines(star, inbox, ["on_time_in_full"]).select("order_id", "product_id", "on_time_in_full")
    orders = lines.groupBy("order_id").agg(F.collect_set(F.when(~F.col("on_time_in_full"), F.col("product_id"))).alias("products"))
    orders = orders.select(F.monotonically_increasing_id().alias("basket"), "products").checkpoint()
    n_orders = orders.count()
    failing = orders.select("basket", F.explode("products").alias("product_id"))
    often = failing.groupBy("product_id").agg(F.count(F.lit(1)).alias("fails")).where(F.col("fails") >= min_orders)
    often = sequence_number(often, ["product_id"], "number").withColumn("item", F.col("number").cast("int")).checkpoint()
    baskets = failing.join(often, "product_id").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("ends"))
    sets = frequent_sets(baskets.where(F.size("ends") > 1).checkpoint(), min_orders)
    members = sets.select("*", F.explode("items").alias("item")).join(often, "item").groupBy("items", "n").agg(
        F.array_sort(F.collect_list("product_id")).alias("products"), F.product(F.col("fails") / n_orders).alias("expected")
    )
    support = F.col("n") / n_orders
    return members.select("products", F.col("n").alias("n_orders"), support.alias("support"), (support / F.col("expected")).alias("lift"))
