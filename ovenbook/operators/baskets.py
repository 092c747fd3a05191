"""What customers buy together, and what to suggest for a cart that is still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.operators.cart import merge_cart_lines
from ovenbook.operators.catalog import sellable_products
from ovenbook.operators.sales import in_parts, sold_lines
from ovenbook.session import materialize


def product_pairs(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs ``product_a < product_b`` sold in one order: ``pair_orders``, ``orders_a``, ``orders_b`` and
    ``n``, the number of all orders with a sold line.

    The products of each order are stored once. Joining them on the order gives the pairs, which
    are counted before the shuffle, so a common pair costs no more than others; adaptive
    execution splits an order with very many products. Counts of single products join the counted
    pairs, never the orders.
    """
    held = sold_lines(order_details, pos_orders, header_cols=()).join(products.select("product_id"), "product_id", "left_semi")
    held = materialize(held.select("order_id", "product_id").distinct())
    n = held.agg(F.count_distinct("order_id")).first()[0]
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    dealt = in_parts(held, held, "order_id")
    a, b = (dealt.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    return pairs.withColumn("n", F.lit(n).cast("long"))


def products_bought_together(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in one order, with ``lift``: how many times more often than by chance."""
    pairs = product_pairs(order_details, pos_orders, products)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("name").alias(f"name_{side}")), f"product_{side}")
    lift = F.col("pair_orders").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "name_a", "name_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))


def cart_suggestions(events: DataFrame, order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """For every open cart, the ``k`` sellable products it lacks that were sold most often beyond
    chance with one of its products (``because_of``).

    ``extra_orders`` = pair_orders - orders_a * orders_b / n. Products are ranked by n times that, a
    whole number, so equal values are true ties and go to the smaller product_id.
    """
    pairs = materialize(product_pairs(order_details, pos_orders, products))
    chance = F.col("orders_a").cast("decimal(18,0)") * F.col("orders_b").cast("decimal(18,0)")
    scored = pairs.withColumn("extra", (F.col("pair_orders").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)") - chance).cast("decimal(38,0)"))
    scored = scored.where("extra > 0")
    either = scored.select(F.col("product_a").alias("held"), F.col("product_b").alias("product_id"), "extra", "n").unionByName(
        scored.select(F.col("product_b").alias("held"), F.col("product_a").alias("product_id"), "extra", "n")
    )
    either = either.join(sellable_products(products).select("product_id"), "product_id", "left_semi")
    open_lines = merge_cart_lines(events, products).where(F.col("checkout_seq").isNull())
    carts = materialize(open_lines.select("cart_id", F.col("product_id").alias("held")).distinct())
    found = _candidates(carts, either, k).groupBy("cart_id", "product_id").agg(
        F.max(F.struct("extra", (-F.col("held")).alias("less"))).alias("best"), F.max("n").alias("n")
    )
    lacking = found.join(carts.withColumnRenamed("held", "product_id"), ["cart_id", "product_id"], "left_anti")
    order = Window.partitionBy("cart_id").orderBy(F.desc("best.extra"), "product_id")
    ranked = lacking.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.join(products.select("product_id", "name"), "product_id").select(
        "cart_id", "position", "product_id", "name", (-F.col("best.less")).alias("because_of"),
        (F.col("best.extra").cast("double") / F.col("n")).alias("extra_orders"),
    )


def _candidates(carts: DataFrame, partners: DataFrame, k: int) -> DataFrame:
    """Each product ``held`` in a cart with those ``partners`` that may be among the cart's ``k`` best.

    In a cart of m products these are the first ``k + m - 1`` partners of each: of those before a
    suggested product, fewer than k are lacking in the cart and fewer than m are held.
    """
    sized = carts.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("cart_id")))
    largest = sized.agg(F.max("size")).first()[0] or 0
    best_first = Window.partitionBy("held").orderBy(F.desc("extra"), "product_id")
    first = partners.withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") < k + largest)
    return sized.join(first, "held").where(F.col("nth") < k + F.col("size"))


# Reference SQL (DuckDB).

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT d.order_id, d.product_id, p.name
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id JOIN products p ON p.product_id = d.product_id),
single AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.name AS name_a, b.name AS name_b, count(*) AS pair_orders,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY ALL
"""
