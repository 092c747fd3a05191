"""Approximate reports, the stock ledger and the December demand forecast.

Approximate counts use HyperLogLog sketches (``hll_sketch_agg`` and ``approx_count_distinct``)
and Greenwald-Khanna quantiles (``percentile_approx``): all merge partial sketches, so their cost
stays one small aggregation however large the history grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.operators.sales import in_parts, orders_in_period, product_categories, sold_lines, with_catalog
from ovenbook.session import materialize

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_category_order_counts(order_details, pos_orders, products, categories, period="year", as_of=None,
                                 lg_config_k: int = 14) -> DataFrame:
    """Orders per category from mergeable HyperLogLog sketches.

    One sketch of order ids is built per product (a partial aggregation, so the best seller
    costs no more than any product), the sketches meet the category map one row per product,
    and they are merged per category. With ``lg_config_k`` 14 the relative error is about 1%.
    """
    lines = sold_lines(order_details, orders_in_period(pos_orders, period, as_of), header_cols=(), id_range=True)
    per_product = lines.groupBy("product_id").agg(F.hll_sketch_agg("order_id", lg_config_k).alias("_sketch"))
    return (
        per_product.join(product_categories(products, categories), "product_id")
        .groupBy("category")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select("category", F.hll_sketch_estimate("_sketch").cast("double").alias("order_count_estimate"))
    )


def approx_daily_distinct_products(order_details, pos_orders, products, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct catalog products sold on each day."""
    headers = pos_orders.select("order_id", F.to_date("order_ts").alias("order_date"))
    lines = sold_lines(order_details, headers, header_cols=("order_date",))
    known = with_catalog(lines, products.select("product_id"), order_details, "left_semi", keep_orders=False)
    return known.groupBy("order_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products_estimate")
    )


def approx_heavy_products(order_details, pos_orders, products, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sold lines, with their share.

    Line counts per product are exact: a partial aggregation leaves at most one row per product
    per task, so exact counting costs no more than a sketch and has no error at all.
    """
    lines = sold_lines(order_details, pos_orders, header_cols=())
    counts = materialize(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")))  # the history is read once
    known = counts.join(products.select("product_id"), "product_id", "left_semi")
    total = known.agg(F.sum("_n")).first()[0] or 0  # one number: all sold lines
    share = F.col("_n") / F.lit(max(int(total), 1))
    return known.where(share >= min_share).select("product_id", share.cast("double").alias("share_estimate"))


def approx_order_value_quantiles(pos_orders: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quartiles and upper percentiles of the taxed order total; rank error at most n / accuracy."""
    qs = [float(q) for q in quantiles]
    approx = pos_orders.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_p")
    ).select(F.col("_p.q").alias("q"), F.col("_p.value").cast("decimal(18,2)").alias("value"))


def daily_product_quantity(order_details, pos_orders, products, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Summed quantity per (product, day) of sold lines of catalog products, in [start, end)."""
    headers = pos_orders
    if start is not None:
        headers = headers.where(F.col("order_ts") >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz"))
    if end is not None:
        headers = headers.where(F.col("order_ts") < F.lit(f"{end} 00:00:00").cast("timestamp_ntz"))
    headers = headers.select("order_id", F.to_date("order_ts").alias("day"))
    lines = sold_lines(order_details, headers, header_cols=("day",))
    per_day = lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("qty"))
    return per_day.join(products.select("product_id"), "product_id", "left_semi")


def demand_forecast(order_details, pos_orders, products, horizon_start: str = "2024-12-01", horizon_days: int = 31, history_days: int = 56) -> DataFrame:
    """Daily quantity forecast per product for the horizon.

    Each product sold in the ``history_days`` before ``horizon_start`` is forecast at the median
    of its daily quantities over those days, days without sales counting as zero. Sales of most
    products are intermittent, and the median is the forecast that minimises absolute error, so
    it beats a mean-based forecast on MAE. Only the at most ``history_days`` selling days of a
    product are gathered, never its whole history.
    """
    start = dt.date.fromisoformat(horizon_start)
    history = daily_product_quantity(order_details, pos_orders, products, start - dt.timedelta(days=history_days), start)
    per_product = history.groupBy("product_id").agg(F.sort_array(F.collect_list(F.col("qty").cast("double"))).alias("_q"))
    zeros = F.lit(history_days) - F.size("_q")

    def value_at(i: int):
        return F.when(F.lit(i) < zeros, F.lit(0.0)).otherwise(F.element_at("_q", (F.lit(i) - zeros + 1).cast("int")))

    lo, hi = (history_days - 1) // 2, history_days // 2
    median = (value_at(lo) + value_at(hi)) / 2
    days = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    return per_product.select(
        "product_id", F.explode(days).alias("forecast_date"), F.greatest(median, F.lit(0.0)).alias("forecast_qty")
    )


def stock_movement_ledger(products, order_details, pos_orders, saves: DataFrame | None = None, opening_date: str = "2024-12-01") -> DataFrame:
    """Stock of every product after each day on which it was sold or its stock was set.

    The catalog's ``stock_quantity`` is the stock at the start of ``opening_date``. Earlier days are
    worked out backwards from it, by adding what was sold until then; the shop keeps no record of
    deliveries or earlier form saves, so these levels assume that there were none. Each product's
    first row, the day before the first sale of all, has the stock that this gives at the start.

    ``saves`` (product_id, seq, saved_at, stock_quantity) are the accepted form saves from
    ``opening_date`` on. A save sets the stock at its time; sales at that time or later subtract from
    it. A new product starts with its first save. Sales meet the saves one row per product and day,
    and a window holds at most one row per day of one product.
    Columns: product_id, day, sold_qty, set_to, stock_after.
    """
    opening = dt.date.fromisoformat(opening_date)
    if saves is None:
        saves = products.sparkSession.createDataFrame([], "product_id long, seq long, saved_at timestamp_ntz, stock_quantity decimal(15,3)")
    last = saves.where(F.to_date("saved_at") >= F.lit(opening)).groupBy("product_id", F.to_date("saved_at").alias("day")).agg(
        F.max_by(F.struct("saved_at", "stock_quantity"), F.struct("saved_at", "seq")).alias("last")
    )
    lines = sold_lines(order_details, pos_orders).join(products.select("product_id"), "product_id", "left_semi")
    lines = in_parts(lines.withColumn("day", F.to_date("order_ts")), order_details, "product_id", "day").join(last, ["product_id", "day"], "left")
    since = F.when(F.col("order_ts") >= F.col("last.saved_at"), F.col("quantity"))
    sold = materialize(lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("sold"), F.sum(since).alias("since")))

    first_day = min(sold.agg(F.min("day")).first()[0] or opening, opening) - dt.timedelta(days=1)
    earlier = sold.where(F.col("day") < F.lit(opening)).groupBy("product_id").agg(F.sum("sold").alias("earlier"))
    opened = products.select("product_id", "stock_quantity").join(earlier, "product_id", "left").select(
        "product_id", F.lit(first_day).alias("day"), F.lit(0).cast("decimal(25,3)").alias("sold_qty"), F.lit(0).cast("decimal(25,3)").alias("counted"),
        (F.col("stock_quantity") + F.coalesce("earlier", F.lit(0))).cast("decimal(25,3)").alias("set_to"),
    )
    set_to = F.col("last.stock_quantity").cast("decimal(25,3)")
    counted = F.when(set_to.isNull(), F.col("sold")).otherwise(F.col("since"))
    per_day = opened.unionByName(sold.join(last, ["product_id", "day"], "full").select(
        "product_id", "day", F.coalesce("sold", F.lit(0)).cast("decimal(25,3)").alias("sold_qty"),
        F.coalesce(counted, F.lit(0)).cast("decimal(25,3)").alias("counted"), set_to.alias("set_to"),
    ))
    per_day = in_parts(per_day, sold, "product_id")
    by_day = Window.partitionBy("product_id").orderBy("day")
    segment = F.sum(F.when(F.col("set_to").isNotNull(), 1).otherwise(0)).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    segmented = per_day.withColumn("_seg", segment)
    in_segment = Window.partitionBy("product_id", "_seg").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first("set_to", ignorenulls=True).over(in_segment)
    sold_since = F.sum("counted").over(in_segment)
    ledger = segmented.withColumn("stock_after", (F.coalesce(base, F.lit(0)) - sold_since).cast("decimal(25,3)"))
    return ledger.select("product_id", "day", "sold_qty", "set_to", "stock_after")


def reorder_alerts(order_details, pos_orders, products, snapshot: str = "2024-12-01", horizon_days: int = 7,
                   history_days: int = 56) -> DataFrame:
    """Products whose stock, after the sales since the ``snapshot`` day, will not cover the
    forecast demand of the ``horizon_days`` after the last sale (the forecast of ``demand_forecast``).

    Columns: product_id, name, stock_quantity (after the sales), forecast_demand, shortfall.
    """
    from ovenbook.operators.orders import decrement_stock

    last_sale = pos_orders.agg(F.max("order_ts")).first()[0]
    start = snapshot if last_sale is None else max(snapshot, str(last_sale.date() + dt.timedelta(days=1)))
    forecast = demand_forecast(order_details, pos_orders, products, start, horizon_days, history_days)
    demand = forecast.groupBy("product_id").agg(F.sum("forecast_qty").alias("forecast_demand"))
    stock = decrement_stock(products, order_details, pos_orders, f"{snapshot} 00:00:00")
    joined = stock.join(demand, "product_id").join(products.select("product_id", "name"), "product_id")
    shortfall = F.col("forecast_demand") - F.col("stock_quantity").cast("double")
    return joined.where(shortfall > 0).select(
        "product_id", "name", "stock_quantity", "forecast_demand", shortfall.alias("shortfall")
    )
