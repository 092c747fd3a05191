"""Current stock, and since when products have been sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL = "decimal(25,3)"


def stock_levels(products: DataFrame, sold: DataFrame, saves: DataFrame, opening: str = "2024-12-01") -> DataFrame:
    """Each product's stock after all sales and saves, and since when it has been out of stock.

    ``products`` holds the stock at the start of the day ``opening``. ``sold`` (product_id, order_ts,
    quantity) and ``saves`` (product_id, seq, saved_at, stock_quantity) may come in any order; earlier
    ones are left out, as are sales of products outside the catalog. A save sets the stock at its time,
    and sales at that time or later subtract from it. A new product starts with its first save.

    ``out_since`` is null while there is stock. Otherwise it is the earliest time from which the stock
    has never been above zero, going back to ``opening`` or to a new product's first save at most.
    Levels count after all sales and saves of the same time.

    Sales are added up per product and time first. Levels are worked out within each day, and then
    carried from day to day, so that no window holds more than a day of one product or one row for
    each of its days.
    """
    start = F.lit(f"{opening} 00:00:00").cast("timestamp_ntz")
    known = products.select("product_id")
    opened = products.select("product_id", F.lit(None).cast("long").alias("seq"), start.alias("at"), F.col("stock_quantity").cast(LEVEL).alias("set_to"))
    saved = saves.where(F.col("saved_at") >= start).select("product_id", "seq", F.col("saved_at").alias("at"), F.col("stock_quantity").cast(LEVEL).alias("set_to"))
    newest = F.max_by("set_to", F.struct("seq"))  # nulls are least: a save at the opening replaces its stock
    set_at = opened.unionByName(saved).groupBy("product_id", "at").agg(newest.alias("set_to"))
    sums = sold.where(F.col("order_ts") >= start).groupBy("product_id", F.col("order_ts").alias("at")).agg(F.sum("quantity").cast(LEVEL).alias("sold"))
    events = sums.join(known, "product_id", "left_semi").join(set_at, ["product_id", "at"], "full").withColumns(
        {"day": F.to_date("at"), "sold": F.coalesce("sold", F.lit(0).cast(LEVEL))}
    )

    in_day = Window.partitionBy("product_id", "day").orderBy("at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({"total": F.sum("sold").over(so_far), "next": F.lead("at").over(in_day)})
    # The level if there were no sales that day, as of the latest save; null before the day's first one.
    from_save = F.last(F.when(F.col("set_to").isNotNull(), F.col("set_to") + F.col("total") - F.col("sold")), ignorenulls=True)
    counted = counted.withColumn("from_save", from_save.over(so_far))

    by_day = Window.partitionBy("product_id").orderBy("day")
    days = counted.groupBy("product_id", "day").agg(F.min("at").alias("first"), F.max_by(F.struct("total", "from_save"), "at").alias("end"))
    days = days.withColumn("sold_before", F.sum("end.total").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("end.total"))
    carried = F.last(F.col("end.from_save") + F.col("sold_before"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("product_id", "day", (carried - F.col("sold_before")).alias("morning"), F.lead("first").over(by_day).alias("next_day"))

    level = (F.coalesce("from_save", "morning") - F.col("total")).cast(LEVEL)
    levels = counted.join(days, ["product_id", "day"]).select("product_id", "at", level.alias("level"), F.coalesce("next", "next_day").alias("next"))
    in_stock = F.when(F.col("level") > 0, F.struct("at", "next"))
    ends = levels.groupBy("product_id").agg(
        F.max_by("level", "at").alias("stock_quantity"), F.min("at").alias("began"), F.max(in_stock).alias("in_stock")
    )
    since = F.when(F.col("stock_quantity") <= 0, F.coalesce("in_stock.next", "began"))
    return ends.select("product_id", "stock_quantity", since.alias("out_since"))
