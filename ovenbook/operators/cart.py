"""The till's cart, replayed from its click log.

Each till has one cart and a click log ``cart_events(cart_id, seq, ts, user_id, action,
product_id, quantity)`` with four actions: ``add``, ``remove`` (drops every earlier add of the
product in the current cart), ``clear`` and ``checkout`` (both empty the cart). The pipeline:

1. ``checked_events``  copies of a (cart_id, seq) once; every click gets the first failing
   validation rule or none, plus the catalog name and till price for adds.
2. ``replay_carts``    an *epoch* is the stretch of a cart between clears and checkouts; adds
   survive unless a later remove of their product in the epoch deletes them or the epoch ends
   with a clear.
3. ``merge_cart_lines`` one line per (cart, epoch, product), rounded as the till's display rounds.
4. ``cart_totals``     subtotal, tax and total per checkout.

Carts are heavily skewed (one till may hold a large share of all clicks), so nothing is ever
partitioned by ``cart_id`` alone: epochs and line numbers come from a blocked running count,
and everything else is an aggregation or an equi-join on (cart, epoch[, product]).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.money import TAX_RATE, cents
from ovenbook.functions.text import ws_trim
from ovenbook.operators.ordinals import running_count

ACTIONS = ("add", "remove", "clear", "checkout")
MAX_QUANTITY = Decimal("999.99")  # largest quantity the till's spin box accepts
MIN_WEIGHED_QUANTITY = Decimal("0.1")  # smallest weight for goods of the 'Sweet' category
PRICE_MODES = ("unit", "by_unit_type")
WEIGHED_CATEGORY = "Sweet"  # the one category sold by weight, compared exactly


def distinct_events(events: DataFrame) -> DataFrame:
    """Replayed copies share (cart_id, seq) and are equal in every column: keep one."""
    return events.dropDuplicates(["cart_id", "seq"])


def catalog_price(price_mode: str = "unit") -> Column:
    """The price of a catalog row. The till always reads ``price_per_unit`` ('unit'); 'by_unit_type'
    reads the price per kilogram of goods sold by weight, if they have one."""
    if price_mode not in PRICE_MODES:
        raise ValueError(f"unknown price mode {price_mode!r}; expected one of {PRICE_MODES}")
    per_unit = F.col("price_per_unit")
    if price_mode == "unit":
        return per_unit
    return F.when((F.col("unit_type") == "kg") & F.col("price_per_kg").isNotNull(), F.col("price_per_kg")).otherwise(per_unit)


def checked_events(events: DataFrame, products: DataFrame, price_mode: str = "unit") -> DataFrame:
    """Every distinct click with ``action_norm``, ``reason``, ``unit_label`` and, for adds, the
    catalog ``name``, ``price`` (see ``catalog_price``; 0.00 without one) and ``price_missing``."""
    catalog = products.select(
        "product_id",
        F.lit(True).alias("_known"),
        F.col("status").alias("_status"),
        F.col("category").alias("_category"),
        F.col("unit_type").alias("_unit_type"),
        "name",
        catalog_price(price_mode).alias("_unit_price"),
    )
    ev = distinct_events(events).join(catalog, "product_id", "left")
    norm = F.lower(ws_trim(F.col("action")))
    action_norm = F.when(norm.isin(*ACTIONS), norm)
    q = F.col("quantity")
    sweet = F.coalesce(F.col("_category") == WEIGHED_CATEGORY, F.lit(False))
    reason = (
        F.when(action_norm.isNull(), F.lit("action_unknown"))
        .when(action_norm != "add", F.lit(None))
        .when(F.col("product_id").isNull() | F.col("_known").isNull(), F.lit("product_missing"))
        .when(
            F.col("_status").isNull() | (F.lower(ws_trim(F.col("_status"))) != "available"),
            F.lit("product_unavailable"),
        )
        .when(q.isNull(), F.lit("quantity_missing"))
        .when((q <= 0) | (q > F.lit(MAX_QUANTITY)) | (sweet & (q < F.lit(MIN_WEIGHED_QUANTITY))), F.lit("quantity_range"))
        .when(~sweet & (q != F.floor(q)), F.lit("quantity_not_whole"))
    )
    is_add = action_norm == "add"
    checked = ev.withColumn("action_norm", action_norm).withColumn("reason", reason.cast("string"))
    valid_add = is_add & F.col("reason").isNull()
    return checked.select(
        "cart_id", "seq", "ts", "user_id", "action", "action_norm", "reason",
        F.when(valid_add, F.when(sweet, F.lit("kg")).otherwise(F.col("_unit_type"))).alias("unit_label"),
        "product_id", "quantity",
        F.when(is_add, F.col("name")).alias("name"),
        F.when(is_add, F.coalesce(F.col("_unit_price"), F.lit(Decimal("0.00")).cast("decimal(12,2)"))).alias("price"),
        F.when(is_add, F.col("_unit_price").isNull()).alias("price_missing"),
    )


def validate_cart_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """First failing validation rule of every distinct click, or null."""
    return checked_events(events, products).select("cart_id", "seq", "action_norm", "reason", "unit_label")


def price_cart_events(events: DataFrame, products: DataFrame, price_mode: str = "unit") -> DataFrame:
    """Valid adds with catalog name and price. At the till, kg-only products sell at 0.00; with
    ``price_mode`` 'by_unit_type' they cost their price per kilogram."""
    checked = checked_events(events, products, price_mode)
    return checked.where((F.col("action_norm") == "add") & F.col("reason").isNull()).select(
        "cart_id", "seq", "product_id", "name", "quantity", "price", "price_missing"
    )


def _is_boundary(action: Column) -> Column:
    return action.isin("clear", "checkout")


def numbered_clicks(checked: DataFrame) -> DataFrame:
    """Valid clicks with ``epoch``: the number of clears and checkouts before them in their cart."""
    valid = checked.where(F.col("reason").isNull())
    return running_count(valid, ["cart_id"], "seq", _is_boundary(F.col("action_norm")), "epoch")


def epoch_ends(counted: DataFrame) -> DataFrame:
    """(cart_id, epoch, ended_by, end_seq): the clear or checkout that closes each epoch."""
    return counted.where(_is_boundary(F.col("action_norm"))).select(
        "cart_id", "epoch", F.col("action_norm").alias("ended_by"), F.col("seq").alias("end_seq")
    )


def surviving_adds(checked: DataFrame, keep_cleared: bool = False) -> DataFrame:
    """Adds that survive their epoch, with ``epoch`` and ``checkout_seq`` (null while open).

    With ``keep_cleared`` the adds of epochs ended by a clear are kept too, and ``ended_by``
    tells how each epoch ended (null while open).
    """
    counted = numbered_clicks(checked)
    ends = epoch_ends(counted)
    removes = (
        counted.where((F.col("action_norm") == "remove") & F.col("product_id").isNotNull())
        .groupBy("cart_id", "epoch", "product_id")
        .agg(F.max("seq").alias("_last_remove"))
    )
    adds = counted.where(F.col("action_norm") == "add")
    kept = adds.join(removes, ["cart_id", "epoch", "product_id"], "left").where(
        F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove"))
    )
    closed = kept.join(ends, ["cart_id", "epoch"], "left")
    if not keep_cleared:
        closed = closed.where(F.col("ended_by").isNull() | (F.col("ended_by") == "checkout"))
    labelled = closed.withColumn("checkout_seq", F.when(F.col("ended_by") == "checkout", F.col("end_seq")))
    dropped = ["_last_remove", "end_seq"] + ([] if keep_cleared else ["ended_by"])
    return labelled.drop(*dropped)


def replay_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Surviving adds, labelled with the checkout that sold them or null while still open."""
    adds = surviving_adds(checked_events(events, products))
    return adds.select("cart_id", "seq", "epoch", "checkout_seq", "product_id", "quantity")


def cart_quantities(adds: DataFrame) -> DataFrame:
    """Per (cart, epoch, product), the ``quantity`` that the till shows and the ``billed`` one.

    For adds q1..qn, with r rounding half up to hundredths, the till shows r(q1) + ... + r(qn) but
    bills that with qn in place of r(qn): its grid stores quantities at two decimals and prices the
    last add before that rounding.
    """
    extra = [F.max("ended_by").alias("ended_by")] if "ended_by" in adds.columns else []
    grouped = adds.groupBy("cart_id", "epoch", "product_id").agg(
        F.sum(cents(F.col("quantity"), 15)).alias("_qty"),
        F.max_by("quantity", "seq").alias("_last"),
        F.min("seq").alias("_first_seq"),
        F.max("checkout_seq").alias("checkout_seq"),
        F.max("name").alias("name"),
        F.max("price").alias("price"),
        F.max("price_missing").alias("price_missing"),
        *extra,
    )
    quantity = F.col("_qty").cast("decimal(15,2)")
    return grouped.withColumns({"quantity": quantity, "billed": quantity - cents(F.col("_last"), 15) + F.col("_last")})


def merge_lines(adds: DataFrame) -> DataFrame:
    """One cart line per (cart, epoch, product) from surviving priced adds (see ``cart_quantities``),
    with its total rounded to cents."""
    lines = cart_quantities(adds).withColumn("line_total", cents(F.col("billed") * F.col("price"), 18))
    numbered = running_count(lines, ["cart_id", "epoch"], "_first_seq", F.lit(True), "line_no")
    return numbered.select(
        "cart_id", "epoch", "checkout_seq", (F.col("line_no") + 1).cast("int").alias("line_no"),
        "product_id", "name", "quantity", "price", "line_total", "price_missing",
        *(["ended_by"] if "ended_by" in adds.columns else []),
    )


def merge_cart_lines(events: DataFrame, products: DataFrame) -> DataFrame:
    return merge_lines(surviving_adds(checked_events(events, products)))


def totals_of(lines: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    """Subtotal, tax and total of every checkout with at least one line."""
    per_checkout = (
        lines.where(F.col("checkout_seq").isNotNull())
        .groupBy("cart_id", "checkout_seq")
        .agg(F.count(F.lit(1)).cast("long").alias("line_count"), F.sum("line_total").cast("decimal(18,2)").alias("subtotal"))
    )
    tax = cents(F.col("subtotal") * F.lit(Decimal(str(tax_rate))), 18)
    return per_checkout.withColumn("tax", tax).withColumn(
        "total_amount", (F.col("subtotal") + F.col("tax")).cast("decimal(18,2)")
    )


def cart_totals(events: DataFrame, products: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    return totals_of(merge_cart_lines(events, products), tax_rate)


def open_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Carts still holding lines at the end of the log, with line count, subtotal and last seq."""
    lines = merge_cart_lines(events, products).where(F.col("checkout_seq").isNull())
    held = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"), F.sum("line_total").cast("decimal(18,2)").alias("subtotal")
    )
    last = distinct_events(events).groupBy("cart_id").agg(F.max("seq").alias("last_seq"))
    return held.join(last, "cart_id").select("cart_id", "line_count", "subtotal", "last_seq")


def cart_outcomes_by_till(events: DataFrame, products: DataFrame) -> DataFrame:
    """How each till's carts end: sales (checkouts with lines), empty checkouts, abandoned carts
    (clears with lines) and their value, empty clears, and lines still open at the end."""
    checked = checked_events(events, products)
    counted = numbered_clicks(checked)
    ends = epoch_ends(counted)
    lines = merge_lines(surviving_adds(checked, keep_cleared=True))
    per_epoch = lines.groupBy("cart_id", "epoch").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_total").alias("_value"), F.max("ended_by").alias("_ended_by")
    )
    closed = ends.join(per_epoch.drop("_ended_by"), ["cart_id", "epoch"], "left")
    has_lines = F.coalesce(F.col("_lines"), F.lit(0)) > 0
    summary = closed.groupBy("cart_id").agg(
        F.count_if((F.col("ended_by") == "checkout") & has_lines).cast("long").alias("sales"),
        F.count_if((F.col("ended_by") == "checkout") & ~has_lines).cast("long").alias("empty_checkouts"),
        F.count_if((F.col("ended_by") == "clear") & has_lines).cast("long").alias("abandoned_carts"),
        F.count_if((F.col("ended_by") == "clear") & ~has_lines).cast("long").alias("empty_clears"),
        F.coalesce(F.sum(F.when(F.col("ended_by") == "clear", F.col("_value"))), F.lit(0)).cast("decimal(18,2)").alias("abandoned_value"),
    )
    still_open = per_epoch.where(F.col("_ended_by").isNull()).groupBy("cart_id").agg(F.sum("_lines").cast("long").alias("open_lines"))
    carts = distinct_events(events).select("cart_id").distinct()
    zero = F.lit(0).cast("long")
    return carts.join(summary, "cart_id", "left").join(still_open, "cart_id", "left").select(
        "cart_id",
        *[F.coalesce(c, zero).alias(c) for c in ("sales", "empty_checkouts", "abandoned_carts", "empty_clears")],
        F.coalesce("abandoned_value", F.lit(0).cast("decimal(18,2)")).alias("abandoned_value"),
        F.coalesce("open_lines", zero).alias("open_lines"),
    )


def rejected_event_summary(events: DataFrame, products: DataFrame) -> DataFrame:
    """How many distinct clicks, and in how many carts, each validation rule rejects."""
    rejected = validate_cart_events(events, products).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("events"), F.count_distinct("cart_id").cast("long").alias("carts")
    )


# Reference SQL (DuckDB): the click log replayed with a per-cart window, the plain formulation
# of the same rules, which a single machine can afford.

CART_REPLAY_CTES = r"""
ev AS (SELECT DISTINCT ON (cart_id, seq) * FROM cart_events ORDER BY cart_id, seq),
ck AS (
  SELECT e.cart_id, e.seq, e.ts, e.user_id, e.product_id, e.quantity,
         CASE WHEN lower(regexp_replace(e.action, '^\s+|\s+$', '', 'g')) IN ('add', 'remove', 'clear', 'checkout')
              THEN lower(regexp_replace(e.action, '^\s+|\s+$', '', 'g')) END AS action_norm,
         p.product_id AS known, p.status, p.category, p.unit_type, p.name, p.price_per_unit
  FROM ev e LEFT JOIN products p ON p.product_id = e.product_id),
v AS (
  SELECT *, CASE
      WHEN action_norm IS NULL THEN 'action_unknown'
      WHEN action_norm <> 'add' THEN NULL
      WHEN product_id IS NULL OR known IS NULL THEN 'product_missing'
      WHEN status IS NULL OR lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'available' THEN 'product_unavailable'
      WHEN quantity IS NULL THEN 'quantity_missing'
      WHEN quantity <= 0 OR quantity > 999.99 OR (category = 'Sweet' AND quantity < 0.1) THEN 'quantity_range'
      WHEN coalesce(category = 'Sweet', false) = false AND quantity <> floor(quantity) THEN 'quantity_not_whole'
    END AS reason
  FROM ck),
num AS (
  SELECT *, coalesce(sum(CASE WHEN action_norm IN ('clear', 'checkout') THEN 1 ELSE 0 END)
                     OVER (PARTITION BY cart_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS epoch
  FROM v WHERE reason IS NULL),
ends AS (SELECT cart_id, epoch, action_norm AS end_action, seq AS end_seq FROM num WHERE action_norm IN ('clear', 'checkout')),
rm AS (
  SELECT cart_id, epoch, product_id, max(seq) AS last_rm FROM num
  WHERE action_norm = 'remove' AND product_id IS NOT NULL GROUP BY cart_id, epoch, product_id),
surv AS (
  SELECT a.*, CASE WHEN e.end_action = 'checkout' THEN e.end_seq END AS checkout_seq
  FROM num a
  LEFT JOIN rm r ON r.cart_id = a.cart_id AND r.epoch = a.epoch AND r.product_id = a.product_id
  LEFT JOIN ends e ON e.cart_id = a.cart_id AND e.epoch = a.epoch
  WHERE a.action_norm = 'add' AND (r.last_rm IS NULL OR a.seq > r.last_rm)
    AND (e.end_action IS NULL OR e.end_action = 'checkout')),
grouped AS (
  SELECT cart_id, epoch, product_id, max(checkout_seq) AS checkout_seq, min(seq) AS first_seq,
         CAST(sum(round(quantity, 2)) AS DECIMAL(15,2)) AS quantity, arg_max(quantity, seq) AS last_q,
         max(name) AS name, CAST(max(coalesce(price_per_unit, 0.00)) AS DECIMAL(12,2)) AS price,
         bool_or(price_per_unit IS NULL) AS price_missing
  FROM surv GROUP BY cart_id, epoch, product_id),
ml AS (
  SELECT cart_id, epoch, checkout_seq,
         CAST(row_number() OVER (PARTITION BY cart_id, epoch ORDER BY first_seq) AS INTEGER) AS line_no,
         product_id, name, quantity, price,
         CAST(round((quantity - round(last_q, 2) + last_q) * price, 2) AS DECIMAL(18,2)) AS line_total, price_missing
  FROM grouped),
tot AS (
  SELECT cart_id, checkout_seq, count(*) AS line_count, CAST(sum(line_total) AS DECIMAL(18,2)) AS subtotal,
         CAST(round(sum(line_total) * 0.15, 2) AS DECIMAL(18,2)) AS tax
  FROM ml WHERE checkout_seq IS NOT NULL GROUP BY cart_id, checkout_seq),
ord AS (
  SELECT (SELECT max(order_id) FROM pos_orders) + row_number() OVER (ORDER BY c.ts, t.cart_id, t.checkout_seq) AS order_id,
         c.ts AS order_ts, c.user_id, CAST(t.subtotal + t.tax AS DECIMAL(18,2)) AS total_amount, 'Cash' AS payment_method,
         t.cart_id, t.checkout_seq, t.line_count, t.subtotal, t.tax
  FROM tot t JOIN num c ON c.cart_id = t.cart_id AND c.seq = t.checkout_seq)
"""

VALIDATE_CART_EVENTS_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT cart_id, seq, action_norm, reason,
       CASE WHEN reason IS NULL AND action_norm = 'add'
            THEN CASE WHEN category = 'Sweet' THEN 'kg' ELSE unit_type END END AS unit_label
FROM v
"""

PRICE_CART_EVENTS_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT cart_id, seq, product_id, name, quantity, CAST(coalesce(price_per_unit, 0.00) AS DECIMAL(12,2)) AS price,
       price_per_unit IS NULL AS price_missing
FROM v WHERE reason IS NULL AND action_norm = 'add'
"""

REPLAY_CARTS_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT cart_id, seq, epoch, checkout_seq, product_id, quantity FROM surv
"""

MERGE_CART_LINES_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT cart_id, epoch, checkout_seq, line_no, product_id, name, quantity, price, line_total, price_missing FROM ml
"""

CART_TOTALS_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT cart_id, checkout_seq, line_count, subtotal, tax, CAST(subtotal + tax AS DECIMAL(18,2)) AS total_amount FROM tot
"""

OPEN_CARTS_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT o.cart_id, count(*) AS line_count, CAST(sum(o.line_total) AS DECIMAL(18,2)) AS subtotal,
       (SELECT max(seq) FROM ev WHERE ev.cart_id = o.cart_id) AS last_seq
FROM ml o WHERE o.checkout_seq IS NULL GROUP BY o.cart_id
"""

REJECTED_EVENT_SUMMARY_SQL = "WITH" + CART_REPLAY_CTES + """
SELECT reason, count(*) AS events, count(DISTINCT cart_id) AS carts FROM v WHERE reason IS NOT NULL GROUP BY reason
"""
