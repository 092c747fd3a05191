"""Till jobs: validate and replay the click log, create orders, receipts and stock changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbook.operators import cart, orders
from ovenbook.sources import Tables


def validate_cart_events(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.validate_cart_events(t.cart_events, t.products)


def price_cart_events(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.price_cart_events(t.cart_events, t.products)


def replay_carts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.replay_carts(t.cart_events, t.products)


def merge_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.merge_cart_lines(t.cart_events, t.products)


def cart_totals(spark: SparkSession, source: str, tax_rate: str = "0.15") -> DataFrame:
    t = Tables(spark, source)
    return cart.cart_totals(t.cart_events, t.products, tax_rate).select(
        "cart_id", "checkout_seq", "line_count", "subtotal", "tax", "total_amount"
    )


def open_carts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.open_carts(t.cart_events, t.products)


def rejected_event_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.rejected_event_summary(t.cart_events, t.products)


def _start(t: Tables, start_id: int | None) -> int:
    return orders.next_order_id(t.pos_orders) if start_id is None else start_id


def create_orders(spark: SparkSession, source: str, start_id: int | None = None, tax_rate: str = "0.15") -> DataFrame:
    """Order headers for every non-empty checkout; ids continue after the stored orders."""
    t = Tables(spark, source)
    return orders.create_orders(t.cart_events, t.products, _start(t, start_id), tax_rate)


def create_order_details(spark: SparkSession, source: str, start_id: int | None = None, tax_rate: str = "0.15") -> DataFrame:
    t = Tables(spark, source)
    return orders.create_order_details(t.cart_events, t.products, _start(t, start_id), tax_rate)


def checkout_sales(spark: SparkSession, source: str, start_id: int | None = None, tax_rate: str = "0.15") -> DataFrame:
    """Nested sales rows of the click log, computed without storing anything."""
    t = Tables(spark, source)
    return orders.checkout(t.cart_events, t.products, _start(t, start_id), tax_rate)


def receipts(spark: SparkSession, source: str, start_id: int | None = None) -> DataFrame:
    return orders.receipts(checkout_sales(spark, source, start_id))


def cart_activity_by_cashier(spark: SparkSession, source: str, start_id: int | None = None) -> DataFrame:
    t = Tables(spark, source)
    return orders.cart_activity_by_cashier(t.cart_events, t.products, _start(t, start_id))


def decrement_stock(spark: SparkSession, source: str, after: str = "2024-12-01 00:00:00") -> DataFrame:
    t = Tables(spark, source)
    return orders.decrement_stock(t.products, t.order_details, t.pos_orders, after)


def cart_outcomes_by_till(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return cart.cart_outcomes_by_till(t.cart_events, t.products)
