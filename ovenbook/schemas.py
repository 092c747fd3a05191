"""Declared schemas of the shop's tables. Tables are always read under these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_per_kg", T.DecimalType(12, 2)),
        T.StructField("price_per_unit", T.DecimalType(12, 2)),
        T.StructField("stock_quantity", T.DecimalType(15, 3)),
        T.StructField("unit_type", T.StringType()),
        T.StructField("date_added", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("date_added", T.DateType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("credential", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date_added", T.DateType()),
    ]
)

POS_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("payment_method", T.StringType()),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DecimalType(15, 3)),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

CART_EVENTS = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DecimalType(15, 3)),
    ]
)

# Form saves arrive as raw text; only the sequence number and the edited id are typed.
PRODUCT_CHANGE_TIMES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("saved_at", T.TimestampNTZType())])

PRODUCT_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_per_kg", T.StringType()),
        T.StructField("price_per_unit", T.StringType()),
        T.StructField("stock_quantity", T.StringType()),
    ]
)

USER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("credential", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

CATEGORY_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

SALE_LINE = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("quantity", T.DecimalType(15, 3)),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("line_total", T.DecimalType(18, 2)),
        T.StructField("price_missing", T.BooleanType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("checkout_seq", T.LongType()),
        T.StructField("subtotal", T.DecimalType(18, 2)),
        T.StructField("tax", T.DecimalType(18, 2)),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("lines", T.ArrayType(SALE_LINE)),
    ]
)

TABLES = {
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "users": USERS,
    "pos_orders": POS_ORDERS,
    "order_details": ORDER_DETAILS,
    "cart_events": CART_EVENTS,
    "product_changes": PRODUCT_CHANGES,
    "product_change_times": PRODUCT_CHANGE_TIMES,
    "user_changes": USER_CHANGES,
    "category_changes": CATEGORY_CHANGES,
}

# Columns each table promises never to leave null, and its key column.
NOT_NULL = {
    "products": ["product_id", "name", "category", "stock_quantity", "unit_type", "date_added"],
    "categories": ["category_id", "category", "date_added"],
    "users": ["user_id", "username", "credential", "role", "status", "date_added"],
}
KEYS = {"products": "product_id", "categories": "category_id", "users": "user_id"}
