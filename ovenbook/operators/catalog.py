"""Back-office and till catalog queries: browse, search, look up, label and count.

Text filters follow the shop database's collation: equality ignores case and trailing spaces,
LIKE ignores case, and '%' and '_' typed into a search box remain wildcards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.money import two_decimals_text
from ovenbook.functions.text import contains_ci, label_key, starts_with_ci

SELLABLE_COLUMNS = ["product_id", "name", "category", "price_per_unit", "unit_type", "stock_quantity"]


def _label_filter(df: DataFrame, col: str, value: str | None) -> DataFrame:
    if value is None or value == "" or value == "All":
        return df
    return df.where(label_key(col) == label_key(F.lit(value)))


def _sorted(rows: DataFrame, column: str | None, descending: bool, key: str) -> DataFrame:
    """Rows in the order of a column, text ignoring case, ties by key; unordered for None."""
    if column is None:
        return rows
    value = F.lower(column) if dict(rows.dtypes)[column] == "string" else F.col(column)
    return rows.orderBy(value.desc() if descending else value.asc(), key)


def browse_products(products: DataFrame, category: str | None = "Sweet", prefix: str | None = "go",
                    sort_by: str | None = "name", descending: bool = False) -> DataFrame:
    """Products of a category (empty or 'All' for every one) whose name starts with ``prefix``."""
    rows = _label_filter(products, "category", category)
    if prefix:
        rows = rows.where(starts_with_ci("name", prefix))
    return _sorted(rows, sort_by, descending, "product_id")


def browse_users(users: DataFrame, role: str | None = "Cashier", prefix: str | None = "m",
                 sort_by: str | None = "username", descending: bool = False) -> DataFrame:
    """Staff of a role whose username starts with ``prefix``; credentials are never returned."""
    rows = _label_filter(users, "role", role)
    if prefix:
        rows = rows.where(starts_with_ci("username", prefix))
    shown = rows.select("user_id", "username", "role", "status", "date_added")
    return _sorted(shown, sort_by, descending, "user_id")


def search_categories(categories: DataFrame, text: str | None = "ee", sort_by: str | None = "category_id",
                      descending: bool = False) -> DataFrame:
    """Category rows whose name contains ``text`` (untrimmed), repeated names included."""
    rows = categories.where(contains_ci("category", text)) if text else categories
    return _sorted(rows, sort_by, descending, "category_id")


def list_categories(categories: DataFrame) -> DataFrame:
    """Every category row under its display headings."""
    return categories.select("category_id", F.col("category").alias("category_name"), "date_added")


def sellable_products(products: DataFrame) -> DataFrame:
    """What the till may sell, by name: status 'Available' ignoring case and trailing spaces."""
    rows = products.where(label_key("status") == "available").select(*SELLABLE_COLUMNS)
    return _sorted(rows, "name", False, "product_id")


def search_sellable(products: DataFrame, text: str | None = " swe ") -> DataFrame:
    """The till's search box: sellable products whose name or category contains the trimmed text."""
    rows = sellable_products(products)
    needle = (text or "").strip()
    if not needle:
        return rows
    return rows.where(contains_ci("name", needle) | contains_ci("category", needle))


def lookup(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``table`` whose key is among ``keys``; unknown keys give nothing, repeats once."""
    wanted = keys.select(key_col).where(F.col(key_col).isNotNull())
    return table.join(wanted, key_col, "left_semi")


def product_details(products: DataFrame) -> DataFrame:
    """Price and stock labels shown before a product is deleted."""
    kg = F.concat(F.lit("Price per KG: $"), two_decimals_text(F.col("price_per_kg")))
    unit = F.concat(F.lit("Price per Unit: $"), two_decimals_text(F.col("price_per_unit")))
    has_kg = F.col("price_per_kg").isNotNull()
    has_unit = F.col("price_per_unit").isNotNull()
    price_label = (
        F.when(has_kg & has_unit, F.concat(kg, F.lit("\n"), unit))
        .when(has_kg, kg)
        .when(has_unit, unit)
        .otherwise(F.lit("No pricing information available"))
    )
    stock_label = F.concat(two_decimals_text(F.col("stock_quantity")), F.lit(" "), F.col("unit_type"))
    return products.select("product_id", price_label.alias("price_label"), stock_label.alias("stock_label"))


def record_counts(products: DataFrame, users: DataFrame, categories: DataFrame,
                  category: str | None = "Sweet", product_prefix: str | None = "go",
                  role: str | None = "Cashier", user_prefix: str | None = "m") -> DataFrame:
    """Counters of the back office: filtered products and users, but every category row."""

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("table_name"), "record_count")

    return (
        counted(browse_products(products, category, product_prefix), "products")
        .unionByName(counted(browse_users(users, role, user_prefix), "users"))
        .unionByName(counted(categories, "categories"))
    )


# Reference SQL (DuckDB, default parameters).

BROWSE_PRODUCTS_SQL = """
SELECT * FROM products
WHERE lower(rtrim(category, ' ')) = 'sweet' AND name ILIKE 'go%'
"""

BROWSE_USERS_SQL = """
SELECT user_id, username, role, status, date_added FROM users
WHERE lower(rtrim(role, ' ')) = 'cashier' AND username ILIKE 'm%'
"""

SEARCH_CATEGORIES_SQL = "SELECT * FROM categories WHERE category ILIKE '%ee%'"

LIST_CATEGORIES_SQL = "SELECT category_id, category AS category_name, date_added FROM categories"

SELLABLE_PRODUCTS_SQL = """
SELECT product_id, name, category, price_per_unit, unit_type, stock_quantity FROM products
WHERE lower(rtrim(status, ' ')) = 'available'
"""

SEARCH_SELLABLE_SQL = """
SELECT product_id, name, category, price_per_unit, unit_type, stock_quantity FROM products
WHERE lower(rtrim(status, ' ')) = 'available' AND (name ILIKE '%swe%' OR category ILIKE '%swe%')
"""

LOOKUP_PRODUCTS_SQL = """
SELECT * FROM products WHERE product_id IN (SELECT product_id FROM product_changes)
"""

LOOKUP_USERS_SQL = "SELECT * FROM users WHERE user_id IN (SELECT user_id FROM user_changes)"

LOOKUP_CATEGORIES_SQL = """
SELECT * FROM categories WHERE category_id IN (SELECT category_id FROM category_changes)
"""

PRODUCT_DETAILS_SQL = """
SELECT product_id,
  CASE WHEN price_per_kg IS NOT NULL AND price_per_unit IS NOT NULL
         THEN 'Price per KG: $' || CAST(price_per_kg AS VARCHAR) || chr(10) || 'Price per Unit: $' || CAST(price_per_unit AS VARCHAR)
       WHEN price_per_kg IS NOT NULL THEN 'Price per KG: $' || CAST(price_per_kg AS VARCHAR)
       WHEN price_per_unit IS NOT NULL THEN 'Price per Unit: $' || CAST(price_per_unit AS VARCHAR)
       ELSE 'No pricing information available' END AS price_label,
  CAST(CAST(round(stock_quantity, 2) AS DECIMAL(18,2)) AS VARCHAR) || ' ' || unit_type AS stock_label
FROM products
"""

RECORD_COUNTS_SQL = """
SELECT 'products' AS table_name,
       (SELECT count(*) FROM products WHERE lower(rtrim(category, ' ')) = 'sweet' AND name ILIKE 'go%') AS record_count
UNION ALL
SELECT 'users', (SELECT count(*) FROM users WHERE lower(rtrim(role, ' ')) = 'cashier' AND username ILIKE 'm%')
UNION ALL
SELECT 'categories', (SELECT count(*) FROM categories)
"""
