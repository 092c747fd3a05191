"""Back-office jobs: validate and apply form saves of products, staff and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.operators import maintenance as m
from ovenbook.sources import Tables

NOW = "2025-01-01 00:00:00"
TODAY = "2025-01-01"


def validate_products(spark: SparkSession, source: str) -> DataFrame:
    return m.validate_products(Tables(spark, source).product_changes).select("seq", "reason")


def flag_duplicate_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.flag_duplicate_products(t.product_changes, t.products)


def normalize_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.normalize_products(t.product_changes, t.products)


def insert_products(spark: SparkSession, source: str, now: str = NOW) -> DataFrame:
    t = Tables(spark, source)
    return m.insert_products(t.product_changes, t.products, now)


def update_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.update_products(t.product_changes, t.products)


def delete_products(spark: SparkSession, source: str) -> DataFrame:
    """Deletes the products marked 'Discontinued' (the ids picked on screen)."""
    products = Tables(spark, source).products
    return m.delete_products(products, products.where(F.col("status") == "Discontinued"))


def validate_users(spark: SparkSession, source: str) -> DataFrame:
    return m.validate_users(Tables(spark, source).user_changes).select("seq", "reason")


def insert_users(spark: SparkSession, source: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, source)
    return m.insert_users(t.user_changes, t.users, today)


def update_users(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.update_users(t.user_changes, t.users)


def delete_users(spark: SparkSession, source: str) -> DataFrame:
    """Deletes the accounts marked 'Inactive' (the accounts picked on screen)."""
    users = Tables(spark, source).users
    return m.delete_users(users, users.where(F.col("status") == "Inactive"))


def insert_categories(spark: SparkSession, source: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, source)
    return m.insert_categories(t.category_changes, t.categories, today)


def rename_categories(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.rename_categories(t.category_changes, t.categories)


def relabel_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return m.relabel_products(t.category_changes, t.categories, t.products)


def delete_categories(spark: SparkSession, source: str) -> DataFrame:
    """Deletes categories whose name repeats that of a smaller id."""
    categories = Tables(spark, source).categories
    return m.delete_categories(categories, m.repeated_categories(categories))
