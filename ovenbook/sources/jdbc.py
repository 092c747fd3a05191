"""The shop's own relational database as a source and sink, through Spark's JDBC data source.

The till database names its tables and columns in its own style; these maps give, for each of
our tables, the database table and the database column behind each of our columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook import schemas

# Our table -> (database table, {our column: database column}).
DATABASE_TABLES = {
    "products": ("products", {
        "product_id": "ProductID", "name": "Name", "category": "Category", "price_per_kg": "PricePerKg",
        "price_per_unit": "PricePerUnit", "stock_quantity": "StockQuantity", "unit_type": "UnitType",
        "date_added": "date_added", "status": "status",
    }),
    "categories": ("categories", {"category_id": "ID", "category": "Category", "date_added": "Date"}),
    "users": ("users", {
        "user_id": "UserID", "username": "username", "credential": "password", "role": "role",
        "status": "status", "date_added": "date",
    }),
    "pos_orders": ("Orders", {
        "order_id": "OrderID", "order_ts": "OrderDate", "user_id": "UserID", "total_amount": "TotalAmount",
        "payment_method": "payment_method",
    }),
    "order_details": ("OrderDetails", {
        "order_id": "OrderID", "product_id": "ProductID", "quantity": "Quantity", "price": "Price",
    }),
}


def read_database_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                        num_partitions: int = 1, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read one table from the shop database under our declared schema.

    With ``num_partitions`` > 1 and the key's ``bounds``, Spark issues one range query per
    partition on the key column, so a large table is read in parallel.
    """
    table, columns = DATABASE_TABLES[name]
    key = next(iter(columns.values()))  # the first column is the table's key (or leading key)
    reader = spark.read
    if num_partitions > 1 and bounds is not None:
        raw = reader.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1],
                          numPartitions=num_partitions, properties=properties)
    else:
        raw = reader.jdbc(url, table, properties=properties)
    fields = {f.name: f.dataType for f in schemas.TABLES[name].fields}
    return raw.select(*[F.col(db).cast(fields[ours]).alias(ours) for ours, db in columns.items()])


def write_database_table(df: DataFrame, url: str, name: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write rows of one of our tables back under the database's table and column names."""
    table, columns = DATABASE_TABLES[name]
    df.select(*[F.col(ours).alias(db) for ours, db in columns.items()]).write.jdbc(url, table, mode=mode, properties=properties)
