"""Back-office maintenance: form saves of products, staff and categories applied in bulk.

A change set holds one row per form save with a unique ``seq``; form fields arrive as raw text.
Validators give each save the first failing rule (``reason``) in the form's own order. Write
operators apply the accepted saves and return the next table; the stored table is never changed
in place. The last accepted edit of a key (largest ``seq``) wins; edits of unknown keys do
nothing. New rows get ids after the largest current id, in ``seq`` order.

Every step is an aggregation by key plus an equi-join, so a key edited many times (or a name
repeated many times) never lands in one task as a whole group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.text import is_blank, label_key, name_key, ws_trim
from ovenbook.operators.ordinals import running_count

PRODUCT_CATEGORIES = ("Sweet", "Bakery", "General")  # choices of the product form, exact spelling
ROLES = ("Admin", "Cashier", "Manager")  # choices of the staff form
STATUSES = ("Active", "Approval", "Inactive")  # choices of the staff form; empty means Active
MAX_AMOUNT = Decimal("99999.99")  # largest price or stock the product form accepts
NUMBER = r"^[0-9]+(\.[0-9]{1,2})?$"  # digits, optionally a point and one or two digits
NEGATIVE_NUMBER = r"^-[0-9]+(\.[0-9]{1,2})?$"

PRODUCT_COLUMNS = [
    "product_id", "name", "category", "price_per_kg", "price_per_unit",
    "stock_quantity", "unit_type", "date_added", "status",
]
USER_COLUMNS = ["user_id", "username", "credential", "role", "status", "date_added"]
CATEGORY_COLUMNS = ["category_id", "category", "date_added"]


def largest_id(df: DataFrame, col: str) -> int:
    """The largest id of a table, 0 when empty: the base for new ids."""
    value = df.agg(F.max(col)).first()[0]
    return 0 if value is None else int(value)


def assign_ids(new_rows: DataFrame, id_col: str, base: int) -> DataFrame:
    """Ids ``base + 1, base + 2, ...`` in ``seq`` order (a blocked count, never one big window)."""
    numbered = running_count(new_rows, [], "seq", F.lit(True), "_before")
    return numbered.withColumn(id_col, (F.lit(base) + F.col("_before") + 1).cast("long")).drop("_before")


def _latest(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the values of the row with the largest seq (a partial aggregation)."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in cols]
    )


# Products ------------------------------------------------------------------------------------

def _not_number(text: Column) -> Column:
    value = text.try_cast("decimal(38,2)")
    return ~text.rlike(NUMBER) | value.isNull() | (value > F.lit(MAX_AMOUNT))


def validate_products(changes: DataFrame, categories: tuple[str, ...] = PRODUCT_CATEGORIES) -> DataFrame:
    """Each save with the first failing rule of the product form, or null when it passes."""
    kg, unit, stock = ws_trim("price_per_kg"), ws_trim("price_per_unit"), ws_trim("stock_quantity")
    negative = stock.rlike(NEGATIVE_NUMBER) & (F.regexp_replace(stock, "^.", "").try_cast("decimal(38,2)") > 0)
    reason = (
        F.when(is_blank("name"), F.lit("name_empty"))
        .when(~F.coalesce(F.col("category").isin(*categories), F.lit(False)), F.lit("category_invalid"))
        .when(is_blank("price_per_kg") & is_blank("price_per_unit"), F.lit("price_missing"))
        .when(is_blank("stock_quantity"), F.lit("stock_missing"))
        .when(negative, F.lit("stock_negative"))
        .when(
            (~is_blank("price_per_kg") & _not_number(kg))
            | (~is_blank("price_per_unit") & _not_number(unit))
            | _not_number(stock),
            F.lit("number_invalid"),
        )
    )
    return changes.withColumn("reason", reason.cast("string"))


def flag_duplicate_products(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted inserts with ``duplicate``: the trimmed, case-folded name is already in the
    catalog, or an accepted insert with a smaller seq has it (the first one wins)."""
    inserts = validate_products(changes).where(F.col("reason").isNull() & F.col("product_id").isNull())
    keyed = inserts.withColumn("_key", name_key("name"))
    first = keyed.groupBy("_key").agg(F.min("seq").alias("_first"))
    catalog = products.select(name_key("name").alias("_key")).distinct().withColumn("_in_catalog", F.lit(True))
    flagged = keyed.join(first, "_key").join(catalog, "_key", "left")
    duplicate = F.coalesce(F.col("_in_catalog"), F.lit(False)) | (F.col("seq") > F.col("_first"))
    return flagged.select("seq", duplicate.alias("duplicate"))


def _typed(text_col: str, dtype: str) -> Column:
    return F.when(~is_blank(text_col), ws_trim(text_col).try_cast(dtype))


def normalize_products(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted saves as typed catalog values: trimmed name, numbers, derived unit type."""
    checked = validate_products(changes).where(F.col("reason").isNull())
    dupes = flag_duplicate_products(changes, products).where("duplicate").select("seq")
    kept = checked.join(dupes, "seq", "left_anti")
    unit_type = F.when(~is_blank("price_per_kg") & is_blank("price_per_unit"), F.lit("kg")).otherwise(F.lit("unit"))
    return kept.select(
        "seq", "product_id", ws_trim("name").alias("name"), "category",
        _typed("price_per_kg", "decimal(12,2)").alias("price_per_kg"),
        _typed("price_per_unit", "decimal(12,2)").alias("price_per_unit"),
        ws_trim("stock_quantity").try_cast("decimal(15,3)").alias("stock_quantity"),
        unit_type.alias("unit_type"),
    )


def new_products(normalized: DataFrame, base_id: int, now: str) -> DataFrame:
    inserts = normalized.where(F.col("product_id").isNull()).drop("product_id")
    numbered = assign_ids(inserts, "product_id", base_id)
    return numbered.select(
        "product_id", "name", "category", "price_per_kg", "price_per_unit", "stock_quantity", "unit_type",
        F.lit(now).cast("timestamp_ntz").alias("date_added"), F.lit("Available").alias("status"),
    )


def insert_products(changes: DataFrame, products: DataFrame, now: str = "2025-01-01 00:00:00") -> DataFrame:
    """The catalog plus the accepted new products, with fresh ids, ``now`` and 'Available'."""
    added = new_products(normalize_products(changes, products), largest_id(products, "product_id"), now)
    return products.select(*PRODUCT_COLUMNS).unionByName(added)


def apply_product_edits(products: DataFrame, normalized: DataFrame) -> DataFrame:
    """Overwrite every form field from each product's last accepted edit, nulls included."""
    fields = ["name", "category", "price_per_kg", "price_per_unit", "stock_quantity", "unit_type"]
    edits = normalized.where(F.col("product_id").isNotNull())
    last = _latest(edits, "product_id", fields).withColumn("_edited", F.lit(True))
    joined = products.join(last.select("product_id", "_edited", *[F.col(c).alias("_new_" + c) for c in fields]), "product_id", "left")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    return joined.select(
        *[F.when(edited, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in PRODUCT_COLUMNS]
    )


def update_products(changes: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog with accepted edits applied; the last edit of a product sets every field."""
    return apply_product_edits(products, normalize_products(changes, products))


def product_quarantine(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected saves with their reason: a validation rule or 'duplicate_name'."""
    invalid = validate_products(changes).where(F.col("reason").isNotNull()).select("seq", "reason")
    dupes = flag_duplicate_products(changes, products).where("duplicate").select("seq", F.lit("duplicate_name").alias("reason"))
    return invalid.unionByName(dupes)


def apply_product_changes(changes: DataFrame, products: DataFrame, now: str = "2025-01-01 00:00:00") -> DataFrame:
    """The next catalog: edits applied to the current products, plus the new products."""
    normalized = normalize_products(changes, products)
    added = new_products(normalized, largest_id(products, "product_id"), now)
    return apply_product_edits(products, normalized).unionByName(added)


def delete_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Hard delete by product id; order lines are not touched."""
    return products.join(keys.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_anti")


# Staff ---------------------------------------------------------------------------------------

def _empty(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def validate_users(changes: DataFrame) -> DataFrame:
    """Each staff save with the first failing rule of the staff form, or null."""
    reason = (
        F.when(_empty("username"), F.lit("username_empty"))
        .when(F.col("user_id").isNull() & _empty("credential"), F.lit("credential_missing"))
        .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("role_invalid"))
        .when(~_empty("status") & ~F.col("status").isin(*STATUSES), F.lit("status_invalid"))
    )
    return changes.withColumn("reason", reason.cast("string"))


def _status_or_active() -> Column:
    return F.when(_empty("status"), F.lit("Active")).otherwise(F.col("status"))


def new_users(changes: DataFrame, base_id: int, today: str) -> DataFrame:
    accepted = validate_users(changes).where(F.col("reason").isNull() & F.col("user_id").isNull())
    numbered = assign_ids(accepted.drop("user_id"), "user_id", base_id)
    return numbered.select(
        "user_id", "username", "credential", "role", _status_or_active().alias("status"),
        F.lit(today).cast("date").alias("date_added"),
    )


def insert_users(changes: DataFrame, users: DataFrame, today: str = "2025-01-01") -> DataFrame:
    """The staff table plus accepted new accounts with fresh ids and ``today``."""
    return users.select(*USER_COLUMNS).unionByName(new_users(changes, largest_id(users, "user_id"), today))


def update_users(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Apply accepted edits: the last sets name, role and status; the last non-empty credential
    replaces the stored one, and an empty credential keeps it. Credentials are copied as opaque
    values and never inspected."""
    edits = validate_users(changes).where(F.col("reason").isNull() & F.col("user_id").isNotNull())
    carries = ~_empty("credential")
    last = edits.groupBy("user_id").agg(
        F.max_by(F.struct("username", "role", _status_or_active().alias("status")), F.col("seq")).alias("_last"),
        F.max_by(F.when(carries, F.col("credential")), F.when(carries, F.col("seq"))).alias("_credential"),
        F.lit(True).alias("_edited"),
    )
    joined = users.join(last, "user_id", "left")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    return joined.select(
        "user_id",
        F.when(edited, F.col("_last.username")).otherwise(F.col("username")).alias("username"),
        F.coalesce(F.col("_credential"), F.col("credential")).alias("credential"),
        F.when(edited, F.col("_last.role")).otherwise(F.col("role")).alias("role"),
        F.when(edited, F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        "date_added",
    )


def user_quarantine(changes: DataFrame) -> DataFrame:
    return validate_users(changes).where(F.col("reason").isNotNull()).select("seq", "reason")


def apply_user_changes(changes: DataFrame, users: DataFrame, today: str = "2025-01-01") -> DataFrame:
    """The next staff table: edits applied, then new accounts appended."""
    return update_users(changes, users).unionByName(new_users(changes, largest_id(users, "user_id"), today))


def delete_users(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Hard delete by user id; orders and clicks keep the id."""
    return users.join(keys.select("user_id").where(F.col("user_id").isNotNull()), "user_id", "left_anti")


# Categories ----------------------------------------------------------------------------------

def new_categories(changes: DataFrame, base_id: int, today: str) -> DataFrame:
    inserts = changes.where(F.col("category_id").isNull() & ~_empty("category")).drop("category_id")
    numbered = assign_ids(inserts, "category_id", base_id)
    return numbered.select("category_id", "category", F.lit(today).cast("date").alias("date_added"))


def insert_categories(changes: DataFrame, categories: DataFrame, today: str = "2025-01-01") -> DataFrame:
    """Categories plus every insert with a non-empty name (spaces kept, repeats allowed)."""
    return categories.select(*CATEGORY_COLUMNS).unionByName(new_categories(changes, largest_id(categories, "category_id"), today))


def applied_renames(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """(category_id, old, new, seq) of the last non-empty rename of each existing category."""
    renames = changes.where(F.col("category_id").isNotNull() & ~_empty("category"))
    last = renames.groupBy("category_id").agg(F.max_by(F.struct("category", "seq"), F.col("seq")).alias("_last"))
    return categories.select("category_id", F.col("category").alias("old")).join(last, "category_id").select(
        "category_id", "old", F.col("_last.category").alias("new"), F.col("_last.seq").alias("seq")
    )


def rename_categories(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories renamed by id; products keep their category text."""
    renamed = applied_renames(changes, categories).select("category_id", "new")
    return categories.join(renamed, "category_id", "left").select(
        "category_id", F.coalesce(F.col("new"), F.col("category")).alias("category"), "date_added"
    )


def relabel_products(changes: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products of a renamed category carry its new name; the latest rename of an old name wins."""
    renames = applied_renames(changes, categories)
    by_old = renames.groupBy(label_key("old").alias("_key")).agg(F.max_by("new", "seq").alias("_new"))
    joined = products.withColumn("_key", label_key("category")).join(by_old, "_key", "left")
    return joined.select("product_id", F.coalesce(F.col("_new"), F.col("category")).alias("category"))


def category_quarantine(changes: DataFrame) -> DataFrame:
    return changes.where(_empty("category")).select("seq", F.lit("name_empty").alias("reason"))


def apply_category_changes(changes: DataFrame, categories: DataFrame, today: str = "2025-01-01") -> DataFrame:
    """The next categories table: renames applied, then new categories appended."""
    base = largest_id(categories, "category_id")
    return rename_categories(changes, categories).unionByName(new_categories(changes, base, today))


def repeated_categories(categories: DataFrame) -> DataFrame:
    """Keys of categories whose trimmed, case-folded name belongs to a smaller id too."""
    keyed = categories.withColumn("_key", name_key("category"))
    first = keyed.groupBy("_key").agg(F.min("category_id").alias("_first"))
    return keyed.join(first, "_key").where(F.col("category_id") > F.col("_first")).select("category_id")


def delete_categories(categories: DataFrame, keys: DataFrame) -> DataFrame:
    """Hard delete by category id; products keep their category text."""
    return categories.join(keys.select("category_id"), "category_id", "left_anti")


# Reference SQL (DuckDB, default parameters: now 2025-01-01 00:00:00, today 2025-01-01).

PRODUCT_CHANGE_CTES = r"""
pc AS (
  SELECT *, regexp_replace(name, '^\s+|\s+$', '', 'g') AS t_name,
         regexp_replace(price_per_kg, '^\s+|\s+$', '', 'g') AS t_kg,
         regexp_replace(price_per_unit, '^\s+|\s+$', '', 'g') AS t_unit,
         regexp_replace(stock_quantity, '^\s+|\s+$', '', 'g') AS t_stock
  FROM product_changes),
checked AS (
  SELECT *, CASE
      WHEN coalesce(t_name, '') = '' THEN 'name_empty'
      WHEN category IS NULL OR category NOT IN ('Sweet', 'Bakery', 'General') THEN 'category_invalid'
      WHEN coalesce(t_kg, '') = '' AND coalesce(t_unit, '') = '' THEN 'price_missing'
      WHEN coalesce(t_stock, '') = '' THEN 'stock_missing'
      WHEN regexp_matches(t_stock, '^-[0-9]+(\.[0-9]{1,2})?$') AND TRY_CAST(substr(t_stock, 2) AS DECIMAL(38,2)) > 0 THEN 'stock_negative'
      WHEN (coalesce(t_kg, '') <> '' AND NOT (regexp_matches(t_kg, '^[0-9]+(\.[0-9]{1,2})?$') AND TRY_CAST(t_kg AS DECIMAL(38,2)) <= 99999.99))
        OR (coalesce(t_unit, '') <> '' AND NOT (regexp_matches(t_unit, '^[0-9]+(\.[0-9]{1,2})?$') AND TRY_CAST(t_unit AS DECIMAL(38,2)) <= 99999.99))
        OR NOT (regexp_matches(t_stock, '^[0-9]+(\.[0-9]{1,2})?$') AND TRY_CAST(t_stock AS DECIMAL(38,2)) <= 99999.99)
        THEN 'number_invalid'
    END AS reason
  FROM pc),
ins AS (SELECT *, lower(t_name) AS k FROM checked WHERE reason IS NULL AND product_id IS NULL),
dup AS (
  SELECT i.seq,
         EXISTS (SELECT 1 FROM products p WHERE lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g')) = i.k)
         OR EXISTS (SELECT 1 FROM ins j WHERE j.k = i.k AND j.seq < i.seq) AS duplicate
  FROM ins i),
norm AS (
  SELECT c.seq, c.product_id, c.t_name AS name, c.category,
         CASE WHEN coalesce(c.t_kg, '') <> '' THEN CAST(c.t_kg AS DECIMAL(12,2)) END AS price_per_kg,
         CASE WHEN coalesce(c.t_unit, '') <> '' THEN CAST(c.t_unit AS DECIMAL(12,2)) END AS price_per_unit,
         CAST(c.t_stock AS DECIMAL(15,3)) AS stock_quantity,
         CASE WHEN coalesce(c.t_kg, '') <> '' AND coalesce(c.t_unit, '') = '' THEN 'kg' ELSE 'unit' END AS unit_type
  FROM checked c LEFT JOIN dup d ON d.seq = c.seq
  WHERE c.reason IS NULL AND NOT coalesce(d.duplicate, false)),
added AS (
  SELECT (SELECT max(product_id) FROM products) + row_number() OVER (ORDER BY seq) AS product_id,
         name, category, price_per_kg, price_per_unit, stock_quantity, unit_type,
         TIMESTAMP '2025-01-01 00:00:00' AS date_added, 'Available' AS status
  FROM norm WHERE product_id IS NULL),
last_edit AS (
  SELECT * FROM norm WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1),
edited AS (
  SELECT p.product_id,
         CASE WHEN e.seq IS NULL THEN p.name ELSE e.name END AS name,
         CASE WHEN e.seq IS NULL THEN p.category ELSE e.category END AS category,
         CASE WHEN e.seq IS NULL THEN p.price_per_kg ELSE e.price_per_kg END AS price_per_kg,
         CASE WHEN e.seq IS NULL THEN p.price_per_unit ELSE e.price_per_unit END AS price_per_unit,
         CASE WHEN e.seq IS NULL THEN p.stock_quantity ELSE e.stock_quantity END AS stock_quantity,
         CASE WHEN e.seq IS NULL THEN p.unit_type ELSE e.unit_type END AS unit_type,
         p.date_added, p.status
  FROM products p LEFT JOIN last_edit e ON e.product_id = p.product_id)
"""

VALIDATE_PRODUCTS_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT seq, reason FROM checked"

FLAG_DUPLICATE_PRODUCTS_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT seq, duplicate FROM dup"

NORMALIZE_PRODUCTS_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT * FROM norm"

INSERT_PRODUCTS_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT * FROM products UNION ALL SELECT * FROM added"

UPDATE_PRODUCTS_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT * FROM edited"

APPLY_PRODUCT_CHANGES_SQL = "WITH" + PRODUCT_CHANGE_CTES + "SELECT * FROM edited UNION ALL SELECT * FROM added"

DELETE_PRODUCTS_SQL = "SELECT * FROM products WHERE status IS NULL OR status <> 'Discontinued'"

USER_CHANGE_CTES = """
checked AS (
  SELECT *, CASE
      WHEN username IS NULL OR username = '' THEN 'username_empty'
      WHEN user_id IS NULL AND (credential IS NULL OR credential = '') THEN 'credential_missing'
      WHEN role IS NULL OR role NOT IN ('Admin', 'Cashier', 'Manager') THEN 'role_invalid'
      WHEN status IS NOT NULL AND status <> '' AND status NOT IN ('Active', 'Approval', 'Inactive') THEN 'status_invalid'
    END AS reason
  FROM user_changes),
added AS (
  SELECT (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY seq) AS user_id, username, credential, role,
         CASE WHEN status IS NULL OR status = '' THEN 'Active' ELSE status END AS status, DATE '2025-01-01' AS date_added
  FROM checked WHERE reason IS NULL AND user_id IS NULL),
edits AS (SELECT * FROM checked WHERE reason IS NULL AND user_id IS NOT NULL),
last_edit AS (SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
last_cred AS (
  SELECT user_id, credential FROM edits WHERE credential IS NOT NULL AND credential <> ''
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
edited AS (
  SELECT u.user_id,
         CASE WHEN e.seq IS NULL THEN u.username ELSE e.username END AS username,
         coalesce(c.credential, u.credential) AS credential,
         CASE WHEN e.seq IS NULL THEN u.role ELSE e.role END AS role,
         CASE WHEN e.seq IS NULL THEN u.status WHEN e.status IS NULL OR e.status = '' THEN 'Active' ELSE e.status END AS status,
         u.date_added
  FROM users u LEFT JOIN last_edit e ON e.user_id = u.user_id LEFT JOIN last_cred c ON c.user_id = u.user_id)
"""

VALIDATE_USERS_SQL = "WITH" + USER_CHANGE_CTES + "SELECT seq, reason FROM checked"

INSERT_USERS_SQL = "WITH" + USER_CHANGE_CTES + "SELECT * FROM users UNION ALL SELECT * FROM added"

UPDATE_USERS_SQL = "WITH" + USER_CHANGE_CTES + "SELECT * FROM edited"

APPLY_USER_CHANGES_SQL = "WITH" + USER_CHANGE_CTES + "SELECT * FROM edited UNION ALL SELECT * FROM added"

DELETE_USERS_SQL = "SELECT * FROM users WHERE status <> 'Inactive'"

CATEGORY_CHANGE_CTES = r"""
added AS (
  SELECT (SELECT max(category_id) FROM categories) + row_number() OVER (ORDER BY seq) AS category_id, category,
         DATE '2025-01-01' AS date_added
  FROM category_changes WHERE category_id IS NULL AND category IS NOT NULL AND category <> ''),
renames AS (
  SELECT r.category_id, c.category AS old, r.category AS new, r.seq
  FROM category_changes r JOIN categories c ON c.category_id = r.category_id
  WHERE r.category IS NOT NULL AND r.category <> ''
  QUALIFY row_number() OVER (PARTITION BY r.category_id ORDER BY r.seq DESC) = 1),
renamed AS (
  SELECT c.category_id, coalesce(r.new, c.category) AS category, c.date_added
  FROM categories c LEFT JOIN renames r ON r.category_id = c.category_id)
"""

INSERT_CATEGORIES_SQL = "WITH" + CATEGORY_CHANGE_CTES + "SELECT * FROM categories UNION ALL SELECT * FROM added"

RENAME_CATEGORIES_SQL = "WITH" + CATEGORY_CHANGE_CTES + "SELECT * FROM renamed"

APPLY_CATEGORY_CHANGES_SQL = "WITH" + CATEGORY_CHANGE_CTES + "SELECT * FROM renamed UNION ALL SELECT * FROM added"

RELABEL_PRODUCTS_SQL = "WITH" + CATEGORY_CHANGE_CTES + """,
by_old AS (SELECT lower(rtrim(old, ' ')) AS k, arg_max(new, seq) AS new FROM renames GROUP BY 1)
SELECT p.product_id, coalesce(b.new, p.category) AS category
FROM products p LEFT JOIN by_old b ON b.k = lower(rtrim(p.category, ' '))
"""

DELETE_CATEGORIES_SQL = r"""
SELECT * FROM categories c
WHERE NOT EXISTS (
  SELECT 1 FROM categories d
  WHERE lower(regexp_replace(d.category, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.category, '^\s+|\s+$', '', 'g'))
    AND d.category_id < c.category_id)
"""
