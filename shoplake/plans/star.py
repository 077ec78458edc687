"""The star schema's current-state tables, collapsed from the change logs.

dim_product, dim_customer, fact_purchase and fact_purchase_line are the
SCD type 1 state of the four change logs, with binary ids rendered as
canonical UUID text (the key shared with click events).  Each table has a
projection function (state rows -> table rows) that the streaming form
reuses on its merged state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.keys import canonical_uuid
from shoplake.operators.cdc import current_state
from shoplake.sources import read_table


def project_dim_product(state: DataFrame) -> DataFrame:
    """Product state rows -> dim_product(product_id, name, category, price_eur)."""
    return state.select(
        canonical_uuid("id").alias("product_id"), F.col("name"),
        F.col("description").alias("category"), F.col("price_eur"),
    )


def project_dim_customer(state: DataFrame) -> DataFrame:
    """Account state rows -> dim_customer; the source has no signup date."""
    return state.select(
        canonical_uuid("id").alias("customer_id"), F.col("city"), F.col("country"),
        F.lit(None).cast("date").alias("signup_date"),
    )


def project_fact_purchase(state: DataFrame) -> DataFrame:
    """Purchase state rows -> fact_purchase."""
    return state.select(
        canonical_uuid("id").alias("purchase_id"), canonical_uuid("account_id").alias("customer_id"),
        canonical_uuid("cart_id").alias("cart_id"), F.col("created_at"), F.col("total_eur"),
    )


def project_fact_purchase_line(state: DataFrame) -> DataFrame:
    """Line state rows -> fact_purchase_line, keyed by the line id."""
    return state.select(
        canonical_uuid("id").alias("purchase_line_id"), canonical_uuid("purchase_id").alias("purchase_id"),
        canonical_uuid("product_id").alias("product_id"), F.col("quantity"),
        F.col("unit_price_eur"), F.col("name_snapshot"),
    )


def _state(spark: SparkSession, base_dir: str, log: str, columns: list[str]) -> DataFrame:
    changes = read_table(spark, base_dir, log).select("id", *columns, "_pg_change_type", "_sort_by")
    return current_state(changes)


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product dimension (SCD type 1 of the product change log)."""
    return project_dim_product(_state(spark, base_dir, "lb_products_history",
                                      ["name", "description", "price_eur"]))


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer dimension (SCD type 1 of the account change log)."""
    return project_dim_customer(_state(spark, base_dir, "lb_accounts_history", ["city", "country"]))


def accounts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current accounts with every column (names, address, e-mail), ids as text."""
    cols = ["first_name", "surname", "street", "house_number", "postal_code", "city", "country",
            "date_of_birth", "email"]
    state = _state(spark, base_dir, "lb_accounts_history", cols)
    return state.select(canonical_uuid("id").alias("customer_id"), *cols)


def fact_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current purchases (SCD type 1 of the purchase change log)."""
    return project_fact_purchase(_state(spark, base_dir, "lb_purchases_history",
                                        ["cart_id", "account_id", "created_at", "total_eur"]))


def fact_purchase_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current purchase lines, keyed by line id (never by purchase and product)."""
    return project_fact_purchase_line(_state(
        spark, base_dir, "lb_purchase_lines_history",
        ["purchase_id", "product_id", "name_snapshot", "unit_price_eur", "quantity"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views by
# their names.  Written independently of the DataFrame code above (window
# ranking instead of max_by) and used by the tests to check it.


def _canonical_sql(col: str) -> str:
    h = f"lower(hex({col}))"
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE substr({h},1,8)||'-'||substr({h},9,4)||'-'||"
            f"substr({h},13,4)||'-'||substr({h},17,4)||'-'||substr({h},21,12) END")


def _current_sql(log: str, extra: str = "TRUE") -> str:
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sort_by DESC,
        CASE _pg_change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                             WHEN 'insert' THEN 1 ELSE 0 END DESC) AS _rn
      FROM {log}
      WHERE id IS NOT NULL AND _sort_by IS NOT NULL AND ({extra})
        AND coalesce(_pg_change_type, '') <> 'update_preimage')
    WHERE _rn = 1 AND coalesce(_pg_change_type, '') <> 'delete'"""


DIM_PRODUCT_SQL = f"""
SELECT {_canonical_sql('id')} AS product_id, name, description AS category, price_eur
FROM ({_current_sql('lb_products_history')})"""

DIM_CUSTOMER_SQL = f"""
SELECT {_canonical_sql('id')} AS customer_id, city, country, CAST(NULL AS DATE) AS signup_date
FROM ({_current_sql('lb_accounts_history')})"""

ACCOUNTS_CURRENT_SQL = f"""
SELECT {_canonical_sql('id')} AS customer_id, first_name, surname, street, house_number, postal_code,
       city, country, date_of_birth, email
FROM ({_current_sql('lb_accounts_history')})"""

FACT_PURCHASE_SQL = f"""
SELECT {_canonical_sql('id')} AS purchase_id, {_canonical_sql('account_id')} AS customer_id,
       {_canonical_sql('cart_id')} AS cart_id, timezone('UTC', created_at) AS created_at, total_eur
FROM ({_current_sql('lb_purchases_history')})"""

FACT_PURCHASE_LINE_SQL = f"""
SELECT {_canonical_sql('id')} AS purchase_line_id, {_canonical_sql('purchase_id')} AS purchase_id,
       {_canonical_sql('product_id')} AS product_id, quantity, unit_price_eur, name_snapshot
FROM ({_current_sql('lb_purchase_lines_history')})"""

# All current-state tables as one WITH prefix for queries built on them.
STAR_CTES_SQL = f"""
dim_product AS ({DIM_PRODUCT_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
accounts_current AS ({ACCOUNTS_CURRENT_SQL}),
fact_purchase AS ({FACT_PURCHASE_SQL}),
fact_purchase_line AS ({FACT_PURCHASE_LINE_SQL})"""
