"""Jobs over the change logs themselves: collapse, diff, health, keys, readiness.

The four cdc_* jobs are the batch form of the current-state tables (see
``shoplake.streaming.cdc`` for the incremental form writing the same rows).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.keys import canonical_uuid
from shoplake.operators.cdc import change_log_profile, current_state, snapshot_diff, state_at
from shoplake.plans import star
from shoplake.plans.star import STAR_CTES_SQL, _canonical_sql, _current_sql
from shoplake.sources import read_table, table_path
from shoplake.sources.schemas import CHANGE_LOGS

cdc_dim_product = star.dim_product
cdc_dim_customer = star.dim_customer
cdc_fact_purchase = star.fact_purchase
cdc_fact_purchase_line = star.fact_purchase_line


def snapshot_diff_products(spark: SparkSession, base_dir: str, s1: int | None = None,
                           s2: int | None = None) -> DataFrame:
    """Change rows turning the product state at sequence s1 into the state at s2.

    Defaults: s2 = the last sequence, s1 = midway between the first and the
    last (both computed by Spark as scalar subqueries).
    """
    changes = read_table(spark, base_dir, "lb_products_history").select(
        "id", "name", "description", "price_eur", "_pg_change_type", "_sort_by")
    bounds = changes.where(F.col("_sort_by").isNotNull())
    lo = F.lit(s1) if s1 is not None else bounds.select(
        F.expr("(min(_sort_by) + max(_sort_by)) div 2")).scalar()
    hi = F.lit(s2) if s2 is not None else bounds.select(F.max("_sort_by")).scalar()
    old = star.project_dim_product(state_at(changes, lo))
    new = star.project_dim_product(state_at(changes, hi))
    diff = snapshot_diff(old, new, ["product_id"], ["name", "category", "price_eur"])
    return diff.select("product_id", "change_type", "name", "category", "price_eur")


def change_log_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change log: row count, null keys and sequences, change types, redeliveries, live keys."""
    frames = [change_log_profile(read_table(spark, base_dir, log), log) for log in CHANGE_LOGS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Binary id columns of each change log.
ID_COLUMNS = {
    "lb_products_history": ["id"],
    "lb_accounts_history": ["id"],
    "lb_purchases_history": ["id", "cart_id", "account_id"],
    "lb_purchase_lines_history": ["id", "purchase_id", "product_id"],
}


def canonical_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct non-null binary id of the change logs with its canonical text."""
    parts = []
    for log, cols in ID_COLUMNS.items():
        df = read_table(spark, base_dir, log)
        for c in cols:
            parts.append(df.where(F.col(c).isNotNull()).select(
                F.lit(log).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select("table_name", "column_name", "id", canonical_uuid("id").alias("id_text"))


def cascade_delete_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects to remove with the products that left the catalogue.

    cart items and current lines of removed products, and current purchases
    whose current lines all belong to removed products.
    """
    changes = read_table(spark, base_dir, "lb_products_history").select(
        "id", "name", "_pg_change_type", "_sort_by")
    seen = changes.where(F.col("id").isNotNull()).select("id").distinct()
    removed = seen.join(current_state(changes).select("id"), "id", "left_anti") \
        .select(canonical_uuid("id").alias("product_id"))
    items = read_table(spark, base_dir, "cart_items").select(
        canonical_uuid("id").alias("object_id"), canonical_uuid("product_id").alias("product_id"))
    cart_items = items.join(removed, "product_id", "left_semi").select(F.lit("cart_item").alias("object_kind"),
                                                                      "object_id")
    lines = star.fact_purchase_line(spark, base_dir).join(
        removed.withColumn("_removed", F.lit(True)), "product_id", "left")
    line_rows = lines.where(F.col("_removed")).select(F.lit("purchase_line").alias("object_kind"),
                                                     F.col("purchase_line_id").alias("object_id"))
    per_purchase = lines.where(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_removed").isNotNull()).alias("_r"))
    emptied = per_purchase.where(F.col("_n") == F.col("_r")) \
        .join(star.fact_purchase(spark, base_dir).select("purchase_id"), "purchase_id", "left_semi")
    purchases = emptied.select(F.lit("purchase").alias("object_kind"), F.col("purchase_id").alias("object_id"))
    return cart_items.unionByName(line_rows).unionByName(purchases)


def deletable_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current accounts with their purchase count; accounts with purchases are protected."""
    per_customer = star.fact_purchase(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    accounts = star.dim_customer(spark, base_dir).select("customer_id")
    j = accounts.join(per_customer, "customer_id", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return j.select("customer_id", n.alias("purchases"), (n == 0).alias("deletable"))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _table_ready(spark: SparkSession, base_dir: str, name: str) -> bool:
    path = table_path(base_dir, name)
    try:
        if not _path_exists(spark, path):
            return False
        return spark.read.parquet(path).limit(1).count() > 0
    except Exception:
        return False


def table_readiness(spark: SparkSession, base_dir: str,
                    required: tuple[str, ...] = CHANGE_LOGS) -> DataFrame:
    """Whether each required change log exists and holds at least one row.

    Each check is a ``limit(1)`` probe, which stops after the first row.
    """
    rows = [(name, _table_ready(spark, base_dir, name)) for name in required]
    return spark.createDataFrame(rows, "table_name string, ready boolean")


def wait_until_ready(spark: SparkSession, base_dir: str, required: tuple[str, ...] = CHANGE_LOGS,
                     poll_seconds: float = 30.0, timeout_seconds: float = 1800.0) -> None:
    """Block until every required table is ready; raise naming the pending ones after the timeout."""
    deadline = time.monotonic() + timeout_seconds
    while True:
        pending = [n for n in required if not _table_ready(spark, base_dir, n)]
        if not pending:
            return
        if time.monotonic() >= deadline:
            raise TimeoutError(f"tables not ready after {timeout_seconds:.0f} s: {', '.join(pending)}")
        time.sleep(poll_seconds)


CDC_DIM_PRODUCT_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_product"
CDC_DIM_CUSTOMER_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_customer"
CDC_FACT_PURCHASE_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact_purchase"
CDC_FACT_PURCHASE_LINE_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact_purchase_line"

_B = "(SELECT (min(_sort_by) + max(_sort_by)) // 2 FROM lb_products_history)"
_E = "(SELECT max(_sort_by) FROM lb_products_history)"
SNAPSHOT_DIFF_PRODUCTS_SQL = f"""WITH
o AS (SELECT {_canonical_sql('id')} AS product_id, name, description AS category, price_eur
      FROM ({_current_sql('lb_products_history', '_sort_by <= ' + _B)})),
n AS (SELECT {_canonical_sql('id')} AS product_id, name, description AS category, price_eur
      FROM ({_current_sql('lb_products_history', '_sort_by <= ' + _E)}))
SELECT n.product_id, 'insert' AS change_type, n.name, n.category, n.price_eur
  FROM n WHERE n.product_id NOT IN (SELECT product_id FROM o)
UNION ALL SELECT o.product_id, 'delete', o.name, o.category, o.price_eur
  FROM o WHERE o.product_id NOT IN (SELECT product_id FROM n)
UNION ALL SELECT o.product_id, 'update_preimage', o.name, o.category, o.price_eur FROM o JOIN n USING (product_id)
  WHERE o.name IS DISTINCT FROM n.name OR o.category IS DISTINCT FROM n.category OR o.price_eur IS DISTINCT FROM n.price_eur
UNION ALL SELECT n.product_id, 'update_postimage', n.name, n.category, n.price_eur FROM o JOIN n USING (product_id)
  WHERE o.name IS DISTINCT FROM n.name OR o.category IS DISTINCT FROM n.category OR o.price_eur IS DISTINCT FROM n.price_eur"""


def _health_sql(log: str) -> str:
    return f"""SELECT '{log}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_keys,
  count(*) FILTER (WHERE _sort_by IS NULL) AS null_sequence,
  count(*) FILTER (WHERE _pg_change_type = 'insert') AS inserts,
  count(*) FILTER (WHERE _pg_change_type = 'update_preimage') AS update_preimages,
  count(*) FILTER (WHERE _pg_change_type = 'update_postimage') AS update_postimages,
  count(*) FILTER (WHERE _pg_change_type = 'delete') AS deletes,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log})) AS redelivered,
  (SELECT count(*) FROM ({_current_sql(log)})) AS live_keys
FROM {log}"""


CHANGE_LOG_HEALTH_SQL = "\nUNION ALL\n".join(_health_sql(log) for log in CHANGE_LOGS)

CANONICAL_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{log}' AS table_name, '{c}' AS column_name, {c} AS id, {_canonical_sql(c)} AS id_text "
    f"FROM {log} WHERE {c} IS NOT NULL"
    for log, cols in ID_COLUMNS.items() for c in cols)

CASCADE_DELETE_PLAN_SQL = f"""WITH {STAR_CTES_SQL},
removed AS (SELECT DISTINCT {_canonical_sql('id')} AS product_id FROM lb_products_history WHERE id IS NOT NULL
            EXCEPT SELECT product_id FROM dim_product)
SELECT 'cart_item' AS object_kind, {_canonical_sql('id')} AS object_id FROM cart_items
  WHERE {_canonical_sql('product_id')} IN (SELECT product_id FROM removed)
UNION ALL SELECT 'purchase_line', purchase_line_id FROM fact_purchase_line
  WHERE product_id IN (SELECT product_id FROM removed)
UNION ALL SELECT 'purchase', purchase_id FROM fact_purchase f
  WHERE EXISTS (SELECT 1 FROM fact_purchase_line l WHERE l.purchase_id = f.purchase_id)
    AND NOT EXISTS (SELECT 1 FROM fact_purchase_line l WHERE l.purchase_id = f.purchase_id
                    AND (l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM removed)))"""

DELETABLE_ACCOUNTS_SQL = f"""WITH {STAR_CTES_SQL}
SELECT c.customer_id, count(f.purchase_id) AS purchases, count(f.purchase_id) = 0 AS deletable
FROM dim_customer c LEFT JOIN fact_purchase f ON f.customer_id = c.customer_id GROUP BY c.customer_id"""
