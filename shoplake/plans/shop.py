"""Shop-state jobs: carts, checkout, order history, accounts, catalogue search.

The storefront's row-at-a-time cart and checkout logic re-expressed as
set-based transforms over the cart snapshots and the current-state tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.keys import canonical_uuid
from shoplake.functions.text import email_domain, email_local_part, trim_ws
from shoplake.plans import star
from shoplake.plans.star import STAR_CTES_SQL, _canonical_sql
from shoplake.sources import read_table


def resolve_active_carts(carts: DataFrame) -> DataFrame:
    """Newest cart with status exactly 'active' per account (ties: greater canonical id)."""
    active = carts.where(F.col("status") == "active").select(
        canonical_uuid("account_id").alias("customer_id"), canonical_uuid("id").alias("cart_id"), "updated_at")
    best = active.groupBy("customer_id").agg(
        F.max_by(F.struct("cart_id", "updated_at"), F.struct("updated_at", "cart_id")).alias("w"))
    return best.select("customer_id", F.col("w.cart_id").alias("cart_id"), F.col("w.updated_at").alias("updated_at"))


def active_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's active cart: the most recently updated cart still marked 'active'."""
    return resolve_active_carts(read_table(spark, base_dir, "carts"))


def cart_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of every active cart with current product name, price and rounded line total."""
    carts = active_carts(spark, base_dir).select("customer_id", "cart_id")
    items = read_table(spark, base_dir, "cart_items").select(
        canonical_uuid("id").alias("item_id"), canonical_uuid("cart_id").alias("cart_id"),
        canonical_uuid("account_id").alias("customer_id"), canonical_uuid("product_id").alias("product_id"),
        "quantity")
    in_active = items.join(carts, ["cart_id", "customer_id"])
    products = star.dim_product(spark, base_dir).select("product_id", "name", "price_eur")
    j = in_active.join(products, "product_id")
    return j.select("customer_id", "cart_id", "item_id", "product_id", "name", "price_eur", "quantity",
                    F.round(F.col("price_eur") * F.col("quantity"), 2).alias("line_total_eur"))


def _cart_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return cart_contents(spark, base_dir).groupBy("customer_id", "cart_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("quantity").cast("long").alias("units"),
        F.round(F.sum(F.col("price_eur") * F.col("quantity")), 2).alias("total_eur"))


def cart_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active non-empty cart: item rows, units and value at current prices (rounded once)."""
    return _cart_sums(spark, base_dir)


def checkout_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One purchase header per non-empty active cart with its total at current prices."""
    return _cart_sums(spark, base_dir).select("customer_id", "cart_id", "total_eur",
                                              F.col("items").alias("lines"))


def checkout_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One purchase line per active-cart item, with name and price snapshots."""
    return cart_contents(spark, base_dir).select(
        "cart_id", "item_id", "product_id", F.col("name").alias("name_snapshot"),
        F.col("price_eur").alias("unit_price_eur"), "quantity", "line_total_eur")


def checkout(spark: SparkSession, base_dir: str, out_dir: str, purchase_time: datetime) -> dict[str, str]:
    """Run the checkout: write headers and lines, the carts with checked-out ones marked
    'purchased' (updated_at = purchase time) and the cart items that remain.
    ``out_dir`` must not hold these tables yet (nothing is overwritten).

    Purchase ids are derived from the cart id (one purchase per cart), so a
    rerun writes the same ids.  Returns the written paths.
    """
    ts = F.lit(purchase_time).cast("timestamp")
    headers = checkout_headers(spark, base_dir).select(
        F.sha2(F.concat(F.lit("purchase:"), "cart_id"), 256).alias("purchase_id"), "*", ts.alias("created_at"))
    lines = checkout_lines(spark, base_dir).join(headers.select("purchase_id", "cart_id"), "cart_id")
    done = headers.select(F.col("cart_id").alias("_done"))
    carts = read_table(spark, base_dir, "carts")
    carts_out = carts.join(done, canonical_uuid("id") == F.col("_done"), "left").select(
        "id", "account_id",
        F.when(F.col("_done").isNotNull(), F.lit("purchased")).otherwise(F.col("status")).alias("status"),
        "created_at", F.when(F.col("_done").isNotNull(), ts).otherwise(F.col("updated_at")).alias("updated_at"))
    items = read_table(spark, base_dir, "cart_items")
    checked_out_items = checkout_lines(spark, base_dir).select(F.col("item_id").alias("_item"))
    items_out = items.join(checked_out_items, canonical_uuid("id") == F.col("_item"), "left_anti")
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("purchase_headers", "purchase_lines", "carts", "cart_items")}
    for name, df in (("purchase_headers", headers), ("purchase_lines", lines),
                     ("carts", carts_out), ("cart_items", items_out)):
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current purchase of a current account, with the account's name and e-mail and its lines.

    Lines are nested per purchase (sorted by line id); a purchase without
    current lines gets an empty list.
    """
    purchases = star.fact_purchase(spark, base_dir)
    accounts = star.accounts_current(spark, base_dir).select(
        "customer_id", F.concat_ws(" ", "first_name", "surname").alias("account_name"),
        F.col("email").alias("account_email"))
    line = F.struct(
        "purchase_line_id", "product_id", "name_snapshot", "unit_price_eur", "quantity",
        F.round(F.col("unit_price_eur") * F.col("quantity"), 2).alias("line_total_eur"))
    nested = star.fact_purchase_line(spark, base_dir).where(F.col("purchase_id").isNotNull()) \
        .groupBy("purchase_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    j = purchases.join(accounts, "customer_id").join(nested, "purchase_id", "left")
    empty = F.array().cast(nested.schema["lines"].dataType)
    return j.select("purchase_id", "customer_id", "account_name", "account_email", "created_at", "total_eur",
                    F.coalesce("lines", empty).alias("lines"))


def email_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current account's trimmed e-mail split into local part and '@domain'."""
    accounts = star.accounts_current(spark, base_dir)
    e = trim_ws(F.col("email"))
    return accounts.select("customer_id", e.alias("email"), email_local_part(e).alias("local_part"),
                           email_domain(e).alias("domain"))


def catalog_search(spark: SparkSession, base_dir: str, q: str | None = None,
                   lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Products whose name contains ``q`` (case-insensitive, literal) priced within [lo, hi].

    Bounds default to the floor of the lowest and the ceiling of the highest
    catalogue price; empty or blank ``q`` matches every name.
    """
    products = star.dim_product(spark, base_dir)
    lo_c = F.lit(lo) if lo is not None else products.select(F.floor(F.min("price_eur"))).scalar()
    hi_c = F.lit(hi) if hi is not None else products.select(F.ceil(F.max("price_eur"))).scalar()
    cond = F.col("price_eur").between(lo_c, hi_c)
    text = (q or "").strip()
    if text:
        cond = cond & F.lower(F.col("name")).contains(F.lit(text.lower()))
    return products.where(cond)


ACTIVE_CARTS_SQL = f"""
SELECT customer_id, cart_id, timezone('UTC', updated_at) AS updated_at FROM (
  SELECT {_canonical_sql('account_id')} AS customer_id, {_canonical_sql('id')} AS cart_id, updated_at,
         row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, {_canonical_sql('id')} DESC) AS rn
  FROM carts WHERE status = 'active') WHERE rn = 1"""

_CONTENTS = f"""contents AS (
SELECT a.customer_id, a.cart_id, {_canonical_sql('i.id')} AS item_id, p.product_id, p.name, p.price_eur,
       i.quantity, round(p.price_eur * i.quantity, 2) AS line_total_eur
FROM cart_items i
JOIN ({ACTIVE_CARTS_SQL}) a ON {_canonical_sql('i.cart_id')} = a.cart_id AND {_canonical_sql('i.account_id')} = a.customer_id
JOIN dim_product p ON p.product_id = {_canonical_sql('i.product_id')})"""

CART_CONTENTS_SQL = f"WITH {STAR_CTES_SQL}, {_CONTENTS} SELECT * FROM contents"
CART_TOTALS_SQL = f"""WITH {STAR_CTES_SQL}, {_CONTENTS}
SELECT customer_id, cart_id, count(*) AS items, sum(quantity) AS units, round(sum(price_eur * quantity), 2) AS total_eur
FROM contents GROUP BY customer_id, cart_id"""
CHECKOUT_HEADERS_SQL = f"""WITH {STAR_CTES_SQL}, {_CONTENTS}
SELECT customer_id, cart_id, round(sum(price_eur * quantity), 2) AS total_eur, count(*) AS lines
FROM contents GROUP BY customer_id, cart_id"""
CHECKOUT_LINES_SQL = f"""WITH {STAR_CTES_SQL}, {_CONTENTS}
SELECT cart_id, item_id, product_id, name AS name_snapshot, price_eur AS unit_price_eur, quantity, line_total_eur
FROM contents"""

ORDER_HISTORY_FLAT_SQL = f"""WITH {STAR_CTES_SQL}
SELECT f.purchase_id, f.customer_id, a.first_name || ' ' || a.surname AS account_name, a.email AS account_email,
       f.created_at, f.total_eur, l.purchase_line_id, l.product_id, l.name_snapshot, l.unit_price_eur, l.quantity,
       round(l.unit_price_eur * l.quantity, 2) AS line_total_eur
FROM fact_purchase f JOIN accounts_current a ON f.customer_id = a.customer_id
LEFT JOIN fact_purchase_line l ON l.purchase_id = f.purchase_id"""

EMAIL_PARTS_SQL = f"""WITH {STAR_CTES_SQL},
e AS (SELECT customer_id, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS email FROM accounts_current)
SELECT customer_id, email,
  CASE WHEN strpos(email, '@') > 1 AND strpos(email, '@') < length(email) THEN substr(email, 1, strpos(email, '@') - 1) END AS local_part,
  CASE WHEN strpos(email, '@') > 1 AND strpos(email, '@') < length(email) THEN substr(email, strpos(email, '@')) END AS domain
FROM e"""

CATALOG_SEARCH_ALL_SQL = f"""WITH {STAR_CTES_SQL}
SELECT * FROM dim_product WHERE price_eur BETWEEN (SELECT floor(min(price_eur)) FROM dim_product)
                                              AND (SELECT ceil(max(price_eur)) FROM dim_product)"""


# ---------------------------------------------------------------------------
# State transitions of the shop as set-based jobs.  Each takes the current
# snapshots and the ids to act on, and returns the new snapshots (and the
# rows written elsewhere); nothing is updated in place.


def abandon_carts(carts: DataFrame, items: DataFrame, products: DataFrame, cart_ids: DataFrame,
                  at: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Abandon the given active carts: status 'abandoned', items cleared.

    Returns (carts, remaining items, abandon events with the cart value
    rounded to cents).  ``cart_ids`` has a binary column ``id``.
    """
    target = carts.where(F.col("status") == "active").join(cart_ids.select("id"), "id", "left_semi") \
        .select(F.col("id").alias("_t"))
    ts = F.lit(at).cast("timestamp")
    carts_out = carts.join(target, F.col("id") == F.col("_t"), "left").select(
        "id", "account_id", F.when(F.col("_t").isNotNull(), F.lit("abandoned")).otherwise(F.col("status")).alias("status"),
        "created_at", F.when(F.col("_t").isNotNull(), ts).otherwise(F.col("updated_at")).alias("updated_at"))
    cleared = items.join(target, F.col("cart_id") == F.col("_t"), "left_semi")
    priced = cleared.select("cart_id", "quantity", canonical_uuid("product_id").alias("product_id")) \
        .join(products.select("product_id", "price_eur"), "product_id", "left")
    events = priced.groupBy("cart_id").agg(
        F.round(F.sum(F.col("price_eur") * F.col("quantity")), 2).alias("value_eur"),
        F.count(F.lit(1)).alias("items"))
    return carts_out, items.join(target, F.col("cart_id") == F.col("_t"), "left_anti"), events


def delete_accounts(accounts: DataFrame, purchases: DataFrame, carts: DataFrame, items: DataFrame,
                    account_ids: DataFrame) -> dict[str, DataFrame]:
    """Delete accounts without purchases, with their carts and cart items.

    Accounts holding purchases are protected and reported in 'refused'.
    Inputs carry binary ids (``account_ids.id``, ``purchases.account_id``).
    """
    wanted = account_ids.select("id").distinct()
    protected = wanted.join(purchases.select(F.col("account_id").alias("id")), "id", "left_semi")
    deletable = wanted.join(protected, "id", "left_anti")
    gone_carts = carts.join(deletable.withColumnRenamed("id", "account_id"), "account_id", "left_semi")
    return {
        "accounts": accounts.join(deletable, "id", "left_anti"),
        "carts": carts.join(deletable.withColumnRenamed("id", "account_id"), "account_id", "left_anti"),
        "cart_items": items.join(gone_carts.select(F.col("id").alias("cart_id")), "cart_id", "left_anti"),
        "refused": protected,
    }


def delete_purchases(purchases: DataFrame, lines: DataFrame, purchase_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete purchases: their lines first, then the headers."""
    ids = purchase_ids.select("id").distinct()
    lines_out = lines.join(ids.withColumnRenamed("id", "purchase_id"), "purchase_id", "left_anti")
    return purchases.join(ids, "id", "left_anti"), lines_out


def ga4_items(lines: DataFrame) -> DataFrame:
    """Purchase lines -> one GA4 item array and value per purchase (value = sum of price x quantity)."""
    item = F.struct(F.col("product_id").alias("item_id"), F.col("name_snapshot").alias("item_name"),
                    F.col("unit_price_eur").alias("price"), F.lit("EUR").alias("currency"), "quantity")
    return lines.groupBy("purchase_id").agg(
        F.array_sort(F.collect_list(item)).alias("items"),
        F.round(F.sum(F.col("unit_price_eur") * F.col("quantity")), 2).alias("value"))
