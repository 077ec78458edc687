"""Funnel, cart and conversion jobs over the decoded events and the star schema.

Events are large and skewed (one load-test user holds a tenth of all
rows, one product several percent), so every job reduces events to
distinct (key, actor) pairs or per-key counts before any join; partial
aggregation absorbs the hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.cart import FUNNEL_ADD_ACTIONS, action_from_delta, normalise_action
from shoplake.plans import decode, star
from shoplake.plans.decode import EVENT_CTES_SQL
from shoplake.plans.star import STAR_CTES_SQL


def funnel_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct actors of the view, add-to-cart and purchase stages."""
    views = decode.event_view_item(spark, base_dir)
    carts = decode.event_add_to_cart(spark, base_dir).where(F.col("cart_action").isin(*FUNNEL_ADD_ACTIONS))
    purchases = star.fact_purchase(spark, base_dir)

    def stage(df: DataFrame, name: str, actor: str) -> DataFrame:
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("records"),
                      F.count_distinct(actor).alias("actors"))

    return stage(views, "view", "user_id").unionByName(stage(carts, "add_to_cart", "user_id")) \
        .unionByName(stage(purchases, "purchase", "customer_id"))


def user_product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, cart actions and additive cart actions per (user, product), sides pre-aggregated."""
    keys = ["user_id", "product_id"]
    present = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    views = decode.event_view_item(spark, base_dir).where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"))
    carts = decode.event_add_to_cart(spark, base_dir).where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cart_actions"),
        F.count_if(F.col("cart_action").isin(*FUNNEL_ADD_ACTIONS)).alias("cart_adds"))
    j = views.join(carts, keys, "full_outer")
    return j.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                             for c in ("views", "cart_actions", "cart_adds")])


def bought_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer_id, product_id) over current lines of current purchases."""
    lines = star.fact_purchase_line(spark, base_dir).select("purchase_id", "product_id") \
        .where(F.col("product_id").isNotNull()).distinct()
    purchases = star.fact_purchase(spark, base_dir).select("purchase_id", "customer_id")
    return lines.join(purchases, "purchase_id").select("customer_id", "product_id").distinct()


def high_intent_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, product) pairs viewed or carted but never bought by that user."""
    keys = ["user_id", "product_id"]
    present = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    viewed = decode.event_view_item(spark, base_dir).where(present).select(*keys).distinct() \
        .withColumn("viewed", F.lit(True))
    carted = decode.event_add_to_cart(spark, base_dir).where(present).select(*keys).distinct() \
        .withColumn("carted", F.lit(True))
    candidates = viewed.join(carted, keys, "full_outer")
    bought = bought_pairs(spark, base_dir).withColumnRenamed("customer_id", "user_id")
    leads = candidates.join(bought, keys, "left_anti")
    return leads.select(*keys, F.coalesce("viewed", F.lit(False)).alias("viewed"),
                        F.coalesce("carted", F.lit(False)).alias("carted"))


def cart_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase, the cart actions that shared its cart id: counts, users, first and last time."""
    actions = decode.event_add_to_cart(spark, base_dir).where(F.col("cart_id").isNotNull())
    per_cart = actions.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("cart_actions"), F.count_distinct("user_id").alias("cart_users"),
        F.min("source_timestamp").alias("first_action_at"), F.max("source_timestamp").alias("last_action_at"))
    purchases = star.fact_purchase(spark, base_dir).select("purchase_id", "cart_id", "customer_id", "total_eur")
    return purchases.join(per_cart, "cart_id").select(
        "purchase_id", "cart_id", "customer_id", "total_eur", "cart_actions", "cart_users",
        "first_action_at", "last_action_at")


def _adders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (product_id, user_id) with a normalised add or increase action."""
    actions = decode.event_add_to_cart(spark, base_dir)
    return actions.where(normalise_action(F.col("cart_action")).isin("add", "increase")
                         & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("product_id", "user_id").distinct()


def _viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    views = decode.event_view_item(spark, base_dir)
    return views.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("product_id", "user_id").distinct()


def conversion_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, adders and purchases per current product with stage-to-stage rates."""
    products = star.dim_product(spark, base_dir).select("product_id", "name")
    viewers = _viewers(spark, base_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"))
    adders = _adders(spark, base_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("adders"))
    purchases = star.fact_purchase_line(spark, base_dir).where(F.col("purchase_id").isNotNull()) \
        .select("product_id", "purchase_id").distinct() \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    j = products.join(viewers, "product_id", "left").join(adders, "product_id", "left") \
        .join(purchases, "product_id", "left")
    v, a, p = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("viewers", "adders", "purchases"))
    return j.select("product_id", "name", v.alias("viewers"), a.alias("adders"), p.alias("purchases"),
                    F.try_divide(a.cast("double"), v).alias("view_to_cart"),
                    F.try_divide(p.cast("double"), a).alias("cart_to_purchase"))


def conversion_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, adders and buyers per product category with stage-to-stage rates."""
    products = star.dim_product(spark, base_dir).select("product_id", "category")

    def per_category(pairs: DataFrame, actor: str, out: str) -> DataFrame:
        return pairs.join(products, "product_id").select("category", actor).distinct() \
            .groupBy("category").agg(F.count(actor).alias(out))

    viewers = per_category(_viewers(spark, base_dir), "user_id", "viewers")
    adders = per_category(_adders(spark, base_dir), "user_id", "adders")
    buyers = per_category(bought_pairs(spark, base_dir).where(F.col("customer_id").isNotNull()),
                          "customer_id", "buyers")
    groups = products.select("category").distinct()
    j = groups
    for part in (viewers, adders, buyers):
        part = part.withColumnRenamed("category", "_c")
        j = j.join(part, j["category"].eqNullSafe(part["_c"]), "left").drop("_c")
    v, a, b = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("viewers", "adders", "buyers"))
    return j.select("category", v.alias("viewers"), a.alias("adders"), b.alias("buyers"),
                    F.try_divide(a.cast("double"), v).alias("view_to_cart"),
                    F.try_divide(b.cast("double"), a).alias("cart_to_purchase"))


def abandonment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of carts with activity that never became a purchase: overall and per product."""
    actions = decode.event_add_to_cart(spark, base_dir).where(F.col("cart_id").isNotNull())
    purchased = star.fact_purchase(spark, base_dir).where(F.col("cart_id").isNotNull()) \
        .select("cart_id").distinct().withColumn("_bought", F.lit(True))
    carts = actions.select("cart_id").distinct().join(purchased, "cart_id", "left") \
        .select("cart_id", F.col("_bought").isNull().alias("_abandoned"))
    overall = carts.agg(F.lit(None).cast("string").alias("product_id"),
                        F.count(F.lit(1)).alias("carts"), F.count_if("_abandoned").alias("abandoned"))
    current = star.dim_product(spark, base_dir).select("product_id")
    cart_products = actions.where(F.col("product_id").isNotNull()).select("cart_id", "product_id").distinct() \
        .join(current, "product_id", "left_semi")
    per_product = cart_products.join(carts, "cart_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if("_abandoned").alias("abandoned"))
    both = overall.unionByName(per_product)
    return both.select("product_id", "carts", "abandoned",
                       F.try_divide(F.col("abandoned").cast("double"), F.col("carts")).alias("abandonment_rate"))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart actions whose cart id no purchase carries (NULL cart ids kept), counted per (cart, user)."""
    actions = decode.event_add_to_cart(spark, base_dir)
    purchased = star.fact_purchase(spark, base_dir).where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    kept = actions.join(purchased, "cart_id", "left_anti")
    return kept.groupBy("cart_id", "user_id").agg(F.count(F.lit(1)).alias("cart_actions"))


def abandoned_carts_not_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abandoned carts with SQL ``NOT IN`` semantics.

    ``x NOT IN (set)`` is true for every x when the set is empty; otherwise
    it is never true for a NULL x, and never true for any x when the set
    holds a NULL.  Expressed as a plain (shuffle-able) anti join plus two
    scalar subqueries, instead of Spark's null-aware anti join, which must
    broadcast the whole purchase side.
    """
    actions = decode.event_add_to_cart(spark, base_dir)
    purchases = star.fact_purchase(spark, base_dir)
    n_purchases = purchases.select(F.count(F.lit(1))).scalar()
    null_carts = purchases.select(F.count_if(F.col("cart_id").isNull())).scalar()
    purchased = purchases.where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    kept = actions.join(purchased, "cart_id", "left_anti") \
        .where((n_purchases == 0) | (F.col("cart_id").isNotNull() & (null_carts == 0)))
    return kept.groupBy("cart_id", "user_id").agg(F.count(F.lit(1)).alias("cart_actions"))


def cart_actions_normalised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded cart actions with both vocabularies mapped to add/increase/decrease/remove."""
    actions = decode.event_add_to_cart(spark, base_dir)
    return actions.withColumn("action_norm", normalise_action(F.col("cart_action")))


def cart_action_from_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart actions re-derived from the quantity change, as the storefront sends them."""
    actions = decode.event_add_to_cart(spark, base_dir).where(
        F.col("quantity_delta").isNotNull() & (F.col("quantity_delta") != 0))
    return actions.select(
        "*", action_from_delta(F.col("previous_quantity"), F.col("new_quantity"), F.col("quantity_delta"))
        .alias("derived_action"), F.abs(F.col("quantity_delta")).alias("moved_quantity"))


def distinct_sessions_approx(spark: SparkSession, base_dir: str, log_entries: int = 15) -> DataFrame:
    """Approximate distinct sessions per product, by one theta sketch each.

    A sketch keeps up to 2 ** ``log_entries`` hashed sessions, so counts below that
    are exact; above, the standard error is about 0.6% at the default.  The events
    are read once, and only sketches are shuffled.
    """
    views = decode.event_view_item(spark, base_dir).where(F.col("product_id").isNotNull())
    session = F.when(F.col("ga_session_id").isNotNull(), F.xxhash64("ga_session_id"))
    return views.groupBy("product_id").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(session, log_entries)), F.lit(0)).cast("long")
        .alias("sessions_approx"))


def cart_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quantity per (cart, product): the latest action's new quantity; zero or less drops."""
    actions = decode.event_add_to_cart(spark, base_dir).where(
        F.col("cart_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("source_timestamp").isNotNull() & F.col("new_quantity").isNotNull())
    latest = actions.groupBy("cart_id", "product_id").agg(F.max_by(
        F.struct("new_quantity", "source_timestamp"), F.struct("source_timestamp", "new_quantity")).alias("w"))
    return latest.select("cart_id", "product_id", F.col("w.new_quantity").alias("quantity"),
                         F.col("w.source_timestamp").alias("updated_at")).where(F.col("quantity") > 0)


_ADDS = "('add', 'increase', 'added')"
_NORM_SQL = """CASE cart_action WHEN 'add' THEN 'add' WHEN 'added' THEN 'add' WHEN 'increase' THEN 'increase'
  WHEN 'quantity_increase' THEN 'increase' WHEN 'decrease' THEN 'decrease' WHEN 'quantity_decrease' THEN 'decrease'
  WHEN 'remove' THEN 'remove' WHEN 'remove_item' THEN 'remove' ELSE 'unknown' END"""

FUNNEL_STAGES_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT 'view' AS stage, count(*) AS records, count(DISTINCT user_id) AS actors FROM event_view_item
UNION ALL SELECT 'add_to_cart', count(*), count(DISTINCT user_id) FROM event_add_to_cart WHERE cart_action IN {_ADDS}
UNION ALL SELECT 'purchase', count(*), count(DISTINCT customer_id) FROM fact_purchase"""

USER_PRODUCT_FUNNEL_SQL = f"""WITH {EVENT_CTES_SQL},
v AS (SELECT user_id, product_id, count(*) AS views FROM event_view_item
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
c AS (SELECT user_id, product_id, count(*) AS cart_actions,
             count(*) FILTER (WHERE cart_action IN {_ADDS}) AS cart_adds FROM event_add_to_cart
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(v.user_id, c.user_id) AS user_id, coalesce(v.product_id, c.product_id) AS product_id,
       coalesce(views, 0) AS views, coalesce(cart_actions, 0) AS cart_actions, coalesce(cart_adds, 0) AS cart_adds
FROM v FULL OUTER JOIN c ON v.user_id = c.user_id AND v.product_id = c.product_id"""

HIGH_INTENT_LEADS_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
cand AS (SELECT user_id, product_id FROM event_view_item WHERE user_id IS NOT NULL AND product_id IS NOT NULL
         UNION SELECT user_id, product_id FROM event_add_to_cart WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id,
  EXISTS (SELECT 1 FROM event_view_item v WHERE v.user_id = cand.user_id AND v.product_id = cand.product_id) AS viewed,
  EXISTS (SELECT 1 FROM event_add_to_cart c WHERE c.user_id = cand.user_id AND c.product_id = cand.product_id) AS carted
FROM cand WHERE NOT EXISTS (
  SELECT 1 FROM fact_purchase_line l JOIN fact_purchase f ON l.purchase_id = f.purchase_id
  WHERE f.customer_id = cand.user_id AND l.product_id = cand.product_id)"""

CART_ATTRIBUTION_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT f.purchase_id, f.cart_id, f.customer_id, f.total_eur, count(*) AS cart_actions,
       count(DISTINCT c.user_id) AS cart_users, min(c.source_timestamp) AS first_action_at,
       max(c.source_timestamp) AS last_action_at
FROM fact_purchase f JOIN event_add_to_cart c ON c.cart_id = f.cart_id
GROUP BY f.purchase_id, f.cart_id, f.customer_id, f.total_eur"""

CONVERSION_BY_PRODUCT_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
v AS (SELECT product_id, count(DISTINCT user_id) AS n FROM event_view_item GROUP BY 1),
a AS (SELECT product_id, count(DISTINCT user_id) AS n FROM event_add_to_cart
      WHERE {_NORM_SQL} IN ('add', 'increase') GROUP BY 1),
p AS (SELECT product_id, count(DISTINCT purchase_id) AS n FROM fact_purchase_line GROUP BY 1)
SELECT d.product_id, d.name, coalesce(v.n, 0) AS viewers, coalesce(a.n, 0) AS adders, coalesce(p.n, 0) AS purchases,
       CASE WHEN coalesce(v.n, 0) > 0 THEN coalesce(a.n, 0) / v.n END AS view_to_cart,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(p.n, 0) / a.n END AS cart_to_purchase
FROM dim_product d LEFT JOIN v USING (product_id) LEFT JOIN a USING (product_id) LEFT JOIN p USING (product_id)"""

CONVERSION_BY_CATEGORY_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
g AS (SELECT DISTINCT category FROM dim_product),
v AS (SELECT d.category, count(DISTINCT e.user_id) AS n FROM event_view_item e
      JOIN dim_product d ON e.product_id = d.product_id GROUP BY 1),
a AS (SELECT d.category, count(DISTINCT e.user_id) AS n FROM event_add_to_cart e
      JOIN dim_product d ON e.product_id = d.product_id WHERE {_NORM_SQL} IN ('add', 'increase') GROUP BY 1),
b AS (SELECT d.category, count(DISTINCT f.customer_id) AS n FROM fact_purchase_line l
      JOIN fact_purchase f ON l.purchase_id = f.purchase_id JOIN dim_product d ON l.product_id = d.product_id
      GROUP BY 1)
SELECT g.category, coalesce(v.n, 0) AS viewers, coalesce(a.n, 0) AS adders, coalesce(b.n, 0) AS buyers,
       CASE WHEN coalesce(v.n, 0) > 0 THEN coalesce(a.n, 0) / v.n END AS view_to_cart,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(b.n, 0) / a.n END AS cart_to_purchase
FROM g LEFT JOIN v ON g.category IS NOT DISTINCT FROM v.category
       LEFT JOIN a ON g.category IS NOT DISTINCT FROM a.category
       LEFT JOIN b ON g.category IS NOT DISTINCT FROM b.category"""

ABANDONMENT_RATE_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
carts AS (SELECT DISTINCT cart_id, cart_id NOT IN (SELECT cart_id FROM fact_purchase WHERE cart_id IS NOT NULL)
          AS abandoned FROM event_add_to_cart WHERE cart_id IS NOT NULL),
cp AS (SELECT DISTINCT cart_id, product_id FROM event_add_to_cart
       WHERE cart_id IS NOT NULL AND product_id IN (SELECT product_id FROM dim_product))
SELECT CAST(NULL AS VARCHAR) AS product_id, count(*) AS carts, count(*) FILTER (WHERE abandoned) AS abandoned,
       (count(*) FILTER (WHERE abandoned)) / count(*) AS abandonment_rate FROM carts
UNION ALL
SELECT cp.product_id, count(*), count(*) FILTER (WHERE abandoned), (count(*) FILTER (WHERE abandoned)) / count(*)
FROM cp JOIN carts USING (cart_id) GROUP BY cp.product_id"""

ABANDONED_CARTS_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT cart_id, user_id, count(*) AS cart_actions FROM event_add_to_cart c
WHERE NOT EXISTS (SELECT 1 FROM fact_purchase f WHERE f.cart_id = c.cart_id) GROUP BY cart_id, user_id"""

ABANDONED_CARTS_NOT_IN_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT cart_id, user_id, count(*) AS cart_actions FROM event_add_to_cart
WHERE cart_id NOT IN (SELECT cart_id FROM fact_purchase) GROUP BY cart_id, user_id"""

CART_ACTIONS_NORMALISED_SQL = f"""WITH {EVENT_CTES_SQL}
SELECT *, {_NORM_SQL} AS action_norm FROM event_add_to_cart"""

CART_ACTION_FROM_DELTA_SQL = f"""WITH {EVENT_CTES_SQL}
SELECT *, CASE WHEN quantity_delta > 0 AND previous_quantity = 0 THEN 'added'
               WHEN quantity_delta < 0 AND new_quantity = 0 THEN 'remove_item'
               WHEN quantity_delta > 0 THEN 'quantity_increase' ELSE 'quantity_decrease' END AS derived_action,
       abs(quantity_delta) AS moved_quantity
FROM event_add_to_cart WHERE quantity_delta IS NOT NULL AND quantity_delta <> 0"""

CART_STATE_SQL = f"""WITH {EVENT_CTES_SQL}
SELECT cart_id, product_id, quantity, updated_at FROM (
  SELECT cart_id, product_id, new_quantity AS quantity, source_timestamp AS updated_at,
         row_number() OVER (PARTITION BY cart_id, product_id ORDER BY source_timestamp DESC, new_quantity DESC) AS rn
  FROM event_add_to_cart WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
    AND source_timestamp IS NOT NULL AND new_quantity IS NOT NULL)
WHERE rn = 1 AND quantity > 0"""

# Exact distinct sessions; the approximate job must stay within its error bound of this.
DISTINCT_SESSIONS_EXACT_SQL = f"""WITH {EVENT_CTES_SQL}
SELECT product_id, count(DISTINCT ga_session_id) AS sessions FROM event_view_item
WHERE product_id IS NOT NULL GROUP BY product_id"""


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: product views, additive cart actions and purchases.

    Views are dated by ingestion time, cart actions by their own timestamp
    (rows without one are left out), purchases by creation time.  Each side
    is counted per day before the three are joined on the day.
    """
    views = decode.event_view_item(spark, base_dir).groupBy(F.to_date("ingest_timestamp").alias("day")) \
        .agg(F.count(F.lit(1)).alias("views"))
    adds = decode.event_add_to_cart(spark, base_dir).where(
        F.col("cart_action").isin(*FUNNEL_ADD_ACTIONS) & F.col("source_timestamp").isNotNull()) \
        .groupBy(F.to_date("source_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("cart_adds"))
    purchases = star.fact_purchase(spark, base_dir).where(F.col("created_at").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("purchases"))
    j = views.join(adds, "day", "full_outer").join(purchases, "day", "full_outer")
    return j.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "cart_adds", "purchases")])


DAILY_FUNNEL_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
v AS (SELECT CAST(ingest_timestamp AS DATE) AS day, count(*) AS n FROM event_view_item GROUP BY 1),
a AS (SELECT CAST(source_timestamp AS DATE) AS day, count(*) AS n FROM event_add_to_cart
      WHERE cart_action IN {_ADDS} AND source_timestamp IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM fact_purchase WHERE created_at IS NOT NULL GROUP BY 1)
SELECT coalesce(v.day, a.day, p.day) AS day, coalesce(v.n, 0) AS views, coalesce(a.n, 0) AS cart_adds,
       coalesce(p.n, 0) AS purchases
FROM v FULL OUTER JOIN a ON v.day = a.day FULL OUTER JOIN p ON coalesce(v.day, a.day) = p.day"""
