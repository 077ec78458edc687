"""How products develop: weekly sales and abandoned carts, and the way from first interest to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.plans import decode, star
from shoplake.plans.decode import EVENT_CTES_SQL
from shoplake.plans.star import STAR_CTES_SQL


def _week(at: str) -> F.Column:
    """The Monday of the week."""
    return F.trunc(at, "week")


def product_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and cart abandonment of each current product by week, next to the week before."""
    purchases = star.fact_purchase(spark, base_dir)
    sales = star.fact_purchase_line(spark, base_dir).join(
        purchases.where(F.col("created_at").isNotNull()).select("purchase_id", _week("created_at").alias("week_start")), "purchase_id") \
        .groupBy("product_id", "week_start").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price_eur")).alias("revenue_eur"))
    # A cart counts for a product in the week of its first action on it.
    started = decode.event_add_to_cart(spark, base_dir).where("cart_id IS NOT NULL AND source_timestamp IS NOT NULL") \
        .groupBy("product_id", "cart_id").agg(F.min("source_timestamp").alias("at"))
    kept = purchases.where(F.col("cart_id").isNotNull()).select("cart_id", F.lit(True).alias("_kept")).distinct()
    carts = started.join(kept, "cart_id", "left").groupBy("product_id", _week("at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(F.col("_kept").isNull()).alias("abandoned_carts"))
    weeks = sales.join(carts, ["product_id", "week_start"], "full_outer").fillna(0, ["units", "revenue_eur", "carts", "abandoned_carts"]) \
        .withColumn("abandonment_rate", F.when(F.col("carts") > 0, F.col("abandoned_carts") / F.col("carts")))
    # A product has one row a week here.
    order = Window.partitionBy("product_id").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    return weeks.withColumns({
        "previous_revenue_eur": F.coalesce(F.when(follows, F.lag("revenue_eur").over(order)), F.lit(0.0)),
        "previous_abandonment_rate": F.when(follows, F.lag("abandonment_rate").over(order))}) \
        .join(star.dim_product(spark, base_dir).select("product_id", "name"), "product_id").select(
        "product_id", "week_start", "name", "units", "revenue_eur", "previous_revenue_eur", "carts", "abandoned_carts",
        "abandonment_rate", "previous_abandonment_rate")


def purchase_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bought product with its buyer's views and cart actions since the purchase before.

    An event belongs to the buyer's next purchase of the product.  Each event looks
    that up among the few times at which its user bought the product, so events are
    counted where they lie instead of being put in order.
    """
    bought = star.fact_purchase_line(spark, base_dir).where("purchase_id IS NOT NULL AND product_id IS NOT NULL") \
        .select("purchase_id", "product_id").distinct() \
        .join(star.fact_purchase(spark, base_dir).select("purchase_id", "customer_id", F.col("created_at").alias("purchased_at")), "purchase_id")
    times = bought.groupBy("customer_id", "product_id").agg(F.collect_set("purchased_at").alias("_times"))
    events = [df.select(F.col("user_id").alias("customer_id"), "product_id", F.col(at).alias("at"), F.lit(kind).alias("kind"))
              for df, at, kind in ((decode.event_view_item(spark, base_dir), "ingest_timestamp", "view"),
                                   (decode.event_add_to_cart(spark, base_dir), "source_timestamp", "cart"))]
    next_time = F.array_min(F.filter("_times", lambda t: t >= F.col("at")))
    steps = events[0].unionByName(events[1]).where(F.col("at").isNotNull()).join(times, ["customer_id", "product_id"]) \
        .groupBy("customer_id", "product_id", next_time.alias("purchased_at")).agg(
        F.count_if(F.col("kind") == "view").alias("views"), F.count_if(F.col("kind") == "cart").alias("cart_actions"), F.min("at").alias("first_event_at"))
    return bought.join(steps, ["customer_id", "product_id", "purchased_at"], "left").fillna(0, ["views", "cart_actions"]).select(
        "purchase_id", "product_id", "customer_id", "purchased_at", "views", "cart_actions", "first_event_at",
        ((F.unix_micros("purchased_at") - F.unix_micros("first_event_at")) / 3_600_000_000).alias("hours_to_purchase"))


PRODUCT_TRENDS_SQL = f"""
WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
s AS (SELECT l.product_id, CAST(date_trunc('week', p.created_at) AS DATE) AS w, sum(quantity) AS units,
             sum(quantity * unit_price_eur) AS revenue FROM fact_purchase_line l JOIN fact_purchase p USING (purchase_id)
      WHERE p.created_at IS NOT NULL GROUP BY ALL),
c AS (SELECT product_id, CAST(date_trunc('week', began) AS DATE) AS w, count(*) AS carts,
             count(*) FILTER (cart_id NOT IN (SELECT cart_id FROM fact_purchase WHERE cart_id IS NOT NULL)) AS abandoned
      FROM (SELECT product_id, cart_id, min(source_timestamp) AS began FROM event_add_to_cart
            WHERE cart_id IS NOT NULL AND source_timestamp IS NOT NULL GROUP BY ALL) GROUP BY ALL),
t AS (SELECT product_id, w, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue, coalesce(carts, 0) AS carts,
             coalesce(abandoned, 0) AS abandoned, abandoned / carts AS rate FROM s FULL JOIN c USING (product_id, w))
SELECT t.product_id, t.w AS week_start, name, t.units, t.revenue, coalesce(b.revenue, 0), t.carts, t.abandoned, t.rate, b.rate
FROM t JOIN dim_product USING (product_id) LEFT JOIN t b ON b.product_id = t.product_id AND b.w = t.w - 7"""

PURCHASE_JOURNEYS_SQL = f"""
WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
b AS (SELECT DISTINCT purchase_id, product_id, customer_id, p.created_at AS paid
      FROM fact_purchase_line JOIN fact_purchase p USING (purchase_id) WHERE product_id IS NOT NULL),
e AS (SELECT user_id, product_id, ingest_timestamp AS seen, 1 AS v FROM event_view_item
      UNION ALL SELECT user_id, product_id, source_timestamp, 0 FROM event_add_to_cart),
m AS (SELECT e.user_id, e.product_id, e.seen, v, min(b.paid) AS bought FROM (SELECT *, row_number() OVER () AS n FROM e) e
      JOIN b ON b.customer_id = e.user_id AND b.product_id = e.product_id AND b.paid >= e.seen
      GROUP BY n, e.user_id, e.product_id, e.seen, v)
SELECT purchase_id, b.product_id, customer_id, b.paid AS purchased_at, count(*) FILTER (v = 1) AS views,
       count(*) FILTER (v = 0) AS cart_actions, min(m.seen) AS first_event_at,
       (epoch_us(b.paid) - epoch_us(min(m.seen))) / 3600000000 AS hours_to_purchase
FROM b LEFT JOIN m ON m.user_id = customer_id AND m.product_id = b.product_id AND m.bought = b.paid
GROUP BY purchase_id, b.product_id, customer_id, b.paid"""
