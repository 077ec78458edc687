"""Business KPIs over the star schema: product performance, rankings,
monthly revenue, price realisation, order KPIs, cross-sell.

Pattern used throughout: aggregate each fact table to the grain of the
dimension key first (partial aggregation happens map-side), then join the
small per-key results.  Joining raw facts to each other before
aggregating multiplies rows (a product's lines repeated once per view);
``product_performance_faithful`` reproduces that fan-out on purpose,
computed from per-product aggregates instead of the multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.operators.combine import side_by_side
from shoplake.operators.ranking import global_rank, top_k_with_ties
from shoplake.plans import decode, star
from shoplake.plans.dashboard import line_revenue
from shoplake.plans.decode import EVENT_CTES_SQL
from shoplake.plans.star import STAR_CTES_SQL


def exact_sum(money: Column | str, kind: str = "double") -> Column:
    """Sum of money that does not depend on the order of addition, so ranks can be joined on it."""
    value = F.col(money) if isinstance(money, str) else money
    return F.sum(value.cast("decimal(28,6)")).cast(kind)


def _name_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """(name, units_sold, revenue_eur) per non-null product name over joined lines."""
    per_product = star.fact_purchase_line(spark, base_dir).groupBy("product_id").agg(
        F.sum("quantity").alias("_u"), exact_sum(line_revenue(), "decimal(38,6)").alias("_r"))
    named = per_product.join(star.dim_product(spark, base_dir).select("product_id", "name"), "product_id")
    return named.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.sum("_u").cast("long").alias("units_sold"), F.sum("_r").cast("double").alias("revenue_eur"))


def top5_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five product names by line revenue (plain limit; ties at the cut are arbitrary)."""
    return _name_revenue(spark, base_dir).select("name", "revenue_eur") \
        .orderBy(F.col("revenue_eur").desc_nulls_last(), F.col("name")).limit(5)


def top5_products_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names with revenue rank at most five, ties kept."""
    named = _name_revenue(spark, base_dir).select("name", "revenue_eur")
    return top_k_with_ties(named, "revenue_eur", 5, out="product_rank")


def best_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per product name with a rank by each."""
    named = _name_revenue(spark, base_dir).withColumnRenamed("name", "product_name")
    ranked = global_rank(named, "units_sold", out="units_rank")
    ranked = global_rank(ranked, "revenue_eur", out="revenue_rank")
    return ranked.select("product_name", "units_sold", "revenue_eur", "units_rank", "revenue_rank")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _performance_parts(spark: SparkSession, base_dir: str):
    products = star.dim_product(spark, base_dir).select("product_id", "name", "category")
    views = decode.event_view_item(spark, base_dir).where(F.col("product_id").isNotNull())
    lines = star.fact_purchase_line(spark, base_dir)
    # One pass over the views: rows per (product, session), NULL session included.
    pairs = views.groupBy("product_id", "ga_session_id").agg(F.count(F.lit(1)).alias("_n"))
    sessions = pairs.where(F.col("ga_session_id").isNotNull()).join(products, "product_id") \
        .groupBy("name", "category").agg(F.count_distinct("ga_session_id").alias("views"))
    view_rows = pairs.groupBy("product_id").agg(F.sum("_n").alias("_view_rows"))
    per_product_lines = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"), F.sum(line_revenue()).alias("_rev"))
    groups = products.select("name", "category").distinct()
    return products, sessions, per_product_lines, view_rows, groups


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (name, category): distinct sessions, units sold and revenue, each side pre-aggregated."""
    products, sessions, per_lines, _, groups = _performance_parts(spark, base_dir)
    sold = per_lines.join(products, "product_id").groupBy("name", "category").agg(
        F.sum("_units").alias("units_sold"), F.sum("_rev").alias("revenue_eur"))
    out = _null_safe_join(_null_safe_join(groups, sessions, ["name", "category"], "left"),
                          sold, ["name", "category"], "left")
    return out.select(
        F.col("name").alias("product"), "category",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("revenue_eur", F.lit(0.0)).alias("revenue_eur"),
    )


def product_performance_faithful(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product performance as the original one-pass join computes it: line sums
    multiplied by the product's number of view rows (at least 1).  Computed from
    per-product aggregates, so the fan-out is arithmetic, not materialised rows."""
    products, sessions, per_lines, view_rows, groups = _performance_parts(spark, base_dir)
    fan = per_lines.join(view_rows, "product_id", "left").select(
        "product_id", F.greatest(F.coalesce("_view_rows", F.lit(0)), F.lit(1)).alias("_f"), "_units", "_rev")
    sold = fan.join(products, "product_id").groupBy("name", "category").agg(
        F.sum(F.col("_units") * F.col("_f")).alias("units_sold"),
        F.sum(F.col("_rev") * F.col("_f")).alias("revenue_eur"))
    out = _null_safe_join(_null_safe_join(groups, sessions, ["name", "category"], "left"),
                          sold, ["name", "category"], "left")
    return out.select(
        F.col("name").alias("product"), "category",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("revenue_eur", F.lit(0.0)).alias("revenue_eur"),
    )


def country_revenue_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue (unrounded) and purchase count per customer country."""
    per_customer = star.fact_purchase(spark, base_dir).groupBy("customer_id").agg(
        F.sum("total_eur").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    joined = per_customer.join(star.dim_customer(spark, base_dir).select("customer_id", "country"),
                               "customer_id")
    return joined.groupBy("country").agg(F.sum("_rev").alias("revenue_eur"),
                                         F.sum("_n").cast("long").alias("purchases"))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and purchases per customer with a spend rank (distributed ranking)."""
    per_customer = star.fact_purchase(spark, base_dir).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), exact_sum("total_eur").alias("spend_eur"))
    with_country = per_customer.join(
        star.dim_customer(spark, base_dir).select("customer_id", "country"), "customer_id", "left")
    ranked = global_rank(with_country, "spend_eur", out="spend_rank")
    return ranked.select("customer_id", "country", "purchases", "spend_eur", "spend_rank")


def revenue_by_product_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue and units per calendar month and product name."""
    lines = star.fact_purchase_line(spark, base_dir)
    purchases = star.fact_purchase(spark, base_dir).select(
        "purchase_id", F.trunc("created_at", "month").alias("month"))
    # Lines reduced to (purchase, product) sums before the fact-to-fact join.
    per_pp = lines.groupBy("purchase_id", "product_id").agg(
        F.sum(line_revenue()).alias("_r"), F.sum("quantity").alias("_u"))
    timed = per_pp.join(purchases, "purchase_id")
    per_month_product = timed.groupBy("month", "product_id").agg(F.sum("_r").alias("_r"), F.sum("_u").alias("_u"))
    named = per_month_product.join(star.dim_product(spark, base_dir).select("product_id", "name"), "product_id")
    return named.groupBy("month", F.col("name").alias("product_name")).agg(
        F.sum("_r").alias("revenue_eur"), F.sum("_u").cast("long").alias("units"))


def revenue_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase revenue and count per customer country and calendar month."""
    per_cm = star.fact_purchase(spark, base_dir).groupBy(
        "customer_id", F.trunc("created_at", "month").alias("month")).agg(
        F.sum("total_eur").alias("_r"), F.count(F.lit(1)).alias("_n"))
    joined = per_cm.join(star.dim_customer(spark, base_dir).select("customer_id", "country"), "customer_id")
    return joined.groupBy("country", "month").agg(
        F.sum("_r").alias("revenue_eur"), F.sum("_n").cast("long").alias("purchases"))


def price_realisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """List price versus paid price per product with lines.

    Lines are reduced per product before the join; the total discount
    sum((list - paid) * qty) is rebuilt as list * sum(qty) - sum(paid * qty)
    over lines where both paid and qty are present.
    """
    lines = star.fact_purchase_line(spark, base_dir)
    both = F.col("unit_price_eur").isNotNull() & F.col("quantity").isNotNull()
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.avg("unit_price_eur").alias("avg_paid_eur"),
        F.sum(F.when(both, F.col("quantity"))).alias("_q"),
        F.sum(F.when(both, F.col("unit_price_eur") * F.col("quantity"))).alias("_pq"))
    products = star.dim_product(spark, base_dir).select(
        "product_id", "name", F.col("price_eur").alias("list_price_eur"))
    j = per_product.join(products, "product_id")
    return j.select(
        "product_id", "name", "list_price_eur", "lines", "units", "avg_paid_eur",
        (F.col("list_price_eur") - F.col("avg_paid_eur")).alias("avg_discount_eur"),
        (F.col("list_price_eur") * F.col("_q") - F.col("_pq")).alias("total_discount_eur"),
    )


def order_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, average order value, units and units per order."""
    purchases = star.fact_purchase(spark, base_dir)
    lines = star.fact_purchase_line(spark, base_dir)
    head = purchases.agg(F.count(F.lit(1)).alias("orders"), F.sum("total_eur").alias("revenue_eur"))
    current_lines = lines.join(purchases.select("purchase_id"), "purchase_id", "left_semi")
    units = current_lines.agg(F.sum("quantity").cast("long").alias("units"))
    row = side_by_side(head, units)
    return row.select(
        "orders", "revenue_eur",
        F.try_divide(F.col("revenue_eur"), F.col("orders")).alias("aov_eur"),
        "units",
        F.try_divide(F.col("units").cast("double"), F.col("orders")).alias("units_per_order"),
    )


def cross_sell(spark: SparkSession, base_dir: str, slice_size: int = 1000) -> DataFrame:
    """Pairs of products bought together, with the number of purchases holding both.

    The pairs of one purchase are its result rows, so they are produced, but
    never all in one task: the left side of a purchase is split into slices of
    about ``slice_size`` products (the right side is replicated per slice),
    spreading the quadratic pair generation of a giant basket over several tasks.
    """
    lines = star.fact_purchase_line(spark, base_dir)
    items = lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("purchase_id", "product_id").distinct()
    sizes = items.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = items.join(sizes, "purchase_id")
    slices = F.ceil(F.col("_n") / slice_size)
    left = sized.select(
        F.col("purchase_id").alias("_p"), F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), slices).alias("_s"))
    right = sized.select(
        F.col("purchase_id").alias("_p2"), F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("_s2"))
    pairs = left.join(right, (F.col("_p") == F.col("_p2")) & (F.col("_s") == F.col("_s2"))
                      & (F.col("product_a") < F.col("product_b")))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("purchases"))


def avg_price_viewed_vs_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average list price over product views versus average paid price over lines."""
    views = decode.event_view_item(spark, base_dir).where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    priced = views.join(star.dim_product(spark, base_dir).select("product_id", "price_eur"), "product_id") \
        .where(F.col("price_eur").isNotNull())
    viewed = priced.agg((F.sum(F.col("price_eur") * F.col("_n")) / F.sum("_n")).alias("avg_viewed_price_eur"))
    bought = star.fact_purchase_line(spark, base_dir).agg(F.avg("unit_price_eur").alias("avg_bought_price_eur"))
    return side_by_side(viewed, bought)


_NAME_REVENUE_SQL = """
SELECT p.name, sum(l.quantity) AS units_sold, sum(l.quantity * l.unit_price_eur) AS revenue_eur
FROM fact_purchase_line l JOIN dim_product p ON l.product_id = p.product_id
WHERE p.name IS NOT NULL GROUP BY p.name"""

TOP5_PRODUCTS_RANKED_SQL = f"""WITH {STAR_CTES_SQL}, nr AS ({_NAME_REVENUE_SQL})
SELECT name, revenue_eur, product_rank FROM (
  SELECT name, revenue_eur, CAST(rank() OVER (ORDER BY revenue_eur DESC NULLS LAST) AS INTEGER) AS product_rank
  FROM nr) WHERE product_rank <= 5"""

BEST_SELLERS_SQL = f"""WITH {STAR_CTES_SQL}, nr AS ({_NAME_REVENUE_SQL})
SELECT name AS product_name, units_sold, revenue_eur,
       CAST(rank() OVER (ORDER BY units_sold DESC NULLS LAST) AS INTEGER) AS units_rank,
       CAST(rank() OVER (ORDER BY revenue_eur DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM nr"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
g AS (SELECT DISTINCT name, category FROM dim_product),
v AS (SELECT p.name, p.category, count(DISTINCT e.ga_session_id) AS views
      FROM event_view_item e JOIN dim_product p ON e.product_id = p.product_id GROUP BY ALL),
s AS (SELECT p.name, p.category, sum(l.quantity) AS units_sold, sum(l.quantity * l.unit_price_eur) AS revenue_eur
      FROM fact_purchase_line l JOIN dim_product p ON l.product_id = p.product_id GROUP BY ALL)
SELECT g.name AS product, g.category, coalesce(v.views, 0) AS views,
       coalesce(s.units_sold, 0) AS units_sold, coalesce(s.revenue_eur, 0.0) AS revenue_eur
FROM g LEFT JOIN v ON g.name IS NOT DISTINCT FROM v.name AND g.category IS NOT DISTINCT FROM v.category
       LEFT JOIN s ON g.name IS NOT DISTINCT FROM s.name AND g.category IS NOT DISTINCT FROM s.category"""

# The original one-pass form: product LEFT JOIN views LEFT JOIN lines.
# Each product's line sums count once per view row of the product, and once if it has none.
PRODUCT_PERFORMANCE_FAITHFUL_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL},
seen AS (SELECT product_id, count(*) AS view_rows FROM event_view_item GROUP BY product_id),
bought AS (SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price_eur) AS revenue
           FROM fact_purchase_line GROUP BY product_id),
multiplied AS (SELECT name, category, sum(units * greatest(coalesce(view_rows, 0), 1)) AS units,
                      sum(revenue * greatest(coalesce(view_rows, 0), 1)) AS revenue
               FROM dim_product LEFT JOIN bought USING (product_id) LEFT JOIN seen USING (product_id)
               GROUP BY name, category),
visits AS (SELECT name, category, count(DISTINCT ga_session_id) AS sessions
           FROM event_view_item JOIN (SELECT product_id, name, category FROM dim_product) USING (product_id)
           GROUP BY name, category)
SELECT m.name AS product, m.category, coalesce(sessions, 0) AS views, coalesce(units, 0) AS units_sold,
       coalesce(revenue, 0.0) AS revenue_eur
FROM multiplied m LEFT JOIN visits x
  ON m.name IS NOT DISTINCT FROM x.name AND m.category IS NOT DISTINCT FROM x.category"""

COUNTRY_REVENUE_PURCHASES_SQL = f"""WITH {STAR_CTES_SQL}
SELECT c.country, sum(f.total_eur) AS revenue_eur, count(*) AS purchases
FROM fact_purchase f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.country"""

TOP_CUSTOMERS_SQL = f"""WITH {STAR_CTES_SQL},
s AS (SELECT customer_id, count(*) AS purchases, sum(total_eur) AS spend_eur
      FROM fact_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, c.country, s.purchases, s.spend_eur,
       CAST(rank() OVER (ORDER BY s.spend_eur DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM s LEFT JOIN dim_customer c ON s.customer_id = c.customer_id"""

REVENUE_BY_PRODUCT_MONTH_SQL = f"""WITH {STAR_CTES_SQL}
SELECT CAST(date_trunc('month', f.created_at) AS DATE) AS month, p.name AS product_name,
       sum(l.quantity * l.unit_price_eur) AS revenue_eur, sum(l.quantity) AS units
FROM fact_purchase_line l JOIN fact_purchase f ON l.purchase_id = f.purchase_id
JOIN dim_product p ON l.product_id = p.product_id GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""WITH {STAR_CTES_SQL}
SELECT c.country, CAST(date_trunc('month', f.created_at) AS DATE) AS month,
       sum(f.total_eur) AS revenue_eur, count(*) AS purchases
FROM fact_purchase f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1, 2"""

PRICE_REALISATION_SQL = f"""WITH {STAR_CTES_SQL}
SELECT p.product_id, p.name, p.price_eur AS list_price_eur, count(*) AS lines, sum(l.quantity) AS units,
       avg(l.unit_price_eur) AS avg_paid_eur, p.price_eur - avg(l.unit_price_eur) AS avg_discount_eur,
       sum((p.price_eur - l.unit_price_eur) * l.quantity) AS total_discount_eur
FROM fact_purchase_line l JOIN dim_product p ON l.product_id = p.product_id
GROUP BY p.product_id, p.name, p.price_eur"""

ORDER_KPIS_SQL = f"""WITH {STAR_CTES_SQL},
h AS (SELECT count(*) AS orders, sum(total_eur) AS revenue_eur FROM fact_purchase),
u AS (SELECT sum(quantity) AS units FROM fact_purchase_line
      WHERE purchase_id IN (SELECT purchase_id FROM fact_purchase))
SELECT orders, revenue_eur, CASE WHEN orders > 0 THEN revenue_eur / orders END AS aov_eur, units,
       CASE WHEN orders > 0 THEN units / orders END AS units_per_order FROM h, u"""

CROSS_SELL_SQL = f"""WITH {STAR_CTES_SQL},
i AS (SELECT DISTINCT purchase_id, product_id FROM fact_purchase_line
      WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS purchases
FROM i a JOIN i b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id GROUP BY 1, 2"""

AVG_PRICE_VIEWED_VS_BOUGHT_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT (SELECT avg(p.price_eur) FROM event_view_item v JOIN dim_product p ON v.product_id = p.product_id)
         AS avg_viewed_price_eur,
       (SELECT avg(unit_price_eur) FROM fact_purchase_line) AS avg_bought_price_eur"""


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue, units and distinct purchases per product category (current products only)."""
    lines = star.fact_purchase_line(spark, base_dir)
    per_product = lines.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("_r"), F.sum("quantity").alias("_u"))
    products = star.dim_product(spark, base_dir).select("product_id", "category")
    by_cat = per_product.join(products, "product_id").groupBy("category").agg(
        F.sum("_r").alias("revenue_eur"), F.sum("_u").cast("long").alias("units"))
    purchases = lines.where(F.col("purchase_id").isNotNull()).select("purchase_id", "product_id").distinct() \
        .join(products, "product_id").select("category", "purchase_id").distinct() \
        .groupBy("category").agg(F.count(F.lit(1)).alias("purchases"))
    j = by_cat.join(purchases.withColumnRenamed("category", "_c"),
                    by_cat["category"].eqNullSafe(F.col("_c")), "left")
    return j.select("category", "revenue_eur", "units",
                    F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"))


REVENUE_BY_CATEGORY_SQL = f"""WITH {STAR_CTES_SQL}
SELECT p.category, sum(l.quantity * l.unit_price_eur) AS revenue_eur, sum(l.quantity) AS units,
       count(DISTINCT l.purchase_id) AS purchases
FROM fact_purchase_line l JOIN dim_product p ON l.product_id = p.product_id
GROUP BY p.category"""
