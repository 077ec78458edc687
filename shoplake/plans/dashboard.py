"""Dashboard datasets and counters.

Counters and per-dimension datasets over the star schema.  Event-side
datasets aggregate the (large) event table per product id first and only
then join the (small) product dimension, so the join sees one row per
product instead of one per event and a hot product cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.plans import decode, star
from shoplake.plans.decode import EVENT_CTES_SQL
from shoplake.plans.star import STAR_CTES_SQL


def line_revenue() -> F.Column:
    """quantity x unit price of a purchase line (NULL when either is NULL)."""
    return F.col("quantity") * F.col("unit_price_eur")


def total_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current purchases."""
    return star.fact_purchase(spark, base_dir).agg(F.count(F.lit(1)).alias("total_orders"))


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue of current purchases, rounded to cents."""
    return star.fact_purchase(spark, base_dir).agg(
        F.round(F.sum("total_eur"), 2).alias("total_revenue_eur"))


def revenue_by_product_from(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per product name: aggregate lines per product id, then join the dimension."""
    per_product = lines.groupBy("product_id").agg(F.sum(line_revenue()).alias("_rev"))
    joined = per_product.join(products.select("product_id", "name"), "product_id", "inner")
    return joined.groupBy(F.col("name").alias("product_name")).agg(
        F.round(F.sum("_rev"), 2).alias("revenue_eur"))


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue per product name, rounded to cents (largest first when ordered)."""
    return revenue_by_product_from(star.fact_purchase_line(spark, base_dir),
                                   star.dim_product(spark, base_dir))


def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase revenue per customer country, rounded to cents."""
    purchases = star.fact_purchase(spark, base_dir)
    per_customer = purchases.groupBy("customer_id").agg(F.sum("total_eur").alias("_rev"))
    joined = per_customer.join(star.dim_customer(spark, base_dir).select("customer_id", "country"),
                               "customer_id", "inner")
    return joined.groupBy("country").agg(F.round(F.sum("_rev"), 2).alias("revenue_eur"))


def total_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of decoded product views, repeats and orphan products included."""
    return decode.event_view_item(spark, base_dir).agg(F.count(F.lit(1)).alias("total_views"))


def total_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of decoded cart actions of every kind."""
    return decode.event_add_to_cart(spark, base_dir).agg(F.count(F.lit(1)).alias("total_cart_actions"))


def count_by_product_name(events: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Events per product name; events with NULL or unknown product drop out."""
    per_product = events.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_product.join(products.select("product_id", "name"), "product_id", "inner")
    return joined.groupBy(F.col("name").alias("product_name")).agg(F.sum("_n").cast("long").alias(out))


def views_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product views per product name."""
    return count_by_product_name(decode.event_view_item(spark, base_dir),
                                 star.dim_product(spark, base_dir), "view_count")


def cart_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart actions per product name, any action."""
    return count_by_product_name(decode.event_add_to_cart(spark, base_dir),
                                 star.dim_product(spark, base_dir), "cart_count")


def purchases_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue per UTC calendar day."""
    purchases = star.fact_purchase(spark, base_dir)
    return purchases.groupBy(F.to_date("created_at").alias("purchase_day")).agg(
        F.count(F.lit(1)).alias("purchase_count"), F.round(F.sum("total_eur"), 2).alias("revenue_eur"))


def _day_selected(day: F.Column, selected_dates: Sequence[date] | None) -> F.Column:
    if selected_dates is None:
        return F.lit(True)
    if len(selected_dates) == 0:
        return F.lit(False)
    return day.isin([F.lit(d) for d in selected_dates])


def sales_by_date(spark: SparkSession, base_dir: str,
                  selected_dates: Sequence[date] | None = None) -> DataFrame:
    """Revenue of purchases on the selected UTC days (all days when None, none for [])."""
    purchases = star.fact_purchase(spark, base_dir)
    day = F.to_date("created_at")
    cond = _day_selected(day, selected_dates)
    if selected_dates is not None:
        cond = cond & day.isNotNull()
    return purchases.where(cond).agg(F.round(F.sum("total_eur"), 2).alias("revenue_eur"))


def date_filter_values(spark: SparkSession, base_dir: str,
                       selected_dates: Sequence[date] | None = None) -> DataFrame:
    """Each purchase day with its purchase count and whether the filter selects it."""
    purchases = star.fact_purchase(spark, base_dir).where(F.col("created_at").isNotNull())
    per_day = purchases.groupBy(F.to_date("created_at").alias("purchase_day")).agg(
        F.count(F.lit(1)).alias("purchases"))
    return per_day.select("purchase_day", "purchases",
                          _day_selected(F.col("purchase_day"), selected_dates).alias("is_selected"))


TOTAL_ORDERS_SQL = f"WITH {STAR_CTES_SQL} SELECT count(*) AS total_orders FROM fact_purchase"
TOTAL_REVENUE_SQL = f"WITH {STAR_CTES_SQL} SELECT round(sum(total_eur), 2) AS total_revenue_eur FROM fact_purchase"
REVENUE_BY_PRODUCT_SQL = f"""WITH {STAR_CTES_SQL}
SELECT p.name AS product_name, round(sum(l.quantity * l.unit_price_eur), 2) AS revenue_eur
FROM fact_purchase_line l JOIN dim_product p ON l.product_id = p.product_id
GROUP BY p.name"""
REVENUE_BY_COUNTRY_SQL = f"""WITH {STAR_CTES_SQL}
SELECT c.country, round(sum(f.total_eur), 2) AS revenue_eur
FROM fact_purchase f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.country"""
TOTAL_VIEWS_SQL = f"WITH {EVENT_CTES_SQL} SELECT count(*) AS total_views FROM event_view_item"
TOTAL_CART_SQL = f"WITH {EVENT_CTES_SQL} SELECT count(*) AS total_cart_actions FROM event_add_to_cart"
VIEWS_BY_PRODUCT_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT p.name AS product_name, count(*) AS view_count
FROM event_view_item v JOIN dim_product p ON v.product_id = p.product_id GROUP BY p.name"""
CART_BY_PRODUCT_SQL = f"""WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}
SELECT p.name AS product_name, count(*) AS cart_count
FROM event_add_to_cart c JOIN dim_product p ON c.product_id = p.product_id GROUP BY p.name"""
PURCHASES_PER_DAY_SQL = f"""WITH {STAR_CTES_SQL}
SELECT CAST(created_at AS DATE) AS purchase_day, count(*) AS purchase_count,
       round(sum(total_eur), 2) AS revenue_eur
FROM fact_purchase GROUP BY 1"""
SALES_BY_DATE_ALL_SQL = f"WITH {STAR_CTES_SQL} SELECT round(sum(total_eur), 2) AS revenue_eur FROM fact_purchase"
DATE_FILTER_VALUES_ALL_SQL = f"""WITH {STAR_CTES_SQL}
SELECT CAST(created_at AS DATE) AS purchase_day, count(*) AS purchases, true AS is_selected
FROM fact_purchase WHERE created_at IS NOT NULL GROUP BY 1"""
