"""Semantic layer: named measures, filters, join specs, datasets and example questions.

``measure_by`` computes a measure per attribute of a related table along a
declared join spec, aggregating the measure's table to the join key first
so a one-to-many join can never multiply it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.plans import analytics, dashboard, funnel, quality, specs


@dataclass(frozen=True)
class Measure:
    table: str
    expr: Callable[[], Column]
    description: str


# The measures of the analytics space.
MEASURES = {
    "revenue": Measure("fact_purchase", lambda: F.sum("total_eur"), "Purchase revenue in EUR (header totals)"),
    "product_revenue": Measure("fact_purchase_line", lambda: F.sum(F.col("quantity") * F.col("unit_price_eur")),
                               "Line revenue: quantity x unit price"),
    "units_sold": Measure("fact_purchase_line", lambda: F.sum("quantity"), "Units on purchase lines"),
    "product_views": Measure("event_view_item", lambda: F.count(F.lit(1)), "Decoded product views"),
}

# Named filters of the analytics space.
FILTERS = {
    "carts_added": ("event_add_to_cart", lambda: F.col("cart_action").isin("add", "increase")),
}


@dataclass(frozen=True)
class JoinSpec:
    left: str
    left_key: str
    right: str
    right_key: str
    cardinality: str


JOIN_SPECS = {name: JoinSpec(*spec) for name, spec in quality.RELATIONSHIPS.items()}

# Dashboard datasets by name.
DATASETS = {
    "total_orders": dashboard.total_orders, "revenue_by_product": dashboard.revenue_by_product,
    "revenue_by_country": dashboard.revenue_by_country, "total_revenue": dashboard.total_revenue,
    "total_views": dashboard.total_views, "views_by_product": dashboard.views_by_product,
    "total_cart": dashboard.total_cart, "cart_by_product": dashboard.cart_by_product,
    "purchases_per_day": dashboard.purchases_per_day, "sales_by_date": dashboard.sales_by_date,
    "product_catalog": specs.product_catalog,
}

# Example questions of the analytics space and the jobs answering them.
EXAMPLES = {
    "What are the top 5 products by revenue?": analytics.top5_products,
    "Which products are viewed a lot but rarely purchased?": analytics.product_performance,
    "Show abandoned carts": funnel.abandoned_carts,
    "Which 18V tool has the highest torque and how many were sold?": specs.top_torque_18v,
    "What is the revenue by country?": dashboard.revenue_by_country,
}


def apply_filter(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Rows of the filter's table that pass the named filter ('abandoned_cart' is an anti join)."""
    tables = quality.base_tables(spark, base_dir)
    if name == "abandoned_cart":
        bought = tables["fact_purchase"].where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
        return tables["event_add_to_cart"].join(bought, "cart_id", "left_anti")
    table, pred = FILTERS[name]
    return tables[table].where(pred())


def measure_by(spark: SparkSession, base_dir: str, measure: str, by: str | None = None,
               via: str | None = None) -> DataFrame:
    """A measure overall (``by`` None) or per column ``by`` of the table joined by spec ``via``.

    The measure's table is aggregated per join key, then joined, then
    re-aggregated per ``by`` (sums of sums), so the join cannot fan out.
    """
    m = MEASURES[measure]
    tables = quality.base_tables(spark, base_dir)
    facts = tables[m.table]
    if by is None:
        return facts.agg(m.expr().alias(measure))
    if via is None:
        return facts.groupBy(by).agg(m.expr().alias(measure))
    spec = JOIN_SPECS[via]
    if spec.left != m.table:
        raise ValueError(f"join spec {via} does not start at {m.table}")
    per_key = facts.groupBy(F.col(spec.left_key).alias("_k")).agg(m.expr().alias("_m"))
    dim = tables[spec.right].select(F.col(spec.right_key).alias("_k"), F.col(by)).distinct() \
        if spec.cardinality != "many_to_one" else tables[spec.right].select(F.col(spec.right_key).alias("_k"), by)
    return per_key.join(dim, "_k").groupBy(by).agg(F.sum("_m").alias(measure))
