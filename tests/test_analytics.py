"""Business KPIs against independent SQL, plus ranking and top-k laws."""

import pytest

from shoplake.plans import analytics as A
from tests.conftest import assert_same_rows, duck_for, spark_rows

CASES = [
    (A.top5_products_ranked, A.TOP5_PRODUCTS_RANKED_SQL),
    (A.best_sellers, A.BEST_SELLERS_SQL),
    (A.product_performance, A.PRODUCT_PERFORMANCE_SQL),
    (A.product_performance_faithful, A.PRODUCT_PERFORMANCE_FAITHFUL_SQL),
    (A.country_revenue_purchases, A.COUNTRY_REVENUE_PURCHASES_SQL),
    (A.top_customers, A.TOP_CUSTOMERS_SQL),
    (A.revenue_by_product_month, A.REVENUE_BY_PRODUCT_MONTH_SQL),
    (A.revenue_by_country_month, A.REVENUE_BY_COUNTRY_MONTH_SQL),
    (A.price_realisation, A.PRICE_REALISATION_SQL),
    (A.order_kpis, A.ORDER_KPIS_SQL),
    (A.cross_sell, A.CROSS_SELL_SQL),
    (A.avg_price_viewed_vs_bought, A.AVG_PRICE_VIEWED_VS_BOUGHT_SQL),
    (A.revenue_by_category, A.REVENUE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


def test_top5_plain_limit(spark, sf_dir):
    got = spark_rows(A.top5_products(spark, sf_dir))
    ranked = {r[0]: r[1] for r in spark_rows(A.top5_products_ranked(spark, sf_dir))}
    assert len(got) == min(5, len(ranked)) or len(got) == 5
    floor = min(r[1] for r in got)
    # No omitted name has higher revenue than a returned one.
    for name, rev in ranked.items():
        if name not in {g[0] for g in got}:
            assert rev <= floor + 1e-9


def test_cross_sell_salted_path_equals_plain(spark, sf_dir):
    plain = spark_rows(A.cross_sell(spark, sf_dir))
    salted = spark_rows(A.cross_sell(spark, sf_dir, slice_size=1))
    assert plain == salted
