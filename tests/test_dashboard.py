"""Dashboard datasets against independent SQL over the same tables."""

from datetime import date

import pytest

from shoplake.plans import dashboard as D
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (D.total_orders, D.TOTAL_ORDERS_SQL),
    (D.total_revenue, D.TOTAL_REVENUE_SQL),
    (D.revenue_by_product, D.REVENUE_BY_PRODUCT_SQL),
    (D.revenue_by_country, D.REVENUE_BY_COUNTRY_SQL),
    (D.total_views, D.TOTAL_VIEWS_SQL),
    (D.total_cart, D.TOTAL_CART_SQL),
    (D.views_by_product, D.VIEWS_BY_PRODUCT_SQL),
    (D.cart_by_product, D.CART_BY_PRODUCT_SQL),
    (D.purchases_per_day, D.PURCHASES_PER_DAY_SQL),
    (D.sales_by_date, D.SALES_BY_DATE_ALL_SQL),
    (D.date_filter_values, D.DATE_FILTER_VALUES_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


def test_sums_agree(spark, sf_dir):
    total = D.total_revenue(spark, sf_dir).first()[0]
    by_day = sum(r.revenue_eur for r in D.purchases_per_day(spark, sf_dir).collect() if r.revenue_eur)
    assert abs(total - by_day) < 0.01 * 400
    orders = D.total_orders(spark, sf_dir).first()[0]
    assert sum(r.purchase_count for r in D.purchases_per_day(spark, sf_dir).collect()) == orders


def test_sales_by_date_parameter(spark, sf_dir):
    days = [r.purchase_day for r in D.purchases_per_day(spark, sf_dir).collect() if r.purchase_day]
    one = D.sales_by_date(spark, sf_dir, [days[0]]).first()[0]
    want = D.purchases_per_day(spark, sf_dir).where(f"purchase_day = '{days[0]}'").first().revenue_eur
    assert one == pytest.approx(want, abs=0.01)
    assert D.sales_by_date(spark, sf_dir, []).first()[0] is None
    assert D.sales_by_date(spark, sf_dir, [date(1999, 1, 1)]).first()[0] is None
    flags = D.date_filter_values(spark, sf_dir, [days[0]]).where("is_selected").count()
    assert flags == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoders_match_sql(spark, folder):
    import os
    from shoplake.plans import decode as X
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_for(base)
    assert_same_rows(X.event_view_item(spark, base), con, X.DECODE_VIEW_ITEMS_SQL)
    assert_same_rows(X.event_add_to_cart(spark, base), con, X.DECODE_ADD_TO_CART_SQL)
    assert_same_rows(X.basket_items(spark, base), con, X.DECODE_BASKET_EVENTS_SQL)


def test_decode_edge_rows(spark):
    from shoplake.plans import decode as X
    # Made-up raw events: malformed JSON, odd items, timestamps in several forms.
    rows = [
        (1, "view_item", '{"user_id":"u","ga_session_id":"s","items":[{"item_id":"A"},{"item_id":"B"}]}'),
        (2, "view_item", '{"user_id":"u","items":[]}'),
        (3, "view_item", '{"user_id":"u","items":null}'),
        (4, "view_item", '{"user_id":"u","items":[{"item_id":"A"'),
        (5, "add_to_cart", '{"timestamp":"2026-08-01T03:22:20+02:00","quantity_delta":0,"cart_action":"Added "}'),
        (6, "add_to_cart", '{"timestamp":"2026-08-01T03:22:20.5Z","price":"9.5","new_quantity":2.0}'),
        (7, "add_to_cart", '{"timestamp":"2026-08-01 03:22:20"}'),
        (8, "add_to_cart", '{"timestamp":"2026-13-45T99:00:00"}'),
        (9, "add_to_cart", '{"timestamp":"2026-08-01T03:22:20"}'),
        (10, "page_view", '{"user_id":"x"}'),
    ]
    raw = spark.createDataFrame(
        [(t, "c", n, "/gtm", "POST", "", None, d) for t, n, d in rows],
        "ingestion_time long, gtm_container_id string, event_name string, request_path string, "
        "request_method string, query_string string, visitor_region string, eventData string")
    views = [(r.user_id, r.ga_session_id, r.product_id) for r in X.decode_view_items(raw).orderBy("ingest_timestamp").collect()]
    assert views == [("u", "s", "A"), ("u", None, None), ("u", None, None), (None, None, None)]
    carts = X.decode_add_to_cart(raw).collect()
    ts = [None if r.source_timestamp is None else r.source_timestamp.isoformat() for r in carts]
    assert ts == ["2026-08-01T01:22:20", "2026-08-01T03:22:20.500000", None, None, "2026-08-01T03:22:20"]
    assert carts[1].price is None and carts[1].new_quantity is None and carts[0].cart_action == "Added "
