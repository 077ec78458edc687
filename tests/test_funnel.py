"""Funnel and cart jobs against independent SQL, plus the approximate-count bound."""

import pytest

from shoplake.plans import funnel as U
from tests.conftest import assert_same_rows, duck_for, duck_rows

CASES = [
    (U.funnel_stages, U.FUNNEL_STAGES_SQL),
    (U.user_product_funnel, U.USER_PRODUCT_FUNNEL_SQL),
    (U.high_intent_leads, U.HIGH_INTENT_LEADS_SQL),
    (U.cart_attribution, U.CART_ATTRIBUTION_SQL),
    (U.conversion_by_product, U.CONVERSION_BY_PRODUCT_SQL),
    (U.conversion_by_category, U.CONVERSION_BY_CATEGORY_SQL),
    (U.abandonment_rate, U.ABANDONMENT_RATE_SQL),
    (U.abandoned_carts, U.ABANDONED_CARTS_SQL),
    (U.abandoned_carts_not_in, U.ABANDONED_CARTS_NOT_IN_SQL),
    (U.cart_actions_normalised, U.CART_ACTIONS_NORMALISED_SQL),
    (U.cart_action_from_delta, U.CART_ACTION_FROM_DELTA_SQL),
    (U.cart_state, U.CART_STATE_SQL),
    (U.daily_funnel, U.DAILY_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_funnel_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("log_entries,error", [(15, 0), (9, 0.12)])
def test_distinct_sessions_within_bound(spark, sf_dir, log_entries, error):
    exact = dict(duck_rows(duck_for(sf_dir), U.DISTINCT_SESSIONS_EXACT_SQL))
    got = {r.product_id: r.sessions_approx
           for r in U.distinct_sessions_approx(spark, sf_dir, log_entries=log_entries).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (error * n if n > 1 << log_entries else 0)


def test_daily_funnel_totals(spark, sf_dir):
    from shoplake.plans import dashboard
    rows = U.daily_funnel(spark, sf_dir).collect()
    assert sum(r.views for r in rows) == dashboard.total_views(spark, sf_dir).first()[0]
    assert sum(r.purchases for r in rows) == U.funnel_stages(spark, sf_dir).where("stage = 'purchase'").first().records
