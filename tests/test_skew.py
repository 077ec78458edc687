"""Jobs stay correct when one key holds a third of all rows."""

import os
import re
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.plans import analytics, funnel
from tests.conftest import assert_same_rows, duck_for

HOT_USER = "00000000-0000-4000-8000-000000000001"


@pytest.fixture(scope="module")
def skewed_dir(sf_dir):
    out = tempfile.mkdtemp(prefix="shoplake-skewed-")
    for name in os.listdir(sf_dir):
        shutil.copyfile(os.path.join(sf_dir, name), os.path.join(out, name))
    events = pq.read_table(os.path.join(sf_dir, "gtm_events.parquet")).to_pylist()
    for i, row in enumerate(events):
        if i % 3 == 0:
            row["eventData"] = re.sub(r'"user_id":"[^"]*"', f'"user_id":"{HOT_USER}"', row["eventData"])
    pq.write_table(pa.Table.from_pylist(events, schema=pq.read_schema(os.path.join(sf_dir, "gtm_events.parquet"))),
                   os.path.join(out, "gtm_events.parquet"))
    lines_path = os.path.join(sf_dir, "lb_purchase_lines_history.parquet")
    lines = pq.read_table(lines_path).to_pylist()
    hot = next(r["purchase_id"] for r in lines if r["purchase_id"] is not None)
    for i, row in enumerate(lines):
        if i % 3 == 0:
            row["purchase_id"] = hot
    pq.write_table(pa.Table.from_pylist(lines, schema=pq.read_schema(lines_path)),
                   os.path.join(out, "lb_purchase_lines_history.parquet"))
    return out


@pytest.mark.parametrize("job,sql", [
    (funnel.user_product_funnel, funnel.USER_PRODUCT_FUNNEL_SQL),
    (funnel.high_intent_leads, funnel.HIGH_INTENT_LEADS_SQL),
    (funnel.funnel_stages, funnel.FUNNEL_STAGES_SQL),
    (analytics.cross_sell, analytics.CROSS_SELL_SQL),
    (analytics.product_performance, analytics.PRODUCT_PERFORMANCE_SQL),
    (analytics.order_kpis, analytics.ORDER_KPIS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys(spark, skewed_dir, job, sql):
    assert_same_rows(job(spark, skewed_dir), duck_for(skewed_dir), sql)


def test_hot_basket_salted(spark, skewed_dir):
    con = duck_for(skewed_dir)
    assert_same_rows(analytics.cross_sell(spark, skewed_dir, slice_size=2), con, analytics.CROSS_SELL_SQL)
