"""Change-log and shop-state jobs against independent SQL; CDC laws."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators import cdc
from shoplake.plans import changes as C
from shoplake.plans import shop as H
from shoplake.sources import read_table
from tests.conftest import assert_same_rows, duck_for, spark_rows

CASES = [
    (C.cdc_dim_product, C.CDC_DIM_PRODUCT_SQL),
    (C.cdc_dim_customer, C.CDC_DIM_CUSTOMER_SQL),
    (C.cdc_fact_purchase, C.CDC_FACT_PURCHASE_SQL),
    (C.cdc_fact_purchase_line, C.CDC_FACT_PURCHASE_LINE_SQL),
    (C.snapshot_diff_products, C.SNAPSHOT_DIFF_PRODUCTS_SQL),
    (C.change_log_health, C.CHANGE_LOG_HEALTH_SQL),
    (C.canonical_keys, C.CANONICAL_KEYS_SQL),
    (C.cascade_delete_plan, C.CASCADE_DELETE_PLAN_SQL),
    (C.deletable_accounts, C.DELETABLE_ACCOUNTS_SQL),
    (H.active_carts, H.ACTIVE_CARTS_SQL),
    (H.cart_contents, H.CART_CONTENTS_SQL),
    (H.cart_totals, H.CART_TOTALS_SQL),
    (H.checkout_headers, H.CHECKOUT_HEADERS_SQL),
    (H.checkout_lines, H.CHECKOUT_LINES_SQL),
    (H.email_parts, H.EMAIL_PARTS_SQL),
    (H.catalog_search, H.CATALOG_SEARCH_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


def test_order_history_flattened(spark, sf_dir):
    nested = H.order_history(spark, sf_dir)
    flat = nested.select("purchase_id", "customer_id", "account_name", "account_email", "created_at",
                         "total_eur", F.explode_outer("lines").alias("l")).select(
        "purchase_id", "customer_id", "account_name", "account_email", "created_at", "total_eur",
        "l.purchase_line_id", "l.product_id", "l.name_snapshot", "l.unit_price_eur", "l.quantity",
        "l.line_total_eur")
    assert_same_rows(flat, duck_for(sf_dir), H.ORDER_HISTORY_FLAT_SQL)
    for row in nested.collect():
        ids = [x.purchase_line_id for x in row.lines]
        assert ids == sorted(ids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collapse_forms_agree(spark, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for log in ("lb_products_history", "lb_purchase_lines_history", "lb_accounts_history"):
        changes = read_table(spark, base, log)
        assert spark_rows(cdc.current_state(changes)) == spark_rows(cdc.current_state_by_window(changes))
        shuffled = changes.orderBy(F.rand(7))
        assert spark_rows(cdc.current_state(shuffled)) == spark_rows(cdc.current_state(changes))


def test_snapshot_diff_round_trip(spark, sf_dir):
    changes = read_table(spark, sf_dir, "lb_products_history")
    seqs = sorted(r[0] for r in changes.select("_sort_by").where("_sort_by IS NOT NULL").distinct().collect())
    for s1, s2 in [(seqs[0], seqs[-1]), (seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]), (seqs[-1], seqs[-1])]:
        old = cdc.state_at(changes, s1).select("id", "name", "description", "price_eur")
        new = cdc.state_at(changes, s2).select("id", "name", "description", "price_eur")
        diff = cdc.snapshot_diff(old, new, ["id"], ["name", "description", "price_eur"])
        assert spark_rows(cdc.apply_diff(old, diff, ["id"])) == spark_rows(new)


def test_tombstone_survives_late_rows(spark):
    # Made-up change rows: delete arrives first, older insert and update later.
    rows = [(b"\x00" * 16, "x", "delete", 5), (b"\x00" * 16, "x", "insert", 1),
            (b"\x00" * 16, "y", "update_postimage", 3), (b"\x01" * 16, "a", "insert", 1),
            (b"\x01" * 16, "a", "delete", 2), (b"\x01" * 16, "b", "insert", 4),
            (None, "n", "insert", 9), (b"\x02" * 16, "z", "insert", None),
            (b"\x03" * 16, "p", "update_preimage", 8), (b"\x03" * 16, "q", "update_postimage", 7)]
    df = spark.createDataFrame(rows, "id binary, name string, _pg_change_type string, _sort_by long")
    got = {bytes(r.id): r.name for r in cdc.current_state(df).collect()}
    assert got == {b"\x01" * 16: "b", b"\x03" * 16: "q"}


def test_readiness(spark, sf_dir, scratch_dir):
    assert all(r.ready for r in C.table_readiness(spark, sf_dir).collect())
    missing = C.table_readiness(spark, scratch_dir).collect()
    assert not any(r.ready for r in missing)
    with pytest.raises(TimeoutError, match="lb_products_history"):
        C.wait_until_ready(spark, scratch_dir, poll_seconds=0.01, timeout_seconds=0.05)
