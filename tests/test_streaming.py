"""Streaming forms equal the batch forms, across stops, restarts and arrival order."""

import os

import pyarrow.parquet as pq
import pytest

from shoplake.operators.cdc import current_state
from shoplake.plans import decode, star
from shoplake.sources import read_table
from shoplake.sources.schemas import LB_PRODUCTS_HISTORY, LB_PURCHASE_LINES_HISTORY
from shoplake.streaming import cdc as SC
from shoplake.streaming import events as SE
from tests.conftest import spark_rows


def _land(table, folder, parts, order=None):
    """Split a table into parquet files dropped into ``folder`` in ``parts`` rounds."""
    rows = table.num_rows
    idx = list(range(rows)) if order is None else order
    size = (rows + parts - 1) // parts
    chunks = [idx[i:i + size] for i in range(0, rows, size)]
    return [(i, table.take(c)) for i, c in enumerate(chunks)]


@pytest.mark.parametrize("table,batch_fn", [("event_view_item", decode.event_view_item),
                                            ("event_add_to_cart", decode.event_add_to_cart)])
def test_decode_stream_restarts(spark, sf_dir, scratch_dir, table, batch_fn):
    raw = pq.read_table(os.path.join(sf_dir, "gtm_events.parquet"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    pieces = _land(raw, landing, 3)
    for i, piece in pieces:
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        SE.run_decode(spark, table, landing, out, ckpt)   # stop after each arrival, restart next time
    SE.run_decode(spark, table, landing, out, ckpt)       # a rerun with nothing new adds nothing
    assert spark_rows(spark.read.parquet(out)) == spark_rows(batch_fn(spark, sf_dir))
    refreshed = SE.full_refresh(spark, table, landing, os.path.join(scratch_dir, "refresh"), 2)
    assert spark_rows(spark.read.parquet(refreshed)) == spark_rows(batch_fn(spark, sf_dir))


@pytest.mark.parametrize("log,schema,project", [
    ("lb_products_history", LB_PRODUCTS_HISTORY, star.project_dim_product),
    ("lb_purchase_lines_history", LB_PURCHASE_LINES_HISTORY, star.project_fact_purchase_line),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cdc_stream_any_order(spark, scratch_dir, log, schema, project, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    changes = pq.read_table(os.path.join(base, f"{log}.parquet"))
    n = changes.num_rows
    reversed_order = list(range(n - 1, -1, -1))
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    for i, piece in _land(changes, landing, 4, reversed_order):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        SC.run_cdc(spark, landing, schema, table, ckpt)
    got = SC.read_current(spark, table, project)
    want = project(current_state(read_table(spark, base, log)))
    assert spark_rows(got) == spark_rows(want)


def test_cdc_stream_again_and_compacted(spark, sf_dir, scratch_dir):
    log = os.path.join(sf_dir, "lb_products_history.parquet")
    landing, table, small = (os.path.join(scratch_dir, x) for x in ("landing", "table", "small"))
    os.makedirs(landing)
    pq.write_table(pq.read_table(log), os.path.join(landing, "a.parquet"))
    for checkpoint in ("one", "two"):      # a lost checkpoint delivers every change again
        SC.run_cdc(spark, landing, LB_PRODUCTS_HISTORY, table, os.path.join(scratch_dir, checkpoint))
    want = spark_rows(star.dim_product(spark, sf_dir))
    assert spark_rows(SC.read_current(spark, table, star.project_dim_product)) == want
    SC.compact(spark, table, small)
    assert spark.read.parquet(small).count() < spark.read.parquet(table).count()
    pq.write_table(pq.read_table(log).slice(0, 5), os.path.join(landing, "b.parquet"))     # late, older rows
    SC.run_cdc(spark, landing, LB_PRODUCTS_HISTORY, small, os.path.join(scratch_dir, "two"))
    assert spark_rows(SC.read_current(spark, small, star.project_dim_product)) == want


def test_stream_dedup_matches_batch_ids(spark, sf_dir, scratch_dir):
    from pyspark.sql import functions as F
    from shoplake.plans.raw_events import dedup_raw_events
    raw = pq.read_table(os.path.join(sf_dir, "gtm_events.parquet"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for i, piece in _land(raw, landing, 2):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        q = SE.start_landing(spark, landing, out, ckpt)
        q.awaitTermination()
    got = SE.read_deduplicated(spark, out)
    ids = got.select(F.from_json("eventData", "event_id string")["event_id"].alias("e")).where("e IS NOT NULL")
    assert ids.count() == ids.distinct().count()
    want = dedup_raw_events(spark, sf_dir)
    want_ids = want.select(F.from_json("eventData", "event_id string")["event_id"].alias("e")).where("e IS NOT NULL")
    assert {r.e for r in ids.collect()} == {r.e for r in want_ids.collect()}
    assert got.count() == want.count()


def test_continuous_decode(spark, sf_dir, scratch_dir):
    raw = pq.read_table(os.path.join(sf_dir, "gtm_events.parquet"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    pieces = _land(raw, landing, 2)
    pq.write_table(pieces[0][1], os.path.join(landing, "part-0.parquet"))
    q = SE.start_decode(spark, "event_add_to_cart", landing, out, ckpt, available_now=False,
                        processing_time="1 second")
    try:
        q.processAllAvailable()
        pq.write_table(pieces[1][1], os.path.join(landing, "part-1.parquet"))
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(decode.event_add_to_cart(spark, sf_dir))
