"""The build job, the published chunk table and the document streams."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.operators.cdc import apply_diff
from shoplake.plans import build, datasheets, manuals, raw_events, specs
from shoplake.sources import read_table
from shoplake.sources.schemas import DATASHEETS
from shoplake.streaming import documents as SD
from tests.conftest import spark_rows


def test_build_and_targeted_refresh(spark, sf_dir, scratch_dir):
    first = build.build(spark, sf_dir, os.path.join(scratch_dir, "first"))
    assert set(first) == {"dim_product", "dim_customer", "fact_purchase", "fact_purchase_line", "event_view_item",
                          "event_add_to_cart", "idp_product_specs", "manual_chunks"}
    second = build.build(spark, sf_dir, os.path.join(scratch_dir, "second"), ["dim_product"])
    assert os.listdir(os.path.join(scratch_dir, "second")) == ["dim_product"]
    assert spark_rows(spark.read.parquet(second["dim_product"])) == spark_rows(spark.read.parquet(first["dim_product"]))
    with pytest.raises(Exception, match="already exists"):
        build.build(spark, sf_dir, os.path.join(scratch_dir, "first"), ["dim_product"])


def test_datasheet_discovery_stream(spark, sf_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "sheets")
    os.makedirs(folder)
    rows = pq.read_table(os.path.join(sf_dir, "datasheets.parquet")).to_pylist()
    half = len(rows) // 2
    out, ckpt = os.path.join(scratch_dir, "listing"), os.path.join(scratch_dir, "ckpt")
    for batch in (rows[:half], rows[half:]):
        for r in batch:
            with open(os.path.join(folder, os.path.basename(r["path"])), "wb") as fh:
                fh.write(r["content"])
        SD.run(SD.start_datasheet_discovery(spark, folder, out, ckpt))
    got = sorted((r.file_name, r.content_bytes) for r in spark.read.parquet(out).collect())
    want = sorted((r.file_name, r.content_bytes) for r in datasheets.datasheet_listing(spark, sf_dir).collect())
    assert got == want


def test_discovery_fails_on_empty_folder(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "none"))
    with pytest.raises(RuntimeError, match="no datasheet"):
        SD.start_datasheet_discovery(spark, os.path.join(scratch_dir, "none"), scratch_dir + "/o", scratch_dir + "/c")


def test_spec_stream_processes_each_document_once(spark, sf_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "ext")
    os.makedirs(landing)
    t = pq.read_table(os.path.join(sf_dir, "spec_extractions.parquet"))
    out, ckpt = os.path.join(scratch_dir, "specs"), os.path.join(scratch_dir, "ckpt")
    pq.write_table(t.slice(0, 6), os.path.join(landing, "a.parquet"))
    SD.run(SD.start_spec_extraction(spark, landing, out, ckpt, logic_version="1"))
    pq.write_table(t.slice(6), os.path.join(landing, "b.parquet"))
    SD.run(SD.start_spec_extraction(spark, landing, out, ckpt, logic_version="2"))
    table = spark.read.parquet(out)
    assert spark_rows(table.drop("logic_version")) == spark_rows(specs.product_specs(spark, sf_dir))
    assert {r.logic_version for r in table.collect()} == {"1", "2"}


def test_chunk_feed_and_copies(spark, sf_dir, scratch_dir):
    table, a, b = (os.path.join(scratch_dir, n) for n in ("chunks", "copy_a", "copy_b"))
    old = manuals.chunks_from_prepared(read_table(spark, sf_dir, "prepared_manuals_previous"))
    new = manuals.manual_chunks(spark, sf_dir)
    manuals.publish_chunks(old, table)
    manuals.clone_chunks(spark, table, [a, b])
    manuals.publish_chunks(new, table)
    manuals.publish_chunks(new, table)     # an equal version adds nothing
    assert spark_rows(manuals.published_chunks(spark, table)) == spark_rows(new)
    assert spark_rows(manuals.published_chunks(spark, a)) == spark_rows(old) == spark_rows(manuals.published_chunks(spark, b))
    changes = manuals.chunk_feed(spark, table).where("version > 1")
    assert changes.where("version > 2").count() == 0
    assert spark_rows(apply_diff(old, changes, ["chunk_id"])) == spark_rows(new)
    # A copy has a feed of its own, which a stream follows.
    manuals.publish_chunks(new, a)
    out = os.path.join(scratch_dir, "followed")
    SD.run(manuals.follow_chunks(spark, a).writeStream.format("parquet").option(
        "checkpointLocation", out + "-checkpoint").trigger(availableNow=True).start(out))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(manuals.chunk_feed(spark, a))
    assert manuals.chunk_feed(spark, b).agg({"version": "max"}).first()[0] == 1


def test_chunk_feed_of_changed_rows(spark, scratch_dir):
    # Made-up chunks: one stays, one changes, one goes and one comes.
    schema = "chunk_id string, chunk_to_retrieve string, chunk_to_embed string, source_path string"
    table = os.path.join(scratch_dir, "t")
    manuals.publish_chunks(spark.createDataFrame([("a", "x", None, "p"), ("b", "x", "x", "p"), ("c", "x", "x", "p")], schema), table)
    manuals.publish_chunks(spark.createDataFrame([("a", "x", None, "p"), ("b", "x", None, "p"), ("d", "y", "y", "p")], schema), table)
    got = sorted(tuple(r)[:5] for r in manuals.chunk_feed(spark, table).where("version = 2").select(
        "chunk_id", "change_type", "chunk_to_embed", "chunk_to_retrieve", "source_path").collect())
    assert got == [("b", "update_postimage", None, "x", "p"), ("b", "update_preimage", "x", "x", "p"),
                   ("c", "delete", "x", "x", "p"), ("d", "insert", "y", "y", "p")]


SHEETS = {
    # Made-up datasheets: two models, units on either side, a decimal comma, a range, bytes that are not text.
    "a.pdf": "Title\nModel: X 1 \nRated VOLTAGE: 18 V\nspeed 0-1500 rpm\nWeight 1,5 kg\nModel: Y\r\nMax. torque 60Nm\r\nSystem: corded \r\n".encode() + b"\xff",
    "b.pdf": b"no model here\nvoltage 12 V",
    "c.pdf": b"Model: Z\nvoltage high\nvoltage 12 Volt\nvoltage 10.8V\nvoltage 36 V\nChuck: 13 mm\nIdle speed: 900/min",
}


def test_extraction_is_compared_with_the_sheet(spark):
    # Made-up specifications: one model agrees, one has a wrong, a missing and an invented value, one is on each side only.
    schema = ("source_path string, model_name string, voltage_v double, max_torque_nm double, no_load_rpm int, "
              "chuck_capacity_mm double, weight_kg double, battery_platform string")
    extracted = [("a", " X 1", 18.0, None, None, None, None, "18V"), ("a", "Y", 12.0, 5.0, None, None, None, None), ("b", None, 1.0, *[None] * 5)]
    printed = [("a", "x 1", 18.0, None, None, None, None, "18V"), ("a", "y", 18.0, None, 900, None, None, None), ("c", "z", *[None] * 6)]
    got = datasheets.compared_specs(spark.createDataFrame(extracted * 2, schema), spark.createDataFrame(printed, schema))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [
        ("a", "x 1", True, True, [], [], []), ("a", "y", True, True, ["voltage_v"], ["no_load_rpm"], ["max_torque_nm"]),
        ("b", None, True, False, [], [], ["voltage_v"]), ("c", "z", False, True, [], [], [])]))


def test_datasheet_specs_parse_each_file_once(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "root")
    os.makedirs(landing)
    for n, (name, content) in enumerate(SHEETS.items()):
        pq.write_table(pa.table({"path": [name], "content": [content]}), os.path.join(landing, f"{n}.parquet"))
        files = spark.readStream.schema(DATASHEETS).parquet(landing)
        specs_table = SD.update_printed_specs(files, root)     # stops after each file, and starts again
    want = [("a.pdf", "X 1", 18.0, None, 1500, None, 1.5, None), ("a.pdf", "Y", None, 60.0, None, None, None, "corded"),
            ("c.pdf", "Z", 10.8, None, 900, 13.0, None, None)]
    assert sorted(tuple(r) for r in specs_table.collect()) == want
    assert spark.read.parquet(root + "/parsed").count() == len(SHEETS)
    again = SD.update_printed_specs(spark.readStream.schema(DATASHEETS).parquet(landing), root + "-again")
    assert sorted(tuple(r) for r in again.collect()) == want


def test_checkout_writes_consistent_tables(spark, sf_dir, scratch_dir):
    from datetime import datetime
    from shoplake.plans import shop
    paths = shop.checkout(spark, sf_dir, os.path.join(scratch_dir, "checkout"), datetime(2026, 11, 1, 12, 0))
    heads = spark.read.parquet(paths["purchase_headers"])
    lines = spark.read.parquet(paths["purchase_lines"])
    carts = spark.read.parquet(paths["carts"])
    items = spark.read.parquet(paths["cart_items"])
    assert heads.count() == shop.checkout_headers(spark, sf_dir).count()
    assert lines.count() == shop.checkout_lines(spark, sf_dir).count()
    assert lines.join(heads, "purchase_id", "left_anti").count() == 0
    from shoplake.functions.keys import canonical_uuid
    from pyspark.sql import functions as F
    done = carts.where(F.col("updated_at") == F.lit(datetime(2026, 11, 1, 12, 0)))
    assert done.where("status <> 'purchased'").count() == 0
    assert done.select(canonical_uuid("id").alias("cart_id")).join(heads, "cart_id", "left_anti").count() == 0
    from shoplake.sources import read_table
    assert items.count() == read_table(spark, sf_dir, "cart_items").count() - lines.count()


def test_deduplicated_events_never_overwrite(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dedup")
    raw_events.write_deduplicated(spark, sf_dir, out)
    with pytest.raises(Exception):
        raw_events.write_deduplicated(spark, sf_dir, out)
