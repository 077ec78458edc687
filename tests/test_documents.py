"""Datasheet and manual preparation jobs: listing, parsing, extraction, chunking."""

import os
import re

import pytest
from pyspark.sql import functions as F

from shoplake.plans import datasheets as D
from shoplake.plans import manuals as M
from shoplake.plans import specs as S
from shoplake.sources import read_table
from tests.conftest import assert_same_rows, duck_for


def test_listing_matches_sql(spark, sf_dir):
    assert_same_rows(D.datasheet_listing(spark, sf_dir), duck_for(sf_dir), D.DATASHEET_LISTING_SQL)


def test_listing_fails_without_files(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "datasheets.parquet")
    read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "datasheets").limit(0).write.parquet(empty)
    with pytest.raises(RuntimeError, match="no datasheet"):
        D.datasheet_listing(spark, scratch_dir)


def test_parse_elements(spark, sf_dir):
    el = D.parse_datasheets(spark, sf_dir)
    assert el.where("parser_version <> '1.0'").count() == 0
    assert el.where("kind = 'title'").count() == read_table(spark, sf_dir, "datasheets").count()
    assert el.where("kind = 'model'").where(~F.col("text").startswith("Model:")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_extraction_agrees_with_service(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ours = {(r.source_path, r.model_name.strip().lower()): r
            for r in D.extract_specs_from_datasheets(spark, base).collect() if r.model_name}
    service = {(r.source_path, r.model_name.strip().lower()): r
               for r in S.product_specs(spark, base).collect() if r.model_name}
    common = set(ours) & set(service)
    assert len(common) >= 0.9 * len(service)
    agree = total = 0
    for k in common:
        for f in ("voltage_v", "max_torque_nm", "no_load_rpm", "chuck_capacity_mm", "weight_kg", "battery_platform"):
            want = getattr(service[k], f)
            if want is not None:
                total += 1
                agree += getattr(ours[k], f) == want
    assert agree / total >= 0.95


def test_extraction_edge_sheets(spark):
    # Made-up datasheet texts: two models, none, decimal commas, trailing junk bytes.
    files = [
        ("/d/a.pdf", "Drill — technical data\nModel: AB 18V-1\nRated voltage: 18 V\nWeight: 1,5 kg\n"
                     "Model: AB 12V-2\nVoltage: 12V\nNo-load speed: 0-1500 rpm\nSystem: 12V\n".encode() + b"\xff\xfe"),
        ("/d/b.pdf", b"Saw \xe2\x80\x94 technical data\nno model here\nWeight: 2 kg\n"),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    got = sorted(tuple(r) for r in D.extract_from_elements(D.parse_files(df)).collect())
    assert got == [("/d/a.pdf", "AB 12V-2", 12.0, None, 1500, None, None, "12V"),
                   ("/d/a.pdf", "AB 18V-1", 18.0, None, None, None, 1.5, None)]


def test_prepared_manuals_round_trip(spark, sf_dir):
    manuals = read_table(spark, sf_dir, "manuals")
    prepared = M.prepare_documents(manuals)
    chunks = M.chunks_from_prepared(prepared)
    assert chunks.count() > 0
    assert chunks.select("chunk_id").distinct().count() == chunks.count()
    # Windows minus their overlaps give back every word of every section body.
    rows = M.section_chunks(manuals).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault((r.source_path, r.section), []).append((r.window, r.words))
    raw = {r.source_path: r.content for r in manuals.collect()}
    for path, content in raw.items():
        text = content.decode("utf-8", errors="replace")
        blocks = re.split(r"\n\s*\n", re.sub(r"^[^\n]*[�\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", "", text))
        for i, block in enumerate(blocks):
            lines = block.strip().split("\n")
            body = [w for w in re.split(r"\s+", " ".join(lines[2:])) if w]
            wins = sorted(by_section.get((path, i), []))
            rebuilt = []
            for w, words in wins:
                rebuilt.extend(words if w == 0 else words[M.CHUNK_OVERLAP:])
            assert rebuilt == body, (path, i)


def test_prepare_marks_empty_documents(spark):
    # Made-up manual files: one empty, one with a single section.
    files = [("/m/empty.pdf", b""), ("/m/one.pdf", b"Safety\nXY 1\nalpha beta gamma\n")]
    df = spark.createDataFrame(files, "source_path string, content binary")
    prepared = {r.source_path: r.search_document for r in M.prepare_documents(df).collect()}
    assert '"error_status":"EMPTY_DOCUMENT"' in prepared["/m/empty.pdf"]
    chunks = M.chunks_from_prepared(M.prepare_documents(df)).collect()
    assert [(c.chunk_to_retrieve, c.chunk_to_embed) for c in chunks] == [
        ("Safety\nXY 1\nalpha beta gamma", "XY 1 manual\nSafety\nXY 1\nalpha beta gamma")]


def test_mocked_sales_parameter(spark):
    assert M.mocked_monthly_sales(spark, 3).count() == 3
    assert M.mocked_monthly_sales(spark, 12).count() == 12
