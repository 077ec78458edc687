"""Quality, raw-event and manual-chunk jobs against independent SQL; dedup laws."""

import os
import re

import pytest
from pyspark.sql import functions as F

from shoplake.plans import manuals as M
from shoplake.plans import quality as Q
from shoplake.plans import raw_events as R
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows

CASES = [
    (Q.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (Q.relationship_check, Q.RELATIONSHIP_CHECK_SQL),
    (Q.table_profile, Q.TABLE_PROFILE_SQL),
    (Q.document_status_counts, Q.DOCUMENT_STATUS_COUNTS_SQL),
    (R.event_name_counts, R.EVENT_NAME_COUNTS_SQL),
    (R.event_overview, R.EVENT_OVERVIEW_SQL),
    (R.landing_marker_check, R.LANDING_MARKER_CHECK_SQL),
    (M.manual_chunks, M.MANUAL_CHUNKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("job", [Q.relationship_check, Q.constraint_violations], ids=lambda job: job.__name__)
def test_key_checks_read_each_base_table_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == len(Q.TABLE_KEYS)


def test_key_counts_feed_several_checks(spark):
    table = spark.createDataFrame([("a", "x"), ("a", None), (None, "x")], "id string, other string")
    uses = [("t", "id", "first", "a"), ("t", "id", "second", "b"), ("t", "other", "second", "a")]
    per_key = Q._per_check_key(Q._tagged_tables({"t": Q.key_counts(table, ["id", "other"])}, uses))
    assert {(r.check, r.key): (r.n_a, r.n_b) for r in per_key.collect()} == {
        ("first", "a"): (2, None), ("first", None): (1, None),
        ("second", "a"): (None, 2), ("second", "x"): (2, None), ("second", None): (1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_laws(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = R.dedup_raw_events(spark, base)
    ids = out.select(F.from_json("eventData", "event_id string")["event_id"].alias("e")).where("e IS NOT NULL")
    assert ids.count() == ids.distinct().count()
    want = {r[0] for r in duck_rows(duck_for(base), R.DEDUP_EVENT_IDS_SQL)}
    assert {r.e for r in ids.collect()} == want
    raw = R.raw_events(spark, base)
    # Each kept row with an id carries the smallest ingestion time of its id.
    first = raw.select("ingestion_time", F.from_json("eventData", "event_id string")["event_id"].alias("e")) \
        .where("e IS NOT NULL").groupBy("e").agg(F.min("ingestion_time").alias("t"))
    kept = out.select("ingestion_time", F.from_json("eventData", "event_id string")["event_id"].alias("e")) \
        .where("e IS NOT NULL")
    assert kept.join(first, "e").where("ingestion_time <> t").count() == 0
    no_id = raw.where(F.from_json("eventData", "event_id string")["event_id"].isNull())
    assert out.count() == len(want) + no_id.distinct().count()


def test_word_counts(spark, sf_dir):
    got = {r.source_path: r.words for r in M.manual_word_counts(spark, sf_dir).collect()}
    import pyarrow.parquet as pq
    t = pq.read_table(os.path.join(sf_dir, "manuals.parquet")).to_pylist()
    for row in t:
        text = row["content"].decode("utf-8", errors="replace")
        words = [w for w in re.split(r"[ \t\n\r\f\v]+", text) if w]
        assert got[row["source_path"]] == len(words)


def test_word_count_edges(spark):
    from shoplake.functions.text import word_count
    df = spark.createDataFrame([("",), ("  a\tb\n\x0bc  ",), ("one",), (None,)], "t string")
    assert [r[0] for r in df.select(word_count(F.col("t"))).collect()] == [0, 3, 1, 0]


def test_chunk_edges(spark):
    # Made-up prepared documents: failed, invalid, numeric and text chunk ids.
    docs = [("p1", '{"document":{"contents":[{"chunk_id":3,"chunk_to_retrieve":"r","chunk_to_embed":"e"}]},'
                   '"error_status":null}'),
            ("p2", '{"document":{"contents":[]},"error_status":"FAILED"}'),
            ("p3", '{"document":{"contents":[{"chunk_id":"x7"}]}}'),
            ("p4", '{"document":')]
    df = spark.createDataFrame(docs, "source_path string, search_document string")
    import hashlib
    got = spark_rows(M.chunks_from_prepared(df))
    h1, h3 = (hashlib.sha256(p.encode()).hexdigest() for p in ("p1", "p3"))
    assert got == sorted([(f"{h1}-3", "r", "e", "p1"), (f"{h3}-x7", None, None, "p3")])
