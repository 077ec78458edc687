"""Search jobs: BM25 against a brute-force scorer, routing against SQL, vector laws."""

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplake.plans import search as S
from shoplake.plans.dashboard import revenue_by_product
from shoplake.plans.manuals import chunks_from_prepared, manual_chunks
from shoplake.session import materialise
from shoplake.sources import read_table
from tests.conftest import assert_frames_close, assert_same_rows, duck_for

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def _tokens(text):
    return TOKEN.findall((text or "").lower())


def test_bm25_brute_force(spark, sf_dir):
    chunks = [(r.chunk_id, r.chunk_to_embed, r.source_path) for r in manual_chunks(spark, sf_dir).collect()]
    questions = pq.read_table(os.path.join(sf_dir, "questions.parquet")).to_pylist()
    docs = {cid: Counter(_tokens(t)) for cid, t, _ in chunks}
    n = len(docs)
    avgdl = sum(sum(c.values()) for c in docs.values()) / n
    df = Counter(t for c in docs.values() for t in c)
    want = []
    for q in questions:
        qt = set(_tokens(q["text"]))
        scored = []
        for cid, c in docs.items():
            dl = sum(c.values())
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 /
                    (c[t] + 1.2 * (0.25 + 0.75 * dl / avgdl)) for t in qt if c[t])
            if s > 0:
                scored.append((-s, cid))
        for rank, (s, cid) in enumerate(sorted(scored)[:5], 1):
            want.append((q["question_id"], cid, round(-s, 6), rank))
    got = [(r.question_id, r.chunk_id, round(r.score, 6), r.rank) for r in S.bm25_manual_search(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want)


def test_route_matches_sql(spark, sf_dir):
    assert_same_rows(S.route_questions(spark, sf_dir), duck_for(sf_dir), S.ROUTE_QUESTIONS_SQL)


def test_route_edges(spark):
    # Made-up questions.
    q = spark.createDataFrame([(1, "Top 5 by REVENUE"), (2, "how to repair?"), (3, ""), (4, None),
                               (5, "sales-how"), (6, "topsoil")], "question_id long, text string")
    got = {r.question_id: (r.analytics, r.manuals) for r in S.route(q).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (False, True), 4: (False, True),
                   5: (True, True), 6: (False, True)}


def test_embeddings_unit_and_deterministic(spark, sf_dir):
    a = S.embed_manual_chunks(spark, sf_dir)
    rows = a.collect()
    assert rows and all(abs(sum(x * x for x in r.vec) - 1) < 1e-4 for r in rows)
    b = {r.chunk_id: r.vec for r in S.embed_manual_chunks(spark, sf_dir).collect()}
    assert all(b[r.chunk_id] == r.vec for r in rows)


def test_vector_search_exact(spark, sf_dir):
    import numpy as np
    chunks = manual_chunks(spark, sf_dir)
    qs = read_table(spark, sf_dir, "questions")
    got = {}
    for r in S.vector_search(chunks, qs).collect():
        got.setdefault(r.question_id, []).append(round(r.score, 6))
    idf, unseen = S.corpus_idf(chunks)
    cv = [np.asarray(r.vec, dtype=np.float64)
          for r in S.embed_chunks(chunks).collect()]
    qv = {r.question_id: np.asarray(r.vec, dtype=np.float64)
          for r in S.hashed_vectors(qs, "question_id", "text", idf=idf, idf_unseen=unseen).collect()}
    assert set(got) == set(qv)
    for q, v in qv.items():
        sims = sorted((float(np.dot(v, c) / np.linalg.norm(v) / np.linalg.norm(c)) for c in cv), reverse=True)
        assert sorted(got[q], reverse=True) == pytest.approx(sims[:5], abs=1e-5)


def test_hybrid_weights(spark, sf_dir):
    chunks = manual_chunks(spark, sf_dir)
    qs = read_table(spark, sf_dir, "questions")
    pure_kw = S.hybrid_search(chunks, qs, keyword_weight=1.0)
    bm = S.bm25_search(chunks, qs)
    # With all weight on keywords the top chunk of each question is BM25's top chunk.
    kw_top = {r.question_id: r.chunk_id for r in pure_kw.where("rank = 1").collect()}
    bm_top = {r.question_id: r.chunk_id for r in bm.where("rank = 1").collect()}
    assert {q: c for q, c in kw_top.items() if q in bm_top} == bm_top
    h = S.hybrid_search_manuals(spark, sf_dir)
    assert h.groupBy("question_id").count().where("count > 5").count() == 0


def test_index_sync_equals_a_rebuild(spark, sf_dir):
    old = chunks_from_prepared(read_table(spark, sf_dir, "prepared_manuals_previous"))
    new = manual_chunks(spark, sf_dir)
    synced = materialise(S.sync_index(S.index_chunks(old), new))
    assert_frames_close(synced.drop("embedded_now"), S.index_chunks(new))
    before = {r.chunk_id: r.chunk_to_embed for r in old.collect()}
    for r in synced.collect():
        assert r.embedded_now == (r.chunk_id not in before or before[r.chunk_id] != r.chunk_to_embed)
    assert S.sync_index(synced.drop("embedded_now"), new).where("embedded_now").count() == 0


def test_index_keeps_the_vector_of_an_equal_text(spark):
    # Made-up chunks; the stored vector is a mark that no text has.
    index = spark.createDataFrame([("a", "old", "same", "p", [7.0]), ("b", "x", None, "p", None), ("c", "x", "x", "p", [7.0])],
                                  "chunk_id string, chunk_to_retrieve string, chunk_to_embed string, source_path string, embedding array<float>")
    chunks = index.drop("embedding").where("chunk_id <> 'c'").replace("old", "new")
    got = {r.chunk_id: (r.chunk_to_retrieve, r.embedding, r.embedded_now) for r in S.sync_index(index, chunks).collect()}
    assert got == {"a": ("new", [7.0], False), "b": ("x", None, False)}


def test_knowledge_source_plan(spark):
    desired = spark.createDataFrame([("/a/",), ("/b/",)], "path string")
    registered = spark.createDataFrame([("1", "/b/"), ("2", "/b/"), ("3", "/b"), ("4", None), ("5", "/B/")], "source_id string, path string")
    plan = S.knowledge_source_plan(desired, registered)
    assert {tuple(r) for r in plan.collect()} == {(None, "/a/", "create"), ("1", "/b/", "keep"), ("2", "/b/", "keep"),
                                                  ("3", "/b", "delete"), ("5", "/B/", "delete")}
    done = []
    S.carry_out_source_plan(plan, *[lambda x, step=step: done.append((step, x)) for step in ("create", "index", "delete")])
    assert done == [("create", "/a/"), ("index", "/a/"), ("index", "/b/"), ("delete", "3"), ("delete", "5")] or \
        done == [("create", "/a/"), ("index", "/a/"), ("index", "/b/"), ("delete", "5"), ("delete", "3")]


def test_hybrid_brute_force(spark, sf_dir):
    import numpy as np
    chunks = manual_chunks(spark, sf_dir)
    qs = read_table(spark, sf_dir, "questions")
    idf, unseen = S.corpus_idf(chunks)
    cv = {r.chunk_id: np.asarray(r.vec, dtype=np.float64)
          for r in S.embed_chunks(chunks).collect()}
    qv = {r.question_id: np.asarray(r.vec, dtype=np.float64)
          for r in S.hashed_vectors(qs, "question_id", "text", idf=idf, idf_unseen=unseen).collect()}
    bm = {}
    for r in S.bm25_scores(chunks, qs).where("score > 0").collect():
        bm.setdefault(r.question_id, {})[r.chunk_id] = r.score
    got = {}
    for r in S.hybrid_search(chunks, qs).collect():
        got.setdefault(r.question_id, []).append(r.score)
    assert set(got) == set(qv)
    for q, v in qv.items():
        kw = bm.get(q, {})
        best = max(kw.values()) if kw else None
        fused = sorted((0.5 * float(v @ c / np.linalg.norm(v) / np.linalg.norm(c))
                        + (0.5 * kw[cid] / best if cid in kw else 0.0)) for cid, c in cv.items())[::-1]
        assert sorted(got[q], reverse=True) == pytest.approx(fused[:5], abs=1e-5)
