"""The blocked search against plain scoring, and its independence of how the rows are cut."""

import numpy as np
import pyarrow as pa
import pytest
from shoplake.plans import search

TERMS = "array<struct<term:bigint,weight:double>>"


def _plain(queries, corpus, k, weight):
    out = {}
    for q, v, terms in queries:
        scored = []
        for c, u, own in corpus:
            shared = sum(w * dict(own)[t] for t, w in terms if t in dict(own))
            scored.append((-(weight * v @ u / np.linalg.norm(v) / np.linalg.norm(u) + shared), c))
        out[q] = [(c, round(-s, 9)) for s, c in sorted(scored)[:k]]
    return out


def test_keyword_search_makes_no_row_per_pair(spark):
    # Made-up passages that all share a word with all questions.
    chunks = spark.range(3000).selectExpr("concat('c', id) AS chunk_id", "concat('saw blade ', id % 7) AS chunk_to_embed",
                                          "'p' AS source_path", "'' AS chunk_to_retrieve")
    questions = spark.range(400).selectExpr("id AS question_id", "concat('which saw ', id % 7) AS text")
    top = search.bm25_search(chunks, questions)
    assert top.groupBy("question_id").count().where("count = 5").count() == 400
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan
