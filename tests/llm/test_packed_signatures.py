"""Signatures of similar documents travel packed, and lose no link on the way."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplake.llm import similar


def _texts():
    # Made-up documents: every third one is the one before it with a word changed.
    rng, texts = random.Random(5), []
    for i in range(300):
        words = texts[-1].split() if i % 3 == 2 else [f"w{rng.randrange(5000)}" for _ in range(120)]
        words[rng.randrange(120)] = "changed"
        texts.append(" ".join(words))
    return texts


def test_packed_signatures_take_little_room(spark):
    texts = sorted(set(_texts()))
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string").coalesce(1)
    size = similar._signed(docs, 5, 80).agg(F.sum(F.length("content"))).first()[0]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
    count = sum(len(similar.signatures(m, similar._bands(), 80)[0]) for _, _, m in similar._named_sets(batch, 5))
    # Copies are signed once, and a signature with its set takes 14 bytes.
    assert size == 14 * count


def test_links_survive_joining_in_steps(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string").repartition(3)
    groups = {r.doc_id: r.component_id for r in similar.similar_groups(docs, 5, 80).collect()}
    assert groups == {i: i - 1 if i % 3 == 2 else i for i in range(300)}
    content = np.zeros(6, similar.PACKED)
    content["low"], content["node"] = [1, 2, 1, 1, 2, 3], [10, 10, 20, 10, 30, 40]
    rows, firsts, kept = similar._joined(content)
    assert sorted(zip(content["node"][rows].tolist(), content["node"][firsts].tolist())) == [(20, 10), (30, 10)] and len(kept) == 3
