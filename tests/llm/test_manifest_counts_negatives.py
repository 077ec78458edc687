"""Manifests, prefix token counts and hard negatives against plain versions, on small rows with odd values."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives, manifest, prefix_counts
from shoplake.llm.scratch import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digests int, index string, received_text string"
MODEL = prefix_counts.vocabulary("piece_bpe_32k.model")
COUNTER = prefix_counts.PrefixCounter(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def joined(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(levels, at, fanout):
    """The digests left and right of a node at each level."""
    steps = []
    for level in levels[:-1]:
        first = at // fanout * fanout
        steps.append((level[first:at], level[at + 1:first + fanout]))
        at //= fanout
    return steps


def grown(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_plain_trees(spark, fanout):
    # Made-up rows: a large source, single ones, a null one, repeated rows and ids, nulls, long text; odd column names.
    rows = [(i, f"Text {i}", "en", "big", 6) for i in range(40)] + [(7, "other", None, "big", None)] * 2
    rows += [(100, None, None, None, None), (101, "é" * 70_000, "de", None, 1), (None, "", "", "é", 0), (102, "A", "en", "z", 1)]
    changed = {3, 101}
    received = lambda r: r[1].lower() + "!" if r[0] in changed else r[1]
    df = spark.createDataFrame([(*r, 1, "x", received(r)) for r in rows], DOCS).repartition(5)
    trees = defaultdict(list)
    for i, text, lang, source, n in rows:
        trees[source].append((i is not None, i, leaf((i, source, lang, n, text)), leaf((i, source, lang, n, received((i, text))))))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: grown([r[2] for r in sorted(trees[s])], fanout) for s in sources}
    top = grown([built[s][-1][0] for s in sources], fanout)
    want = []
    for place, s in enumerate(sources):
        for at, (_, i, own, folded) in enumerate(sorted(trees[s])):
            steps = climbed(built[s], at, fanout) + climbed(top, place, fanout)
            for left, right in steps:
                folded = joined(*left, folded, *right)
            want.append((str(i), own, built[s][-1][0], top[-1][0], joined(*[d for a, b in steps for d in a + b]), folded, i not in changed))
    got = [(str(r[0]), *r[1:]) for r in manifest.manifest(df, {"text": "received_text"}, fanout).collect()]
    assert sorted(got) == sorted(want)


def test_manifest_of_few_rows(spark):
    df = spark.createDataFrame([(1, "a", "en", "s", 1, 1, "", "")], DOCS)
    row = manifest.manifest(df).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == joined()
    assert manifest.manifest(df.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t\r▁abehinrstTHE019.,;()_²éß漢🙂\x00 "), max_size=60) | st.text(max_size=40))
def test_every_prefix_has_the_librarys_count(text):
    text = text.encode("utf-8", "ignore").decode()
    counts = np.append(0, np.cumsum(COUNTER.steps(text), dtype=int))
    assert counts.tolist() == [len(LIBRARY.encode(text[:i])) for i in range(len(text) + 1)]


def test_stored_counts_answer_cuts_and_budgets(spark):
    # Made-up texts: null, empty, a very long one without spaces, special strings, a repeated row.
    texts = [None, "", "The drill <s> turns </s>\n  slowly.", "ab" * 600_000, "x " * 3000, "The drill <s> turns </s>\n  slowly."]
    df = spark.createDataFrame([(i % 5, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0)], "doc_id long, text string, steps int")
    path = new_folder(spark, "counts")
    prefix_counts.write_prefix_counts(df, path, MODEL)
    stored = spark.read.parquet(path)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in stored.collect())
    assert got == sorted((str(r.doc_id), len((r.text or "").encode()), len(LIBRARY.encode(r.text or ""))) for r in df.collect())
    text = texts[2]
    asked = stored.where("doc_id = 2").crossJoin(spark.range(-1, len(text) + 3).withColumnRenamed("id", "n"))
    for r in asked.select("n", prefix_counts.tokens_before("n").alias("t"), prefix_counts.characters_within("n").alias("c")).collect():
        counts = [len(LIBRARY.encode(text[:i])) for i in range(len(text) + 1)]
        assert r.t == counts[max(0, min(r.n, len(text)))]
        assert r.c == max(i for i, c in enumerate(counts) if c <= max(r.n, 0))
    assert prefix_counts.prefix_counts(df.limit(0), MODEL).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, block string"


def mined(rows, anchors, positives=5, negatives=5):
    """Hard negatives by scoring every pair in whole numbers."""
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    score = lambda a, b: sum(int(np.floor(np.float32(x) * 256.0)) * int(np.floor(np.float32(y) * 256.0)) for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in filter(anchors, usable):
        scored = sorted((-score(a, b), b) for b in usable if b != a)
        for p, positive in [s for s in scored if usable[s[1]][0] == usable[a][0]][:positives]:
            fits = [(n, b) for n, b in scored if usable[b][0] != usable[a][0] and -80 * p <= -100 * n <= -100 * p]
            out += [(a, positive, rank, b, -p, -n) for rank, (n, b) in enumerate(fits[:negatives], 1)]
    return out


@pytest.mark.parametrize("spread", [0.0, 0.3, 3.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    # Made-up vectors around a few centres, with many copies, zeros, nulls, bad components, short ones and repeated ids.
    rng = np.random.default_rng(int(spread * 10))
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + spread * rng.normal(size=8)).round(2).tolist(), int(i % 3), "x") for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2, "") for i in range(60)]
    rows += [(2000, None, 1, ""), (2001, [1.0, None], 1, ""), (2002, [float("nan")] * 8, 1, ""), (2003, [float("inf")] * 8, 1, ""),
             (2010, [0.0] * 8, 1, ""), (2020, [1.0, 2.0], 1, ""), (2030, rows[1][1], None, ""), (None, rows[1][1], 1, ""), (0, rows[5][1], 2, "")]
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(mined(rows, lambda i: i % 10 == 0))


def test_hard_negatives_skip_leaves_and_empty_tables(spark):
    # Made-up rows in two tight groups far from each other: an anchor is only scored against its own side.
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * np.concatenate([np.eye(8)[[g]] + 0.01 * rng.normal(size=(1000, 8)) for g in (0, 1)]))
    norms, to = np.linalg.norm(vectors, axis=1), np.eye(8)
    turned = hard_negatives.angles(vectors, norms, to)
    block = hard_negatives.Block(np.arange(2000), np.arange(2000) % 2, vectors, norms, turned)
    one = slice(0, 1)
    low, high = np.array([50_000]), np.array([80_000])
    *_, opened = block.best(np.array([0]), np.array([0]), vectors[one], norms[one], turned[one], low, high, 5, False)
    assert 0 < opened <= 1 + 1000 // hard_negatives.LEAF + 1
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_beyond_double_precision_are_exact():
    a, b = np.array([[2.0 ** 40, 1.0]]), np.array([[2.0 ** 20, 1.0], [2.0 ** 40, 0.0]])
    assert hard_negatives.scores(a, b, 2.0 ** 80).tolist() == [[2 ** 60 + 1, 2 ** 63 - 1]]
