"""Corpus operators against plain versions, on small rows with odd values."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (fingerprints, mixing, neighbours, packing, quality, repeats, sharding, similar, token_store,
                          toxicity)
from shoplake.llm.components import components
from shoplake.llm.encoder import definition
from shoplake.llm.scratch import new_folder
from shoplake.llm.shingles import _distinct, shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int"
WORDS = "the saw cuts old oak and a drill turns in wet stone while rain falls on grey roofs".split()


def rows():
    """Made-up documents: nulls, blanks, copies, near copies, shared passages, repeated rows, a long text."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))
    base, passage = text(120), text(60)
    near = base.split()
    near[60] = "other"
    texts = [None, "", "  \n ", "é", "one two", base, base, " ".join(near), text(40) + " " + passage + " " + text(30),
             text(50) + "\n" + passage, "aa " * 300, text(4000), "a\t b\n\n c  d", text(80), text(3)]
    out = [(i, t, ("en", "de", None)[i % 3], None if i % 4 == 0 else "s", None, 7) for i, t in enumerate(texts)]
    return out + [(5, base, "en", "s", None, 7), (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(name, text, end):
    return Tokenizer.from_str(definition(name)).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, empty, encoding):
    path = new_folder(spark, "t")
    token_store.write_tokens(docs, path, definition("byte_bpe_50k.json"), encoding=encoding)
    got = sorted((r[0] is not None, r[0], r[1]) for r in token_store.read_tokens(spark, path).collect())
    want = sorted((r[0] is not None, r[0], ids_of("byte_bpe_50k.json", r[1], 0)) for r in rows())
    assert got == want
    starts = sorted((r.start, r.n_tokens) for r in token_store.read_positions(spark, path).collect())
    assert [s for s, _ in starts] == np.cumsum([0] + [n for _, n in starts])[:-1].tolist()
    if encoding == "delta":
        path = new_folder(spark, "t")
        token_store.write_tokens(empty, path, definition("byte_bpe_50k.json"))
        assert token_store.token_digests(spark, path).count() == 0


def test_packing_holds_every_token_once(docs, empty):
    got = packing.pack(docs, definition("word_bpe_49k.json"), length=64).collect()
    full = collections.defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes()) and r.length == len(r.token_ids)
        full[r.sequence_id].append((r.offset, r.length))
    for parts in full.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64
    assert sum(r.length for r in got) == sum(len(ids_of("word_bpe_49k.json", r[1], 1)) for r in rows())
    assert packing.pack(empty, definition("word_bpe_49k.json")).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def plain_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        out.append((int(gone.sum()), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("held_bytes", [1 << 20, 300])
def test_repeats_as_by_comparing_all_strings(docs, held_bytes):
    got = repeats.remove_repeats(docs, 60, held_bytes).select("n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == plain_repeats([r[1] for r in rows()], 60)


def test_repeats_of_nothing(empty):
    assert repeats.text_without_repeats(empty).columns == empty.columns
    assert repeats.text_without_repeats(empty).count() == 0


def test_similar_groups_as_by_comparing_all_pairs(docs, empty):
    sets = {}
    for i, text, *_ in rows():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] | sets[b])
                if None not in (a, b) and both and 100 * len(sets[a] & sets[b]) >= 85 * both:
                    group[a] = group[b] = min(group[a], group[b])
    got = similar.similar_groups(docs).collect()
    assert len(got) == len(rows())
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.component_id == group[r.doc_id] for r in got)
    assert similar.similar_groups(empty).count() == 0
    kept = similar.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (5, 6, 7)").count() == 1


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(edges).collect()} == {0}


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(600)] + [(600 + i, [1.0] * 8) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    data = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(data.where("vec_id % 30 = 0"), data).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    x = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    hits = 0
    for q, found in got.items():
        order = np.lexsort((np.arange(len(x)), np.sqrt(((x - x[q]) ** 2).sum(1))))
        hits += len(set(order[order != q][:10].tolist()) & set(found))
    assert sorted(got) == list(range(0, 630, 30)) and hits >= 0.9 * 10 * len(got)
    assert got[600] == list(range(601, 611))


def test_neighbours_among_many_copies(spark):
    rng = np.random.default_rng(3)
    copy, far = rng.normal(size=64).tolist(), rng.normal(size=64) * 9
    rows = [(i, copy) for i in rng.permutation(700).tolist()] + [(1000, far.tolist())]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = neighbours.nearest_neighbours(data.where("vec_id in (0, 350, 1000)"), data).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 11)) + list(range(10)) + list(range(10))


def test_shards_are_even_and_gapless(spark, empty):
    data = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id")).alias("key"),
                                    (F.col("id") % 90 + 1).alias("size"))
    got = sharding.shard_by_size(data, 7, "key", "id", "size").toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sums) == 7 and sums.max() - sums.min() <= 180
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.shard_by_size(data.limit(0), 7, "key", "id", "size").count() == 0


def test_shingles_are_sorted_and_distinct():
    texts = ["a b c a b c a b", "x x x x x x", "a b", "", None, "a b c"]
    sets = dict(shingle_sets(pa.array(texts, pa.large_string()), 3))
    assert [len(sets[i]) for i in range(6)] == [3, 1, 1, 0, 0, 1]
    assert (sets[0][1:] > sets[0][:-1]).all() and sets[5][0] in sets[0]
    assert _distinct(np.array([9, 2, 9, 2 ** 63, 2], np.uint64)).tolist() == [2, 9, 2 ** 63]


def test_likeness_is_that_of_the_digests(spark):
    many = [[64 * i + 3 for i in range(200)], [64 * i + 3 for i in range(100, 300)]]
    pairs = spark.createDataFrame([(1, many[0], many[1]), (2, many[0], many[0]), (3, [67], [131])],
                                  "id long, mine array<long>, theirs array<long>")
    got = {r.id: r.near for r in fingerprints.likeness(pairs).collect()}
    assert got == {1: pytest.approx(1 / 3), 2: 1.0, 3: 0.0}


def test_likeness_of_half_a_long_paragraph(spark):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(WORDS) + str(rng.random()) for _ in range(700))
    rows = [(i, a, a[:len(a) // 2] + text()[:len(a) // 2]) for i, a in enumerate([text(), text()[:250], "é" * 20 + text()[:400]])]
    pairs = spark.createDataFrame(rows + [(3, None, ""), (4, "\n", "x")], "id long, a string, b string").select(
        "id", fingerprints.digests(F.col("a")).alias("mine"), fingerprints.digests(F.col("b")).alias("theirs"))
    got = {r.id: r.near for r in fingerprints.likeness(pairs).collect()}
    assert got[0] == pytest.approx(1 / 3, abs=0.01) and min(got[1], got[2]) > 0.2 and (got[3], got[4]) == (1, 0)


def test_likeness_holds_no_digests_while_it_peels(spark):
    pairs = spark.createDataFrame([(1, [67, 131], [131]), (2, None, [67]), (3, [], []), (4, [67], [67]), (4, [67], [67])],
                                  "id long, mine array<long>, theirs array<long>")
    compared = fingerprints._compared(pairs, 0.4)
    join = compared._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().apply(0)
    held = [join.left().output().apply(i).name() for i in range(join.left().output().size())]
    assert held == ["id", "all"]
    assert compared.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = {r.id: (r["all"], r.off, r.stuck) for r in compared.collect()}
    assert got == {1: (9, 3, 0), 2: (None, 0, 0), 3: (0, 0, 0), 4: (6, 0, 0)}


def test_next_text_in_order_of_ids(docs, empty):
    got = fingerprints.with_next_text(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    texts = [r[1] or "" for r in rows()[:15]]
    assert [r.next_text for r in got] == texts[1:] + texts[:1]


def test_mixing_meets_targets(spark, docs, empty):
    data = spark.createDataFrame([(i, " ".join(("ja nein und", "yes no and")[i % 4 > 0].split() * 20), ("de", "en")[i % 4 > 0])
                                  for i in range(400)] + [(1000, None, None), (1001, "", "de")], "doc_id long, text string, lang string")
    got = mixing.mix(data, targets={"de": 0.5, "en": 0.5}).toPandas().set_index("doc_id")
    assert got.mix_rate[0] == pytest.approx(2, abs=0.05) and got.mix_rate[1] == pytest.approx(2 / 3, abs=0.05)
    assert (got.mix_rate >= 0).all() and len(got) == 402
    assert mixing.mixed_documents(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mixing_meets_the_targets_of_rare_domains(spark):
    words, wanted = [98000.0, 1500.0, 400.0, 100.0], [0.8, 0.1, 0.07, 0.03]
    data = spark.createDataFrame([(w, [0.97 if i == j else 0.01 for j in range(4)]) for i, w in enumerate(words)],
                                 "_words double, _shares array<double>")
    rates = mixing.rate(mixing.fit_rates(data, wanted))
    got = data.agg(*(F.sum(F.col("_words") * rates * F.col("_shares")[i]) for i in range(4))).first()
    assert [x / 100000 for x in got] == pytest.approx(wanted, rel=0.01)
    with pytest.raises(ValueError, match="cannot be mixed"):
        mixing.fit_rates(data, [0.999, 0.001, 0.0, 0.0], passes=20)


def test_mixing_knows_domains_of_few_rows(spark):
    few = F.col("id") == 77
    data = spark.range(30000).select(
        F.col("id").alias("doc_id"), F.when(few, "de").otherwise("en").alias("lang"),
        F.when(few, "ja nein und oder " * 5).otherwise(F.concat(F.lit("yes no and or " * 5), "id")).alias("text"))
    assert list(mixing.word_weights(data, "lang", sampled=100)) == ["de", "en"]
    got = {r.doc_id: r for r in mixing.mix(data).where("doc_id in (77, 78)").collect()}
    assert got[77].mix_domains["de"] > 0.9 and got[78].mix_domains["en"] > 0.9 and got[77].mix_rate > 10
    with pytest.raises(ValueError, match="fr"):
        mixing.mix(data, targets={"en": 0.9, "fr": 0.1})


def test_quality_on_held_out_rows(spark, docs):
    rng = random.Random(1)
    # Made-up good and bad texts.
    text = lambda bad: " ".join(rng.choice(WORDS) + ("$$$" if bad else "") for _ in range(40))
    data = spark.createDataFrame([(i, text(i % 5 == 0), "en", "s") for i in range(600)], "doc_id long, text string, lang string, source string")
    labels = data.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    scored = quality.score_quality(data, labels).where("doc_id >= 300")
    assert scored.where((F.col("doc_id") % 5 == 0) == (F.col("quality_score") < 0.5)).count() >= 290
    assert quality.score_quality(docs, labels).where("quality_score is null").count() == 0
    assert quality.score_quality(docs, labels.limit(0)).where("quality_score = 1").count() == len(rows())


def test_disguised_words():
    # Made-up insults, as the operator would learn them.
    restorer = toxicity.Restorer(dict.fromkeys(range(19683), 1), {"blockhead": 0.9, "dimwit": 0.9})
    for word in ("blockhead", "BLOCKHEAD!!", "bl0ckh3ad", "b.l.o.c.k.h.e.a.d", "dimmmwit", "d1mw1t,", "d*mwit"):
        assert restorer[word] == 0.9, word
    assert restorer["oak"] == restorer["12345"] == restorer["$$$"] == 0
    import pyarrow as pa
    scores = restorer.scores(pa.array(["you d i m w i t", "a a a a a", "", "wet stone"], pa.large_string()), 0.05)
    assert scores[0] > 0.8 and scores[1:] == pytest.approx(0.05)


def test_words_disguised_at_length():
    # Made-up insults, as the operator would learn them.
    lexicon = {"blockhead": 0.9, "dimwit": 0.9, "blödmann": 0.9, "дурень": 0.9}
    restorer = toxicity.Restorer(dict.fromkeys(range((len(toxicity.alphabet(lexicon)) + 1) ** 3), 1), lexicon)
    for word in ("dimw" + "i" * 60 + "t", "ddiimmwwiitt", "d" + "." * 50 + "1mwit", "bl0ckh" + "3" * 50 + "ad", "blödm4nn", "bl*dmann", "дур*нь"):
        assert restorer[word] == 0.9, word
    assert restorer["dimit"] == restorer["oak" * 40 + "!a"] == restorer["wood"] == 0
    assert restorer.spaced("thesawcutsoldoak" * 20 + "d1mw1t" + "wetstone" * 20) == 0.9


def test_views_learn_from_all_documents(spark):
    # Made-up texts: the labelled bad ones carry one sign, the others, which only their source gives away, another.
    rng = random.Random(2)
    text = lambda sign: " ".join(rng.choice(WORDS) + sign for _ in range(40))
    data = spark.createDataFrame([(i, text("" if i % 3 else "$$$" if i < 300 else "%%%"), "en", "s" if i % 3 else "spam")
                                  for i in range(3000)], "doc_id long, text string, lang string, source string")
    labels = data.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    alone = quality.fit_quality(data.where("doc_id < 300"), labels)
    both = quality.fit_quality(data, labels)
    import pyarrow as pa
    unseen = quality.content_view(pa.array([text("%%%"), text("")], pa.large_string()))
    gap = lambda model: -float(np.diff(quality.logits(unseen, model.content))[0])
    assert gap(both) < gap(alone) and both.score(unseen, quality.metadata_view(pa.array(["x", "x"]), ["en"] * 2, ["spam", "s"]))[0] < 0.5


def test_bins_of_the_surest():
    counts = np.zeros(quality.BINS)
    counts[[3, 10, 900, 1500, 1999]] = [5, 5, 80, 5, 5]
    assert quality.surest(counts, 0.1, 0.5) == (9, 1501)


def test_words_in_rare_letters(spark):
    # Made-up insults in an alphabet of some hundred letters.
    lexicon = {"".join(chr(0x4E00 + 3 * i + j) for j in range(3)): 0.9 for i in range(100)}
    letters = toxicity.alphabet(lexicon)
    assert len(letters) == 326
    texts = spark.createDataFrame([(" ".join(lexicon),), (None,), ("the saw",)], "text string")
    restorer = toxicity.Restorer(toxicity.corpus_trigrams(texts, letters), lexicon)
    word = list(lexicon)[70]
    assert restorer[word[0] + "*" + word[2]] == restorer[word[0] + ".-" + word[1:]] == 0.9 and restorer["th*"] == 0
