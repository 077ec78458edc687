"""Mixing rates that bring a corpus to target weights of its domains.

A document may belong to several domains in part.  A word classifier fitted on
labelled rows gives its membership in each.  Projected gradient steps, scaled by
the words that the domains share, then find a rate for each document, none
negative, so that the expected words of each domain, summed over all documents,
match the targets.  All steps are column expressions and aggregates; the driver
holds only a weight per hashed word and a number per two domains.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.scratch import written
from shoplake.sources import read_table

#: Hashed words of the classifier.
BUCKETS = 4096


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), " ")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS)) + 1


def _constant(values: list[float]) -> Column:
    """An array of doubles as one literal; an array of many literals would slow the planner down."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def word_weights(labelled: DataFrame, domain: str, text: str = "text", sampled: int = 10000) -> dict[str, list[float]]:
    """domain -> log chance of each hashed word, for every domain that any row with words names.

    Fitted on about ``sampled`` rows, as many of each domain, or all it has.
    They are drawn by a hash of the text; the text with a domain's smallest hash
    is always drawn.  The fewer words a domain has, the more its chances lean on
    those of all domains.  The number of domains must be small.
    """
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    known = (labelled.where(F.col(domain).isNotNull() & (F.length(F.trim(text)) > 0))
             .select(F.col(domain).cast("string").alias("domain"), F.col(text).alias("text"), draw.alias("draw")))
    found = sorted(tuple(r) for r in known.groupBy("domain").agg(F.count("*"), F.min("draw")).collect())
    if not found:
        return {}
    chances = _constant([max(sampled / len(found) / n, least) for _, n, least in found])
    chance = F.element_at(chances, F.array_position(F.array(*(F.lit(d) for d, *_ in found)), F.col("domain")).cast("int"))
    rows = (known.where(F.col("draw") <= chance).select("domain", F.explode(_words("text")).alias("word"))
            .groupBy("domain", _bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n")).collect())
    counts = {d: np.zeros(BUCKETS) for d, *_ in found}
    for d, bucket, n in rows:
        counts[d][bucket - 1] = n
    common = sum(c / c.sum() for c in counts.values()) / len(counts) + 1e-6
    smooth = [c + BUCKETS / 2 * common / common.sum() for c in counts.values()]
    return {d: np.log(c / c.sum()).tolist() for d, c in zip(counts, smooth)}


def _log_chance(buckets: str, weights: list[float]) -> Column:
    """Log chance of a document's words in one domain."""
    return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.element_at(_constant(weights), b))


def _shared_words(docs: DataFrame, rates: np.ndarray) -> np.ndarray:
    """The words that each two domains share, over the documents whose rate is not 0."""
    rows = (docs.where((F.col("_words") > 0) & (rate(rates) > 0))
            .select("_words", "_shares", F.posexplode("_shares").alias("a", "own")).where("own > 1e-12")
            .select("_words", "a", "own", F.posexplode("_shares").alias("b", "other")).where("other > 1e-12")
            .groupBy("a", "b").agg(F.sum(F.col("_words") * F.col("own") * F.col("other"))).collect())
    out = np.zeros((len(rates), len(rates)))
    for a, b, words in rows:
        out[a, b] = words
    return out


def fit_rates(docs: DataFrame, targets: list[float], close: float = 0.001, passes: int = 100) -> np.ndarray:
    """A rate per domain with which the rates of ``docs`` (_words, _shares) match the targets.

    ``targets`` are shares of all words.  Of all rates that match them, these
    change the documents least.  Each pass is one aggregate over all documents.
    It ends when each domain is within ``close`` of its own target; one whose
    target is 0 may keep as many words as the smallest other one may be off.
    Raises ValueError if the documents cannot be mixed to the targets.
    """
    trial, rates, least, size, gain = np.ones(len(targets)), None, np.inf, 1.0, 0.0
    for _ in range(passes):
        shared = _shared_words(docs, trial)
        if rates is None:
            total, scale = shared.sum(), np.diag(shared.diagonal())
            if not total:
                return trial
            wanted = np.array(targets) * total
            allowed = close * np.where(wanted > 0, wanted, wanted[wanted > 0].min(initial=total))
        # The targets are met where this convex function of the rates is least; its slope is the words that are off.
        height = trial @ shared @ trial / 2 - trial @ wanted
        if rates is None or height <= least - 1e-4 * size * gain + 1e-13 * abs(least):
            rates, least, size, off = trial, height, 1.0, wanted - shared @ trial
            if (np.abs(off) <= allowed).all():
                return rates
            step = np.linalg.lstsq(shared + 1e-9 * scale, off, rcond=None)[0]
            gain = off @ step
        else:
            size /= 2
        trial = rates + size * step
    raise ValueError(f"the documents cannot be mixed to the targets {targets}: the nearest mix has "
                     f"{((wanted - off) / total).tolist()} of the words")


def rate(rates: np.ndarray) -> Column:
    """A document's rate: that of its domains by its share in each, never below 0."""
    parts = F.zip_with("_shares", _constant([float(r) for r in rates]), lambda share, r: share * r)
    return F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def mix(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``mix_domains`` (domain -> share), ``mix_rate`` and ``mix_copies``.

    ``targets`` are the domains' weights in the mix, and one for a domain that no
    row with words names raises ValueError; without them each domain gets the square root of its share of words, which lifts the rare ones.  A
    rate is the expected number of copies; ``mix_copies`` rounds it up or down by
    a hash of the row, so that the sums stay true.  Nulls in ``domain`` are no
    labels; such rows get their memberships from the text.  Null and empty texts
    have no words and the rate of an average document.  Without any labelled row
    all rates are 1.  All rows and columns are kept.
    """
    weights = word_weights(docs, domain, text)
    if missing := sorted(set(targets or ()) - set(weights)):
        raise ValueError(f"no document with words names the domains {missing} in {domain}")
    if not weights:
        return docs.withColumns({"mix_domains": F.lit(None).cast("map<string,double>"), "mix_rate": F.lit(1.0), "mix_copies": F.lit(1)})
    names = list(weights)
    top = F.array_max("_logs")
    powers = F.transform("_logs", lambda x: F.exp(x - top))
    shares = F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))
    word_count = F.when(F.length(F.trim(F.coalesce(F.col(text), F.lit("")))) > 0, F.size(_words(text))).otherwise(0)
    key = F.xxhash64(*docs.columns)
    scored = (docs.withColumn("_buckets", F.transform(_words(text), _bucket))
              .withColumn("_logs", F.array(*(_log_chance("_buckets", w) for w in weights.values()))))
    # Written once: each gradient step reads only the word counts and shares from the files.
    scored = written(scored.select(*docs.columns, word_count.cast("double").alias("_words"), shares.alias("_shares")), "memberships")
    if targets is None:
        sums = scored.agg(*(F.sum(F.col("_words") * F.element_at("_shares", i + 1)) for i in range(len(names)))).first()
        targets = {n: math.sqrt(s or 0) for n, s in zip(names, sums)}
    total = sum(targets.get(n, 0) for n in names) or 1
    rates = fit_rates(scored, [targets.get(n, 0) / total for n in names])
    spread = F.pmod(key, F.lit(1 << 30)) / float(1 << 30)
    return (scored.withColumn("mix_rate", rate(rates))
            .withColumns({"mix_copies": F.floor(F.col("mix_rate") + spread).cast("int"),
                          "mix_domains": F.map_from_arrays(F.array(*map(F.lit, names)), F.col("_shares"))})
            .drop("_words", "_shares"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as its rate says, with the columns they came with."""
    return (mix(docs).withColumn("_copy", F.explode(F.expr("sequence(1, greatest(mix_copies, 1))")))
            .where(F.col("mix_copies") > 0).select(*docs.columns))


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain shares, rate and copies of every document in a mix that lifts the rarer languages."""
    return mix(read_table(spark, base_dir, "documents")).select("doc_id", "mix_domains", "mix_rate", "mix_copies")
