"""Shards of nearly equal size, cut at sampled splitters.

Records have a sort key.  A sample in which large records are likelier gives
the quantiles of the total size; they cut the keys into ranges.  The exact size
of each range is counted, and a range that turns out overfull is sampled and cut
again.  Running totals over the ranges then place each record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.llm.scratch import partitions, written
from shoplake.sources import read_table

#: Sampled keys per range, on average; the driver holds the sample.
SAMPLED_PER_RANGE = 40


def _range_of(cuts: list[tuple[int, int]]):
    """A column function: how many of the sorted cuts (key, tie) are at or before the row's."""
    keys = np.array([c[0] for c in cuts], dtype=np.int64)
    ties = np.array([c[1] for c in cuts], dtype=np.int64)

    @F.pandas_udf("int")
    def place(key: pd.Series, tie: pd.Series) -> pd.Series:
        k, t = key.to_numpy(), tie.to_numpy()
        low, high = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        # Several cuts share the key of a large group; there the second part decides.
        for i in np.unique(low[high > low]):
            same = (low == i) & (high > low)
            low[same] += np.searchsorted(ties[i:high[same][0]], t[same], "right")
        return pd.Series(low.astype(np.int32))

    return place


def _sample(rows: DataFrame, chance, seed: int) -> list[tuple[int, int, float]]:
    """(key, tie, size it stands for) of rows drawn with a chance in proportion to their size."""
    draw = F.pmod(F.xxhash64("_key", "_tie", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    p = F.least(F.lit(1.0), chance)
    return sorted((r[0], r[1], r[2]) for r in rows.where(draw < p).select("_key", "_tie", F.col("_size") / p).collect())


def _quantiles(sample: list[tuple[int, int, float]], n: int) -> set[tuple[int, int]]:
    """n - 1 keys that cut the sampled size into equal parts."""
    if not sample:
        return set()
    sizes = np.cumsum([s[2] for s in sample])
    at = np.searchsorted(sizes, sizes[-1] * np.arange(1, n) / n)
    return {sample[min(i, len(sample) - 1)][:2] for i in at}


def splitters(rows: DataFrame, n: int, rounds: int = 6) -> list[tuple[int, int]]:
    """Keys that cut ``rows`` (_key, _tie, _size) into about n ranges, none over twice its share.

    Only a group of rows alike in both parts of the key can stay larger.
    """
    total = rows.agg(F.sum("_size")).first()[0] or 0
    if not total:
        return []
    cuts = _quantiles(_sample(rows, F.col("_size") * (n * SAMPLED_PER_RANGE / total), 0), n)
    for again in range(1, rounds):
        ranged = rows.withColumn("_range", _range_of(sorted(cuts))("_key", "_tie"))
        full = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.sum("_size").alias("s"))
                .where(F.col("s") > 2 * total / n).collect()}
        found = _sample(ranged.where(F.col("_range").isin(list(full))),
                        F.col("_size") * (n * SAMPLED_PER_RANGE / total), again) if full else []
        known, before = sorted(cuts), len(cuts)
        inside: dict[int, list] = {}
        for s in found:
            inside.setdefault(sum(c <= s[:2] for c in known), []).append(s)
        for i, some in inside.items():
            cuts |= _quantiles(some, 1 + int(np.ceil(full.get(i, 0) * n / total)))
        if len(cuts) == before:
            break
    return sorted(cuts)


def shard_by_size(rows: DataFrame, shards: int, key: str, tie: str, size: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard).

    Rows are laid end to end in the order of ``key`` and ``tie`` (whole numbers;
    null counts as the smallest), and each shard takes an equal stretch of the
    total size, to within one row.  Rows alike in ``key`` so stay together
    unless a border runs through them or they are larger than a shard.  Other
    columns are kept.  No rows give no rows.
    """
    spark = rows.sparkSession
    least = F.lit(-(1 << 63))
    rows = rows.withColumns({"_key": F.coalesce(F.col(key), least), "_tie": F.coalesce(F.col(tie), least),
                             "_size": F.col(size)})
    cuts = splitters(rows.select("_key", "_tie", "_size"), 2 * max(shards, partitions(spark)))
    ranged = rows.withColumn("_range", _range_of(cuts)("_key", "_tie"))
    # One row per range, of which there are a few for each partition.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum("_size").alias("_b"), F.count("*").alias("_n"))
               .select("_range", F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("_b0"),
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                       F.sum("_b").over(Window.partitionBy()).alias("_total")))
    order = Window.partitionBy("_range").orderBy("_key", "_tie", "_size")
    before = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    placed = (ranged.withColumns({"_before": before, "_row": F.row_number().over(order) - 1})
              .join(F.broadcast(offsets), "_range")
              .withColumn("shard", F.floor(
                  (F.col("_b0") + F.col("_before") + F.col("_size") / 2) * shards / F.col("_total")).cast("int"))
              .withColumn("_row", F.col("_n0") + F.col("_row")))
    placed = written(placed.drop("_range", "_before", "_b0", "_n0", "_total", "_key", "_tie", "_size"), "sharded")
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_row") - F.col("_first"))
            .drop("_row", "_first"))


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, in shards of nearly equal bytes.

    The key is a hash of the text, so copies lie side by side.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = written(read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")), "sizes")
    return shard_by_size(docs, shards, "hash", "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
