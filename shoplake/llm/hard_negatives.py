"""Hard negatives for contrastive training, found by angular triangle filtering.

For each anchor the nearest rows of its own label are positives, and the negatives
wanted for a positive score nearly as high but have another label.  Scores are inner
products of whole numbers.

Every row stores its norm and its angles to a few reference directions.  By the
triangle inequality the angle between two rows is at least the difference and at
most the sum of their angles to any direction.  Times the norms, widened for rounding,
that bounds their score.  Rows lie in leaves of neighbours, and an anchor is scored
only against leaves whose bounds overlap the window of scores it looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.llm.scratch import partitions, written

#: Reference directions, and the rows that are drawn to choose them from.
DIRECTIONS, SAMPLE = 8, 1024
#: Rows that a task holds at once, about; rows in a leaf; anchors searched together.
BLOCK, LEAF, QUERIES = 16384, 128, 1024
#: Room for rounding in a cosine: angles near 0 are exact to about the root of a double's precision.
ROUNDING = 1e-6
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 53

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def directions(sample: np.ndarray) -> np.ndarray:
    """Up to DIRECTIONS of the sampled vectors, each at a wide angle to those before it."""
    norms = np.linalg.norm(sample, axis=1)
    sample = sample[norms > 0] / norms[norms > 0, None]
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(DIRECTIONS, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def angles(vectors: np.ndarray, norms: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a zero vector is at right angles to all."""
    return np.arccos(np.clip(vectors @ to.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(norms: np.ndarray, own: np.ndarray, least: tuple, most: tuple) -> tuple[np.ndarray, np.ndarray]:
    """(lower, upper) bounds of the scores between anchors and leaves.

    Anchors have norms and angles (anchor, direction); ``least`` and ``most`` are the
    extreme norms (leaf) and angles (leaf, direction) of the leaves.
    """
    own = own[:, None, :]
    closest = np.maximum(np.maximum(own - most[1], least[1] - own), 0).max(2)
    # The sum of two angles, beyond half a turn, comes back from the other side.
    low, high = own + least[1], own + most[1]
    farthest = np.where((low <= np.pi) & (high >= np.pi), np.pi, np.maximum(np.minimum(low, 2 * np.pi - low), np.minimum(high, 2 * np.pi - high)))
    upper, lower = np.cos(closest) + ROUNDING, np.cos(farthest.min(2)) - ROUNDING
    short, long = norms[:, None] * least[0], norms[:, None] * most[0]
    return np.floor(lower * np.where(lower > 0, short, long)) - 1, np.ceil(upper * np.where(upper > 0, long, short)) + 1


def scores(anchors: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; beyond the range of a long, the end of that range."""
    if largest < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(anchors) @ whole(rows).T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


class Block:
    """Rows in leaves of neighbours, with the extremes of each leaf."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray, turned: np.ndarray):
        near = turned.argmin(1)
        order = np.lexsort((turned[np.arange(len(near)), near], near))
        self.ids, self.labels, self.vectors, self.norms = ids[order], labels[order], vectors[order], norms[order]
        starts = np.arange(0, len(order), LEAF)
        self.least = np.minimum.reduceat(self.norms, starts), np.minimum.reduceat(turned[order], starts)
        self.most = np.maximum.reduceat(self.norms, starts), np.maximum.reduceat(turned[order], starts)

    def best(self, own: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray, turned: np.ndarray,
             low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """(anchor, row id, score) of the k best rows of each anchor within its window, and the leaves scored.

        Rows have the anchor's label, or another if ``same`` is false, and never its id.
        """
        lower, upper = score_bounds(norms, turned, self.least, self.most)
        low, opened = low.copy(), 0
        at, ids, found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, ...]] = []

        def settle() -> None:
            nonlocal at, ids, found
            at, ids, found = (np.concatenate(c) for c in zip((at, ids, found), *waiting))
            waiting.clear()
            order = np.lexsort((ids, ~found, at))
            at, ids, found = at[order], ids[order], found[order]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            last = place == k - 1
            low[at[last]] = np.maximum(low[at[last]], found[last])
            at, ids, found = at[place < k], ids[place < k], found[place < k]

        for leaf in np.argsort(-upper.max(0, initial=-np.inf), kind="stable"):
            asked = np.flatnonzero((upper[:, leaf] >= low) & (lower[:, leaf] <= high))
            if not len(asked):
                continue
            opened += len(asked)
            rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
            score = scores(vectors[asked], self.vectors[rows], float(norms[asked].max() * self.most[0][leaf]))
            fits = ((self.labels[rows] == labels[asked, None]) == same) & (self.ids[rows] != own[asked, None])
            a, b = np.nonzero(fits & (score >= low[asked, None]) & (score <= high[asked, None]))
            waiting.append((asked[a], self.ids[rows][b], score[a, b]))
            if sum(len(w[0]) for w in waiting) > 16 * k * len(vectors):
                settle()
        if waiting:
            settle()
        return at, ids, found, opened


def _clean(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, numbers) of the usable rows, one for each vec_id, with scaled components."""
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("numbers"))
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    return rows.select("vec_id", "row.label", F.transform("row.numbers", lambda x: x * scale).alias("numbers"))


def _packed(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width, rounded down; shorter ones end in zeros."""
    out = np.zeros((len(lists), width))
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = np.floor(lists.flatten().to_numpy())
    return out


def _held(batch: pa.RecordBatch, id_column: str) -> list[np.ndarray]:
    """Ids, labels, vectors, norms and angles of stored rows."""
    vectors, turned = (np.frombuffer(b"".join(batch.column(c).to_pylist())).reshape(len(batch), -1) for c in ("vector", "angles"))
    ids, labels, norms = (batch.column(c).to_numpy() for c in (id_column, "label", "norm"))
    return [ids, labels, vectors, norms, turned]


def _searched(index: DataFrame, asked: DataFrame, k: int, same: bool) -> DataFrame:
    """FOUND rows, at most k for each block of ``index`` and row of ``asked``.

    Every block of rows meets all anchors in one task: the rows come first and stay,
    and the anchors stream past.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            cuts = (np.flatnonzero(np.diff(batch.column("block").to_numpy())) + 1).tolist()
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                for first in range(start, stop, QUERIES):
                    part = batch.slice(first, min(QUERIES, stop - first))
                    if part.column("block")[0].as_py() != number:
                        number, held, block = part.column("block")[0].as_py(), [], None
                    rows = part.filter(part.column("vec_id").is_valid())
                    if len(rows):
                        held.append(_held(rows, "vec_id"))
                    queries = part.filter(part.column("vec_id").is_null())
                    if not len(queries) or not held:
                        continue
                    if block is None:
                        block = Block(*(np.concatenate(c) for c in zip(*held)))
                    low, high = (queries.column(c).to_numpy() for c in ("low", "high"))
                    at, ids, found, _ = block.best(*_held(queries, "anchor_id"), low, high, k, same)
                    yield pa.RecordBatch.from_arrays([*(queries.column(c).take(pa.array(at)) for c in ("anchor_id", "positive_id")),
                                                      pa.array(ids), pa.array(found)], names=["anchor_id", "positive_id", "vec_id", "score"])

    blocks = index.agg(F.max("block")).first()[0] or 0
    everywhere = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    return (index.unionByName(everywhere, allowMissingColumns=True).repartition(partitions(index.sparkSession), "block")
            .sortWithinPartitions("block", F.col("vec_id").isNull()).mapInArrow(search, FOUND))


def _first(rows: DataFrame, k: int, *by: str) -> DataFrame:
    """``rank`` from 1 to k by falling score; ties go to the smaller vec_id."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """Negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has (vec_id, embedding, label); ``anchors`` is a condition on vec_id.
    Components are multiplied by ``scale`` and rounded down.  An anchor's positives are
    its ``positives`` best rows of the same label.  Its negatives for one of them are the
    ``negatives`` best rows of other labels that score between the two ``percent`` of the
    positive's score.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or a null or non-finite component, take no
    part.  Of rows that share a vec_id, the one with the smallest label and vector counts.
    Shorter vectors count as if they ended in zeros.  Scores beyond a long are its end.
    """
    clean = written(_clean(vectors, scale), "vectors")
    total, width = clean.agg(F.count("*"), F.max(F.size("numbers"))).first()
    width = max(width or 0, 1)
    drawn = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("numbers").toArrow().column("numbers").combine_chunks()
    to = directions(_packed(drawn, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _packed(batch.column("numbers"), width)
            norms = np.linalg.norm(rows, axis=1)
            turned = angles(rows, norms, to)
            packed = [pa.array([r.tobytes() for r in table], pa.binary()) for table in (rows, turned)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), *packed, pa.array(norms), pa.array(turned.argmin(1).astype(np.int32)),
                 pa.array(turned.min(1))], names=["vec_id", "label", "vector", "angles", "norm", "near", "angle"])

    described = written(clean.mapInArrow(
        describe, "vec_id long, label long, vector binary, angles binary, norm double, near int, angle double"), "angles")
    # Neighbours share a block, so that its leaves are narrow.
    index = written(described.repartitionByRange(max(1, -(-total // BLOCK)), "near", "angle", "vec_id")
                    .select("vec_id", "label", "vector", "angles", "norm", F.spark_partition_id().alias("block")), "index")
    asked = index.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector", "angles", "norm")
    everything = {"positive_id": F.lit(None).cast("long"), "low": F.lit(-2 ** 63), "high": F.lit(2 ** 63 - 1)}
    near = written(_first(_searched(index, asked.withColumns(everything), positives, True), positives, "anchor_id"), "positives")
    low, high = percent
    # Whole numbers times the percentages; a negative score has no window.
    score = F.col("score").cast("decimal(20,0)")
    windows = asked.join(near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                                         F.ceil(score * low / 100).cast("long").alias("low"),
                                                         F.floor(score * high / 100).cast("long").alias("high")), "anchor_id")
    found = _first(_searched(index, windows.drop("positive_score"), negatives, False), negatives, "anchor_id", "positive_id")
    return found.join(windows.select("anchor_id", "positive_id", "positive_score"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
