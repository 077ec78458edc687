"""Text quality by co-training two views of a document.

The content view sees hashed byte trigrams; the metadata view sees the language,
the source and the page's layout (length, lines, white space).  Over some rounds,
each view's classifier labels those of all documents that it is surest of, for
the other view to learn from.  Both are then calibrated on labels held back from the fit,
and their combined score is given to every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.sources import read_table

#: Hashed trigrams, hashed categories, and bytes of text whose features are counted at once.
TRIGRAMS, CATEGORIES, SLICE_BYTES = 512, 64, 1 << 18
#: Documents are counted by how sure a view is of them: log odds up to this size, in so many bins.
SUREST, BINS = 20.0, 2000


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in slices of bounded size; one long text may be a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        base = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, "right")))
        # Only the slice is copied, since a batch may hold many long texts.
        yield at, pc.fill_null(texts.slice(at, to - at), "").cast(pa.large_string())
        at = to


def content_view(texts: pa.Array) -> np.ndarray:
    """Roots of the shares of the hashed trigrams of each text's bytes; zeros for texts under three bytes."""
    offsets = np.frombuffer(texts.buffers()[1], dtype="i8", count=len(texts) + 1, offset=texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    n, offsets = len(texts), offsets - offsets[0]
    counts = np.zeros((n, TRIGRAMS))
    if len(data) > 2:
        mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
        hashed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(23)
        row = np.repeat(np.arange(n), np.diff(offsets))
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * TRIGRAMS + hashed[inside], minlength=n * TRIGRAMS).reshape(n, TRIGRAMS)
    # The constant keeps the few trigrams of a short text from weighing as much as a long text's.
    return np.sqrt(counts / (counts.sum(1, keepdims=True) + 64)).astype(np.float32)


def metadata_view(texts: pa.Array, lang: list, source: list) -> np.ndarray:
    """Length, lines and spaces of each text, and its hashed language and source (null is a value too)."""
    length = pc.utf8_length(texts).to_numpy().astype(float)
    counts = [pc.count_substring(texts, c).to_numpy() for c in ("\n", " ", "  ", "\n\n")]
    layout = [np.log1p(length) / 10, *(np.log1p(c) / 10 for c in counts), (length - counts[1]) / (1 + counts[1]) / 10,
              length / (1 + counts[0]) / (200 + length / (1 + counts[0]))]
    out = np.zeros((len(texts), len(layout) + CATEGORIES), dtype=np.float32)
    out[:, :len(layout)] = np.minimum(np.stack(layout, 1), 4)
    for name, values in (("lang", lang), ("source", source)):
        at = [len(layout) + zlib.crc32(f"{name}={v}".encode()) % CATEGORIES for v in values]
        out[np.arange(len(texts)), at] += 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the last one constant, of a ridge logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """The weights of both views and of their calibrated combination."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.stack([logits(content, self.content), logits(metadata, self.metadata)], 1)
        return 1 / (1 + np.exp(-np.clip(logits(both, self.combined), -30, 30)))


def fit_step(x: np.ndarray, y: np.ndarray, w: np.ndarray, slope: np.ndarray, weight: float, ridge: float = 1.0) -> np.ndarray:
    """One Newton step from ``w`` that also follows ``slope``, the mean slope of rows labelled elsewhere, by ``weight``.

    Those rows are taken to curve like the given ones.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    hessian = (x * (p * (1 - p))[:, None]).T @ x * (1 + weight / len(x)) + ridge * np.eye(len(w))
    return w - np.linalg.solve(hessian, x.T @ (p - y) + ridge * w + weight * slope)


def _bins(values: np.ndarray) -> np.ndarray:
    return ((np.clip(values, -SUREST, SUREST) + SUREST) * BINS / (2 * SUREST + 1e-9)).astype(int)


def surest(counts: np.ndarray, share: float, good: float) -> tuple[int, int]:
    """The bins up to which documents are labelled bad and from which good, to label ``share`` of all, ``good`` of these good."""
    n = counts.sum() * share
    bad = np.searchsorted(np.cumsum(counts), n * (1 - good), "right") - 1
    return int(bad), int(BINS - np.searchsorted(np.cumsum(counts[::-1]), n * good, "right"))


def opinions(docs: DataFrame, weights: list[np.ndarray], before: list[np.ndarray] | None = None,
             cuts: list[tuple[int, int]] | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(documents by sureness, mean slope) of each view with its ``weights``, over all documents.

    The slopes are those of the documents that the other view, with its weights
    ``before``, finds bad or good by its ``cuts``.  One pass; the driver gets sums
    whose number does not depend on the documents.
    """
    sizes = [BINS, BINS, *(len(w) + 1 for w in weights)]
    starts = np.cumsum([0, *sizes])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(starts[-1])
        for batch in batches:
            for _, *views in _views(batch):
                for i, (x, w) in enumerate(zip(views, weights)):
                    now = logits(x, w)
                    total[starts[i]:starts[i + 1]] += np.bincount(_bins(now), minlength=BINS)
                    if cuts:
                        said, (bad, good) = _bins(logits(views[1 - i], before[1 - i])), cuts[1 - i]
                        told = (said <= bad) | (said >= good)
                        off = 1 / (1 + np.exp(-np.clip(now[told], -30, 30))) - (said[told] >= good)
                        total[starts[2 + i]:starts[3 + i]] += [*(off @ x[told]), off.sum(), told.sum()]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "value"])

    sums = np.zeros(starts[-1])
    for place, value in (docs.select("text", "lang", "source").mapInArrow(add, "place long, value double")
                         .groupBy("place").agg(F.sum("value")).collect()):
        sums[place] = value
    parts = np.split(sums, starts[1:-1])
    return parts[:2], [s[:-1] / max(1.0, s[-1]) for s in parts[2:]]


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, docs: DataFrame, rounds: int = 4, share: float = 0.05) -> QualityModel:
    """Fit both views on labels ``y`` (0 or 1) and on the other view's surest labels of all ``docs``.

    In each round a view labels ``share`` more of the documents, in the ratio of
    the labels; together they weigh as much as that share of the labelled rows.
    A fifth of the labelled rows is held back for the calibration.  Labels of a
    single kind give that kind for all.
    """
    held = np.arange(len(y)) % 5 == 0
    if held.all():
        held = ~held
    weights = [fit_logistic(v[~held], y[~held]) for v in views]
    counts, _ = opinions(docs, weights)
    before = weights
    for again in range(1, rounds + 1):
        cuts = [surest(c, share * again, y.mean()) for c in counts]
        counts, slopes = opinions(docs, weights, before, cuts)
        before = weights
        weights = [fit_step(v[~held], y[~held], w, slope, share * again * (~held).sum())
                   for v, w, slope in zip(views, weights, slopes)]
    both = np.stack([logits(v[held], w) for v, w in zip(views, weights)], 1)
    return QualityModel(*weights, fit_logistic(both, y[held], ridge=0.1))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    lang, source = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
    for at, texts in slices(batch.column("text")):
        to = at + len(texts)
        yield at, content_view(texts), metadata_view(texts, lang[at:to], source[at:to])


def fit_quality(docs: DataFrame, labels: DataFrame, sampled: int = 8000) -> QualityModel | None:
    """Fit on about ``sampled`` labelled documents and on all documents without their labels; None without labels.

    The labelled ones are drawn by a hash of doc_id.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, content, metadata in _views(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(at, len(content)), pa.array([r.tobytes() for r in content], pa.binary()),
                     pa.array([r.tobytes() for r in metadata], pa.binary())], names=["quality", "content", "metadata"])

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = known.where(draw < sampled / max(1, known.count()))
    texts = docs.select("doc_id", "text", "lang", "source")
    rows = (texts.join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("int"), "text", "lang", "source")
            .mapInArrow(features, "quality int, content binary, metadata binary").collect())
    if not rows:
        return None
    # The order in which tasks finish must not change the fit.
    rows.sort(key=lambda r: (r[0], bytes(r[1]), bytes(r[2])))
    rows = [rows[i] for i in np.random.default_rng(3).permutation(len(rows))]
    views = tuple(np.frombuffer(b"".join(bytes(r[i]) for r in rows), np.float32).reshape(len(rows), -1) for i in (1, 2))
    return co_train(views, np.array([r[0] for r in rows], dtype=float), texts)


def score_quality(docs: DataFrame, labels: DataFrame, column: str = "quality_score") -> DataFrame:
    """``docs`` with the chance that a document is of good quality, 0 to 1.

    ``docs`` has doc_id, text, lang and source, any of them null, and keeps all
    its columns (one named ``column`` is replaced).  Null and empty texts are
    scored as texts without content.  Without labels every score is 1.
    """
    model = fit_quality(docs, labels)
    if model is None:
        return docs.withColumn(column, F.lit(1.0))

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, lang, source], names=["text", "lang", "source"])
        return pa.array(np.concatenate([np.empty(0), *(model.score(c, m) for _, c, m in _views(batch))]))

    return docs.withColumn(column, score("text", "lang", "source"))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str, least: float = 0.3) -> DataFrame:
    """The documents but for those that are clearly bad, with the columns they came with."""
    return (score_quality(docs, read_table(spark, base_dir, "labels"), "_quality")
            .where(F.col("_quality") >= least).drop("_quality"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, quality score and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return score_quality(docs, read_table(spark, base_dir, "labels")).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
