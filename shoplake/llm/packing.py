"""Training sequences packed from neighbouring documents.

Each document becomes a vector of hashed token counts, which a fixed random
projection takes to three dimensions.  Their position on a Hilbert curve is the
sort key: documents near each other on the curve have similar words.  The
documents are range-partitioned and sorted by that key, joined end to end, and
cut into sequences, so neighbours share a sequence and only the last sequence
of each partition is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.encoder import definition, encoder
from shoplake.llm.scratch import partitions, written
from shoplake.sources import read_table

#: Hashed features of a document, dimensions of the curve, and bits of each dimension.
FEATURES, DIMENSIONS, BITS = 256, 3, 16
#: A partition holds this many sequences at least, which bounds the share of padding.
SEQUENCES_PER_PARTITION = 256

_PROJECTION = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, token_ids array<int>")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # From the highest bit down, turn each cell so that the curve enters and leaves it at the right corners.
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            inside = (x[i] & bit) != 0
            swapped = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swapped)
            x[i] ^= swapped
    # Gray code to number.
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert key of each document; ids[offsets[i]:offsets[i + 1]] are document i's token ids."""
    n = len(offsets) - 1
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(n) * FEATURES, np.diff(offsets)) + bucket, minlength=n * FEATURES)
    vectors = np.sqrt(counts.reshape(n, FEATURES))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # The coordinates of unit vectors lie around 0 with deviation 1 at most; tanh keeps them in range.
    return hilbert_keys(((np.tanh(vectors @ _PROJECTION / 2) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the documents (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: where it starts in the document's
    ids, its length and ids with their crc32, the document's number of ids (with
    ``end_id`` at its end), the sequence and the place there.  Pieces of a
    sequence leave no gap; what is left at its end is padding.  A null or empty
    text is a piece of ``end_id`` alone.  Equal or null doc_id are packed like
    any other row, and other columns are ignored.  Copies have the same key and
    are spread by doc_id, so a large group does not meet in one task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in batches:
            for at, ids, offsets in enc.encode(batch.column("text")):
                wide = memoryview(ids.astype("<u4")).cast("B")
                bounds = (offsets * 4).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(curve_keys(ids, offsets)), batch.column("doc_id").slice(at, len(offsets) - 1),
                    pa.array(np.diff(offsets) + 1),
                    pa.array([zlib.compress(wide[a:b], 1) for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ], names=["curve", "doc_id", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            rows: list[tuple] = []
            pieces: list[np.ndarray] = []
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.append(np.frombuffer(zlib.decompress(packed.as_buffer()), dtype="<u4"), np.uint32(end_id))
                at = 0
                while at < len(ids):
                    piece = ids[at:at + length - position % length]
                    rows.append((doc_id, at, len(piece), zlib.crc32(piece), len(ids),
                                 first + position // length, position % length))
                    pieces.append(piece)
                    at += len(piece)
                    position += len(piece)
                if len(rows) >= 4096:
                    yield _pieces(rows, pieces)
                    rows, pieces = [], []
            if rows:
                yield _pieces(rows, pieces)

    spark = docs.sparkSession
    encoded = written(docs.select(F.col("doc_id").cast("long"), "text")
                      .mapInArrow(encode, "curve long, doc_id long, doc_tokens long, ids binary"), "encoded")
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    parts = max(1, min(partitions(spark), total // (length * SEQUENCES_PER_PARTITION)))
    return (encoded.repartitionByRange(parts, "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .mapInArrow(cut, PIECES))


def _pieces(rows: list[tuple], pieces: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).astype(np.int32)))
    return pa.RecordBatch.from_arrays([*columns, ids], names=[c.split()[0] for c in PIECES.split(", ")])


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of every piece."""
    return pack(read_table(spark, base_dir, "documents"), definition("word_bpe_49k.json")).drop("token_ids")
