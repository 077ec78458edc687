"""Token ids in Parquet files that allow selective reads.

``write_tokens`` encodes whole texts and stores one row per document, in
ascending id order.  The ids are a list column of 32-bit integers whose pages
are dictionary encoded (the dictionary page has room for a whole vocabulary) or
delta encoded.  Row groups and pages have a set size, and Parquet's page
indexes let a reader of a few documents skip the other pages.  A reader of
lengths or positions does not touch the token column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.llm.encoder import definition, encoder
from shoplake.llm.scratch import new_folder, partitions
from shoplake.sources import read_table

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"


def parquet_options(encoding: str = "dictionary", row_group_mb: int = 32, page_kb: int = 256) -> dict[str, str]:
    """Writer options: "dictionary" or "delta" encoded ids, and the size of row groups and pages."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    return {
        "parquet.block.size": str(row_group_mb << 20), "parquet.page.size": str(page_kb << 10),
        "parquet.dictionary.page.size": str(4 << 20), "compression": "zstd",
        "parquet.enable.dictionary": str(encoding == "dictionary").lower(),
        "parquet.writer.version": "v1" if encoding == "dictionary" else "v2",
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, **layout) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files of ``path``.

    ``tokenizer`` is the content of a tokenizer file; each document ends with
    ``end_id``.  A null text counts as empty.  Rows with equal or null doc_id
    are all kept (null ids first).  Other columns are ignored.  Rows are dealt
    out by ranges of doc_id, so memory is bounded by a batch of rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, ids, offsets in enc.encode(batch.column("text")):
                n = len(offsets) - 1
                ends = offsets[1:] + np.arange(1, n + 1)
                out = np.full(ends[-1], end_id, dtype=np.int32)
                inside = np.ones(len(out), dtype=bool)
                inside[ends - 1] = False
                out[inside] = ids
                bounds = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, n), pa.array(np.full(n, part, dtype=np.int32)),
                    pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(out)),
                ], names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long"), F.col("text"))
     .repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA)
     .write.options(**parquet_options(**layout)).parquet(path))


def _placed(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``rows`` with each document's start in the whole; the totals have one row per written part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (spark.read.schema(SCHEMA).parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (rows.join(F.broadcast(totals), "part")
            .withColumn("start", F.col("offset") + F.col("part_start")))


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens) of each document, read without the token column.

    ``start`` counts the ids of all documents before it in id order.
    """
    return _placed(spark, path, spark.read.schema(SCHEMA).parquet(path)).select("doc_id", "start", "n_tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, token_ids) of each document; filters on doc_id skip row groups and pages."""
    return spark.read.schema(SCHEMA).parquet(path).select("doc_id", "token_ids")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each stored document, all read from the files.

    ids_crc32 is the unsigned crc32 of the ids as little-endian unsigned
    32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<u4")).cast("B")
            ends = lists.offsets.to_numpy() * 4
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "part_start", "n_tokens")),
                                              pa.array(crcs, pa.int64())],
                                             names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = spark.read.schema(SCHEMA).parquet(path)
    digests = rows.mapInArrow(digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return _placed(spark, path, digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def stored_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into token files and return what the files hold per document."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path, definition("byte_bpe_50k.json"))
    return token_digests(spark, path)
