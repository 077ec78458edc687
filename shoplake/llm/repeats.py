"""Removal of passages that occur more than once in a corpus, by prefix-free parsing.

The texts are parsed into phrases at places that a rolling hash picks by the
bytes around them, so equal passages are cut alike.  Every string of a given
length starts in one phrase; strings starting in equal phrases with equal
contexts are equal and need no comparison.  This settles nearly all of a highly
repetitive corpus from a dictionary of phrases alone.  Where a phrase occurs in
different contexts, as at the ends of a copied passage, the suffixes that start
in it are put in order, one per distinct context, and neighbours that agree over
the whole length are repeats.  Suffixes are ordered by hashes of their first
bytes, since only their equality matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.llm.phrases import Stretches, phrases
from shoplake.llm.quality import SLICE_BYTES, slices
from shoplake.llm.scratch import partitions, written
from shoplake.sources import read_table

#: Bytes of context held at once in a task; a phrase with more is settled by a shuffle of its own.
HELD_BYTES = 24 << 20


def _parts(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, starts of strings of ``length`` in them, each text's row, where each text begins in them).

    A text over the size of a slice comes in several parts that overlap.
    """
    for at, part in slices(texts):
        offsets = np.frombuffer(part.buffers()[1], dtype="i8", count=len(part) + 1, offset=part.offset * 8)
        data = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if len(part) == 1:
            for a in range(0, len(data) - length + 1, SLICE_BYTES):
                own = data[a:a + SLICE_BYTES + length - 1]
                yield own, np.arange(len(own) - length + 1), np.array([at]), np.array([-a])
        else:
            last = np.zeros(len(data) + 1, dtype=np.int64)
            whole = np.diff(offsets) >= length
            np.add.at(last, offsets[:-1][whole], 1)
            np.add.at(last, offsets[1:][whole] - length + 1, -1)
            yield data, np.flatnonzero(np.cumsum(last[:-1])), np.arange(at, at + len(part)), offsets[:-1]


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of the runs of successive starts."""
    new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(rows) != 0)) + 1
    first, last = np.append(0, new), np.append(new, len(starts)) - 1
    return rows[first], starts[first], starts[last]


def repeated_starts(texts: DataFrame, length: int, held_bytes: int = HELD_BYTES) -> DataFrame:
    """(row, first, last): the runs of places in ``texts`` (row, text) where a repeated string starts.

    A string of ``length`` bytes is repeated if it starts at another place too,
    in any text.  Strings do not run from one text into the next.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for data, starts, rows, begins in _parts(batch.column("text"), length):
                known = Stretches(data)
                first, last, trigger = phrases(known, starts, length)
                own = np.searchsorted(begins, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(known.hashes(trigger, trigger + length // 2).view(np.int64)),
                    pa.array(known.hashes(first, last + length).view(np.int64)), pa.array(ids[rows[own]]),
                    pa.array(first - begins[own]), pa.array((last - first).astype(np.int32))],
                    names=["phrase", "context", "row", "first", "more"])

    parsed = texts.select("row", "text").mapInArrow(parse, "phrase long, context long, row long, first long, more int")
    alike, around = Window.partitionBy("phrase", "context"), Window.partitionBy("phrase")
    counted = (parsed.withColumns({"n": F.count("*").over(alike), "one": F.row_number().over(alike.orderBy("row", "first"))})
               .withColumn("open", (F.col("one") == 1) & (F.min("context").over(around) != F.max("context").over(around))))
    parsed = written(counted.where("n > 1 or open").select("phrase", "row", "first", (F.col("first") + F.col("more")).alias("last"),
                                                           (F.col("n") > 1).alias("repeated"), "open"), "phrases")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            size = 0
            for row, text, found in zip(*(batch.column(c) for c in ("row", "text", "found"))):
                data = memoryview(text.as_buffer())
                for f in found.as_py():
                    out.append((f["phrase"], row.as_py(), f["first"], bytes(data[f["first"]:f["last"] + length])))
                    size += len(out[-1][3])
                if size > SLICE_BYTES:
                    yield _context_batch(out)
                    out, size = [], 0
            if out:
                yield _context_batch(out)

    wanted = parsed.where("open").groupBy("row").agg(F.collect_list(F.struct("phrase", "first", "last")).alias("found"))
    cut = texts.join(wanted, "row").mapInArrow(contexts, "phrase long, row long, first long, bytes binary")

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        large = None
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < held_bytes:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            names = table["phrase"].to_numpy()
            # The last phrase may go on in the next batch.
            done = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
            begun = int(np.count_nonzero(names[:done] == large)) if large is not None else 0
            yield from _pending(table.slice(0, begun), length)
            yield from _ordered(table.slice(begun, done - begun), length)
            rest = table.slice(done)
            if rest.nbytes > held_bytes or names[-1] == large:
                yield from _pending(rest, length)
                large, held = names[-1], []
            else:
                held = rest.to_batches()
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            begun = int(np.count_nonzero(table["phrase"].to_numpy() == large)) if large is not None else 0
            yield from _pending(table.slice(0, begun), length)
            yield from _ordered(table.slice(begun), length)

    settled = written(cut.repartition(partitions(texts.sparkSession), "phrase").sortWithinPartitions("phrase")
                      .mapInArrow(order, "row long, first long, last long, suffix long"), "suffixes")
    # Phrases with too many contexts for one task: their suffixes meet by hash, and only counts are gathered.
    pending = settled.where("suffix is not null")
    twice = pending.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix")
    columns = "row", "first", "last"
    return (parsed.where("repeated").select(*columns).unionByName(settled.where("suffix is null").select(*columns))
            .unionByName(pending.join(twice, "suffix").select(*columns)))


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["phrase", "row", "first", "bytes"])


def _suffixes(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of its first ``length`` bytes, row, start) of each suffix that starts in the phrases."""
    column = table["bytes"].combine_chunks() if table["bytes"].num_chunks != 1 else table["bytes"].chunk(0)
    sizes = np.diff(np.frombuffer(column.buffers()[1], dtype="i4", count=len(column) + 1, offset=column.offset * 4)).astype(np.int64)
    data = np.frombuffer(b"".join(v.as_buffer() for v in column), dtype=np.uint8)
    many, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    at = np.repeat(begins, many) + inside
    return (Stretches(data).hashes(at, at + length), np.repeat(table["row"].to_numpy(), many),
            np.repeat(table["first"].to_numpy(), many) + inside)


def _ordered(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """The runs of suffixes that have an equal neighbour in order."""
    if len(table):
        suffix, rows, starts = _suffixes(table, length)
        order = np.argsort(suffix, kind="stable")
        same = np.diff(suffix[order]) == 0
        twice = np.zeros(len(suffix), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        if twice.any():
            row, first, last = _runs(rows[twice], starts[twice])
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(first), pa.array(last), pa.nulls(len(row), pa.int64())],
                                             names=["row", "first", "last", "suffix"])


def _pending(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Each suffix by itself, to be compared by a later shuffle."""
    for at in range(0, len(table), 4096):
        suffix, rows, starts = _suffixes(table.slice(at, 4096), length)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(starts), pa.array(starts), pa.array(suffix.view(np.int64))],
                                         names=["row", "first", "last", "suffix"])


def remove_repeats(docs: DataFrame, length: int = 200, held_bytes: int = HELD_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Each byte of a text (in UTF-8; null counts as empty) that lies in a string of
    ``length`` bytes occurring anywhere else is removed, in all its places;
    ``n_spans`` counts the removed stretches.  Equal rows repeat each other like
    any texts.  All rows and columns of ``docs`` stay; its columns must include
    doc_id and text, and of the four names above it may have none.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    runs = repeated_starts(keyed.select(F.col("_row").alias("row"), F.coalesce("text", F.lit("")).alias("text")),
                           length, held_bytes)
    found = runs.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("first", "last")).alias("_found"))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans int")
    def remove(text: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, runs in zip(text, found):
            data = np.frombuffer(t.as_buffer() if t.is_valid else b"", dtype=np.uint8)
            if not runs.is_valid:
                out.append((data.tobytes(), len(data), 0, 0))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, runs.values.field("first").to_numpy(), 1)
            np.add.at(change, runs.values.field("last").to_numpy() + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int32()}
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds.values())] if out else
                                          [pa.array([], k) for k in kinds.values()], names=list(kinds))

    return (keyed.join(found, "_row", "left").withColumn("_r", remove("text", "_found"))
            .select(*docs.columns, "_r.kept", "_r.n_bytes", "_r.n_removed", "_r.n_spans"))


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its passages of 200 bytes or more that occur elsewhere."""
    kept = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.col("n_spans").cast("long"), F.sha2("kept", 256).alias("kept_sha256"))


def text_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their repeated passages taken out of ``text``; characters cut in half go too.

    A column n_chars follows the text.
    """
    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([v.as_buffer().to_pybytes().decode("utf-8", "ignore") for v in kept], pa.string())

    kept = remove_repeats(docs)
    changed = F.col("n_removed") > 0
    kept = kept.withColumn("text", F.when(changed, readable("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
