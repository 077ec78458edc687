"""Groups of documents whose word shingles overlap, found by PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in few members, and
their sizes lie close together.  For each band of sizes the hashed members are
dealt to parts, each of three cells.  There are so many parts that in one of
them two similar sets differ in one member at most, and so agree in two of its
three cells.  The members in each pair of cells are a signature, and similar
sets share one.  Candidates are then compared member by member.

Equal sets are one class from the start.  Sets joined by signatures form candidate
groups, which are compared in blocks of bounded size.  A block returns only as
many links as it takes to connect its similar sets, so large groups cause no
flood of pairs.

Short texts with a common line form long chains of candidates.  So groups are first
compared by outlines: each member flips one of a few bits per member, and two sets
never differ in fewer members than their outlines do in bits.  This splits the
chains without losing a pair, and only what is left is compared member by member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.llm.components import components
from shoplake.llm.scratch import partitions, written
from shoplake.llm.shingles import scrambled, shingle_sets
from shoplake.sources import read_table

#: Parts beyond the needed number, so that sets with an empty signature are rare.
SPARE = 1
#: Sets compared at once with as many others, and shared members counted at once.
BLOCK, COLUMNS = 1024, 2048
#: Members of compared sets that are sorted at once, about.
MEMBERS = 2_000_000
#: Links or members that leave a task together, about.
SENT = 100_000
#: A signature as it is moved, with its set; its first bits name the bucket that it is in.
#: Signatures that agree by chance only cost a comparison.
PACKED = np.dtype([("low", "<u4"), ("high", "u1"), ("band", "u1"), ("node", "<i8")])
BUCKET_BITS = 12
#: Signatures that a task packs or joins at once, about.
HELD = 1_000_000
#: Growth of set sizes from band to band; near this value the signatures are fewest.
WIDTH = 1.7


def _bands() -> np.ndarray:
    """The largest set size of each band."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * WIDTH)))
    return np.array(tops)


def _own_bands(size: int, bands: np.ndarray, percent: int) -> list[int]:
    """The band of a set of this size, and each lower one that holds sizes similar to it."""
    own = int(np.searchsorted(bands, size))
    return [b for b in range(own, -1, -1) if b == own or size * percent <= int(bands[b]) * 100]


def signatures(members: np.ndarray, bands: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, their bands) of one sorted set of 64-bit hashes."""
    found, groups = [], []
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled(members))])
    for band in _own_bands(len(members), bands, percent):
        # The smaller of two similar sets is of this band, the larger at most as large as similarity allows.
        top = int(bands[band])
        differing = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        if not differing:
            continue  # only equal sets are similar
        parts = differing // 2 + 1 + (SPARE if differing > 15 else 0)
        # The cells are equal stretches of the hash range, and so of the sorted members.
        cuts = (np.arange(1, 3 * parts, dtype=np.float64) * (2.0 ** 64 / (3 * parts))).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(members, cuts), [len(members)]])
        sums, sizes = np.diff(total[at]).reshape(parts, 3), np.diff(at).reshape(parts, 3)
        pairs = np.stack([sums[:, 0] + sums[:, 1], sums[:, 1] + sums[:, 2], sums[:, 2] + sums[:, 0]], 1)
        empty = np.stack([sizes[:, 0] + sizes[:, 1], sizes[:, 1] + sizes[:, 2], sizes[:, 2] + sizes[:, 0]], 1) == 0
        names = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
        signed = scrambled(pairs + scrambled(names + np.uint64(1)))
        # Similar sets agree in more than SPARE parts, so empty pairs count only for sets with more of them.
        found.append(signed.ravel() if empty.any(1).sum() > parts - 1 - differing // 2 else signed[~empty])
        groups.append(np.full(len(found[-1]), band))
    return (np.concatenate(found), np.concatenate(groups)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))


def _named_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, node, members) of each text; equal sets have one node."""
    for row, members in shingle_sets(batch.column("text"), words):
        yield row, int(scrambled(scrambled(members + np.uint64(5)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0]), members


def _described(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, node) of each document; the node is null for texts without words."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(members), node if len(members) else None) for _, node, members in _named_sets(batch, words)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*found))],
                                                 names=["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, node long")


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(bucket, content) of the signatures of each set, once per task: many are packed into one row (PACKED)."""
    bands = _bands()

    def packed(found: list[np.ndarray], of: list[np.ndarray], nodes: list[int]) -> pa.RecordBatch:
        signed = np.concatenate(found)
        order = np.argsort(signed)
        signed = signed[order]
        content = np.empty(len(signed), PACKED)
        content["low"], content["high"] = signed & np.uint64(0xFFFFFFFF), (signed >> np.uint64(32)) & np.uint64(0xFF)
        content["band"] = np.concatenate(of)[order]
        content["node"] = np.repeat(np.array(nodes, np.int64), list(map(len, found)))[order]
        bucket = (signed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(first, len(signed)).astype(np.int32) * PACKED.itemsize
        rows = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(content.tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(bucket[first]), rows], names=["bucket", "content"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, of, nodes, held = [], [], [], 0
        for batch in batches:
            for _, node, members in _named_sets(batch, words):
                if node in seen or not len(members):
                    continue
                seen.add(node)
                signed, own = signatures(members, bands, percent)
                if len(signed):
                    found.append(signed)
                    of.append(own)
                    nodes.append(node)
                    held += len(signed)
                if held > HELD:
                    yield packed(found, of, nodes)
                    found, of, nodes, held = [], [], [], 0
        if held:
            yield packed(found, of, nodes)

    return docs.select("text").mapInArrow(sign, "bucket int, content binary")


def _joined(content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, the first row with the same signature for each, one row per signature) of packed signatures.

    Only rows of another set than the first one's are returned.
    """
    key = content["band"].astype(np.int64) << 40 | content["high"].astype(np.int64) << 32 | content["low"]
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    other = content["node"][order] != content["node"][first]
    return order[other], first[other], order[new]


def _candidates(signed: DataFrame) -> DataFrame:
    """(a, b), each a band and a node: links between sets that share a signature, as few as connect them."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, held = None, [], 0

        def links() -> Iterator[pa.RecordBatch]:
            nonlocal parts, held
            content = np.frombuffer(b"".join(parts), PACKED)
            rows, firsts, kept = _joined(content)
            # Of each signature one set stays, which the rest of the bucket is linked to.
            parts, held = [content[kept].tobytes()], 0
            for low in range(0, len(rows), SENT):
                a, b = content[rows[low:low + SENT]], content[firsts[low:low + SENT]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (a["band"].astype(np.int32), a["node"].copy(), b["node"].copy())], names=["band", "a", "b"])

        for batch in batches:
            for bucket, own in zip(batch.column("bucket").to_pylist(), batch.column("content").to_pylist()):
                if bucket != now or held > HELD * PACKED.itemsize:
                    if held:
                        yield from links()
                    if bucket != now:
                        now, parts, held = bucket, [], 0
                parts.append(own)
                held += len(own)
        if held:
            yield from links()

    return (signed.repartition(partitions(signed.sparkSession), "bucket").sortWithinPartitions("bucket")
            .mapInArrow(join, "band int, a long, b long")
            .select(*(F.struct("band", F.col(c).alias("node")).alias(c) for c in ("a", "b"))))


def _outlines(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, band, content) of each set in each of its bands: its size, then its outline of 2 to 4 bits per member."""
    bands = _bands()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for _, node, members in _named_sets(batch, words):
                if node in seen or not len(members):
                    continue
                seen.add(node)
                for band in _own_bands(len(members), bands, percent):
                    bits = max(64, 1 << int(2 * bands[band] - 1).bit_length())
                    flips = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    found.append((node, band, np.int64(len(members)).tobytes() + np.packbits(flips.astype(np.uint8)).tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.binary()))],
                                                 names=["node", "band", "content"])

    return docs.select("text").mapInArrow(outline, "node long, band int, content binary")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, content) of each set, once per task: its members."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sets, held = [], [], 0
            for row, node, members in _named_sets(batch, words):
                if node not in seen and len(members):
                    seen.add(node)
                    nodes.append(node)
                    sets.append(members.tobytes())
                    held += len(members)
                if nodes and (held > SENT or row == len(batch) - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(sets, pa.binary())], names=["node", "content"])
                    nodes, sets, held = [], [], 0

    return docs.select("text").mapInArrow(take, "node long, content binary")


def _links(numbers: list[int], alike: np.ndarray) -> list[tuple[int, int]]:
    """As few links as connect all that the pairs in ``alike`` connect."""
    left, out = np.ones(len(numbers), dtype=bool), []
    for i, number in enumerate(numbers):
        edge = np.array([i] if left[i] else [], dtype=np.int64)
        left[i] = False
        while len(edge):
            edge = np.flatnonzero(alike[edge].any(0) & left)
            left[edge] = False
            out += [(number, numbers[j]) for j in edge.tolist()]
    return out


def _by_rows(test: Callable[[slice], np.ndarray], n: int) -> np.ndarray:
    """The rows of a table of truth values, computed a few at a time."""
    return np.concatenate([test(slice(a, a + 128)) for a in range(0, n, 128)])


def _maybe_similar(contents: list[bytes], percent: int) -> np.ndarray:
    """Which outlines of one band differ in no more bits than similar sets may in members."""
    held = np.frombuffer(b"".join(contents), np.uint8).reshape(len(contents), -1)
    sizes = np.ascontiguousarray(held[:, :8]).view(np.int64).ravel()
    agree = np.zeros((len(held), len(held)), dtype=np.float32)
    for low in range(8, held.shape[1], COLUMNS // 8):
        signs = np.unpackbits(held[:, low:low + COLUMNS // 8], axis=1).astype(np.float32)
        signs -= np.float32(0.5)
        agree += signs @ signs.T
    # Two bits give a quarter where they agree and its negative where they differ.
    bits = 8 * (held.shape[1] - 8)
    return _by_rows(lambda r: (100 + percent) * (bits / 2 - 2 * agree[r].astype(np.float64))
                    <= (100 - percent) * (sizes[r, None] + sizes), len(held))


def _similar(contents: list[bytes], percent: int) -> np.ndarray:
    """Which sets are similar."""
    members = [np.frombuffer(c, np.uint64) for c in contents]
    sizes = np.array(list(map(len, members)))
    shared = np.zeros((len(members), len(members)), dtype=np.float32)
    # Members are hashes in order, so each stretch of the hash range can be counted on its own.
    stretches = 1 + int(sizes.sum()) // MEMBERS
    cuts = np.arange(1, stretches, dtype=np.float64) * (2.0 ** 64 / stretches)
    at = np.array([[0, *np.searchsorted(m, cuts.astype(np.uint64)), len(m)] for m in members])
    for i in range(stretches):
        _count_shared([m[a:b] for m, a, b in zip(members, at[:, i], at[:, i + 1])], shared)
    return _by_rows(lambda r: (100 + percent) * shared[r].astype(np.float64) >= percent * (sizes[r, None] + sizes), len(members))


def _count_shared(members: list[np.ndarray], shared: np.ndarray) -> None:
    """Add to ``shared`` how many members each two sets have in common."""
    n = len(members)
    flat, owner = np.concatenate(members), np.repeat(np.arange(n, dtype=np.int32), list(map(len, members)))
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    again = np.append(False, flat[1:] == flat[:-1])
    code = np.cumsum(~again) - 1
    several = np.bincount(code)[code] > 1
    code, owner = code[several], owner[several]
    code = np.cumsum(np.append(False, code[1:] != code[:-1])) if len(code) else code
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        a, b = np.searchsorted(code, [low, low + COLUMNS])
        held = np.zeros((n, min(COLUMNS, int(code[-1]) + 1 - low)), dtype=np.float32)
        held[owner[a:b], code[a:b] - low] = 1
        shared += held @ held.T


def _compared(groups: DataFrame, sets: DataFrame, alike: Callable[[list[bytes], int], np.ndarray], percent: int) -> DataFrame:
    """Links (a, b) within groups (component, node, ...), compared in blocks of BLOCK sets by BLOCK sets.

    ``sets`` holds the content that ``alike`` compares, by node and what else both have.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, numbers, contents = None, [], []

        def done() -> Iterator[pa.RecordBatch]:
            found = _links(numbers, alike(contents, percent)) if len(numbers) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

        for batch in batches:
            for *key, node, own in zip(*(batch.column(c).to_pylist() for c in ("component", "i", "j", "node", "content"))):
                if key != now:
                    yield from done()
                    now, numbers, contents = key, [], []
                if numbers and node == numbers[-1]:
                    continue  # a copy from another task
                numbers.append(node)
                contents.append(own)
        yield from done()

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each block meets every other once; a lone block meets itself.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, F.col("own")).alias("i"), F.greatest(x, F.col("own")).alias("j")))
    met = F.when(F.col("blocks") == 1, meets).otherwise(F.filter(meets, lambda m: m.i != m.j))
    placed = (groups.join(blocks, "component").withColumn("own", own)
              .select(*groups.columns, F.explode(met).alias("m")).select(*groups.columns, "m.i", "m.j"))
    keys = "component", "i", "j"
    # Groups grow with the table, so neither side is ever broadcast.
    return (placed.hint("merge").join(sets, [c for c in groups.columns if c in sets.columns]).repartition(partitions(groups.sparkSession), *keys)
            .sortWithinPartitions(*keys, "node").mapInArrow(compare, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    Documents link when their sets of shingles of ``words`` words have a
    similarity of ``percent`` / 100 or more; component_id is the smallest doc_id
    that links lead to.  Null, empty and blank texts have no shingles and stand
    alone.  ``doc_id`` names a document: rows that repeat one are returned each,
    and a null doc_id has a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = written(_described(docs, words), "shingles")
    # Sets that share a signature, directly or through others of their band, are candidates of one group.
    candidates = components(_candidates(_signed(docs, words, percent))).select("component", "node.band", "node.node")
    candidates = components(_compared(candidates, _outlines(docs, words, percent), _maybe_similar, percent))
    named = components(_compared(candidates, _sets(docs, words), _similar, percent))
    grouped = described.join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(firsts, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document by 4-word shingles and a similarity of 0.85."""
    return similar_groups(read_table(spark, base_dir, "documents"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, with the columns it came with.

    Documents without words are alike only if their rows are equal.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    # Equal rows share a key; the first one stays.
    order = Window.partitionBy("_row").orderBy("_row")
    return (keyed.join(chosen, "_row", "left_semi").withColumn("_copy", F.row_number().over(order))
            .where("_copy = 1").select(*docs.columns))
