"""A Merkle manifest of a table: one digest for all rows, and proofs for single ones.

Each row is a leaf, and the rows of one source, in order, are a tree.  At every
level the first node of a run asks for its siblings by their computed indices (for
runs of two, that is the index XOR 1), one equijoin brings them, and the run's
digests together give the parent.  The roots of the sources are the leaves of a
last tree.

A leaf's proof is what its run holds besides it, at each level up to the root.
Proofs are put together from the root downwards, one for each run, so that the
long upper parts are never stored for single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.llm.scratch import partitions, written

#: The parts of a row that its leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values, each written as its number of bytes, ":" and its text; null is "-"."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with the tree they belong to, their index in it and its size.

    A tree is named by the place of its first row in the whole.  Rows are dealt out by
    ranges, so a large tree spreads over many tasks; only the totals of its parts meet.
    """
    placed = written(rows.repartitionByRange(partitions(rows.sparkSession), tree, *order)
                     .sortWithinPartitions(tree, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33).alias("_part")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(tree, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
             .select(F.col(tree).alias("_of"), F.col("_part").alias("_in"), F.min("_first").over(whole).alias("tree"),
                     (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                     F.sum("_n").over(whole).alias("size")))
    return (placed.join(parts, F.col(tree).eqNullSafe(F.col("_of")) & (part == F.col("_in")))
            .withColumn("index", F.col("_at") + F.col("_shift")).drop("_of", "_in", "_at", "_shift"))


def _grown(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """(the runs of each level, from the leaves up, and the roots) of trees with ``nodes`` (tree, size, index, digest)."""
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        first = nodes.where(F.col("index") % fanout == 0)
        asked = first.select("tree", "size", (F.col("index") / fanout).cast("long").alias("run"), F.explode(
            F.sequence("index", F.least(F.col("index") + fanout, F.col("size")) - 1)).alias("index"))
        runs = (asked.join(nodes.select("tree", "index", "digest"), ["tree", "index"])
                .groupBy("tree", "size", "run").agg(F.array_sort(F.collect_list(F.struct("index", "digest"))).alias("of"))
                .select("tree", "size", "run", F.col("of.digest").alias("digests")))
        levels.append(written(runs, "runs"))
        # A tree that is down to one node keeps it.
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / fanout).alias("size"), F.col("run").alias("index"), F.when(
            F.col("size") == 1, F.get("digests", F.lit(0))).otherwise(F.sha2(F.array_join("digests", ""), 256)).alias("digest"))
        largest = -(-largest // fanout)
    return levels, nodes


def _proven(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` (tree, index, ...) with ``steps``, the digests left and right of each node on the way to the root.

    ``roots`` has (tree, steps, ...), where the steps go on from there; its other columns are added too.
    """
    above = roots.withColumn("index", F.lit(0).cast("long"))
    kept = [c for c in roots.columns if c not in ("tree", "steps")]
    own = F.struct(F.array_join(F.slice("digests", 1, F.col("slot")), "").alias("left"),
                   F.array_join(F.slice("digests", F.col("slot") + 2, fanout), "").alias("right"))
    steps = F.when(F.col("size") == 1, F.col("steps")).otherwise(F.concat(F.array(own), "steps"))
    for runs in reversed(levels[1:]):
        above = (runs.join(above.withColumnRenamed("index", "run"), ["tree", "run"])
                 .select("*", F.posexplode("digests").alias("slot", "_"))
                 .select("tree", (F.col("run") * fanout + F.col("slot")).alias("index"), steps.alias("steps"), *kept))
    if not levels:
        return leaves.join(above, ["tree", "index"])
    runs = levels[0].drop("size").join(above.withColumnRenamed("index", "run"), ["tree", "run"])
    return (leaves.withColumns({"run": (F.col("index") / fanout).cast("long"), "slot": (F.col("index") % fanout).cast("int")})
            .join(runs, ["tree", "run"]).withColumn("steps", steps).drop("run", "slot", "digests"))


def manifest(docs: DataFrame, received: dict[str, str] | None = None, fanout: int = 16) -> DataFrame:
    """The manifest of ``docs`` (COVERED), and whether a received copy of each row belongs to it.

    Leaves ascend by doc_id in the tree of their source; up to ``fanout`` nodes share
    a parent.  Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (over
    the digests of the proof), folded_root and verified.  ``received`` names, for parts
    of a row, the columns that hold them as received; folded_root is what the received
    row and the proof lead to, and verified tells whether that is the root.

    Null values have leaves of their own, and null sources are one tree, the first.
    Rows that share a doc_id are ordered by their leaves.  No rows give no rows.
    Other columns are ignored.
    """
    theirs = {**{c: c for c in COVERED}, **(received or {})}
    leaves = written(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), leaf_digest([F.col(c) for c in COVERED]).alias("leaf"),
        leaf_digest([F.col(theirs[c]) for c in COVERED]).alias("received")), "leaves")
    leaves = written(_in_order(leaves, "source", "doc_id", "leaf").drop("source"), "leaves")
    levels, subroots = _grown(leaves.select("tree", "size", "index", F.col("leaf").alias("digest")), fanout)
    # The trees are named in the order of their sources.
    tops = written(_in_order(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("source"), F.col("digest").alias("subroot")),
                             "all", "source").drop("all"), "subroots")
    upper, root = _grown(tops.select("tree", "size", "index", F.col("subroot").alias("digest")), fanout)
    root = root.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    above = _proven(tops, upper, root, fanout).select(F.col("source").alias("tree"), "subroot", "root", "steps")
    folded = F.aggregate("steps", F.col("received"), lambda under, s: F.sha2(F.concat(s["left"], under, s["right"]), 256))
    return (_proven(leaves, levels, above, fanout)
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
