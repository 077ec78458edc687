"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is a set of digests of its paragraphs, long ones cut into pieces.  Each
digest falls into one cell of each of three tables; a cell keeps the number of
digests in it and their exclusive or.  Subtracting the sketches of two versions
leaves the digests that only one of them has.  Peeling takes the digests out of
cells that hold a single one, which empties further cells.  Where cells stay
full the sketch was too small, and larger ones are tried.  All steps are SQL
functions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplake.llm.scratch import partitions, written
from shoplake.sources import read_table

#: Characters of a piece, under 63; the last piece of a paragraph may be shorter.
PIECE = 48
#: Cells of each of the three tables in a stored fingerprint.
STORED_CELLS = 8


def digests(text: Column) -> Column:
    """The distinct digests of the pieces of a text's paragraphs; null counts as an empty text.

    A change so touches only the rest of its paragraph, and never the pieces
    before it.  The last six bits hold the piece's length plus one.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PIECE}}}"), F.lit(0))
    # A text without any letter has one empty piece.
    return F.array_distinct(F.transform(
        F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit(""))),
        lambda part: F.xxhash64(part).bitwiseAND(F.lit(-64)).bitwiseOR((F.length(part) + 1).cast("long"))))


def _weight(digest: Column) -> Column:
    return digest.bitwiseAND(F.lit(63))


def _weights(found: str) -> Column:
    return F.aggregate(found, F.lit(0.0), lambda total, d: total + _weight(d))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(77))


def _place(digest: Column, table: int, cells: Column) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(table)), cells)


def stored_fingerprint(found: str) -> Column:
    """A small sketch as text: per cell the number of digests and their exclusive or, in hexadecimal."""
    def cell(table: int, at: int) -> Column:
        inside = F.filter(found, lambda d: _place(d, table, F.lit(STORED_CELLS)) == at)
        return F.concat(F.hex(F.size(inside)), F.lit(":"),
                        F.hex(F.aggregate(inside, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))))

    return F.concat_ws(",", *(cell(t, i) for t in range(3) for i in range(STORED_CELLS)))


def _summed(rows: DataFrame) -> DataFrame:
    """One row per cell in use."""
    return (rows.groupBy("id", "cells", "at.table", "at.place")
            .agg(F.sum("at.n").alias("n"), F.bit_xor("at.digest").alias("digest"), F.bit_xor("at.check").alias("check"))
            .where((F.col("n") != 0) | (F.col("digest") != 0) | (F.col("check") != 0)))


def _entry(table: int, place: Column, n: Column, digest: Column) -> Column:
    return F.struct(F.lit(table).alias("table"), place.cast("long").alias("place"), n.cast("long").alias("n"),
                    digest.alias("digest"), _check(digest).alias("check"))


def differences(pairs: DataFrame, room: float, rounds: int = 9) -> DataFrame:
    """(id, differing, stuck) of each pair (id, mine, theirs) of digest arrays.

    ``differing`` is the total weight of the digests that only one side has and
    ``stuck`` the number of cells that could not be peeled.  ``room`` sets the
    cells per table for each digest.  ``pairs`` must be partitioned by id; no
    step moves rows between partitions.
    """
    size = F.size("mine") + F.size("theirs")
    cells = F.pow(F.lit(2.0), F.ceil(F.log2(size * room + 4))).cast("long")
    signed = F.concat(F.transform("mine", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))),
                      F.transform("theirs", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))
    # Digests of both sides cancel each other before they reach the three tables.
    left = (pairs.select("id", cells.alias("cells"), F.explode(signed).alias("s"))
            .select("id", "cells", "s.d", "s.n"))
    digest, n = F.col("d"), F.col("n")
    sketch = _summed(left.select("id", "cells", F.explode(F.array(
        *(_entry(t, _place(digest, t, F.col("cells")), n, digest) for t in range(3)))).alias("at")))
    for again in range(rounds):
        table, digest, n = again % 3, F.col("digest"), F.col("n")
        alone = (F.col("table") == table) & (F.abs("n") == 1) & (F.col("check") == _check(digest))
        # The weight of a digest found alone goes to the one cell of table 3; the other tables lose the digest.
        none = F.lit(0).cast("long")
        noted = F.struct(F.lit(3).alias("table"), none.alias("place"), _weight(digest).alias("n"),
                         none.alias("digest"), none.alias("check"))
        found = F.array(noted, *(
            _entry(t, _place(digest, t, F.col("cells")), -n, digest) for t in range(3) if t != table))
        same = F.array(F.struct("table", "place", "n", "digest", "check"))
        sketch = _summed(sketch.select("id", "cells", F.explode(F.when(alone, found).otherwise(same)).alias("at")))
    weighed = F.col("table") == 3
    return sketch.groupBy("id").agg(F.sum(F.when(weighed, F.col("n")).otherwise(0)).cast("double").alias("differing"),
                                    F.count_if(~weighed).alias("stuck"))


def _compared(pairs: DataFrame, room: float) -> DataFrame:
    """(id, all, off, stuck) of each pair: the weight of both sides, what differs of it, and the cells not peeled.

    A digest takes far more memory as three counted cells than in its row, so the
    pairs are dealt to twice the usual number of tasks.
    """
    dealt = pairs.repartition(2 * partitions(pairs.sparkSession), "id")
    # The join holds this side in memory while the sketches are peeled, so the digests are summed first.
    whole = dealt.select("id", (_weights("mine") + _weights("theirs")).alias("all"))
    return whole.join(differences(dealt, room), "id", "left").select(
        "id", "all", F.coalesce("differing", F.lit(0.0)).alias("off"), F.coalesce("stuck", F.lit(0)).alias("stuck"))


def likeness(pairs: DataFrame) -> DataFrame:
    """(id, near) of each pair (id, mine, theirs): the weight both share, of all weight, from 0 to 1.

    Pairs whose sketch was too small are tried again with four times the cells
    until all are peeled.
    """
    room, done = 0.4, None
    while True:
        tried = written(_compared(pairs, room), "likeness")
        good = tried.where("stuck = 0").select("id", ((F.col("all") - F.col("off")) / (F.col("all") + F.col("off"))).alias("near"))
        done = good if done is None else done.unionByName(good)
        stuck = tried.where("stuck > 0").select("id")
        if stuck.isEmpty():
            return done
        pairs, room = pairs.join(stuck, "id", "left_semi"), room * 4


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the text of the next document, by ascending doc_id, as ``next_text``.

    The first document follows the last.  Null texts count as empty; null ids
    come first, and equal ids follow a hash of their texts.  The documents are
    cut into ranges of doc_id; a copy of each range's first document closes the
    range before it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    n = partitions(docs.sparkSession)
    bounds = rows.stat.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    cuts = F.split(F.lit(",".join(str(int(b)) for b in sorted(set(bounds)))), ",") if bounds else F.array()
    cuts = cuts.cast("array<long>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda b: b <= F.coalesce("doc_id", F.lit(-(1 << 63))))))
    order = Window.orderBy("range")
    # One row per range.
    firsts = (rows.groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("first"))
              .select(F.col("first.doc_id").alias("first_id"), F.col("first.tie").alias("first_tie"),
                      F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy())).alias("before")))
    placed = rows.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie")), "left")
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("copy"))
    other = F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))
    spread = placed.select("doc_id", "text", "tie", F.explode(
        F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, other))).alias("at"))
    following = Window.partitionBy("at.range").orderBy("at.copy", "doc_id", "tie")
    return (spread.withColumn("next_text", F.lead("text").over(following)).where(~F.col("at.copy"))
            .select("doc_id", "text", "next_text"))


def fingerprinted_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version has the last half of its characters replaced by the first
    ones of the next document.  ``near_next`` compares with the next document.
    """
    docs = with_next_text(read_table(spark, base_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    sets = written(docs.withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), digests(F.col("text")).alias("own"),
        digests(F.col("edited")).alias("changed"), digests(F.col("next_text")).alias("following")), "digests")
    pairs = sets.select(F.explode(F.array(
        F.struct((F.col("row") * 2).alias("id"), F.col("own").alias("mine"), F.col("changed").alias("theirs")),
        F.struct((F.col("row") * 2 + 1).alias("id"), F.col("own").alias("mine"), F.col("following").alias("theirs")))).alias("p")).select("p.*")
    near = (likeness(pairs).groupBy(F.floor(F.col("id") / 2).alias("row"))
            .agg(F.max(F.when(F.col("id") % 2 == 0, F.col("near"))).alias("near_edited"),
                 F.max(F.when(F.col("id") % 2 == 1, F.col("near"))).alias("near_next")))
    return sets.join(near, "row").select(
        "doc_id", "n_chars", "edited_sha256", stored_fingerprint("own").alias("fingerprint"),
        stored_fingerprint("changed").alias("edited_fingerprint"), "near_edited", "near_next")
