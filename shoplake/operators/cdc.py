"""Change-log operators: current state (SCD type 1), snapshot diff, apply.

A change log holds full row images with a change type
(insert / update_preimage / update_postimage / delete) and a commit
sequence.  The current state per key is the row with the highest sequence,
whatever order the rows arrived in; a winning delete removes the key, and a
key inserted again after its delete is present again.

The collapse is an aggregation, not a sort: ``max_by(struct(row), seq)``
per key is combined map-side (partial aggregation), so only one candidate
per key and input partition crosses the shuffle.  A key holding a large
share of all changes therefore costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.operators.combine import side_by_side

CHANGE_TYPE = "_pg_change_type"
SEQUENCE = "_sort_by"
INSERT, PREIMAGE, POSTIMAGE, DELETE = "insert", "update_preimage", "update_postimage", "delete"

# Tie-break among rows of one key with equal sequence (redeliveries are
# identical, so this only makes the choice deterministic).
def _type_rank(change_type: str = CHANGE_TYPE) -> Column:
    ct = F.col(change_type)
    return F.when(ct == DELETE, 3).when(ct == POSTIMAGE, 2).when(ct == INSERT, 1).otherwise(0)


def usable_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                   seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Drop rows that can never define state: null key, null sequence, preimages.

    Preimages are dropped before the merge; kept, an update's old image
    could win a tie and regress the row.
    """
    cond = F.col(seq).isNotNull() & (F.col(change_type).isNull() | (F.col(change_type) != PREIMAGE))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return changes.where(cond)


def latest_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                   seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Winning change per key, deletes included as tombstones.

    Output: the key columns, every other column of the winning row, and
    ``_deleted`` (boolean).  Tombstones matter for incremental merging: a
    late, older row must not revive a deleted key.
    """
    valid = usable_changes(changes, keys, seq, change_type)
    others = [c for c in valid.columns if c not in keys]
    order = F.struct(F.col(seq), _type_rank(change_type).alias("_rank"))
    winners = valid.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_w"))
    return winners.select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in others],
        (F.col(f"_w.{change_type}") == DELETE).alias("_deleted"),
    )


def current_state(changes: DataFrame, keys: Sequence[str] = ("id",),
                  seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Current state (SCD type 1) of a change log: one row per live key."""
    latest = latest_changes(changes, keys, seq, change_type)
    return latest.where(~F.col("_deleted")).drop("_deleted")


def current_state_by_window(changes: DataFrame, keys: Sequence[str] = ("id",),
                            seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Same result as :func:`current_state`, written as ROW_NUMBER over a window.

    Kept as the second, independent form of the collapse: rank all usable
    rows per key by sequence, keep the first, then drop delete winners.
    Deletes stay in the ranking as tombstones; filtering them out before
    ranking would make an older version of a deleted row look live.
    The aggregate form is preferred at scale (no per-key sort).
    """
    valid = usable_changes(changes, keys, seq, change_type)
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc(), _type_rank(change_type).desc())
    ranked = valid.withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") == 1) & ((F.col(change_type) != DELETE) | F.col(change_type).isNull())) \
        .drop("_rn")


def state_at(changes: DataFrame, upto: Column | int, keys: Sequence[str] = ("id",),
             seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Current state computed only from changes with sequence <= ``upto``."""
    bound = upto if isinstance(upto, Column) else F.lit(upto)
    return current_state(changes.where(F.col(seq) <= bound), keys, seq, change_type)


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  compare: Sequence[str], change_col: str = "change_type") -> DataFrame:
    """Change rows that turn snapshot ``old`` into snapshot ``new``.

    Only in new -> 'insert' (new values); only in old -> 'delete' (old
    values); in both and different in any compared column (NULL equals
    NULL) -> 'update_preimage' (old values) and 'update_postimage' (new
    values); identical -> nothing.  One full outer join on the key.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    joined = o.join(n, on=list(keys), how="full_outer")
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    kinds = (
        F.when(in_new & ~in_old, F.array(F.lit(INSERT)))
        .when(in_old & ~in_new, F.array(F.lit(DELETE)))
        .when(changed, F.array(F.lit(PREIMAGE), F.lit(POSTIMAGE)))
        .otherwise(F.array().cast("array<string>"))
    )
    exploded = joined.select("*", F.explode(kinds).alias(change_col))
    use_new = F.col(change_col).isin(INSERT, POSTIMAGE)
    return exploded.select(
        *keys, change_col,
        *[F.when(use_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in compare],
    )


def apply_diff(old: DataFrame, diff: DataFrame, keys: Sequence[str],
               change_col: str = "change_type") -> DataFrame:
    """Apply change rows from :func:`snapshot_diff` to a snapshot.

    Keys with a delete or preimage row leave; insert and postimage rows
    enter.  ``apply_diff(old, snapshot_diff(old, new)) == new``.
    """
    cols = old.columns
    leaving = diff.where(F.col(change_col).isin(DELETE, PREIMAGE)).select(*keys)
    entering = diff.where(F.col(change_col).isin(INSERT, POSTIMAGE)).select(*cols)
    kept = old.join(leaving, on=list(keys), how="left_anti")
    return kept.unionByName(entering)


def change_log_profile(changes: DataFrame, table_name: str, keys: Sequence[str] = ("id",),
                       seq: str = SEQUENCE, change_type: str = CHANGE_TYPE) -> DataFrame:
    """One-row health profile of a change log.

    Counts rows, null keys, null sequences, each change type, redelivered
    rows (rows minus distinct rows) and keys live in the current state.
    Identical rows are grouped once; every counter follows from the groups
    (copies share key, sequence and type), and the collapse for the live
    keys runs over the distinct rows, which gives the same state.
    """
    groups = changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("long")

    counters = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        rows_where(key_null).alias("null_keys"),
        rows_where(F.col(seq).isNull()).alias("null_sequence"),
        rows_where(F.col(change_type) == INSERT).alias("inserts"),
        rows_where(F.col(change_type) == PREIMAGE).alias("update_preimages"),
        rows_where(F.col(change_type) == POSTIMAGE).alias("update_postimages"),
        rows_where(F.col(change_type) == DELETE).alias("deletes"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("redelivered"),
    )
    live = current_state(groups.drop("_copies"), keys, seq, change_type).agg(
        F.count(F.lit(1)).alias("live_keys"))
    row = side_by_side(counters, live)
    return row.select(F.lit(table_name).alias("table_name"), "rows", "null_keys", "null_sequence", "inserts",
                      "update_preimages", "update_postimages", "deletes", "redelivered", "live_keys")
