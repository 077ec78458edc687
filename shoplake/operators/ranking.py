"""Ranking without funnelling a whole table through one task.

A window with ORDER BY but no PARTITION BY sorts every row in a single
task.  ``global_rank`` computes the same competition rank (1 + number of
rows with a strictly better value; ties share a rank; NULLs last) as a
distributed job:

1. count rows per distinct value (partial aggregation, so a value shared
   by a large share of all rows costs one row per input partition);
2. range-partition the distinct values in rank order and, inside each
   partition, sum the counts of the better values before each one;
3. add the total of all earlier partitions (one row per partition, a
   size bounded by the partition count, hence safe to broadcast);
4. join the rank back to the rows on the value.

``top_k_with_ties`` keeps the rows ranked at most k; Spark plans the
filter on ``rank()`` as a per-partition limit before the final window,
so only about k rows per partition reach the last task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _ordering(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def value_ranks(df: DataFrame, col: str, descending: bool = True, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """(value, rank) for each distinct value of ``col`` (NULL included, ranked last)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = _ordering(col, descending)
    parted = counts.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id())
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = parted.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    # One row per partition: the running total of earlier partitions.
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_pid")
    return ranked.select(col, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out))


def global_rank(df: DataFrame, col: str, descending: bool = True, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a competition rank of ``col`` (ties share, gaps follow, NULLs last)."""
    ranks = value_ranks(df, col, descending, out, partitions).withColumnRenamed(col, "_v")
    joined = df.join(ranks, df[col].eqNullSafe(ranks["_v"]), "inner")
    return joined.drop("_v")


def top_k_with_ties(df: DataFrame, col: str, k: int, out: str = "rank",
                    descending: bool = True) -> DataFrame:
    """Rows whose competition rank by ``col`` is at most k (all ties at rank k kept)."""
    w = Window.orderBy(_ordering(col, descending))
    return df.withColumn(out, F.rank().over(w).cast("int")).where(F.col(out) <= k)
