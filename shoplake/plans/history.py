"""The history of the product dimension (SCD type 2): every version with the span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.functions.keys import canonical_uuid
from shoplake.operators.cdc import CHANGE_TYPE, DELETE, SEQUENCE, latest_changes
from shoplake.plans.star import _canonical_sql
from shoplake.sources import read_table

#: Stretches of the commit order that one key's changes are spread over.
STRETCHES = 32


def versions(changes: DataFrame, key: str = "id", stretches: int = STRETCHES) -> DataFrame:
    """Each change of a log that is no delete, with ``valid_from`` and ``valid_to``.

    A version is valid from its own sequence up to the next one of its key, deletes
    included; the last one has no end.  Rows without key or sequence and preimages are
    no versions, and rows equal in both are one.

    The log is cut into stretches of the commit order with about equally many changes.
    Within one, the next change of a key is the following row; the last row of a
    stretch takes the first change of the key's next one.  So a key with a large
    share of all changes is not sorted in one task.
    """
    # One row for each change: the winner among its copies.
    whole = latest_changes(changes, [key, SEQUENCE]).drop("_deleted")
    cuts = changes.agg(F.percentile_approx(SEQUENCE, [i / stretches for i in range(1, stretches)], 1000)).first()[0] or []
    cut = whole.withColumn("_stretch", F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c < F.col(SEQUENCE))))
    inside = Window.partitionBy(key, "_stretch").orderBy(SEQUENCE)
    firsts = cut.groupBy(F.col(key).alias("_key"), F.col("_stretch").alias("_in")).agg(F.min(SEQUENCE).alias("_first"))
    # A key has at most as many rows here as there are stretches.
    after = firsts.withColumn("_after", F.lead("_first").over(Window.partitionBy("_key").orderBy("_in"))).drop("_first")
    spans = cut.withColumn("_next", F.lead(SEQUENCE).over(inside)).join(
        after, (F.col(key) == F.col("_key")) & (F.col("_stretch") == F.col("_in")))
    live = F.col(CHANGE_TYPE).isNull() | (F.col(CHANGE_TYPE) != DELETE)
    return (spans.where(live).withColumns({"valid_from": F.col(SEQUENCE), "valid_to": F.coalesce("_next", "_after")})
            .drop("_stretch", "_key", "_in", "_next", "_after"))


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product with its span in the commit order."""
    log = read_table(spark, base_dir, "lb_products_history").select("id", "name", "description", "price_eur", CHANGE_TYPE, SEQUENCE)
    return versions(log).select(canonical_uuid("id").alias("product_id"), "valid_from", "valid_to", "name",
                                F.col("description").alias("category"), "price_eur")


PRODUCT_VERSIONS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id, _sort_by) * FROM lb_products_history
           WHERE id IS NOT NULL AND _sort_by IS NOT NULL AND coalesce(_pg_change_type, '') <> 'update_preimage'),
s AS (SELECT *, lead(_sort_by) OVER (PARTITION BY id ORDER BY _sort_by) AS valid_to FROM c)
SELECT {_canonical_sql('id')} AS product_id, _sort_by AS valid_from, valid_to, name, description AS category, price_eur
FROM s WHERE coalesce(_pg_change_type, '') <> 'delete'"""
