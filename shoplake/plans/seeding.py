"""Bringing the shop to its seed: which products to change and which accounts to create.

The seed lists the catalogue the shop should offer and accounts it should have.
Products are compared by name with the current ones.  Accounts are candidates, each of
which counts as existing for those after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.keys import canonical_uuid
from shoplake.operators.cdc import current_state
from shoplake.plans import star
from shoplake.plans.star import _canonical_sql, _current_sql
from shoplake.session import materialise
from shoplake.sources import read_table

PRODUCT_VALUES = ["description", "price_eur", "image_url", "long_description"]


def catalog_changes(desired: DataFrame, current: DataFrame) -> DataFrame:
    """What to do with each product, by exact name: 'insert', 'update', 'delete' or 'keep'.

    Both sides have a name and PRODUCT_VALUES; ``current`` also has product_id.  Names
    are unique in ``desired``; current products that share one are each judged.
    """
    wanted = desired.select("name", F.struct(*PRODUCT_VALUES).alias("wanted"))
    held = current.select("name", "product_id", F.struct(*PRODUCT_VALUES).alias("held"))
    both = wanted.join(held, "name", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"wanted.{c}").eqNullSafe(F.col(f"held.{c}")) for c in PRODUCT_VALUES])
    action = (F.when(F.col("held").isNull(), "insert").when(F.col("wanted").isNull(), "delete")
              .when(same, "keep").otherwise("update"))
    return both.select("name", "product_id", action.alias("action"), *[F.col(f"wanted.{c}").alias(c) for c in PRODUCT_VALUES])


def catalog_sync_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes that turn the current products into the seed's catalogue."""
    seed = read_table(spark, base_dir, "shop_seed").where(F.col("product.name").isNotNull())
    # Of several records with one name the last counts.
    desired = seed.groupBy("product.name").agg(F.max_by("product", "seed_no").alias("p")).select("p.*")
    current = current_state(read_table(spark, base_dir, "lb_products_history"))
    return catalog_changes(desired, current.select("*", canonical_uuid("id").alias("product_id")))


def insert_decisions(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """``candidates`` (seed_no, id, email) with the decision on each, as if taken one after another.

    'id_exists' and 'email_taken' refer to ``existing`` (id, email) and to candidates
    accepted earlier; all others are an 'insert'.  A null e-mail is never taken.

    A candidate that comes first for both its id and its e-mail among the undecided is
    accepted, since nothing before it can stand in its way.  That settles all it
    blocks, and the next ones come first.  So the number of passes is the length of
    the longest chain of candidates that depend on each other, not their number.
    """
    taken = existing.where(F.col("email").isNotNull()).select("email").distinct()
    ids = existing.select("id").distinct()
    left = materialise(candidates.join(ids, "id", "left_anti").join(taken, "email", "left_anti").select("seed_no", "id", "email"))
    accepted = [left.limit(0)]
    while not left.isEmpty():
        first_of_id = left.groupBy("id").agg(F.min("seed_no").alias("seed_no"))
        first_of_mail = left.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("seed_no").alias("seed_no")) \
            .select("seed_no").unionByName(left.where(F.col("email").isNull()).select("seed_no"))
        now = materialise(left.join(first_of_id.select("seed_no"), "seed_no", "left_semi")
                          .join(first_of_mail, "seed_no", "left_semi").select(left.columns))
        accepted.append(now)
        left = materialise(left.join(now.select("id"), "id", "left_anti").join(now.select("email"), "email", "left_anti")
                           .select(left.columns))
    inserted = reduce(DataFrame.unionByName, accepted)
    # The id counts before the e-mail, but only if it was there in time.
    owners = inserted.select("id", F.col("seed_no").alias("since")).unionByName(ids.withColumn("since", F.lit(None).cast("long")))
    known = owners.withColumn("before", F.lit(True))
    judged = candidates.join(known, "id", "left")
    decision = (F.when(F.col("since") == F.col("seed_no"), "insert")
                .when(F.col("before") & (F.col("since").isNull() | (F.col("since") < F.col("seed_no"))), "id_exists")
                .otherwise("email_taken"))
    return judged.select(*candidates.columns, decision.alias("decision"))


def account_insert_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which accounts of the seed to create, in the order of their numbers."""
    account = F.col("account")
    candidates = read_table(spark, base_dir, "shop_seed").where(account["id"].isNotNull()).select(
        "seed_no", canonical_uuid(account["id"]).alias("id"), account["email"].alias("email"))
    existing = star.accounts_current(spark, base_dir).select(F.col("customer_id").alias("id"), "email")
    return insert_decisions(candidates, existing).select("seed_no", F.col("id").alias("account_id"), "email", "decision")


CATALOG_SYNC_PLAN_SQL = f"""
WITH wanted AS (SELECT DISTINCT ON (product.name) product.* FROM shop_seed WHERE product.name IS NOT NULL
                ORDER BY product.name, seed_no DESC),
held AS ({_current_sql('lb_products_history')})
SELECT coalesce(w.name, h.name) AS name, {_canonical_sql('h.id')} AS product_id,
  CASE WHEN h.name IS NULL THEN 'insert' WHEN w.name IS NULL THEN 'delete'
       WHEN (w.description, w.price_eur, w.image_url, w.long_description) IS NOT DISTINCT FROM
            (h.description, h.price_eur, h.image_url, h.long_description) THEN 'keep' ELSE 'update' END AS action,
  w.description, w.price_eur, w.image_url, w.long_description
FROM wanted w FULL JOIN held h ON w.name = h.name"""
