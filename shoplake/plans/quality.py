"""Data-quality jobs over the base tables: key checks, relationships, profiles.

The base tables declare keys that nothing enforces, so these jobs count
violations.  Each check reduces a table to per-key counts first; orphan
checks are anti joins of distinct keys, never of raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.variant import allow_repeated_keys, strict_variant
from shoplake.plans import decode, star
from shoplake.plans.decode import EVENT_CTES_SQL
from shoplake.plans.manuals import MANUAL_CHUNKS_SQL, manual_chunks, preparation_failed
from shoplake.plans.specs import IDP_PRODUCT_SPECS_SQL, product_specs
from shoplake.plans.star import STAR_CTES_SQL
from shoplake.sources import read_table


def base_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The seven base tables by name."""
    return {
        "dim_product": star.dim_product(spark, base_dir),
        "dim_customer": star.dim_customer(spark, base_dir),
        "fact_purchase": star.fact_purchase(spark, base_dir),
        "fact_purchase_line": star.fact_purchase_line(spark, base_dir),
        "event_view_item": decode.event_view_item(spark, base_dir),
        "event_add_to_cart": decode.event_add_to_cart(spark, base_dir),
        "idp_product_specs": product_specs(spark, base_dir),
    }


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """(key_name, key, n) for several key columns of one table in a single pass.

    Each row is exploded into one (key name, value) pair per key and the
    pairs are counted with partial aggregation, so the table is read once
    however many checks use it.  NULL values form a row with NULL ``key``.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key"))
                                for k in keys]))
    return df.select(pairs.alias("kv")).groupBy("kv.key_name", "kv.key").agg(F.count(F.lit(1)).alias("n"))


# Key columns counted per base table (every key used by a check below).
TABLE_KEYS = {
    "dim_product": ["product_id", "name"],
    "dim_customer": ["customer_id"],
    "fact_purchase": ["purchase_id", "customer_id", "cart_id"],
    "fact_purchase_line": ["purchase_line_id", "purchase_id", "product_id"],
    "event_view_item": ["product_id", "user_id"],
    "event_add_to_cart": ["product_id", "cart_id", "user_id"],
    "idp_product_specs": ["source_path", "model_name"],
}


def all_key_counts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    tables = base_tables(spark, base_dir)
    return {t: key_counts(tables[t], keys) for t, keys in TABLE_KEYS.items()}


def _tagged(counts: DataFrame, uses: list[tuple[str, str, str]]) -> DataFrame:
    """Per-key counts of one table, once for each (key column, check, side) in ``uses`` that they feed."""
    names = dict.fromkeys(key for key, _, _ in uses)
    fed = F.coalesce(*[F.when(F.col("key_name") == name, F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(side).alias("side")) for key, check, side in uses if key == name]))
        for name in names])
    return counts.where(F.col("key_name").isin(*names)).select(F.explode(fed).alias("use"), "key", "n").select(
        "use.check", "use.side", "key", "n")


def _tagged_tables(counts: dict[str, DataFrame], uses: list[tuple[str, str, str, str]]) -> list[DataFrame]:
    """One frame per table in ``uses`` (table, key column, check, side), so that no table is read again for another check."""
    return [_tagged(counts[table], [use[1:] for use in uses if use[0] == table])
            for table in dict.fromkeys(use[0] for use in uses)]


def _per_check_key(parts: list[DataFrame]) -> DataFrame:
    """(check, key, n_a, n_b): the two sides' row counts per key value of every check, in one shuffle."""
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("check", "key").agg(
        F.sum(F.when(F.col("side") == "a", F.col("n"))).alias("n_a"),
        F.sum(F.when(F.col("side") == "b", F.col("n"))).alias("n_b"))


# Key checks: name -> (table, key column, whether NULL keys count as violations).
KEY_CHECKS = {
    "pk_dim_product": ("dim_product", "product_id", True),
    "pk_dim_customer": ("dim_customer", "customer_id", True),
    "pk_fact_purchase": ("fact_purchase", "purchase_id", True),
    "pk_fact_purchase_line": ("fact_purchase_line", "purchase_line_id", True),
    "pk_idp_product_specs": ("idp_product_specs", "source_path", True),
    "uq_fact_purchase_cart_id": ("fact_purchase", "cart_id", False),
}
# Foreign keys: name -> (child table, child key, parent table, parent key).
FOREIGN_KEYS = {
    "fk_fact_purchase_customer": ("fact_purchase", "customer_id", "dim_customer", "customer_id"),
    "fk_fact_purchase_line_purchase": ("fact_purchase_line", "purchase_id", "fact_purchase", "purchase_id"),
    "fk_fact_purchase_line_product": ("fact_purchase_line", "product_id", "dim_product", "product_id"),
    "fk_event_view_item_product": ("event_view_item", "product_id", "dim_product", "product_id"),
    "fk_event_add_to_cart_product": ("event_add_to_cart", "product_id", "dim_product", "product_id"),
}


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the informational primary, unique and foreign keys of the base tables.

    Key checks: NULL keys (where they count) plus rows beyond the first per
    key.  Foreign keys: child rows with a non-null key no parent row has.
    All checks come out of one grouping by (check, key) over the per-table
    key counts.
    """
    uses = [(t, c, name, "a") for name, (t, c, _) in KEY_CHECKS.items()]
    for name, (ct, ck, pt, pk) in FOREIGN_KEYS.items():
        uses += [(ct, ck, name, "a"), (pt, pk, name, "b")]
    per_key = _per_check_key(_tagged_tables(all_key_counts(spark, base_dir), uses))
    counts_nulls = F.col("check").isin(*[n for n, (_, _, nulls) in KEY_CHECKS.items() if nulls])
    is_fk = F.col("check").startswith("fk_")
    violation = (F.when(is_fk, F.when(F.col("key").isNotNull() & F.col("n_b").isNull(), F.col("n_a")))
                 .when(F.col("key").isNull(), F.when(counts_nulls, F.col("n_a")))
                 .otherwise(F.col("n_a") - 1))
    per_check = per_key.groupBy("check").agg(F.sum(violation).alias("_v"))
    names = spark.createDataFrame([(n,) for n in [*KEY_CHECKS, *FOREIGN_KEYS]], "constraint_name string")
    j = names.join(per_check, names["constraint_name"] == per_check["check"], "left")
    return j.select("constraint_name", F.coalesce("_v", F.lit(0)).cast("long").alias("violations"))


# Declared relationships: name -> (left table, left key, right table, right key, cardinality).
RELATIONSHIPS = {
    "spec_product": ("idp_product_specs", "model_name", "dim_product", "name", "one_to_one"),
    "line_product": ("fact_purchase_line", "product_id", "dim_product", "product_id", "many_to_one"),
    "line_purchase": ("fact_purchase_line", "purchase_id", "fact_purchase", "purchase_id", "many_to_one"),
    "purchase_customer": ("fact_purchase", "customer_id", "dim_customer", "customer_id", "many_to_one"),
    "view_product": ("event_view_item", "product_id", "dim_product", "product_id", "many_to_one"),
    "cart_product": ("event_add_to_cart", "product_id", "dim_product", "product_id", "many_to_one"),
    "cart_purchase": ("event_add_to_cart", "cart_id", "fact_purchase", "cart_id", "many_to_one"),
    "view_cart": ("event_view_item", "user_id", "event_add_to_cart", "user_id", "many_to_many"),
}


def relationship_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched left rows and repeated keys on each side of every declared relationship.

    Both sides' per-key counts of every relationship go through one grouping
    by (relationship, key); NULL keys are left out.
    """
    uses = []
    for name, (lt, lk, rt, rk, _) in RELATIONSHIPS.items():
        uses += [(lt, lk, name, "a"), (rt, rk, name, "b")]
    per_key = _per_check_key(_tagged_tables(all_key_counts(spark, base_dir), uses)).where(F.col("key").isNotNull())
    stats = per_key.groupBy("check").agg(
        F.sum(F.when(F.col("n_a").isNotNull() & F.col("n_b").isNull(), F.col("n_a"))).alias("_u"),
        F.count_if(F.col("n_a") > 1).alias("_lr"), F.count_if(F.col("n_b") > 1).alias("_rr"))
    names = spark.createDataFrame([(n, spec[4]) for n, spec in RELATIONSHIPS.items()],
                                  "relationship string, cardinality string")
    j = names.join(stats, names["relationship"] == stats["check"], "left")
    return j.select("relationship", "cardinality",
                    F.coalesce("_u", F.lit(0)).cast("long").alias("left_unmatched"),
                    F.coalesce("_lr", F.lit(0)).cast("long").alias("left_repeated"),
                    F.coalesce("_rr", F.lit(0)).cast("long").alias("right_repeated"))


# Timestamp column profiled per base table (None: the table has none).
TS_COLUMNS = {
    "dim_product": None, "dim_customer": None, "fact_purchase": "created_at", "fact_purchase_line": None,
    "event_view_item": "ingest_timestamp", "event_add_to_cart": "source_timestamp", "idp_product_specs": None,
}


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and newest timestamp of each base table."""
    t = base_tables(spark, base_dir)
    rows = []
    for name, ts in TS_COLUMNS.items():
        max_ts = F.max(ts) if ts else F.lit(None).cast("timestamp")
        rows.append(t[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                F.lit(ts).cast("string").alias("ts_column"), max_ts.alias("max_ts")))
    return reduce(DataFrame.unionByName, rows)


def document_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, failed documents and produced rows of spec extraction and manual preparation."""
    ext = read_table(spark, base_dir, "spec_extractions")
    prep = read_table(spark, base_dir, "prepared_manuals")
    spec_docs = ext.agg(F.count(F.lit(1)).alias("documents"),
                        F.count_if(F.col("error_status").isNotNull()).alias("failed"))
    spec_rows = product_specs(spark, base_dir).agg(F.count(F.lit(1)).alias("produced"))
    allow_repeated_keys(spark)
    doc = strict_variant("search_document")
    man_docs = prep.agg(F.count(F.lit(1)).alias("documents"), F.count_if(preparation_failed(doc)).alias("failed"))
    man_rows = manual_chunks(spark, base_dir).agg(F.count(F.lit(1)).alias("produced"))

    def stage(name: str, docs: DataFrame, produced: DataFrame) -> DataFrame:
        s = docs.unionByName(produced, allowMissingColumns=True)
        return s.agg(F.lit(name).alias("stage"), F.max("documents").alias("documents"),
                     F.max("failed").alias("failed"), F.max("produced").alias("produced"))

    return stage("spec_extraction", spec_docs, spec_rows).unionByName(
        stage("manual_preparation", man_docs, man_rows))


_BASE = f"WITH {STAR_CTES_SQL}, {EVENT_CTES_SQL}, idp_product_specs AS ({IDP_PRODUCT_SPECS_SQL})"


def _pk(table: str, key: str, name: str, nulls: bool = True) -> str:
    null_part = f"count(*) FILTER (WHERE {key} IS NULL) + " if nulls else ""
    return (f"SELECT '{name}' AS constraint_name, {null_part}"
            f"(count({key}) - count(DISTINCT {key})) AS violations FROM {table}")


def _fk(child: str, ck: str, parent: str, pk: str, name: str) -> str:
    return (f"SELECT '{name}', count(*) FROM {child} WHERE {ck} IS NOT NULL "
            f"AND {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")


CONSTRAINT_VIOLATIONS_SQL = _BASE + "\n" + "\nUNION ALL ".join([
    _pk("dim_product", "product_id", "pk_dim_product"),
    _pk("dim_customer", "customer_id", "pk_dim_customer"),
    _pk("fact_purchase", "purchase_id", "pk_fact_purchase"),
    _pk("fact_purchase_line", "purchase_line_id", "pk_fact_purchase_line"),
    _pk("idp_product_specs", "source_path", "pk_idp_product_specs"),
    _pk("fact_purchase", "cart_id", "uq_fact_purchase_cart_id", nulls=False),
    _fk("fact_purchase", "customer_id", "dim_customer", "customer_id", "fk_fact_purchase_customer"),
    _fk("fact_purchase_line", "purchase_id", "fact_purchase", "purchase_id", "fk_fact_purchase_line_purchase"),
    _fk("fact_purchase_line", "product_id", "dim_product", "product_id", "fk_fact_purchase_line_product"),
    _fk("event_view_item", "product_id", "dim_product", "product_id", "fk_event_view_item_product"),
    _fk("event_add_to_cart", "product_id", "dim_product", "product_id", "fk_event_add_to_cart_product"),
])


def _rel(name: str, lt: str, lk: str, rt: str, rk: str, card: str) -> str:
    return f"""SELECT '{name}' AS relationship, '{card}' AS cardinality,
  (SELECT count(*) FROM {lt} WHERE {lk} IS NOT NULL AND {lk} NOT IN (SELECT {rk} FROM {rt} WHERE {rk} IS NOT NULL))
    AS left_unmatched,
  (SELECT count(*) FROM (SELECT {lk} FROM {lt} WHERE {lk} IS NOT NULL GROUP BY {lk} HAVING count(*) > 1))
    AS left_repeated,
  (SELECT count(*) FROM (SELECT {rk} FROM {rt} WHERE {rk} IS NOT NULL GROUP BY {rk} HAVING count(*) > 1))
    AS right_repeated"""


RELATIONSHIP_CHECK_SQL = _BASE + "\n" + "\nUNION ALL ".join(
    _rel(n, lt, lk, rt, rk, c) for n, (lt, lk, rt, rk, c) in RELATIONSHIPS.items())

TABLE_PROFILE_SQL = _BASE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, "
    + (f"'{ts}' AS ts_column, max({ts}) AS max_ts" if ts else
       "CAST(NULL AS VARCHAR) AS ts_column, CAST(NULL AS TIMESTAMP) AS max_ts")
    + f" FROM {n}" for n, ts in TS_COLUMNS.items())

DOCUMENT_STATUS_COUNTS_SQL = f"""
SELECT 'spec_extraction' AS stage, (SELECT count(*) FROM spec_extractions) AS documents,
       (SELECT count(*) FROM spec_extractions WHERE error_status IS NOT NULL) AS failed,
       (SELECT count(*) FROM ({IDP_PRODUCT_SPECS_SQL})) AS produced
UNION ALL
SELECT 'manual_preparation', (SELECT count(*) FROM prepared_manuals),
       (SELECT count(*) FROM prepared_manuals WHERE NOT json_valid(search_document)
          OR coalesce(json_type(search_document, '$.error_status'), 'NULL') <> 'NULL'),
       (SELECT count(*) FROM ({MANUAL_CHUNKS_SQL}))"""
