"""Product specifications extracted from datasheets.

The extraction output per datasheet is a JSON document holding an array
``response.specs`` of model objects.  product_specs turns it into one typed
row per model (the idp_product_specs table): documents that failed
(error_status set) or hold no array give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions import variant as V
from shoplake.sources import read_table

SPEC_COLUMNS = ["source_path", "model_name", "voltage_v", "max_torque_nm", "no_load_rpm",
                "chuck_capacity_mm", "weight_kg", "battery_platform"]


def specs_from_extractions(extractions: DataFrame) -> DataFrame:
    """spec_extractions rows -> idp_product_specs rows (one per extracted model)."""
    V.allow_repeated_keys(extractions.sparkSession)
    ok = extractions.where(F.col("error_status").isNull())
    doc = V.strict_variant("response")
    specs = F.try_variant_get(doc, "$.response.specs", "array<variant>")
    exploded = ok.select(F.col("path").alias("source_path"), F.explode(specs).alias("s"))
    s = F.col("s")
    return exploded.select(
        "source_path",
        V.as_string(V.field(s, "model_name")).alias("model_name"),
        V.as_double(V.field(s, "voltage_v")).alias("voltage_v"),
        V.as_double(V.field(s, "max_torque_nm")).alias("max_torque_nm"),
        V.as_int(V.field(s, "no_load_rpm")).alias("no_load_rpm"),
        V.as_double(V.field(s, "chuck_capacity_mm")).alias("chuck_capacity_mm"),
        V.as_double(V.field(s, "weight_kg")).alias("weight_kg"),
        V.as_string(V.field(s, "battery_platform")).alias("battery_platform"),
    )


def product_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The idp_product_specs table from the extraction output."""
    return specs_from_extractions(read_table(spark, base_dir, "spec_extractions"))


def _specs_and_products(spark: SparkSession, base_dir: str):
    from shoplake.plans import star
    return product_specs(spark, base_dir), star.dim_product(spark, base_dir)


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current product with the spec rows whose model name equals its name exactly."""
    specs, products = _specs_and_products(spark, base_dir)
    s = specs.select("model_name", "voltage_v", "max_torque_nm", "weight_kg", "battery_platform")
    j = products.join(s, products["name"] == s["model_name"], "left")
    return j.select("name", "category", "price_eur", "voltage_v", "max_torque_nm", "weight_kg",
                    "battery_platform")


def spec_lookup(spark: SparkSession, base_dir: str, model: str | None = "18V") -> DataFrame:
    """Spec rows whose lower-cased model name is LIKE '%model%' (wildcards in ``model`` act as written)."""
    specs = product_specs(spark, base_dir)
    if model is None:
        specs = specs.where(F.lit(False))
    else:
        pattern = "%" + model.lower().replace("\\", "\\\\") + "%"
        specs = specs.where(F.lower(F.col("model_name")).like(pattern))
    return specs.select("model_name", "voltage_v", "max_torque_nm",
                        F.col("no_load_rpm").cast("string").alias("no_load_rpm"), "weight_kg", "battery_platform")


def _torque_units(specs: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying spec rows joined to products by name, with units sold over all joined lines."""
    from shoplake.plans import star
    products = star.dim_product(spark, base_dir).select("product_id", "name")
    units = star.fact_purchase_line(spark, base_dir).groupBy("product_id").agg(F.sum("quantity").alias("_u"))
    matched = specs.join(products, specs["model_name"] == products["name"])
    with_units = matched.join(units, "product_id", "left")
    return with_units.groupBy("name", "max_torque_nm", "battery_platform").agg(
        F.coalesce(F.sum("_u"), F.lit(0)).cast("long").alias("units_sold"))


def top_torque_18v(spark: SparkSession, base_dir: str) -> DataFrame:
    """18V tools (platform exactly '18V') by maximum torque, with units sold."""
    specs = product_specs(spark, base_dir).where(F.col("battery_platform") == "18V")
    return _torque_units(specs, spark, base_dir)


def top_torque_18v_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-torque tool(s) whose platform contains '18v' in any case, ties kept."""
    specs = product_specs(spark, base_dir).where(
        F.lower(F.col("battery_platform")).contains("18v") & F.col("max_torque_nm").isNotNull())
    grouped = _torque_units(specs, spark, base_dir)
    best = grouped.select(F.max("max_torque_nm")).scalar()
    return grouped.where(F.col("max_torque_nm") == best)


def platform_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models per battery platform and how many are current catalogue products."""
    specs, products = _specs_and_products(spark, base_dir)
    models = specs.select("battery_platform", "model_name").distinct()
    per_platform = models.groupBy("battery_platform").agg(F.count("model_name").alias("models"))
    names = models.where(F.col("model_name").isNotNull())
    matched = names.join(products.select("product_id", "name"), names["model_name"] == products["name"]) \
        .select("battery_platform", "product_id").distinct()
    covered = matched.groupBy("battery_platform").agg(F.count(F.lit(1)).alias("catalogue_products")) \
        .withColumnRenamed("battery_platform", "_bp")
    j = per_platform.join(covered, per_platform["battery_platform"].eqNullSafe(covered["_bp"]), "left")
    return j.select("battery_platform", "models",
                    F.coalesce("catalogue_products", F.lit(0)).cast("long").alias("catalogue_products"))


def lightest_above_torque(spark: SparkSession, base_dir: str, min_torque_nm: float = 50.0) -> DataFrame:
    """Lightest spec row(s) with maximum torque above ``min_torque_nm`` (ties kept)."""
    cand = product_specs(spark, base_dir).where(
        (F.col("max_torque_nm") > F.lit(float(min_torque_nm))) & F.col("weight_kg").isNotNull())
    lightest = cand.select(F.min("weight_kg")).scalar()
    return cand.where(F.col("weight_kg") == lightest).select(
        "model_name", "max_torque_nm", "weight_kg", "battery_platform")


def rpm_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spec rows ranked by no-load speed, fastest first (ties share a rank)."""
    from shoplake.operators.ranking import global_rank
    specs = product_specs(spark, base_dir).where(F.col("no_load_rpm").isNotNull())
    ranked = global_rank(specs, "no_load_rpm", out="rpm_rank")
    return ranked.select("model_name", "battery_platform", "no_load_rpm", "rpm_rank")


def spec_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined rows and matched products of specs-to-catalogue by exact name, with side sizes."""
    from shoplake.operators.combine import side_by_side
    specs, products = _specs_and_products(spark, base_dir)
    joined = specs.join(products, specs["model_name"] == products["name"])
    return side_by_side(
        joined.agg(F.count(F.lit(1)).alias("joined_rows"), F.count_distinct("product_id").alias("matched_products")),
        products.agg(F.count(F.lit(1)).alias("product_rows")),
        specs.agg(F.count(F.lit(1)).alias("spec_rows")),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _num_sql(field: str) -> str:
    v = (f"(CASE WHEN json_type(e, '$.{field}') = 'OBJECT' THEN json_extract(e, '$.{field}.value') "
         f"ELSE json_extract(e, '$.{field}') END)")
    return (f"(CASE WHEN json_type({v}) IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT') THEN CAST({v} AS DOUBLE) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({v} ->> '$', '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({v} ->> '$' AS DOUBLE) END)")


def _str_sql(field: str) -> str:
    v = (f"(CASE WHEN json_type(e, '$.{field}') = 'OBJECT' THEN json_extract(e, '$.{field}.value') "
         f"ELSE json_extract(e, '$.{field}') END)")
    return f"(CASE WHEN json_type({v}) NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN {v} ->> '$' END)"


IDP_PRODUCT_SPECS_SQL = f"""
SELECT source_path, {_str_sql('model_name')} AS model_name, {_num_sql('voltage_v')} AS voltage_v,
       {_num_sql('max_torque_nm')} AS max_torque_nm,
       CASE WHEN {_num_sql('no_load_rpm')} = floor({_num_sql('no_load_rpm')})
            THEN TRY_CAST({_num_sql('no_load_rpm')} AS INTEGER) END AS no_load_rpm,
       {_num_sql('chuck_capacity_mm')} AS chuck_capacity_mm, {_num_sql('weight_kg')} AS weight_kg,
       {_str_sql('battery_platform')} AS battery_platform
FROM (SELECT path AS source_path, unnest(CAST(json_extract(response, '$.response.specs') AS JSON[])) AS e
      FROM spec_extractions
      WHERE error_status IS NULL AND json_valid(response)
        AND json_type(response, '$.response.specs') = 'ARRAY')"""

PRODUCT_SPECS_SQL = IDP_PRODUCT_SPECS_SQL


def _with_specs(body: str) -> str:
    from shoplake.plans.star import STAR_CTES_SQL
    return f"WITH {STAR_CTES_SQL}, idp_product_specs AS ({IDP_PRODUCT_SPECS_SQL}) {body}"


PRODUCT_CATALOG_SQL = _with_specs("""
SELECT p.name, p.category, p.price_eur, s.voltage_v, s.max_torque_nm, s.weight_kg, s.battery_platform
FROM dim_product p LEFT JOIN idp_product_specs s ON p.name = s.model_name""")

SPEC_LOOKUP_18V_SQL = _with_specs("""
SELECT model_name, voltage_v, max_torque_nm, CAST(no_load_rpm AS VARCHAR) AS no_load_rpm, weight_kg, battery_platform
FROM idp_product_specs WHERE lower(model_name) LIKE '%18v%'""")

_TORQUE_BODY = """
SELECT p.name, s.max_torque_nm, s.battery_platform, coalesce(sum(l.quantity), 0) AS units_sold
FROM idp_product_specs s JOIN dim_product p ON s.model_name = p.name
LEFT JOIN fact_purchase_line l ON l.product_id = p.product_id
WHERE {cond} GROUP BY p.name, s.max_torque_nm, s.battery_platform"""

TOP_TORQUE_18V_SQL = _with_specs(_TORQUE_BODY.format(cond="s.battery_platform = '18V'"))
TOP_TORQUE_18V_CONTAINS_SQL = _with_specs(f"""SELECT * FROM ({_TORQUE_BODY.format(
    cond="lower(s.battery_platform) LIKE '%18v%' AND s.max_torque_nm IS NOT NULL")}) t
WHERE max_torque_nm = (SELECT max(max_torque_nm) FROM ({_TORQUE_BODY.format(
    cond="lower(s.battery_platform) LIKE '%18v%' AND s.max_torque_nm IS NOT NULL")}))""")

PLATFORM_COVERAGE_SQL = _with_specs("""
SELECT s.battery_platform, count(DISTINCT s.model_name) AS models, count(DISTINCT p.product_id) AS catalogue_products
FROM idp_product_specs s LEFT JOIN dim_product p ON s.model_name = p.name GROUP BY s.battery_platform""")

LIGHTEST_ABOVE_50NM_SQL = _with_specs("""
SELECT model_name, max_torque_nm, weight_kg, battery_platform FROM idp_product_specs
WHERE max_torque_nm > 50.0 AND weight_kg = (SELECT min(weight_kg) FROM idp_product_specs
                                           WHERE max_torque_nm > 50.0 AND weight_kg IS NOT NULL)""")

RPM_RANK_SQL = _with_specs("""
SELECT model_name, battery_platform, no_load_rpm,
       CAST(rank() OVER (ORDER BY no_load_rpm DESC) AS INTEGER) AS rpm_rank
FROM idp_product_specs WHERE no_load_rpm IS NOT NULL""")

SPEC_JOIN_COVERAGE_SQL = _with_specs("""
SELECT (SELECT count(*) FROM idp_product_specs s JOIN dim_product p ON s.model_name = p.name) AS joined_rows,
       (SELECT count(DISTINCT p.product_id) FROM idp_product_specs s JOIN dim_product p ON s.model_name = p.name)
         AS matched_products,
       (SELECT count(*) FROM dim_product) AS product_rows,
       (SELECT count(*) FROM idp_product_specs) AS spec_rows""")
