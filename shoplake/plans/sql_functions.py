"""SQL surface: the base tables as temporary views plus SQL functions.

``register(spark, base_dir)`` makes the star schema queryable from SQL,
registers ``canonical_uuid(BINARY)`` and three table functions:
``product_performance_as_written()`` (the one-pass join, fan-out included),
``revenue_by_country_table()`` and ``product_specs_for(model STRING)``.
Catalyst inlines SQL functions into the calling plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F

from shoplake.functions.keys import register_sql_functions
from shoplake.plans import analytics, quality, specs
from shoplake.plans.manuals import manual_chunks


def register(spark: SparkSession, base_dir: str) -> None:
    for name, df in quality.base_tables(spark, base_dir).items():
        df.createOrReplaceTempView(name)
    manual_chunks(spark, base_dir).createOrReplaceTempView("manual_chunks")
    register_sql_functions(spark)
    # The functions select from the jobs themselves, so each rule is stated once.
    analytics.product_performance_faithful(spark, base_dir).createOrReplaceTempView("product_performance_rows")
    analytics.country_revenue_purchases(spark, base_dir).createOrReplaceTempView("country_revenue_rows")
    for name, view in (("product_performance_as_written", "product_performance_rows"),
                       ("revenue_by_country_table", "country_revenue_rows")):
        columns = ", ".join(f"{c} {kind}" for c, kind in spark.table(view).dtypes)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({columns}) RETURN SELECT * FROM {view}")
    spec_rows = specs.product_specs(spark, base_dir).select(
        "model_name", "voltage_v", "max_torque_nm", F.col("no_load_rpm").cast("string"), "weight_kg", "battery_platform")
    spec_rows.createOrReplaceTempView("spec_rows")
    columns = ", ".join(f"{c} {kind}" for c, kind in spec_rows.dtypes)
    # A backslash in the model is an ordinary character; % and _ are wildcards.
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION product_specs_for(model STRING) RETURNS TABLE ({columns})
                  RETURN SELECT * FROM spec_rows WHERE lower(model_name) LIKE '%' || lower(model) || '%' ESCAPE '~'""")


def sales_for_dates(spark: SparkSession, dates: list | None):
    """Revenue of the selected days through parameterised SQL (NULL selects all days).

    Needs the views of :func:`register`.  The date list is bound as a named
    parameter, never pasted into the SQL text.
    """
    from datetime import date as _date
    if dates is None:
        return spark.sql("SELECT round(sum(total_eur), 2) AS revenue_eur FROM fact_purchase")
    arr = [d if isinstance(d, _date) else _date.fromisoformat(str(d)) for d in dates]
    if not arr:
        return spark.sql("SELECT round(sum(total_eur), 2) AS revenue_eur FROM fact_purchase WHERE false")
    return spark.sql(
        "SELECT round(sum(total_eur), 2) AS revenue_eur FROM fact_purchase "
        "WHERE array_contains(:dates, to_date(created_at))",
        args={"dates": F.array(*[F.lit(d) for d in arr])})
