"""Semantic layer and SQL surface agree with the jobs."""

from shoplake.plans import analytics, dashboard, semantic, specs
from shoplake.plans import sql_functions
from tests.conftest import assert_frames_close, spark_rows


def test_measures_agree_with_jobs(spark, sf_dir):
    rev = semantic.measure_by(spark, sf_dir, "revenue").first()[0]
    assert round(rev, 2) == dashboard.total_revenue(spark, sf_dir).first()[0]
    by_name = {r.name: r.product_revenue for r in
               semantic.measure_by(spark, sf_dir, "product_revenue", by="name", via="line_product").collect()}
    want = {r.product_name: r.revenue_eur for r in dashboard.revenue_by_product(spark, sf_dir).collect()}
    assert {k: round(v, 2) for k, v in by_name.items()} == want
    views = {r.name: r.product_views for r in
             semantic.measure_by(spark, sf_dir, "product_views", by="name", via="view_product").collect()}
    assert views == {r.product_name: r.view_count for r in dashboard.views_by_product(spark, sf_dir).collect()}


def test_filters(spark, sf_dir):
    added = semantic.apply_filter(spark, sf_dir, "carts_added")
    assert added.where("cart_action NOT IN ('add', 'increase')").count() == 0
    from shoplake.plans import funnel
    abandoned = semantic.apply_filter(spark, sf_dir, "abandoned_cart").groupBy("cart_id", "user_id").count()
    assert spark_rows(abandoned) == spark_rows(funnel.abandoned_carts(spark, sf_dir))


def test_sql_functions(spark, sf_dir):
    sql_functions.register(spark, sf_dir)
    assert_frames_close(spark.sql("SELECT * FROM product_performance_as_written()"),
                        analytics.product_performance_faithful(spark, sf_dir))
    got = spark_rows(spark.sql("SELECT * FROM product_specs_for('18V')"))
    assert got == spark_rows(specs.spec_lookup(spark, sf_dir, "18V"))
    assert_frames_close(spark.sql("SELECT * FROM revenue_by_country_table()"),
                        analytics.country_revenue_purchases(spark, sf_dir))
    keys = spark.sql("SELECT canonical_uuid(X'00112233445566778899AABBCCDDEEFF') AS k, canonical_uuid(NULL) AS n").first()
    assert keys.k == "00112233-4455-6677-8899-aabbccddeeff" and keys.n is None


def test_parameterised_sales(spark, sf_dir):
    sql_functions.register(spark, sf_dir)
    days = [r.purchase_day for r in dashboard.purchases_per_day(spark, sf_dir).collect() if r.purchase_day][:2]
    got = sql_functions.sales_for_dates(spark, days).first()[0]
    assert got == dashboard.sales_by_date(spark, sf_dir, days).first()[0]
    assert sql_functions.sales_for_dates(spark, []).first()[0] is None
    assert sql_functions.sales_for_dates(spark, None).first()[0] == dashboard.total_revenue(spark, sf_dir).first()[0]


def test_marker_and_files(spark, sf_dir, scratch_dir):
    import os
    import pyarrow.parquet as pq
    from shoplake.plans import raw_events
    from shoplake.plans.datasheets import list_datasheets
    from shoplake.sources import read_binary_files
    assert raw_events.marker_count(spark, sf_dir, "landing-check").first()[0] >= \
        raw_events.landing_marker_check(spark, sf_dir).groupBy().sum("raw_rows").first()[0]
    for r in pq.read_table(os.path.join(sf_dir, "datasheets.parquet")).to_pylist()[:3]:
        with open(os.path.join(scratch_dir, os.path.basename(r["path"])), "wb") as fh:
            fh.write(r["content"])
    files = read_binary_files(spark, scratch_dir)
    assert list_datasheets(files).count() == 3


def test_single_question_search(spark, sf_dir):
    from shoplake.plans import search
    rows = search.search_manuals(spark, sf_dir, "How do I replace the carbon brushes?").collect()
    assert 0 < len(rows) <= 5 and [r.rank for r in rows] == sorted(r.rank for r in rows)
