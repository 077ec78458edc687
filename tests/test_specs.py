"""Spec extraction and spec-ranking jobs against independent SQL, plus edge rows."""

import pytest

from shoplake.plans import specs as S
from tests.conftest import assert_same_rows, duck_for, spark_rows

CASES = [
    (S.product_specs, S.PRODUCT_SPECS_SQL),
    (S.product_catalog, S.PRODUCT_CATALOG_SQL),
    (S.spec_lookup, S.SPEC_LOOKUP_18V_SQL),
    (S.top_torque_18v, S.TOP_TORQUE_18V_SQL),
    (S.top_torque_18v_contains, S.TOP_TORQUE_18V_CONTAINS_SQL),
    (S.platform_coverage, S.PLATFORM_COVERAGE_SQL),
    (S.lightest_above_torque, S.LIGHTEST_ABOVE_50NM_SQL),
    (S.rpm_rank, S.RPM_RANK_SQL),
    (S.spec_join_coverage, S.SPEC_JOIN_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_specs_match_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


def test_extraction_edge_rows(spark):
    # Made-up extraction output covering wrapped values, numbers as text and failures.
    rows = [
        ("a", None, '{"response":{"specs":[{"model_name":{"value":"A 1"},"voltage_v":"12.5",'
                    '"max_torque_nm":" 3","no_load_rpm":8600.0,"weight_kg":"1,5","battery_platform":12}]}}'),
        ("b", None, '{"response":{"specs":[{"model_name":"B","no_load_rpm":"77.5","weight_kg":{"value":null}}]}}'),
        ("c", "PARSE_ERROR", '{"response":{"specs":[{"model_name":"C"}]}}'),
        ("d", None, '{"response":{"specs":[]}}'),
        ("e", None, '{"response":'),
        ("f", None, None),
    ]
    df = spark.createDataFrame(rows, "path string, error_status string, response string")
    got = spark_rows(S.specs_from_extractions(df))
    assert got == [
        ("a", "A 1", 12.5, None, 8600, None, None, "12"),
        ("b", "B", None, None, None, None, None, None),
    ]


def test_spec_lookup_parameters(spark, sf_dir):
    assert S.spec_lookup(spark, sf_dir, None).count() == 0
    everything = S.product_specs(spark, sf_dir).where("model_name IS NOT NULL").count()
    assert S.spec_lookup(spark, sf_dir, "").count() == everything
    assert S.spec_lookup(spark, sf_dir, "kdl_18v").count() >= S.spec_lookup(spark, sf_dir, "kdl 18v").count()


def test_text_after_json_is_invalid(spark):
    from shoplake.functions.variant import strict_variant
    texts = ['{"a": 1}', '{"a": 1} tail', '{"a": 1}, {"a": 2}', '{"a": 1', "", None, "[1, 2]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i for r in rows.where(strict_variant("t").isNotNull()).collect()}
    assert got == {0, 6}
