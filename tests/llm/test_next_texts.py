"""The next document's text, also for tables and sessions too small to be cut into ranges."""

import pytest

from shoplake.llm.fingerprints import with_next_text


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_next_text(spark, partitions):
    # Made-up documents, one without text.
    docs = spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(tuple(r) for r in with_next_text(docs).collect()) == [(1, "a", ""), (2, "", "c"), (3, "c", "a")]
        assert with_next_text(docs.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
