"""External tables, conforming to layouts, rule violations and cdm_source."""

from pyspark.sql import functions as F

from cdmforge import jobs
from cdmforge.operators.conform import conform
from cdmforge.plans.quality import list_violations
from cdmforge.sources.catalog import register_external


def test_register_external(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.createDataFrame([("H", 1), ("L", 2)], "v string, c int").write.parquet(path)
    name = register_external(spark, "lookup_t", path, database="cdm_test")
    register_external(spark, "lookup_t", path, database="cdm_test")
    assert spark.table(name).count() == 2


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x")], "b string, extra string")
    out = conform(df, "a int, b int, c string", {"a": 3})
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.first()) == (3, 7, None)
    assert dict(out.dtypes) == {"a": "int", "b": "int", "c": "string"}


def test_list_violations_treats_null_as_no_break(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    assert [r.x for r in list_violations(df, F.col("x") > 2).collect()] == [5]
    assert list_violations(df, "x > 0").count() == 2


def test_cdm_source_has_one_row_with_the_vocabulary_version(spark, sf001):
    rows = jobs.build_cdm_source(spark, sf001).collect()
    assert len(rows) == 1 and rows[0].vocabulary_version.startswith("v")
