"""Column functions on small rows built here, including odd ones."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from cdmforge.functions import (
    content_hash60,
    count_label,
    dotted_code,
    gender_concept,
    iso_date,
    natural_key,
    pipe_join,
    strict_us_date,
    surrogate_id,
    time_of_day,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_surrogate_id_vectors(spark):
    # 51-bit ids computed independently with hashlib for these invented keys
    got = one(spark, surrogate_id("k"), [("1-10-1-J189-Inpatient-J18.9",), ("PFR37003436",),
                                          ("abc",), (None,)], "k string")
    assert got == [1089973321736875, 1829776588648466, 23130610148603, None]


def test_natural_key_skips_nulls(spark):
    got = one(spark, natural_key("a", "b", "c"),
              [("a", None, "b"), ("a", "b", None), (None, None, None)], "a string, b string, c string")
    assert got == ["a-b", "a-b", ""]


def test_natural_key_formats_values(spark):
    df = spark.sql("SELECT 12L AS n, DATE'2021-03-04' AS d, TIMESTAMP_NTZ'2021-01-05 10:00:00.5' AS t, "
                   "TIMESTAMP_NTZ'2021-01-05 10:00:00' AS t0, 1234567891.0D AS x")
    assert df.select(natural_key("n", "d", "t", "t0", "x")).first()[0] == (
        "12-2021-03-04-2021-01-05 10:00:00.5-2021-01-05 10:00:00-1.234567891E9")


def test_dotted_code(spark):
    got = one(spark, dotted_code("c"), [("J189",), ("I10",), ("J18.9",), (None,), (" j189",)],
              "c string")
    assert got == ["J18.9", "I10.", "J18..9", None, " j1.89"]


def test_strict_us_date(spark):
    got = one(spark, strict_us_date("s"), [("02/12/2021",), ("02/30/2021",), ("1/5/2021",),
                                           ("junk",), ("2021-03-04",), ("",), (None,)], "s string")
    assert got == [dt.date(2021, 2, 12), None, None, None, None, None, None]


def test_iso_date(spark):
    got = one(spark, iso_date("s"), [("2021-03-04",), (" 2021-03-04 ",), ("03/04/2021",), ("",)],
              "s string")
    assert got == [dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None]


def test_count_label(spark):
    got = one(spark, count_label("n"), [(0,), (999,), (1500,), (2500000,), (1005,), (1004,),
                                        (999999,), (10**15,), (None,)], "n bigint")
    assert got == ["0.00", "999.00", "1.50k", "2.50m", "1.01k", "1.00k", "1000.00k", "1.00p", None]


def test_gender_concept_prefers_primary(spark):
    got = one(spark, gender_concept("p", "s"), [("U", "M"), ("F", "M"), (" F", None), ("X", "x"),
                                                (None, None), ("female", "FEMALE")],
              "p string, s string")
    assert got == [8507, 8532, 8532, 0, 0, 8532]


def test_pipe_join_is_null_if_any_part_null(spark):
    got = one(spark, pipe_join("a", "b"), [("x", "y"), ("x", None)], "a string, b string")
    assert got == ["x|y", None]


def test_time_of_day(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2021-01-05 17:03:04.25' AS t, CAST(NULL AS TIMESTAMP_NTZ) AS n")
    assert df.select(time_of_day("t"), time_of_day("n")).first() == ("17:03:04", None)


def test_content_hash_distinguishes_null_positions(spark):
    got = one(spark, content_hash60("a", "b"), [("x", None), (None, "x"), ("x", None)],
              "a string, b string")
    assert got[0] == got[2] and got[0] != got[1]
    assert all(0 <= v < 2**60 for v in got)


def test_no_python_evaluation_in_key_plan(spark):
    df = spark.createDataFrame([("a", 1)], "a string, b int").select(
        surrogate_id(natural_key("a", "b")), F.col("a"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "EvalPython" not in plan and "*(1) Project" in plan
