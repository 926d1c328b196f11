"""Curated lookups pass only from finished releases; values and reports that depend on details."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdmforge.functions import plain_number, time_of_day
from cdmforge.plans.quality import events_by_visit_type, person_fact_summary
from cdmforge.plans.release import Release, create_release_tables
from cdmforge.config import ReleaseParams
from cdmforge.sources.feeds import FeedFolder, MissingInputError
from cdmforge.sources.store import TableStore


def test_unfinished_release_hands_on_nothing(spark, tiny, tmp_path):
    create_release_tables(spark, f"{tmp_path}/old")
    new = Release(spark, tiny, f"{tmp_path}/new", ReleaseParams(), f"{tmp_path}/old")
    supplied = spark.read.parquet(f"{tiny}/test_code_correction.parquet").count()
    assert supplied and new.table("code_corrections").count() == supplied


def test_supplied_table_replaces_an_empty_inherited_one(spark, tiny, tmp_path):
    old = TableStore(spark, f"{tmp_path}/old")
    layout = Release(spark, tiny, f"{tmp_path}/x", ReleaseParams()).empty("unit_crosswalk")
    old.write("unit_crosswalk", layout)
    new = Release(spark, tiny, f"{tmp_path}/new", ReleaseParams(), f"{tmp_path}/old")
    assert new.table("unit_crosswalk").count() == spark.read.parquet(f"{tiny}/unit_code_map.parquet").count() > 0


def test_optional_table_without_a_column_fails_by_name(spark, tmp_path):
    spark.createDataFrame([(1,)], "care_site_id int").write.parquet(f"{tmp_path}/care_site.parquet")
    folder = FeedFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="location_id"):
        folder.read_optional("care_site")
    assert folder.read_optional("vocabulary") is None


def test_time_of_day_in_a_zone_that_skips_the_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 02:30:00' AS t").select(time_of_day("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "02:30:00"


def test_plain_numbers(spark):
    values = {" 12.5 ": 12.5, "7": 7.0, "-.5": -0.5, "1e2": 100.0, "5f": None, "5d": None, "NaN": None, "Infinity": None,
              "<5": None, "": None, None: None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.n for r in df.select("v", plain_number("v").alias("n")).collect()} == values


def test_repeated_visit_ids_count_facts_once(spark):
    visits = spark.createDataFrame([(1, 10, 9201), (1, 10, 9201), (1, 20, 9202)],
                                   "visit_occurrence_id long, person_id long, visit_concept_id int"
                                   ).withColumn("visit_start_date", F.lit(dt.date(2021, 1, 1)))
    facts = spark.createDataFrame([(1, 10), (1, 10), (1, 20)], "visit_occurrence_id long, person_id long")
    got = {r.visit_concept_id: (r.n_visits, r.n_people, r.n_conditions)
           for r in events_by_visit_type(visits, {"conditions": facts}).collect()}
    assert got == {9201: (1, 1, 2), 9202: (1, 1, 1)}
    people = spark.createDataFrame([(10,), (20,)], "person_id long")
    rows = person_fact_summary(people, {"visits": (visits, "visit_start_date")}).collect()
    assert {r.person_id: r.n_visits for r in rows} == {10: 1, 20: 1}


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "person_id long, gender string")
    assert store.write("person", empty, partition_by=("gender",)).count() == 0
    assert TableStore(spark, str(tmp_path)).read("person", "person_id long, gender string").columns == ["person_id", "gender"]
