"""Event ids and column profiles on small rows made up for the test, then on a whole small load."""

import datetime as dt

from pyspark.sql import functions as F

from cdmforge import jobs
from cdmforge.plans.events import rekey_events
from cdmforge.plans.quality import column_profile
from cdmforge.sources.catalog import publish_names


def test_rows_sharing_an_id_get_their_own(spark):
    day = dt.date(2021, 1, 1)
    rows = [(10, 7, 1, None, 3, day), (10, 5, 1, 2, 3, day), (10, 5, 1, None, 3, day), (11, 5, 1, 2, 3, None)]
    found = rekey_events(spark.createDataFrame(
        rows, "procedure_occurrence_id long, procedure_concept_id int, person_id long, visit_occurrence_id long, "
              "procedure_source_concept_id int, procedure_date date"), "procedure_occurrence")
    got = found.select("original_id", "rownum", "procedure_concept_id", "visit_occurrence_id", "procedure_occurrence_id")
    assert {tuple(r) for r in got.collect()} == {
        (10, 1, 5, None, 10), (10, 2, 5, 2, 42), (10, 3, 7, None, 43), (11, 1, 5, 2, 11)}


def test_profile_by_published_name(spark, tmp_path):
    rows = spark.createDataFrame([("", 0, None), ("a", 0, None), ("A", None, None), (" a", 1, None)], "t string, n int, none date")
    rows.write.parquet(f"{tmp_path}/some")
    rows.limit(0).write.parquet(f"{tmp_path}/empty")
    names = publish_names(spark, str(tmp_path), ["some", "empty"], "profile_test")
    assert spark.sql("SELECT count(*) FROM profile_test.some").first()[0] == 4
    found = {tuple(r) for r in column_profile({t: spark.table(n) for t, n in names.items()}).collect()}
    assert found == {("some", "t", 4, 0, 4.0), ("some", "n", 4, 1, 2.0), ("some", "none", 4, 4, 0.0),
                     ("empty", "t", 0, 0, 0.0), ("empty", "n", 0, 0, 0.0), ("empty", "none", 0, 0, 0.0)}


def test_event_ids_of_a_whole_load(spark, tiny):
    changed = jobs.rekey_event_ids(spark, tiny)
    assert changed.count() == changed.select("table_name", "original_id", "rownum").distinct().count() > 0


def test_profile_of_a_whole_load(spark, tiny):
    profile = jobs.profile_published_tables(spark, tiny)
    assert profile.select("table_name").distinct().count() == 11
    assert profile.where((F.col("n_null") > F.col("n_rows")) | (F.col("n_distinct") > 1.05 * F.col("n_rows"))).isEmpty()
