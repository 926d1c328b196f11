"""A patient or visit with most of the events does not end in one task."""

from pyspark.sql import functions as F

from cdmforge.config import ReleaseParams
from cdmforge.operators.linking import attach_visit, require_person
from cdmforge.plans.release import Release

from .test_plans import plan_of


def test_linking_ignores_null_keys_and_keeps_repeated_rows(spark):
    events = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "b"), (1, 10, "b"), (2, 20, "c"), (2, 10, "d"), (None, 10, "e"), (3, 30, "f")],
        "research_patient_key bigint, visitsid_reference_key bigint, x string")
    visits = spark.createDataFrame([(10, 1), (20, 2), (21, 2), (10, None)], "visit_occurrence_id bigint, person_id bigint")
    assert sorted(r.x for r in attach_visit(events, visits).collect()) == ["a", "b", "b", "c"]
    people = spark.createDataFrame([(1,), (1,), (2,), (None,)], "person_id bigint")
    assert sorted(r.x for r in require_person(events, people).collect()) == ["a", "b", "b", "c", "d"]


def test_hot_key_is_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        events = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("research_patient_key"),
            F.lit(10).cast("long").alias("visitsid_reference_key"), F.md5(F.col("id").cast("string")).alias("x"))
        visits = spark.range(0, 1000, 1, 2).select(F.lit(10).cast("long").alias("visit_occurrence_id"), F.col("id").alias("person_id"))
        linked = attach_visit(events, visits)
        assert len(linked.collect()) == 133_333 + 334
        assert "skew=true" in plan_of(linked)
        people = visits.select("person_id").union(visits.select("person_id")).where(F.col("person_id").isNotNull())
        known = require_person(events, people)
        assert len(known.collect()) == 133_333 + 334
        assert "skew=true" in plan_of(known)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_large_stored_tables_are_not_broadcast(spark, tiny, tmp_path):
    rel = Release(spark, tiny, str(tmp_path), ReleaseParams(max_joined_rows=10), resume=False, store_only={"person"})
    known = require_person(rel.table("stage_vaccinations"), rel.people())
    assert known.count() > 0 and "Broadcast" not in plan_of(known)
