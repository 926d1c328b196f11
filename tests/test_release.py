"""A whole release: resume after a stop, inherit lookups, publish and purge invariants."""

import os
import tempfile

from pyspark.sql import functions as F

from cdmforge.config import ReleaseParams
from cdmforge.plans import release as rl
from cdmforge.plans.release import Release
from cdmforge.sources.store import TableStore

from .compare import rows_of_spark


def test_resumed_release_equals_uninterrupted(spark, tiny):
    work = tempfile.mkdtemp(prefix="release-")
    params = ReleaseParams(release_name="test_release")
    full = rl.run_release(spark, tiny, os.path.join(work, "a"), params).collect()

    # a run stopped after staging and the person table, then restarted
    root = os.path.join(work, "b")
    rl.create_release_tables(spark, root)
    rl.ingest_snapshot(spark, tiny, root)
    partial = Release(spark, tiny, root, params, land=True)
    partial.table("person")
    done_before = TableStore(spark, root).completed()
    assert "person" in done_before and "measurement" not in done_before
    resumed = rl.run_release(spark, tiny, root, params).collect()
    assert resumed == full

    for name in rl.PUBLISHED_TABLES:
        a = spark.read.parquet(os.path.join(work, "a_published", name))
        b = spark.read.parquet(os.path.join(work, "b_published", name))
        assert rows_of_spark(a, a.columns) == rows_of_spark(b, a.columns), name

    # rerunning a finished release changes nothing
    assert rl.run_release(spark, tiny, root, params).collect() == full


def test_second_release_inherits_curated_lookups(spark, tiny):
    work = tempfile.mkdtemp(prefix="release2-")
    first = Release(spark, tiny, os.path.join(work, "r1"), resume=False,
                    params=ReleaseParams(run_ts="2022-09-08 00:00:00"))
    q1 = first.table("qualitative_crosswalk")
    first.table("code_corrections")
    second = Release(spark, tiny, os.path.join(work, "r2"), resume=False,
                     previous_root=os.path.join(work, "r1"),
                     params=ReleaseParams(run_ts="2022-10-01 00:00:00"))
    q2 = second.table("qualitative_crosswalk")
    cols = ["column_name", "qualitative_result", "concept_id"]
    assert rows_of_spark(q2, cols) == rows_of_spark(q1, cols)
    assert {r[0] for r in q2.select(F.date_format("run_timestamp", "yyyy-MM-dd")).collect()} == {
        "2022-10-01"}


def test_purge_and_publish_counts(spark, tiny):
    rel = Release(spark, tiny, tempfile.mkdtemp(prefix="purge-"), resume=False)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in rel.purge_report().collect()}
    assert set(report) == {"procedure_occurrence", "measurement", "person", "cvlab_ext", "death"}
    assert all(after <= before for before, after in report.values())
    cutoff = rel.params.cutoff
    assert rel.table("purged_procedure_occurrence").where(
        F.col("procedure_date").isNull() | (F.col("procedure_date") > F.lit(cutoff))).count() == 0
    published = rel.publish(rel.store.root + "_published")
    counts = {r.table_name: r.row_count for r in published.collect()}
    assert counts["person"] == report["person"][1]
    assert counts["care_site"] == 0
    assert set(counts) == set(rl.PUBLISHED_TABLES)


def test_before_purge_every_fact_has_a_person(spark, tiny):
    from cdmforge.plans import quality as qa
    rel = Release(spark, tiny, tempfile.mkdtemp(prefix="orphans-"), resume=False)
    tables = {n: rel.table(n) for n in qa.FACT_TABLES}
    assert all(r.n_orphans == 0 for r in qa.orphan_facts(tables, rel.table("person")).collect())
