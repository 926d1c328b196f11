"""Comparison and history of releases, archives of loads, and SQL over a release."""

from cdmforge import jobs
from cdmforge.config import ReleaseParams
from cdmforge.operators.dedupe import shared_values
from cdmforge.plans.comparison import TABLE_KEYS, diff_table, release_diff
from cdmforge.plans.measurement import CONTENT_COLUMNS, standardize_units, unit_lookup
from cdmforge.plans.release import Release
from cdmforge.schemas import CDM_TABLES, FEEDS
from cdmforge.sources.feeds import ArchivedLoad

from .compare import rows_of_spark
from .test_plans import plan_of


def test_copies_nulls_and_keys_are_compared(spark):
    layout = "id int, a string, b string, run_timestamp int"
    old = [(1, "x", None, 1), (1, "x", None, 1), (2, None, "x", 1), (3, "gone", "", 1), (None, "n", "n", 1)]
    new = [(1, "x", None, 2), (2, "x", None, 2), (4, "y", "y", 2), (4, "y", "y", 2), (None, "m", "n", 2)]
    a, b = spark.createDataFrame(new, layout), spark.createDataFrame(old, layout)
    assert tuple(diff_table(a, b, "id").first()) == (4, 4, 1, 1)
    assert tuple(diff_table(b, a, "id").first()) == (4, 4, 1, 1)
    assert tuple(diff_table(a.limit(0), b, "id").first()) == (0, 5, 0, 3)
    assert tuple(diff_table(a, b, None).first()) == (4, 4, 3, 3)
    assert tuple(diff_table(a.limit(0), b.limit(0), "id").first()) == (0, 0, 0, 0)


def test_swapping_releases_swaps_the_columns(spark, tiny, tmp_path):
    archive = spark.read.parquet(f"{tiny}/previous_load.parquet")
    sides = [Release(spark, inputs, str(tmp_path / name), resume=False, store_only=jobs.HUBS) for name, inputs in
             (("new", tiny), ("old", ArchivedLoad(spark, archive, tiny)))]
    new, old = ({name: rel.final_table(name) for name in TABLE_KEYS} for rel in sides)
    there = {r.table_name: tuple(r)[1:] for r in release_diff(new, old).collect()}
    back = {r.table_name: tuple(r)[1:] for r in release_diff(old, new).collect()}
    assert set(there) == set(TABLE_KEYS)
    assert back == {name: (removed, added, lost, won) for name, (added, removed, won, lost) in there.items()}
    assert there["measurement"][0] > 0


def test_the_history_has_one_entry_per_release(spark, tiny, tmp_path):
    def release(name, day):
        return Release(spark, tiny, str(tmp_path / name), ReleaseParams(run_date=day), resume=False, store_only=jobs.HUBS)

    path = str(tmp_path / "history")
    first = release("a", ReleaseParams().run_date)
    once = rows_of_spark(first.record(path), ["release_date", "table_name", "n_rows"])
    assert rows_of_spark(first.record(path), ["release_date", "table_name", "n_rows"]) == once
    assert len(once) == len(TABLE_KEYS)
    assert release("b", jobs.PREVIOUS_LOAD_DATE).record(path).count() == 2 * len(TABLE_KEYS)


def test_an_archived_load_gives_back_its_feeds(spark, tiny, tmp_path):
    start = spark.read.parquet(f"{tiny}/previous_load.parquet").schema
    for _ in range(2):  # archiving again replaces the rows
        archive = jobs.archive_feeds(spark, tiny, str(tmp_path / "archive"), ReleaseParams().cutoff, start)
    assert archive.columns == [*start.names, "load_date"]
    load = ArchivedLoad(spark, archive, tiny)
    for feed in FEEDS:
        plain = spark.read.parquet(f"{tiny}/{feed}.parquet")
        assert rows_of_spark(load.read(feed), plain.columns) == rows_of_spark(plain, plain.columns)


def test_sql_joins_tables_that_are_built_when_named(spark, tiny, tmp_path):
    rel = Release(spark, tiny, str(tmp_path / "sql"), resume=False)
    mapped = rel.sql("SELECT x.target_domain_id, count(*) AS n FROM {stage_diagnoses} d "
                     "JOIN {code_crosswalk} x ON d.dx_code = x.src_code AND x.cdm_tbl = 'Diagnosis' GROUP BY 1")
    codes = rel.table("code_crosswalk").where("cdm_tbl = 'Diagnosis'")
    joined = rel.table("stage_diagnoses").join(codes, rel.table("stage_diagnoses").dx_code == codes.src_code)
    assert sum(r.n for r in mapped.collect()) == joined.count() > 0
    assert rel.store.exists("stage_diagnoses") and not rel.store.exists("stage_labs")


def test_a_very_common_key_is_counted_before_the_shuffle(spark):
    df = spark.createDataFrame([("hot",)] * 500 + [(f"k{i}",) for i in range(500)] + [("k1",)], "k string")
    found = shared_values(df, "k")
    assert {tuple(r) for r in found.collect()} == {("hot", 500), ("k1", 2)}
    plan = plan_of(found)
    assert "partial_count" in plan and "Join" not in plan


def test_units_get_each_of_their_concepts(spark):
    layout = CDM_TABLES["lab_measurement"]
    blank = {name: None for name in CONTENT_COLUMNS}
    rows = [blank | {"measurement_id": i, "person_id": i, "unit_concept_id": 0, "unit_source_value": unit}
            for i, unit in enumerate([" mg/dL", "MG/DL", None, "two", "later", ""])]
    labs = spark.createDataFrame(rows, layout)
    units = spark.createDataFrame([("mg/dL ", 8840), ("mg/dL", 8840), ("two", 1), ("two", 2), ("later", None), (None, 5)],
                                  "src_code string, target_concept_id int")
    got = standardize_units(labs, unit_lookup(units)).collect()
    assert sorted((r.person_id, r.unit_concept_id) for r in got) == [(0, 8840), (1, 0), (2, 0), (3, 1), (3, 2), (4, 0), (5, 0)]
    assert len({r.measurement_id for r in got}) == 7 and got[0].unit_source_value == " mg/dL"
