"""One entry point per job: ``job(spark, feeds_dir) -> DataFrame``.

``feeds_dir`` is a folder of Parquet tables holding one load (the eight feeds, the vocabulary
and the curated lookups). Each call works in a fresh release folder under the session's
``spark.checkpoint.dir`` with the default :class:`~cdmforge.config.ReleaseParams`; jobs that
build a release table write it there (with the tables it depends on) and return it read back.
For production runs use :func:`cdmforge.plans.release.run_release` with explicit folders.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.config import ReleaseParams
from cdmforge.functions import dotted_code
from cdmforge.plans import comparison as cmp
from cdmforge.plans import events as ev
from cdmforge.plans import follow_up as fu
from cdmforge.plans import measurement as ms
from cdmforge.plans import quality as qa
from cdmforge.plans import recovery as rc
from cdmforge.plans import release as rl
from cdmforge.plans import research as rs
from cdmforge.plans.people import conflicting_demographics as _conflicting_demographics
from cdmforge.plans.release import Release
from cdmforge.schemas import FEEDS
from cdmforge.sources.catalog import publish_names, seed_lookup, write_merge_schema
from cdmforge.sources.feeds import ArchivedLoad, FeedFolder, stream_location, table_path
from cdmforge.sources.store import fresh_root
from cdmforge.streaming.labs import stream_stage_labs as _stream_stage_labs
from cdmforge.streaming.tests import stream_test_measurements as _stream_test_measurements

# Date of the full load that loads supply as ``previous_load``.
PREVIOUS_LOAD_DATE = dt.date(2021, 3, 31)

# Tables several CDM tables are built from; jobs that build many tables store these once.
HUBS = frozenset({"person", "visit_occurrence", "stage_diagnoses", "stage_procedures",
                  "correct_test_codes"})

PREVIEW_ORDER = ["person_id", "measurement_datetime", "measurement_concept_id",
                 "value_source_value", "measurement_source_value", "value_as_concept_id",
                 "visit_occurrence_id"]


def open_release(spark: SparkSession, feeds_dir: str | FeedFolder, label: str = "release",
                 params: ReleaseParams | None = None, store: set[str] | None = None) -> Release:
    """A release over ``feeds_dir`` in a fresh folder of the shared working area.

    Only the tables in ``store`` (and the small lookups) are written; the others stay lazy
    parts of the plan that needs them, so one job runs as few, larger Spark jobs.
    """
    return Release(spark, feeds_dir, fresh_root(spark, label), params,
                   store_only=set(store or ()), resume=False)


_PURGED = frozenset(f"purged_{t}" for t in rl.PURGED)


def _table(name: str, label: str | None = None):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return open_release(spark, feeds_dir, label or name, store={name}).table(name)
    job.__name__ = label or name
    job.__doc__ = f"Build and store the release table ``{name}``."
    return job


# --- landing and staging ---------------------------------------------------------------------

def ingest_snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land every feed of the load in a new release; one row per feed with its row count."""
    return rl.ingest_snapshot(spark, feeds_dir, fresh_root(spark, "ingest"))


def compact_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rewrite the lab feed as fewer, larger files in a new release folder."""
    root = fresh_root(spark, "compact")
    return rl.compact_table(spark, table_path(feeds_dir, "lab_file"), f"{root}/landed_lab_file")


def archive_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Put the present load into one table in the form of ``previous_load``, for comparison with the next load."""
    path = f"{fresh_root(spark, 'archive')}/load_archive"
    start = spark.read.parquet(table_path(feeds_dir, "previous_load")).schema
    return archive_feeds(spark, feeds_dir, path, ReleaseParams().cutoff, start)


def archive_feeds(spark: SparkSession, feeds_dir: str, path: str, load_date: dt.date, start=None) -> DataFrame:
    """Replace the rows of the archive at ``path`` with all feeds of a load, each row with its feed's name and the
    load's date. ``start`` gives the columns of an archive that isn't there yet."""
    def tagged(feed: str) -> DataFrame:
        df = spark.read.parquet(table_path(feeds_dir, feed))
        return df.select(F.lit(feed).alias("feed_name"), "*", F.lit(load_date).alias("load_date"))

    return write_merge_schema(spark, map(tagged, FEEDS), path, start)


stage_patients = _table("stage_patients")
stage_visits = _table("stage_visits")
stage_diagnoses = _table("stage_diagnoses")
stage_procedures = _table("stage_procedures")
stage_labs = _table("stage_labs")
stage_covid_tests = _table("stage_covid_tests")
stage_vaccinations = _table("stage_vaccinations")


def feed_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows and distinct rows of each raw feed."""
    return qa.feed_row_counts(FeedFolder(spark, feeds_dir).feeds())


def duplicate_lab_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whole lab rows delivered more than once, with their number of copies."""
    return qa.duplicate_feed_rows(FeedFolder(spark, feeds_dir).read("lab_file"))


# --- crosswalks and curated lookups ----------------------------------------------------------

build_code_corrections = _table("code_corrections", "build_code_corrections")
correct_test_codes = _table("correct_test_codes")
build_code_crosswalk = _table("code_crosswalk", "build_code_crosswalk")
build_qualitative_crosswalk = _table("qualitative_crosswalk", "build_qualitative_crosswalk")
build_visit_crosswalk = _table("visit_crosswalk", "build_visit_crosswalk")
build_vaccine_crosswalk = _table("vaccine_crosswalk", "build_vaccine_crosswalk")
build_unit_crosswalk = _table("unit_crosswalk", "build_unit_crosswalk")


def build_care_site(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The curated care sites; a first release takes those supplied with the load, complete or not at all."""
    rel = open_release(spark, feeds_dir, "care_site", ReleaseParams(seed_care_sites=True))
    return seed_lookup(spark, rel.table("care_site"), rel.store.path("curated_care_site"))


def vocabulary_version(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The vocabulary version recorded in the manifest."""
    return open_release(spark, feeds_dir, "vocabulary_version").table("vocabulary_version")


def build_cdm_source(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The one-row provenance table of the release, with the vocabulary version."""
    return open_release(spark, feeds_dir, "cdm_source").table("cdm_source")


def unmapped_abnormal_flags(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Abnormal flags of the lab feed that the curated qualitative map does not know."""
    rel = open_release(spark, feeds_dir, "unmapped_abnormal_flags")
    return qa.unmapped_flags(rel.table("stage_labs"),
                             rel.previous_table("qualitative_crosswalk", "qualitative_result_map"))


def unmapped_source_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw diagnosis, procedure and lab codes without a standard mapping, with row counts."""
    rel = open_release(spark, feeds_dir, "unmapped_source_codes")
    x = rel.table("code_crosswalk")

    def branch(tag):
        return rel.small(x.where(F.col("cdm_tbl") == tag).select("src_code").distinct(),
                         within="code_crosswalk")

    return qa.unmapped_codes({
        "diagnosis": (rel.table("stage_diagnoses"), "diagnosis", dotted_code,
                      branch("Diagnosis")),
        "procedure": (rel.table("stage_procedures"), "proceduretype", lambda c: c,
                      branch("Procedure")),
        "lab": (rel.table("stage_labs"), "loinccode", lambda c: c, branch("Measurement1")),
    })


# --- people and visits -----------------------------------------------------------------------

build_location = _table("location", "build_location")
build_gender_conflicts = _table("person_with_dual_gender", "build_gender_conflicts")
build_person = _table("person", "build_person")
build_death = _table("death", "build_death")
build_visit_occurrence = _table("visit_occurrence", "build_visit_occurrence")


def conflicting_demographics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Patients whose staged rows disagree on a demographic field."""
    rel = open_release(spark, feeds_dir, "conflicting_demographics")
    return _conflicting_demographics(rel.table("stage_patients"))


def duplicate_person_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Person ids on more than one person row."""
    person = open_release(spark, feeds_dir, "duplicate_person_ids").table("person")
    return qa.duplicate_keys(person, "person_id")


def future_birth_years(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Person rows born after the load year (the rows the purge removes)."""
    rel = open_release(spark, feeds_dir, "future_birth_years")
    return rel.table("person").where(F.col("year_of_birth") > rel.params.birth_year_cutoff)


def _key_measures(rel: Release):
    return {
        "patients": (rel.raw("patient_file"), ["research_patient_key"]),
        "visits": (rel.raw("visit_file"), ["research_patient_key", "visitsid_reference_key"]),
        "supplement_patients": (rel.raw("gender_supplement"), ["research_patient_key"]),
        "vaccinations": (rel.raw("vaccination_file"), ["research_patient_key",
                                                        "vaccination_date"]),
        "people": (rel.table("person"), ["person_id"]),
    }


def distinct_key_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact distinct patients, patient-visit pairs, supplement patients, patient-vaccination
    dates and people."""
    return qa.distinct_key_counts(_key_measures(open_release(spark, feeds_dir, "key_counts")))


def approx_distinct_key_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of the same distinct counts (1% relative standard deviation)."""
    return qa.distinct_key_counts(_key_measures(open_release(spark, feeds_dir, "approx_keys")),
                                  approx_rsd=0.01)


# --- coded events ----------------------------------------------------------------------------

build_condition_occurrence = _table("condition_occurrence_domain_map",
                                    "build_condition_occurrence")
build_condition_key_lookup = _table("condition_key_lookup", "build_condition_key_lookup")
build_observation_candidates = _table("observation_domain_map", "build_observation_candidates")
build_observation_zero_filled = _table("observation_zero_filled",
                                       "build_observation_zero_filled")
observation_key_conflicts = _table("observation_key_conflict", "observation_key_conflicts")


def build_observation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the final observation table; the routed candidates are stored once and read by
    both the key-conflict table and the re-keying."""
    rel = open_release(spark, feeds_dir, "build_observation",
                       store={"observation_domain_map", "observation"})
    return rel.table("observation")


build_procedure_occurrence = _table("procedure_occurrence", "build_procedure_occurrence")
build_procedure_key_lookup = _table("procedure_key_lookup", "build_procedure_key_lookup")
build_vaccine_exposures = _table("vaccine_exposure", "build_vaccine_exposures")
build_drug_exposure = _table("drug_exposure", "build_drug_exposure")


def rekey_event_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write conditions, procedures and drugs with ids of their own; one row per event with both ids.

    New ids that still repeat within a table are written to ``repeated_event_ids``."""
    rel = open_release(spark, feeds_dir, "rekey", store=HUBS)
    changes = []
    for name, (key, order) in ev.EVENT_ID_ORDER.items():
        source = "condition_occurrence_domain_map" if name == "condition_occurrence" else name
        numbered = rel.store.write(f"numbered_{name}", ev.rekey_events(rel.table(source), name))
        rel.store.write(f"rekeyed_{name}", numbered.drop("original_id", "rownum"))
        changes.append(numbered.select(F.lit(name).alias("table_name"), "original_id", "rownum", "person_id",
                                       F.col(order[0]).alias("concept_id"), F.col(key).alias("new_id")))
    changed = reduce(DataFrame.unionByName, changes)
    rel.store.write("repeated_event_ids", changed.groupBy("table_name", "new_id")
                    .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))
    return changed


def duplicate_condition_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Condition ids on more than one row, with row and concept counts."""
    cond = open_release(spark, feeds_dir, "duplicate_condition_ids").table(
        "condition_occurrence_domain_map")
    return qa.duplicate_keys(cond, "condition_occurrence_id", "n_rows",
                             "condition_concept_id", "n_concepts")


def procedure_key_health(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, non-NULL, distinct and NULL procedure ids."""
    proc = open_release(spark, feeds_dir, "procedure_key_health").table("procedure_occurrence")
    return qa.key_health(proc, "procedure_occurrence_id")


def condition_prevalence_by_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People and occurrences of each standard condition, by gender."""
    rel = open_release(spark, feeds_dir, "condition_prevalence")
    return condition_prevalence(rel.table("condition_occurrence_domain_map"), rel.table("person"))


def condition_prevalence(condition: DataFrame, person: DataFrame) -> DataFrame:
    """Condition rows are first counted per (person, concept); each count then meets the
    person's distinct genders, so the join sees one row per person and concept."""
    per_person = (condition.groupBy("person_id", "condition_concept_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    genders = person.select("person_id", "gender_concept_id").distinct()
    j = per_person.join(genders, "person_id")
    return (j.groupBy("condition_concept_id", "gender_concept_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_people"),
                 F.sum("_n").cast("bigint").alias("n_occurrences")))


def event_routing_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome of every staged diagnosis, procedure and lab row: dropped (and why) or the
    domains it is routed to."""
    rel = open_release(spark, feeds_dir, "event_routing", store={"person", "visit_occurrence"})
    x = rel.table("code_crosswalk")

    def domains(vocab):
        return rel.small(x.where(F.col("src_vocab_code") == vocab)
                         .select("src_code", "target_domain_id").distinct(),
                         within="code_crosswalk")

    def present(*cols):
        cond = F.col(cols[0]).isNotNull()
        for c in cols[1:]:
            cond = cond & F.col(c).isNotNull()
        return cond

    return qa.event_routing({
        "diagnosis": (rel.table("stage_diagnoses"), F.col("dx_code"),
                      present("visitsid_reference_key", "diagnosis"), domains("ICD10CM")),
        "procedure": (rel.table("stage_procedures"), F.col("proceduretype"),
                      present("visitsid_reference_key", "proceduretype"), domains("ICD10PCS")),
        "lab": (rel.table("stage_labs"), F.col("loinccode"),
                (F.col("status") == "final") & present("visitsid_reference_key", "loinccode"),
                domains("LOINC")),
    }, rel.table("person"), rel.table("visit_occurrence"))


# --- measurements ----------------------------------------------------------------------------

build_lab_measurements = _table("lab_measurement", "build_lab_measurements")
build_test_measurements = _table("test_measurement", "build_test_measurements")
build_measurement = _table("measurement", "build_measurement")


def standardize_lab_units(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lab measurements with the standard concepts of their units.

    The load's unit map becomes the release's unit crosswalk on first use."""
    rel = open_release(spark, feeds_dir, "lab_units")
    units = seed_lookup(spark, rel.table("unit_crosswalk"), rel.store.path("curated_unit_crosswalk"))
    return rel.store.write("lab_measurement_with_units", ms.standardize_units(
        rel.table("lab_measurement"), rel.small(ms.unit_lookup(units), within="unit_crosswalk")))


def measurement_value_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per measurement concept: rows, people, numeric values (range, mean) and mapped
    qualitative values; shows which tests report numbers and which report results."""
    m = open_release(spark, feeds_dir, "value_profile").table("measurement")
    return qa.measurement_value_profile(m)


def events_by_visit_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Care-setting mix: per visit concept, visits, people and the condition, procedure,
    drug and measurement rows recorded during those visits."""
    rel = open_release(spark, feeds_dir, "visit_mix", store=HUBS)
    return qa.events_by_visit_type(rel.table("visit_occurrence"), {
        "conditions": rel.table("condition_occurrence_domain_map"),
        "procedures": rel.table("procedure_occurrence"),
        "drugs": rel.table("drug_exposure"),
        "measurements": rel.table("measurement"),
    })


def person_fact_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per person: visits, conditions, procedures, drugs and measurements, and the first and
    last event dates, for cohort building and plausibility checks."""
    rel = open_release(spark, feeds_dir, "person_facts", store=HUBS)
    return qa.person_fact_summary(rel.table("person"), {
        "visits": (rel.table("visit_occurrence"), "visit_start_date"),
        "conditions": (rel.table("condition_occurrence_domain_map"), "condition_start_date"),
        "procedures": (rel.table("procedure_occurrence"), "procedure_date"),
        "drugs": (rel.table("drug_exposure"), "drug_exposure_start_date"),
        "measurements": (rel.table("measurement"), "measurement_date"),
    })


def link_tests_to_visits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each test of a known person with every visit of that person on its order date."""
    rel = open_release(spark, feeds_dir, "link_tests_to_visits")
    return ms.link_tests_to_visits(rel.table("correct_test_codes"), rel.people(),
                                   rel.table("visit_occurrence"))


def covid_cohort_size(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct people with a SARS-CoV-2 test measurement."""
    return qa.cohort_size(open_release(spark, feeds_dir, "cohort").table("measurement"))


def covid_cohort_size_with_visit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct people with a SARS-CoV-2 test measurement linked to a known visit."""
    rel = open_release(spark, feeds_dir, "cohort_visit")
    return qa.cohort_size_with_visit(rel.table("measurement"), rel.table("visit_occurrence"))


def measurement_key_health(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, non-NULL, distinct and NULL measurement ids."""
    m = open_release(spark, feeds_dir, "measurement_key_health").table("measurement")
    return qa.key_health(m, "measurement_id")


def preview_measurements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The first 20 measurement rows in a fixed order, for spot checks."""
    m = open_release(spark, feeds_dir, "preview").table("measurement")
    return qa.preview(m, PREVIEW_ORDER, 20)


def stream_stage_labs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stage the lab feed's files as a stream into a fresh release; returns the staged table."""
    root = fresh_root(spark, "stream_labs")
    source, pattern = stream_location(feeds_dir, "lab_file")
    return _stream_stage_labs(spark, source, f"{root}/stage_labs", f"{root}/_checkpoints/labs",
                              file_pattern=pattern)


def stream_test_measurements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build test measurements from the test feed's files as a stream; returns the sink."""
    rel = open_release(spark, feeds_dir, "stream_tests", store={"person"})
    root = rel.store.root
    source, pattern = stream_location(feeds_dir, "covid_test_file")
    return _stream_test_measurements(
        spark, source, f"{root}/test_measurement", f"{root}/_checkpoints/tests",
        people=rel.people(), corrections=rel.lookup("code_corrections"),
        loinc_lookup=rel.domain("LOINC", "Measurement"),
        result_lookup=rel.small(ms.qualitative_lookup(rel.table("qualitative_crosswalk"),
                                                      "calculated_test_result"),
                                within="qualitative_crosswalk"),
        file_pattern=pattern)


# --- keys ------------------------------------------------------------------------------------

def natural_key_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Natural keys shared by different staged rows, per key kind."""
    rel = open_release(spark, feeds_dir, "natural_keys")
    return qa.natural_key_collisions({
        "location": (rel.table("stage_patients"), "loc_id0"),
        "diagnosis": (rel.table("stage_diagnoses"), "diag_id"),
        "procedure": (rel.table("stage_procedures"), "proc_id"),
        "vaccination": (rel.table("stage_vaccinations"), "vacc_id"),
        "lab": (rel.table("stage_labs"), "lab_id"),
        "test": (rel.table("stage_covid_tests"), "lab_id"),
    })


def surrogate_key_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surrogate ids shared by different natural keys, per key kind."""
    rel = open_release(spark, feeds_dir, "surrogate_keys")
    return qa.surrogate_key_collisions({
        "location": (rel.table("stage_patients"), "loc_id0"),
        "diagnosis": (rel.table("stage_diagnoses"), "diag_id"),
        "procedure": (rel.table("stage_procedures"), "proc_id"),
        "vaccination": (rel.table("stage_vaccinations"), "vacc_id"),
    })


# --- quality and release ---------------------------------------------------------------------

def fact_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows and distinct rows of each CDM table."""
    rel = open_release(spark, feeds_dir, "fact_row_counts", store=HUBS)
    names = ["location", "person", "death", "visit_occurrence",
             "condition_occurrence_domain_map", "observation", "procedure_occurrence",
             "drug_exposure", "measurement"]
    return qa.table_row_counts({n: rel.table(n) for n in names},
                               ignore={"measurement": ("measurement_id",)})


def audit_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Future and NULL values of the eight audited date columns, before the purge."""
    rel = open_release(spark, feeds_dir, "audit_dates", store=HUBS)
    return _audit(rel)


def _audit(rel: Release) -> DataFrame:
    tables = {t: rel.source_table(t) for t in rl.AUDITED_TABLES}
    return qa.audit_dates(tables, rel.params.cutoff, rel.params.birth_year_cutoff)


def quality_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The date audit as one labelled row per table, column and check."""
    return qa.quality_scorecard(_audit(open_release(spark, feeds_dir, "scorecard", store=HUBS)))


def purge_invalid(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the purged tables and report rows before and after per table."""
    return open_release(spark, feeds_dir, "purge", store=HUBS | _PURGED | set(rl.PURGED)).purge_report()


def orphan_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows whose person is missing after the purge, per table."""
    rel = open_release(spark, feeds_dir, "orphans", store=HUBS | _PURGED)
    tables = {}
    for name in qa.FACT_TABLES:
        tables[name] = rel.table(f"purged_{name}") if name in rl.PURGED else rel.table(name)
    return qa.orphan_facts(tables, rel.table("purged_person"))


def date_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Earliest and latest condition, procedure and drug dates of the release."""
    rel = open_release(spark, feeds_dir, "date_coverage", store=HUBS)
    return qa.date_coverage(rel.table("condition_occurrence_domain_map"),
                            rel.table("procedure_occurrence"), rel.table("drug_exposure"))


def build_manifest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The release manifest over the purged tables."""
    return open_release(spark, feeds_dir, "manifest", store=HUBS | {"manifest"}).table("manifest")


def publish_release(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the twelve release tables; one row per table with its row count."""
    rel = open_release(spark, feeds_dir, "publish", store=HUBS | _PURGED)
    return rel.publish(rel.store.root + "_published")


def profile_published_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish a release under names that SQL can query, and profile every column by those names.

    Care sites are left out: they are handed on from release to release, not built from the feeds."""
    rel = open_release(spark, feeds_dir, "profile", store=HUBS | _PURGED)
    root = rel.store.root + "_published"
    rel.publish(root)
    names = publish_names(spark, root, rl.PUBLISHED_TABLES, re.sub(r"\W", "_", rel.params.release_name))
    return qa.column_profile({t: spark.table(full) for t, full in names.items() if t != "care_site"})


def _archived_and_present(spark: SparkSession, feeds_dir: str, label: str) -> tuple[Release, Release]:
    """The release of the archived previous load and that of the present one."""
    archive = spark.read.parquet(table_path(feeds_dir, "previous_load"))
    earlier = ReleaseParams(run_date=PREVIOUS_LOAD_DATE)
    return (open_release(spark, ArchivedLoad(spark, archive, feeds_dir), f"{label}-before", earlier, store=HUBS),
            open_release(spark, feeds_dir, label, store=HUBS))


def release_diff(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per table: rows and distinct ids that the present load adds to and removes from the previous release."""
    old, new = _archived_and_present(spark, feeds_dir, "release_diff")
    return cmp.release_diff({name: new.final_table(name) for name in cmp.TABLE_KEYS},
                            {name: old.final_table(name) for name in cmp.TABLE_KEYS})


def release_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Log the release of the previous load, then that of the present one; return the log."""
    old, new = _archived_and_present(spark, feeds_dir, "release_history")
    path = f"{new.store.root}/release_history"
    old.record(path)
    return new.record(path)


def run_release(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run a whole release in a fresh folder and return its manifest."""
    return rl.run_release(spark, feeds_dir, fresh_root(spark, "run_release"))


def create_release_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Create every table of a new release, empty and typed (landing tables typed like the
    delivered feeds)."""
    return rl.create_release_tables(spark, fresh_root(spark, "create"), feeds_dir=feeds_dir)



# --- research --------------------------------------------------------------------------------

def build_condition_era(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the spans in which each person continuously has a condition."""
    rel = open_release(spark, feeds_dir, "condition_era")
    return rel.store.write("condition_era", rs.build_condition_era(
        rel.table("condition_occurrence_domain_map")))


def build_covid_cases(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write each person's first positive test with the events before and after it."""
    rel = open_release(spark, feeds_dir, "covid_cases", store=HUBS)
    return rel.store.write("covid_case", rs.build_covid_cases(
        rel.table("test_measurement"), rel.table("vaccine_exposure"),
        rel.table("condition_occurrence_domain_map"), rel.table("visit_occurrence"), rel.table("death"),
        rel.params.cutoff))


def weekly_test_positivity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People tested and positive by week."""
    rel = open_release(spark, feeds_dir, "positivity")
    return rs.weekly_test_positivity(rel.table("test_measurement"), rel.params.cutoff)


def build_observation_period(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the span in which each person's events are recorded, which cohort tools require."""
    rel = open_release(spark, feeds_dir, "observation_period", store=HUBS)
    return rel.store.write("observation_period", fu.build_observation_period(
        {name: rel.table(name) for name in fu.EVENT_DATES}, rel.params.cutoff))


def hospital_readmissions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write hospital stays; per care site, how many are followed by another within 30 days."""
    rel = open_release(spark, feeds_dir, "readmissions", ReleaseParams(seed_care_sites=True))
    visits = rel.table("visit_occurrence")
    stays = rel.store.write("hospital_stay", fu.hospital_stays(visits, rel.params.cutoff))
    return fu.hospital_readmissions(stays, visits, rel.params.cutoff)


def recover_lost_diagnoses(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write crosswalk rows for diagnoses that are lost only by the way their codes are written; report them."""
    rel = open_release(spark, feeds_dir, "recover_diagnoses", store={"stage_diagnoses"})
    lost = rc.count_lost_diagnoses(rel.table("stage_diagnoses"), rel.table("code_crosswalk"))
    found = rel.store.write("recovered_code_crosswalk", rc.recover_diagnoses(
        lost, rel.inputs.read("concept"), rel.inputs.read("concept_relationship")))
    return found.select("diagnosis", "source_concept_id", "target_concept_id", "target_domain_id", "n_rows", "n_people").distinct()


def measurement_unit_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How well the load's unit map covers the units of the labs."""
    rel = open_release(spark, feeds_dir, "unit_coverage", store={"stage_labs"})
    return rs.measurement_unit_coverage(rel.table("stage_labs"), rel.table("lab_measurement"),
                                        rel.inherited("unit_crosswalk", "unit_code_map"))
