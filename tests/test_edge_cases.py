"""Job rules on small invented rows, including the odd cases the feeds contain."""

import datetime as dt

from pyspark.sql import functions as F

from cdmforge.plans import crosswalks as xw
from cdmforge.plans import events as ev
from cdmforge.plans import measurement as ms
from cdmforge.plans import people as pp
from cdmforge.plans import quality as qa
from cdmforge.plans.staging import stage_patients
from cdmforge.schemas import FEEDS

RUN_TS = "2022-09-08 00:00:00"
PATIENT = FEEDS["patient_file"]


def patients(spark, rows):
    full = [r + (None,) * (9 - len(r)) for r in rows]
    return stage_patients(spark.createDataFrame(full, PATIENT))


def test_gender_conflicts_and_person(spark):
    # made-up patients: 1 is F and M, 2 is F and Female, 3 has U with supplement M,
    # 4 has F with supplement M, 5 has no key
    p = patients(spark, [(1, "F", "07/1980", "WHITE", "HISPANIC", "12345"), (1, "M", "07/1980"),
                         (2, "F"), (2, "Female"), (3, "U", "unknown", "ASIAN", "x", None),
                         (4, "F", "01/2030"), (None, "F")])
    sup = spark.createDataFrame([(3, "M"), (4, "M"), (None, "M")], FEEDS["gender_supplement"])
    rows = pp.patient_gender_rows(p, sup)
    conflicts = pp.build_gender_conflicts(rows, RUN_TS)
    assert sorted(r.person_id for r in conflicts.collect() if r.person_id is not None) == [1, 2]
    person = {r.person_id: r for r in pp.build_person(rows, conflicts, RUN_TS).collect()}
    assert set(person) == {3, 4}
    assert (person[3].gender_concept_id, person[3].mapped_gender) == (8507, "M")
    assert (person[4].gender_concept_id, person[4].mapped_gender) == (8532, "M")
    assert person[3].year_of_birth is None and person[3].location_id is None
    assert person[3].race_concept_id == 8515 and person[3].ethnicity_concept_id == 0
    assert person[4].year_of_birth == 2030 and person[4].month_of_birth == 1


def test_null_in_quarantine_list_keeps_others(spark):
    p = patients(spark, [(7, "F"), (8, "M")])
    conflicts = spark.createDataFrame([(None, None), (8, None)], "person_id bigint, run_timestamp timestamp")
    rows = pp.patient_gender_rows(p, spark.createDataFrame([], FEEDS["gender_supplement"]))
    assert [r.person_id for r in pp.build_person(rows, conflicts, RUN_TS).collect()] == [7]


def test_death_dates(spark):
    p = patients(spark, [(1, "F", None, None, None, None, None, None, "2021-03-04"),
                         (2, "F", None, None, None, None, None, None, " "),
                         (3, "F", None, None, None, None, None, None, "03/04/2021"),
                         (4, "F", None, None, None, None, None, None, "2021-03-04")])
    people = spark.createDataFrame([(1,), (2,), (3,)], "person_id bigint")
    got = sorted((r.person_id, r.death_date) for r in pp.build_death(p, people).collect())
    assert got == [(1, dt.date(2021, 3, 4)), (3, None)]


def test_visit_crosswalk_and_visits(spark):
    v = spark.createDataFrame(
        [(1, 10, "01/02/2021", None, "Inpatient with ED", "A", "S1"),
         (1, 11, "1/5/2021", None, "Other", "A", None),
         (1, 12, None, None, None, "B", None),
         (1, 13, None, None, "Inpatient with ED", "B", None),
         (2, 14, None, None, "Outpatient", "A", None)], FEEDS["visit_file"])
    from cdmforge.plans.staging import stage_visits
    sv = stage_visits(v)
    vx = xw.build_visit_crosswalk(sv)
    assert {(r.patienttype, r.data_source): r.mapped_visit_concept_id for r in vx.collect()}[(None, "B")] == 0
    people = spark.createDataFrame([(1,)], "person_id bigint")
    got = {r.visit_occurrence_id: (r.visit_concept_id, r.visit_concept_name, r.visit_start_date)
           for r in pp.build_visit_occurrence(sv, people, vx).collect()}
    assert got == {10: (9201, "Inpatient Visit", dt.date(2021, 1, 2)), 11: (0, "0", None),
                   12: (None, None, None), 13: (9201, "Inpatient Visit", None)}


def test_observation_rekeying(spark):
    cand = spark.createDataFrame(
        [(100, 1, 30, None), (100, 1, 10, None), (100, 1, 20, None), (7, 2, 5, None)],
        "observation_id bigint, person_id bigint, observation_concept_id int, "
        "observation_date date")
    for c, t in [("visit_occurrence_id", "bigint"), ("observation_source_concept_id", "int")]:
        cand = cand.withColumn(c, F.lit(None).cast(t))
    conflicts = ev.observation_key_conflicts(cand)
    assert sorted((r.observation_id, r.observation_concept_id, r.rownum)
                  for r in conflicts.collect()) == [(100, 20, 2), (100, 30, 3)]
    people = spark.createDataFrame([(1,), (2,)], "person_id bigint")
    obs = ev.build_observation(cand, people, conflicts, RUN_TS)
    got = sorted((r.observation_concept_id, r.observation_id, r.global_id) for r in obs.collect())
    assert got == [(5, 7, None), (10, 100, None), (20, 402, 402), (30, 403, 403)]


def test_qualitative_crosswalk_adds_unknown_flags_once(spark):
    prev = spark.createDataFrame([("AbnormalFlag", "H", 1, None)],
                                 "column_name string, qualitative_result string, concept_id int, "
                                 "run_timestamp timestamp")
    labs = spark.createDataFrame([("h",), ("LL",), ("",), (" ",), (None,), ("LL",)],
                                 "abnormalflag string")
    out = xw.build_qualitative_crosswalk(prev, labs, RUN_TS)
    got = sorted((r.qualitative_result, r.concept_id) for r in out.collect())
    assert got == [(" ", 0), ("H", 1), ("LL", 0)]
    again = xw.build_qualitative_crosswalk(out, labs, RUN_TS)
    assert again.count() == 3


def test_correct_test_codes(spark):
    tests = spark.createDataFrame(
        [("94500-6", "a"), ("LOC1", "b"), ("LOC2", "c"), (None, "b"), (" 94500-6", "z")],
        "observationid string, observationname string")
    corr = spark.createDataFrame([("b", "94533-7", None), ("b", "94534-5", None)],
                                 "lab_name string, corrected_code string, run_timestamp timestamp")
    got = sorted(((r.observationid, r.mapped_code) for r in
                  xw.correct_test_codes(tests, corr).collect()), key=str)
    assert got == sorted([("94500-6", "94500-6"), ("LOC1", "94533-7"), ("LOC1", "94534-5"),
                          ("LOC2", None), (None, None), (None, None), (" 94500-6", None)], key=str)


def test_vaccine_exposures(spark):
    from cdmforge.plans.staging import stage_vaccinations
    v = stage_vaccinations(spark.createDataFrame(
        [(1, "01/05/2021", "PFR", "L1", None, None), (1, "01/06/2021", "XYZ", None, None, None),
         (1, "01/07/2021", "  ", None, None, None), (1, "01/08/2021", None, None, None, None),
         (9, "01/05/2021", "MOD", None, None, None)], FEEDS["vaccination_file"]))
    x = xw.build_vaccine_crosswalk(v, RUN_TS)
    people = spark.createDataFrame([(1,)], "person_id bigint")
    got = sorted((r.drug_concept_id, r.drug_source_value) for r in
                 ev.build_vaccine_exposures(v, people, x).collect())
    assert got == [(0, None), (37003436, "Pfizer")]


def test_lab_measurement_rules(spark):
    from cdmforge.plans.staging import stage_labs
    cols = [c.split()[0] for c in FEEDS["lab_file"].split(", ")]

    def lab(status, flag, qty, code="1-1"):
        row = dict.fromkeys(cols)
        row.update(research_patient_key=1, visitsid_reference_key=10, loinccode=code,
                   status=status, abnormalflag=flag, valuequantity=qty, loinc_desc="d",
                   dateissued=dt.datetime(2021, 1, 2, 3, 4, 5), valuequantityunits=" mg ")
        return tuple(row[c] for c in cols)

    labs = stage_labs(spark.createDataFrame(
        [lab("final", "H", " 12.5 "), lab("Final", "H", "1"), lab("final", None, "<5"),
         lab("final", "H", "7", code="UNMAPPED")], FEEDS["lab_file"]))
    visits = spark.createDataFrame([(10, 1)], "visit_occurrence_id bigint, person_id bigint")
    loinc = spark.createDataFrame([("1-1", 5, 6, "Six")], "src_code string, source_concept_id int, "
                                  "target_concept_id int, target_concept_name string")
    flags = ms.qualitative_lookup(spark.createDataFrame(
        [("AbnormalFlag", "H", 99)], "column_name string, qualitative_result string, concept_id int"),
        "AbnormalFlag")
    rows = ms.build_lab_measurements(labs, visits, loinc, flags).collect()
    got = sorted(((r.value_as_number, r.value_as_concept_id, r.measurement_source_value,
                   r.unit_source_value, r.measurement_time) for r in rows), key=str)
    assert got == sorted([(12.5, 99, "1-1|d|H", " mg ", "03:04:05"),
                          (None, None, None, " mg ", "03:04:05")], key=str)


def test_purge_rules_at_the_cutoff(spark):
    cutoff = dt.date(2022, 9, 8)
    days = [(cutoff,), (cutoff + dt.timedelta(days=1),), (None,)]
    tables = {
        "procedure_occurrence": spark.createDataFrame(days, "procedure_date date"),
        "measurement": spark.createDataFrame(days, "measurement_date date"),
        "death": spark.createDataFrame(days, "death_date date"),
        "person": spark.createDataFrame([(2022,), (2023,), (None,)], "year_of_birth int"),
        "cvlab_ext": spark.createDataFrame(days, "order_date date"),
    }
    purged = qa.purge(tables, cutoff, 2022)
    assert [r[0] for r in purged["procedure_occurrence"].collect()] == [cutoff]
    assert [r[0] for r in purged["measurement"].collect()] == [cutoff, None]
    assert [r[0] for r in purged["death"].collect()] == [cutoff, cutoff + dt.timedelta(days=1)]
    assert [r[0] for r in purged["person"].collect()] == [2022, None]
    again = qa.purge(purged, cutoff, 2022)
    assert {k: v.count() for k, v in again.items()} == {k: v.count() for k, v in purged.items()}


def test_event_routing_outcomes(spark):
    staged = spark.createDataFrame(
        [(1, 10, "A", True), (1, 10, "B", True), (1, 10, "Z", True), (1, 11, "A", True),
         (2, 20, "A", True), (1, 10, "A", False), (1, None, "A", True)],
        "research_patient_key bigint, visitsid_reference_key bigint, code string, ok boolean")
    people = spark.createDataFrame([(1,)], "person_id bigint")
    visits = spark.createDataFrame([(10, 1)], "visit_occurrence_id bigint, person_id bigint")
    domains = spark.createDataFrame([("A", "Condition"), ("A", "Procedure"), ("B", "Drug")],
                                    "src_code string, target_domain_id string")
    out = qa.event_routing({"diagnosis": (staged, F.col("code"),
                                          F.col("ok") & F.col("visitsid_reference_key").isNotNull(),
                                          domains)}, people, visits)
    got = {r.outcome: r.n_rows for r in out.collect()}
    assert got == {"Condition": 1, "Procedure": 1, "Drug": 1, "unmapped": 1, "no_visit": 1,
                   "no_person": 1, "not_reportable": 2}
