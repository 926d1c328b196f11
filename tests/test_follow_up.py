"""Observation periods, hospital stays and recovered diagnoses on small made-up rows."""

import datetime as dt

from cdmforge.plans.follow_up import EVENT_DATES, build_observation_period, hospital_readmissions, hospital_stays
from cdmforge.plans.recovery import count_lost_diagnoses, recover_diagnoses
from cdmforge.schemas import BOOKKEEPING_TABLES, REFERENCE_TABLES

CUTOFF = dt.date(2022, 9, 8)


def day(text):
    return text and dt.date.fromisoformat(f"2022-{text}")


def test_periods_span_all_events_that_count(spark):
    tables = {name: spark.createDataFrame([], f"person_id long, {start} date" + (f", {end} date" if end else ""))
              for name, (start, end) in EVENT_DATES.items()}
    tables["visit_occurrence"] = spark.createDataFrame(
        [(1, day("03-01"), day("03-09")), (1, day("04-01"), day("03-30")), (2, day("05-01"), day("12-01")),
         (3, None, day("05-01")), (4, day("09-09"), day("09-10")), (None, day("05-01"), None)],
        tables["visit_occurrence"].schema)
    tables["measurement"] = spark.createDataFrame([(1, day("02-01")), (5, day("09-08"))], tables["measurement"].schema)
    got = build_observation_period(tables, CUTOFF).collect()
    assert sorted(tuple(r)[1:4] for r in got) == [(1, day("02-01"), day("04-01")), (2, day("05-01"), day("05-01")), (5, CUTOFF, CUTOFF)]
    assert len({r.observation_period_id for r in got}) == 3


def test_stays_join_transfers_and_count_for_each_last_care_site(spark):
    rows = [
        # a transfer, a return after 30 days, and a last stay without follow-up
        (10, 1, 9201, "03-01", "03-05", 7, "A"), (11, 1, 9201, "03-06", "03-08", 8, "B"), (12, 1, 9201, "04-07", None, 8, "B"),
        (13, 1, 9201, "09-01", "08-01", 7, "A"),
        # a visit inside another; two care sites of one facility; an outpatient visit does not count
        (20, 2, 9201, "03-01", "03-20", 7, "A"), (20, 2, 9201, "03-01", "03-20", 9, "C"), (21, 2, 9201, "03-02", "03-03", 8, "B"),
        (22, 2, 9202, "03-25", "03-25", 8, "B"), (23, 2, 9201, "04-20", "04-21", None, None),
        (30, 3, 9201, None, "04-21", 8, "B"),
    ]
    visits = spark.createDataFrame(
        [(v, p, c, day(a), day(b), site, name) for v, p, c, a, b, site, name in rows],
        "visit_occurrence_id long, person_id long, visit_concept_id int, visit_start_date date, visit_end_date date, "
        "care_site_id int, care_site_name string")
    got = hospital_readmissions(hospital_stays(visits, CUTOFF), visits, CUTOFF).collect()
    assert {tuple(r)[:4] for r in got} == {(8, "B", 2, 1), (7, "A", 1, 0), (9, "C", 1, 0), (None, None, 1, 0)}


def test_lost_diagnoses_are_found_by_letters_and_digits(spark):
    valid = dt.date(2000, 1, 1)

    def concept(i, code, vocabulary, standard=None):
        return (i, code, code, vocabulary, "Condition", "c", standard, valid, valid, None)

    concepts = spark.createDataFrame(
        [concept(1, "I10", "ICD10CM"), concept(2, "J18.9", "ICD10CM"), concept(3, "I10", "LOINC"), concept(4, "---", "ICD10CM"),
         concept(7, "s", "SNOMED", "S"), concept(8, "t", "SNOMED", "S")], REFERENCE_TABLES["concept"])
    links = spark.createDataFrame([(1, 7, "Maps to", None), (1, 8, "maps to", None), (2, 7, "maps to", "D"), (3, 7, "maps to", None),
                                   (4, 7, "maps to", None)], REFERENCE_TABLES["concept_relationship"])
    diagnoses = spark.createDataFrame([("I10", 1), ("I10", 1), ("i 10", None), ("J189", 2), ("J18.9", 2), ("..", 3), (None, 4), ("K20", 4)],
                                      "diagnosis string, research_patient_key long")
    crosswalk = spark.createDataFrame([("Diagnosis", "K20.")], "cdm_tbl string, src_code string")
    crosswalk = crosswalk.select(*crosswalk.columns)
    lost = count_lost_diagnoses(diagnoses, crosswalk)
    assert {r.diagnosis for r in lost.collect()} >= {"I10", "i 10", "J189", "J18.9", ".."}
    got = recover_diagnoses(lost, concepts, links)
    assert got.columns[:13] == [part.split()[0] for part in BOOKKEEPING_TABLES["code_crosswalk"].split(", ")]
    assert {(r.diagnosis, r.target_concept_id, r.n_rows, r.n_people) for r in got.collect()} == {
        ("I10", 7, 2, 1), ("I10", 8, 2, 1), ("i 10", 7, 1, 0), ("i 10", 8, 1, 0)}
