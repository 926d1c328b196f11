"""Reference SQL (DuckDB dialect) stating what the jobs return, for the tests.

Each statement reads the raw tables registered as views under their own names and rebuilds a
job's result from scratch with plain SQL, following the same rules as the Spark jobs.
``run_timestamp`` columns use the default run time of :class:`cdmforge.config.ReleaseParams`.
"""

from __future__ import annotations

from cdmforge.config import COVID_COHORT_CONCEPTS, ReleaseParams
from cdmforge.plans.sql_fragments import (
    ALLOWED_CODES_SQL,
    CROSSWALK,
    EVENTS,
    PEOPLE,
    STAGED,
    h51,
    iso_date,
    vaccine_concept,
    vaccine_name,
    visit_concept,
    visit_name,
    with_ctes,
)
from cdmforge.schemas import FEEDS, column_names

RUN_TS = f"TIMESTAMP '{ReleaseParams().run_ts}'"
CUTOFF = f"DATE '{ReleaseParams().cutoff.isoformat()}'"

STAGED_PATIENTS_SQL = with_ctes(STAGED, body="SELECT * FROM sp")
STAGED_VISITS_SQL = with_ctes(STAGED, body="SELECT * FROM sv")
STAGED_DIAGNOSES_SQL = with_ctes(STAGED, body="SELECT * FROM sd")
STAGED_PROCEDURES_SQL = with_ctes(STAGED, body="SELECT * FROM spr")
STAGED_LABS_SQL = with_ctes(STAGED, body="SELECT * FROM sl")
STAGED_COVID_TESTS_SQL = with_ctes(STAGED, body="SELECT * FROM st")
STAGED_VACCINATIONS_SQL = with_ctes(STAGED, body="SELECT * FROM svac")

FEED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, (SELECT count(*) FROM {f}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {f})) AS n_distinct, "
    f"(SELECT count(*) FROM {f}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {f})) AS n_copies"
    for f in ("patient_file", "gender_supplement", "visit_file", "diagnosis_file",
              "procedure_file", "lab_file", "covid_test_file", "vaccination_file"))

DUPLICATE_LAB_ROWS_SQL = ("SELECT *, count(*) AS n_copies FROM lab_file GROUP BY ALL "
                          "HAVING count(*) >= 2")

LOCATION_SQL = with_ctes(STAGED, body=(
    f"SELECT {h51('loc_id0')} AS location_id, NULL::VARCHAR AS address_1, NULL::VARCHAR AS "
    "address_2, NULL::VARCHAR AS city, NULL::VARCHAR AS state, patient_zip AS zip, "
    "census_block AS block, census_geoid AS geoid, NULL::VARCHAR AS county, loc_id0 AS "
    "location_source_value FROM sp"))

GENDER_CONFLICTS_SQL = with_ctes(STAGED, PEOPLE, body=(
    f"SELECT person_id, {RUN_TS} AS run_timestamp FROM conflicts"))

PERSON_SQL = with_ctes(STAGED, PEOPLE, body=f"SELECT *, {RUN_TS} AS run_timestamp FROM person")

DEATH_SQL = with_ctes(STAGED, PEOPLE, body=(
    f"SELECT DISTINCT research_patient_key AS person_id, {iso_date('death_date')} AS death_date, "
    f"CAST({iso_date('death_date')} AS TIMESTAMP) AS death_datetime, 0 AS death_type_concept_id, "
    "0 AS cause_concept_id, NULL::VARCHAR AS cause_source_value, NULL::INTEGER AS "
    "cause_source_concept_id, 0 AS cause_source_value_concept_id FROM sp WHERE death_date IS "
    "NOT NULL AND length(trim(death_date)) > 0 AND research_patient_key IN (SELECT person_id "
    "FROM pids)"))

VISIT_OCCURRENCE_SQL = with_ctes(STAGED, PEOPLE, body="SELECT * FROM visits")

CONFLICTING_DEMOGRAPHICS_SQL = with_ctes(STAGED, body=(
    "SELECT research_patient_key, count(*) AS n_variants FROM (SELECT DISTINCT "
    "research_patient_key, gender, dob, race, ethnicity, patient_zip, census_block, "
    "census_geoid, death_date FROM sp WHERE research_patient_key IS NOT NULL) "
    "GROUP BY research_patient_key HAVING count(*) > 1"))

DUPLICATE_PERSON_IDS_SQL = with_ctes(STAGED, PEOPLE, body=(
    "SELECT person_id, count(*) AS n_rows FROM person GROUP BY person_id HAVING count(*) > 1"))

FUTURE_BIRTH_YEARS_SQL = with_ctes(STAGED, PEOPLE, body=(
    f"SELECT *, {RUN_TS} AS run_timestamp FROM person WHERE year_of_birth > 2022"))

DISTINCT_KEY_COUNTS_SQL = with_ctes(STAGED, PEOPLE, body=(
    "SELECT 'patients' AS measure, count(DISTINCT research_patient_key) AS n FROM patient_file "
    "UNION ALL SELECT 'visits', count(*) FROM (SELECT DISTINCT research_patient_key, "
    "visitsid_reference_key FROM visit_file WHERE research_patient_key IS NOT NULL AND "
    "visitsid_reference_key IS NOT NULL) "
    "UNION ALL SELECT 'supplement_patients', count(DISTINCT research_patient_key) FROM "
    "gender_supplement "
    "UNION ALL SELECT 'vaccinations', count(*) FROM (SELECT DISTINCT research_patient_key, "
    "vaccination_date FROM vaccination_file WHERE research_patient_key IS NOT NULL AND "
    "vaccination_date IS NOT NULL) "
    "UNION ALL SELECT 'people', count(DISTINCT person_id) FROM person"))

CODE_CROSSWALK_SQL = with_ctes(CROSSWALK, body=(
    "SELECT cdm_tbl, src_code, src_vocab_code, source_code, source_concept_id, "
    "source_code_description, source_vocabulary_id, source_domain_id, target_concept_id, "
    "target_concept_name, target_vocabulary_id, target_domain_id, target_concept_class_id "
    "FROM xwalk"))

VISIT_CROSSWALK_SQL = (
    f"SELECT patienttype, data_source, {visit_concept('patienttype', '0')} AS "
    f"mapped_visit_concept_id, {visit_name('patienttype', chr(39) + '0' + chr(39))} AS "
    "mapped_visit_concept_name FROM (SELECT DISTINCT patienttype, data_source FROM visit_file)")

VACCINE_CROSSWALK_SQL = (
    f"SELECT {h51('manufacturer || CAST(' + vaccine_concept('manufacturer') + ' AS VARCHAR)')} "
    f"AS manufacturer_id, manufacturer, {vaccine_name('manufacturer')} AS manufacturer_name, "
    f"{vaccine_concept('manufacturer')} AS target_concept_id, 'Drug' AS target_domain_id, "
    f"{RUN_TS} AS run_timestamp FROM (SELECT DISTINCT manufacturer FROM vaccination_file "
    "WHERE manufacturer IS NOT NULL)")

CODE_CORRECTIONS_SQL = (f"SELECT lab_name, corrected_code, {RUN_TS} AS run_timestamp "
                        "FROM test_code_correction")

QUALITATIVE_CROSSWALK_SQL = (
    f"SELECT DISTINCT column_name, qualitative_result, concept_id, {RUN_TS} AS run_timestamp "
    "FROM qualitative_result_map UNION SELECT 'AbnormalFlag', f, 0, " + RUN_TS + " FROM "
    "(SELECT DISTINCT abnormalflag AS f FROM lab_file WHERE length(abnormalflag) >= 1) "
    "WHERE lower(f) NOT IN (SELECT lower(qualitative_result) FROM qualitative_result_map "
    "WHERE qualitative_result IS NOT NULL)")

UNMAPPED_ABNORMAL_FLAGS_SQL = (
    "SELECT abnormalflag, count(*) AS n_rows FROM (SELECT DISTINCT * FROM lab_file) "
    "WHERE length(abnormalflag) >= 1 AND lower(abnormalflag) NOT IN (SELECT "
    "lower(qualitative_result) FROM qualitative_result_map WHERE qualitative_result IS NOT "
    "NULL) GROUP BY abnormalflag")

_CORRECTED_TESTS = (
    f"SELECT st.*, c.lab_name, c.corrected_code, CASE WHEN c.lab_name IS NOT NULL THEN {RUN_TS} "
    "END AS run_timestamp, CASE WHEN st.observationid IS NULL THEN NULL WHEN "
    f"st.observationid IN ({ALLOWED_CODES_SQL}) THEN st.observationid ELSE c.corrected_code END "
    "AS mapped_code FROM st LEFT JOIN test_code_correction c ON st.observationname = "
    "c.lab_name")

CORRECT_TEST_CODES_SQL = with_ctes(STAGED, body=_CORRECTED_TESTS)

_EVENT_CTES = (STAGED, PEOPLE, CROSSWALK, EVENTS)


def _lookup(vocab: str, domain: str) -> str:
    return (f"(SELECT DISTINCT src_code, source_concept_id, source_code_description, "
            f"target_concept_id, target_concept_name FROM xwalk WHERE src_vocab_code = '{vocab}' "
            f"AND target_domain_id = '{domain}')")


_CONDITION_ROWS = (
    f"SELECT DISTINCT {h51('diag_id')} AS "
    "condition_occurrence_id, research_patient_key AS person_id, target_concept_id AS "
    "condition_concept_id, v_start_date AS condition_start_date, v_start_datetime AS "
    "condition_start_datetime, v_end_date AS condition_end_date, v_end_datetime AS "
    "condition_end_datetime, 32817 AS condition_type_concept_id, NULL::VARCHAR AS stop_reason, "
    "0 AS provider_id, visitsid_reference_key AS visit_occurrence_id, 0 AS visit_detail_id, "
    "source_code_description AS condition_source_value, source_concept_id AS "
    "condition_source_concept_id, NULL::VARCHAR AS condition_status_source_value, 0 AS "
    "condition_status_concept_id, target_concept_name AS condition_concept_name "
    f"FROM linked_dx JOIN {_lookup('ICD10CM', 'Condition')} x ON dx_code = x.src_code")

CONDITION_OCCURRENCE_SQL = with_ctes(*_EVENT_CTES, body=(
    f"SELECT *, {RUN_TS} AS run_timestamp FROM ({_CONDITION_ROWS})"))

CONDITION_PREVALENCE_SQL = with_ctes(*_EVENT_CTES, body=(
    "SELECT c.condition_concept_id, g.gender_concept_id, count(DISTINCT c.person_id) AS "
    "n_people, count(*) AS n_occurrences FROM (SELECT DISTINCT "
    f"{h51('diag_id')} AS condition_occurrence_id, research_patient_key AS person_id, "
    "target_concept_id AS condition_concept_id, v_start_date, v_start_datetime, v_end_date, "
    "v_end_datetime, visitsid_reference_key, source_code_description, source_concept_id, "
    f"target_concept_name FROM linked_dx JOIN {_lookup('ICD10CM', 'Condition')} x ON "
    "dx_code = x.src_code) c JOIN (SELECT DISTINCT person_id, gender_concept_id FROM person) g "
    "ON c.person_id = g.person_id GROUP BY ALL"))


def _observation_sql(unused: str) -> str:
    return with_ctes(*_EVENT_CTES, body=(
        f"SELECT DISTINCT {h51('diag_id')} AS observation_id, research_patient_key AS "
        "person_id, target_concept_id AS observation_concept_id, v_start_date AS "
        "observation_date, v_start_datetime AS observation_datetime, 32817 AS "
        f"observation_type_concept_id, {unused} AS value_as_number, NULL::VARCHAR AS "
        "value_as_string, source_concept_id AS value_as_concept_id, "
        f"{unused} AS qualifier_concept_id, {unused} AS unit_concept_id, {unused} AS "
        "provider_id, visitsid_reference_key AS visit_occurrence_id, "
        f"{unused} AS visit_detail_id, source_code_description AS observation_source_value, "
        "source_concept_id AS observation_source_concept_id, NULL::VARCHAR AS "
        "unit_source_value, NULL::VARCHAR AS qualifier_source_value, target_concept_name AS "
        f"observation_concept_name FROM linked_dx JOIN {_lookup('ICD10CM', 'Observation')} x "
        "ON dx_code = x.src_code"))


OBSERVATION_CANDIDATES_SQL = _observation_sql("NULL::INTEGER")
OBSERVATION_ZERO_FILLED_SQL = _observation_sql("0")

PROCEDURE_OCCURRENCE_SQL = with_ctes(*_EVENT_CTES, body=(
    f"SELECT *, {RUN_TS} AS run_timestamp FROM (SELECT {h51('proc_id')} AS "
    "procedure_occurrence_id, research_patient_key AS person_id, target_concept_id AS "
    "procedure_concept_id, proc_date AS procedure_date, proc_datetime AS procedure_datetime, "
    "32817 AS procedure_type_concept_id, NULL::INTEGER AS modifier_concept_id, NULL::INTEGER AS "
    "quantity, NULL::INTEGER AS provider_id, visitsid_reference_key AS visit_occurrence_id, "
    "NULL::INTEGER AS visit_detail_id, proceduretype AS procedure_source_value, "
    "source_concept_id AS procedure_source_concept_id, NULL::VARCHAR AS modifier_source_value, "
    f"target_concept_name FROM linked_proc JOIN {_lookup('ICD10PCS', 'Procedure')} x ON "
    "proceduretype = x.src_code WHERE proceduretype IS NOT NULL "
    f"UNION SELECT {h51('diag_id')}, research_patient_key, target_concept_id, v_start_date, "
    "v_start_datetime, 32817, NULL, NULL, NULL, visitsid_reference_key, NULL, "
    "dx_code || '|' || source_code_description, source_concept_id, NULL, target_concept_name "
    f"FROM linked_dx JOIN {_lookup('ICD10CM', 'Procedure')} x ON dx_code = x.src_code "
    "WHERE dx_code IS NOT NULL)"))

_VACCINE_ROWS = (
    f"SELECT DISTINCT {h51('vacc_id')} AS drug_exposure_id, research_patient_key AS person_id, "
    f"{vaccine_concept('manufacturer')} AS drug_concept_id, vacc_date AS "
    "drug_exposure_start_date, CAST(vacc_date AS TIMESTAMP) AS drug_exposure_start_datetime, "
    "NULL::DATE AS drug_exposure_end_date, NULL::TIMESTAMP AS drug_exposure_end_datetime, "
    "NULL::DATE AS verbatim_end_date, 32817 AS drug_type_concept_id, NULL::VARCHAR AS "
    "stop_reason, NULL::INTEGER AS refills, NULL::FLOAT AS quantity, NULL::INTEGER AS "
    "days_supply, NULL::VARCHAR AS sig, 4302612 AS route_concept_id, vaccine_lot_id AS "
    "lot_number, NULL::INTEGER AS provider_id, NULL::BIGINT AS visit_occurrence_id, "
    f"NULL::INTEGER AS visit_detail_id, {vaccine_name('manufacturer')} AS drug_source_value, "
    f"{vaccine_concept('manufacturer')} AS drug_source_concept_id, NULL::VARCHAR AS "
    "route_source_value, NULL::VARCHAR AS dose_unit_source_value, "
    f"{vaccine_name('manufacturer')} AS target_concept_name FROM svac WHERE manufacturer IS NOT "
    "NULL AND length(trim(manufacturer)) > 0 AND research_patient_key IN (SELECT person_id FROM "
    "pids)")

VACCINE_EXPOSURES_SQL = with_ctes(STAGED, PEOPLE, body=_VACCINE_ROWS)

DRUG_EXPOSURE_SQL = with_ctes(*_EVENT_CTES, body=(
    f"SELECT *, {RUN_TS} AS run_timestamp FROM ({_VACCINE_ROWS} UNION SELECT "
    f"{h51('proc_id')}, research_patient_key, "
    "target_concept_id, proc_date, proc_datetime, NULL::DATE, NULL::TIMESTAMP, NULL::DATE, "
    "32817, NULL::VARCHAR, NULL::INTEGER, NULL::FLOAT, NULL::INTEGER, NULL::VARCHAR, 0, "
    "NULL::VARCHAR, NULL::INTEGER, visitsid_reference_key, NULL::INTEGER, "
    "proceduretype || '|' || source_code_description, source_concept_id, NULL::VARCHAR, "
    "NULL::VARCHAR, target_concept_name FROM (SELECT p.*, v.visit_start_date FROM spr p JOIN "
    "visits v ON p.visitsid_reference_key = v.visit_occurrence_id AND p.research_patient_key = "
    f"v.person_id) JOIN {_lookup('ICD10PCS', 'Drug')} x ON proceduretype = x.src_code WHERE "
    "proceduretype IS NOT NULL)"))

CONDITION_KEY_LOOKUP_SQL = with_ctes(STAGED, body=(
    f"SELECT diag_id, md5(diag_id) AS hashed_id, {h51('diag_id')} AS condition_occurrence_id, "
    "sequence, 0 AS pk_collison_bit FROM sd"))

PROCEDURE_KEY_LOOKUP_SQL = with_ctes(STAGED, body=(
    f"SELECT proc_id, md5(proc_id) AS hashed_id, {h51('proc_id')} AS procedure_occurrence_id, "
    "sequence, 0 AS pk_collison_bit FROM spr"))

DUPLICATE_CONDITION_IDS_SQL = with_ctes(*_EVENT_CTES, body=(
    "SELECT condition_occurrence_id, count(*) AS n_rows, count(DISTINCT condition_concept_id) "
    f"AS n_concepts FROM ({_CONDITION_ROWS}) GROUP BY condition_occurrence_id "
    "HAVING count(*) > 1"))

LINK_TESTS_TO_VISITS_SQL = with_ctes(STAGED, PEOPLE, body=(
    "SELECT DISTINCT st.lab_id, v.visit_occurrence_id, st.research_patient_key AS person_id, "
    "st.order_date FROM st JOIN visits v ON v.person_id = st.research_patient_key AND "
    "v.visit_start_date = st.order_date WHERE st.research_patient_key IN (SELECT person_id "
    "FROM pids)"))


# --- measurements -----------------------------------------------------------------------------

_CONTENT = ("person_id", "measurement_concept_id", "measurement_date", "measurement_datetime",
            "measurement_time", "measurement_type_concept_id", "operator_concept_id",
            "value_as_number", "value_as_concept_id", "unit_concept_id", "range_low",
            "range_high", "provider_id", "visit_occurrence_id", "visit_detail_id",
            "measurement_source_value", "measurement_source_concept_id", "unit_source_value",
            "value_source_value", "target_concept_name")

_CONTENT_HASH = ("(('0x' || substr(md5(concat_ws(chr(31), " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in _CONTENT) + ")), 1, 15))::BIGINT)")

_MEASURE = {
    "qx": QUALITATIVE_CROSSWALK_SQL,
    "ct": _CORRECTED_TESTS,
    "loinc": ("SELECT DISTINCT src_code, source_concept_id, target_concept_id, target_concept_name "
              "FROM xwalk WHERE src_vocab_code = 'LOINC' AND target_domain_id = 'Measurement'"),
    "lab_rows": (
        "SELECT DISTINCT l.research_patient_key AS person_id, x.target_concept_id AS "
        "measurement_concept_id, CAST(l.dateissued AS DATE) AS measurement_date, l.dateissued AS "
        "measurement_datetime, strftime(l.dateissued, '%H:%M:%S') AS measurement_time, 32817 AS "
        "measurement_type_concept_id, NULL::INTEGER AS operator_concept_id, "
        "try_cast(trim(l.valuequantity) AS FLOAT) AS value_as_number, q.concept_id AS "
        "value_as_concept_id, 0 AS unit_concept_id, NULL::FLOAT AS range_low, NULL::FLOAT AS "
        "range_high, NULL::INTEGER AS provider_id, l.visitsid_reference_key AS "
        "visit_occurrence_id, 0 AS visit_detail_id, l.loinccode || '|' || l.loinc_desc || '|' || "
        "l.abnormalflag AS measurement_source_value, x.source_concept_id AS "
        "measurement_source_concept_id, l.valuequantityunits AS unit_source_value, "
        "l.valuequantity AS value_source_value, x.target_concept_name FROM sl l JOIN visits v ON "
        "l.visitsid_reference_key = v.visit_occurrence_id AND l.research_patient_key = "
        "v.person_id JOIN loinc x ON l.loinccode = x.src_code LEFT JOIN (SELECT DISTINCT "
        "qualitative_result, concept_id FROM qx WHERE column_name = 'AbnormalFlag') q ON "
        "l.abnormalflag = q.qualitative_result WHERE l.status = 'final' AND "
        "l.visitsid_reference_key IS NOT NULL AND l.loinccode IS NOT NULL"),
    "test_rows": (
        "SELECT DISTINCT t.research_patient_key AS person_id, x.target_concept_id AS "
        "measurement_concept_id, CAST(t.specimen_collection_date AS DATE) AS measurement_date, "
        "t.specimen_collection_date AS measurement_datetime, strftime(t.specimen_collection_date, "
        "'%H:%M:%S') AS measurement_time, 32817 AS measurement_type_concept_id, NULL::INTEGER AS "
        "operator_concept_id, NULL::FLOAT AS value_as_number, q.concept_id AS "
        "value_as_concept_id, NULL::INTEGER AS unit_concept_id, NULL::FLOAT AS range_low, "
        "NULL::FLOAT AS range_high, NULL::INTEGER AS provider_id, NULL::BIGINT AS "
        "visit_occurrence_id, 0 AS visit_detail_id, t.mapped_code AS measurement_source_value, "
        "x.source_concept_id AS measurement_source_concept_id, NULL::VARCHAR AS "
        "unit_source_value, t.calculated_test_result AS value_source_value, "
        "x.target_concept_name FROM ct t JOIN (SELECT DISTINCT upper(trim(src_code)) AS k, "
        "source_concept_id, target_concept_id, target_concept_name FROM loinc) x ON "
        "upper(trim(t.mapped_code)) = x.k LEFT JOIN (SELECT DISTINCT qualitative_result, "
        "concept_id FROM qx WHERE column_name = 'calculated_test_result') q ON "
        "t.calculated_test_result = q.qualitative_result WHERE t.order_date IS NOT NULL AND "
        "t.calculated_test_result IS NOT NULL AND t.research_patient_key IN (SELECT person_id "
        "FROM pids)"),
    "measurement": (
        f"SELECT {_CONTENT_HASH} AS measurement_id, *, {RUN_TS} AS run_timestamp FROM "
        "(SELECT * FROM lab_rows UNION ALL SELECT * FROM test_rows)"),
}

_MEASURE_CTES = (STAGED, PEOPLE, CROSSWALK, _MEASURE)

LAB_MEASUREMENTS_SQL = with_ctes(*_MEASURE_CTES, body=(
    f"SELECT {_CONTENT_HASH} AS measurement_id, * FROM lab_rows"))
TEST_MEASUREMENTS_SQL = with_ctes(*_MEASURE_CTES, body=(
    f"SELECT {_CONTENT_HASH} AS measurement_id, * FROM test_rows"))
MEASUREMENT_SQL = with_ctes(*_MEASURE_CTES, body="SELECT * FROM measurement")

COVID_COHORT_SIZE_SQL = with_ctes(*_MEASURE_CTES, body=(
    "SELECT count(DISTINCT person_id) AS n_people FROM measurement WHERE "
    f"measurement_concept_id IN ({', '.join(str(c) for c in COVID_COHORT_CONCEPTS)})"))

COVID_COHORT_SIZE_WITH_VISIT_SQL = with_ctes(*_MEASURE_CTES, body=(
    "SELECT count(DISTINCT person_id) AS n_people FROM measurement WHERE "
    f"measurement_concept_id IN ({', '.join(str(c) for c in COVID_COHORT_CONCEPTS)}) AND "
    "visit_occurrence_id IN (SELECT visit_occurrence_id FROM visits)"))

MEASUREMENT_KEY_HEALTH_SQL = with_ctes(*_MEASURE_CTES, body=(
    "SELECT count(*) AS n_rows, count(measurement_id) AS n_non_null_ids, count(DISTINCT "
    "measurement_id) AS n_distinct_ids, count(*) FILTER (WHERE measurement_id IS NULL) AS "
    "n_null_ids FROM measurement"))


# --- key reports ------------------------------------------------------------------------------

EVENT_ROUTING_SUMMARY_SQL = with_ctes(STAGED, PEOPLE, CROSSWALK, body=(
    "SELECT feed, outcome, sum(n) AS n_rows FROM (SELECT DISTINCT feed, pk, vk, code, ok, n, "
    "CASE WHEN NOT ok THEN 'not_reportable' WHEN pid IS NULL THEN 'no_person' WHEN vid IS NULL "
    "THEN 'no_visit' WHEN domain IS NULL THEN 'unmapped' ELSE domain END AS outcome FROM ("
    "SELECT g.*, p.person_id AS pid, v.visit_occurrence_id AS vid, d.target_domain_id AS domain "
    "FROM (SELECT feed, vocab, pk, vk, code, ok, count(*) AS n FROM ("
    "SELECT 'diagnosis' AS feed, 'ICD10CM' AS vocab, research_patient_key AS pk, "
    "visitsid_reference_key AS vk, dx_code AS code, coalesce(visitsid_reference_key IS NOT NULL "
    "AND diagnosis IS NOT NULL, false) AS ok FROM sd UNION ALL "
    "SELECT 'procedure', 'ICD10PCS', research_patient_key, visitsid_reference_key, "
    "proceduretype, coalesce(visitsid_reference_key IS NOT NULL AND proceduretype IS NOT NULL, "
    "false) FROM spr UNION ALL "
    "SELECT 'lab', 'LOINC', research_patient_key, visitsid_reference_key, loinccode, "
    "coalesce(status = 'final' AND visitsid_reference_key IS NOT NULL AND loinccode IS NOT "
    "NULL, false) FROM sl) GROUP BY ALL) g "
    "LEFT JOIN pids p ON g.pk = p.person_id "
    "LEFT JOIN (SELECT DISTINCT visit_occurrence_id, person_id FROM visits) v ON "
    "g.vk = v.visit_occurrence_id AND g.pk = v.person_id "
    "LEFT JOIN (SELECT DISTINCT src_vocab_code, src_code, target_domain_id FROM xwalk) d ON "
    "d.src_vocab_code = g.vocab AND g.code = d.src_code)) GROUP BY feed, outcome"))

UNMAPPED_SOURCE_CODES_SQL = with_ctes(STAGED, CROSSWALK, body=(
    "SELECT 'diagnosis' AS feed, diagnosis AS code, count(*) AS n_rows FROM sd WHERE diagnosis "
    "IS NOT NULL AND dx_code NOT IN (SELECT src_code FROM xwalk WHERE cdm_tbl = 'Diagnosis') "
    "GROUP BY diagnosis UNION ALL SELECT 'procedure', proceduretype, count(*) FROM spr WHERE "
    "proceduretype IS NOT NULL AND proceduretype NOT IN (SELECT src_code FROM xwalk WHERE "
    "cdm_tbl = 'Procedure') GROUP BY proceduretype UNION ALL SELECT 'lab', loinccode, count(*) "
    "FROM sl WHERE loinccode IS NOT NULL AND loinccode NOT IN (SELECT src_code FROM xwalk WHERE "
    "cdm_tbl = 'Measurement1') GROUP BY loinccode"))

NATURAL_KEY_COLLISIONS_SQL = with_ctes(STAGED, body=" UNION ALL ".join(
    f"SELECT '{kind}' AS key_kind, {col} AS natural_key, count(*) AS n_rows FROM {cte} "
    f"GROUP BY {col} HAVING count(*) >= 2"
    for kind, cte, col in (("location", "sp", "loc_id0"), ("diagnosis", "sd", "diag_id"),
                           ("procedure", "spr", "proc_id"), ("vaccination", "svac", "vacc_id"),
                           ("lab", "sl", "lab_id"), ("test", "st", "lab_id"))))

SURROGATE_KEY_COLLISIONS_SQL = with_ctes(STAGED, body=" UNION ALL ".join(
    f"SELECT '{kind}' AS key_kind, {h51('k')} AS surrogate_id, count(*) AS n_keys FROM "
    f"(SELECT DISTINCT {col} AS k FROM {cte} WHERE {col} IS NOT NULL) GROUP BY 2 "
    "HAVING count(*) >= 2"
    for kind, cte, col in (("location", "sp", "loc_id0"), ("diagnosis", "sd", "diag_id"),
                           ("procedure", "spr", "proc_id"), ("vaccination", "svac", "vacc_id"))))

# --- release tables, audits and the purge -------------------------------------------------------

_OBSERVATION_ROWS = OBSERVATION_CANDIDATES_SQL.split("\n")[-1]
_OBS_ORDER = ("observation_concept_id, person_id, visit_occurrence_id, "
              "observation_source_concept_id, observation_date")
_OBS_REST = ("observation_datetime, observation_type_concept_id, value_as_number, "
             "value_as_string, value_as_concept_id, qualifier_concept_id, unit_concept_id, "
             "provider_id, visit_detail_id, observation_source_value, unit_source_value, "
             "qualifier_source_value, observation_concept_name")

_RELEASE = {
    "cond": f"SELECT *, {RUN_TS} AS run_timestamp FROM ({_CONDITION_ROWS})",
    "obs_candidates": _OBSERVATION_ROWS,
    "obs_numbered": (
        "SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY " + ", ".join(
            f"{c.strip()} ASC NULLS FIRST" for c in (_OBS_ORDER + ", " + _OBS_REST).split(","))
        + ") AS rownum FROM obs_candidates"),
    "obs": (
        "SELECT CASE WHEN rownum = 1 THEN observation_id ELSE observation_id * 4 + rownum END "
        "AS observation_id, "
        "person_id, observation_concept_id, observation_date, observation_datetime, "
        "observation_type_concept_id, value_as_number, value_as_string, value_as_concept_id, "
        "qualifier_concept_id, unit_concept_id, provider_id, visit_occurrence_id, "
        "visit_detail_id, observation_source_value, observation_source_concept_id, "
        "unit_source_value, qualifier_source_value, observation_concept_name, CASE WHEN rownum "
        f"> 1 THEN observation_id * 4 + rownum END AS global_id, {RUN_TS} AS run_timestamp "
        "FROM obs_numbered WHERE person_id IN (SELECT person_id FROM pids)"),
    "proc": PROCEDURE_OCCURRENCE_SQL.split("\n")[-1],
    "drug": DRUG_EXPOSURE_SQL.split("\n")[-1],
    "death": DEATH_SQL.split("\n")[-1],
    "location": LOCATION_SQL.split("\n")[-1],
    "person_t": f"SELECT *, {RUN_TS} AS run_timestamp FROM person",
    "purged_proc": f"SELECT * FROM proc WHERE procedure_date <= {CUTOFF}",
    "purged_measurement": ("SELECT * FROM measurement WHERE NOT coalesce(measurement_date > "
                           f"{CUTOFF}, false)"),
    "purged_person": "SELECT * FROM person_t WHERE NOT coalesce(year_of_birth > 2022, false)",
    "purged_ct": f"SELECT * FROM ct WHERE NOT coalesce(order_date > {CUTOFF}, false)",
    "purged_death": "SELECT * FROM death WHERE death_date IS NOT NULL",
}

_RELEASE_CTES = (STAGED, PEOPLE, CROSSWALK, EVENTS, _MEASURE, _RELEASE)

OBSERVATION_KEY_CONFLICTS_SQL = with_ctes(*_RELEASE_CTES, body=(
    "SELECT observation_id, observation_concept_id, rownum FROM obs_numbered WHERE rownum >= 2"))

OBSERVATION_SQL = with_ctes(*_RELEASE_CTES, body="SELECT * FROM obs")

PROCEDURE_KEY_HEALTH_SQL = with_ctes(*_RELEASE_CTES, body=(
    "SELECT count(*) AS n_rows, count(procedure_occurrence_id) AS n_non_null_ids, "
    "count(DISTINCT procedure_occurrence_id) AS n_distinct_ids, count(*) FILTER (WHERE "
    "procedure_occurrence_id IS NULL) AS n_null_ids FROM proc"))

DATE_COVERAGE_SQL = with_ctes(*_RELEASE_CTES, body=(
    "SELECT (SELECT min(condition_start_date) FROM cond) AS min_condition_start_date, "
    "(SELECT max(condition_start_date) FROM cond) AS max_condition_start_date, "
    "(SELECT min(procedure_date) FROM proc) AS min_procedure_date, "
    "(SELECT max(procedure_date) FROM proc) AS max_procedure_date, "
    "(SELECT min(drug_exposure_start_date) FROM drug) AS min_drug_exposure_start_date, "
    "(SELECT max(drug_exposure_start_date) FROM drug) AS max_drug_exposure_start_date"))

VOCABULARY_VERSION_SQL = "SELECT vocabulary_version FROM vocabulary WHERE vocabulary_id = 'None'"

MANIFEST_SQL = with_ctes(*_RELEASE_CTES, body=(
    f"SELECT '{ReleaseParams().release_name}' AS databasename, {CUTOFF} AS processeddate, "
    "(SELECT min(condition_start_date) FROM cond) AS min_condition_start_date, "
    "(SELECT max(condition_start_date) FROM cond) AS max_condition_start_date, "
    "(SELECT min(procedure_date) FROM purged_proc) AS min_procedure_date, "
    "(SELECT max(procedure_date) FROM purged_proc) AS max_procedure_date, "
    "(SELECT min(drug_exposure_start_date) FROM drug) AS min_drug_exposure_start_date, "
    "(SELECT max(drug_exposure_start_date) FROM drug) AS max_drug_exposure_start_date, "
    f"({VOCABULARY_VERSION_SQL}) AS omop_vocab_version"))

_AUDIT_RULES = (("procedure_occurrence", "proc", "procedure_date", CUTOFF),
                ("visit_occurrence", "visits", "visit_start_date", CUTOFF),
                ("measurement", "measurement", "measurement_date", CUTOFF),
                ("drug_exposure", "drug", "drug_exposure_start_date", CUTOFF),
                ("person", "person_t", "year_of_birth", "2022"),
                ("condition_occurrence_domain_map", "cond", "condition_start_date", CUTOFF),
                ("cvlab_ext", "ct", "order_date", CUTOFF),
                ("death", "death", "death_date", CUTOFF))

_AUDIT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} > {cut}) "
    f"AS n_future, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {cte}"
    for t, cte, c, cut in _AUDIT_RULES)

AUDIT_DATES_SQL = with_ctes(*_RELEASE_CTES, body=_AUDIT)


def _label(n: str) -> str:
    """The count label in integer arithmetic: divisions by 1000, hundredths rounded half up."""
    e = (f"(CASE WHEN {n} >= 1000000000000000 THEN 5 WHEN {n} >= 1000000000000 THEN 4 WHEN "
         f"{n} >= 1000000000 THEN 3 WHEN {n} >= 1000000 THEN 2 WHEN {n} >= 1000 THEN 1 ELSE 0 END)")
    arms = [f"WHEN {e} = 0 THEN {n} * 100"]
    for k in range(1, 6):
        d = 10 ** (3 * k - 2)
        arms.append(f"WHEN {e} = {k} THEN {n} // {d} + CASE WHEN ({n} % {d}) * 2 >= {d} "
                    "THEN 1 ELSE 0 END")
    h = "(CASE " + " ".join(arms) + " END)"
    suffix = f"(['', 'k', 'm', 'b', 't', 'p'])[{e} + 1]"
    return f"CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || {suffix}"


QUALITY_SCORECARD_SQL = with_ctes(*_RELEASE_CTES, {"audit": _AUDIT}, body=(
    f"SELECT table_name, column_name, 'future' AS \"check\", n_future AS n, "
    f"{_label('n_future')} AS label FROM audit UNION ALL SELECT table_name, column_name, "
    f"'null', n_null, {_label('n_null')} FROM audit"))

PURGE_INVALID_SQL = with_ctes(*_RELEASE_CTES, body=" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {a}) AS rows_before, "
    f"(SELECT count(*) FROM {b}) AS rows_after"
    for t, a, b in (("procedure_occurrence", "proc", "purged_proc"),
                    ("measurement", "measurement", "purged_measurement"),
                    ("person", "person_t", "purged_person"), ("cvlab_ext", "ct", "purged_ct"),
                    ("death", "death", "purged_death"))))

ORPHAN_FACTS_SQL = with_ctes(*_RELEASE_CTES, body=" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_orphans FROM {cte} WHERE person_id IS NULL OR "
    "person_id NOT IN (SELECT person_id FROM purged_person WHERE person_id IS NOT NULL)"
    for t, cte in (("visit_occurrence", "visits"), ("condition_occurrence_domain_map", "cond"),
                   ("observation", "obs"), ("procedure_occurrence", "purged_proc"),
                   ("drug_exposure", "drug"), ("measurement", "purged_measurement"),
                   ("death", "purged_death"))))

FACT_ROW_COUNTS_SQL = with_ctes(*_RELEASE_CTES, body=" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS n_rows, (SELECT count(*) FROM "
    f"(SELECT DISTINCT * EXCLUDE ({skip}) FROM {cte})) AS n_distinct"
    if skip else
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS n_rows, (SELECT count(*) FROM "
    f"(SELECT DISTINCT * FROM {cte})) AS n_distinct"
    for t, cte, skip in (("location", "location", ""), ("person", "person_t", "run_timestamp"),
                         ("death", "death", ""), ("visit_occurrence", "visits", ""),
                         ("condition_occurrence_domain_map", "cond", "run_timestamp"),
                         ("observation", "obs", "run_timestamp"),
                         ("procedure_occurrence", "proc", "run_timestamp"),
                         ("drug_exposure", "drug", "run_timestamp"),
                         ("measurement", "measurement", "measurement_id, run_timestamp"))))

INGEST_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS row_count FROM {f}"
    for f in ("patient_file", "gender_supplement", "visit_file", "diagnosis_file",
              "procedure_file", "lab_file", "covid_test_file", "vaccination_file"))

COMPACT_TABLE_SQL = "SELECT * FROM lab_file"

PUBLISH_RELEASE_SQL = with_ctes(*_RELEASE_CTES, body=" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS row_count"
    for t, cte in (("location", "location"), ("care_site", "(SELECT 1 WHERE false)"),
                   ("person", "purged_person"), ("death", "purged_death"),
                   ("visit_occurrence", "visits"), ("condition_occurrence_domain_map", "cond"),
                   ("observation", "obs"), ("procedure_occurrence", "purged_proc"),
                   ("drug_exposure", "drug"), ("measurement", "purged_measurement"),
                   ("code_corrections", "test_code_correction"), ("cvlab_ext", "purged_ct"))))

MEASUREMENT_VALUE_PROFILE_SQL = with_ctes(*_MEASURE_CTES, body=(
    "SELECT measurement_concept_id, count(*) AS n_rows, count(DISTINCT person_id) AS n_people, "
    "count(value_as_number) AS n_numeric, min(value_as_number::DOUBLE) AS min_value, "
    "max(value_as_number::DOUBLE) AS max_value, avg(value_as_number::DOUBLE) AS mean_value, "
    "count(*) FILTER (WHERE value_as_concept_id <> 0) AS n_qualitative FROM measurement "
    "GROUP BY measurement_concept_id"))

EVENTS_BY_VISIT_TYPE_SQL = with_ctes(*_RELEASE_CTES, body=(
    "SELECT v.visit_concept_id, count(*) AS n_visits, count(DISTINCT v.person_id) AS n_people, "
    + ", ".join(f"coalesce(sum({t}.n), 0) AS n_{name}" for name, t in (
        ("conditions", "c"), ("procedures", "p"), ("drugs", "d"), ("measurements", "m")))
    + " FROM (SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id FROM visits) v "
    + " ".join(f"LEFT JOIN (SELECT visit_occurrence_id AS vid, person_id AS pid, count(*) AS n FROM {cte} "
               f"GROUP BY 1, 2) {t} ON v.visit_occurrence_id = {t}.vid AND v.person_id = {t}.pid"
               for cte, t in (("cond", "c"), ("proc", "p"), ("drug", "d"), ("measurement", "m")))
    + " GROUP BY v.visit_concept_id"))

_PERSON_FACTS = (("visits", "visits", "visit_start_date"),
                 ("conditions", "cond", "condition_start_date"),
                 ("procedures", "proc", "procedure_date"),
                 ("drugs", "drug", "drug_exposure_start_date"),
                 ("measurements", "measurement", "measurement_date"))

PERSON_FACT_SUMMARY_SQL = with_ctes(*_RELEASE_CTES, body=(
    "SELECT p.person_id, " + ", ".join(
        f"coalesce((SELECT count({'DISTINCT visit_occurrence_id' if n == 'visits' else '*'}) FROM {cte} f WHERE f.person_id = p.person_id), 0) AS n_{n}"
        for n, cte, _ in _PERSON_FACTS)
    + ", (SELECT min(d) FROM (" + " UNION ALL ".join(
        f"SELECT {col} AS d FROM {cte} f WHERE f.person_id = p.person_id"
        for _, cte, col in _PERSON_FACTS) + ")) AS first_event_date"
    + ", (SELECT max(d) FROM (" + " UNION ALL ".join(
        f"SELECT {col} AS d FROM {cte} f WHERE f.person_id = p.person_id"
        for _, cte, col in _PERSON_FACTS) + ")) AS last_event_date FROM pids p"))

# --- comparison of two loads ----------------------------------------------------------------------

# Each compared table: its CTE, its id and the columns that differ between runs.
_COMPARED = {
    "location": ("location", "location_id", ""),
    "person": ("purged_person", "person_id", "run_timestamp"),
    "death": ("purged_death", "person_id", ""),
    "visit_occurrence": ("visits", "visit_occurrence_id", ""),
    "condition_occurrence_domain_map": ("cond", "condition_occurrence_id", "run_timestamp"),
    "observation": ("obs", "observation_id", "run_timestamp"),
    "procedure_occurrence": ("purged_proc", "procedure_occurrence_id", "run_timestamp"),
    "drug_exposure": ("drug", "drug_exposure_id", "run_timestamp"),
    "measurement": ("purged_measurement", "", "measurement_id, run_timestamp"),
}
_PREVIOUS_FEEDS = {
    feed: f"SELECT {', '.join(column_names(layout))} FROM previous_load WHERE feed_name = '{feed}'"
    for feed, layout in FEEDS.items()}


def _both_releases(tables) -> dict[str, str]:
    """CTEs ``new_<table>`` and ``old_<table>`` with the compared columns."""
    out = {}
    for table in tables:
        cte, _, skip = _COMPARED[table]
        body = f"SELECT * {f'EXCLUDE ({skip}) ' if skip else ''}FROM {cte}"
        out[f"new_{table}"] = with_ctes(*_RELEASE_CTES, body=body)
        out[f"old_{table}"] = with_ctes(_PREVIOUS_FEEDS, *_RELEASE_CTES, body=body)
    return out


def _diff(table: str) -> str:
    key = _COMPARED[table][1]

    def rows(a, b):
        return f"(SELECT count(*) FROM (SELECT * FROM {a}_{table} EXCEPT ALL SELECT * FROM {b}_{table}))"

    def keys(a, b):
        picked = f"{key} FROM {{}}_{table} WHERE {key} IS NOT NULL" if key else f"* FROM {{}}_{table}"
        return f"(SELECT count(*) FROM (SELECT {picked.format(a)} EXCEPT SELECT {picked.format(b)}))"

    return (f"SELECT '{table}' AS table_name, {rows('new', 'old')} AS rows_added, {rows('old', 'new')} AS rows_removed, "
            f"{keys('new', 'old')} AS keys_added, {keys('old', 'new')} AS keys_removed")


RELEASE_DIFF_SQL = with_ctes(_both_releases(_COMPARED), body=" UNION ALL ".join(map(_diff, _COMPARED)))

RELEASE_HISTORY_SQL = with_ctes(_both_releases(_COMPARED), body=" UNION ALL ".join(
    f"SELECT DATE '{day}' AS release_date, '{table}' AS table_name, count(*) AS n_rows, "
    f"{'NULL::BIGINT' if table == 'location' else 'count(DISTINCT person_id)'} AS n_people, "
    f"({VOCABULARY_VERSION_SQL}) AS vocabulary_version "
    f"FROM {which}_{table}"
    for which, day in (("old", "2021-03-31"), ("new", "2022-09-08")) for table in _COMPARED))

ARCHIVE_LOAD_SQL = "SELECT *, DATE '2022-09-08' AS load_date FROM (" + " UNION ALL BY NAME ".join(
    ["SELECT * FROM previous_load WHERE false", *(f"SELECT '{feed}' AS feed_name, * FROM {feed}" for feed in FEEDS)]) + ")"

STANDARDIZE_LAB_UNITS_SQL = (
    f"SELECT {_CONTENT_HASH} AS measurement_id, * FROM (SELECT l.* EXCLUDE (measurement_id) REPLACE "
    f"(coalesce(u.concept, 0) AS unit_concept_id) FROM ({LAB_MEASUREMENTS_SQL}) l LEFT JOIN "
    "(SELECT DISTINCT trim(src_code) AS unit, coalesce(target_concept_id, 0) AS concept FROM unit_code_map "
    "WHERE src_code IS NOT NULL) u ON trim(l.unit_source_value) = u.unit)")

OBSERVATION_PERIOD_SQL = with_ctes(*_RELEASE_CTES, {"events": " UNION ALL ".join(
    f"SELECT person_id, {start} AS s, {end} AS e FROM {cte}" for cte, start, end in (
        ("visits", "visit_start_date", "visit_end_date"), ("cond", "condition_start_date", "condition_end_date"),
        ("obs", "observation_date", "NULL"), ("proc", "procedure_date", "NULL"), ("drug", "drug_exposure_start_date", "NULL"),
        ("measurement", "measurement_date", "NULL")))}, body=(
    "SELECT person_id AS observation_period_id, person_id, min(s) AS observation_period_start_date, "
    f"max(CASE WHEN e > s AND e <= {CUTOFF} THEN e ELSE s END) AS observation_period_end_date, "
    f"32817 AS period_type_concept_id FROM events WHERE s <= {CUTOFF} GROUP BY person_id"))

RECOVER_LOST_DIAGNOSES_SQL = with_ctes(STAGED, CROSSWALK, body=(
    "SELECT d.diagnosis, s.concept_id AS source_concept_id, t.concept_id AS target_concept_id, t.domain_id AS "
    "target_domain_id, d.n_rows, d.n_people FROM (SELECT diagnosis, dx_code, count(*) AS n_rows, "
    "count(DISTINCT research_patient_key) AS n_people FROM sd WHERE diagnosis IS NOT NULL GROUP BY ALL) d "
    "JOIN concept s ON s.vocabulary_id = 'ICD10CM' AND upper(regexp_replace(s.concept_code, '[^0-9A-Za-z]', '', 'g')) = "
    "upper(regexp_replace(d.diagnosis, '[^0-9A-Za-z]', '', 'g')) "
    "JOIN (SELECT DISTINCT concept_id_1, concept_id_2 FROM concept_relationship WHERE lower(relationship_id) = 'maps to' "
    "AND invalid_reason IS NULL) r ON r.concept_id_1 = s.concept_id "
    "JOIN concept t ON t.concept_id = r.concept_id_2 AND t.invalid_reason IS NULL AND t.standard_concept = 'S' "
    "WHERE regexp_matches(d.diagnosis, '[0-9A-Za-z]') AND d.diagnosis IN ("
    "SELECT code FROM (" + UNMAPPED_SOURCE_CODES_SQL + ") WHERE feed = 'diagnosis')"))

CARE_SITE_SQL = "SELECT * FROM care_site"

UNIT_CROSSWALK_SQL = f"SELECT *, {RUN_TS} AS run_timestamp FROM unit_code_map"

REFERENCE_SQL = {
    "build_observation_period": OBSERVATION_PERIOD_SQL,
    "recover_lost_diagnoses": RECOVER_LOST_DIAGNOSES_SQL,
    "build_care_site": CARE_SITE_SQL,
    "build_unit_crosswalk": UNIT_CROSSWALK_SQL,
    "archive_load": ARCHIVE_LOAD_SQL,
    "release_diff": RELEASE_DIFF_SQL,
    "release_history": RELEASE_HISTORY_SQL,
    "standardize_lab_units": STANDARDIZE_LAB_UNITS_SQL,
    "stage_patients": STAGED_PATIENTS_SQL,
    "stage_visits": STAGED_VISITS_SQL,
    "stage_diagnoses": STAGED_DIAGNOSES_SQL,
    "stage_procedures": STAGED_PROCEDURES_SQL,
    "stage_labs": STAGED_LABS_SQL,
    "stage_covid_tests": STAGED_COVID_TESTS_SQL,
    "stage_vaccinations": STAGED_VACCINATIONS_SQL,
    "feed_row_counts": FEED_ROW_COUNTS_SQL,
    "duplicate_lab_rows": DUPLICATE_LAB_ROWS_SQL,
    "build_location": LOCATION_SQL,
    "build_gender_conflicts": GENDER_CONFLICTS_SQL,
    "build_person": PERSON_SQL,
    "build_death": DEATH_SQL,
    "build_visit_occurrence": VISIT_OCCURRENCE_SQL,
    "conflicting_demographics": CONFLICTING_DEMOGRAPHICS_SQL,
    "duplicate_person_ids": DUPLICATE_PERSON_IDS_SQL,
    "future_birth_years": FUTURE_BIRTH_YEARS_SQL,
    "distinct_key_counts": DISTINCT_KEY_COUNTS_SQL,
    "build_code_crosswalk": CODE_CROSSWALK_SQL,
    "build_visit_crosswalk": VISIT_CROSSWALK_SQL,
    "build_vaccine_crosswalk": VACCINE_CROSSWALK_SQL,
    "build_code_corrections": CODE_CORRECTIONS_SQL,
    "build_qualitative_crosswalk": QUALITATIVE_CROSSWALK_SQL,
    "unmapped_abnormal_flags": UNMAPPED_ABNORMAL_FLAGS_SQL,
    "correct_test_codes": CORRECT_TEST_CODES_SQL,
    "build_condition_occurrence": CONDITION_OCCURRENCE_SQL,
    "condition_prevalence_by_gender": CONDITION_PREVALENCE_SQL,
    "build_observation_candidates": OBSERVATION_CANDIDATES_SQL,
    "build_observation_zero_filled": OBSERVATION_ZERO_FILLED_SQL,
    "build_procedure_occurrence": PROCEDURE_OCCURRENCE_SQL,
    "build_vaccine_exposures": VACCINE_EXPOSURES_SQL,
    "build_drug_exposure": DRUG_EXPOSURE_SQL,
    "build_condition_key_lookup": CONDITION_KEY_LOOKUP_SQL,
    "build_procedure_key_lookup": PROCEDURE_KEY_LOOKUP_SQL,
    "duplicate_condition_ids": DUPLICATE_CONDITION_IDS_SQL,
    "link_tests_to_visits": LINK_TESTS_TO_VISITS_SQL,
    "build_lab_measurements": LAB_MEASUREMENTS_SQL,
    "build_test_measurements": TEST_MEASUREMENTS_SQL,
    "build_measurement": MEASUREMENT_SQL,
    "covid_cohort_size": COVID_COHORT_SIZE_SQL,
    "covid_cohort_size_with_visit": COVID_COHORT_SIZE_WITH_VISIT_SQL,
    "measurement_key_health": MEASUREMENT_KEY_HEALTH_SQL,
    "event_routing_summary": EVENT_ROUTING_SUMMARY_SQL,
    "unmapped_source_codes": UNMAPPED_SOURCE_CODES_SQL,
    "natural_key_collisions": NATURAL_KEY_COLLISIONS_SQL,
    "surrogate_key_collisions": SURROGATE_KEY_COLLISIONS_SQL,
    "observation_key_conflicts": OBSERVATION_KEY_CONFLICTS_SQL,
    "build_observation": OBSERVATION_SQL,
    "procedure_key_health": PROCEDURE_KEY_HEALTH_SQL,
    "date_coverage": DATE_COVERAGE_SQL,
    "build_manifest": MANIFEST_SQL,
    "run_release": MANIFEST_SQL,
    "audit_dates": AUDIT_DATES_SQL,
    "quality_scorecard": QUALITY_SCORECARD_SQL,
    "purge_invalid": PURGE_INVALID_SQL,
    "orphan_facts": ORPHAN_FACTS_SQL,
    "fact_row_counts": FACT_ROW_COUNTS_SQL,
    "ingest_snapshot": INGEST_SNAPSHOT_SQL,
    "compact_table": COMPACT_TABLE_SQL,
    "vocabulary_version": VOCABULARY_VERSION_SQL,
    "publish_release": PUBLISH_RELEASE_SQL,
    "stream_stage_labs": STAGED_LABS_SQL,
    "stream_test_measurements": TEST_MEASUREMENTS_SQL,
    "measurement_value_profile": MEASUREMENT_VALUE_PROFILE_SQL,
    "events_by_visit_type": EVENTS_BY_VISIT_TYPE_SQL,
    "person_fact_summary": PERSON_FACT_SUMMARY_SQL,
}

COHORT_CONCEPTS_SQL = ", ".join(str(c) for c in COVID_COHORT_CONCEPTS)
