"""DuckDB SQL building blocks for the reference statements of the jobs.

The statements read the raw tables registered as views under their own names. These helpers
spell, in SQL, the same rules the Spark jobs implement with DataFrame expressions.
"""

from __future__ import annotations

from cdmforge.config import (
    ALLOWED_TEST_CODES,
    ETHNICITY_CONCEPTS,
    FEMALE_GENDER_VALUES,
    MALE_GENDER_VALUES,
    RACE_CONCEPTS,
    VACCINE_MANUFACTURERS,
    VISIT_CONCEPTS,
)


def quoted(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def h51(text: str) -> str:
    """51-bit surrogate id of a text expression."""
    return f"((('0x' || substr(md5({text}), 1, 15))::BIGINT) & 2251799813685247)"


def us_date(text: str) -> str:
    """Strict MM/dd/yyyy text to a date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN try_strptime({text}, '%m/%d/%Y')::DATE END)")


def iso_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({text}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(trim({text}), '%Y-%m-%d')::DATE END)")


def dotted(code: str) -> str:
    return f"(substr({code}, 1, 3) || '.' || substr({code}, 4, 10))"


def nk(*exprs: str) -> str:
    return "concat_ws('-', " + ", ".join(f"CAST({e} AS VARCHAR)" for e in exprs) + ")"


def java_double(x: str) -> str:
    """Key text of an integer-valued double as the JVM prints it (E-notation from 10^7)."""
    digits = f"CAST(CAST({x} AS BIGINT) AS VARCHAR)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) < 10000000 THEN "
            f"CAST(CAST({x} AS BIGINT) AS VARCHAR) || '.0' ELSE "
            f"substr({digits}, 1, 1) || '.' || coalesce(nullif(rtrim(substr({digits}, 2), '0'), ''), '0')"
            f" || 'E' || CAST(length({digits}) - 1 AS VARCHAR) END)")


def gender(text: str) -> str:
    return (f"(CASE WHEN trim({text}) IN ({quoted(FEMALE_GENDER_VALUES)}) THEN 8532 "
            f"WHEN trim({text}) IN ({quoted(MALE_GENDER_VALUES)}) THEN 8507 END)")


def case_map(text: str, mapping: dict, default: str, null: str = "NULL") -> str:
    arms = " ".join(f"WHEN {text} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"(CASE WHEN {text} IS NULL THEN {null} {arms} ELSE {default} END)"


def race(text: str) -> str:
    return case_map(text, RACE_CONCEPTS, "0", "0")


def ethnicity(text: str) -> str:
    return case_map(text, ETHNICITY_CONCEPTS, "0", "0")


def visit_concept(text: str, null: str = "NULL") -> str:
    return case_map(text, {k: v[0] for k, v in VISIT_CONCEPTS.items()}, "0", null)


def visit_name(text: str, null: str = "NULL") -> str:
    return case_map(text, {k: f"'{v[1]}'" for k, v in VISIT_CONCEPTS.items()}, "'0'", null)


def vaccine_concept(text: str) -> str:
    return case_map(text, {k: v[1] for k, v in VACCINE_MANUFACTURERS.items()}, "0")


def vaccine_name(text: str) -> str:
    return case_map(text, {k: f"'{v[0]}'" for k, v in VACCINE_MANUFACTURERS.items()}, "NULL")


LAB_COLUMNS = ("research_patient_key, visitsid_reference_key, partitiondate, observationnumber, "
               "source_reference_key, parent_id_identifer, parent_description, loinccode, status, "
               "abnormalflag, dateissued, method, valueconcept, valuedatetime, valuestring, "
               "valuequantity, valuequantityunits, loinc_desc")
TEST_COLUMNS = ("research_patient_key, sourcecaretaccessionnumber, orderid, observationid, "
                "observationname, processed_datetime, order_date, specimen_collection_date, "
                "result_date, obx_5_1_result, obx_5_2_result, calculated_test_result, "
                "ordering_physician, ordering_facility")


def _split(cols: str):
    return [c.strip() for c in cols.split(",")]


# --- common table expressions, in dependency order -------------------------------------------

STAGED = {
    "sp": ("SELECT *, " + nk("research_patient_key", "patient_zip", "census_block", "census_geoid")
           + " AS loc_id0, " + nk("patient_zip", "census_block", "census_geoid")
           + " AS loc_id1 FROM (SELECT DISTINCT * FROM patient_file)"),
    "sv": ("SELECT *, " + us_date("admitdt") + " AS visit_start_date, CAST(" + us_date("admitdt")
           + " AS TIMESTAMP) AS visit_start_datetime, " + us_date("dischargedt")
           + " AS visit_end_date, CAST(" + us_date("dischargedt")
           + " AS TIMESTAMP) AS visit_end_datetime FROM (SELECT DISTINCT * FROM visit_file)"),
    "sd": ("SELECT *, " + dotted("diagnosis") + " AS dx_code, 'ICD10CM' AS mapped_vocabulary_id, "
           + nk("research_patient_key", "visitsid_reference_key", "sequence", "diagnosis",
                "data_source", dotted("diagnosis"))
           + " AS diag_id FROM (SELECT DISTINCT * FROM diagnosis_file)"),
    "spr": ("SELECT *, 'ICD10PCS' AS mapped_vocabulary_id, "
            + nk("research_patient_key", "visitsid_reference_key", "sequence", "proceduretype",
                 "proceduredate", "data_source")
            + " AS proc_id, " + us_date("proceduredate") + " AS proc_date, CAST("
            + us_date("proceduredate") + " AS TIMESTAMP) AS proc_datetime "
            "FROM (SELECT DISTINCT * FROM procedure_file)"),
    "sl": ("SELECT " + LAB_COLUMNS + ", 'LOINC' AS mapped_vocabulary_id, "
           "CAST(dateissued AS DATE) AS lab_date, strftime(dateissued, '%H:%M:%S') AS time, "
           + nk(*_split(LAB_COLUMNS)) + " AS lab_id FROM (SELECT DISTINCT * FROM lab_file)"),
    "st": ("SELECT " + TEST_COLUMNS + ", 'LOINC' AS mapped_vocabulary_id, "
           + nk(*[java_double(c) if c == "ordering_physician" else c for c in _split(TEST_COLUMNS)])
           + " AS lab_id, strftime(specimen_collection_date, '%H:%M:%S') AS specimen_collection_time"
           " FROM (SELECT DISTINCT * FROM covid_test_file)"),
    "svac": ("SELECT *, " + nk("research_patient_key", "vaccination_date", "manufacturer",
                               "vaccine_lot_id", "administering_org_name",
                               "administering_org_facility_system_name")
             + " AS vacc_id, " + us_date("vaccination_date")
             + " AS vacc_date FROM (SELECT DISTINCT * FROM vaccination_file)"),
}

PEOPLE = {
    "pg": ("SELECT sp.*, coalesce(s.gender, sp.gender) AS mapped_gender, coalesce("
           + gender("sp.gender") + ", " + gender("s.gender") + ", 0) AS gender_concept_id "
           "FROM sp LEFT JOIN gender_supplement s "
           "ON sp.research_patient_key = s.research_patient_key"),
    "conflicts": ("SELECT research_patient_key AS person_id FROM (SELECT DISTINCT "
                  "research_patient_key, mapped_gender, gender_concept_id FROM pg) "
                  "GROUP BY research_patient_key HAVING count(*) > 1"),
    "person": ("SELECT DISTINCT research_patient_key AS person_id, gender_concept_id, "
               "mapped_gender, try_cast(substr(dob, 4, 4) AS INTEGER) AS year_of_birth, "
               "try_cast(substr(dob, 1, 2) AS INTEGER) AS month_of_birth, 0 AS day_of_birth, "
               "CAST(NULL AS TIMESTAMP) AS birth_datetime, " + race("race") + " AS race_concept_id, "
               + ethnicity("ethnicity") + " AS ethnicity_concept_id, CASE WHEN patient_zip IS NOT "
               "NULL THEN " + h51("loc_id0") + " END AS location_id, 0 AS provider_id, "
               "0 AS care_site_id, '0' AS person_source_value, mapped_gender AS "
               "gender_source_value, 0 AS gender_source_concept_id, race AS race_source_value, "
               "0 AS race_source_concept_id, ethnicity AS ethnicity_source_value, "
               "0 AS ethnicity_source_concept_id FROM pg WHERE research_patient_key IS NOT NULL "
               "AND research_patient_key NOT IN (SELECT person_id FROM conflicts "
               "WHERE person_id IS NOT NULL)"),
    "pids": "SELECT DISTINCT person_id FROM person",
    "visits": ("SELECT DISTINCT visitsid_reference_key AS visit_occurrence_id, "
               "research_patient_key AS person_id, " + visit_concept("patienttype")
               + " AS visit_concept_id, visit_start_date, visit_start_datetime, visit_end_date, "
               "visit_end_datetime, 32035 AS visit_type_concept_id, 0 AS provider_id, "
               "CAST(NULL AS INTEGER) AS care_site_id, patienttype AS visit_source_value, "
               + visit_concept("patienttype") + " AS visit_source_concept_id, "
               "0 AS admitting_source_concept_id, data_source AS admitting_source_value, "
               "0 AS discharge_to_concept_id, CAST(NULL AS VARCHAR) AS discharge_to_source_value, "
               "0 AS preceding_visit_occurrence_id, " + visit_name("patienttype")
               + " AS visit_concept_name, CAST(NULL AS VARCHAR) AS care_site_name "
               "FROM sv WHERE research_patient_key IN (SELECT person_id FROM pids)"),
}

CROSSWALK = {
    "resolved": ("SELECT s.concept_id AS source_concept_id, s.concept_code AS source_code, "
                 "s.concept_name AS source_code_description, s.vocabulary_id AS "
                 "source_vocabulary_id, s.domain_id AS source_domain_id, t.concept_id AS "
                 "target_concept_id, t.concept_name AS target_concept_name, t.vocabulary_id AS "
                 "target_vocabulary_id, t.domain_id AS target_domain_id, t.concept_class_id AS "
                 "target_concept_class_id FROM concept s JOIN concept_relationship r ON "
                 "s.concept_id = r.concept_id_1 AND lower(r.relationship_id) = 'maps to' AND "
                 "r.invalid_reason IS NULL JOIN concept t ON r.concept_id_2 = t.concept_id AND "
                 "t.invalid_reason IS NULL AND t.standard_concept = 'S'"),
    "xwalk": (
        "SELECT DISTINCT * FROM ("
        "SELECT 'Diagnosis' AS cdm_tbl, c.code AS src_code, 'ICD10CM' AS src_vocab_code, m.* "
        "FROM (SELECT DISTINCT " + dotted("diagnosis") + " AS code FROM diagnosis_file) c "
        "JOIN resolved m ON m.source_vocabulary_id = 'ICD10CM' AND c.code = m.source_code "
        "UNION ALL SELECT 'Procedure', c.code, 'ICD10PCS', m.* FROM (SELECT DISTINCT "
        "proceduretype AS code FROM procedure_file) c JOIN resolved m ON m.source_vocabulary_id "
        "= 'ICD10PCS' AND upper(trim(c.code)) = upper(m.source_code) "
        "UNION ALL SELECT 'Measurement1', c.code, 'LOINC', m.* FROM (SELECT DISTINCT loinccode "
        "AS code FROM lab_file) c JOIN resolved m ON m.source_vocabulary_id = 'LOINC' AND "
        "upper(trim(c.code)) = upper(m.source_code) "
        "UNION ALL SELECT 'Measurement2', c.code, 'LOINC', m.* FROM (SELECT DISTINCT "
        "observationid AS code FROM covid_test_file) c JOIN resolved m ON "
        "m.source_vocabulary_id = 'LOINC' AND upper(trim(c.code)) = upper(m.source_code) "
        "UNION ALL SELECT 'Measurement3', c.code, 'LOINC', m.* FROM (SELECT DISTINCT "
        "corrected_code AS code FROM test_code_correction) c JOIN resolved m ON "
        "m.source_vocabulary_id = 'LOINC' AND upper(trim(c.code)) = upper(trim(m.source_code))"
        ")"),
}

EVENTS = {
    "linked_dx": ("SELECT d.*, v.visit_start_date AS v_start_date, v.visit_start_datetime AS "
                  "v_start_datetime, v.visit_end_date AS v_end_date, v.visit_end_datetime AS "
                  "v_end_datetime FROM sd d JOIN visits v ON d.visitsid_reference_key = "
                  "v.visit_occurrence_id AND d.research_patient_key = v.person_id"),
    "linked_proc": ("SELECT p.*, v.visit_start_date AS v_start_date FROM spr p JOIN visits v ON "
                    "p.visitsid_reference_key = v.visit_occurrence_id AND "
                    "p.research_patient_key = v.person_id"),
}


def with_ctes(*groups: dict, body: str) -> str:
    """``WITH a AS (...), b AS (...) body`` over the given CTE groups, in order."""
    parts = []
    for g in groups:
        parts.extend(f"{name} AS ({sql})" for name, sql in g.items())
    return "WITH " + ",\n".join(parts) + "\n" + body


ALLOWED_CODES_SQL = quoted(ALLOWED_TEST_CODES)
