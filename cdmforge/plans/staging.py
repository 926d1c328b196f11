"""Staging: remove exact copies from each raw feed and add parsed dates, codes and natural keys.

Every raw column is kept unchanged (no trimming or case change). Derived columns are pure
functions of the row, so copies are removed on the raw columns first and the derivations run
afterwards on the (smaller) distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.functions import (
    dotted_code,
    midnight,
    natural_key,
    strict_us_date,
    time_of_day,
)
from cdmforge.operators.dedupe import dedupe_rows, dedupe_wide_rows
from cdmforge.schemas import FEEDS, column_names

# staged table name of each feed
STAGE_TABLES = {
    "patient_file": "stage_patients",
    "visit_file": "stage_visits",
    "diagnosis_file": "stage_diagnoses",
    "procedure_file": "stage_procedures",
    "lab_file": "stage_labs",
    "covid_test_file": "stage_covid_tests",
    "vaccination_file": "stage_vaccinations",
}


def _distinct_raw(raw: DataFrame, feed: str) -> DataFrame:
    return dedupe_rows(raw.select(*column_names(FEEDS[feed])))


def stage_patients(raw: DataFrame) -> DataFrame:
    """Distinct patient rows plus the location keys ``loc_id0`` (with the patient key) and
    ``loc_id1`` (address only). Rows with a NULL key are kept."""
    d = _distinct_raw(raw, "patient_file")
    return d.select(
        "*",
        natural_key("research_patient_key", "patient_zip", "census_block", "census_geoid")
        .alias("loc_id0"),
        natural_key("patient_zip", "census_block", "census_geoid").alias("loc_id1"),
    )


def stage_visits(raw: DataFrame) -> DataFrame:
    """Distinct visit rows plus strictly parsed admit and discharge dates."""
    d = _distinct_raw(raw, "visit_file")
    start, end = strict_us_date("admitdt"), strict_us_date("dischargedt")
    return d.select(
        "*",
        start.alias("visit_start_date"), midnight(start).alias("visit_start_datetime"),
        end.alias("visit_end_date"), midnight(end).alias("visit_end_datetime"),
    )


def stage_diagnoses(raw: DataFrame) -> DataFrame:
    """Distinct diagnosis rows plus the dotted ICD-10-CM code and the diagnosis key."""
    d = _distinct_raw(raw, "diagnosis_file")
    dx = dotted_code("diagnosis")
    return d.select(
        "*",
        dx.alias("dx_code"),
        F.lit("ICD10CM").alias("mapped_vocabulary_id"),
        natural_key("research_patient_key", "visitsid_reference_key", "sequence", "diagnosis",
                    "data_source", dx).alias("diag_id"),
    )


def stage_procedures(raw: DataFrame) -> DataFrame:
    """Distinct procedure rows plus the procedure key (raw date text) and the parsed date."""
    d = _distinct_raw(raw, "procedure_file")
    day = strict_us_date("proceduredate")
    return d.select(
        "*",
        F.lit("ICD10PCS").alias("mapped_vocabulary_id"),
        natural_key("research_patient_key", "visitsid_reference_key", "sequence",
                    "proceduretype", "proceduredate", "data_source").alias("proc_id"),
        day.alias("proc_date"), midnight(day).alias("proc_datetime"),
    )


def stage_labs(raw: DataFrame, read_once: bool = False) -> DataFrame:
    """Distinct lab rows plus day and time of issue and the lab key over all 18 columns.

    Status, flags, codes and units are left as reported. The feed is read several times so that few rows are shuffled;
    with ``read_once``, all rows are shuffled instead."""
    cols = column_names(FEEDS["lab_file"])
    dedupe = dedupe_rows if read_once else dedupe_wide_rows
    return _stage_labs_columns(dedupe(raw.select(*cols)), cols)


def _stage_labs_columns(d: DataFrame, cols) -> DataFrame:
    return d.select(
        *cols,
        F.lit("LOINC").alias("mapped_vocabulary_id"),
        F.col("dateissued").cast("date").alias("lab_date"),
        time_of_day("dateissued").alias("time"),
        natural_key(*cols).alias("lab_id"),
    )


def stage_lab_rows(rows: DataFrame) -> DataFrame:
    """The lab derivations alone, for rows already free of copies (used by streaming)."""
    return _stage_labs_columns(rows, column_names(FEEDS["lab_file"]))


def stage_covid_tests(raw: DataFrame) -> DataFrame:
    """Distinct surveillance test rows plus the test key over all 14 columns and the time of
    specimen collection."""
    cols = column_names(FEEDS["covid_test_file"])
    d = _distinct_raw(raw, "covid_test_file")
    return d.select(
        *cols,
        F.lit("LOINC").alias("mapped_vocabulary_id"),
        natural_key(*cols).alias("lab_id"),
        time_of_day("specimen_collection_date").alias("specimen_collection_time"),
    )


def stage_vaccinations(raw: DataFrame) -> DataFrame:
    """Distinct vaccination rows plus the vaccination key and the parsed date."""
    d = _distinct_raw(raw, "vaccination_file")
    return d.select(
        "*",
        natural_key("research_patient_key", "vaccination_date", "manufacturer", "vaccine_lot_id",
                    "administering_org_name", "administering_org_facility_system_name")
        .alias("vacc_id"),
        strict_us_date("vaccination_date").alias("vacc_date"),
    )


STAGERS = {
    "patient_file": stage_patients,
    "visit_file": stage_visits,
    "diagnosis_file": stage_diagnoses,
    "procedure_file": stage_procedures,
    "lab_file": stage_labs,
    "covid_test_file": stage_covid_tests,
    "vaccination_file": stage_vaccinations,
}

