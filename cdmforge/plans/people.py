"""People and visits: location, gender quarantine, person, death and visit_occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.config import (
    ETHNICITY_CONCEPTS,
    RACE_CONCEPTS,
    VISIT_TYPE_CONCEPT_ID,
)
from cdmforge.functions import gender_concept, iso_date, is_blank, map_values, midnight, surrogate_id
from cdmforge.operators.linking import exclude_ids, require_person

KEY = "research_patient_key"
DEMOGRAPHIC_COLUMNS = ["gender", "dob", "race", "ethnicity", "patient_zip", "census_block",
                       "census_geoid", "death_date"]


def _null(t: str):
    return F.lit(None).cast(t)


def build_location(patients: DataFrame) -> DataFrame:
    """One location per staged patient row (equal locations may repeat), keyed by the hash of
    ``loc_id0``; a NULL zip still yields a row."""
    return patients.select(
        surrogate_id("loc_id0").alias("location_id"),
        _null("string").alias("address_1"), _null("string").alias("address_2"),
        _null("string").alias("city"), _null("string").alias("state"),
        F.col("patient_zip").alias("zip"), F.col("census_block").alias("block"),
        F.col("census_geoid").alias("geoid"), _null("string").alias("county"),
        F.col("loc_id0").alias("location_source_value"),
    )


def patient_gender_rows(patients: DataFrame, supplement: DataFrame) -> DataFrame:
    """Each staged patient row with each supplement row of its key (or none).

    ``mapped_gender`` prefers the supplement's text; ``gender_concept_id`` prefers the patient
    file's recognised gender, then the supplement's, else 0. The supplement is read raw.
    """
    s = supplement.select(F.col(KEY).alias("_skey"), F.col("gender").alias("_sgender")).distinct()
    j = patients.join(s, F.col(KEY) == F.col("_skey"), "left")
    return j.select(
        *patients.columns,
        F.coalesce(F.col("_sgender"), F.col("gender")).alias("mapped_gender"),
        gender_concept(F.col("gender"), F.col("_sgender")).alias("gender_concept_id"),
    )


def build_gender_conflicts(gender_rows: DataFrame, run_ts) -> DataFrame:
    """Keys with more than one distinct (gender text, gender concept) pair; NULL keys form one
    group. ``F`` and ``Female`` conflict, as do ``F`` and ``F ``."""
    pairs = gender_rows.select(KEY, "mapped_gender", "gender_concept_id").distinct()
    return (pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.col(KEY).alias("person_id"),
                    F.lit(run_ts).cast("timestamp").alias("run_timestamp")))


def build_person(gender_rows: DataFrame, conflicts: DataFrame, run_ts) -> DataFrame:
    """Distinct person rows of keyed, non-quarantined patients.

    A patient whose staged rows differ in address, race or birth date keeps several rows.
    """
    rows = exclude_ids(gender_rows.where(F.col(KEY).isNotNull()), conflicts, KEY)
    return rows.select(
        F.col(KEY).alias("person_id"),
        F.col("gender_concept_id").cast("int"),
        "mapped_gender",
        F.expr("try_cast(substring(dob, 4, 4) as int)").alias("year_of_birth"),
        F.expr("try_cast(substring(dob, 1, 2) as int)").alias("month_of_birth"),
        F.lit(0).alias("day_of_birth"),
        _null("timestamp").alias("birth_datetime"),
        map_values("race", RACE_CONCEPTS, default=0, null_value=0, cast="int")
        .alias("race_concept_id"),
        map_values("ethnicity", ETHNICITY_CONCEPTS, default=0, null_value=0, cast="int")
        .alias("ethnicity_concept_id"),
        F.when(F.col("patient_zip").isNotNull(), surrogate_id("loc_id0")).alias("location_id"),
        F.lit(0).alias("provider_id"),
        F.lit(0).alias("care_site_id"),
        F.lit("0").alias("person_source_value"),
        F.col("mapped_gender").alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
        F.col("race").alias("race_source_value"),
        F.lit(0).alias("race_source_concept_id"),
        F.col("ethnicity").alias("ethnicity_source_value"),
        F.lit(0).alias("ethnicity_source_concept_id"),
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
    ).distinct()


def build_death(patients: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct (person, death date) of kept people whose raw death date is not blank.

    The text is read as ISO ``yyyy-MM-dd``; other forms give a row with a NULL date."""
    rows = require_person(patients.where(~is_blank("death_date")), people)
    day = iso_date("death_date")
    return rows.select(
        F.col(KEY).alias("person_id"), day.alias("death_date"), midnight(day).alias("death_datetime"),
        F.lit(0).alias("death_type_concept_id"), F.lit(0).alias("cause_concept_id"),
        _null("string").alias("cause_source_value"), _null("int").alias("cause_source_concept_id"),
        F.lit(0).alias("cause_source_value_concept_id"),
    ).distinct()


def build_visit_occurrence(visits: DataFrame, people: DataFrame, visit_crosswalk: DataFrame,
                           care_site: DataFrame | None = None) -> DataFrame:
    """Distinct visits of known people with the standard visit concept of their exact type.

    The crosswalk is reduced to one row per type before the join, so a type listed under
    several data sources never multiplies visits. A NULL type finds no entry (NULL concept);
    an unknown type gets 0. Care sites are matched on ``sourceid`` when a table is supplied.
    """
    kept = require_person(visits, people)
    xw = visit_crosswalk.select(
        F.col("patienttype").alias("_ptype"),
        F.col("mapped_visit_concept_id").alias("_vcid"),
        F.col("mapped_visit_concept_name").alias("_vcname"),
    ).distinct()
    v = kept.join(xw, F.col("patienttype") == F.col("_ptype"), "left")
    if care_site is not None:
        cs = care_site.select(F.col("care_site_source_value").alias("_cs_src"),
                              F.col("care_site_id").alias("_cs_id"),
                              F.col("care_site_name").alias("_cs_name")).distinct()
        v = v.join(cs, F.col("sourceid") == F.col("_cs_src"), "left")
        cs_id, cs_name = F.col("_cs_id").cast("int"), F.col("_cs_name")
    else:
        cs_id, cs_name = _null("int"), _null("string")
    return v.select(
        F.col("visitsid_reference_key").alias("visit_occurrence_id"),
        F.col(KEY).alias("person_id"),
        F.col("_vcid").cast("int").alias("visit_concept_id"),
        "visit_start_date", "visit_start_datetime", "visit_end_date", "visit_end_datetime",
        F.lit(VISIT_TYPE_CONCEPT_ID).alias("visit_type_concept_id"),
        F.lit(0).alias("provider_id"),
        cs_id.alias("care_site_id"),
        F.col("patienttype").alias("visit_source_value"),
        F.col("_vcid").cast("int").alias("visit_source_concept_id"),
        F.lit(0).alias("admitting_source_concept_id"),
        F.col("data_source").alias("admitting_source_value"),
        F.lit(0).alias("discharge_to_concept_id"),
        _null("string").alias("discharge_to_source_value"),
        F.lit(0).alias("preceding_visit_occurrence_id"),
        F.col("_vcname").alias("visit_concept_name"),
        cs_name.alias("care_site_name"),
    ).distinct()


def conflicting_demographics(patients: DataFrame) -> DataFrame:
    """Keys whose staged rows disagree on any demographic field, with the number of variants."""
    variants = patients.where(F.col(KEY).isNotNull()).select(KEY, *DEMOGRAPHIC_COLUMNS).distinct()
    return (variants.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("n_variants"))
            .where(F.col("n_variants") > 1))
