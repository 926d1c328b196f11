"""Win back events that a release loses because of how their codes are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmforge.functions import dotted_code
from cdmforge.plans.crosswalks import CROSSWALK_COLUMNS, resolve_standard_concepts


def plain_code(code: Column) -> Column:
    """ASCII letters and digits of a code, in upper case; NULL if it has none."""
    return F.nullif(F.upper(F.regexp_replace(code, "[^0-9A-Za-z]", "")), F.lit(""))


def count_lost_diagnoses(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Diagnosis texts that the crosswalk does not know: ``diagnosis, n_rows, n_people``."""
    known = crosswalk.where(F.col("cdm_tbl") == "Diagnosis").select(F.col("src_code").alias("_known")).distinct()
    counts = diagnoses.where(F.col("diagnosis").isNotNull()).groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("research_patient_key").alias("n_people"))
    return counts.join(known, dotted_code("diagnosis") == F.col("_known"), "left_anti")


def recover_diagnoses(lost: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Lost diagnoses whose letters and digits equal those of a diagnosis concept, with its standard targets.

    Returns the columns of the code crosswalk, so that the event tables can use the rows, and the columns of ``lost``."""
    targets = resolve_standard_concepts(concept, relationship).where(F.col("source_vocabulary_id") == "ICD10CM")
    found = lost.join(targets, plain_code(F.col("diagnosis")) == plain_code(F.col("source_code")))
    return found.select(F.lit("Diagnosis").alias("cdm_tbl"), dotted_code("diagnosis").alias("src_code"),
                        F.lit("ICD10CM").alias("src_vocab_code"), *CROSSWALK_COLUMNS[3:], *lost.columns).distinct()
