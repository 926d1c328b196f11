"""Measurements from lab results and surveillance tests.

``measurement_id`` is a 60-bit hash of the row's content (all other 20 columns), computed
without a window: equal rows get equal ids and are counted once, different rows differ.
Lab rows are always visit-linked and test rows never are, so the two sources cannot share a
row and their union needs no second deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.config import FACT_TYPE_CONCEPT_ID
from cdmforge.functions import content_hash60, pipe_join, plain_number, time_of_day
from cdmforge.operators.linking import attach_visit, require_person
from cdmforge.schemas import CDM_TABLES, columns

MEASUREMENT_LAYOUT = columns(CDM_TABLES["lab_measurement"])
CONTENT_COLUMNS = [n for n, _ in MEASUREMENT_LAYOUT if n != "measurement_id"]


def _measurement_rows(df: DataFrame, **given) -> DataFrame:
    """Conform to the 20 content columns, deduplicate, then add the content hash id."""
    content = [(given[n] if n in given else F.lit(None)).cast(t).alias(n)
               for n, t in MEASUREMENT_LAYOUT if n != "measurement_id"]
    rows = df.select(*content).distinct()
    return rows.select(content_hash60(*CONTENT_COLUMNS).alias("measurement_id"), *CONTENT_COLUMNS)


def qualitative_lookup(qualitative_crosswalk: DataFrame, column_name: str) -> DataFrame:
    """``qualitative_result -> concept_id`` entries of one column."""
    return (qualitative_crosswalk.where(F.col("column_name") == column_name)
            .select(F.col("qualitative_result").alias("_qr"),
                    F.col("concept_id").alias("_qconcept")).distinct())


def unit_lookup(unit_crosswalk: DataFrame) -> DataFrame:
    """Unit text without outer spaces, and each of its concepts; a unit that is not curated yet has concept 0."""
    return unit_crosswalk.where(F.col("src_code").isNotNull()).select(
        F.trim("src_code").alias("_unit"), F.coalesce("target_concept_id", F.lit(0)).alias("_concept")).distinct()


def standardize_units(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Measurements with the concept of their unit, 0 if the unit is unknown. A unit with two concepts gives two rows;
    ids follow the new content."""
    found = measurements.join(units, F.trim("unit_source_value") == F.col("_unit"), "left")
    content = [F.coalesce("_concept", F.lit(0)).alias(c) if c == "unit_concept_id" else F.col(c) for c in CONTENT_COLUMNS]
    return found.select(*content).select(content_hash60(*CONTENT_COLUMNS).alias("measurement_id"), *CONTENT_COLUMNS)


def build_lab_measurements(labs: DataFrame, visits: DataFrame, loinc_lookup: DataFrame,
                           flag_lookup: DataFrame) -> DataFrame:
    """Final, visit-linked lab results whose code maps to the Measurement domain.

    ``loinc_lookup`` holds ``src_code, source_concept_id, target_concept_id,
    target_concept_name`` of LOINC codes routed to Measurement; ``flag_lookup`` is
    :func:`qualitative_lookup` of ``AbnormalFlag``. Flags are matched exactly, so a flag known
    only in another case stays unmapped (NULL)."""
    reportable = labs.where((F.col("status") == "final")
                            & F.col("visitsid_reference_key").isNotNull()
                            & F.col("loinccode").isNotNull())
    linked = attach_visit(reportable, visits)
    lk = loinc_lookup.select(F.col("src_code").alias("_code"), "source_concept_id",
                             "target_concept_id", "target_concept_name").distinct()
    mapped = linked.join(lk, F.col("loinccode") == F.col("_code"), "inner")
    valued = mapped.join(flag_lookup, F.col("abnormalflag") == F.col("_qr"), "left")
    return _measurement_rows(
        valued,
        person_id=F.col("research_patient_key"),
        measurement_concept_id=F.col("target_concept_id"),
        measurement_date=F.col("dateissued").cast("date"),
        measurement_datetime=F.col("dateissued"),
        measurement_time=time_of_day("dateissued"),
        measurement_type_concept_id=F.lit(FACT_TYPE_CONCEPT_ID),
        value_as_number=plain_number("valuequantity"),
        value_as_concept_id=F.col("_qconcept"),
        unit_concept_id=F.lit(0),
        visit_occurrence_id=F.col("visitsid_reference_key"),
        visit_detail_id=F.lit(0),
        measurement_source_value=pipe_join("loinccode", "loinc_desc", "abnormalflag"),
        measurement_source_concept_id=F.col("source_concept_id"),
        unit_source_value=F.col("valuequantityunits"),
        value_source_value=F.col("valuequantity"),
        target_concept_name=F.col("target_concept_name"),
    )


def build_test_measurements(corrected_tests: DataFrame, people: DataFrame,
                            loinc_lookup: DataFrame, result_lookup: DataFrame) -> DataFrame:
    """Surveillance tests of known people with an order date and a result, by corrected code
    (matched trimmed and upper-cased), with a qualitative result and no visit."""
    tests = corrected_tests.where(F.col("order_date").isNotNull()
                                  & F.col("calculated_test_result").isNotNull())
    tests = require_person(tests, people)
    lk = loinc_lookup.select(F.upper(F.trim(F.col("src_code"))).alias("_code"),
                             "source_concept_id", "target_concept_id",
                             "target_concept_name").distinct()
    mapped = tests.join(lk, F.upper(F.trim(F.col("mapped_code"))) == F.col("_code"), "inner")
    valued = mapped.join(result_lookup, F.col("calculated_test_result") == F.col("_qr"), "left")
    return _measurement_rows(
        valued,
        person_id=F.col("research_patient_key"),
        measurement_concept_id=F.col("target_concept_id"),
        measurement_date=F.col("specimen_collection_date").cast("date"),
        measurement_datetime=F.col("specimen_collection_date"),
        measurement_time=time_of_day("specimen_collection_date"),
        measurement_type_concept_id=F.lit(FACT_TYPE_CONCEPT_ID),
        value_as_concept_id=F.col("_qconcept"),
        visit_detail_id=F.lit(0),
        measurement_source_value=F.col("mapped_code"),
        measurement_source_concept_id=F.col("source_concept_id"),
        value_source_value=F.col("calculated_test_result"),
        target_concept_name=F.col("target_concept_name"),
    )


def build_measurement(lab_rows: DataFrame, test_rows: DataFrame, run_ts) -> DataFrame:
    """Distinct union of lab and test measurement rows, stamped with the run time.

    Each input is already distinct, and a lab row (visit set) never equals a test row (no
    visit), so ``UNION ALL`` already is the distinct union."""
    cols = [n for n, _ in MEASUREMENT_LAYOUT]
    return (lab_rows.select(*cols).unionByName(test_rows.select(*cols))
            .select("*", F.lit(run_ts).cast("timestamp").alias("run_timestamp")))


def link_tests_to_visits(corrected_tests: DataFrame, people: DataFrame,
                         visits: DataFrame) -> DataFrame:
    """Each test of a known person with every visit of that person starting on its order
    date; NULL dates never match."""
    tests = require_person(corrected_tests, people).select(
        "lab_id", "research_patient_key", "order_date")
    v = visits.select(F.col("visit_occurrence_id"), F.col("person_id").alias("_vpid"),
                      F.col("visit_start_date").alias("_vday"))
    j = tests.join(v, (F.col("research_patient_key") == F.col("_vpid"))
                   & (F.col("order_date") == F.col("_vday")))
    return j.select("lab_id", "visit_occurrence_id",
                    F.col("research_patient_key").alias("person_id"), "order_date").distinct()
