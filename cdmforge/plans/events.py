"""Coded events routed to CDM tables by the *target concept's domain*.

A diagnosis whose standard target lies in the Procedure domain becomes a procedure, one in the
Observation domain an observation, and so on, whichever feed it came from. Events are linked
by joining the visit of the same person, which also requires a known person. Ids hash the
source row's natural key, so a code with two targets gives two rows sharing one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.config import FACT_TYPE_CONCEPT_ID, VACCINE_ROUTE_CONCEPT_ID
from cdmforge.functions import is_blank, md5_hex, pipe_join, surrogate_id
from cdmforge.operators.conform import conform
from cdmforge.operators.linking import attach_visit, require_person
from cdmforge.schemas import CDM_TABLES

VISIT_DATES = {
    "visit_start_date": "v_start_date", "visit_start_datetime": "v_start_datetime",
    "visit_end_date": "v_end_date", "visit_end_datetime": "v_end_datetime",
}


def _null(t: str):
    return F.lit(None).cast(t)


def _ts(run_ts):
    return F.lit(run_ts).cast("timestamp").alias("run_timestamp")


def linked_events(staged: DataFrame, visits: DataFrame) -> DataFrame:
    """Staged rows with a visit of the same (known) person, carrying the visit's dates."""
    return attach_visit(staged, visits, VISIT_DATES)


def map_codes(events: DataFrame, lookup: DataFrame, code) -> DataFrame:
    """Pair events with every lookup row of exactly their code; unmapped events vanish."""
    lk = lookup.withColumnRenamed("src_code", "_src_code")
    return events.join(lk, code == F.col("_src_code"), "inner").drop("_src_code")


def build_condition_occurrence(diagnoses: DataFrame, visits: DataFrame,
                               condition_lookup: DataFrame, run_ts) -> DataFrame:
    """Linked diagnoses whose target is in the Condition domain, dated by their visit."""
    m = map_codes(linked_events(diagnoses, visits), condition_lookup, F.col("dx_code"))
    return m.select(
        surrogate_id("diag_id").alias("condition_occurrence_id"),
        F.col("research_patient_key").alias("person_id"),
        F.col("target_concept_id").alias("condition_concept_id"),
        F.col("v_start_date").alias("condition_start_date"),
        F.col("v_start_datetime").alias("condition_start_datetime"),
        F.col("v_end_date").alias("condition_end_date"),
        F.col("v_end_datetime").alias("condition_end_datetime"),
        F.lit(FACT_TYPE_CONCEPT_ID).alias("condition_type_concept_id"),
        _null("string").alias("stop_reason"),
        F.lit(0).alias("provider_id"),
        F.col("visitsid_reference_key").alias("visit_occurrence_id"),
        F.lit(0).alias("visit_detail_id"),
        F.col("source_code_description").alias("condition_source_value"),
        F.col("source_concept_id").alias("condition_source_concept_id"),
        _null("string").alias("condition_status_source_value"),
        F.lit(0).alias("condition_status_concept_id"),
        F.col("target_concept_name").alias("condition_concept_name"),
    ).distinct().select("*", _ts(run_ts))


def build_observation_candidates(diagnoses: DataFrame, visits: DataFrame,
                                 observation_lookup: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Linked diagnoses whose target is in the Observation domain, dated by the visit start.

    Unused numeric fields are NULL, or 0 with ``zero_fill`` (the older variant)."""
    m = map_codes(linked_events(diagnoses, visits), observation_lookup, F.col("dx_code"))
    unused = F.lit(0).cast("int") if zero_fill else _null("int")
    return m.select(
        surrogate_id("diag_id").alias("observation_id"),
        F.col("research_patient_key").alias("person_id"),
        F.col("target_concept_id").alias("observation_concept_id"),
        F.col("v_start_date").alias("observation_date"),
        F.col("v_start_datetime").alias("observation_datetime"),
        F.lit(FACT_TYPE_CONCEPT_ID).alias("observation_type_concept_id"),
        unused.alias("value_as_number"),
        _null("string").alias("value_as_string"),
        F.col("source_concept_id").alias("value_as_concept_id"),
        unused.alias("qualifier_concept_id"),
        unused.alias("unit_concept_id"),
        unused.alias("provider_id"),
        F.col("visitsid_reference_key").alias("visit_occurrence_id"),
        unused.alias("visit_detail_id"),
        F.col("source_code_description").alias("observation_source_value"),
        F.col("source_concept_id").alias("observation_source_concept_id"),
        _null("string").alias("unit_source_value"),
        _null("string").alias("qualifier_source_value"),
        F.col("target_concept_name").alias("observation_concept_name"),
    ).distinct()


CONFLICT_ORDER = ["observation_concept_id", "person_id", "visit_occurrence_id",
                  "observation_source_concept_id", "observation_date"]


def number_shared_ids(candidates: DataFrame) -> DataFrame:
    """Number rows sharing an ``observation_id`` 1, 2, ... by concept, person, visit, source
    concept and date (NULLs first). Remaining columns break ties, so the numbering is a pure
    function of the rows and every job that numbers them agrees."""
    rest = [c for c in candidates.columns if c not in CONFLICT_ORDER and c != "observation_id"]
    w = Window.partitionBy("observation_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in CONFLICT_ORDER + rest])
    return candidates.withColumn("rownum", F.row_number().over(w))


def observation_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Candidates that share an id with an earlier row: id, concept and row number (>= 2)."""
    return (number_shared_ids(candidates).where(F.col("rownum") >= 2)
            .select("observation_id", "observation_concept_id", F.col("rownum").cast("int")))


def build_observation(candidates: DataFrame, people: DataFrame, conflicts: DataFrame,
                      run_ts) -> DataFrame:
    """Candidates of known people with colliding ids re-keyed.

    Row 1 of an id keeps it (``global_id`` NULL); row ``n >= 2``, as listed in the conflict
    table, gets ``id * 4 + n``, also stored as ``global_id``. Re-keyed ids may still collide
    with other ids; the key reports show it.
    """
    numbered = number_shared_ids(require_person(candidates, people, key="person_id"))
    c = conflicts.select(F.col("observation_id").alias("_cid"),
                         F.col("observation_concept_id").alias("_cconcept"),
                         F.col("rownum").alias("_crow"))
    j = numbered.join(c, (F.col("observation_id") == F.col("_cid"))
                      & (F.col("observation_concept_id") == F.col("_cconcept"))
                      & (F.col("rownum") == F.col("_crow")), "left")
    new_id = F.col("observation_id") * 4 + F.col("_crow")
    cols = [c for c in candidates.columns if c != "observation_id"]
    return j.select(
        F.when(F.col("_crow").isNull(), F.col("observation_id")).otherwise(new_id)
        .alias("observation_id"),
        *cols,
        F.when(F.col("_crow").isNotNull(), new_id).alias("global_id"),
        _ts(run_ts),
    )


# Per table: its id, and the columns that decide which of the rows sharing an id comes first.
EVENT_ID_ORDER = {
    "condition_occurrence": ("condition_occurrence_id", [
        "condition_concept_id", "person_id", "visit_occurrence_id", "condition_source_concept_id",
        "condition_start_date"]),
    "procedure_occurrence": ("procedure_occurrence_id", [
        "procedure_concept_id", "person_id", "visit_occurrence_id", "procedure_source_concept_id",
        "procedure_date"]),
    "drug_exposure": ("drug_exposure_id", [
        "drug_concept_id", "person_id", "visit_occurrence_id", "drug_source_concept_id",
        "drug_exposure_start_date"]),
}


def rekey_events(events: DataFrame, table: str) -> DataFrame:
    """``events`` with ids of their own, as observations have, plus ``original_id`` and ``rownum``.

    Row 1 of an id keeps it, row ``n >= 2`` gets ``id * 4 + n``. A new id may equal another one."""
    key, first = EVENT_ID_ORDER[table]
    rest = [c for c in events.columns if c not in first and c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in first + rest])
    return (events.withColumns({"original_id": F.col(key), "rownum": F.row_number().over(w)})
            .withColumn(key, F.when(F.col("rownum") == 1, F.col(key)).otherwise(F.col(key) * 4 + F.col("rownum"))))


def _procedure_columns(id_col, date_col, datetime_col, source_value):
    return [
        id_col.alias("procedure_occurrence_id"),
        F.col("research_patient_key").alias("person_id"),
        F.col("target_concept_id").alias("procedure_concept_id"),
        date_col.alias("procedure_date"),
        datetime_col.alias("procedure_datetime"),
        F.lit(FACT_TYPE_CONCEPT_ID).alias("procedure_type_concept_id"),
        _null("int").alias("modifier_concept_id"),
        _null("int").alias("quantity"),
        _null("int").alias("provider_id"),
        F.col("visitsid_reference_key").alias("visit_occurrence_id"),
        _null("int").alias("visit_detail_id"),
        source_value.alias("procedure_source_value"),
        F.col("source_concept_id").alias("procedure_source_concept_id"),
        _null("string").alias("modifier_source_value"),
        F.col("target_concept_name").alias("target_concept_name"),
    ]


def build_procedure_occurrence(procedures: DataFrame, diagnoses: DataFrame, visits: DataFrame,
                               procedure_code_lookup: DataFrame,
                               diagnosis_procedure_lookup: DataFrame, run_ts) -> DataFrame:
    """Procedure codes mapped to Procedure, plus diagnosis codes whose target is a Procedure.

    Procedure rows keep their own (possibly NULL) date; diagnosis rows take the visit start."""
    p = map_codes(linked_events(procedures.where(F.col("proceduretype").isNotNull()), visits),
                  procedure_code_lookup, F.col("proceduretype"))
    from_procedures = p.select(*_procedure_columns(
        surrogate_id("proc_id"), F.col("proc_date"), F.col("proc_datetime"),
        F.col("proceduretype")))
    d = map_codes(linked_events(diagnoses.where(F.col("dx_code").isNotNull()), visits),
                  diagnosis_procedure_lookup, F.col("dx_code"))
    from_diagnoses = d.select(*_procedure_columns(
        surrogate_id("diag_id"), F.col("v_start_date"), F.col("v_start_datetime"),
        pipe_join("dx_code", "source_code_description")))
    return from_procedures.unionByName(from_diagnoses).distinct().select("*", _ts(run_ts))


def _drug_rows(df: DataFrame, **given) -> DataFrame:
    """Conform rows to the drug_exposure layout; columns not given are NULL."""
    return conform(df, CDM_TABLES["vaccine_exposure"], given, fill_from_df=False)


def build_vaccine_exposures(vaccinations: DataFrame, people: DataFrame,
                            vaccine_crosswalk: DataFrame) -> DataFrame:
    """Vaccinations of known people with a non-blank manufacturer, as drug rows; unknown
    manufacturer codes stay with concept 0 and no name."""
    v = require_person(vaccinations.where(~is_blank("manufacturer")), people)
    x = vaccine_crosswalk.select(F.col("manufacturer").alias("_m"), "manufacturer_name",
                                 "target_concept_id")
    j = v.join(x, F.col("manufacturer") == F.col("_m"), "inner")
    return _drug_rows(j,
        drug_exposure_id=surrogate_id("vacc_id"),
        person_id=F.col("research_patient_key"),
        drug_concept_id=F.col("target_concept_id"),
        drug_exposure_start_date=F.col("vacc_date"),
        drug_exposure_start_datetime=F.col("vacc_date").cast("timestamp"),
        drug_type_concept_id=F.lit(FACT_TYPE_CONCEPT_ID),
        route_concept_id=F.lit(VACCINE_ROUTE_CONCEPT_ID),
        lot_number=F.col("vaccine_lot_id"),
        drug_source_value=F.col("manufacturer_name"),
        drug_source_concept_id=F.col("target_concept_id"),
        target_concept_name=F.col("manufacturer_name"),
    ).distinct()


def build_drug_exposure(procedures: DataFrame, visits: DataFrame, drug_lookup: DataFrame,
                        vaccine_rows: DataFrame, run_ts) -> DataFrame:
    """Procedure codes whose target is in the Drug domain, plus the vaccine exposures."""
    p = map_codes(linked_events(procedures.where(F.col("proceduretype").isNotNull()), visits),
                  drug_lookup, F.col("proceduretype"))
    from_procedures = _drug_rows(p,
        drug_exposure_id=surrogate_id("proc_id"),
        person_id=F.col("research_patient_key"),
        drug_concept_id=F.col("target_concept_id"),
        drug_exposure_start_date=F.col("proc_date"),
        drug_exposure_start_datetime=F.col("proc_datetime"),
        drug_type_concept_id=F.lit(FACT_TYPE_CONCEPT_ID),
        route_concept_id=F.lit(0),
        visit_occurrence_id=F.col("visitsid_reference_key"),
        drug_source_value=pipe_join("proceduretype", "source_code_description"),
        drug_source_concept_id=F.col("source_concept_id"),
        target_concept_name=F.col("target_concept_name"),
    )
    return (from_procedures.unionByName(vaccine_rows.select(*from_procedures.columns))
            .distinct().select("*", _ts(run_ts)))


def build_key_lookup(staged: DataFrame, key_col: str, id_name: str) -> DataFrame:
    """For every staged row: natural key, its MD5, the surrogate id, sequence and a collision
    bit of 0 (collisions are reported by the key audits, not flagged here)."""
    return staged.select(
        F.col(key_col), md5_hex(key_col).alias("hashed_id"),
        surrogate_id(key_col).alias(id_name), F.col("sequence"),
        F.lit(0).alias("pk_collison_bit"),
    )
