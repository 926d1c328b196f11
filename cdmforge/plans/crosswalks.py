"""Crosswalks from source values to standard concepts, and the curated lookups of a release.

The code crosswalk walks the vocabulary graph exactly one ``maps to`` hop. Its size is bounded
by the vocabulary, not by the feeds: the feeds contribute only their *distinct* codes, which
are gathered with a partial aggregate before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.config import ALLOWED_TEST_CODES
from cdmforge.functions import (
    dotted_code,
    surrogate_id,
    vaccine_concept,
    vaccine_name,
    visit_concept,
    visit_concept_name,
)
from cdmforge.operators.linking import find_unmapped_values

CROSSWALK_COLUMNS = [
    "cdm_tbl", "src_code", "src_vocab_code", "source_code", "source_concept_id",
    "source_code_description", "source_vocabulary_id", "source_domain_id", "target_concept_id",
    "target_concept_name", "target_vocabulary_id", "target_domain_id", "target_concept_class_id",
]

# How each feed's codes meet ``concept_code``: exact, upper-cased after trimming the feed side,
# or upper-cased after trimming both sides.
EXACT, UPPER, UPPER_BOTH = "exact", "upper", "upper_both"


def resolve_standard_concepts(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Source concept -> valid ``maps to`` edge (any case) -> valid standard target.

    The source concept's own validity is not checked. One row per edge reaching a target.
    """
    s = concept.select(
        F.col("concept_id").alias("source_concept_id"),
        F.col("concept_code").alias("source_code"),
        F.col("concept_name").alias("source_code_description"),
        F.col("vocabulary_id").alias("source_vocabulary_id"),
        F.col("domain_id").alias("source_domain_id"),
    )
    r = (relationship
         .where((F.lower(F.col("relationship_id")) == "maps to") & F.col("invalid_reason").isNull())
         .select(F.col("concept_id_1").alias("_c1"), F.col("concept_id_2").alias("_c2")))
    t = (concept
         .where(F.col("invalid_reason").isNull() & (F.col("standard_concept") == "S"))
         .select(
             F.col("concept_id").alias("target_concept_id"),
             F.col("concept_name").alias("target_concept_name"),
             F.col("vocabulary_id").alias("target_vocabulary_id"),
             F.col("domain_id").alias("target_domain_id"),
             F.col("concept_class_id").alias("target_concept_class_id"),
         ))
    return (s.join(r, F.col("source_concept_id") == F.col("_c1"))
            .join(t, F.col("_c2") == F.col("target_concept_id"))
            .drop("_c1", "_c2"))


def _match_key(code, mode: str):
    # the feed side is trimmed and upper-cased unless the match is exact
    return code if mode == EXACT else F.upper(F.trim(code))


def _vocab_key(code, mode: str):
    if mode == EXACT:
        return code
    if mode == UPPER:
        return F.upper(code)
    return F.upper(F.trim(code))


def _distinct_codes(df: DataFrame, code, cdm_tbl: str, vocab: str, mode: str) -> DataFrame:
    codes = df.select(code.alias("src_code")).where(F.col("src_code").isNotNull()).distinct()
    return codes.select(
        F.lit(cdm_tbl).alias("cdm_tbl"), "src_code", F.lit(vocab).alias("src_vocab_code"),
        F.lit(mode).alias("_mode"), _match_key(F.col("src_code"), mode).alias("_k"),
    )


def build_code_crosswalk(diagnoses: DataFrame, procedures: DataFrame, labs: DataFrame,
                         tests: DataFrame, corrections: DataFrame, concept: DataFrame,
                         relationship: DataFrame) -> DataFrame:
    """Map every code seen in the feeds and the corrections to its standard targets.

    Branches (``cdm_tbl``): Diagnosis (dotted ICD-10-CM codes, exact), Procedure (ICD-10-PCS),
    Measurement1 (lab LOINC codes), Measurement2 (test codes) and Measurement3 (corrected
    codes). ``src_code`` keeps the raw spelling so exact joins back to the feeds work. The
    distinct codes of all branches are unioned first and joined to the vocabulary once.
    """
    codes = (
        _distinct_codes(diagnoses, dotted_code("diagnosis"), "Diagnosis", "ICD10CM", EXACT)
        .unionByName(_distinct_codes(procedures, F.col("proceduretype"), "Procedure",
                                     "ICD10PCS", UPPER))
        .unionByName(_distinct_codes(labs, F.col("loinccode"), "Measurement1", "LOINC", UPPER))
        .unionByName(_distinct_codes(tests, F.col("observationid"), "Measurement2", "LOINC",
                                     UPPER))
        .unionByName(_distinct_codes(corrections, F.col("corrected_code"), "Measurement3",
                                     "LOINC", UPPER_BOTH))
    )
    mapping = resolve_standard_concepts(concept, relationship)
    wanted = {EXACT: ["ICD10CM"], UPPER: ["ICD10PCS", "LOINC"], UPPER_BOTH: ["LOINC"]}
    keyed = None
    for mode, vocabs in wanted.items():
        part = (mapping.where(F.col("source_vocabulary_id").isin(*vocabs))
                .withColumn("_mode", F.lit(mode))
                .withColumn("_k", _vocab_key(F.col("source_code"), mode)))
        keyed = part if keyed is None else keyed.unionByName(part)
    joined = codes.join(
        keyed,
        (codes["_mode"] == keyed["_mode"]) & (codes["_k"] == keyed["_k"])
        & (codes["src_vocab_code"] == keyed["source_vocabulary_id"]),
    )
    return joined.select(*CROSSWALK_COLUMNS).distinct()


def domain_lookup(crosswalk: DataFrame, vocab: str, domain: str, cdm_tbl: str | None = None) -> DataFrame:
    """Crosswalk rows of one vocabulary routed to one target domain, without the branch tag
    (one code can carry several tags), one row per source and target."""
    x = crosswalk.where((F.col("src_vocab_code") == vocab) & (F.col("target_domain_id") == domain))
    if cdm_tbl:
        x = x.where(F.col("cdm_tbl") == cdm_tbl)
    return x.select("src_code", "source_concept_id", "source_code_description",
                    "target_concept_id", "target_concept_name").distinct()


def build_qualitative_crosswalk(previous: DataFrame, labs: DataFrame, run_ts) -> DataFrame:
    """Previous entries, restamped, plus each abnormal flag not yet known (ignoring case, in any
    column) with concept 0 for later curation. Values are never trimmed; a single space counts,
    empty and NULL flags do not. Re-running on its own output adds nothing."""
    ts = F.lit(run_ts).cast("timestamp")
    kept = previous.select("column_name", "qualitative_result",
                           F.col("concept_id").cast("int"), ts.alias("run_timestamp"))
    flags = (labs.select(F.col("abnormalflag").alias("qualitative_result"))
             .where(F.length("qualitative_result") >= 1).distinct())
    new = find_unmapped_values(flags, "qualitative_result", previous, "qualitative_result")
    added = new.select(F.lit("AbnormalFlag").alias("column_name"), "qualitative_result",
                       F.lit(0).cast("int").alias("concept_id"), ts.alias("run_timestamp"))
    return kept.unionByName(added).distinct()


def build_visit_crosswalk(visits: DataFrame) -> DataFrame:
    """Distinct (visit type, data source) with the standard visit concept and its name; NULL
    and unknown types get 0 and ``0``."""
    return (visits.select("patienttype", "data_source").distinct()
            .select("patienttype", "data_source",
                    visit_concept("patienttype", null_value=0).alias("mapped_visit_concept_id"),
                    visit_concept_name("patienttype", null_value="0")
                    .alias("mapped_visit_concept_name")))


def build_vaccine_crosswalk(vaccinations: DataFrame, run_ts) -> DataFrame:
    """Distinct non-NULL manufacturer codes (blank and padded included) with name, drug concept,
    domain ``Drug`` and a hashed id of the code followed by the concept id."""
    m = vaccinations.select("manufacturer").where(F.col("manufacturer").isNotNull()).distinct()
    concept = vaccine_concept("manufacturer")
    return m.select(
        surrogate_id(F.concat(F.col("manufacturer"), concept.cast("string")))
        .alias("manufacturer_id"),
        "manufacturer",
        vaccine_name("manufacturer").alias("manufacturer_name"),
        concept.alias("target_concept_id"),
        F.lit("Drug").alias("target_domain_id"),
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
    )


def build_code_corrections(previous: DataFrame, run_ts) -> DataFrame:
    """Carry the test-name -> code corrections forward, restamped; copies are kept."""
    return previous.select("lab_name", "corrected_code",
                           F.lit(run_ts).cast("timestamp").alias("run_timestamp"))


def carry_forward(previous: DataFrame, run_ts=None) -> DataFrame:
    """Copy a curated table from the previous release, optionally restamped."""
    if run_ts is None or "run_timestamp" not in previous.columns:
        return previous
    return previous.withColumn("run_timestamp", F.lit(run_ts).cast("timestamp"))


def correct_test_codes(tests: DataFrame, corrections: DataFrame,
                       allowed=ALLOWED_TEST_CODES) -> DataFrame:
    """Give each staged test a usable code in ``mapped_code``.

    Each test is paired with every correction of exactly its test name (none: NULL correction
    columns). ``mapped_code`` is the reported code when it is allow-listed, otherwise the
    correction; a NULL reported code stays NULL.
    """
    c = corrections.select("lab_name", "corrected_code", "run_timestamp")
    joined = tests.join(c, tests["observationname"] == c["lab_name"], "left")
    code = F.col("observationid")
    mapped = (F.when(code.isNull(), F.lit(None).cast("string"))
              .when(code.isin(*allowed), code)
              .otherwise(F.col("corrected_code")))
    return joined.select(*tests.columns, "lab_name", "corrected_code", "run_timestamp",
                         mapped.alias("mapped_code"))
