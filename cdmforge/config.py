"""Release parameters and the fixed recoding tables of the CDM build.

Everything here is data: operators receive these values as arguments, so a caller can
override any of them without touching the jobs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Load date of the payload; also the cutoff of the date audits and the purge.
DEFAULT_CUTOFF = _dt.date(2022, 9, 8)

# Gender text -> concept, matched after trimming and case-sensitively (OMOP 8532 female, 8507 male).
FEMALE_GENDER_VALUES = ("Female", "F", "f", "FEMALE", "w")
MALE_GENDER_VALUES = ("M", "m", "Male", "MALE")
FEMALE_CONCEPT_ID = 8532
MALE_CONCEPT_ID = 8507

# Race text -> OMOP race concept, exact match; anything else is 0.
RACE_CONCEPTS = {
    "WHITE": 8527,
    "BLACK OR AFRICAN AMERICAN": 8516,
    "AMERICAN INDIAN OR ALASKAN NATIVE": 8657,
    "ASIAN": 8515,
    "NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER": 8557,
    "TWO OR MORE RACES": 44811569,
    "OTHER": 45878142,
}

# Ethnicity text -> OMOP ethnicity concept, exact match; anything else is 0.
ETHNICITY_CONCEPTS = {
    "HISPANIC": 38003563,
    "NOT HISPANIC": 38003564,
}

# Visit type text -> (OMOP visit concept, concept name), exact match; anything else is (0, "0").
VISIT_CONCEPTS = {
    "Outpatient": (9202, "Outpatient Visit"),
    "Outpatient with ED": (9202, "Outpatient Visit"),
    "Chronic patient": (9202, "Outpatient Visit"),
    "Chronic patient with ED": (9202, "Outpatient Visit"),
    "Inpatient": (9201, "Inpatient Visit"),
    "Inpatient with ED": (9201, "Inpatient Visit"),
    "Observation": (581385, "Observation Room"),
}

# Vaccine manufacturer code -> (manufacturer name, RxNorm drug concept), exact match.
VACCINE_MANUFACTURERS = {
    "MOD": ("Moderna", 37003518),
    "PFR": ("Pfizer", 37003436),
    "JSN": ("Janssen", 739906),
}

# Type concepts: visits come from an EHR encounter record, facts from an EHR record;
# vaccines are given intramuscularly.
VISIT_TYPE_CONCEPT_ID = 32035
FACT_TYPE_CONCEPT_ID = 32817
VACCINE_ROUTE_CONCEPT_ID = 4302612

# SARS-CoV-2 test codes that surveillance tests may keep as reported (23 LOINC codes).
ALLOWED_TEST_CODES = (
    "94309-2", "94314-2", "94316-7", "94500-6", "94502-2", "94505-5", "94531-1", "94533-7",
    "94534-5", "94558-4", "94559-2", "94565-9", "94720-0", "94745-7", "94759-8", "94760-6",
    "94845-5", "95209-3", "95409-9", "95423-0", "95425-5", "95941-1", "96119-3",
)

# Measurement concepts of SARS-CoV-2 tests that define the COVID cohort (26 concepts).
COVID_COHORT_CONCEPTS = (
    586515, 586526, 586528, 706158, 706160, 706161, 706163, 706165, 706170, 706173,
    706175, 706177, 715260, 715272, 723459, 723474, 723476, 723477, 723478, 757678,
    757685, 36031861, 36032419, 36661375, 36661376, 36661378,
)

# Suffixes of the human-readable count labels, one per division by 1000.
COUNT_LABEL_SUFFIXES = ("", "k", "m", "b", "t", "p")


@dataclass(frozen=True)
class ReleaseParams:
    """Parameters of one release run.

    ``run_ts`` stamps curated lookups and CDM tables; ``cutoff`` is the load date used by the
    date audit and the purge. Defaults are deterministic (the load date) so that a restarted
    run reproduces the tables of an uninterrupted one.
    """

    release_name: str = "cdm_release"
    run_date: _dt.date = DEFAULT_CUTOFF
    run_ts: str = "2022-09-08 00:00:00"
    cutoff: _dt.date = DEFAULT_CUTOFF
    birth_year_cutoff: int = DEFAULT_CUTOFF.year
    vocabulary_version: str | None = None
    # Largest lookup (rows) that joins may broadcast; larger ones are shuffled. Broadcast
    # lookups are projected to a few columns (~100 bytes a row), so this caps them near 100 MB.
    max_broadcast_rows: int = 1_000_000
    # Stored people or visits beyond this number of rows are shuffled in joins, never broadcast.
    max_joined_rows: int = 100_000
    # Size of the files that landing and compaction aim at.
    file_bytes: int = 256 << 20
    # Start the care sites from the load's own table if no earlier release hands them on. Visits then get a row for
    # each care site of their facility.
    seed_care_sites: bool = False
    extra: dict = field(default_factory=dict)

    def with_(self, **kw) -> "ReleaseParams":
        return replace(self, **kw)
