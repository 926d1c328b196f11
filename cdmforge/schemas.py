"""Column layouts of the raw feeds, the staged tables and the CDM outputs.

Layouts are DDL strings (``name type, ...``) so that they read like table definitions and can
be passed straight to ``spark.createDataFrame([], ddl)`` or to :func:`columns`.
"""

from __future__ import annotations

# --- raw feeds of one load --------------------------------------------------------------------

FEEDS = {
    "patient_file": (
        "research_patient_key bigint, gender string, dob string, race string, ethnicity string, "
        "patient_zip string, census_block string, census_geoid string, death_date string"
    ),
    "gender_supplement": "research_patient_key bigint, gender string",
    "visit_file": (
        "research_patient_key bigint, visitsid_reference_key bigint, admitdt string, "
        "dischargedt string, patienttype string, data_source string, sourceid string"
    ),
    "diagnosis_file": (
        "research_patient_key bigint, visitsid_reference_key bigint, sequence int, "
        "diagnosis string, data_source string"
    ),
    "procedure_file": (
        "research_patient_key bigint, visitsid_reference_key bigint, sequence int, "
        "proceduretype string, proceduredate string, data_source string"
    ),
    "lab_file": (
        "research_patient_key bigint, visitsid_reference_key bigint, partitiondate string, "
        "observationnumber string, source_reference_key string, parent_id_identifer string, "
        "parent_description string, loinccode string, status string, abnormalflag string, "
        "dateissued timestamp_ntz, method string, valueconcept string, valuedatetime string, "
        "valuestring string, valuequantity string, valuequantityunits string, loinc_desc string"
    ),
    "covid_test_file": (
        "research_patient_key bigint, sourcecaretaccessionnumber string, orderid string, "
        "observationid string, observationname string, processed_datetime timestamp_ntz, "
        "order_date date, specimen_collection_date timestamp_ntz, result_date timestamp_ntz, "
        "obx_5_1_result string, obx_5_2_result string, calculated_test_result string, "
        "ordering_physician double, ordering_facility string"
    ),
    "vaccination_file": (
        "research_patient_key bigint, vaccination_date string, manufacturer string, "
        "vaccine_lot_id string, administering_org_name string, "
        "administering_org_facility_system_name string"
    ),
}

# --- vocabulary and curated lookups -----------------------------------------------------------

REFERENCE_TABLES = {
    "concept": (
        "concept_id int, concept_code string, concept_name string, vocabulary_id string, "
        "domain_id string, concept_class_id string, standard_concept string, "
        "valid_start_date date, valid_end_date date, invalid_reason string"
    ),
    "concept_relationship": (
        "concept_id_1 int, concept_id_2 int, relationship_id string, invalid_reason string"
    ),
    "qualitative_result_map": (
        "column_name string, qualitative_result string, concept_id int, run_timestamp timestamp"
    ),
    "test_code_correction": "lab_name string, corrected_code string, run_timestamp timestamp",
}

# Curated lookups that a load may supply or omit.
OPTIONAL_LOOKUPS = {
    "care_site": (
        "care_site_id int, care_site_name string, place_of_service_concept_id int, "
        "location_id bigint, care_site_source_value string, place_of_service_source_value string"
    ),
    "unit_code_map": (
        "cdm_source string, cdm_tbl string, cdm_tbl_column_name string, src_code string, "
        "src_cd_description string, target_concept_id int, target_concept_name string, "
        "target_domain_id string, target_vocabulary_id string, target_concept_class_id string, "
        "target_standard_concept string, target_concept_code string, "
        "target_tbl_column_name string"
    ),
    "vocabulary": "vocabulary_id string, vocabulary_name string, vocabulary_version string",
}

# --- staged feeds: the raw columns plus derived ones ------------------------------------------

STAGED_EXTRA = {
    "patient_file": "loc_id0 string, loc_id1 string",
    "visit_file": (
        "visit_start_date date, visit_start_datetime timestamp, visit_end_date date, "
        "visit_end_datetime timestamp"
    ),
    "diagnosis_file": "dx_code string, mapped_vocabulary_id string, diag_id string",
    "procedure_file": (
        "mapped_vocabulary_id string, proc_id string, proc_date date, proc_datetime timestamp"
    ),
    "lab_file": "mapped_vocabulary_id string, lab_date date, time string, lab_id string",
    "covid_test_file": "mapped_vocabulary_id string, lab_id string, specimen_collection_time string",
    "vaccination_file": "vacc_id string, vacc_date date",
}

# --- CDM and bookkeeping outputs --------------------------------------------------------------

_MEASUREMENT = (
    "measurement_id bigint, person_id bigint, measurement_concept_id int, measurement_date date, "
    "measurement_datetime timestamp_ntz, measurement_time string, "
    "measurement_type_concept_id int, operator_concept_id int, value_as_number float, "
    "value_as_concept_id int, unit_concept_id int, range_low float, range_high float, "
    "provider_id int, visit_occurrence_id bigint, visit_detail_id int, "
    "measurement_source_value string, measurement_source_concept_id int, "
    "unit_source_value string, value_source_value string, target_concept_name string"
)

_OBSERVATION = (
    "observation_id bigint, person_id bigint, observation_concept_id int, observation_date date, "
    "observation_datetime timestamp, observation_type_concept_id int, value_as_number int, "
    "value_as_string string, value_as_concept_id int, qualifier_concept_id int, "
    "unit_concept_id int, provider_id int, visit_occurrence_id bigint, visit_detail_id int, "
    "observation_source_value string, observation_source_concept_id int, "
    "unit_source_value string, qualifier_source_value string, observation_concept_name string"
)

_DRUG = (
    "drug_exposure_id bigint, person_id bigint, drug_concept_id int, "
    "drug_exposure_start_date date, drug_exposure_start_datetime timestamp, "
    "drug_exposure_end_date date, drug_exposure_end_datetime timestamp, verbatim_end_date date, "
    "drug_type_concept_id int, stop_reason string, refills int, quantity float, days_supply int, "
    "sig string, route_concept_id int, lot_number string, provider_id int, "
    "visit_occurrence_id bigint, visit_detail_id int, drug_source_value string, "
    "drug_source_concept_id int, route_source_value string, dose_unit_source_value string, "
    "target_concept_name string"
)

_PERSON = (
    "person_id bigint, gender_concept_id int, mapped_gender string, year_of_birth int, "
    "month_of_birth int, day_of_birth int, birth_datetime timestamp, race_concept_id int, "
    "ethnicity_concept_id int, location_id bigint, provider_id int, care_site_id int, "
    "person_source_value string, gender_source_value string, gender_source_concept_id int, "
    "race_source_value string, race_source_concept_id int, ethnicity_source_value string, "
    "ethnicity_source_concept_id int, run_timestamp timestamp"
)

_RUN = ", run_timestamp timestamp"

CDM_TABLES = {
    "location": (
        "location_id bigint, address_1 string, address_2 string, city string, state string, "
        "zip string, block string, geoid string, county string, location_source_value string"
    ),
    "care_site": OPTIONAL_LOOKUPS["care_site"],
    "person": _PERSON,
    "death": (
        "person_id bigint, death_date date, death_datetime timestamp, death_type_concept_id int, "
        "cause_concept_id int, cause_source_value string, cause_source_concept_id int, "
        "cause_source_value_concept_id int"
    ),
    "visit_occurrence": (
        "visit_occurrence_id bigint, person_id bigint, visit_concept_id int, "
        "visit_start_date date, visit_start_datetime timestamp, visit_end_date date, "
        "visit_end_datetime timestamp, visit_type_concept_id int, provider_id int, "
        "care_site_id int, visit_source_value string, visit_source_concept_id int, "
        "admitting_source_concept_id int, admitting_source_value string, "
        "discharge_to_concept_id int, discharge_to_source_value string, "
        "preceding_visit_occurrence_id int, visit_concept_name string, care_site_name string"
    ),
    "condition_occurrence_domain_map": (
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id int, "
        "condition_start_date date, condition_start_datetime timestamp, "
        "condition_end_date date, condition_end_datetime timestamp, "
        "condition_type_concept_id int, stop_reason string, provider_id int, "
        "visit_occurrence_id bigint, visit_detail_id int, condition_source_value string, "
        "condition_source_concept_id int, condition_status_source_value string, "
        "condition_status_concept_id int, condition_concept_name string" + _RUN
    ),
    "observation_domain_map": _OBSERVATION,
    "observation": _OBSERVATION + ", global_id bigint" + _RUN,
    "procedure_occurrence": (
        "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id int, "
        "procedure_date date, procedure_datetime timestamp, procedure_type_concept_id int, "
        "modifier_concept_id int, quantity int, provider_id int, visit_occurrence_id bigint, "
        "visit_detail_id int, procedure_source_value string, procedure_source_concept_id int, "
        "modifier_source_value string, target_concept_name string" + _RUN
    ),
    "vaccine_exposure": _DRUG,
    "drug_exposure": _DRUG + _RUN,
    "lab_measurement": _MEASUREMENT,
    "test_measurement": _MEASUREMENT,
    "measurement": _MEASUREMENT + _RUN,
}

BOOKKEEPING_TABLES = {
    "person_with_dual_gender": "person_id bigint, run_timestamp timestamp",
    "condition_key_lookup": (
        "diag_id string, hashed_id string, condition_occurrence_id bigint, sequence int, "
        "pk_collison_bit int"
    ),
    "procedure_key_lookup": (
        "proc_id string, hashed_id string, procedure_occurrence_id bigint, sequence int, "
        "pk_collison_bit int"
    ),
    "observation_key_conflict": "observation_id bigint, observation_concept_id int, rownum int",
    "code_crosswalk": (
        "cdm_tbl string, src_code string, src_vocab_code string, source_code string, "
        "source_concept_id int, source_code_description string, source_vocabulary_id string, "
        "source_domain_id string, target_concept_id int, target_concept_name string, "
        "target_vocabulary_id string, target_domain_id string, target_concept_class_id string"
    ),
    "qualitative_crosswalk": REFERENCE_TABLES["qualitative_result_map"],
    "visit_crosswalk": (
        "patienttype string, data_source string, mapped_visit_concept_id int, "
        "mapped_visit_concept_name string"
    ),
    "vaccine_crosswalk": (
        "manufacturer_id bigint, manufacturer string, manufacturer_name string, "
        "target_concept_id int, target_domain_id string, run_timestamp timestamp"
    ),
    "unit_crosswalk": OPTIONAL_LOOKUPS["unit_code_map"] + ", run_timestamp timestamp",
    "code_corrections": REFERENCE_TABLES["test_code_correction"],
    "cdm_source": (
        "cdm_source_name string, cdm_source_abbreviation string, cdm_holder string, "
        "source_description string, source_documentation_reference string, "
        "cdm_etl_reference string, source_release_date date, cdm_release_date date, "
        "cdm_version string, vocabulary_version string"
    ),
    "cdm_manifest": (
        "data_source string, data_source_description string, data_source_file_path string, "
        "source_documentation_reference string, etl_reference string, data_run_date date, "
        "data_contribution_date date, data_processed_date date, cdm_version string, "
        "vocabulary_version string, note string"
    ),
    "manifest": (
        "databasename string, processeddate date, min_condition_start_date date, "
        "max_condition_start_date date, min_procedure_date date, max_procedure_date date, "
        "min_drug_exposure_start_date date, max_drug_exposure_start_date date, "
        "omop_vocab_version string"
    ),
}


def columns(ddl: str) -> list[tuple[str, str]]:
    """Split a ``name type, ...`` layout into ``[(name, type), ...]``."""
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(None, 1)
        out.append((name, typ.strip()))
    return out


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in columns(ddl)]


def staged_layout(feed: str) -> str:
    """Layout of a staged feed: every raw column, then the derived ones."""
    extra = STAGED_EXTRA.get(feed)
    return FEEDS[feed] + (", " + extra if extra else "")


def all_layouts() -> dict[str, str]:
    """Every table a release may hold, by table name."""
    out = {f"landed_{k}": v for k, v in FEEDS.items()}
    out.update({f"stage_{k}": staged_layout(k) for k in FEEDS})
    out.update(CDM_TABLES)
    out.update(BOOKKEEPING_TABLES)
    return out
