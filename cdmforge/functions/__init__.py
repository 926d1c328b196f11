"""Column expressions used by the CDM jobs; all are built from Spark's own functions."""

from cdmforge.functions.dates import iso_date, midnight, strict_us_date, time_of_day
from cdmforge.functions.keys import (
    as_key_text,
    content_hash60,
    md5_hex,
    natural_key,
    surrogate_id,
)
from cdmforge.functions.recode import (
    gender_concept,
    map_values,
    vaccine_concept,
    vaccine_name,
    visit_concept,
    visit_concept_name,
)
from cdmforge.functions.text import count_label, dotted_code, is_blank, pipe_join, plain_number

__all__ = [
    "as_key_text", "content_hash60", "count_label", "dotted_code", "gender_concept",
    "is_blank", "iso_date", "map_values", "md5_hex", "midnight", "natural_key", "pipe_join",
    "plain_number",    "strict_us_date", "surrogate_id", "time_of_day", "vaccine_concept", "vaccine_name",
    "visit_concept", "visit_concept_name",
]
