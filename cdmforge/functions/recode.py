"""Value-to-concept recodes generated from the mapping tables in :mod:`cdmforge.config`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdmforge.config import (
    FEMALE_CONCEPT_ID,
    FEMALE_GENDER_VALUES,
    MALE_CONCEPT_ID,
    MALE_GENDER_VALUES,
    VACCINE_MANUFACTURERS,
    VISIT_CONCEPTS,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(c, mapping: Mapping, default=None, null_value=None, cast: str | None = None) -> Column:
    """Exact value -> constant recode as one ``CASE`` expression.

    ``default`` is used for values outside the mapping and ``null_value`` for NULL input.
    """
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(null_value))
    for k, v in mapping.items():
        expr = expr.when(value == F.lit(k), F.lit(v))
    expr = expr.otherwise(F.lit(default))
    return expr.cast(cast) if cast else expr


def _gender_of(c) -> Column:
    t = F.trim(_col(c))
    return (F.when(t.isin(*FEMALE_GENDER_VALUES), F.lit(FEMALE_CONCEPT_ID))
            .when(t.isin(*MALE_GENDER_VALUES), F.lit(MALE_CONCEPT_ID)))


def gender_concept(primary, fallback=None) -> Column:
    """Gender concept of the first source whose trimmed text is recognised, else 0."""
    sources = [_gender_of(primary)] + ([_gender_of(fallback)] if fallback is not None else [])
    return F.coalesce(*sources, F.lit(0)).cast("int")


def visit_concept(c, null_value=None) -> Column:
    """Standard visit concept of an exact visit type; unknown types give 0."""
    return map_values(c, {k: v[0] for k, v in VISIT_CONCEPTS.items()}, default=0,
                      null_value=null_value, cast="int")


def visit_concept_name(c, null_value=None) -> Column:
    """Name of :func:`visit_concept`; unknown types give the text ``0``."""
    return map_values(c, {k: v[1] for k, v in VISIT_CONCEPTS.items()}, default="0",
                      null_value=null_value, cast="string")


def vaccine_name(c) -> Column:
    """Manufacturer name of an exact vaccine code, else NULL."""
    return map_values(c, {k: v[0] for k, v in VACCINE_MANUFACTURERS.items()}, cast="string")


def vaccine_concept(c) -> Column:
    """Drug concept of an exact vaccine code, else 0 (NULL stays NULL)."""
    return map_values(c, {k: v[1] for k, v in VACCINE_MANUFACTURERS.items()}, default=0,
                      cast="int")
