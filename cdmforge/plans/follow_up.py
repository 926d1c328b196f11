"""How long people are followed, and how often they return to hospital."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.config import FACT_TYPE_CONCEPT_ID
from cdmforge.functions import content_hash60
from cdmforge.plans.research import INPATIENT_VISIT

#: Start date and, where an event lasts, end date of each table's events.
EVENT_DATES = {
    "visit_occurrence": ("visit_start_date", "visit_end_date"),
    "condition_occurrence_domain_map": ("condition_start_date", "condition_end_date"),
    "observation": ("observation_date", None),
    "procedure_occurrence": ("procedure_date", None),
    "drug_exposure": ("drug_exposure_start_date", None),
    "measurement": ("measurement_date", None),
}


def build_observation_period(tables: Mapping[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """The span in which each person's events lie: one row per person with an event.

    Events without a date or after ``cutoff`` are ignored, and so are ends that are missing, before the start or after
    ``cutoff``. Each table is reduced to a row per person before the shuffle."""
    last = F.lit(cutoff)

    def span(name: str) -> DataFrame:
        start, end = EVENT_DATES[name]
        end = F.when(F.col(end).between(F.col(start), last), F.col(end)) if end else F.lit(None).cast("date")
        return (tables[name].where(F.col("person_id").isNotNull() & (F.col(start) <= last)).groupBy("person_id")
                .agg(F.min(start).alias("first"), F.max(F.greatest(F.col(start), end)).alias("last")))

    spans = reduce(DataFrame.unionAll, map(span, EVENT_DATES)).groupBy("person_id").agg(
        F.min("first").alias("observation_period_start_date"), F.max("last").alias("observation_period_end_date"))
    return spans.select(F.col("person_id").alias("observation_period_id"), "*",
                        F.lit(FACT_TYPE_CONCEPT_ID).alias("period_type_concept_id"))


def hospital_stays(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each hospital visit with the stay that it belongs to: ``person_id, visit_occurrence_id, visit_end, stay_start,
    stay_end, next_start``.

    Visits of a person form one stay while each begins at most a day after the latest end so far, as in a transfer.
    A visit without an end, or with one before its start, ends on its first day."""
    start, end = F.col("visit_start_date"), F.col("visit_end_date")
    rows = visits.where((F.col("visit_concept_id") == INPATIENT_VISIT) & (start <= F.lit(cutoff))).select(
        "person_id", "visit_occurrence_id", start.alias("start"), F.greatest(start, end).alias("visit_end")).distinct()
    in_order = Window.partitionBy("person_id").orderBy("start", "visit_end", "visit_occurrence_id")
    before = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start", before) > 1, F.lit(True)).cast("int")
    numbered = rows.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(in_order))
    own = Window.partitionBy("person_id", "stay")
    # The first visit of the next stay is the first later one with a higher number.
    later = Window.partitionBy("person_id").orderBy("stay").rangeBetween(1, 1)
    return numbered.select(
        "person_id", "visit_occurrence_id", "visit_end", F.min("start").over(own).alias("stay_start"),
        F.max("visit_end").over(own).alias("stay_end"), F.min("start").over(later).alias("next_start"))


def hospital_readmissions(stays: DataFrame, visits: DataFrame, cutoff: dt.date, days: int = 30) -> DataFrame:
    """Per care site: hospital stays that ended there, and those followed by another within ``days`` days.

    ``visits`` tell the care sites of each visit. Stays that end within ``days`` of ``cutoff`` lack follow-up and count
    only as readmissions. A stay counts once for each care site of the visits that end on its last day; visits without
    any care site count for a NULL one."""
    sites = visits.where(F.col("care_site_id").isNotNull()).select(
        F.col("visit_occurrence_id").alias("_visit"), F.col("person_id").alias("_person"),
        F.col("care_site_id").cast("long").alias("care_site_id"), "care_site_name").distinct()
    counted = stays.where((F.col("visit_end") == F.col("stay_end")) & (F.col("stay_end") <= F.date_sub(F.lit(cutoff), days)))
    ended = counted.join(sites, (F.col("visit_occurrence_id") == F.col("_visit")) & (F.col("person_id") == F.col("_person")), "left")
    per_stay = ended.select("person_id", "stay_start", "care_site_id", "care_site_name",
                            F.coalesce(F.datediff("next_start", "stay_end") <= days, F.lit(False)).alias("readmitted")).distinct()
    return (per_stay.groupBy("care_site_id", "care_site_name")
            .agg(F.count(F.lit(1)).alias("n_stays"), F.count_if("readmitted").alias("n_readmitted"))
            .withColumn("readmission_rate", F.col("n_readmitted") / F.col("n_stays")))
