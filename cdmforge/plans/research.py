"""Tables and reports for research on a finished release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.config import COVID_COHORT_CONCEPTS
from cdmforge.functions import content_hash60

INPATIENT_VISIT = 9201


def build_condition_era(conditions: DataFrame, gap_days: int = 30) -> DataFrame:
    """Spans in which a person has a condition; occurrences at most ``gap_days`` apart are one span.

    An occurrence without an end, or with one before its start, lasts a day. Rows without a start are left
    out. Occurrences are first counted per start date, so the window sees a person's days, not rows.
    """
    start, end = F.col("condition_start_date"), F.col("condition_end_date")
    keys = ["person_id", "condition_concept_id"]
    days = (conditions.where(start.isNotNull()).groupBy(*keys, start.alias("start"))
            .agg(F.max(F.greatest(start, end)).alias("end"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*keys).orderBy("start")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start", latest_end) > gap_days, F.lit(True))
    eras = (days.withColumn("begins", begins.cast("int")).withColumn("era", F.sum("begins").over(in_order))
            .groupBy(*keys, "era").agg(F.min("start").alias("condition_era_start_date"),
                                       F.max("end").alias("condition_era_end_date"),
                                       F.sum("n").alias("condition_occurrence_count")))
    return eras.select(content_hash60(*keys, "condition_era_start_date").alias("condition_era_id"), *keys,
                       "condition_era_start_date", "condition_era_end_date", "condition_occurrence_count")


def _is_positive() -> Column:
    return F.coalesce(F.lower(F.trim("value_source_value")) == "positive", F.lit(False))


def _covid_tests(tests: DataFrame, cutoff: dt.date) -> DataFrame:
    """SARS-CoV-2 tests dated up to the cutoff."""
    return tests.where(F.col("measurement_concept_id").isin(*COVID_COHORT_CONCEPTS)
                       & (F.col("measurement_date") <= F.lit(cutoff)))


def weekly_test_positivity(tests: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per week from Monday: people tested, people positive, their share, and people positive for the first time."""
    per_person = (_covid_tests(tests, cutoff)
                  .groupBy("person_id", F.trunc("measurement_date", "week").alias("week_start"))
                  .agg(F.max(_is_positive()).alias("positive")))
    first = F.min(F.when(F.col("positive"), F.col("week_start"))).over(Window.partitionBy("person_id"))
    return (per_person.withColumn("first", first).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("n_tested"), F.count_if("positive").alias("n_positive"),
                 F.count_if(F.col("week_start") == F.col("first")).alias("n_new_cases"))
            .select("week_start", "n_tested", "n_positive", (F.col("n_positive") / F.col("n_tested")).alias("positivity"),
                    "n_new_cases"))


def build_covid_cases(tests: DataFrame, vaccines: DataFrame, conditions: DataFrame, visits: DataFrame,
                      deaths: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each person's first positive test, with vaccinations and conditions before it, the next hospital stay
    and death. Events without a date or after the cutoff are ignored, and repeated rows change nothing."""
    cases = (_covid_tests(tests, cutoff).where(_is_positive()).groupBy("person_id")
             .agg(F.min("measurement_date").alias("first_positive_date")))

    def of_cases(events: DataFrame, date: str, *more: str) -> DataFrame:
        dated = events.where(F.col(date) <= F.lit(cutoff)).select("person_id", F.col(date).alias("day"), *more)
        return dated.join(cases, "person_id")

    before = F.col("day") < F.col("first_positive_date")
    facts = [
        of_cases(vaccines, "drug_exposure_start_date").where(before).groupBy("person_id")
        .agg(F.count_distinct("day").alias("n_vaccination_days"), F.max("day").alias("last_vaccination_date")),
        of_cases(conditions, "condition_start_date", "condition_concept_id").where(before).groupBy("person_id")
        .agg(F.count_distinct("condition_concept_id").alias("n_prior_conditions")),
        of_cases(visits.where(F.col("visit_concept_id") == INPATIENT_VISIT), "visit_start_date").where(~before)
        .groupBy("person_id").agg(F.min("day").alias("next_inpatient_date")),
        of_cases(deaths, "death_date").groupBy("person_id").agg(F.min("day").alias("death_date")),
    ]
    out = cases
    for fact in facts:
        out = out.join(fact, "person_id", "left")
    return out.fillna(0, ["n_vaccination_days", "n_prior_conditions"])


def measurement_unit_coverage(labs: DataFrame, measurements: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Per raw lab unit: concepts that the unit map gives it, and its lab and measurement rows."""
    known = (unit_map.where(F.col("target_concept_id") != 0).groupBy(F.trim("src_code").alias("code"))
             .agg(F.count_distinct("target_concept_id").alias("n_concepts")))
    n_labs = labs.groupBy(F.col("valuequantityunits").alias("unit_source_value")).agg(
        F.count(F.lit(1)).alias("n_lab_rows"))
    n_measured = measurements.groupBy(F.col("unit_source_value").alias("unit")).agg(
        F.count(F.lit(1)).alias("n_measurements"))
    return (n_labs.join(n_measured, F.col("unit_source_value").eqNullSafe(F.col("unit")), "left")
            .join(known, F.trim("unit_source_value") == F.col("code"), "left")
            .select("unit_source_value", *[F.coalesce(n, F.lit(0)).alias(n)
                                           for n in ("n_concepts", "n_lab_rows", "n_measurements")]))
