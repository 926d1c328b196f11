"""Research tables on small rows made up for the test."""

import datetime as dt

from cdmforge.plans.research import (build_condition_era, build_covid_cases, measurement_unit_coverage,
                                     weekly_test_positivity)

COVID, OTHER = 706163, 1
CUTOFF = dt.date(2021, 12, 31)


def day(month, number):
    return dt.date(2021, month, number)


def covid_tests(spark):
    return spark.createDataFrame([
        (1, COVID, day(3, 1), " Positive "), (1, COVID, day(3, 1), " Positive "), (1, COVID, day(3, 9), "POSITIVE"),
        (2, COVID, day(3, 7), "negative"), (2, COVID, day(3, 8), "positive"), (3, COVID, day(3, 3), None),
        (3, OTHER, day(3, 3), "positive"), (3, COVID, None, "positive"), (3, COVID, dt.date(2022, 1, 1), "positive"),
    ], "person_id long, measurement_concept_id int, measurement_date date, value_source_value string")


def test_condition_eras(spark):
    rows = [(1, 5, day(1, 1), day(1, 20)), (1, 5, day(1, 5), None), (1, 5, day(2, 19), day(2, 1)),
            (1, 5, day(3, 22), None), (1, 5, day(3, 22), None), (1, 6, day(1, 1), None), (1, 6, None, day(1, 1))]
    eras = build_condition_era(spark.createDataFrame(
        rows, "person_id long, condition_concept_id int, condition_start_date date, condition_end_date date"))
    found = eras.collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (1, 5, day(1, 1), day(2, 19), 3), (1, 5, day(3, 22), day(3, 22), 2), (1, 6, day(1, 1), day(1, 1), 1)]
    assert len({r.condition_era_id for r in found}) == 3


def test_weekly_positivity(spark):
    found = weekly_test_positivity(covid_tests(spark), CUTOFF).orderBy("week_start").collect()
    assert [tuple(r) for r in found] == [(day(3, 1), 3, 1, 1 / 3, 1), (day(3, 8), 2, 2, 1.0, 1)]


def test_covid_cases(spark):
    vaccines = spark.createDataFrame([(1, day(1, 1)), (1, day(1, 1)), (1, day(2, 1)), (1, day(3, 1)), (2, None)],
                                     "person_id long, drug_exposure_start_date date")
    conditions = spark.createDataFrame([(1, 7, day(1, 1)), (1, 7, day(1, 2)), (1, 8, day(3, 1))],
                                       "person_id long, condition_concept_id int, condition_start_date date")
    visits = spark.createDataFrame([(1, 9201, day(2, 1)), (1, 9202, day(3, 1)), (1, 9201, day(3, 5)), (1, 9201, day(4, 1))],
                                   "person_id long, visit_concept_id int, visit_start_date date")
    deaths = spark.createDataFrame([(2, day(2, 1)), (2, day(6, 1)), (3, day(6, 1))], "person_id long, death_date date")
    found = build_covid_cases(covid_tests(spark), vaccines, conditions, visits, deaths, CUTOFF).orderBy("person_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, day(3, 1), 2, day(2, 1), 1, day(3, 5), None), (2, day(3, 8), 0, None, 0, None, day(2, 1))]


def test_unit_coverage(spark):
    labs = spark.createDataFrame([("mg",), (" mg",), ("mg",), (None,), ("MG",)], "valuequantityunits string")
    measured = spark.createDataFrame([("mg",), (None,)], "unit_source_value string")
    units = spark.createDataFrame([("mg ", 5), ("mg", 5), ("mg", 6), ("mg", 0), ("MG", None), (None, 7)],
                                  "src_code string, target_concept_id int")
    found = measurement_unit_coverage(labs, measured, units).collect()
    assert {tuple(r) for r in found} == {("mg", 2, 2, 1), (" mg", 2, 1, 0), (None, 0, 1, 1), ("MG", 0, 1, 0)}
