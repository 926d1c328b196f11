"""Physical plans: no Python evaluation, no cartesian products, filters reach the scan."""

import contextlib
import io
import tempfile

import pytest

from cdmforge.plans.release import BUILDERS, Release


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def release(spark, sf001):
    return Release(spark, sf001, tempfile.mkdtemp(prefix="plans-"), resume=False,
                   store_only=set())


@pytest.mark.parametrize("table", [
    "stage_labs", "code_crosswalk", "person", "visit_occurrence",
    "condition_occurrence_domain_map", "observation", "procedure_occurrence", "drug_exposure",
    "lab_measurement", "test_measurement", "measurement",
])
def test_plan_has_no_python_or_cartesian_product(release, table):
    plan = plan_of(BUILDERS[table](release))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (table, bad)


def test_lab_filters_are_pushed_to_the_scan(release):
    plan = plan_of(BUILDERS["lab_measurement"](release))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,final)" in plan


def test_reads_prune_columns(release):
    plan = plan_of(BUILDERS["code_crosswalk"](release))
    lab_scans = [line for line in plan.splitlines() if "lab_file.parquet" in line]
    assert lab_scans and all("ReadSchema: struct<loinccode:string>" in s for s in lab_scans)


def test_labs_are_read_once(release):
    plan = plan_of(BUILDERS["lab_measurement"](release))
    assert sum("FileScan" in line and "lab_file.parquet" in line for line in plan.splitlines()) == 1
