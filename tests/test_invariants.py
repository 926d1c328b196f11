"""Results do not depend on row order or on how the input files are split."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdmforge import jobs
from cdmforge.schemas import FEEDS, REFERENCE_TABLES

from .compare import rows_of_spark


@pytest.fixture(scope="module")
def reshuffled(spark, sf001):
    """The same load rewritten in another row order and split into several files."""
    out = tempfile.mkdtemp(prefix="reshuffled-")
    for name in list(FEEDS) + list(REFERENCE_TABLES):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        (df.orderBy(F.xxhash64(*df.columns, F.lit(7))).repartition(5)
         .write.parquet(os.path.join(out, f"{name}.parquet")))
    return out


@pytest.mark.parametrize("job", ["build_person", "build_observation", "build_measurement",
                                 "observation_key_conflicts", "event_routing_summary",
                                 "stream_stage_labs"])
def test_job_ignores_row_order_and_file_split(spark, sf001, reshuffled, job):
    a = getattr(jobs, job)(spark, sf001)
    b = getattr(jobs, job)(spark, reshuffled)
    cols = [c for c in a.columns if c != "run_timestamp"]
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)
