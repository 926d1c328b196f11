"""Streaming jobs equal their batch versions however the feed is split, across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from cdmforge.plans.release import Release
from cdmforge.plans.measurement import qualitative_lookup
from cdmforge.sources.feeds import FeedFolder
from cdmforge.streaming.tests import stream_test_measurements

from .compare import rows_of_spark


def split_into_files(df, folder, n_files, name):
    """Write ``df`` as ``n_files`` files in ``folder`` (copies land in different files)."""
    tmp = os.path.join(tempfile.mkdtemp(dir=folder), name)
    df.repartition(n_files).write.parquet(tmp)
    parts = sorted(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    return [os.path.join(tmp, p) for p in parts]


def arrive(paths, landing, name):
    for i, p in enumerate(paths):
        os.link(p, os.path.join(landing, f"{name}_{i:03d}.parquet"))


def test_stream_test_measurements_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-tests-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    rel = Release(spark, sf001, os.path.join(work, "rel"), resume=False)
    tests = FeedFolder(spark, sf001).read("covid_test_file")
    parts = split_into_files(tests.union(tests.limit(50)), work, 3, "tests")
    kw = dict(people=rel.people(), corrections=rel.lookup("code_corrections"),
              loinc_lookup=rel.domain("LOINC", "Measurement"),
              result_lookup=rel.small(qualitative_lookup(rel.table("qualitative_crosswalk"),
                                                         "calculated_test_result")),
              file_pattern="covid_test_file*.parquet", max_files_per_trigger=1)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    arrive(parts[:1], landing, "covid_test_file")
    stream_test_measurements(spark, landing, sink, ckpt, **kw)
    arrive(parts[1:], landing, "covid_test_file_late")
    out = stream_test_measurements(spark, landing, sink, ckpt, **kw)
    batch = rel.table("test_measurement")
    assert rows_of_spark(out, batch.columns) == rows_of_spark(batch, batch.columns)
    assert out.where(F.col("visit_occurrence_id").isNotNull()).count() == 0
