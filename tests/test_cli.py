"""The command line runs a single job and writes its result."""

import os
import tempfile

from cdmforge.__main__ import main


def test_job_command_writes_the_result(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "visit_crosswalk")
    main(["job", "build_visit_crosswalk", "--feeds", tiny, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["patienttype", "data_source", "mapped_visit_concept_id",
                               "mapped_visit_concept_name"]
    assert written.count() > 0
