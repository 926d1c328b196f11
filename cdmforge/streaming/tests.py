"""Build surveillance-test measurements incrementally as test files arrive.

People, crosswalks and code corrections are fixed for the run and joined to each micro-batch
(stream-static joins). Output rows are deduplicated across the whole stream, so a test copy
arriving in a later file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.functions import natural_key, time_of_day
from cdmforge.plans.crosswalks import correct_test_codes
from cdmforge.plans.measurement import build_test_measurements
from cdmforge.schemas import FEEDS, column_names
from cdmforge.streaming.common import file_stream, prefer_rocksdb_state, run_to_sink


def test_measurement_stream(spark: SparkSession, source_dir: str, people: DataFrame,
                            corrections: DataFrame, loinc_lookup: DataFrame,
                            result_lookup: DataFrame, file_pattern: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    cols = column_names(FEEDS["covid_test_file"])
    raw = file_stream(spark, source_dir, FEEDS["covid_test_file"], file_pattern,
                      max_files_per_trigger)
    staged = raw.select(*cols, F.lit("LOINC").alias("mapped_vocabulary_id"),
                        natural_key(*cols).alias("lab_id"),
                        time_of_day("specimen_collection_date").alias("specimen_collection_time"))
    corrected = correct_test_codes(staged, corrections)
    return build_test_measurements(corrected, people, loinc_lookup, result_lookup)


def stream_test_measurements(spark: SparkSession, source_dir: str, sink_path: str,
                             checkpoint_path: str, *, people: DataFrame, corrections: DataFrame,
                             loinc_lookup: DataFrame, result_lookup: DataFrame,
                             file_pattern: str | None = None,
                             max_files_per_trigger: int | None = None, once: bool = True):
    """Append test measurements of newly arrived test files to ``sink_path``."""
    prefer_rocksdb_state(spark)
    stream = test_measurement_stream(spark, source_dir, people, corrections, loinc_lookup,
                                     result_lookup, file_pattern, max_files_per_trigger)
    return run_to_sink(spark, stream, sink_path, checkpoint_path, once)
