"""Landing and compaction deal tables out by bytes."""

import glob
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cdmforge.plans.release import compact_table, ingest_snapshot
from cdmforge.sources.feeds import table_path

from .compare import rows_of_spark


def sizes(path):
    return sorted(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))


def test_small_files_are_packed_and_large_ones_stay_alone(spark, tmp_path):
    src, dest = str(tmp_path / "src"), str(tmp_path / "dest")
    # One file of about 1.6 MB and forty of 40 KB; random text doesn't compress.
    text = F.concat_ws("", *(F.sha2(F.concat(F.rand(7).cast("string"), F.lit(i)), 256) for i in range(4)))
    spark.range(0, 10_000, 1, 1).withColumn("text", text).write.parquet(src)
    spark.range(0, 10_000, 1, 40).withColumn("text", text).write.mode("append").parquet(src)
    before = sizes(src)
    assert len(before) == 41
    target = before[-1] + 10_000
    out = compact_table(spark, src, dest, target)
    after = sizes(dest)
    assert len(after) in (2, 3) and after[-1] <= 1.2 * target
    own = [pq.read_table(f, columns=["id"]).num_rows for f in glob.glob(f"{dest}/*.parquet")]
    assert 10_000 in own  # the large file's rows, with none of the small files
    assert rows_of_spark(out, out.columns) == rows_of_spark(spark.read.parquet(src), out.columns)


def test_a_feed_delivered_as_one_file_is_landed_by_several_tasks(spark, tiny, tmp_path):
    feeds = tmp_path / "feeds"
    shutil.copytree(tiny, feeds, copy_function=shutil.copyfile)  # writable, also where the originals are not
    labs = pq.read_table(table_path(tiny, "lab_file"))
    pq.write_table(labs, table_path(str(feeds), "lab_file"), row_group_size=len(labs) // 8 + 1)
    size = os.path.getsize(table_path(str(feeds), "lab_file"))
    counts = {r.feed: r.row_count for r in ingest_snapshot(spark, str(feeds), str(tmp_path / "root"), size // 4).collect()}
    landed = tmp_path / "root" / "landed_lab_file"
    assert counts["lab_file"] == len(labs)
    assert 3 <= len(sizes(landed)) <= 6
    assert len(sizes(tmp_path / "root" / "landed_patient_file")) == 1
    out = spark.read.parquet(str(landed))
    assert rows_of_spark(out, out.columns) == rows_of_spark(spark.read.parquet(table_path(tiny, "lab_file")), out.columns)
