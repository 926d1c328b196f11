"""Tables that change as a whole: stopped writes, repeated runs, changing columns."""

import os

import pytest

from cdmforge.sources.catalog import append_rows, seed_lookup, write_merge_schema
from cdmforge.sources.versions import BatchedTable, ColumnConflictError, VersionedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def half_written(spark, folder):
    """A folder as a stopped write leaves it: some files, but no mark of completion."""
    spark.createDataFrame([("half", 0)], "v string, c int").write.parquet(folder)
    os.remove(os.path.join(folder, "_SUCCESS"))


def test_a_table_is_replaced_as_a_whole(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    before = table.read()
    half_written(spark, str(tmp_path / "t" / "000002"))
    assert table.read().count() == 3
    assert table.replace(table.read().where("id > 0")).count() == 2  # reads itself, skips the stopped write
    assert before.count() == 3  # the earlier content stays readable
    assert table.location().endswith("000003")


def test_a_failed_write_leaves_the_content(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up"):
        table.replace(spark.sql("SELECT raise_error('made up') AS id").union(spark.sql("SELECT 1")))
    assert table.read().count() == 3


def test_a_lookup_is_seeded_after_a_stopped_write_and_only_once(spark, tmp_path):
    path = str(tmp_path / "lookup")
    half_written(spark, f"{path}/000001")
    first = seed_lookup(spark, spark.createDataFrame([("H", 1)], "v string, c int"), path)
    again = seed_lookup(spark, spark.createDataFrame([("X", 9)], "v string, c int"), path)
    assert rows(first) == rows(again) == [("H", 1)]


def test_a_batch_enters_once_and_whole(spark, tmp_path):
    path = str(tmp_path / "log")
    half_written(spark, f"{path}/batch-2022-09-08/000001")
    with pytest.raises(FileNotFoundError):
        BatchedTable(spark, path).read()
    one = spark.createDataFrame([("a", 1), ("a", 1)], "v string, c int")
    append_rows(spark, one, path, "2022-09-08")
    assert rows(append_rows(spark, one, path, "2022-09-08")) == [("a", 1)] * 2
    odd_name = append_rows(spark, spark.createDataFrame([("b", 2, True)], "v string, c int, more boolean"), path, "a/b: ä")
    assert rows(odd_name) == [("a", 1, None), ("a", 1, None), ("b", 2, True)]


def test_replacing_rows_keeps_old_columns_and_adds_new_ones(spark, tmp_path):
    path = str(tmp_path / "merge")
    start = spark.createDataFrame([(1, "a", 1.5)], "id int, Gone string, x double").schema
    frames = [spark.createDataFrame([(2, 5)], "id int, new int"), spark.createDataFrame([(0.5,)], "X double")]
    first = write_merge_schema(spark, frames, path, start)
    assert first.columns == ["id", "Gone", "x", "new"]
    assert rows(first) == [(2, None, None, 5), (None, None, 0.5, None)]
    again = write_merge_schema(spark, [spark.createDataFrame([("z",)], "last string")], path, start)
    assert again.columns == ["id", "Gone", "x", "new", "last"]
    assert rows(again) == [(None, None, None, None, "z")]
    with pytest.raises(ColumnConflictError, match="new is int, not string"):
        write_merge_schema(spark, [spark.createDataFrame([("z",)], "new string")], path)
    assert rows(VersionedTable(spark, path).read()) == [(None, None, None, None, "z")]
