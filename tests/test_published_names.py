"""A finished release can be queried by name and stands in the log once."""

from cdmforge.config import ReleaseParams
from cdmforge.plans.comparison import TABLE_KEYS
from cdmforge.plans.release import PUBLISHED_TABLES, run_release
from cdmforge.sources.versions import BatchedTable


def test_release_is_published_by_name_and_logged_once(spark, tiny, tmp_path):
    def run():
        return run_release(spark, tiny, str(tmp_path / "release"), ReleaseParams(release_name="named"),
                           database="named_release", history=str(tmp_path / "history")).collect()

    assert run() == run()
    for name in PUBLISHED_TABLES:
        stored = spark.read.parquet(str(tmp_path / "release_published" / name))
        assert spark.table(f"named_release.{name}").count() == stored.count(), name
    assert BatchedTable(spark, str(tmp_path / "history")).read().count() == len(TABLE_KEYS)
