"""Tables of a release stored as Parquet folders under one root.

Writes replace a table in full (``overwrite``); a table is *complete* once its name is in the
release's progress log, which is appended only after the write has committed. A stopped run
therefore restarts by skipping complete tables and rewriting any half-written one.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

PROGRESS = "_progress"

#: Staged rows carry long text keys that repeat their columns; this codec stores them in about half the space of Spark's default.
CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for working tables: ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh temporary folder (and sets it);
    a cluster session must name a shared folder itself.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="cdmforge-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/cdmforge/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


class TableStore:
    """Parquet tables named ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, track_progress: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.track_progress = track_progress
        self._done: set[str] | None = None if track_progress else set()
        self._rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, layout: StructType | str | None = None) -> DataFrame:
        """The stored table. An empty partitioned table has no file that tells its columns; it is
        read by ``layout``."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            if layout is None or not self.exists(name):
                raise
            return self.spark.createDataFrame([], layout)

    def write(self, name: str, df: DataFrame, partition_by=(), mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name``, mark it complete and return it read back (which
        also cuts the lineage). The row count is observed during the write itself, so later
        size checks need no extra job."""
        seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        w = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode(mode).option("compression", CODEC)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self._rows.pop(name, None)
        if mode == "overwrite":
            n = seen.get.get("n")
            if n is not None:
                self._rows[name] = int(n)
        self.mark_complete(name)
        return self.read(name, df.schema)

    def rows(self, name: str) -> int:
        """Row count of a written table (Parquet answers it from file footers)."""
        if name not in self._rows:
            self._rows[name] = self.read(name, "n int").count()
        return self._rows[name]

    # --- progress log -------------------------------------------------------------------------

    def completed(self) -> set[str]:
        if self._done is None:
            try:
                rows = self.spark.read.parquet(self.path(PROGRESS)).select("table_name").collect()
                self._done = {r.table_name for r in rows}
            except AnalysisException:
                self._done = set()
        return self._done

    def is_complete(self, name: str) -> bool:
        return name in self.completed()

    def mark_complete(self, name: str) -> None:
        if not self.track_progress:
            self.completed().add(name)
            return
        mark = self.spark.range(1).select(
            F.lit(name).alias("table_name"), F.current_timestamp().alias("completed_at"))
        mark.coalesce(1).write.mode("append").parquet(self.path(PROGRESS))
        self.completed().add(name)
