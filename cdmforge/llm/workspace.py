"""Working tables in the folder that driver and executors share.

A written table cuts the lineage and survives a lost executor. Its folder is new for every
:class:`Workspace`, which removes only tables that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmforge.sources.store import fresh_root


class Workspace:
    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_root(spark, label)
        self._written: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        self._written.add(name)
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables of this workspace that no later step reads."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
