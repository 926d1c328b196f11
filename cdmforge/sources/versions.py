"""Tables that change as a whole or not at all.

Each write goes to a numbered folder of its own. Spark marks a folder with a ``_SUCCESS`` file once all of its data is in
place, and only marked folders are read. So a table keeps its earlier content until a new one is complete, and what a
stopped write leaves behind is never seen. Earlier folders stay; nothing is removed here.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ColumnConflictError(ValueError):
    """New rows give a column another type than the table has."""


class VersionedTable:
    """A Parquet table under ``path`` whose newest complete version is its content.

    One writer at a time: of two that start together, the second fails because its folder exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> list[tuple[int, bool]]:
        """Number of each version, in order, and whether it is complete."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [status.getPath() for status in files.listStatus(root) if status.isDirectory()]
        mark = self.spark._jvm.org.apache.hadoop.fs.Path
        return sorted((int(p.getName()), files.exists(mark(p, "_SUCCESS"))) for p in names if p.getName().isdigit())

    def location(self) -> str | None:
        """Folder of the present content, or None before the first complete write."""
        complete = [number for number, done in self._folders() if done]
        return f"{self.path}/{complete[-1]:06d}" if complete else None

    def exists(self) -> bool:
        return self.location() is not None

    def read(self) -> DataFrame:
        location = self.location()
        if location is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.spark.read.parquet(location)

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's content and return it read back. ``df`` may read the table itself."""
        numbers = [number for number, _ in self._folders()]
        df.write.mode("errorifexists").parquet(f"{self.path}/{max(numbers, default=0) + 1:06d}")
        return self.read()

    def write_once(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the content unless there is one already; return the content."""
        return self.read() if self.exists() else self.replace(df)


class BatchedTable:
    """A Parquet table under ``path`` that grows by named batches, each of which enters once and as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/batch-{quote(name, safe='')}")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` as batch ``name``, unless that batch is complete; return the whole table."""
        self._batch(name).write_once(df)
        return self.read()

    def read(self) -> DataFrame:
        """Rows of all complete batches. A column that some batches lack is NULL there."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in files.listStatus(root)) if files.exists(root) else []
        batches = [VersionedTable(self.spark, f"{self.path}/{name}") for name in names if name.startswith("batch-")]
        found = [location for batch in batches if (location := batch.location())]
        if not found:
            raise FileNotFoundError(f"no complete batch at {self.path}")
        return self.spark.read.option("mergeSchema", True).parquet(*found)


def merged_layout(old: StructType, *new: StructType) -> StructType:
    """The columns of ``old`` in their order, then those that only ``new`` ones have.

    Names match ignoring case. Raises :class:`ColumnConflictError` with the names of columns whose types differ."""
    merged = {field.name.lower(): field for field in old}
    conflicts = []
    for layout in new:
        for field in layout:
            known = merged.setdefault(field.name.lower(), field)
            if known.dataType != field.dataType:
                conflicts.append(f"{known.name} is {known.dataType.simpleString()}, not {field.dataType.simpleString()}")
    if conflicts:
        raise ColumnConflictError("column types conflict: " + "; ".join(dict.fromkeys(conflicts)))
    return StructType(list(merged.values()))


def in_layout(frames: list[DataFrame], layout: StructType) -> DataFrame:
    """All rows of ``frames`` with the columns of ``layout``; those that a frame lacks are NULL."""
    def conformed(df: DataFrame) -> DataFrame:
        own = {name.lower(): name for name in df.columns}
        return df.select(*((F.col(f"`{own[f.name.lower()]}`") if f.name.lower() in own else F.lit(None).cast(f.dataType))
                           .alias(f.name) for f in layout))

    return reduce(DataFrame.unionAll, map(conformed, frames))
