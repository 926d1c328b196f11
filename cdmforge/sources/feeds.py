"""Raw feeds and reference tables of one load, read from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part files). Reads select
the declared columns in their declared order, so Parquet column pruning applies and extra
columns in a delivery are ignored; a missing table or column fails fast with its name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cdmforge.schemas import FEEDS, OPTIONAL_LOOKUPS, REFERENCE_TABLES, columns
from cdmforge.sources.store import path_exists


class MissingInputError(ValueError):
    """A feed, or a column the feed layouts name, is missing."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_location(folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream of a feed's files is read: ``(folder, file_pattern)``.

    A feed stored as a directory of part files streams that directory; a feed stored as a
    single file streams the files of ``folder`` whose names start with the feed's name (so
    later deliveries such as ``lab_file_0002.parquet`` are picked up too)."""
    path = table_path(folder, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return folder, f"{name}*.parquet"
    return path, None


def read_declared(spark: SparkSession, path: str, layout: str, name: str) -> DataFrame:
    """Read a Parquet table and project it onto ``layout`` (names matched case-insensitively)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"table {name!r} not found at {path}") from exc
    return declared(df, layout, name)


def declared(df: DataFrame, layout: str, name: str) -> DataFrame:
    """The columns of ``layout``, in its order and types."""
    present = {c.lower(): c for c in df.columns}
    missing = [n for n, _ in columns(layout) if n.lower() not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks columns {missing}")
    return df.select(*[F.col(present[n.lower()]).cast(t).alias(n) for n, t in columns(layout)])


class FeedFolder:
    """The eight feeds, the vocabulary and the curated lookups of one load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            layout = FEEDS.get(name) or REFERENCE_TABLES.get(name)
            if layout is None:
                raise KeyError(f"unknown input table {name!r}")
            self._cache[name] = read_declared(self.spark, table_path(self.folder, name),
                                              layout, name)
        return self._cache[name]

    def read_optional(self, name: str) -> DataFrame | None:
        """A curated lookup that loads may omit (care sites, unit map, vocabulary)."""
        path = table_path(self.folder, name)
        if not path_exists(self.spark, path):
            return None
        return read_declared(self.spark, path, OPTIONAL_LOOKUPS[name], name)

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in FEEDS}


class ArchivedLoad(FeedFolder):
    """An earlier load whose feeds lie in one table, told apart by ``feed_name``. The vocabulary and the curated
    lookups are those of ``folder``."""

    def __init__(self, spark: SparkSession, archive: DataFrame, folder: str):
        super().__init__(spark, folder)
        self.archive = archive

    def read(self, name: str) -> DataFrame:
        if name not in FEEDS:
            return super().read(name)
        if name not in self._cache:
            own = self.archive.where(F.col("feed_name") == name)
            self._cache[name] = declared(own, FEEDS[name], name)
        return self._cache[name]
