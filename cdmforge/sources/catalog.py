"""Catalog and write helpers: external tables, published names, and writes that a retry does not spoil."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cdmforge.sources.versions import BatchedTable, VersionedTable, in_layout, merged_layout


def register_external(spark: SparkSession, name: str, path: str, database: str | None = None) -> str:
    """Expose a Parquet folder as a catalog table without copying it; idempotent."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        full = f"`{database}`.`{name}`"
    else:
        full = f"`{name}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")
    return full


def publish_names(spark: SparkSession, root: str, tables: Iterable[str], database: str) -> dict[str, str]:
    """Let users query the Parquet tables under ``root`` as ``database.table``; a name given before now
    shows the new table. Returns the full name of each table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {name: f"`{database}`.`{name}`" for name in tables}
    for name, full in names.items():
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{root}/{name}`")
    return names


def write_merge_schema(spark: SparkSession, frames: Iterable[DataFrame], path: str,
                       start: StructType | None = None) -> DataFrame:
    """Replace the rows of the table at ``path`` with those of ``frames``; return it read back.

    The table keeps all its columns in their order, as NULL where new rows lack them; columns new to it follow. A
    table that isn't there yet begins with the columns of ``start``. A column whose type differs fails by name before
    anything is written, and the earlier content stays readable until the new one is complete."""
    table, frames = VersionedTable(spark, path), list(frames)
    old = table.read().schema if table.exists() else start or StructType()
    return table.replace(in_layout(frames, merged_layout(old, *(df.schema for df in frames))))


def seed_lookup(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The curated lookup at ``path``, which starts as ``df`` on first use and is never overwritten. A first write
    that was cut short counts as none."""
    return VersionedTable(spark, path).write_once(df)


def append_rows(spark: SparkSession, df: DataFrame, path: str, batch: str) -> DataFrame:
    """Add a result to the table at ``path`` under a batch name. A retry with the same name adds nothing."""
    return BatchedTable(spark, path).append(batch, df)
