"""Compare releases: what a new load changes, and how releases have grown."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of a release that are compared and logged, each with its own id.
TABLE_KEYS = {
    "location": "location_id",
    "person": "person_id",
    "death": "person_id",
    "visit_occurrence": "visit_occurrence_id",
    "condition_occurrence_domain_map": "condition_occurrence_id",
    "observation": "observation_id",
    "procedure_occurrence": "procedure_occurrence_id",
    "drug_exposure": "drug_exposure_id",
    "measurement": None,  # its ids are hashes of the rows, so a row is its own key
}
#: Columns that differ between runs over the same data.
RUN_COLUMNS = ("run_timestamp", "measurement_id")


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart by all of ``columns``; NULLs equal each other and nothing else."""
    # Spark's hashes skip NULLs, so the places of the NULLs are hashed too.
    nulls = F.array(*(F.col(c).isNull() for c in columns))
    return F.struct(*(F.xxhash64(F.lit(part), nulls, *columns).alias(f"h{part}") for part in (1, 2)))


def diff_table(new: DataFrame, old: DataFrame, key: str | None) -> DataFrame:
    """One row: copies of rows that only ``new`` or only ``old`` has, and distinct keys only one of them has.

    Rows are told apart by a digest, so that a few bytes of each distinct row cross the shuffle. Copies are counted
    before it."""
    columns = [c for c in new.columns if c not in RUN_COLUMNS]

    def side(df: DataFrame, sign: int) -> DataFrame:
        digest = row_digest(columns)
        return df.select((digest if key is None else F.col(key)).alias("key"), digest.alias("digest"), F.lit(sign).alias("sign"))

    surplus = (side(new, 1).unionAll(side(old, -1)).groupBy("key", "digest")
               .agg(F.sum("sign").alias("surplus"), F.max("sign").alias("most"), F.min("sign").alias("least")))
    per_key = surplus.groupBy("key").agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("removed"),
        (F.max("most") == 1).alias("in_new"), (F.min("least") == -1).alias("in_old"))
    present = F.col("key").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("added"), F.lit(0)).alias("rows_added"), F.coalesce(F.sum("removed"), F.lit(0)).alias("rows_removed"),
        F.count_if(present & ~F.col("in_old")).alias("keys_added"), F.count_if(present & ~F.col("in_new")).alias("keys_removed"))


def release_diff(new: Mapping[str, DataFrame], old: Mapping[str, DataFrame]) -> DataFrame:
    """Per table of two releases: rows (copies count) and distinct ids that were added and removed."""
    return reduce(DataFrame.unionAll, [
        diff_table(new[name], old[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in TABLE_KEYS.items()])


def release_entry(tables: Mapping[str, DataFrame], release_date, vocabulary_version: str | None) -> DataFrame:
    """What the history keeps of one release: rows and people of each table, and the vocabulary's version."""
    def counted(name: str) -> DataFrame:
        df = tables[name]
        people = F.count_distinct("person_id") if "person_id" in df.columns else F.lit(None).cast("long")
        return df.agg(F.count(F.lit(1)).alias("n_rows"), people.alias("n_people")).select(
            F.lit(release_date).cast("date").alias("release_date"), F.lit(name).alias("table_name"), "n_rows", "n_people",
            F.lit(vocabulary_version).cast("string").alias("vocabulary_version"))

    return reduce(DataFrame.unionAll, map(counted, TABLE_KEYS))
