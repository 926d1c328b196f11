"""Exact-copy removal and copy reports.

Whole-row comparisons treat NULLs as equal, as ``DISTINCT`` and ``GROUP BY`` do. All of these
aggregate with a map-side partial aggregate, so a row copied millions of times is collapsed
before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the map that marks rows, and in each piece of it. A fuller map only lets more rows cross the shuffle.
MAP_BITS, PIECE_BITS = 1 << 26, 1 << 15


def mark_rows(df: DataFrame, own: Column, hashes: DataFrame) -> DataFrame:
    """``df`` with ``_marked``: true where ``own``, a 64-bit hash, is in the only column of ``hashes``, and for few other rows.

    The hashes are put into a map of fixed size that every task looks up, so no row of ``df`` crosses a shuffle."""
    def piece(row_hash):
        return F.shiftright(row_hash.bitwiseAND(F.lit(MAP_BITS - 1)), PIECE_BITS.bit_length() - 1)

    def place(row_hash):
        return row_hash.bitwiseAND(F.lit(PIECE_BITS - 1))

    listed = F.col(hashes.columns[0])
    marks = hashes.groupBy(piece(listed).alias("_piece")).agg(F.bitmap_construct_agg(place(listed)).alias("_marks"))
    byte = F.substring("_marks", (F.shiftright("_place", 3) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("_place").bitwiseAND(F.lit(7)).cast("int")) == 1
    return (df.withColumns({"_own_piece": piece(own), "_place": place(own)})
            .join(F.broadcast(marks), F.col("_own_piece") == F.col("_piece"), "left")
            .select(*df.columns, F.coalesce(marked, F.lit(False)).alias("_marked")))


def likely_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the only column of ``keys``, and few others.

    Before a join, it keeps long rows that have no partner from being shuffled."""
    hashes = keys.select(F.xxhash64(keys.columns[0]).alias("_hash"))
    return mark_rows(df, F.xxhash64(key), hashes).where("_marked").select(*df.columns)


def split_repeated(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that have no copy in ``cols``, and those that may have one.

    For wide rows of which few are copies: only a 64-bit hash of each row crosses a shuffle, and hashes found twice are
    marked. Different rows can share a mark, so the second part is still to be
    compared in full; all copies of a row are in it. ``df`` is read several times and must give the same rows each time."""
    own = F.xxhash64(*(cols or df.columns))
    twice = (df.select(own.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_times"))
             .where(F.col("_times") > 1))
    looked_up = mark_rows(df, own, twice.select("_hash"))
    return looked_up.where(~F.col("_marked")).select(*df.columns), looked_up.where("_marked").select(*df.columns)


def dedupe_wide_rows(df: DataFrame) -> DataFrame:
    """The same rows as :func:`dedupe_rows`; those without a copy stay where they are read."""
    single, repeated = split_repeated(df)
    return single.unionAll(repeated.distinct())


def dedupe_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct whole row (or per distinct ``cols`` projection)."""
    return df.select(*cols).distinct() if cols else df.distinct()


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None, count_col: str = "n_copies",
                   min_count: int = 2) -> DataFrame:
    """Distinct rows that occur at least ``min_count`` times (two or more), with their number of copies."""
    cols = list(cols or df.columns)
    return (split_repeated(df, cols)[1].groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= min_count))


def row_and_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row ``(n_rows, n_distinct)`` from a single grouped pass."""
    cols = list(cols or df.columns)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )


def stored_row_counts(df: DataFrame) -> DataFrame:
    """As :func:`row_and_distinct_counts`, for a stored table with wide rows."""
    single, repeated = split_repeated(df)
    n = F.count(F.lit(1))
    copies = repeated.groupBy(*df.columns).agg(n.alias("_n")).select("_n", F.lit(1).cast("bigint").alias("_distinct"))
    return single.agg(n.alias("_n"), n.alias("_distinct")).unionAll(copies).agg(
        F.sum("_n").alias("n_rows"), F.sum("_distinct").alias("n_distinct"))


def shared_values(df: DataFrame, col: str, count_col: str = "n_rows",
                  min_count: int = 2) -> DataFrame:
    """Values of a text column carried by at least ``min_count`` rows with counts.

    Rows are counted before the shuffle, so a value of half the table crosses it as one row per task."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= min_count))
