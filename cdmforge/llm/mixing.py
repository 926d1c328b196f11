"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all rates that give
every source its target of words, the operator takes those closest in relative entropy to the base
rates. The convex dual has one multiplier per source; Newton's method solves it, each step being one
distributed sum. The rates are the base rates tilted by the exponential of the multiplier, at most
``max_copies``. They are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdmforge.llm.workspace import Workspace

#: Documents whose copies are rounded together.
GROUP_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources in code point order, null last, take the ``weights`` in turn and share the corpus's words by
    them. No target exceeds ``max_copies`` times its source; the excess is shared again by weight.
    The input is one row per source, so the windows without keys see a few rows.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    full_at = F.col("limit") / F.col("weight")
    # Sources fill up in the order of limit / weight. `level` is the share per weight if all before are full.
    before = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("limit", max_copies * F.col("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("full_at", full_at)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))))
            .select("source", "source_size", "target"))


def solve_multipliers(cells: DataFrame, targets: DataFrame, max_copies: int = 3, tolerance: float = 1e-6,
                      max_steps: int = 60) -> DataFrame:
    """Newton's method on the dual: ``source, target, source_size, multiplier``.

    ``cells`` holds ``source, base_rate, words``. The derivative of a source's dual is the words that its
    present rates give, less its target. Steps are at most 1, which keeps the method inside the range
    where it converges even when many rates are at their limit.
    """
    space = Workspace(cells.sparkSession, "mixing")
    cells = space.save("cells", cells)
    state = space.save("step0", targets.withColumn("multiplier", F.lit(0.0)))
    rate = F.col("base_rate") * F.exp("multiplier")
    for step in range(1, max_steps + 1):
        sums = (cells.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
                .groupBy("source").agg(
                    F.sum(F.col("words") * F.least(rate, F.lit(float(max_copies)))).alias("given"),
                    F.sum(F.when(rate < max_copies, F.col("words") * rate).otherwise(0.0)).alias("slope"))
                .withColumnRenamed("source", "of"))
        gap = F.coalesce(F.col("given"), F.lit(0.0)) - F.col("target")
        done = F.abs(gap) <= tolerance * F.col("target")
        newton = F.when(F.col("slope") > 0, -gap / F.col("slope")).otherwise(-F.signum(gap) / 2)
        state = space.save(f"step{step}", state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target",
            (F.col("multiplier") + F.when(done, 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), newton)))).alias("multiplier"),
            done.alias("done")))
        space.drop(f"step{step - 1}")
        if state.where(~F.col("done")).isEmpty():
            break
    space.drop("cells")
    return state.drop("done")


def _round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, largest documents first, so that the words taken follow the words due."""
    group = group.sort_values(["size", "id"], ascending=[False, True], kind="stable")
    copies, behind = np.zeros(len(group), dtype=np.int64), 0.0
    for at, (size, rate, most) in enumerate(zip(group["size"], group["rate"], group["most"])):
        behind += size * rate
        copies[at] = min(most, max(0, round(behind / size))) if size else min(most, round(rate))
        behind -= size * copies[at]
    return group[["id", "source", "size", "source_size", "target", "rate"]].assign(copies=copies)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", base_rate: Column | None = None) -> DataFrame:
    """Copies of each document in a mix that gives each source its share of words.

    Returns one row per input row: the id, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``rate`` and ``copies`` (0 to ``max_copies``). ``base_rate`` is a positive preference per document,
    such as a quality score; without one all documents of a source have the same rate.

    Rows without a source form one source, the last. A null text has no words; it gets copies by its
    rate. Repeated rows are documents of their own. A source without words has the target 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"),
                       (F.lit(1.0) if base_rate is None else base_rate.cast("double")).alias("base_rate"))
    rows = Workspace(docs.sparkSession, "sizes").save("sizes", rows)
    cells = rows.groupBy("source", "base_rate").agg(F.sum("size").alias("words"))
    counts = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    multipliers = solve_multipliers(cells, source_targets(counts.drop("n_rows"), weights, max_copies), max_copies)
    multipliers = (multipliers.join(counts.select(F.col("source").alias("of"), "n_rows"), F.col("of").eqNullSafe(F.col("source")))
                   .drop("of").withColumnRenamed("source", "of"))
    rated = rows.join(multipliers, F.col("of").eqNullSafe(F.col("source"))).select(
        "id", "source", "size", "source_size", "target", F.lit(max_copies).alias("most"),
        F.least(F.lit(float(max_copies)), F.col("base_rate") * F.exp("multiplier")).alias("rate"),
        F.pmod(F.xxhash64("id"), F.ceil(F.col("n_rows") / GROUP_ROWS)).alias("group"))
    id_type, source_type = (rows.schema[c].dataType.simpleString() for c in ("id", "source"))
    return (rated.groupBy("source", "group").applyInPandas(
        _round_copies, f"id {id_type}, source {source_type}, size long, source_size long, target double, rate double, copies long")
        .withColumnRenamed("id", id_col))
