"""Joins that link events to people, visits and lookups.

Facts join people and visits on their keys, in one shuffle. Adaptive execution splits the partition
of a patient or visit that holds a large share of the rows. Lookups that are bounded by the vocabulary (not by the feeds) are broadcast
after :func:`cdmforge.operators.sizing.broadcast_if_small` has checked their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def person_ids(person: DataFrame) -> DataFrame:
    """Distinct non-NULL ``person_id`` values (people may have several person rows)."""
    return person.select("person_id").where(F.col("person_id").isNotNull()).distinct()


def require_person(events: DataFrame, people: DataFrame,
                   key: str = "research_patient_key") -> DataFrame:
    """Keep events of known people; a semi join, so repeated person rows never multiply.

    Pass the rows of a person table as they are. Distinct ids would already lie where the join needs them, and
    adaptive execution splits a person with very many events only if the join itself deals out both sides."""
    ids = people.select(F.col("person_id").alias("_pid"))
    return events.join(ids, F.col(key) == F.col("_pid"), "left_semi")


def attach_visit(events: DataFrame, visits: DataFrame,
                 visit_cols: dict[str, str] | None = None,
                 visit_key: str = "visitsid_reference_key",
                 person_key: str = "research_patient_key") -> DataFrame:
    """Inner-join events to a visit of the *same* person and bring ``visit_cols``.

    ``visit_cols`` maps visit columns to output names. Because every visit belongs to a known
    person, this join also enforces the person requirement.
    """
    visit_cols = visit_cols or {}
    v = visits.select(
        F.col("visit_occurrence_id").alias("_vid"), F.col("person_id").alias("_vpid"),
        *[F.col(src).alias(dst) for src, dst in visit_cols.items()],
    )
    joined = events.join(v, (F.col(visit_key) == F.col("_vid")) & (F.col(person_key) == F.col("_vpid")))
    return joined.drop("_vid", "_vpid")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str, id_col: str = "person_id") -> DataFrame:
    """Drop rows whose key is listed; NULLs in the list never exclude everyone."""
    listed = ids.select(F.col(id_col).alias("_xid")).where(F.col("_xid").isNotNull())
    return df.join(listed, F.col(key) == F.col("_xid"), "left_anti")


def find_unmapped_values(values: DataFrame, col: str, known: DataFrame,
                         known_col: str) -> DataFrame:
    """Rows of ``values`` whose ``col`` matches no ``known_col`` ignoring case."""
    k = known.select(F.lower(F.col(known_col)).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return values.join(k, F.lower(F.col(col)) == F.col("_k"), "left_anti")
