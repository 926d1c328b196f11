"""Quality checks, audits and the purge of a release.

Every check is an aggregate that Spark computes with partial (map-side) aggregation; counts
over the big fact tables are pre-aggregated per key before any join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.config import COVID_COHORT_CONCEPTS
from cdmforge.functions import count_label, surrogate_id
from cdmforge.operators.dedupe import (
    duplicate_rows,
    row_and_distinct_counts,
    shared_values,
    split_repeated,
    stored_row_counts,
)
from cdmforge.operators.linking import person_ids

# (table, column, kind): kind "date" is future when after the cutoff date, "year" when after
# the cutoff year.
DATE_RULES = (
    ("procedure_occurrence", "procedure_date", "date"),
    ("visit_occurrence", "visit_start_date", "date"),
    ("measurement", "measurement_date", "date"),
    ("drug_exposure", "drug_exposure_start_date", "date"),
    ("person", "year_of_birth", "year"),
    ("condition_occurrence_domain_map", "condition_start_date", "date"),
    ("cvlab_ext", "order_date", "date"),
    ("death", "death_date", "date"),
)

# Rows the purge removes, as (table, column, what): "future" removes values after the cutoff
# (NULL kept), "future_or_null" also removes NULL, "null" removes only NULL.
PURGE_RULES = (
    ("procedure_occurrence", "procedure_date", "future_or_null"),
    ("measurement", "measurement_date", "future"),
    ("person", "year_of_birth", "future_year"),
    ("cvlab_ext", "order_date", "future"),
    ("death", "death_date", "null"),
)

FACT_TABLES = ("visit_occurrence", "condition_occurrence_domain_map", "observation",
               "procedure_occurrence", "drug_exposure", "measurement", "death")


def _future(col: str, kind: str, cutoff: _dt.date, year: int):
    if kind == "year":
        return F.col(col) > F.lit(year)
    return F.col(col) > F.lit(cutoff)


def audit_dates(tables: Mapping[str, DataFrame], cutoff: _dt.date, birth_year_cutoff: int,
                rules=DATE_RULES) -> DataFrame:
    """Per rule: rows whose value lies after the cutoff, and rows whose value is NULL.
    Each table is scanned once for all of its rules."""
    parts = []
    for table, column, kind in rules:
        df = tables[table]
        parts.append(df.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.count_if(_future(column, kind, cutoff, birth_year_cutoff)).cast("bigint")
            .alias("n_future"),
            F.count_if(F.col(column).isNull()).cast("bigint").alias("n_null"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_violations(df: DataFrame, rule) -> DataFrame:
    """The rows that break a rule (a boolean Column or SQL text); NULL counts as no break."""
    cond = F.expr(rule) if isinstance(rule, str) else rule
    return df.where(F.coalesce(cond, F.lit(False)))


def quality_scorecard(audit: DataFrame) -> DataFrame:
    """Two rows per audited column (``future`` and ``null``) with the count and a short label."""
    long = audit.unpivot(["table_name", "column_name"], ["n_future", "n_null"], "check", "n")
    long = long.withColumn("check", F.when(F.col("check") == "n_future", "future").otherwise("null"))
    return long.select("table_name", "column_name", "check", F.col("n").cast("bigint"),
                       count_label("n").alias("label"))


def keep_condition(column: str, what: str, cutoff: _dt.date, birth_year_cutoff: int):
    """Rows a purge rule keeps (never NULL, so ``where`` keeps exactly these)."""
    c = F.col(column)
    if what == "future":
        return F.coalesce(~(c > F.lit(cutoff)), F.lit(True))
    if what == "future_year":
        return F.coalesce(~(c > F.lit(birth_year_cutoff)), F.lit(True))
    if what == "future_or_null":
        return F.coalesce(c <= F.lit(cutoff), F.lit(False))
    if what == "null":
        return c.isNotNull()
    raise ValueError(f"unknown purge rule {what!r}")


def purge(tables: Mapping[str, DataFrame], cutoff: _dt.date, birth_year_cutoff: int,
          rules=PURGE_RULES) -> dict[str, DataFrame]:
    """The purged version of each given table that a rule names; other tables are not
    touched. Repeating the purge removes nothing more."""
    out = {}
    for table, column, what in rules:
        if table not in tables:
            continue
        src = out.get(table, tables[table])
        out[table] = src.where(keep_condition(column, what, cutoff, birth_year_cutoff))
    return out


def purge_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_before, rows_after)`` for each purged table."""
    parts = []
    for table, df_after in after.items():
        b = before[table].agg(F.count(F.lit(1)).alias("rows_before"))
        a = df_after.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(b.unionByName(a, allowMissingColumns=True).agg(
            F.lit(table).alias("table_name"),
            F.max("rows_before").cast("bigint").alias("rows_before"),
            F.max("rows_after").cast("bigint").alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(tables: Mapping[str, DataFrame], person: DataFrame,
                 names=FACT_TABLES) -> DataFrame:
    """Fact rows whose person is NULL or missing from ``person``. Rows are first counted per
    person, so only one row per person crosses the join."""
    ids = person_ids(person).select(F.col("person_id").alias("_pid"))
    parts = []
    for name in names:
        per_person = tables[name].groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_person.join(ids, F.col("person_id") == F.col("_pid"), "left_anti")
        parts.append(orphans.agg(F.lit(name).alias("table_name"),
                                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
                                 .alias("n_orphans")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: Mapping[str, DataFrame],
                     ignore: Mapping[str, tuple] | None = None) -> DataFrame:
    """``(table_name, n_rows, n_distinct)``; ``ignore`` lists columns left out of the distinct
    comparison per table (``run_timestamp`` is always left out)."""
    ignore = ignore or {}
    parts = []
    for name, df in tables.items():
        skip = set(ignore.get(name, ())) | {"run_timestamp"}
        cols = [c for c in df.columns if c not in skip]
        parts.append(row_and_distinct_counts(df, cols).select(F.lit(name).alias("table_name"),
                                                              "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Each feed's rows before and after removing exact copies."""
    return reduce(DataFrame.unionAll, [
        stored_row_counts(df).select(F.lit(feed).alias("feed"), "n_rows", "n_distinct",
                                     (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"))
        for feed, df in feeds.items()])


def key_health(df: DataFrame, key: str) -> DataFrame:
    """Total rows, rows with a key, distinct keys and rows without a key."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(key).cast("bigint").alias("n_non_null_ids"),
        F.count_distinct(key).cast("bigint").alias("n_distinct_ids"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("n_null_ids"),
    )


def duplicate_keys(df: DataFrame, key: str, count_col: str = "n_rows",
                   distinct_of: str | None = None, distinct_col: str | None = None) -> DataFrame:
    """Keys on more than one row, with their row count (and distinct values of another
    column)."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias(count_col)]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).cast("bigint").alias(distinct_col))
    return df.groupBy(key).agg(*aggs).where(F.col(count_col) > 1)


def distinct_key_counts(measures: Mapping[str, tuple[DataFrame, list[str]]],
                        approx_rsd: float | None = None) -> DataFrame:
    """Distinct tuples per measure, ignoring tuples with a NULL field.

    With ``approx_rsd`` the count is a HyperLogLog++ estimate with that relative standard
    deviation, which needs one small sketch per task instead of a shuffle of every key."""
    parts = []
    for name, (df, cols) in measures.items():
        present = df.select(*cols).where(~_any_null(cols))
        if approx_rsd is None:
            agg = F.count_distinct(*[F.col(c) for c in cols]).cast("bigint").alias("n")
        else:
            item = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
            agg = F.approx_count_distinct(item, approx_rsd).cast("double").alias("n_estimate")
        parts.append(present.agg(F.lit(name).alias("measure"), agg))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _any_null(cols):
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def cohort_size(measurement: DataFrame, concepts=COVID_COHORT_CONCEPTS) -> DataFrame:
    """Distinct people with a measurement in the concept set."""
    m = measurement.where(F.col("measurement_concept_id").isin(*concepts))
    return m.agg(F.count_distinct("person_id").cast("bigint").alias("n_people"))


def cohort_size_with_visit(measurement: DataFrame, visits: DataFrame,
                           concepts=COVID_COHORT_CONCEPTS) -> DataFrame:
    """Distinct people with a cohort measurement linked to a known visit (by visit id)."""
    m = measurement.where(F.col("measurement_concept_id").isin(*concepts))
    vids = visits.select(F.col("visit_occurrence_id").alias("_vid")).distinct()
    linked = m.join(vids, F.col("visit_occurrence_id") == F.col("_vid"), "left_semi")
    return linked.agg(F.count_distinct("person_id").cast("bigint").alias("n_people"))


def date_coverage(condition: DataFrame, procedure: DataFrame, drug: DataFrame) -> DataFrame:
    """Earliest and latest condition start, procedure and drug start dates, in one pass over
    the union of the three date columns."""
    dates = (condition.select(F.lit("c").alias("_t"), F.col("condition_start_date").alias("_d"))
             .unionByName(procedure.select(F.lit("p").alias("_t"),
                                           F.col("procedure_date").alias("_d")))
             .unionByName(drug.select(F.lit("d").alias("_t"),
                                      F.col("drug_exposure_start_date").alias("_d"))))

    def mm(tag, name):
        d = F.when(F.col("_t") == tag, F.col("_d"))
        return [F.min(d).alias(f"min_{name}"), F.max(d).alias(f"max_{name}")]

    return dates.agg(*mm("c", "condition_start_date"), *mm("p", "procedure_date"),
                     *mm("d", "drug_exposure_start_date"))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first): a top-k, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def natural_key_collisions(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Natural keys carried by two or more staged rows, per key kind. Texts of keys that one row has stay where they are."""
    parts = [shared_values(split_repeated(df.select(col))[1], col).select(F.lit(kind).alias("key_kind"),
                                           F.col(col).alias("natural_key"),
                                           F.col("n_rows").cast("bigint"))
             for kind, (df, col) in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surrogate_key_collisions(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surrogate ids shared by two or more distinct natural keys, per key kind."""
    parts = []
    for kind, (df, col) in keys.items():
        k = df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        parts.append(k.groupBy(surrogate_id("_k").alias("surrogate_id"))
                     .agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))
                     .where(F.col("n_keys") >= 2)
                     .select(F.lit(kind).alias("key_kind"), "surrogate_id", "n_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_feed_rows(df: DataFrame) -> DataFrame:
    """Whole rows that occur at least twice, with ``n_copies``."""
    return duplicate_rows(df, df.columns, "n_copies").withColumn(
        "n_copies", F.col("n_copies").cast("bigint"))


def unmapped_codes(feeds: Mapping[str, tuple[DataFrame, str, object, DataFrame]]) -> DataFrame:
    """Distinct raw codes without a crosswalk entry, with their staged row counts.

    ``feeds`` maps a feed name to ``(staged, raw_code_col, match_expr, mapped_codes)`` where
    ``match_expr`` is the value looked up in ``mapped_codes.src_code``. Rows are counted per
    code before the anti join, so the join sees one row per code."""
    parts = []
    for feed, (staged, code_col, match, mapped) in feeds.items():
        counts = (staged.where(F.col(code_col).isNotNull())
                  .groupBy(F.col(code_col).alias("code"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
        counts = counts.withColumn("_m", match(F.col("code")))
        known = mapped.select(F.col("src_code").alias("_s")).distinct()
        parts.append(counts.join(known, F.col("_m") == F.col("_s"), "left_anti")
                     .select(F.lit(feed).alias("feed"), "code", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_flags(labs: DataFrame, qualitative_map: DataFrame) -> DataFrame:
    """Abnormal flags (length >= 1, untrimmed) unknown to the map ignoring case, with counts."""
    counts = (labs.where(F.length("abnormalflag") >= 1).groupBy("abnormalflag")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    known = (qualitative_map.select(F.lower("qualitative_result").alias("_k"))
             .where(F.col("_k").isNotNull()).distinct())
    return counts.join(known, F.lower(F.col("abnormalflag")) == F.col("_k"), "left_anti")


def event_routing(feeds: Mapping[str, tuple[DataFrame, object, object, DataFrame]],
                  people: DataFrame, visits: DataFrame) -> DataFrame:
    """Where staged rows go: ``not_reportable``, ``no_person``, ``no_visit``, ``unmapped`` or
    one outcome per target domain of their code.

    ``feeds`` maps a feed to ``(staged, code_expr, reportable_expr, domains)`` where
    ``domains`` holds ``(src_code, target_domain_id)``. Rows are first counted per (patient,
    visit, code, reportable), so the joins see each combination once."""
    pids = person_ids(people).select(F.col("person_id").alias("_pid"))
    vkeys = (visits.select(F.col("visit_occurrence_id").alias("_vid"),
                           F.col("person_id").alias("_vpid")).distinct())
    parts = []
    for feed, (staged, code, reportable, domains) in feeds.items():
        g = (staged.select(F.col("research_patient_key").alias("_pk"),
                           F.col("visitsid_reference_key").alias("_vk"),
                           code.alias("_code"),
                           F.coalesce(reportable, F.lit(False)).alias("_ok"))
             # the outcome of these rows needs no join: they count as one group
             .withColumns({k: F.when(F.col("_ok") & F.col("_pk").isNotNull(), F.col(k))
                           for k in ("_pk", "_vk", "_code")})
             .groupBy("_pk", "_vk", "_code", "_ok").agg(F.count(F.lit(1)).alias("_n")))
        g = g.join(pids, F.col("_pk") == F.col("_pid"), "left")
        g = g.join(vkeys, (F.col("_vk") == F.col("_vid")) & (F.col("_pk") == F.col("_vpid")),
                   "left")
        d = domains.select(F.col("src_code").alias("_dcode"),
                           F.col("target_domain_id").alias("_domain")).distinct()
        g = g.join(d, F.col("_code") == F.col("_dcode"), "left")
        outcome = (F.when(~F.col("_ok"), "not_reportable")
                   .when(F.col("_pid").isNull(), "no_person")
                   .when(F.col("_vid").isNull(), "no_visit")
                   .when(F.col("_domain").isNull(), "unmapped")
                   .otherwise(F.col("_domain")))
        # a reportable row with several domains counts once per domain; others once
        g = g.withColumn("outcome", outcome)
        g = g.select("_pk", "_vk", "_code", "_ok", "_n", "outcome").distinct()
        parts.append(g.groupBy(F.lit(feed).alias("feed"), "outcome")
                     .agg(F.sum("_n").cast("bigint").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measurement_value_profile(measurement: DataFrame) -> DataFrame:
    """Per measurement concept: rows, people, rows with a number (and its range and mean) and
    rows with a mapped qualitative value (concept other than 0)."""
    v = F.col("value_as_number").cast("double")
    return measurement.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("person_id").cast("bigint").alias("n_people"),
        F.count("value_as_number").cast("bigint").alias("n_numeric"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.count_if(F.coalesce(F.col("value_as_concept_id") != 0, F.lit(False)))
        .cast("bigint").alias("n_qualitative"),
    )


def events_by_visit_type(visits: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per visit concept: visits, people and the fact rows of each table linked to those
    visits. Visit ids may repeat between people, so a visit is a person's visit id; rows of one
    visit count once. Facts are counted per visit first, so the join sees one row per visit."""
    out = visits.select("visit_occurrence_id", "person_id", "visit_concept_id").distinct()
    for name, df in facts.items():
        per_visit = (df.where(F.col("visit_occurrence_id").isNotNull())
                     .groupBy(F.col("visit_occurrence_id").alias(f"_v_{name}"),
                              F.col("person_id").alias(f"_p_{name}"))
                     .agg(F.count(F.lit(1)).alias(f"_n_{name}")))
        out = out.join(per_visit, (F.col("visit_occurrence_id") == F.col(f"_v_{name}"))
                       & (F.col("person_id") == F.col(f"_p_{name}")), "left")
    return out.groupBy("visit_concept_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_visits"),
        F.count_distinct("person_id").cast("bigint").alias("n_people"),
        *[F.coalesce(F.sum(f"_n_{name}"), F.lit(0)).cast("bigint").alias(f"n_{name}")
          for name in facts],
    )


def person_fact_summary(person: DataFrame, facts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per person: fact rows of each table and the first and last event dates.

    ``facts`` maps an output name to ``(table, date column)``. Rows of ``visits`` that share a visit id
    are one visit. Each table is aggregated per
    person on its own (partially, before the shuffle), the small per-person rows are unioned
    and summed, so no fact table is joined. People without facts get zero counts."""
    names = list(facts)
    parts = [person_ids(person).select(
        "person_id", *[F.lit(0).cast("bigint").alias(f"n_{n}") for n in names],
        F.lit(None).cast("date").alias("_first"), F.lit(None).cast("date").alias("_last"))]
    for name, (df, date_col) in facts.items():
        events = F.count_distinct("visit_occurrence_id") if name == "visits" else F.count(F.lit(1))
        counts = [(events if n == name else F.lit(0)).cast("bigint").alias(f"n_{n}")
                  for n in names]
        parts.append(df.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
            *counts, F.min(date_col).alias("_first"), F.max(date_col).alias("_last")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    ids = person_ids(person).select(F.col("person_id").alias("_pid"))
    summary = u.groupBy("person_id").agg(
        *[F.sum(f"n_{n}").cast("bigint").alias(f"n_{n}") for n in names],
        F.min("_first").alias("first_event_date"), F.max("_last").alias("last_event_date"))
    return summary.join(ids, F.col("person_id") == F.col("_pid"), "left_semi")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and distinct values, these estimated to about 1%.

    Each table is read once, whatever its number of columns."""
    profiles = []
    for name, df in tables.items():
        totals, entries = [F.count(F.lit(1)).alias("n_rows")], []
        for i, column in enumerate(df.columns):
            # Sketches skip empty text, so every value gets a character in front.
            value = F.concat(F.lit("="), F.col(column).cast("string"))
            totals += [F.count(column).alias(f"present{i}"),
                       F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(14))).alias(f"distinct{i}")]
            entries.append(F.struct(
                F.lit(column).alias("column_name"), F.col("n_rows"),
                (F.col("n_rows") - F.col(f"present{i}")).alias("n_null"),
                F.coalesce(f"distinct{i}", F.lit(0)).cast("double").alias("n_distinct")))
        profiles.append(df.agg(*totals).select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, profiles)
