"""Copies are found without sending every wide row through a shuffle."""

from collections import Counter

from cdmforge.operators.dedupe import dedupe_wide_rows, duplicate_rows, likely_in, split_repeated, stored_row_counts
from cdmforge.plans.quality import natural_key_collisions

from .test_plans import plan_of

ROWS = [(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (None, "x"), (None, "x"), (None, "x"),
        (1.0, "b"), (2.0, None), (None, None), (None, "")] + [(float(n), "own") for n in range(10, 60)]


def test_rows_without_copies_stay_and_copies_become_one(spark):
    df = spark.createDataFrame(ROWS, "x double, y string")
    single, repeated = split_repeated(df)
    assert repeated.count() >= 7 and single.count() + repeated.count() == len(ROWS)
    assert single.where("y = 'own'").count() >= 45
    assert Counter(map(str, dedupe_wide_rows(df).collect())) == Counter(map(str, df.distinct().collect()))
    assert sorted(r.n_copies for r in duplicate_rows(df).collect()) == [2, 2, 3]
    assert tuple(stored_row_counts(df).first()) == (len(ROWS), len(ROWS) - 4)
    assert tuple(stored_row_counts(df.limit(0)).first()) == (0, 0)


def test_only_shared_keys_are_compared_as_text(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("",), ("",), (None,), (None,)], "k string")
    found = natural_key_collisions({"lab": (df, "k")})
    assert {tuple(r) for r in found.collect()} == {("lab", "a", 2), ("lab", "", 2), ("lab", None, 2)}
    assert "_marks" in plan_of(found)


def test_rows_without_a_partner_are_left_out_without_a_shuffle(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id as string) text")
    found = likely_in(rows, "id", spark.range(0, 20_000, 100))
    kept = {r.id for r in found.collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 220
    assert found.columns == rows.columns
