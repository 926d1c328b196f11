"""Reports without a fixed SQL statement: estimates, previews and carried-forward lookups."""

from pathlib import Path

from cdmforge import jobs
from cdmforge.plans.reference_sql import DISTINCT_KEY_COUNTS_SQL, MEASUREMENT_SQL

from .compare import duck


def test_approx_counts_within_five_percent(spark, sf001):
    exact = {m: n for m, n in duck(sf001).sql(DISTINCT_KEY_COUNTS_SQL).fetchall()}
    est = {r.measure: r.n_estimate for r in jobs.approx_distinct_key_counts(spark, sf001).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)


def test_preview_is_the_first_rows_in_order(spark, sf001):
    order = jobs.PREVIEW_ORDER
    rows = jobs.preview_measurements(spark, sf001).collect()
    assert len(rows) == 20

    def key(r):
        return tuple((r[c] is not None, r[c]) for c in order)

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
    con = duck(sf001)
    all_keys = sorted(
        tuple((v is not None, v) for v in row)
        for row in con.sql(f"SELECT {', '.join(order)} FROM ({MEASUREMENT_SQL})").fetchall())
    assert keys == all_keys[:20]


def test_lookups_are_empty_if_neither_a_release_nor_the_load_has_them(spark, sf001, tmp_path):
    for path in Path(sf001).iterdir():
        if path.stem not in ("unit_code_map", "care_site"):
            (tmp_path / path.name).symlink_to(path)
    assert jobs.build_care_site(spark, str(tmp_path)).count() == 0
    units = jobs.build_unit_crosswalk(spark, str(tmp_path))
    assert units.count() == 0 and "run_timestamp" in units.columns


def test_create_release_tables_keeps_existing(spark, sf001):
    from cdmforge.plans.release import create_release_tables
    import tempfile
    root = tempfile.mkdtemp(prefix="create-")
    first = {r.table_name: r.action for r in create_release_tables(spark, root).collect()}
    again = {r.table_name: r.action for r in create_release_tables(spark, root).collect()}
    assert set(first.values()) == {"created"} and set(again.values()) == {"kept"}
    assert "person" in first and "measurement" in first
