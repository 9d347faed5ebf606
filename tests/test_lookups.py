"""Lookup joins against a dirty static table, checked against brute force."""

from pyspark.sql import functions as F

from rivulet.operators.joins import (
    broadcast_if_small,
    lookup_join,
    measured_bytes,
    with_unmatched_lookup_rows,
)
from rivulet.operators.quality import headcount, lookup_conflicts, orphaned_rows
from rivulet.operators.transforms import derive_employees
from tests.helpers import rows, ticks


def dirty_table(spark):
    # Made-up lookup rows: a repeated id, a zero-padded id, a non-number and a null id.
    return spark.createDataFrame(
        [("1", "dept1"), ("1", "dept1-old"), ("02", "dept2"), ("x", "bad"), (None, "none"),
         (" 3 ", "dept3"), ("44", "far")],
        "id STRING, name STRING",
    )


def employees(spark):
    rows_ = [(v, v) for v in range(100)] + [(15, 15)]  # one repeated tick
    return derive_employees(ticks(spark, rows_))


def brute(emps, table, how):
    def key(i):
        try:
            s = i.strip(" ")
            return int(s) if s.lstrip("+-").isdigit() else None
        except AttributeError:
            return None

    out = []
    matched_t = set()
    for e in emps:
        hits = [(j, t) for j, t in enumerate(table) if e[4] is not None and key(t[0]) == e[4]]
        for j, t in hits:
            matched_t.add(j)
            out.append(tuple(e) + tuple(t))
        if not hits and how in ("left", "full"):
            out.append(tuple(e) + (None, None))
    if how in ("right", "full"):
        for j, t in enumerate(table):
            if j not in matched_t:
                out.append((None,) * 5 + tuple(t))
    return sorted(out, key=repr)


def test_dirty_keys_match_as_numbers_and_never_fail(spark):
    emps, table = employees(spark), dirty_table(spark)
    inner = lookup_join(emps, table, how="inner")
    assert inner.count() == (9 + 1) * 2 + 9 + 9  # dept 1 twice (with the repeat), then 2 and 3
    assert rows(inner) == brute(emps.collect(), table.collect(), "inner")


def test_outer_forms_match_brute_force(spark):
    emps, table = employees(spark), dirty_table(spark)
    e, t = emps.collect(), table.collect()
    left = lookup_join(emps, table, how="left")
    assert rows(left) == brute(e, t, "left")
    right = with_unmatched_lookup_rows(lookup_join(emps, table, how="inner"), table)
    assert rows(right) == brute(e, t, "right")
    full = with_unmatched_lookup_rows(left, table)
    assert rows(full) == brute(e, t, "full")
    static_first = lookup_join(emps, table, how="right", table_first=True)
    assert static_first.columns[:2] == ["id", "name"]
    assert static_first.count() == left.count()


def test_broadcast_only_below_the_measured_bound(spark):
    table = dirty_table(spark)
    assert measured_bytes(table) > 0
    small = broadcast_if_small(table, 10_000)
    plan = employees(spark).join(small, F.col("departmentId") == F.col("id"))
    assert "Broadcast" in plan._jdf.queryExecution().executedPlan().toString()
    big = broadcast_if_small(table, 1)
    assert big is table


def test_quality_reports(spark):
    emps, table = employees(spark), dirty_table(spark)
    conflicts = rows(lookup_conflicts(table))
    assert conflicts == [(1, "repeated_id", 2, 2), (None, "unusable_id", 2, 2)]
    orphans = orphaned_rows(emps.union(emps.limit(0)), table)
    assert orphans.where("reason = 'unknown_department'").count() == emps.where(
        "departmentId NOT IN (1, 2, 3, 44)").count()
    heads = dict(rows(headcount(emps, table)))
    assert heads == {1: 9, 2: 9, 3: 9}  # the repeated tick counts once


def test_salted_shuffle_join_equals_broadcast_join(spark):
    emps, table = employees(spark), dirty_table(spark)
    for how in ("inner", "left"):
        salted = lookup_join(emps, table, how=how, max_broadcast_bytes=0, salts=5)
        # The join keys carry the salt (Spark may still broadcast a side it knows is tiny).
        assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
        assert rows(salted) == rows(lookup_join(emps, table, how=how))
    flipped = lookup_join(emps, table, how="right", table_first=True, max_broadcast_bytes=0, salts=3)
    assert rows(flipped) == rows(lookup_join(emps, table, how="right", table_first=True))
