"""Versioned cell store: golden cases and a brute-force edit-log replay."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salesflow.operators import cells
from tests.fixtures import STORE, cells_frame, edits_frame

SCAN_COLS = "scan_id bigint, tbl string, kind string, start_key string, stop_key string, " \
            "family string, qualifiers array<string>"


def scan(spark, kind, start, stop=None, family=None, quals=None):
    reqs = spark.createDataFrame([(1, "person_info", kind, start, stop, family, quals)], SCAN_COLS)
    current = cells.current_cells(cells_frame(spark, STORE))
    return cells.scan(current, reqs, ["get", "prefix", "columns", "range"]).collect()


def test_get_row(spark):
    rows = scan(spark, "get", "rk_001")
    assert len(rows) == 3 and {r.value for r in rows if r.qualifier == "name"} == {"n12"}


def test_prefix_is_literal(spark):
    assert len(scan(spark, "prefix", "rk_00")) == 5
    assert scan(spark, "prefix", "rk%") == []
    assert len(scan(spark, "prefix", "")) == 6


def test_prefix_columns(spark):
    assert len(scan(spark, "columns", "rk_00", family="base_info", quals=["name"])) == 2
    assert len(scan(spark, "columns", "rk_00", family="base_info", quals=[])) == 5


def test_range_is_half_open(spark):
    rows = scan(spark, "range", "rk_001", "rk_007")
    assert len(rows) == 4 and "rk_007" not in {r.row_key for r in rows}
    assert scan(spark, "range", "rk_007", "rk_007") == []
    assert scan(spark, "range", "rk_010", "rk_001") == []
    assert len(scan(spark, "range", "", "")) == 6


def test_retain_versions(spark):
    kept = cells.retain_versions(cells_frame(spark, STORE), 10)
    names = sorted(r.version for r in kept.where(F.col("qualifier") == "name")
                   .where(F.col("row_key") == "rk_001").collect())
    assert kept.count() == 15 and names == list(range(3, 13))


def test_upsert_and_delete(spark):
    store = cells_frame(spark, STORE)
    edits = edits_frame(spark, [
        (1, "person_info", "rk_002", "base_info", "put", ["age"], ["42"], 2),
        (2, "person_info", "rk_003", "base_info", "put_map", ["name", "age"], ["c", "7"], 5),
        (3, "person_info", "rk_001", "base_info", "delete", ["name"], None, None),
        (4, "person_info", "rk_004", "nofamily", "put", ["x"], ["y"], 1),
    ])
    up = cells.current_cells(cells.upsert(store, edits))
    assert {r.value for r in up.where("row_key = 'rk_002'").collect()} == {"42"}
    assert cells.current_cells(cells.upsert_map(store, edits)).count() == 8
    assert cells.delete(store, edits).count() == 5


def test_delete_whole_row_in_every_family(spark):
    store = cells_frame(spark, STORE)
    edits = edits_frame(spark, [(1, "person_info", "rk_001", "base_info", "delete", [], None, None)])
    assert cells.delete(store, edits).count() == 3


def simulate(store_rows, edit_rows, n=10):
    """Apply edits one by one in edit-id order to a dict store (test oracle)."""
    store = {}
    for tbl, rk, fam, q, ver, val in store_rows:
        store[(tbl, rk, fam, q, ver)] = val
    for eid, tbl, rk, fam, op, quals, vals, ver in sorted(edit_rows):
        if op in ("put", "put_map"):
            if fam not in cells.TABLE_FAMILIES.get(tbl, []):
                continue
            pairs = [(quals[0], vals[0])] if op == "put" else list(zip(quals, vals))
            for q, v in pairs:
                store[(tbl, rk, fam, q, ver)] = v
        else:
            for key in list(store):
                if key[0] == tbl and key[1] == rk and (not quals or (key[2] == fam and key[3] in quals)):
                    del store[key]
    by_cell = {}
    for (tbl, rk, fam, q, ver), val in store.items():
        by_cell.setdefault((tbl, rk, fam, q), []).append((ver, val))
    out = []
    for (tbl, rk, fam, q), vs in by_cell.items():
        for ver, val in sorted(vs, reverse=True)[:n]:
            out.append((tbl, rk, fam, q, ver, val))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_edits_matches_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    rows = ["r1", "r2", "r3"]
    quals = ["a", "b", "c"]
    store = [("person_info", rnd.choice(rows), rnd.choice(["base_info", "extra"]),
              rnd.choice(quals), v, f"s{v}") for v in range(1, 40)]
    store = list({r[:5]: r for r in store}.values())
    edits = []
    for eid in range(1, 60):
        op = rnd.choice(["put", "put", "put_map", "delete"])
        fam = rnd.choice(["base_info", "extra", "cf"])
        if op == "delete":
            qs = rnd.sample(quals, rnd.randint(0, 2))
            edits.append((eid, "person_info", rnd.choice(rows), fam, op, qs, None, None))
        else:
            qs = rnd.sample(quals, 1 if op == "put" else rnd.randint(1, 3))
            edits.append((eid, "person_info", rnd.choice(rows), fam, op, qs,
                          [f"e{eid}{q}" for q in qs], rnd.randint(1, 45)))
    got = cells.apply_edits(cells_frame(spark, store), edits_frame(spark, edits), 3)
    assert sorted(tuple(r) for r in got.collect()) == simulate(store, edits, 3)


def test_ranges_equal_plain_comparison(spark):
    """Every pair of bounds over short made-up keys, some of them prefixes of others."""
    keys = ["a", "ab", "aba", "abb", "b", "ba", "bé", "c", ""]
    store = spark.createDataFrame([("state", k, "cf", "q", v, k) for k in keys for v in (1, 2)],
                                  "tbl string, row_key string, family string, qualifier string, "
                                  "version long, value string")
    bounds = [(lo, hi) for lo in [*keys, "aa", "bz"] for hi in [*keys, "aa", "abc", None]]
    reqs = spark.createDataFrame(
        [(i, "state", "range", lo, hi, None, None) for i, (lo, hi) in enumerate(bounds)],
        "scan_id long, tbl string, kind string, start_key string, stop_key string, "
        "family string, qualifiers array<string>")
    found = sorted((r.scan_id, r.row_key, r.version) for r in cells.scan(store, reqs, ["range"]).collect())
    assert found == sorted((i, k, 2) for i, (lo, hi) in enumerate(bounds) for k in keys
                           if k >= lo and (not hi or k < hi))


def joins_before_shuffling(spark, kind):
    """True if nothing is shuffled once requests and cells are joined; made-up requests."""
    reqs = spark.createDataFrame([(1, "person_info", kind, "rk_001", "rk_007", "base_info", ["name"])], SCAN_COLS)
    plan = cells.scan(cells_frame(spark, STORE), reqs, [kind])._jdf.queryExecution().executedPlan().toString()
    return plan.index("Join") < plan.index("Exchange")


def test_named_columns_are_not_shuffled_once_a_request(spark):
    assert joins_before_shuffling(spark, "columns")


def test_prefix_answers_are_not_shuffled_once_a_request(spark):
    assert joins_before_shuffling(spark, "prefix")


def test_mixed_requests_meet_only_current_cells(spark):
    """No join sees a version of a cell that is not its newest; made-up requests."""
    kinds = ["get", "prefix", "columns", "range"]
    reqs = spark.createDataFrame([(i, "person_info", k, "rk_001", "rk_007", None, None)
                                  for i, k in enumerate(kinds)], SCAN_COLS)
    found = cells.scan(cells_frame(spark, STORE), reqs, kinds)
    assert sorted((r.scan_id, r.version) for r in found.where("qualifier = 'name'").collect()) == [
        (0, 12), (1, 12), (2, 12), (3, 12)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_range_answers_are_not_shuffled_once_a_request(spark):
    assert joins_before_shuffling(spark, "range")


def test_get_answers_are_not_shuffled_once_a_request(spark):
    assert joins_before_shuffling(spark, "get")
