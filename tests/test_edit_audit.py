"""The edit audit against a replay that applies one edit after the other, on made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from salesflow.operators import cells, edit_audit
from salesflow.schemas import CELL_EDITS, WIDE_CELLS

FAMILIES = {("state", "cf"), ("person_info", "base_info"), ("person_info", "extra")}


def made_up(seed: int, n: int) -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(seed)
    tables = [("state", "cf"), ("person_info", "base_info"), ("person_info", "extra"), ("state", "extra")]
    stored = {(*pick.choice(tables[:3]), pick.choice("rs"), pick.choice("ab"), pick.randrange(3))
              for _ in range(20)}
    store = [(t, r, f, q, v, "old") for t, f, r, q, v in stored]
    log = []
    for i in range(n):
        op = pick.choice(["put", "put_map", "put_map", "delete", "move"] if i % 9 == 0 else
                         ["put", "put_map", "delete"])
        tbl, family = pick.choice(tables)
        names = [pick.choice(["a", "b", "c", None] if i % 7 == 0 else "abc")
                 for _ in range(pick.randrange(0 if op == "delete" else 1, 4))]
        vals = None if op == "delete" or i % 11 == 0 else [pick.choice(["x", "x", None]) for _ in names]
        version = None if op == "delete" or i % 13 == 0 else pick.randrange(3)
        log.append((i * 700, dt.datetime(2026, 3, 1), tbl, pick.choice("rs"), family, op, names, vals, version))
    return store, log


def replayed(store: list[tuple], log: list[tuple]) -> tuple[list[tuple], set]:
    """Status and counts of every edit, applied one at a time; the keys left in the store."""
    held, out = {r[:5] for r in store}, []
    for edit, _, tbl, row, family, op, names, vals, version in sorted(log):
        new = replaced = removed = 0
        bad = op not in ("put", "put_map", "delete") or op != "delete" and (
            (tbl, family) not in FAMILIES or vals is None or version is None)
        if op == "delete":
            gone = {k for k in held if k[:2] == (tbl, row)
                    and (not names or k[2] == family and k[3] in names)}
            removed, held = len(gone), held - gone
        elif not bad:
            pairs = list(zip(names, vals))[:1 if op == "put" else None]
            wrote = {(tbl, row, family, q, version) for q, v in pairs if q is not None and v is not None}
            new, replaced = len(wrote - held), len(wrote & held)
            held |= wrote
        status = "rejected" if bad else "applied" if new + replaced + removed else "no_effect"
        out.append((edit, status, new, replaced, removed))
    return out, held


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_equal_a_plain_replay(spark, seed):
    store, log = made_up(seed, 150)
    stored, edits = spark.createDataFrame(store, WIDE_CELLS), spark.createDataFrame(log, CELL_EDITS)
    expected, held = replayed(store, log)
    found = edit_audit.edit_log_audit(stored, edits)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert {tuple(r)[:5] for r in cells.apply_edits(stored, edits).collect()} == held


def test_deletes_of_absent_rows_and_an_empty_log(spark):
    row = (5, dt.datetime(2026, 3, 1), "state", "r", "cf", "delete", [], None, None)
    store = spark.createDataFrame([], WIDE_CELLS)
    edits = spark.createDataFrame([row], CELL_EDITS)
    assert [tuple(r) for r in edit_audit.edit_log_audit(store, edits).collect()] == [(5, "no_effect", 0, 0, 0)]
    assert edit_audit.edit_log_audit(store, edits.where("false")).isEmpty()
