"""The store in key order: laws of its regions, and reads that open few files."""

from __future__ import annotations

import pytest

from salesflow.sources import regions
from salesflow.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of, sf_dir
from tests.fixtures import cells_frame


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("regions")) + "/store"
    regions.write_regions(read_table(spark, sf_dir("odd"), "wide_cells"), path)
    return path


def test_every_version_is_in_one_region_and_keys_do_not_overlap(spark, stored):
    raw = read_table(spark, sf_dir("odd"), "wide_cells")
    assert_same_rows(rows_of(regions.read_all(spark, stored)), rows_of(raw))
    bounds = sorted(tuple(r) for r in regions.read_bounds(spark, stored).collect())
    for one, two in zip(bounds, bounds[1:]):
        assert one[0] < two[0] or one[3].encode() < two[2].encode()
    assert sum(b[5] for b in bounds) == raw.count()


@pytest.mark.parametrize("key", ["rk_000000001", "2026-03-16", "", "ü"])
def test_a_get_opens_only_the_region_of_its_row(spark, stored, key):
    raw = read_table(spark, sf_dir("odd"), "wide_cells")
    for tbl in ("person_info", "state"):
        found = regions.read_row(spark, stored, tbl, key)
        assert_same_rows(rows_of(found), rows_of(raw.where((raw.tbl == tbl) & (raw.row_key == key))))
        assert len({f.rpartition("/")[0] for f in found.inputFiles()}) <= 1


def test_ranges_equal_a_filter_of_the_raw_store(spark, stored):
    raw = read_table(spark, sf_dir("odd"), "wide_cells").where("tbl = 'state'")
    for start, stop in [("2026-03-10", "2026-03-20"), ("", "2026-03-02"), ("2026-04", None), ("b", "a")]:
        expected = raw.where(raw.row_key >= start)
        expected = expected if stop is None else expected.where(raw.row_key < stop)
        assert_same_rows(rows_of(regions.read_range(spark, stored, "state", start, stop)), rows_of(expected))


def test_one_large_row_leaves_numbers_unused(spark, tmp_root):
    cells = cells_frame(spark, [("a/b=c", k, "cf", "q", v, "x") for k, n in [("a", 1), ("b", 8), ("c", 1)]
                                for v in range(n)])
    regions.write_regions(cells, f"{tmp_root}/s", 5)
    assert sorted(tuple(r) for r in regions.read_bounds(spark, f"{tmp_root}/s").collect()) == [
        ("a/b=c", 0, "a", "b", 2, 9), ("a/b=c", 4, "c", "c", 1, 1)]
    assert regions.read_row(spark, f"{tmp_root}/s", "a/b=c", "b").count() == 8
