"""State-cell layouts and decoding on small hand-built rows (all made up)."""

from __future__ import annotations

from decimal import Decimal

from salesflow.operators import cells
from tests.fixtures import cells_frame

TOTALS = "create_date string, province_id string, sum_amt decimal(28,2), order_num bigint"


def test_totals_to_state_and_area_cells(spark):
    totals = spark.createDataFrame(
        [("2016-10-08", "07", Decimal("-10.50"), 3), ("2016-10-09", "1", Decimal("0.00"), 1)],
        TOTALS)
    state = {(r.row_key, r.qualifier): r.value
             for r in cells.totals_to_state_cells(totals, 5).collect()}
    assert state == {("2016-10-08", "amt_07"): "-10.50", ("2016-10-08", "num_07"): "3",
                     ("2016-10-09", "amt_1"): "0.00", ("2016-10-09", "num_1"): "1"}
    area = {r.row_key: (r.qualifier, r.value, r.version)
            for r in cells.totals_to_area_order_cells(totals, 5).collect()}
    assert area == {"2016-10-08_07": ("order_amt", "-10.50", 5),
                    "2016-10-09_1": ("order_amt", "0.00", 5)}


def test_decode_state_cells(spark):
    rows = [
        ("state", "2016-10-08", "cf", "amt_1", 1, '{"txid":7,"val":1.005}'),
        ("state", "2016-10-08", "cf", "amt_1", 2, '{"txid":9,"val":-2.5}'),
        ("state", "2016-10-08", "cf", "num_12", 1, "not json"),
        ("state", "2016-10-08", "cf", "amt_", 1, '{"txid":1,"val":1}'),
        ("state", "2016-10-08", "cf", "other", 1, '{"txid":1,"val":1}'),
        ("area_order", "2016-10-08_1", "cf", "order_amt", 1, "3.00"),
    ]
    decoded = {(r.metric, r.province_id): (r.version, r.txid, r.val)
               for r in cells.decode_state_cells(cells.current_cells(cells_frame(spark, rows)))
               .collect()}
    assert decoded == {("amt", "1"): (2, 9, Decimal("-2.50")),
                       ("num", "12"): (1, None, None)}


def test_merged_cells_keep_ten_versions(spark):
    store = cells_frame(spark, [
        ("state", "2016-10-08", "cf", "amt_1", v, str(v)) for v in range(1, 13)] + [
        ("person_info", "rk_001", "base_info", "name", 1, "n")])
    new = cells_frame(spark, [("state", "2016-10-08", "cf", "amt_1", 12, "new"),
                              ("state", "2016-10-09", "cf", "amt_1", 99, "x")])
    merged = cells.merge_cells(store, new, 10)
    state = merged.where("tbl = 'state' AND row_key = '2016-10-08'").collect()
    assert len(state) == 10 and {r.value for r in state if r.version == 12} == {"new"}
    assert merged.where("tbl = 'person_info'").count() == 1
