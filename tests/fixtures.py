"""Small hand-built inputs shared by the tests (all rows are made up)."""

from __future__ import annotations

from decimal import Decimal

from salesflow.schemas import CELL_EDITS, LOOKUP_REQUESTS, ORDER_MSGS, WIDE_CELLS

# Order stream: (batch, order_id, amount text, day, province), in arrival order.
ORDERS = [
    (0, "1", "10.10", "2016-10-08", "1"),
    (0, "2", "20.10", "2016-10-08", "2"),
    (0, "3", "5.2", "2016-10-08", "3"),
    (0, "4", "6.0", "2016-10-08", "1"),
    (1, "5", "8.1", "2016-10-08", "4"),
    (1, "6", "20.10", "2016-10-08", "2"),
    (1, "7", "6.0", "2016-10-08", "5"),
    (1, "8", "6.0", "2016-10-08", "6"),
    (2, "9", "10.10", "2016-10-09", "1"),
    (2, "10", "20.10", "2016-10-08", "7"),
    (2, "10", "20.10", "2016-10-08", "7"),
    (2, "11", "5.2", "2016-09-30", "1"),
]

TOTALS = {
    ("2016-09-30", "1"): (Decimal("5.20"), 1),
    ("2016-10-08", "1"): (Decimal("16.10"), 2),
    ("2016-10-08", "2"): (Decimal("40.20"), 2),
    ("2016-10-08", "3"): (Decimal("5.20"), 1),
    ("2016-10-08", "4"): (Decimal("8.10"), 1),
    ("2016-10-08", "5"): (Decimal("6.00"), 1),
    ("2016-10-08", "6"): (Decimal("6.00"), 1),
    ("2016-10-08", "7"): (Decimal("40.20"), 2),
    ("2016-10-09", "1"): (Decimal("10.10"), 1),
}


def order_rows(orders=ORDERS, attempt=1, offset0=0):
    import datetime as dt
    base = dt.datetime(2016, 10, 8)
    rows = []
    for i, (batch, oid, amt, day, prov) in enumerate(orders):
        rows.append((batch, attempt, 0, offset0 + i, base + dt.timedelta(minutes=i + 100 * attempt),
                     "k-orders", "\t".join([oid, amt, day, prov])))
    return rows


def order_msgs(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else order_rows(), ORDER_MSGS)


def requests_frame(spark, args_by_id, func="getOrderAmt"):
    import datetime as dt
    rows = [(rid, func, args, dt.datetime(2016, 10, 9), "test") for rid, args in args_by_id]
    return spark.createDataFrame(rows, LOOKUP_REQUESTS)


def cells_frame(spark, rows):
    return spark.createDataFrame(rows, WIDE_CELLS)


def edits_frame(spark, rows):
    import datetime as dt
    full = [(eid, dt.datetime(2026, 3, 1), tbl, rk, fam, op, quals, vals, ver)
            for eid, tbl, rk, fam, op, quals, vals, ver in rows]
    return spark.createDataFrame(full, CELL_EDITS)


# Versioned cells: 17 rows making 6 current cells.
STORE = ([("person_info", "rk_001", "base_info", "name", v, f"n{v}") for v in range(1, 13)]
         + [("person_info", "rk_001", "base_info", "age", 1, "30"),
            ("person_info", "rk_001", "extra", "note", 1, "x"),
            ("person_info", "rk_002", "base_info", "age", 1, "41"),
            ("person_info", "rk_007", "base_info", "name", 1, "g"),
            ("person_info", "rk_010", "base_info", "name", 1, "j")])
