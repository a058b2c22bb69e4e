"""Order-line parsing on awkward lines built in memory."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesflow.operators.deliveries import parse_lines
from salesflow.schemas import ORDER_MSGS

# Made-up order lines covering line noise and dirty amounts.
LINES = [
    ("1\t10.10\t2016-10-08\t1\r\n", ("1", Decimal("10.10"), "2016-10-08", "1")),
    ("2\t1\n0.10\t2016-10-08\t1", ("2", Decimal("10.10"), "2016-10-08", "1")),
    ("\t3\t\t5.2\t2016-10-08\t1", ("3", Decimal("5.20"), "2016-10-08", "1")),
    ("4\t6.0\t2016-10-08\t1\tx", ("4", Decimal("6.00"), "2016-10-08", "1")),
    ("5\t 8.1 \t2016-10-08\t01", ("5", Decimal("8.10"), "2016-10-08", "01")),
    ("6\t-1e1\t2016-10-08 09:30:00\t1", ("6", Decimal("-10.00"), "2016-10-08 09:30:00", "1")),
    ("7\t1.005\t2016-10-08\t1", ("7", Decimal("1.01"), "2016-10-08", "1")),
    ("8\t-1.005\t2016-10-08\t1", ("8", Decimal("-1.01"), "2016-10-08", "1")),
    ("9\t1.2e2\t2016/10/08\t 1", ("9", Decimal("120.00"), "2016/10/08", " 1")),
]
REJECTS = [
    ("8\t\t2016-10-08\t1", "too_few_fields"),
    ("9\tabc\t2016-10-08\t1", "bad_amount"),
    ("10\tNaN\t2016-10-08\t1", "bad_amount"),
    ("11\t5.2d\t2016-10-08\t1", "bad_amount"),
    ("12\t1e16\t2016-10-08\t1", "bad_amount"),
    ("13\t12,50\t2016-10-08\t1", "bad_amount"),
    ("14\t１２.5\t2016-10-08\t1", "bad_amount"),
    ("15\tInfinity\t2016-10-08\t1", "bad_amount"),
    ("", "too_few_fields"),
    ("   ", "too_few_fields"),
    (None, "null_value"),
]


def frame(spark, values):
    rows = [(1, 1, 0, i, None, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ORDER_MSGS)


def test_accepted_lines(spark):
    df = parse_lines(frame(spark, [v for v, _ in LINES])).orderBy("kafka_offset")
    got = [(r.order_id, r.order_amt, r.create_date, r.province_id, r.reason) for r in df.collect()]
    assert got == [exp + (None,) for _, exp in LINES]


def test_rejected_lines_have_reasons(spark):
    df = parse_lines(frame(spark, [v for v, _ in REJECTS])).orderBy("kafka_offset")
    assert [r.reason for r in df.collect()] == [why for _, why in REJECTS]


def test_double_amounts_accept_jvm_literals(spark):
    values = ["1\tNaN\tD\t1", "2\t5.2d\tD\t1", "3\t1e16\tD\t1", "4\t-Infinity\tD\t1",
              "5\t1e400\tD\t1", "6\tabc\tD\t1", "7\t12,50\tD\t1", "8\t+2.5F\tD\t1"]
    df = parse_lines(frame(spark, values), amount="double").orderBy("kafka_offset")
    amts = [r.order_amt for r in df.collect()]
    assert amts[0] != amts[0]
    assert amts[1:5] == [5.2, 1e16, float("-inf"), float("inf")]
    assert amts[5] is None and amts[6] is None
    assert amts[7] == 2.5


def test_export_round_trip(spark):
    """Re-encoding accepted orders and parsing them again gives the same fields."""
    parsed = parse_lines(frame(spark, [v for v, _ in LINES])).where(F.col("reason").isNull())
    value = F.concat_ws("\t", "order_id", F.col("order_amt").cast("string"),
                        "create_date", "province_id")
    again = parse_lines(parsed.select(*[c for c in ORDER_MSGS.fieldNames() if c != "value"],
                                      value.alias("value")))
    cols = ["kafka_offset", "order_id", "order_amt", "create_date", "province_id"]
    assert sorted(again.select(*cols).collect()) == sorted(parsed.select(*cols).collect())
