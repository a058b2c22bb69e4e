"""Fixed schemas of the raw tables and the frames the jobs produce.

Readers always pass these schemas so nothing is inferred, and streams and
batch reads of the same table agree on types.
"""

from pyspark.sql import types as T

ORDER_MSGS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("func", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("sent_ts", T.TimestampNTZType()),
    T.StructField("client", T.StringType()),
])

WIDE_CELLS = T.StructType([
    T.StructField("tbl", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

CELL_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edit_ts", T.TimestampNTZType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("qualifiers", T.ArrayType(T.StringType())),
    T.StructField("vals", T.ArrayType(T.StringType())),
    T.StructField("version", T.LongType()),
])

SCAN_REQUESTS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_key", T.StringType()),
    T.StructField("stop_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifiers", T.ArrayType(T.StringType())),
])

RAW_TABLES = {
    "order_msgs": ORDER_MSGS,
    "lookup_requests": LOOKUP_REQUESTS,
    "wide_cells": WIDE_CELLS,
    "cell_edits": CELL_EDITS,
    "scan_requests": SCAN_REQUESTS,
}

# Money: order amounts keep two decimals; sums get headroom for many orders.
AMOUNT = T.DecimalType(18, 2)
SUM_AMOUNT = T.DecimalType(28, 2)

DELIVERY_KEY = ["batch_id", "attempt", "kafka_partition", "kafka_offset"]
RECORD_KEY = ["kafka_partition", "kafka_offset"]
TOTALS_KEY = ["create_date", "province_id"]
CELL_KEY = ["tbl", "row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["version", "value"]

TOTALS = T.StructType([
    T.StructField("create_date", T.StringType()),
    T.StructField("province_id", T.StringType()),
    T.StructField("sum_amt", SUM_AMOUNT),
    T.StructField("order_num", T.LongType()),
])
