"""The stored state table as the service reads it, and how it compares with the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.keys import AMOUNT_TAG, COUNT_TAG
from salesflow.operators.cells import current_cells, state_numbers
from salesflow.operators.ranking import top_n
from salesflow.operators.requests import request_keys, request_tokens
from salesflow.schemas import SUM_AMOUNT

CELL = ["create_date", "qualifier"]


def stored_values(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The current number of each state cell that ``keys`` name by day and column.

    The store is cut down to these cells before their newest versions are taken.
    """
    wanted = keys.select(F.col("create_date").alias("row_key"), "qualifier").distinct()
    cells = store.where("tbl = 'state' and family = 'cf'").join(
        wanted, ["row_key", "qualifier"], "left_semi")
    return current_cells(cells).select(
        F.col("row_key").alias("create_date"), "qualifier", state_numbers("value")[1].alias("val"))


def stored_answers(requests: DataFrame, store: DataFrame, ranked: str, n: int = 5) -> DataFrame:
    """Every requested key with its stored number; of ``ranked`` requests only the first ``n``.

    The column named in a key picks the cell, whatever the function asked for.
    """
    keys = request_keys(request_tokens(requests)).join(requests.select("request_id", "func"), "request_id")
    found = keys.join(stored_values(store, keys), CELL, "left")
    order = [F.col("val").desc_nulls_last(), *CELL, "pos"]
    first = top_n(found.where(F.col("func") == ranked), ["request_id"], order, n)
    rest = found.where(F.col("func") != ranked).withColumn("rank", F.lit(None).cast("int"))
    return first.unionByName(rest).select("request_id", "pos", "func", *CELL, "rank", "val")


def reconcile(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """State values that are missing, left over, unreadable or wrong, with what they should be.

    ``stored`` has the decoded state cells, ``totals`` the sales and orders per day and
    province. Both meet on the exact texts of day, metric and province.
    """
    expected = totals.select(
        "create_date", "province_id", F.explode(F.create_map(
            F.lit(AMOUNT_TAG), F.col("sum_amt"), F.lit(COUNT_TAG), F.col("order_num").cast(SUM_AMOUNT)))
        .alias("metric", "expected")).withColumn("ordered", F.lit(True))
    both = expected.join(
        stored.select("create_date", "metric", "province_id", F.col("val").alias("stored"),
                      F.lit(True).alias("there")), ["create_date", "metric", "province_id"], "full")
    status = (F.when(F.col("there").isNull(), "missing").when(F.col("stored").isNull(), "unreadable")
              .when(F.col("ordered").isNull(), "orphan")
              .when(F.col("stored") != F.col("expected"), "different"))
    return both.select("create_date", "metric", "province_id", "stored", "expected",
                       status.alias("status")).where("status is not null")
