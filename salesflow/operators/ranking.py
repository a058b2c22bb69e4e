"""Top-N rankings.

``row_number() <= n`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so at most ``n`` rows per group and
map task cross the network, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int = 5,
          rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def top_keys_per_request(answers: DataFrame, metric: str, n: int = 5) -> DataFrame:
    """Per request the ``n`` keys with the largest metric.

    Order: metric descending with nulls last, then day, qualifier and position
    ascending (binary string order equals code point order).
    """
    order = [F.col(metric).desc_nulls_last(), F.col("create_date").asc(),
             F.col("qualifier").asc(), F.col("pos").asc()]
    ranked = top_n(answers, ["request_id"], order, n)
    return ranked.select("request_id", "rank", "pos", "create_date", "qualifier", metric)


def top_provinces_per_day(totals: DataFrame, metric: str, n: int = 5) -> DataFrame:
    order = [F.col(metric).desc(), F.col("province_id").asc()]
    ranked = top_n(totals, ["create_date"], order, n)
    return ranked.select("create_date", "rank", "province_id", metric)
