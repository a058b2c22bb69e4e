"""The versioned cell store with one folder per table.

Writing a table makes a new version of it next to the old one. Readers follow the newest
complete version, so a table is replaced in one step, no reader sees half of it, and a
write that fails changes nothing. An empty table stays present.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.schemas import CELL_COLUMNS, WIDE_CELLS
from salesflow.streaming.epochs import latest_epoch, next_epoch, read_epochs, subfolders, write_epoch

_TABLE = T.StructType([f for f in WIDE_CELLS.fields if f.name != "tbl"])


def replace_table(cells: DataFrame, path: str, tbl: str) -> None:
    """Replace table ``tbl`` of the store at ``path`` by exactly the rows ``cells`` has of it."""
    name = quote(tbl, safe="")
    write_epoch(cells.where(F.col("tbl") == tbl).drop("tbl"), path, name,
                next_epoch(cells.sparkSession, path, name))


def reset_table(spark: SparkSession, path: str, tbl: str) -> None:
    """Drop table ``tbl`` and create it again empty."""
    replace_table(spark.createDataFrame([], WIDE_CELLS), path, tbl)


def write_store(cells: DataFrame, path: str) -> None:
    """Write every table of ``cells``; tables of the store that it lacks stay."""
    for row in cells.select("tbl").distinct().collect():
        replace_table(cells, path, row.tbl)


def table_names(spark: SparkSession, path: str) -> list[str]:
    """Tables that have a complete version, empty ones included."""
    return [unquote(name) for name in subfolders(spark, path)
            if latest_epoch(spark, path, name) is not None]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every table."""
    tables = [read_epochs(spark, path, name, _TABLE, only=[latest_epoch(spark, path, name)])
              .withColumn("tbl", F.lit(tbl)).select(*CELL_COLUMNS)
              for tbl in table_names(spark, path) for name in [quote(tbl, safe="")]]
    return reduce(DataFrame.union, tables, spark.createDataFrame([], WIDE_CELLS).where("false"))


def with_replaced(cells: DataFrame, path: str) -> DataFrame:
    """``cells`` with the tables of the store at ``path`` in place of its own."""
    spark = cells.sparkSession
    return cells.where(reduce(lambda a, b: a & b, (
        F.col("tbl") != tbl for tbl in table_names(spark, path)), F.lit(True))).union(
        read_store(spark, path))
