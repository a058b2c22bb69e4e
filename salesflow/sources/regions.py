"""The cell store in key order, cut into regions of similar size.

``{path}/cells/tbl=T/region=N`` holds all versions of the rows in one region, sorted by key;
``{path}/bounds`` has the lowest and highest row key of each. Readers look up the bounds
first and then open only the regions that can hold their keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.schemas import CELL_COLUMNS, WIDE_CELLS
from salesflow.session import new_run_dir

BOUNDS = "tbl string, region int, first_key string, last_key string, n_keys long, n_versions long"
_STORED = T.StructType([f for f in WIDE_CELLS.fields if f.name != "tbl"]
                       + [T.StructField("tbl", T.StringType()), T.StructField("region", T.IntegerType())])


def key_regions(cells: DataFrame, regions: int) -> DataFrame:
    """``tbl, row_key, n`` (its versions) and ``region``, by the share of versions before it.

    Keys are sorted over all partitions and counted from each one's start, so no task
    needs all keys of a table.
    """
    spark, path = cells.sparkSession, new_run_dir(cells.sparkSession, "region-keys")
    (cells.groupBy("tbl", "row_key").agg(F.count("*").alias("n"))
     .repartitionByRange("tbl", "row_key").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    keys = spark.read.schema("tbl string, row_key string, n long, part int").parquet(path)
    table = Window.partitionBy("tbl")
    parts = keys.groupBy("tbl", "part").agg(F.sum("n").alias("in_part")).select(
        "tbl", "part", F.sum("in_part").over(table).alias("whole"),
        (F.sum("in_part").over(table.orderBy("part")) - F.col("in_part")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("tbl", "part").orderBy("row_key")) - F.col("n")
    return keys.withColumn("inside", inside).join(parts, ["tbl", "part"]).select(
        "tbl", "row_key", "n",
        F.expr(f"cast({regions} * (before + inside) div whole as int)").alias("region"))


def write_regions(cells: DataFrame, path: str, regions: int = 16) -> None:
    """Write all versions to ``path``, a new folder, as at most ``regions`` regions a table.

    A row is never split between regions. A region may have many files, each with a run of
    its keys, so its size is no limit.
    """
    bounds = key_regions(cells, regions).groupBy("tbl", "region").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.count("*").alias("n_keys"), F.sum("n").alias("n_versions"))
    bounds.coalesce(1).write.parquet(f"{path}/bounds")
    starts = read_bounds(cells.sparkSession, path).groupBy("tbl").agg(
        F.array_sort(F.collect_list(F.struct("first_key", "region"))).alias("starts"))
    own = F.expr("element_at(filter(starts, s -> s.first_key <= row_key), -1).region")
    order = ["tbl", "region", "row_key", "family", "qualifier", "version"]
    (cells.join(starts, "tbl").select(*CELL_COLUMNS, own.alias("region"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("tbl", "region").parquet(f"{path}/cells"))


def read_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Key bounds and sizes of all regions."""
    return spark.read.schema(BOUNDS).parquet(f"{path}/bounds")


def read_range(spark: SparkSession, path: str, tbl: str, start: str = "", stop: str | None = None
               ) -> DataFrame:
    """All versions of the rows of ``tbl`` from key ``start`` up to ``stop``, not included."""
    near = (F.col("tbl") == tbl) & (F.col("last_key") >= start)
    keys = F.col("row_key") >= start
    if stop is not None:
        near, keys = near & (F.col("first_key") < stop), keys & (F.col("row_key") < stop)
    held = [row.region for row in read_bounds(spark, path).where(near).select("region").collect()]
    if not held:
        return spark.createDataFrame([], WIDE_CELLS)
    # Spark writes these characters of a partition value as their codes.
    folder = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", tbl)
    return spark.read.schema(_STORED).option("basePath", f"{path}/cells").parquet(
        *(f"{path}/cells/tbl={folder}/region={r}" for r in held)).where(keys).select(*CELL_COLUMNS)


def read_row(spark: SparkSession, path: str, tbl: str, row_key: str) -> DataFrame:
    """All versions of one row, from the one region that can hold it."""
    return read_range(spark, path, tbl, row_key, row_key + "\0")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version."""
    return spark.read.schema(_STORED).parquet(f"{path}/cells").select(*CELL_COLUMNS)
