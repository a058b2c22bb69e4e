"""Run folders that a later application finds again.

A run remembers the files it has read, with their size and time. As long as these are
unchanged, the next application goes on with the same run and reads only new files. If one
of them was rewritten, results built on it are stale, and a new run starts from nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.session import checkpoint_root
from salesflow.sources.tables import table_path
from salesflow.streaming.epochs import latest_epoch, read_epochs, write_epoch

FILES = T.StructType([T.StructField("run", T.LongType()), T.StructField("path", T.StringType()),
                      T.StructField("length", T.LongType()),
                      T.StructField("modificationTime", T.TimestampType())])


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and time of every data file of a table; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).drop("content"))


def run_folder(spark: SparkSession, kind: str, root: str, table: str) -> str:
    """The folder of the run of job ``kind`` over ``table`` below ``root``.

    Files that were removed since they were read don't matter.
    """
    path = table_path(root, table)
    home = f"{checkpoint_root(spark)}/{kind}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    entries = latest_epoch(spark, home, "files")
    known = read_epochs(spark, home, "files", FILES)
    run = known.agg(F.max("run")).first()[0] or 0
    now = files_of(spark, path)
    read = known.where(F.col("run") == run).select(
        "path", F.col("length").alias("old_length"), F.col("modificationTime").alias("old_time"))
    both = now.join(read, "path", "left")
    changed = (F.col("length") != F.col("old_length")) | (F.col("modificationTime") != F.col("old_time"))
    new = both.agg(F.count_if(changed).alias("changed"),
                   F.count_if(F.col("old_length").isNull()).alias("added")).first()
    run += bool(new.changed)
    if new.changed or new.added:
        add = both if new.changed else both.where("old_length is null")
        write_epoch(add.select(F.lit(run).alias("run"), "path", "length", "modificationTime"),
                    home, "files", 0 if entries is None else entries + 1)
    return f"{home}/run={run}"
