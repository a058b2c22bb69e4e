"""Fixed-schema access to the raw tables stored as Parquet.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
part files).  Passing the schema avoids inference and keeps batch reads and
streams of one table identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table with its fixed schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source watches folders; a single file is watched through a glob
    that matches only itself.
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table with its fixed schema."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, table_path(root, name)))
