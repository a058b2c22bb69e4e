"""Epoch-stamped Parquet folders: ``{base}/{name}/epoch=N``.

Old epochs can be merged into one folder ``merged=N`` that holds the rows of all epochs up
to ``N``. Nothing is deleted: readers take the newest merged folder that fits and the
epochs after it, so a merge takes effect at the moment it is complete.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EPOCH, MERGED = "epoch", "merged"
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def epoch_path(base: str, name: str, epoch: int) -> str:
    return f"{base}/{name}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, base: str, name: str, epoch: int, *layout: str) -> None:
    """Write (or rewrite, on a re-run) the output of one epoch, in folders by ``layout``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*layout).parquet(epoch_path(base, name, epoch))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]


def complete_epochs(spark: SparkSession, base: str, name: str, kind: str = EPOCH) -> list[int]:
    """Epochs of ``name`` whose write finished (``_SUCCESS`` present), sorted."""
    return sorted(int(label.split("=", 1)[1]) for label in subfolders(spark, f"{base}/{name}")
                  if label.startswith(f"{kind}=")
                  and path_exists(spark, f"{base}/{name}/{label}/_SUCCESS"))


@contextmanager
def joint_listing(spark: SparkSession):
    """List many folders with one task a core; a task for each folder costs far more."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def next_epoch(spark: SparkSession, base: str, name: str) -> int:
    """A number above those of all epochs, unfinished ones included."""
    labels = [x for x in subfolders(spark, f"{base}/{name}") if x.startswith(f"{EPOCH}=")]
    return max((int(x.split("=", 1)[1]) for x in labels), default=-1) + 1


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def read_epochs(spark: SparkSession, base: str, name: str, schema: T.StructType,
                before: int | None = None, only: list[int] | None = None) -> DataFrame:
    """Rows of the complete epochs (all, those ``< before`` or those ``only``).

    The result carries an ``epoch`` column; with no epoch it is empty.
    """
    epochs = [e for e in complete_epochs(spark, base, name) if before is None or e < before]
    full = with_epoch(schema)
    parts = []
    if only is not None:
        epochs = [e for e in epochs if e in set(only)]
    elif merged := [m for m in complete_epochs(spark, base, name, MERGED)
                    if before is None or m < before]:
        epochs = [e for e in epochs if e > merged[-1]]
        parts.append(spark.read.schema(full).parquet(f"{base}/{name}/{MERGED}={merged[-1]}"))
    if epochs:
        paths = [epoch_path(base, name, e) for e in epochs]
        with joint_listing(spark):
            parts.append(spark.read.schema(full).option("basePath", f"{base}/{name}").parquet(*paths))
    if not parts:
        return spark.createDataFrame([], full).where("false")  # lets the planner prune it
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_epochs(spark: SparkSession, base: str, name: str, schema: T.StructType, upto: int) -> None:
    """Write all epochs up to ``upto`` as one folder, which readers use from then on."""
    if upto not in complete_epochs(spark, base, name, MERGED):
        read_epochs(spark, base, name, schema, before=upto + 1).select(
            *with_epoch(schema).fieldNames()).write.mode("overwrite").parquet(
            f"{base}/{name}/{MERGED}={upto}")


def latest_epoch(spark: SparkSession, base: str, name: str,
                 before: int | None = None) -> int | None:
    epochs = complete_epochs(spark, base, name)
    if before is not None:
        epochs = [e for e in epochs if e < before]
    return epochs[-1] if epochs else None
