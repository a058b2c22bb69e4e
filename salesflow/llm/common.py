"""Helpers that the corpus operators share: table access, run tables, words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import new_run_dir
from salesflow.sources.tables import table_path

# Bytes that end an alphanumeric word; A-Z become a-z, bytes from 0x80 stay.
_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256))


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table below ``root``, with the schema its files carry."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder on shared storage and read it back.

    Cuts the lineage: an executor lost later costs a re-read, not a recompute.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space (space, tab to carriage return)."""
    return text.split() if text else []


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        start = total = 0
        for i, size in enumerate(sizes.to_pylist()):
            if i > start and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)


def alnum_text(text: Column) -> Column:
    """Words as ``alnum_words`` has them, in a string with one space between."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")),
                              r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.trim(F.lower(spaced))


def running_starts(totals: DataFrame, part: str, size: str, start: str) -> DataFrame:
    """Where each partition begins in the whole: sums of the sizes before it.

    ``totals`` has one small row per partition of a job, so a single task can
    add them up and every executor can hold them.
    """
    return F.broadcast(totals.selectExpr(
        part, f"sum({size}) over (order by {part}) - {size} as {start}"))
