"""A text corpus from raw documents to training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder with
the other tables. ``run`` writes each result to shared storage before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import line_spread, near_duplicates, packing, phrase_index, toxicity
from salesflow.llm.common import read_corpus, written
from salesflow.llm.queries import fitted_toxicity, vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows that the toxicity classifier does not reject; equal texts stay or go together."""
    model = fitted_toxicity(docs, spark, root)
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that other sites share; those with nothing else go."""
    cleaned = line_spread.remove_spread_lines(docs)
    changed = F.col("n_removed") > 0
    return (cleaned.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of each row, since ids can be missing or repeated."""
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")


def by_row(rows: DataFrame) -> DataFrame:
    """Row numbers in place of ids, and texts."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id.

    Repeated rows are copies of each other; rows without an id stay only if none of their
    group has one. Null and blank texts are in no group and all stay.
    """
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(by_row(rows)).select(
        F.col("doc_id").alias("_row"), "component_id")
    several = groups.where("_row != component_id").select("component_id").distinct()
    members = groups.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    extra = members.join(first, "component_id").where("_row != first").select("_row")
    return rows.join(extra, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows that do not hold benchmark passages, each judged by its own text."""
    rows = numbered(docs)
    found = phrase_index.contamination(by_row(rows), read_corpus(spark, root, "benchmark"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("_row")), "_row",
                     "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name}")
    return docs
