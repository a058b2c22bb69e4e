"""Remove boilerplate: lines that are spread over several sites.

For every distinct line a HyperLogLog sketch of the sites that carry it is merged
over the corpus, so a line on every page of the web costs as little memory as a rare
one. The sketch settles all lines far from the threshold; lines near it get an exact
distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import written

MARGIN = 0.1  # six standard errors of a sketch with 2**12 registers
LINE = ["line", "check"]  # a line's two hashes, 96 bits together


def spread_lines(lines: DataFrame, sites: int) -> DataFrame:
    """Lines found on at least ``sites`` distinct sites, with the first document's id.

    ``lines`` has one row per line of a document: the hashes, ``doc_id`` and ``site``.
    """
    counted = written(
        lines.groupBy(*LINE).agg(
            F.count("*").alias("n"), F.min("doc_id").alias("first"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("seen"))
        .where((F.col("n") >= sites) & (F.col("seen") >= sites * (1 - MARGIN))), "line-spread")
    clear = F.col("seen") > sites * (1 + MARGIN)
    exact = (lines.join(counted.where(~clear).select(*LINE), LINE)
             .groupBy(*LINE).agg(F.count_distinct("site").alias("exact"))
             .where(F.col("exact") >= sites).select(*LINE))
    return counted.where(clear).select(*LINE, "first").union(
        counted.join(exact, LINE).select(*LINE, "first"))


def remove_spread_lines(docs: DataFrame, site: str = "source", sites: int = 2,
                        least_words: int = 8) -> DataFrame:
    """``docs`` without the lines that ``sites`` or more sites share.

    Only lines of ``least_words`` or more words count: shorter ones repeat by chance.
    A shared line stays in the document with the smallest id that has it, so no
    passage is lost. Lines are equal when they are after trimming. Null sites count as
    one site together; null texts stay null; equal rows are changed alike; a document
    may end up with an empty text. Adds ``n_lines`` and ``n_removed``, which replace
    columns of these names.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    docs = docs.select(*kept).withColumn("_key", F.xxhash64("text"))
    row = F.trim(F.col("row"))
    lines = written(
        docs.select(F.col("doc_id").cast("long"), "_key", F.coalesce(F.col(site).cast("string"),
                                                                   F.lit("")).alias("site"),
                    F.posexplode(F.split("text", "\n")).alias("at", "row"))
        .where(F.regexp_count("row", F.lit(r"[^ \t-\r]+")) >= least_words)
        .select("doc_id", "_key", "site", "at", F.xxhash64(row).alias("line"),
                F.hash(row).alias("check")), "lines")
    surplus = (lines.join(spread_lines(lines, sites), LINE)
               .where(~F.col("doc_id").eqNullSafe(F.col("first")))
               .groupBy("doc_id", "_key").agg(F.collect_set("at").alias("_drop"))
               .toDF("_id", "_of", "_drop"))
    rows = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(rows) - 1), F.col("_drop"))
    return (docs.join(surplus, F.col("doc_id").eqNullSafe(F.col("_id"))
                      & (F.col("_key") == F.col("_of")), "left")
            .withColumn("n_lines", F.coalesce(F.size(rows), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.coalesce(F.size("_drop"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(stay, lambda i: F.get(rows, i)), "\n")))
            .select(*kept, "n_lines", "n_removed"))
