"""Corpus jobs over whole tables, with production settings.

Each job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    license_scan,
    line_spread,
    near_duplicates,
    packing,
    phrase_index,
    quality_rules,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from salesflow.llm.common import read_corpus, written


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learned from: a quarter, by their id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def fitted_toxicity(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model, learned from documents outside the held-out quarter."""
    labels = read_corpus(spark, root, "labels").where(~held_out())
    return toxicity.fit_on_tables(docs.where(~held_out()), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's whole text for toxicity."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    model = fitted_toxicity(docs, spark, root)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document under unigram segmentation."""
    return token_counts.count_tokens(read_corpus(spark, root, "documents"),
                                     vocabulary("byte_bpe_50k.tiktoken"))


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of equally many documents, cut from a Hilbert curve over metadata."""
    text = F.col("text")
    return sharding.hilbert_shards(read_corpus(spark, root, "documents"), 8).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements found in every document."""
    return license_scan.scan_licenses(read_corpus(spark, root, "documents")).withColumns(
        {"base_labels": F.array_join("base", ","), "labels": F.array_join("labels", ",")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = packing.pack(read_corpus(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def lines_across_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that other sites share."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "source")
    return line_spread.remove_spread_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of four words."""
    return near_duplicates.near_duplicates(read_corpus(spark, root, "documents"), width=4)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read these back, and list their records."""
    archives = warc.write_archives(read_corpus(spark, root, "pages"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.plan(quality_rules.sample_texts(docs))
    return quality_rules.judge(docs, rules)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return phrase_index.contamination(
        read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each vector and label."""
    codes, books = vector_codes.compress(read_corpus(spark, root, "embeddings"))
    entries = ",".join(str(int(x)) for x in books.ravel())
    by_label = written(codes.groupBy(F.col("label").alias("of")).agg(
        F.sum("error").alias("label_error")), "vector-label-errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_removed", F.sha2("text", 256).alias("cut_sha256"))
    plain = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    words = F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "))) + 1)
    whole = docs.select("doc_id", words.cast("long").alias("n_words"), F.sha2(plain, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
