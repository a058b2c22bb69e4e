"""Bulk answering of lookup requests against the day/province totals.

A request's ``args`` is a space-separated list of keys ``day:tag_P``.  The
tokens are exploded into rows (one per key, position kept) and every key is
answered with one left join against the totals, so any number of requests is
served by one job instead of one round trip each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.keys import arg_tokens, key_parts, tagged_province

KEY_COLUMNS = ["request_id", "pos", "create_date", "qualifier"]


def request_tokens(requests: DataFrame) -> DataFrame:
    """One row per non-empty token: ``request_id, pos (from 1), token``."""
    return (requests.select("request_id", F.posexplode(arg_tokens(F.col("args"))))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("col").alias("token")))


def _split_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("parts", key_parts(F.col("token")))


def request_keys(tokens: DataFrame) -> DataFrame:
    """Valid keys: first two parts of each token as ``create_date, qualifier``."""
    parts = _split_tokens(tokens)
    return (parts.where(F.size("parts") >= 2)
            .select("request_id", "pos", F.get("parts", 0).alias("create_date"),
                    F.get("parts", 1).alias("qualifier")))


def rejected_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens with fewer than two key parts."""
    return (_split_tokens(tokens).where(F.size("parts") < 2)
            .select("request_id", "pos", "token"))


def attach_metric(keys: DataFrame, totals: DataFrame, tag: str, metric: str) -> DataFrame:
    """Left-join each key to the totals metric of ``(create_date, P)``.

    Only qualifiers ``{tag}_P`` can match; others get null.  Repeated keys keep
    their rows.  The totals side is per day and province, so the optimizer
    broadcasts it when its size statistics allow and otherwise shuffles both
    sides on the key (AQE splits a hot key on the request side).
    """
    lookup = keys.withColumn("province_id", tagged_province(F.col("qualifier"), tag))
    right = totals.select("create_date", "province_id", metric)
    return (lookup.join(right, ["create_date", "province_id"], "left")
            .select(*[c for c in keys.columns], metric))


def key_misses(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Per request: tokens, malformed tokens, and valid keys without a total."""
    tokens = _split_tokens(request_tokens(requests))
    valid = F.size("parts") >= 2
    qualifier = F.get("parts", 1)
    amt_p = tagged_province(qualifier, "amt")
    num_p = tagged_province(qualifier, "num")
    keyed = tokens.select("request_id", valid.alias("valid"),
                          F.get("parts", 0).alias("create_date"),
                          F.when(valid, F.coalesce(amt_p, num_p)).alias("province_id"))
    known = totals.select("create_date", "province_id", F.lit(True).alias("found"))
    per_request = (keyed.join(known, ["create_date", "province_id"], "left")
                   .groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("n_tokens"),
                        F.sum((~F.col("valid")).cast("long")).alias("n_rejected"),
                        F.sum((F.col("valid") & F.col("found").isNull()).cast("long"))
                        .alias("n_missing")))
    return (requests.select("request_id", "func")
            .join(per_request, "request_id", "left")
            .select("request_id", "func",
                    F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
                    F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
                    F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing")))
