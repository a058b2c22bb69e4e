"""The trie of all conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share the nodes for them. A node's id is a
digest of all turns up to it. Depths are cut into bands of a fixed height: ids are put
together within a band, after the digest of the bands before it, and for subtree totals a
node is added only to its ancestors in its own band. The totals of the nodes at the top
of each band then go through the same steps, with bands for turns, until one band is left,
and are added below the band they hang from. So a node is copied at most ``HEIGHT`` times,
and the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import written

HEIGHT = 16  # depths in a band
WORD = r"[^\x20\x09-\x0D]+"
_TOTALS = ["leaves", "saved"]


class Trie(NamedTuple):
    """``nodes`` has a row for each node; ``ends`` has ``node, conv_id`` where conversations end."""

    nodes: DataFrame
    ends: DataFrame


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, pos`` (from 1), ``digest, words`` of each turn, and ``length``, the turns in all.

    Rows are sorted over all partitions and counted from each one's start, so that no task
    needs a whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.md5(F.concat(F.md5(role), F.md5(text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "digest", "words", F.monotonically_increasing_id().alias("at"))
        .withColumn("part", F.shiftright("at", 33)), "trie-turns")
    parts = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    starts = parts.select(
        "conv_id", "part", F.sum("n").over(whole).alias("length"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["conv_id", "part"]).select(
        "conv_id", F.expr("at + shift").alias("pos"), "digest", "words", "length")


def banded(steps: DataFrame, *columns: str) -> DataFrame:
    """``steps`` of each conversation gathered by bands, at most ``HEIGHT`` at a time."""
    return steps.groupBy("conv_id", F.expr(f"pos div {HEIGHT}").alias("band")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *columns))).alias("steps"))


def with_nodes(steps: DataFrame, longest: int) -> DataFrame:
    """``steps`` with ``node``, a digest of all steps of the conversation up to this one."""
    rest = [c for c in steps.columns if c not in ("conv_id", "pos")]
    bands = banded(steps, *rest)
    if longest < HEIGHT:
        bands = bands.withColumn("before", F.lit(""))
    else:
        bands = written(bands, "trie-bands")
        whole = bands.select("conv_id", F.col("band").alias("pos"),
                             F.md5(F.array_join("steps.digest", "")).alias("digest"))
        earlier = with_nodes(whole, longest // HEIGHT).select(
            "conv_id", F.expr("pos + 1").alias("band"), F.col("node").alias("before"))
        bands = bands.join(earlier, ["conv_id", "band"], "left").fillna("", ["before"])
    each = bands.select("conv_id", "before", "steps", F.posexplode("steps").alias("i", "step"))
    return each.select("conv_id", "step.*", F.expr(
        "md5(before || ':' || array_join(slice(steps.digest, 1, i + 1), ''))").alias("node"))


def with_paths(steps: DataFrame, longest: int) -> DataFrame:
    """``steps`` with ``path``, the nodes from the top of the band down to this one, and ``parent``."""
    rest = [c for c in steps.columns if c not in ("conv_id", "pos")]
    bands = banded(steps, *rest)
    if longest < HEIGHT:
        bands = bands.withColumn("above", F.lit(None).cast("string"))
    else:
        above = bands.select("conv_id", F.expr("band + 1").alias("band"),
                             F.element_at("steps.node", -1).alias("above"))
        bands = bands.join(above, ["conv_id", "band"], "left")
    each = bands.select("conv_id", "above", "steps", F.posexplode("steps").alias("i", "step"))
    return each.select(
        "conv_id", "step.*", F.expr("slice(steps.node, 1, i + 1)").alias("path"),
        F.expr("if(i = 0, above, steps.node[greatest(i - 1, 0)])").alias("parent"))


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in _TOTALS))


def subtree_totals(nodes: DataFrame, steps: DataFrame, longest: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node and all below it.

    ``nodes`` has ``node, parent, path`` and the values; ``steps`` has ``conv_id, pos, node``.
    """
    inside = written(added_up(nodes.select(F.explode("path").alias("node"), *_TOTALS)), "trie-sums")
    if longest < HEIGHT:
        return inside
    tops = steps.where(f"pos % {HEIGHT} = 0").select(
        "conv_id", F.expr(f"pos div {HEIGHT}").alias("pos"), "node")
    placed = with_paths(tops, longest // HEIGHT).groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("path").alias("path"))
    complete = subtree_totals(placed.join(inside, "node"), tops, longest // HEIGHT)
    hanging = added_up(complete.join(nodes.select("node", "parent"), "node")
                       .where("parent is not null").select(F.col("parent").alias("node"), *_TOTALS))
    carried = hanging.join(nodes.select("node", "path"), "node").select(
        F.explode("path").alias("node"), *_TOTALS)
    return written(added_up(inside.union(carried)), "trie-sums")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """All distinct beginnings of conversations, from the empty one (depth 0) down.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered
    by ``turn``, null first, and turns with equal numbers by a digest of role and text. A
    null role or text counts as empty, repeated rows are turns of their own, and rows
    without a ``conv_id`` belong to no conversation. ``conversations`` names all
    ``conv_id``, if some may have no turns. Without conversations there are no nodes.

    Each node has ``node`` and ``parent`` (digests), ``depth``, ``conv_id`` and
    ``parent_conv_id`` (smallest conversation through the node and through its parent),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens``: words that need not be stored or computed again in its subtree,
    because conversations share their turns.
    """
    ids = (turns if conversations is None else conversations).where("conv_id is not null").select(
        F.col("conv_id").cast("long")).distinct()
    counted = written(numbered(turns), "trie-numbered")
    roots = ids.join(counted.where("pos = 1").select("conv_id", "length"), "conv_id", "left").selectExpr(
        "conv_id", "0L as pos", "'' as digest", "0L as words", "coalesce(length, 0L) as length")
    longest = counted.agg(F.max("length")).first()[0] or 0
    steps = written(with_nodes(roots.union(counted), longest), "trie-steps")
    ends = steps.where("pos = length").select("node", "conv_id")

    placed = with_paths(steps.select("conv_id", "pos", "node", "words", "length"), longest)
    nodes = written(placed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("pos").alias("depth"),
        F.any_value("parent").alias("parent"), F.any_value("path").alias("path"),
        F.count("*").alias("n_convs"), F.count_if(F.expr("pos < length")).alias("n_longer"),
        F.any_value("words").alias("words"))
        .withColumns({"leaves": F.expr("cast(n_longer = 0 as long)"),
                      "saved": F.expr("(n_convs - 1) * words")}), "trie-nodes")
    totals = subtree_totals(nodes, steps, longest).select(
        "node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    parents = nodes.where("n_longer > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    return Trie(nodes.join(totals, "node").join(children, "node", "left").join(parents, "parent", "left")
                .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs",
                        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                        "n_leaves", "saved_tokens"), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of its conversations' ids in order, joined by commas.

    Ids are first joined in runs of nearby ids; a node's runs then stream through one digest.
    """
    runs = ends.groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.string()) for x in zip(*done, strict=True)] if done else
                [pa.array([], pa.string())] * 2, ["node", "ends_sha256"])

        last, state, done = None, None, []
        for batch in batches:
            for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node != last:
                    if last is not None:
                        done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield row()
            done.clear()
        if last is not None:
            done.append((last, state.hexdigest()))
            yield row()

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(
        digest, "node string, ends_sha256 string")
