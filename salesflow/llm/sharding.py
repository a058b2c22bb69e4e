"""Lay documents out along a Hilbert curve and cut the run into equal shards.

Neighbours on the curve are close in every metadata dimension at once, so each
shard, and each file in it, spans narrow ranges of all of them. A reader that
filters on any dimension can then skip most files by their minima and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salesflow.llm.common import running_starts, written


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve's walk as a state machine: per state and cell, the cell's rank
    on the curve and the state inside it.

    A state is the corner where the curve enters a cube and the axis along which
    it leaves. Cells within a cube follow the Gray code, turned to fit the state.
    """
    size, mask = 1 << dims, (1 << dims) - 1
    gray = [i ^ i >> 1 for i in range(size)]

    def turn(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> dims - by) & mask

    def ones(i: int) -> int:
        """How many of the lowest bits of i are set in a row."""
        return (i ^ i + 1).bit_length() - 1

    ranks, after = [], []
    for axis in range(dims):
        for corner in range(size):
            for cell in range(size):
                rank = gray.index(turn(cell ^ corner, dims - axis - 1))
                enter = gray[(rank - 1) // 2 * 2] if rank else 0
                leave = 0 if rank == 0 else ones(rank - 1 + rank % 2) % dims
                ranks.append(rank)
                after.append((axis + leave + 1) % dims * size
                             + (corner ^ turn(enter, axis + 1)))
    return ranks, after


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Rank on the Hilbert curve of a cell, given by one level below 2**bits per dimension."""
    dims = len(levels)
    ranks, after = (F.array(*map(F.lit, x)) for x in curve_steps(dims))
    cells = F.array(*(
        sum((F.shiftright(x, bit).bitwiseAND(F.lit(1)) * (1 << i)
             for i, x in enumerate(levels)), F.lit(0))
        for bit in reversed(range(bits))))
    walk = F.aggregate(
        cells, F.struct(F.lit(0).cast("long").alias("rank"), F.lit(0).alias("state")),
        lambda acc, cell: F.struct(
            (acc["rank"] * (1 << dims) + F.get(ranks, acc["state"] * (1 << dims) + cell))
            .cast("long").alias("rank"),
            F.get(after, acc["state"] * (1 << dims) + cell).alias("state")))
    return walk["rank"]


def text_cuts(docs: DataFrame, dim: str, levels: int) -> list[str]:
    """Values that cut the text column ``dim`` into at most ``levels`` ranges of similar row
    counts.

    Distinct values are lined up in order, with how many rows come before each.
    """
    counts = docs.groupBy(F.col(dim).cast("string").alias("value")).agg(F.count("*").alias("n"))
    lined = written(counts.repartitionByRange("value").sortWithinPartitions("value")
                    .withColumn("_place", F.monotonically_increasing_id()), "hilbert-values"
                    ).withColumn("_part", F.shiftright("_place", 33))
    sizes = lined.groupBy("_part").agg(F.sum("n").alias("size"))
    rows = sizes.agg(F.sum("size")).first()[0] or 1
    before = F.expr("_base + sum(n) over (partition by _part order by _place) - n")
    level = (lined.join(running_starts(sizes, "_part", "size", "_base"), "_part")
             .select("value", F.floor(before * levels / rows).alias("level")))
    cuts = level.where("level > 0").groupBy("level").agg(F.min("value").alias("cut"))
    return [r.cut for r in cuts.orderBy("level").collect()]


def _levels(docs: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """Each dimension as a number from 0 to 2**bits - 1, about equally many rows each.

    Texts and numbers keep their order. Nulls come first.
    """
    numbers = [d for d in dims if isinstance(docs.schema[d].dataType, NumericType)]
    values = {d: F.col(d).cast("double" if d in numbers else "string") for d in dims}
    cuts = {d: text_cuts(docs, d, 1 << bits) for d in dims if d not in numbers}
    if numbers:
        steps = [i / (1 << bits) for i in range(1, 1 << bits)]
        found = docs.agg(*(F.percentile_approx(values[d], steps) for d in numbers)).first()
        cuts |= {d: sorted(set(c or [])) for d, c in zip(numbers, found, strict=True)}
    return [sum((F.coalesce((values[d] >= c).cast("int"), F.lit(0)) for c in cuts[d]), F.lit(0))
            for d in dims]


def hilbert_shards(docs: DataFrame, shards: int = 8,
                   dims: tuple[str, ...] = ("source", "lang", "doc_id"),
                   bits: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, without gaps).

    Shards are runs of the curve through ``dims``; their row counts differ by one
    at most. Rows in one cell follow ``doc_id``, then the text's hash; equal rows
    take neighbouring slots. Null dimensions count as lowest, null texts are kept.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced. The sorted rows
    are written to shared storage, where each file covers a piece of the curve.
    """
    curve = hilbert_index(_levels(docs, list(dims), bits), bits)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    order = ["_curve", "doc_id", "_tie"]
    ranged = docs.select(*kept, curve.alias("_curve"), F.xxhash64("text").alias("_tie"))
    lined = (ranged.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_place", F.monotonically_increasing_id()))
    lined = written(lined.drop("_tie"), "hilbert-run").withColumn(
        "_part", F.shiftright("_place", 33))
    sizes = lined.groupBy("_part").agg(F.count("*").alias("size"))
    rows = sizes.agg(F.sum("size")).first()[0] or 0
    placed = lined.join(running_starts(sizes, "_part", "size", "_base"), "_part").withColumn(
        "_rank", F.expr("_base + (_place & 8589934591)")).withColumn(
        "shard", F.expr(f"cast(_rank * {shards} div {max(rows, 1)} as int)"))
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return placed.select(*kept, "shard", (F.col("_rank") - first).alias("slot"))
