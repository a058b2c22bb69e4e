"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

Texts are compared as sets of word shingles. In a SuperMinHash signature every
shingle takes each rank from 0 upwards exactly once, in an order of its own, so its
values are correlated between slots and the estimate of similarity varies less than
with independent hashes; most texts fill all slots within the first ranks and stop
early. Documents that agree on a band of slots become candidates, candidates are
confirmed on their full sets, and confirmed links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slices, spaced_words, utf8, written

SLOTS, ROWS = 128, 4  # a pair at similarity 0.8 shares no band once in 20 million
LINKS_A_TASK = 200_000  # what one task's union-find holds, about 40 MB
USUAL = 100_000  # most shingles that are ordered by how many documents hold them
HEADS = 16  # members each bucket is first compared with; every turn takes as many times more
MAP = [f"map_{i}" for i in range(8)]
ID_BITS = 1 << 24  # bits that stand for a set of ids in every task, about 10 MB
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    A-Z count as a-z. Fewer words form one shingle together; no words, none.
    """
    words = spaced_words(text.lower() if text else text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total * _ODD[0] + hashes[i:i + len(total)])
    return np.unique(total)


def signature(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash values of a non-empty set; ``slots`` is a power of two.

    At rank j a shingle meets slot ``(start + j * step) % slots`` with value j plus a
    fraction, so its ranks are a permutation of the slots. A slot keeps its least
    value; once every slot holds less than the next rank, later ranks can't matter.
    """
    last = np.uint64(slots - 1)
    start, step = mixed(shingles ^ _ODD[1]), mixed(shingles ^ _ODD[2]) | np.uint64(1)
    if len(shingles) * slots <= 1 << 13:  # few values: all ranks at once
        ranks = np.arange(slots, dtype=np.uint64)[:, None]
        values = (mixed(shingles + (ranks + np.uint64(1)) * _ODD[3]) >> np.uint64(11)) * 2.0**-53
        out = np.full((len(shingles), slots), np.inf)
        out[np.arange(len(shingles)), (start + ranks * step & last).astype(int)] = ranks + values
        return out.min(0)
    out = np.full(slots, np.inf)
    for rank in range(slots):
        values = mixed(shingles + np.array([rank + 1], np.uint64) * _ODD[3]) >> np.uint64(11)
        np.minimum.at(out, (start + np.uint64(rank) * step & last).astype(int),
                      rank + values * 2.0**-53)
        if out.max() < rank + 1:
            break
    return out


def bands(values: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots, different between bands."""
    parts = values.view(np.uint64).reshape(-1, rows)
    total = np.arange(len(parts), dtype=np.uint64)
    for i in range(rows):
        total = mixed(total * _ODD[0] + parts[:, i])
    return total.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """A map of 512 bits, as eight numbers, of which every shingle flips one.

    Two maps differ in no more bits than their sets in shingles.
    """
    flips = np.bincount((mixed(shingles ^ _ODD[0]) & np.uint64(511)).astype(int), minlength=512)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its set, a 128-bit digest and a parity map of it, and its
    band keys."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, width) for t in utf8(batch.column("text"))]
            digests = [np.array([mixed(s ^ c).sum(dtype=np.uint64) for s in sets],
                                np.uint64).view(np.int64) for c in _ODD[4:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, digests), *map(pa.array, np.array([parity(s) for s in sets]).T),
                 pa.array([bands(signature(s)) if len(s) else None for s in sets],
                          pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", *MAP, "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, n_shingles long, digest_a long, digest_b long, "
               + "".join(f"{c} long, " for c in MAP) + "bands array<long>")


def likely(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one column of ``ids``, and few others.

    A bit map of fixed size stands for the ids in every task, so that a join after this
    doesn't shuffle wide rows which it would drop.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(ID_BITS))

    maps = (ids.select(bit(ids.columns[0]).alias("_bit")).groupBy(F.expr("_bit div 64").alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits")))
    return (rows.withColumn("_bit", bit(key)).join(F.broadcast(maps), F.expr("_bit div 64 = _word"))
            .where("shiftright(_bits, cast(_bit % 64 as int)) & 1 = 1").select(*rows.columns))


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents whose ``doc_id`` is in ``ids``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, width) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "shingles"])

    texts = likely(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", ids)
    return texts.join(ids, "doc_id").distinct().mapInArrow(apply, "node long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach ``percent`` of Jaccard similarity."""
    of_a, of_b = (likely(sets, "node", pairs.select(c)).select(
        F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(of_a, "a").join(of_b, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
                      ).select("a", "b")


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's links: each node with the least node it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(x, r) for x in parent if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _settled(links: DataFrame) -> bool:
    """True if every node leads to one root, and every root only to itself."""
    ends = links.union(links.select("b", "b"))
    return ends.groupBy("a").agg(F.min("b").alias("lo"), F.max("b").alias("hi")).where(
        "lo < hi").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable over ``links`` (a, b).

    Union-find shrinks the links of each partition to stars. Stars of different
    partitions are then merged in rounds: every node passes its least neighbour to
    its larger neighbours, then to its smaller ones, until only stars are left. Nodes
    without links are left out.
    """
    tasks = links.count() // LINKS_A_TASK + 1
    links = written(links.coalesce(tasks).mapInArrow(_local_roots, "a long, b long").distinct(),
                    "components")
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "low")
        root = up.groupBy("a").agg(F.min("low").alias("root"))
        links = written(
            up.join(root, "a").where("low > root").select(F.col("low").alias("a"), "root")
            .union(root).distinct().toDF("a", "b"), "components")
    return links.toDF("node", "component")


def first_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of each ``node`` with the least node of each of its ``bands``."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    return (members.join(heads.where("head < last").select("band", "head"), "band")
            .where("node > head").select(F.col("node").alias("a"), F.col("head").alias("b"))
            .distinct())


def fits(percent: int, size: str, other: str) -> Column:
    """Whether two sets can be similar by their sizes and parity maps.

    ``other`` is what the names of the second set's columns begin with. The bits in which
    the maps differ bound from below what the sets do not have in common.
    """
    sizes = F.col(size), F.col(f"{other}{size}")
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{other}{c}"))) for c in MAP)
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * apart <= (100 - percent) * sum(sizes)))


def possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that can be similar."""
    own = nodes.select("node", "size", *MAP)
    other = own.select(*(F.col(c).alias(f"b_{c}") for c in own.columns))
    return (pairs.join(own, F.col("a") == F.col("node")).join(other, F.col("b") == F.col("b_node"))
            .where(fits(percent, "size", "b_")).select("a", "b"))


def loose(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``node`` ids that share a band with a node of another group."""
    members = nodes.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return members.join(several, "band").select("node").distinct()


def usual_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that many of the ``sets`` hold, the most frequent last.

    They only order the shingles, so an eighth of the sets is enough to count them.
    Each stands for its share of all shingles counted, so there are at most ``USUAL``.
    """
    some = sets.where(F.xxhash64("node") % 8 == 0)
    total = some.agg(F.sum(F.size("shingles"))).first()[0] or 0
    counts = (some.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
              .where(F.col("count") >= max(2, total / USUAL)).toPandas())
    return counts.sort_values(["count", "shingle"])["shingle"].to_numpy(np.int64)


def openings(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, enough that similar sets share one of them.

    Returns ``shingle, node, size`` of the set and ``rest``, how many of its shingles
    come no earlier than this one in the order from rare to frequent.
    """
    usual = pd.Index(usual_shingles(sets))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.values.to_numpy() for x in batch.column("shingles")]
            sizes = np.array([len(x) for x in sets], np.int64)
            taken = sizes * (100 - percent) // 100 + 1
            if len(sets):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([
                        x[np.argsort(usual.get_indexer(x), kind="stable")][:n]
                        for x, n in zip(sets, taken, strict=True)])),
                     pa.array(np.repeat(batch.column("node").to_numpy(), taken)),
                     pa.array(np.repeat(sizes, taken)),
                     pa.array(np.concatenate([size - np.arange(n) for size, n in
                                              zip(sizes, taken, strict=True)]))],
                    ["shingle", "node", "size", "rest"])

    return sets.select("node", "shingles").mapInArrow(
        apply, "shingle long, node long, size long, rest long")


def in_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets of equal ``shingle``, each with a random ``place`` in its bucket,
    from 0 to below the bucket's size.

    Of buckets with the same members only that of the first shingle in the order stays:
    there ``rest`` is largest, and the others hold the same pairs.
    """
    sizes = members.groupBy("shingle").agg(
        F.count("*").alias("count"), F.sum("rest").alias("rest"),
        *(F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"who_{i}") for i in (0, 1)))
    first = (sizes.where("count > 1").groupBy("count", "who_0", "who_1")
             .agg(F.max(F.struct("rest", "shingle")).alias("of")).select("of.shingle", "count"))
    share = F.pmod(F.xxhash64("shingle", "node"), F.lit(1 << 30)) / (1 << 30)
    return members.join(first, "shingle").select(
        *members.columns, F.floor(share * F.col("count")).alias("place"))


def across_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` whose bucket holds several groups, with their ``component``."""
    placed = members.join(groups, "node", "left").select(
        *members.columns, F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("shingle").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return placed.join(several.select("shingle"), "shingle")


def with_heads(members: DataFrame, below: int, percent: int) -> DataFrame:
    """Pairs (a, b), a > b, of members of one bucket and different groups that can be
    similar, where one of the two has a ``place`` under ``below``.

    Similar sets share no shingle before the first one they share, so in that bucket
    the shorter ``rest`` bounds what they have in common.
    """
    heads = members.where(F.col("place") < below).select(
        "shingle", *(F.col(c).alias(f"head_{c}") for c in ("node", "size", "rest", "component", *MAP)))
    shared = ((100 + percent) * F.least("rest", "head_rest")
              >= percent * (F.col("size") + F.col("head_size")))
    return (members.join(heads, (members.shingle == heads.shingle)
                         & (F.col("component") != F.col("head_component"))
                         & shared & fits(percent, "size", "head_"))
            .select(F.greatest("node", "head_node").alias("a"),
                    F.least("node", "head_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that reach each other over pairs of similar texts.

    Two texts are linked when their sets of ``width``-word shingles reach ``percent``
    of Jaccard similarity. Returns ``doc_id, n_shingles, component_id`` (least id in
    the group) and ``kept`` (true for the group's least id). Null, empty and blank
    texts have no shingles and stay alone; equal sets are grouped before any pair is
    formed; rows that share a ``doc_id`` count as one document in the links. A row
    without an id takes part, but never names its group. Other columns are ignored.

    Each bucket of equal band keys is compared with its least member. Documents whose
    buckets still hold several groups after that are dealt out again by their rarest
    shingles, of which similar documents share one. There each bucket is compared with
    more and more of its members, until it holds one group or every pair of different
    groups was compared or ruled out by its size and the order of its shingles.
    """
    signed = written(_signed(docs, width), "near-duplicates-signed")
    nodes = written(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest_a", "digest_b")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
             F.any_value("n_shingles").alias("size"), *(F.any_value(c).alias(c) for c in MAP),
             F.any_value("bands").alias("bands")), "near-duplicates-nodes")
    checked = written(first_pairs(nodes), "near-duplicates-pairs")
    # Every node that shares a band is in a first pair, so later turns need no other nodes.
    sets = written(_sets_of(docs, checked.select("a").union(checked.select("b")).distinct()
                            .toDF("doc_id"), width), "near-duplicates-sets")
    likely_pairs = written(possible(checked, nodes, percent), "near-duplicates-pairs")
    links = written(confirmed(likely_pairs, sets, percent), "near-duplicates-links")
    groups = components(links)
    left = written(loose(nodes.join(sets.select("node"), "node", "left_semi"), groups),
                   "near-duplicates-left")
    opened = written(openings(sets, percent).join(left, "node", "left_semi"),
                     "near-duplicates-openings")
    members, below = in_buckets(opened).join(nodes.select("node", *MAP), "node"), HEADS
    while True:
        members = written(across_groups(members, groups), "near-duplicates-members")
        if members.isEmpty():
            break
        pairs = written(with_heads(members, below, percent)
                        .join(checked, ["a", "b"], "left_anti"), "near-duplicates-pairs")
        more = written(confirmed(pairs, sets, percent), "near-duplicates-links")
        checked = checked.union(pairs)
        if not more.isEmpty():
            groups = components(groups.toDF("a", "b").union(more))
        members = members.where(F.col("place") >= below).drop("component")
        below *= HEADS

    ids = nodes.join(groups, "node", "left").select(
        "digest_a", "digest_b", F.coalesce("component", "node").alias("component"))
    return signed.join(ids, ["digest_a", "digest_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
