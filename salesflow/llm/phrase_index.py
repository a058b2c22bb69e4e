"""Positional inverted index over a corpus, and benchmark phrases found through it.

The corpus is cut into segments. Each holds the postings (positions in the
segment) of the terms that the test items use, so an index serves one test suite. A
phrase is looked up from its rarest term: that term's list, moved back by the term's
place in the phrase, is intersected with the next rarest one's, and so on. Lists of
common terms are touched only where the rare ones already agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import alnum_words, slices, utf8, written

SEGMENT_BYTES = 2 << 20  # text in a segment, or one longer document
SLACK = 64               # empty positions between documents; no match spans them
BLOCK_BYTES = 1 << 20    # text of the test items that go to every task at once
INDEX = """doc_ids array<long>, firsts array<long>, sizes array<long>,
           terms array<int>, ends array<long>, positions array<int>"""


@dataclass(frozen=True)
class Windows:
    """Test phrases as term numbers, and the items that hold each."""

    terms: dict[bytes, int]
    phrases: list[tuple[int, ...]]
    items: list[list[str]]


def windows_of(items: list[tuple[str, bytes | None]], width: int) -> Windows:
    """Every run of ``width`` words of each item; a shorter item is one run."""
    terms: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        ids = [terms.setdefault(w, len(terms)) for w in alnum_words(text)]
        for i in range(max(1, len(ids) - width + 1) if ids else 0):
            owners[tuple(ids[i:i + width])].add(item)
    return Windows(terms, list(owners), [sorted(x) for x in owners.values()])


def build_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Postings of ``terms`` over all ``docs``, one row per segment.

    ``firsts`` and ``sizes`` give each document's first position and word count.
    ``terms`` lists the terms present; the positions of the i-th, ascending, end
    before ``ends[i]`` in ``positions``.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SEGMENT_BYTES):
            numbers, firsts, sizes, at = [], [], [], 0
            for text in utf8(batch.column("text")):
                words = alnum_words(text)
                found = np.fromiter((terms.get(w, -1) for w in words), "i4", len(words))
                numbers += [found, np.full(SLACK, -1, "i4")]
                firsts.append(at)
                sizes.append(len(words))
                at += len(words) + SLACK
            flat = np.concatenate(numbers)
            places = np.flatnonzero(flat >= 0)
            order = places[np.argsort(flat[places], kind="stable")]
            present, counts = np.unique(flat[places], return_counts=True)
            row = {"doc_ids": batch.column("doc_id"), "firsts": pa.array(firsts, pa.int64()),
                   "sizes": pa.array(sizes, pa.int64()), "terms": pa.array(present, pa.int32()),
                   "ends": pa.array(np.cumsum(counts), pa.int64()),
                   "positions": pa.array(order, pa.int32())}
            yield pa.RecordBatch.from_pydict(
                {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in row.items()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def term_counts(index: DataFrame) -> dict[int, int]:
    """How often each indexed term stands in the corpus."""
    sizes = F.transform("ends", lambda end, i: end - F.when(i == 0, F.lit(0).cast("long"))
                        .otherwise(F.get("ends", i - 1)))
    pairs = index.select(F.explode(F.arrays_zip("terms", sizes.alias("n"))).alias("x"))
    return {r[0]: r[1] for r in
            pairs.groupBy("x.terms").agg(F.sum("x.n")).collect()}


def phrase_starts(postings: dict[int, np.ndarray], order: list[tuple[int, int]]) -> np.ndarray:
    """Where a phrase starts; ``order`` has its (term, place) pairs, rarest first."""
    starts = None
    for term, place in order:
        if term not in postings:
            return np.zeros(0, np.int64)
        have = postings[term]
        if starts is None:
            starts = have.astype(np.int64) - place
        else:
            at = np.searchsorted(have, starts + place)
            starts = starts[have[np.minimum(at, len(have) - 1)] == starts + place]
        if not len(starts):
            break
    return starts


def near_starts(postings: dict[int, np.ndarray], terms: list[int], span: int) -> np.ndarray:
    """Places of the first of ``terms`` that have all the others within ``span`` words."""
    if not all(t in postings for t in terms):
        return np.zeros(0, np.int64)
    places = postings[terms[0]].astype(np.int64)
    for term in terms[1:]:
        have = postings[term]
        at = np.searchsorted(have, places - span)
        places = places[(at < len(have)) & (have[np.minimum(at, len(have) - 1)] <= places + span)]
    return places


def find_matches(index: DataFrame, windows: Windows, span: int = 26,
                 near_terms: int = 4) -> DataFrame:
    """Per document, exact phrase matches and proximity matches of the test phrases.

    Returns ``doc_id, n_words, n_hit`` (words inside any exact match), ``items``
    (ids of the items with an exact match) and ``near_items`` (ids of items whose
    phrase has its ``near_terms`` rarest terms within ``span`` words in any order) and
    ``spans``, the runs of hit words from ``start`` to before ``until``.
    """
    counts = term_counts(index)
    by_rarest: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for number, phrase in enumerate(windows.phrases):
        order = sorted(((t, i) for i, t in enumerate(phrase)),
                       key=lambda x: (counts.get(x[0], 0), x[1]))
        by_rarest[order[0][0]].append((number, order))
    lengths, items = [len(p) for p in windows.phrases], windows.items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((b, i) for b in batches for i in range(b.num_rows)):
            ids, firsts, sizes, terms, ends, positions = (c[i].values for c in batch.columns)
            firsts, sizes = firsts.to_numpy(), sizes.to_numpy()
            postings = dict(zip(terms.to_pylist(), np.split(
                positions.to_numpy(), ends.to_numpy()[:-1]), strict=False))
            change = np.zeros(int(firsts[-1] + sizes[-1]) + 1, np.int32)
            exact, near = (defaultdict(set) for _ in range(2))
            for number, order in (x for t in postings for x in by_rarest.get(t, ())):
                starts = phrase_starts(postings, order)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths[number], -1)
                for doc in np.unique(np.searchsorted(firsts, starts, "right") - 1).tolist():
                    exact[doc].update(items[number])
                rare = list(dict.fromkeys(t for t, _ in order))[:near_terms]
                places = near_starts(postings, rare, span)
                for doc in np.unique(np.searchsorted(firsts, places, "right") - 1).tolist():
                    near[doc].update(items[number])
            hit = np.cumsum(change) > 0
            hits = np.concatenate([[0], np.cumsum(hit)])
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
            owner = np.searchsorted(firsts, edges[:, 0], "right") - 1
            edges -= firsts[owner, None]
            spans = pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(x), pa.int64()) for x in edges.T], ["start", "until"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()),
                 pa.array(hits[firsts + sizes] - hits[firsts], pa.int64()),
                 *(pa.array([sorted(x[d]) if d in x else [] for d in range(len(sizes))],
                            pa.list_(pa.string())) for x in (exact, near)),
                 pa.ListArray.from_arrays(
                     pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), spans)],
                ["doc_id", "n_words", "n_hit", "items", "near_items", "spans"])

    return index.mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, "
                "near_items array<string>, spans array<struct<start: long, until: long>>")


def search_items(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """``find_matches`` for test items that fit into every task."""
    table = items.toArrow()
    windows = windows_of(list(zip(table.column("item_id").to_pylist(),
                                  utf8(table.column("text")), strict=True)), width)
    return find_matches(written(build_index(docs, windows.terms), "phrase-index"), windows)


def search_blocks(docs: DataFrame, items: DataFrame, width: int, blocks: int) -> DataFrame:
    """``find_matches`` for any number of test items, dealt to ``blocks`` searches.

    Rows get a number of their own, by which the findings of all blocks are merged: words
    that several blocks hit count once.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col("doc_id").cast("long"), "text"), "phrase-rows")
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        matches = written(search_items(numbered, part, width), "phrase-matches")
        hits = matches.where("n_hit > 0 or size(near_items) > 0").drop("n_words", "n_hit")
        found = hits if found is None else found.union(hits)

    sizes = matches.select(F.col("doc_id").alias("row"), "n_words")
    merged = found.groupBy(F.col("doc_id").alias("row")).agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
          for c in ("items", "near_items", "spans")))
    covered = F.expr("""aggregate(spans, struct(0L as n, 0L as until), (a, x) -> struct(
        a.n + greatest(0L, x.until - greatest(a.until, x.start)) as n,
        greatest(a.until, x.until) as until), a -> a.n)""")
    none = F.array().cast("array<string>")
    return (rows.select("row", "doc_id").join(sizes, "row")
            .join(merged.withColumn("n_hit", covered), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    *(F.coalesce(c, none).alias(c) for c in ("items", "near_items"))))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13,
                  least_percent: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document, the test items it contains and how much of it they cover.

    ``benchmark`` has ``item_id`` and ``text``. Adds ``contaminated`` to the columns
    of ``find_matches``: true when some word is hit and hit words make up at least
    ``least_percent`` of the text. Null and blank texts have no words and are clean;
    items without words or id match nothing; equal rows give equal results; other
    columns are ignored. Test items go to every task, so a suite with more than
    ``block_bytes`` of text is searched for in blocks of about that size, each with one
    pass over the documents.
    """
    if width > SLACK:
        raise ValueError(f"phrases may have at most {SLACK} words")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = (search_items(docs, items, width) if blocks == 1 else
             search_blocks(docs, items, width, blocks))
    return found.drop("spans").withColumn("contaminated", F.expr(
        f"n_hit > 0 and 100 * n_hit >= {least_percent} * n_words"))
