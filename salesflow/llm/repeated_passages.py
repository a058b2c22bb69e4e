"""Removes passages that an earlier document has already, by suffix automata.

A suffix automaton of reference text tells, for every word of a document that streams
through it, how many words up to here stand in the reference too (matching statistics).
Spans of at least ``window`` words are removed.

An automaton of all text would fit nowhere, and passing every document through every part
of it would take the product of both. So fingerprints of all windows first tell which
passages of earlier documents a document can share. These passages are its reference: they
are sent to the document's task, where the automaton is built and decides on the words.

Windows that follow each other mostly agree on their rarest run of ``ANCHOR`` words (the
one with the least hash) and travel together under it. Repeats within one slice of the input
are settled there, so that text which very many documents share is sent on once a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slices, spaced_words, utf8, written
from salesflow.llm.near_duplicates import mixed

ANCHOR = 5
SLICE = 8 << 20  # bytes of text whose windows are compared at once
SHARD = 200_000  # most words in one automaton, about 100 MB
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = (1 << 32) - 1
FOUND = "doc long, first long, start int, n int"
_BLOB = "bucket long, anchor binary, doc binary, start binary, n binary, windows binary"


def grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        total = mixed(total * _ODD + hashes[i:i + len(total)])
    return total


def first_places(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each key the least place among equal keys."""
    if not len(keys):
        return places
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.minimum.reduceat(places[order], starts)
    out = np.empty_like(places)
    out[order] = np.repeat(least, np.diff(starts, append=len(keys)))
    return out


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of stretches in which all ``columns`` stay the same."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    starts = np.flatnonzero(change)
    return starts, np.diff(starts, append=len(change))


def copied(ids: np.ndarray, own: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows at the places ``own`` that an earlier document has at ``first``, as runs.

    Places are a number into the sorted ``ids`` and a word's position, 32 bits each.
    """
    later = own >> 32 != first >> 32
    own, first = own[later], first[later]
    starts, n = runs(own - first, own - np.arange(len(own)))
    return ids[own[starts] >> 32], ids[first[starts] >> 32], first[starts] & _LOW, n


class Windows:
    """All windows of a slice of documents, by place in the sorted ``ids``."""

    def __init__(self, ids: np.ndarray, texts: list[bytes | None], window: int):
        words = [spaced_words(t) for t in texts]
        sizes = np.fromiter(map(len, words), int, len(words))
        flat = np.array([w for own in words for w in own], object)
        hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
        self.ids, rank = np.unique(ids, return_inverse=True)
        keys = grams(hashes, window)
        after = np.repeat(np.cumsum(sizes), sizes)[:len(keys)]  # where each word's document ends
        at = np.flatnonzero(np.arange(len(keys)) + window <= after)
        position = at - np.repeat(np.cumsum(sizes) - sizes, sizes)[at]
        places = np.repeat(rank, sizes)[at] << 32 | position

        short = grams(hashes, ANCHOR)
        least, where = short[:len(keys)].copy(), np.arange(len(keys))
        for i in range(1, window - ANCHOR + 1):
            other = short[i:i + len(keys)]
            less = other < least
            least[less], where[less] = other[less], np.flatnonzero(less) + i
        self.keys, self.places, self.anchors, self.where = keys[at], places, least[at], where[at]


def _fingerprints(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows of all documents by bucket of their anchor; repeats within a slice apart.

    Those have a negative bucket and ``first`` in place of ``anchor``.
    """
    names = [c.split()[0] for c in _BLOB.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            w = Windows(batch.column("doc_id").to_numpy(), utf8(batch.column("text")), window)
            first = first_places(w.keys, w.places)
            doc, before, start, n = copied(w.ids, w.places, first)
            rows = [(-1 - int(w.keys[0] % np.uint64(1 << 30)), before.tobytes(), doc.tobytes(),
                     start.astype("i4").tobytes(), n.astype("i4").tobytes(), b"")] if len(doc) else []

            new = first >> 32 == w.places >> 32
            starts, n = runs(w.where[new], w.places[new] - np.arange(new.sum()))
            anchors, places = w.anchors[new][starts], w.places[new][starts]
            bucket = (anchors >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            parts = np.repeat(np.arange(len(n)), n)  # each window's run
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            tops = (w.keys[new] >> np.uint64(32)).astype("u4")[np.argsort(rank[parts], kind="stable")]
            ends = np.cumsum(n[order])
            for lo, size in zip(*runs(bucket[order]), strict=True):
                own = order[lo:lo + size]
                doc = np.diff(w.ids[places[own] >> 32], prepend=0)  # small steps compress well
                rows.append((int(bucket[own[0]]), anchors[own].tobytes(), doc.tobytes(),
                             (places[own] & _LOW).astype("i4").tobytes(), n[own].astype("u1").tobytes(),
                             tops[ends[lo] - n[own[0]]:ends[lo + size - 1]].tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(
                [("bucket", pa.int64()), *((c, pa.binary()) for c in names[1:])]))

    return docs.mapInArrow(apply, _BLOB)


def _settled(blobs: list[dict]) -> tuple[np.ndarray, ...]:
    """Copied runs among all windows of one bucket."""
    def joined(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(b[name] for b in blobs), kind)

    if blobs[0]["bucket"] < 0:
        return joined("doc", "i8"), joined("anchor", "i8"), joined("start", "i4"), joined("n", "i4")
    doc = np.concatenate([np.cumsum(np.frombuffer(b["doc"], "i8")) for b in blobs])
    ids, rank = np.unique(doc, return_inverse=True)
    n = joined("n", "u1").astype(int)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    places = np.repeat(rank << 32 | joined("start", "i4"), n) + inside
    keys = mixed(np.repeat(joined("anchor", "u8"), n) + joined("windows", "u4") * _ODD)
    return copied(ids, places, first_places(keys, places))


def repeats(docs: DataFrame, window: int) -> DataFrame:
    """Where documents share windows with earlier ones.

    Each row says that ``n`` windows in a row of ``doc`` are those from word ``start`` on of
    ``first``, a document with a smaller id. Every shared window is in one row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            doc, first, start, n = _settled(blobs)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(first), pa.array(start.astype("i4")), pa.array(n.astype("i4"))],
                ["doc", "first", "start", "n"])

        blobs: list[dict] = []
        for batch in batches:
            for blob in batch.to_pylist():
                if blobs and blob["bucket"] != blobs[0]["bucket"]:
                    yield out()
                    blobs = []
                blobs.append(blob)
        if blobs:
            yield out()

    return _fingerprints(docs, window, size // SLICE + 1).repartition(
        "bucket").sortWithinPartitions("bucket").mapInArrow(settle, FOUND)


class SuffixAutomaton:
    """All runs of words in ``text``, in time and space that grow with its length."""

    def __init__(self, text: list):
        self.next, self.link, self.length = [{}], [-1], [0]
        last = 0
        for word in text:
            new = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                old = self.next[last][word]
                if self.length[old] > self.length[last] + 1:
                    twin = self._state(self.next[old].copy(), self.link[old], self.length[last] + 1)
                    while last >= 0 and self.next[last].get(word) == old:
                        self.next[last][word] = twin
                        last = self.link[last]
                    self.link[old] = old = twin
                self.link[new] = old
            last = new

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def spans(self, words: list, least: int) -> Iterator[tuple[int, int]]:
        """Start and end of runs of at least ``least`` of the ``words`` that the text has too."""
        follow, link, length = self.next, self.link, self.length
        state = matched = start = end = 0
        for i, word in enumerate(words):
            while (to := follow[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if to is not None:
                state, matched = to, matched + 1
                if matched >= least:
                    if i + 1 - matched > end:
                        if end:
                            yield start, end
                        start = i + 1 - matched
                    elif not end:
                        start = i + 1 - matched
                    end = i + 1
        if end:
            yield start, end


def without(words: list, passages: list[list], window: int) -> list:
    """``words`` without those in runs of at least ``window`` that the ``passages`` have too."""
    text, kept = [], np.ones(len(words), bool)
    shards = [text]
    for number, passage in enumerate(passages):
        for at in range(0, len(passage) - window + 1, SHARD):
            part = passage[at:at + SHARD + window - 1]
            if text and len(text) + len(part) > SHARD:
                text = []
                shards.append(text)
            text += [*part, number]  # a number equals no word, so no run goes on over it
    for shard in shards:
        for start, end in SuffixAutomaton(shard).spans(words, window):
            kept[start:end] = False
    return [words[i] for i in np.flatnonzero(kept)]


def merged(asked: list[dict]) -> list[list]:
    """Document, first window and end of the stretches that the asked windows form."""
    out: list[list] = []
    for doc, start, n in sorted((a["doc"], a["start"], a["n"]) for a in asked):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1][2] = max(out[-1][2], start + n)
        else:
            out.append([doc, start, start + n])
    return out


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sends each copied document its own text and the passages that earlier ones share with it."""
    for batch in slices(batches):
        for doc, text, asked, own in zip(
                batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                batch.column("asked").to_pylist(), batch.column("own").to_pylist(), strict=True):
            words = spaced_words(text) if asked else []
            out = [(to, False, b" ".join(words[lo:hi + window - 1])) for to, lo, hi in merged(asked)]
            out += [(doc, True, text)] if own else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.bool_()),
                 pa.array([r[2] for r in out], pa.binary())], ["doc_id", "own", "text"])


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents that lose words, because earlier ones have the same passages.

    A word goes if it lies in a run of ``window`` words that also stands in a document with
    a smaller ``doc_id``; what that document loses itself makes no difference. Words are runs
    without ASCII white space, compared as they are. Returns ``doc_id, n_words, n_removed``
    and ``text``, the words left, with one space between.

    Documents that lose nothing are not returned, which includes null, empty and short
    texts. Rows without an id stay as they are and count as no earlier document; rows that
    share an id count as one document. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text")
    found = written(repeats(texts, window), "repeats")
    asks = found.select(F.col("first").alias("doc_id"), F.struct("doc", "start", "n").alias("ask"))
    owns = found.select("doc").distinct().select(F.col("doc").alias("doc_id"), F.lit(None).alias("ask"))
    needs = asks.union(owns).groupBy("doc_id").agg(
        F.collect_list("ask").alias("asked"), (F.count("*") > F.count("ask")).alias("own"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, last = [], None
        for batch in batches:
            out = []
            for doc, own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if doc != last:
                    passages, last = [], doc
                words = text.split()
                if not own:
                    passages.append(words)
                    continue
                left = without(words, passages, window)
                out.append((doc, len(words), len(words) - len(left), b" ".join(left).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(
                    [pa.int64()] * 3 + [pa.string()])], ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(needs, "doc_id").mapInArrow(
        lambda b: _passages(b, window), "doc_id long, own boolean, text binary")
        .repartition("doc_id").sortWithinPartitions("doc_id", "own").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string").where("n_removed > 0"))
