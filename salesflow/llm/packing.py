"""Pack tokenised documents into training sequences of one fixed length.

All documents form one long run of token ids, each followed by a separator, and
the run is cut every ``length`` ids. Two passes give every document its place:
the first tokenises and counts ids within each partition, then sums over the
partition totals give each partition its start. Documents that cross a cut
become several pieces, so only the last sequence needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm.common import running_starts, slices, written

# How byte-level BPE cuts a text before it merges bytes.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, a base64 token and its id per line.

    The end-of-text token takes the first free id and is recognised in texts.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


@cache
def patient(path: str) -> Tokenizer:
    """The same tokenizer from the ``.json`` file beside the rank file: slower, but it takes any text."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, path: str) -> bytes:
    """Little-endian 32-bit ids of a whole text."""
    try:
        ids = encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row
        ids = np.array(patient(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4", copy=False).tobytes()


def tokenised(docs: DataFrame, tokenizer: str, separator: int = 0) -> DataFrame:
    """Each document's ids with their place within its partition.

    Returns ``part, before`` (ids of the partition before this document),
    ``doc_id, n_tokens`` and ``ids``, little-endian 32-bit, the separator last.
    """
    end = np.array([separator], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, most=4 << 20):
            ids = [(token_ids(t, tokenizer) if t else b"") + end
                   for t in batch.column("text").to_pylist()]
            sizes = np.fromiter((len(x) // 4 for x in ids), "i8", len(ids))
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, "i4")), pa.array(ends - sizes),
                 batch.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary())],
                ["part", "before", "doc_id", "n_tokens", "ids"])
            before = int(ends[-1])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "part int, before long, doc_id long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024,
         separator: int = 0) -> DataFrame:
    """Pieces of documents, in sequences of ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the separator alone, equal rows are packed once each, an empty
    table gives no pieces. Returns ``doc_id, start`` (ids of the document before
    the piece), ``length, doc_tokens, sequence_id, offset`` (place in the
    sequence) and ``ids`` (little-endian 32-bit).
    """
    tokens = written(tokenised(docs, tokenizer, separator), "packing-tokens")
    totals = tokens.groupBy("part").agg(F.max(F.expr("before + n_tokens")).alias("size"))
    placed = tokens.join(running_starts(totals, "part", "size", "base"), "part").withColumn(
        "at", F.expr("base + before"))
    cut = F.expr(f"""transform(
        sequence(at div {length}, (at + n_tokens - 1) div {length}),
        s -> named_struct(
            'sequence_id', s,
            'start', greatest(s * {length} - at, 0L),
            'ids', substring(ids, cast(greatest(s * {length} - at, 0L) * 4 + 1 as int),
                             cast((least((s + 1) * {length}, at + n_tokens)
                                   - greatest(s * {length}, at)) * 4 as int))))""")
    pieces = placed.select("doc_id", "at", F.col("n_tokens").alias("doc_tokens"),
                           F.explode(cut).alias("piece"))
    return pieces.select(
        "doc_id", "piece.start", F.expr("cast(octet_length(piece.ids) div 4 as long)")
        .alias("length"), "doc_tokens", "piece.sequence_id",
        F.expr(f"(at + piece.start) % {length}").alias("offset"), "piece.ids")
