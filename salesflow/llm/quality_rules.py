"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule it breaks, so the order of the rules
decides how much work is done. On a sample each rule's cost and the share of
documents it rejects are measured, and the rules run by rejections per cost.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slices, spaced_words, utf8

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


class TextStats:
    """Counts over one whole text, each taken when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return spaced_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters outside white space."""
        blanks = len(self.text) - len(self.text.translate(None, SPACE))
        return len(self.text.decode("utf-8", "replace")) - blanks

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [x for x in self.text.split(b"\n") if x.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words within three-word windows that the text holds at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:], strict=False))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
        hit = np.zeros(self.n_words, bool)
        for shift in range(3):
            hit[shift:shift + len(windows)] |= again
        return int(hit.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    breaks: Callable[[TextStats], bool]


# Bounds that prose of any language keeps, far from where clean texts lie.
RULES = [
    Rule("few_words", lambda s: s.n_words < 50),
    Rule("repeated_phrases", lambda s: 100 * s.n_repeat_words > 50 * s.n_words),
    Rule("many_symbols", lambda s: 10 * s.n_symbols > s.word_chars),
    Rule("odd_word_length", lambda s: not 2 * s.n_words <= s.word_chars <= 20 * s.n_words),
    Rule("repeated_lines", lambda s: 2 * s.n_dup_lines > len(s.lines)),
]


def first_broken(stats: TextStats, rules: list[Rule]) -> str | None:
    """Name of the first rule that the text breaks."""
    return next((r.name for r in rules if r.breaks(stats)), None)


def plan(texts: list[bytes | None], rules: list[Rule] = RULES,
         clock: Callable[[], float] = time.perf_counter) -> list[Rule]:
    """``rules`` by rejections per cost over a sample, best first.

    Each rule is timed alone on fresh counts, as if it came first. The order changes
    the work and the reason given, never whether a text is rejected.
    """
    worth = {}
    for rule in rules:
        began = clock()
        rejected = sum(rule.breaks(TextStats(t)) for t in texts)
        worth[rule.name] = rejected / max(clock() - began, 1e-9)
    return sorted(rules, key=lambda r: -worth[r.name])


def sample_texts(docs: DataFrame, most: int = 500) -> list[bytes | None]:
    """About ``most`` texts, chosen by a hash of their content, for timing rules."""
    parts = max(1, docs.count() // most)
    rows = docs.where(F.expr(f"pmod(xxhash64(doc_id, octet_length(text)), {parts}) = 0"))
    return utf8(rows.select("text").toArrow().column("text"))


def without_broken(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` breaks none of the ``rules``.

    A text is dropped by the first rule that it breaks: later rules don't run, and what
    only they need is never counted. Null texts count as empty; repeated rows stay or go
    together; all columns are kept.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(
                [first_broken(TextStats(t), rules) is None for t in utf8(batch.column("text"))],
                pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed`` (too few words or too much repetition), ``kept`` and
    ``failed_rule``, the first rule broken in the order given (null if kept).
    Null texts count as empty and fail; equal rows give equal rows; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = [TextStats(t) for t in utf8(batch.column("text"))]
            failed = [first_broken(s, rules) for s in stats]
            base = [any(r.breaks(s) for r in RULES[:2]) for s in stats]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([getattr(s, c) for s in stats], pa.int64()) for c in counts),
                 pa.array(base), pa.array([f is None for f in failed]),
                 pa.array(failed, pa.string())],
                ["doc_id", *counts, "base_failed", "kept", "failed_rule"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, " + ", ".join(f"{c} long" for c in counts)
        + ", base_failed boolean, kept boolean, failed_rule string")
