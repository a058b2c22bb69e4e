"""Count tokens by unigram segmentation over a trie shared by all words.

Each text is cut into pre-tokens, words with the space before them. A pre-token is
split into vocabulary pieces so that the summed piece scores are highest. The best
score of a prefix does not depend on what follows, so pre-tokens are inserted into a
trie whose nodes keep that forward score: words that begin alike share the work, and
a word seen before costs one lookup of the count stored at its end.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slices, utf8

MAX_NODES = 600_000  # a worker's trie is begun anew beyond this
MAX_HELD = 64 << 20  # as it is when the words kept beside it take about so many bytes
MAX_DEPTH = 64       # longer prefixes are hardly shared; they get no nodes
_TRIES: dict[str, ScoreTrie] = {}


def zipf_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of the pieces in a rank file, falling with rank by Zipf's law.

    Each line has a base64 piece and its rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {p: -math.log(r + 1) - total for p, r in ranks.items()}


class ScoreTrie:
    """Forward scores of word prefixes, and token counts of whole words.

    A node is a prefix; it keeps the best score and the fewest tokens that reach it.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.sizes = sorted({len(p) for p in scores})
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, int], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.counts: dict[bytes, int] = {b"": 0}
        self.held = 0

    def _forward(self, word: bytes, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best (score, -tokens) of ``word[:end]``, from those of shorter prefixes."""
        found = (-math.inf, 0)
        for size in self.sizes:
            if size > end:
                break
            if (own := self.scores.get(word[end - size:end])) is not None:
                score, tokens = path[end - size]
                found = max(found, (score + own, tokens - 1))
        return found

    def count(self, word: bytes) -> int:
        """Tokens in the best segmentation; equal scores take the fewest."""
        if (known := self.counts.get(word)) is not None:
            return known
        if len(self.best) > MAX_NODES or self.held > MAX_HELD:
            self.clear()
        node, path = 0, [self.best[0]]
        for end, byte in enumerate(word, 1):
            after = self.children.get((node, byte)) if end <= MAX_DEPTH else None
            if after is not None:
                path.append(self.best[after])
            else:
                path.append(self._forward(word, end, path))
                if end <= MAX_DEPTH:
                    after = self.children[node, byte] = len(self.best)
                    self.best.append(path[-1])
            node = after
        self.counts[word] = -path[-1][1]
        self.held += len(word) + 100  # with its entry in the table
        return self.counts[word]


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_pretokens, n_tokens`` for every document.

    ``ranks`` names a rank file that has all single bytes. White space separates
    words and each word carries one space, as in text normalised for unigram models.
    Null and blank texts have no tokens; equal rows are counted alike; other columns
    are ignored. Texts are read whole; no data moves between tasks.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _TRIES.setdefault(ranks, ScoreTrie(zipf_scores(ranks))) \
            if ranks not in _TRIES else _TRIES[ranks]
        for batch in slices(batches):
            words = [(t or b"").split() for t in utf8(batch.column("text"))]
            tokens = [sum(trie.count(b" " + w) for w in own) for own in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([len(w) for w in words], "i8")),
                 pa.array(np.array(tokens, "i8"))],
                ["doc_id", "n_pretokens", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, n_pretokens long, n_tokens long")
