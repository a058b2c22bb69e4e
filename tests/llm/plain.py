"""Plain, slow versions of what the corpus operators compute, one text or list at a time."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def alnum(text: str | None) -> list[str]:
    return ALNUM.findall((text or "").translate(LOWER))


def phrases(text: str | None) -> tuple:
    """n_words, places of phrases, first and last place, labels."""
    words, at, labels = alnum(text), [], set()
    for phrase, label in PHRASES.items():
        want = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(want)] == want:
                at.append(i)
                labels.add(label)
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted(labels)))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def groups(docs: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int]]:
    """doc_id to set size and least id reachable over pairs of similarity 0.8."""
    sets = {i: shingles(t, width) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    by_shingle = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            by_shingle[s].append(i)
    pairs = {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(own), root(i)) for i, own in sets.items()}


def contamination(docs: list[tuple[int, str | None]],
                  items: list[tuple[int, str | None]]) -> list[tuple]:
    """doc_id, words, words hit, items found, digest of their ids, verdict."""
    windows = defaultdict(set)
    for item, text in items:
        words = alnum(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    lengths, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = alnum(text), set(), set()
        for i in range(len(words)):
            for n in lengths:
                if (own := windows.get(tuple(words[i:i + n]))) and i + n <= len(words):
                    hit.update(range(i, i + n))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(words), len(hit), len(found), digest,
                    bool(hit) and 20 * len(hit) >= len(words)))
    return out


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i:i + 3])].append(i)
    again = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def vector_codes(rows: list[tuple], parts: int, size: int, rounds: int) -> tuple[dict, list]:
    """vec_id to code and error by plain k-means on whole numbers; the codebooks."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        own = {i: [nearest(v[p], books[p])[1] for p in range(parts)] for i, v in cut.items()}
        for p in range(parts):
            for n in range(len(books[p])):
                if members := [cut[i][p] for i in cut if own[i][p] == n]:
                    books[p][n] = [sum(x) // len(members) for x in zip(*members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """conv_id, depth, parent's conv_id, members, children, leaves, saved words, digest of ends."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        longer = {n[:-1] for n in members if n}
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in longer for n in below),
            sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=repr)


def without_repeats(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, str]]:
    """doc_id to words removed and the rest, for documents with windows of earlier ones."""
    seen, out = {}, {}
    cut = {i: WORD.findall(t or "") for i, t in docs}
    for i, words in sorted(cut.items()):
        for at in range(len(words) - window + 1):
            seen.setdefault(tuple(words[at:at + window]), i)
        hit = {at + k for at in range(len(words) - window + 1) for k in range(window)
               if seen[tuple(words[at:at + window])] < i}
        if hit:
            out[i] = (len(hit), " ".join(w for k, w in enumerate(words) if k not in hit))
    return out
