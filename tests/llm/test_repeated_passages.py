"""Removal of repeated passages against a plain version; the texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from salesflow.llm import repeated_passages
from tests.llm import plain

SCHEMA = "doc_id long, text string, own string, first string, n_words string"


def made_up(n: int) -> list[tuple[int, str | None]]:
    """Texts that borrow passages of many lengths from each other."""
    pick, texts = random.Random(8), []
    for i in range(n):
        words = [pick.choice("abcdef") + str(pick.randrange(9)) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(4)):
            source = pick.choice(texts).split() if texts else []
            at = pick.randrange(len(source) + 1)
            words[pick.randrange(len(words) + 1):0] = source[at:at + pick.randrange(5, 40)]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    ids = random.Random(9).sample(range(-n, 10 * n), n)
    return [*zip(ids, texts, strict=True), (20 * n, None), (20 * n + 1, " \n"), (20 * n + 2, texts[7]),
            (20 * n + 3, "same " * 50), (20 * n + 4, "same " * 13 + "é\x1cx \x0b y" + " same" * 12)]


@pytest.mark.parametrize("window, slice_bytes, shard", [(13, 1 << 24, 200_000), (6, 700, 11)])
def test_same_words_go_as_in_a_plain_version(spark, monkeypatch, window, slice_bytes, shard):
    monkeypatch.setattr(repeated_passages, "SLICE", slice_bytes)
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    rows = made_up(200)
    docs = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA).repartition(3)
    found = repeated_passages.remove_repeats(docs, window).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == plain.without_repeats(rows, window)
    assert len({r.doc_id for r in found}) == len(found)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(i, text, "", "", "") for i in (None, 1, 1, 2, 2)], SCHEMA)
    found = repeated_passages.remove_repeats(docs).collect()
    assert [tuple(r) for r in found] == [(2, 20, 20, "")] * 2
    assert repeated_passages.remove_repeats(docs.where("false")).isEmpty()


def test_automaton_finds_the_longest_spans():
    text = "a b c a b d".split()
    assert list(repeated_passages.SuffixAutomaton(text).spans("x a b d a b c a b x".split(), 3)) == [(1, 9)]
    assert list(repeated_passages.SuffixAutomaton(text).spans("a b d x c a b".split(), 3)) == [(0, 3), (4, 7)]
