"""The conversation trie against a plain one; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesflow.llm import prefix_trie
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, node string, pos string"


def made_up(n: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    pick, out = random.Random(3), {}
    for i in range(n):
        start = out[pick.randrange(i) * 5000] if i and pick.random() < 0.8 else []
        turns = start[:pick.randrange(len(start) + 1)]
        turns += [(pick.choice(["user", ""]), pick.choice(["", "a b", "x  y\nz", f"own {i}"]))
                  for _ in range(pick.randrange(longest))]
        out[i * 5000] = turns
    out[7] = []
    return out


def rows(trie: prefix_trie.Trie) -> list[tuple]:
    none = hashlib.sha256(b"").hexdigest()
    return sorted((tuple(r) for r in trie.nodes.join(
        prefix_trie.end_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none))).collect()), key=repr)


@pytest.mark.parametrize("height, longest", [(16, 6), (3, 12)])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, height, longest):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    talks = made_up(40, longest)
    turns = spark.createDataFrame(
        [(c, t or None, role or None, text or None, "own", "own")
         for c, own in talks.items() for t, (role, text) in enumerate(own)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    assert rows(prefix_trie.prefix_trie(turns, ids)) == plain.trie(talks)


def test_repeated_turns_rows_without_id_and_no_rows(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "a", "", ""), (1, 0, "user", "a", "", ""), (None, 0, "user", "a", "", "")], SCHEMA)
    assert rows(prefix_trie.prefix_trie(turns)) == plain.trie({1: [("user", "a")] * 2})
    assert prefix_trie.prefix_trie(turns.where("false")).nodes.isEmpty()
