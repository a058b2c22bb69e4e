"""Vector codes against plain k-means; the vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesflow.llm import vector_codes
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def made_up(n: int) -> list[tuple]:
    """Clustered vectors with ties, repeats and unusable components."""
    pick, out = random.Random(5), []
    middles = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    for i in range(n):
        spread = 0 if i % 7 == 0 else 0.2
        v = [x + pick.uniform(-spread, spread) for x in pick.choice(middles)]
        out.append((i * 3 % n, [float(np.float32(x)) for x in v]))
    out[5], out[9] = (out[5][0], None), (out[9][0], [None] + out[9][1][1:])
    out[11] = (out[11][0], [float("nan")] + out[11][1][1:])
    out[12] = (out[12][0], out[12][1][1:] + [float("-inf")])
    return out


@pytest.mark.parametrize("size", [5, 40])
def test_codes_equal_plain_k_means(spark, size):
    rows = made_up(400)
    frame = spark.createDataFrame([(*r, None, "own", "own") for r in rows], SCHEMA).repartition(3)
    codes, books = vector_codes.compress(frame, parts=2, entries=size, rounds=4)
    expected, entries = plain.vector_codes(rows, 2, size, 4)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert books.astype(int).tolist() == entries


def test_no_ids_repeated_rows_and_no_rows(spark):
    same = spark.createDataFrame([(i, [0.5] * 4, None, "", "") for i in (None, 1, 1)], SCHEMA)
    codes, books = vector_codes.compress(same)
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.orderBy("vec_id").collect()] == [
        (None, bytes(4), 0), (1, bytes(4), 0), (1, bytes(4), 0)]
    assert books.shape == (4, 3, 1)
    codes, books = vector_codes.compress(same.where("false"))
    assert codes.isEmpty() and not books.size


def test_vectors_of_different_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [0.5] * 4, 1, "", ""), (2, [0.5] * 8, 1, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="equally long"):
        vector_codes.compress(mixed)
