"""Vector codes against plain whole-number arithmetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tablewright.llm import codebooks
from tests.llm.conftest import same_rows


def plain(rows, parts, entries, rounds):
    rows = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[nearest(c[p], books[p])[1]].append(c[p])
            for k, own in members.items():
                books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)], books


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    rows = [(10 * i, [round(rng.gauss(0, 0.3), 2) for _ in range(12)]) for i in range(300)]
    odd = [None, [], [0.5] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [-7.25] * 12, [0.0] * 12, [0.0] * 12]
    return rows + [(3000 + i, v) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def frame(spark, vectors):
    """With further columns whose names the operator uses itself."""
    schema = "vec_id long, embedding array<double>, row string, vector int, codes int, code int"
    return spark.createDataFrame([(i, v, "r", None, 1, 2) for i, v in vectors], schema).repartition(4)


@pytest.mark.parametrize("parts,entries,rounds,block", [(4, 16, 6, 1 << 22), (3, 5, 2, 240), (1, 400, 1, 1 << 22)])
def test_equals_plain_arithmetic(frame, vectors, parts, entries, rounds, block, monkeypatch):
    monkeypatch.setattr(codebooks, "BLOCK", block)
    coded, books = codebooks.compress_vectors(frame, parts, min(entries, 256), rounds)
    expected, expected_books = plain(vectors, parts, min(entries, 256), rounds)
    same_rows(coded.select("vec_id", "code", "error").collect(), expected)
    assert books.tolist() == expected_books
    assert coded.columns == ["vec_id", "row", "vector", "codes", "code", "error"] and coded.filter("row <> 'r' or codes <> 1").count() == 0


def test_odd_tables(spark, frame):
    coded, books = codebooks.compress_vectors(frame.limit(0))
    assert coded.count() == 0 and books.size == 0
    mixed = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [1e30, -1e30])], "vec_id long, embedding array<double>")
    coded, books = codebooks.compress_vectors(mixed, parts=2)
    same_rows(coded.collect(), [(1, "0000", 0), (1, "0000", 0), (None, "0202", 0)])
    with pytest.raises(ValueError, match="do not divide"):
        codebooks.compress_vectors(mixed, parts=5)
