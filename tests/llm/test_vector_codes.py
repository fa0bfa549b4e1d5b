"""Vector codes against plain k-means over all entries, written without Spark."""

from __future__ import annotations

import math
import random

import numpy as np

from trendhouse.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Compare every part with every entry."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in points.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(books[p]))
                    for p, part in enumerate(v)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                members = [cut[i][p] for i, best in found.items() if best[p][1] == k]
                if members:
                    books[p][k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: (bytes(k for _, k in best), sum(d for d, _ in best)) for i, best in assign().items()}, books


def test_codes_equal_plain_kmeans(spark):
    made = random.Random(5)
    # few distinct values, so that many distances tie
    vectors = {i: [made.randrange(-6, 7) / 64 for _ in range(8)] for i in range(300)}
    odd = [(1000, None, 1), (1001, [0.1, None] * 4, 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] * 8, None)]
    rows = [(i, v, i % 3) for i, v in vectors.items()] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, codes int").repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=12, rounds=3)
    expected, plain_books = plain_codes(vectors, 4, 12, 3)
    assert {r["row"]["vec_id"]: (bytes(r["codes"]), r["error"]) for r in codes.collect()} == expected
    assert books.tolist() == plain_books


def test_fewer_vectors_than_entries_and_uneven_lengths(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, []), (3, [])], "vec_id long, embedding array<double>")
    codes, books = compress_vectors(table, parts=2)
    assert books.shape == (2, 4, 1)
    assert sorted((r["row"]["vec_id"], r["error"]) for r in codes.collect()) == [(1, 0), (2, 0), (3, 0), (3, 0)]


def test_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert codes.count() == 0
    assert books.size == 0


def test_any_start_leads_to_the_nearest_entry():
    made = np.random.default_rng(3)
    points, entries = made.integers(-20, 20, (500, 3)), made.integers(-20, 20, (30, 3))
    plain = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for start in (0, 29):
        codes, distance = nearest_entries(points, np.full(500, start), entries, np.full(30, np.inf))
        assert (codes == plain.argmin(axis=1)).all()
        assert (distance == plain.min(axis=1)).all()
