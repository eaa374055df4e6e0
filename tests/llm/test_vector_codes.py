"""Vector codes against a plain form of Lloyd's algorithm that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from crewbrief.llm import vector_codes as module
from crewbrief.llm.vector_codes import encode_vectors, learn_codebooks, nearest_entries


def plain(rows, parts, entries, rounds, scale=256):
    """Rows (id, vector) to {id: (code, error)} and the digest of the codebooks."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in sorted(rows)]
    width = len(whole[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in whole]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            found = [nearest(v[p], book) for _, v in cut]
            for e in set(found):
                near = [v[p] for (_, v), f in zip(cut, found) if f == e]
                book[e] = [sum(c) // len(near) for c in zip(*near)]
    codes = {}
    for i, v in cut:
        code = [nearest(v[p], book) for p, book in enumerate(books)]
        codes[i] = bytes(code), sum(distance(v[p], books[p][c]) for p, c in enumerate(code))
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def made_up_vectors(dice, n, length):
    return [(i, [round(dice.gauss(dice.choice([0, 1]), 0.2), 1) for _ in range(length)]) for i in range(n)]


@pytest.mark.parametrize("block, large", [(16_384, None), (50, None), (50, 1e12), (50, 3e38)])
def test_like_plain_lloyd(spark, monkeypatch, block, large):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    rows = made_up_vectors(random.Random(8), 300, 12)
    if large:
        rows[70][1][5] = -large
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'a' as code", "1 as x", "2 as id")
    books = learn_codebooks(df, parts=4, entries=16)
    got = {r.vec_id: (bytes(r.code), r.error) for r in encode_vectors(df, books).collect()}
    want, digest = plain(rows, 4, 16, 2)
    assert got == {i: (code, error if error < 2**63 else None) for i, (code, error) in want.items()}
    assert books.digest() == digest


def test_nearest_entries_with_ties_and_repeats():
    dice = np.random.default_rng(1)
    for n, k in ((1, 1), (3, 5), (100, 7), (1000, 64)):
        points, entries = dice.integers(-4, 5, (n, 3)), dice.integers(-4, 5, (k, 3))
        codes, sums, counts = nearest_entries(points, entries)
        want = ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
        assert (codes == want).all() and (counts == np.bincount(want, minlength=k)).all()
        assert all((sums[e] == points[want == e].sum(0)).all() for e in range(k))


def test_odd_rows(spark):
    rows = [(3, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0]), (6, []), (None, [5.0, 5.0]),
            (7, [1.0]), (3, [1.0, 2.0]), (8, [-0.001, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    books = learn_codebooks(df, parts=2, entries=4, rounds=0)
    got = sorted((r.vec_id or -1, bytes(r.code), r.error) for r in encode_vectors(df, books).collect())
    assert got == [(-1, b"\x00\x00", 1024**2 + 768**2), (3, b"\x00\x00", 0), (3, b"\x00\x00", 0), (8, b"\x02\x00", 0)]
    assert encode_vectors(df.limit(0), learn_codebooks(df.limit(0))).count() == 0
