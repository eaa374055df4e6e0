"""Fingerprints and vector search against plain versions."""

import hashlib

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from crewbrief.llm.vector_search import BitSlices, top_scores
from crewbrief.llm.versions import differences, fingerprint_edits, likeness, paragraph_digests


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 400)), st.sets(st.integers(1, 400))), min_size=1, max_size=5))
def test_peeling_recovers_every_difference(pairs):
    side = lambda k: (np.array([x for p in pairs for x in sorted(p[k])], np.uint64), np.array([i for i, p in enumerate(pairs) for _ in p[k]], np.int64))
    digests, owner, sign = differences(side(0), side(1), len(pairs))
    got = set(zip(digests.tolist(), owner.tolist(), sign.tolist()))
    assert got == {(x, i, 1) for i, (a, b) in enumerate(pairs) for x in a - b} | {(x, i, -1) for i, (a, b) in enumerate(pairs) for x in b - a}
    assert np.allclose(likeness(side(0), side(1), len(pairs)), [len(a & b) / len(a | b) if a | b else 1 for a, b in pairs])


def test_edits_by_descending_key(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-5, None), (-6, ""), (-7, "ab\nc"), (10**9, "é🙂x")], docs.schema)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.unionByName(odd).collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprint_edits(docs.unionByName(odd)).collect()}
    assert len(got) == len(rows)
    prints = {}
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half, r = len(text) // 2, got[key]
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) >= (text == edited)
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
    assert len(set(prints.values())) > 0.99 * len(prints)
    better = sum(got[k].near_edited > got[k].near_next for k, t in rows if len(t) > 300)
    assert better > 0.9 * sum(len(t) > 300 for _, t in rows)


def test_small_tables_of_versions(spark):
    one = spark.createDataFrame([(1, "Alone here.")], "doc_id long, text string")
    assert fingerprint_edits(one).first().near_next == 1
    assert fingerprint_edits(one.limit(0)).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (3, "c d"), (3, "c d"), (3, "c d")], "doc_id long, text string")
    assert fingerprint_edits(repeated).count() == 4
    assert len(paragraph_digests(["", " \n"])[0]) == 0


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 150), st.integers(1, 6), st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1, 9, 900]))
def test_bit_slices_find_the_best_rows(n, width, seed, k, spread):
    dice = np.random.default_rng(seed)
    rows, query = dice.integers(-spread, spread + 1, (n, width)), dice.integers(-spread, spread + 1, width)
    at, scores = BitSlices(rows).top(query, k)
    exact = rows @ query
    bound = np.sort(exact)[::-1][min(k, n) - 1]
    assert set(at) == set(np.flatnonzero(exact >= bound)) and (scores == exact[at]).all()


def test_top_scores_like_all_pairs(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    odd = spark.createDataFrame([(1000, None), (1100, []), (1200, [None] * 64), (1300, [float("nan")] * 64), (1400, [100_000.0] + [0.5] * 63), (1401, [-70_000.0] * 64), (1500, [0.0] * 64), (1600, [1.0, 2.0])], vectors.schema)
    vectors = vectors.unionByName(odd)
    good = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) for r in vectors.collect()
            if r.vec_id < 1000 or r.vec_id in (1400, 1401, 1500)}
    ids = np.array(sorted(good))
    matrix = np.stack([good[i] for i in ids])
    expected = set()
    for q in ids[ids % 100 == 0]:
        scores = matrix @ good[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        expected |= {(int(q), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    found = top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    assert set(map(tuple, found.collect())) == expected
    assert top_scores(vectors.limit(0), vectors).count() == 0


def test_scores_beyond_a_long_are_ranked(spark):
    rows = [(0, [1e20, 0.0]), (1, [1e25, 1.0]), (2, [1e22, 1.0]), (3, [-1e30, 1.0]), (4, [1e-3, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as beyond", "2 as x")
    found = sorted(map(tuple, top_scores(vectors, vectors.where("vec_id = 0")).collect()))
    assert [(rank, i) for _, rank, i, _ in found] == [(1, 1), (2, 2), (3, 4), (4, 3)]
    assert [score for *_, score in found] == [2**63 - 1, 2**63 - 1, 2**63 - 1, 1 - 2**63]
