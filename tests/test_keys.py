"""Numbering, dense ids and login allocation against brute-force models."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewbrief.operators.keys import allocate_dense_ids, allocate_logins
from crewbrief.operators.ranking import arrival_bucket, running_count, value_bucket


def lowest_free_model(taken: set[str], new: list[tuple[int, str]]) -> dict[int, str]:
    """Row-at-a-time model: each new row in turn takes base, else base_k for the smallest free k."""
    taken = set(taken)
    out = {}
    for key, base in new:
        login, k = base, 0
        while login in taken:
            k += 1
            login = f"{base}_{k}"
        taken.add(login)
        out[key] = login
    return out


def _allocate(spark, taken, new):
    taken_df = spark.createDataFrame([(t,) for t in taken] + [(None,)], "login string")
    rows = [(key, base, 100 + key // 3, key % 3) for key, base in new]
    new_df = spark.createDataFrame(rows, "id bigint, base string, seq bigint, pos int")
    return {r["id"]: r["login"] for r in allocate_logins(new_df, taken_df, ["id"]).collect()}


def test_gaps_are_filled(spark):
    got = _allocate(spark, ["Kim_A", "Kim_A_2"], [(0, "Kim_A"), (1, "Kim_A"), (2, "Kim_A")])
    assert got == {0: "Kim_A_1", 1: "Kim_A_3", 2: "Kim_A_4"}


def test_case_and_suffix_forms_are_distinct(spark):
    # Lower-cased, zero-padded and newline-ended logins do not block the stem.
    taken = ["kim_a", "Kim_A_01", "Kim_A\n", "Kim_A_1"]
    got = _allocate(spark, taken, [(0, "Kim_A"), (1, "Kim_A"), (2, "Lee_B")])
    assert got == {0: "Kim_A", 1: "Kim_A_2", 2: "Lee_B"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Kim_A", "Kim_", "Lee_B"]), st.integers(0, 6)), max_size=12),
       st.lists(st.sampled_from(["Kim_A", "Kim_", "Lee_B"]), min_size=1, max_size=10))
def test_matches_row_model(spark, taken_parts, new_bases):
    taken = {b if k == 0 else f"{b}_{k}" for b, k in taken_parts}
    new = list(enumerate(new_bases))
    assert _allocate(spark, taken, new) == lowest_free_model(taken, new)


def test_dense_ids_after_largest(spark):
    new = spark.createDataFrame([("b", 7, 0), ("a", 3, 1)], "jpnum string, seq bigint, pos int")
    got = {r["jpnum"]: r["jp_id"] for r in allocate_dense_ids(new, ["seq", "pos"], 5, "jp_id").collect()}
    assert got == {"a": 6, "b": 7}


def test_running_count_with_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows, spread over many buckets; weights are 0 or 1.
    rows = [("hot" if rng.random() < 0.8 else f"g{rng.randint(0, 5)}", seq, pos, rng.randint(0, 1))
            for seq in range(0, 3000, 7) for pos in range(3)]
    df = spark.createDataFrame(rows, "g string, seq bigint, pos int, w int")
    got = {(r["g"], r["seq"], r["pos"]): r["c"] for r in
           running_count(df, ["g"], ["seq", "pos"], "c", arrival_bucket(), weight=F.col("w")).collect()}
    want, sums = {}, {}
    for g, seq, pos, w in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        sums[g] = sums.get(g, 0) + w
        want[(g, seq, pos)] = sums[g]
    assert got == want


def test_value_buckets_split_large_keys(spark):
    df = spark.createDataFrame([("a", k) for k in [0, 1, 4095, 4096, 9000, 10 ** 12]], "g string, k bigint")
    got = sorted((r["k"], r["n"]) for r in running_count(df, ["g"], ["k"], "n", value_bucket("k")).collect())
    assert got == [(0, 1), (1, 2), (4095, 3), (4096, 4), (9000, 5), (10 ** 12, 6)]


def test_totals_summed_in_levels(spark):
    seqs = [0, 1, 63, 64, 300_000, 300_001, 10 ** 7, 10 ** 9]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r["seq"]: r["n"] for r in running_count(df, [], ["seq"], "n", arrival_bucket(), levels=2).collect()}
    assert got == {s: i + 1 for i, s in enumerate(seqs)}
