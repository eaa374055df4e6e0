"""Near-copy groups against a brute-force comparison of all pairs."""

import random
import re

from crewbrief.llm import near_copies as module
from crewbrief.llm.components import connected_components
from crewbrief.llm.near_copies import keep_one_of_each, near_copies


def brute_force(rows, size, percent=80):
    """Rows (id, text) to {id: (n_shingles, component)} by comparing every pair."""
    sets = {}
    for i, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    by = {}
    for i in ids:
        for s in sets[i]:
            by.setdefault(s, []).append(i)
    for i in ids:
        for j in {j for s in sets[i] for j in by[s] if j < i}:
            common = len(sets[i] & sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "2 as id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size).collect()}
    assert got == brute_force(rows, size)


def test_sf001_documents_like_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows, 4)


def test_families_of_edits_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)  # many blocks for the larger groups
    dice = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "É a"), (6, "é a"), (7, "word " * 3000), (8, "word " * 50)]
    for family in range(4):
        base = [f"w{dice.randrange(900)}" for _ in range(60 + 40 * family)]
        for _ in range(25):
            words = list(base)
            for _ in range(dice.randrange(0, 7)):
                words[dice.randrange(len(words))] = f"x{dice.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    check(spark, rows, 4)


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (6, "A b c d e f"), (6, "A b c d e f")], "doc_id long, text string")
    assert near_copies(docs.limit(0)).count() == 0
    got = sorted(((r.doc_id, r.component_id) for r in near_copies(docs).collect()), key=str)
    assert got == [(5, 5), (6, 5), (6, 5), (None, 5)]
    docs = docs.unionByName(docs.selectExpr("doc_id", "CASE WHEN doc_id = 6 THEN 'other words than before' ELSE text END AS text"))
    assert sorted((r.doc_id or -1) for r in keep_one_of_each(docs.where("doc_id is null or doc_id = 5")).collect()) == [-1, 5]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
