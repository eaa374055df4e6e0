"""SimHash groups against fingerprints worked out one by one and compared in all pairs."""

import random
import re

import pytest
import xxhash

from crewbrief.llm import simhash as module
from crewbrief.llm.simhash import fingerprint, fingerprint_groups


def plain_fingerprint(text, size=3):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    runs = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 or rows[i][0] == rows[j][0]:
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, f"{prints[i]:016x}", least[find(i)]) for i, (key, _) in enumerate(rows))


def families(dice):
    """Texts of few distinct shingles, whose fingerprints often differ in a bit or two."""
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "É a"), (6, "é a"), (7, "word " * 3000), (7, "another text")]
    for _ in range(8):
        base = [f"w{dice.randrange(900)}" for _ in range(400)]
        for _ in range(12):
            words = list(base)
            words[dice.randrange(len(words))] = f"x{dice.randrange(10**6)}"
            rows.append((len(rows) + 1, " ".join(words)))
    return rows


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "'' as print", "2 as id")
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in fingerprint_groups(docs).collect())
    assert got == brute_force(rows)


@pytest.mark.parametrize("largest", [1500, 3])
def test_families_like_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(module, "LARGEST_POSTING", largest)  # 3: most postings count as crowded
    check(spark, families(random.Random(4)))


def test_pieces_of_a_long_text(monkeypatch):
    dice = random.Random(2)
    text = "".join(dice.choice(["Ab", "c", " ", "\n", "dé"]) for _ in range(3000))
    whole = fingerprint(text.encode(), 3)
    assert whole == plain_fingerprint(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(module, "PIECE_BYTES", size)
        assert fingerprint(text.encode(), 3) == whole
        assert fingerprint(b" one   two ", 3) == plain_fingerprint("one two")


def test_every_close_pair_has_a_chain():
    import numpy as np

    bits = [1 << k for k in range(64)]
    differ = np.array([0, *bits, *(a | b for a in bits for b in bits)], np.uint64)
    assert module.chained(differ).all()


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x"), (5, "a b c"), (6, "A b c")], "doc_id long, text string")
    assert fingerprint_groups(docs.limit(0)).count() == 0
    got = sorted(((r.doc_id, r.component_id) for r in fingerprint_groups(docs).collect()), key=str)
    assert got == [(5, 5), (6, 5), (None, 5), (None, None)]
