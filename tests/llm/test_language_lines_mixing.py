"""Language identification, shared lines and source mixing on small rows and the sf0.01 documents."""

import math

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from crewbrief.llm import language
from crewbrief.llm.language import ContextTrees, identify_language, learn_languages
from crewbrief.llm.mixing import fair_slots, in_training_order, mix_sources
from crewbrief.llm.site_lines import remove_shared_lines


def test_held_out_language_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learn_languages(docs.where(~held), per_language=60)
    found = identify_language(docs.where(held), trees)
    assert found.where("score < 0 or score > 1").count() == 0
    assert found.where("lang = lang_pred").count() / found.count() > 0.97


def test_code_lengths_are_probabilities_in_every_context():
    codes = np.array([0x61626364, 0x61626365, 0x00616263, 0x62636465])
    trees = ContextTrees(["x"], [(codes, np.array([3, 1, 2, 1]))], np.array([0, *range(0x61, 0x67)]))
    assert np.allclose(np.exp2(-trees.bits[:, 0]).reshape(-1, trees.size).sum(1), 1, atol=1e-5)


def code_length(text, training):
    """Bits of a text by prediction by partial matching, worked out byte by byte from the training texts."""
    symbols = lambda t: [0, 0, 0, *(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 0 for b in t.encode()), 0, 0, 0]
    seen = sorted({s for t in [x for texts in training.values() for x in texts] for s in symbols(t)})
    alphabet = [*seen, "other"]

    def bits(texts):
        counts = {}
        for s in map(symbols, texts):
            for i in range(3, len(s)):
                for n in range(4):
                    counts.setdefault(tuple(s[i - n:i]), {}).setdefault(s[i], 0)
                    counts[tuple(s[i - n:i])][s[i]] += 1

        def chances(context):
            shorter = dict.fromkeys(alphabet, 1 / len(alphabet)) if context is None else chances(context[1:] if context else None)
            here = counts.get(context, {})
            left = sum(p for s, p in shorter.items() if s not in here)
            total, kinds = sum(here.values()), len(here) if left > 0 else 0
            return {s: here[s] / (total + kinds) if s in here else kinds / (total + kinds) * p / left for s, p in shorter.items()} if here else shorter

        s = [x if x in seen else "other" for x in symbols(text)]
        return -sum(math.log2(chances(tuple(s[i - 3:i]))[s[i]]) for i in range(3, len(s)))

    return {lang: bits(texts) for lang, texts in training.items()}


def test_languages_by_code_lengths_worked_out_by_hand(spark, monkeypatch):
    monkeypatch.setattr(language, "GROUP", 2)  # two passes over the texts
    training = {"en": ["The thing that they thought", "this"], "de": ["Der Hund und die Katze", "dies"], "fr": ["le chien et le chat où"]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, texts in training.items() for t in texts)]
    rows += [(10 + i, t, None) for i, t in enumerate(["the hat", "die Zange", "où est le chat?", "x", "жук", "l" * 50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for r in identify_language(docs, learn_languages(docs)).collect():
        bits = code_length(r.text, training)
        assert r.lang_pred == min(bits, key=bits.get)
        assert math.isclose(r.score, 1 / sum(2 ** (min(bits.values()) - b) for b in bits.values()), rel_tol=1e-3)


def test_every_label_is_learned(spark):
    rows = [(i, f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 4} " * 5, f"l{i:03}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert identify_language(docs, learn_languages(docs)).where("lang_pred <> lang").count() == 0


def test_language_of_odd_texts(spark):
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, "123 !! ½", None, "a"), (4, "the thing", "en", "b"), (4, "le chien", "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {(r.doc_id, r.text): (r.lang_pred, r.score) for r in identify_language(docs, learn_languages(docs)).collect()}
    assert [got[k][0] for k in sorted(got, key=lambda k: (k[0], k[1] or ""))] == ["und", "und", "und", "fr", "en"]
    assert got[1, None][1] == 0
    nothing = identify_language(docs, learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_lines_on_many_sites_go_and_copies_stay(spark):
    rows = [(i, f"Own line {i}.\nAll rights reserved.\nMore {i}.", f"s{i % 12}", i) for i in range(48)]
    rows += [(100 + i, "A copied text.\nWith two lines.", f"s{i % 12}", i) for i in range(24)]
    rows += [(200 + i, f"Start {i}\nOn nine sites only\nEnd {i}", f"s{i % 9}", i) for i in range(27)]
    rows += [(300, None, "s1", 0), (301, "", None, 0), (302, "\n \n", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed long")
    got = {r.doc_id: r for r in remove_shared_lines(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        assert got[i].text == (f"Own line {i}.\nMore {i}." if i < 48 else text)
        assert got[i].n_removed == (i < 48)
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_fixed_passages_go_whatever_their_neighbours_and_copies(spark):
    # Made-up rows: a footer of three lines on twelve sites, and 200 copies of one text that ends with it.
    footer = "Terms of use apply.\nAll rights reserved.\nContact the editor."
    own = {i: f"Story {i} tells of number {i} and how {i} went to town {i} with friend {i} on day {i} of year {i}." for i in range(36)}
    copied = "A long tale that many sites took over word for word, of a miller and his seven sons.\nIt ends well for all of them but one."
    rows = [(i, f"{text}\n{footer}", f"s{i % 12}") for i, text in own.items()]
    rows += [(100 + i, f"{copied}\n{footer}", f"s{i % 12}") for i in range(200)]
    got = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == own | {100 + i: copied for i in range(200)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 60), st.floats(0.05, 10)), min_size=1, max_size=8))
def test_no_source_strays_by_a_block(sources):
    blocks, weights = map(np.array, zip(*sources))
    source, block, slot = fair_slots(blocks, weights)
    assert sorted(slot) == list(range(blocks.sum()))
    # The ideal schedule, advanced by whole slots and by sources running out.
    had, ideal, order = np.zeros(len(blocks)), np.zeros(len(blocks)), source[np.argsort(slot)]
    for now in range(int(blocks.sum())):
        room = 1.0
        while room > 1e-9:
            live = np.where(blocks - ideal > 1e-9, weights, 0)
            if not live.any():
                break
            step = min(room, *[(blocks[i] - ideal[i]) * live.sum() / live[i] for i in np.flatnonzero(live)])
            ideal += live / live.sum() * step
            room -= step
        had[order[now]] += 1
        assert np.abs(had - ideal).max() < 1 + 1e-3


def test_mixing_keeps_every_row_and_meets_weights(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else ("small" if i % 20 else None), i) for i in range(4000)] + [(None, None, "big", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    mixed = mix_sources(docs, {"big": 2.0, "small": 1.0}, blocks=200).collect()
    assert sorted(str(r.doc_id) for r in mixed) == sorted(str(r[0]) for r in rows)
    early = [r for r in mixed if r.slot < 20]
    share = sum(r.source == "small" for r in early) / len(early)
    assert math.isclose(share, 0.25, abs_tol=0.1)
    assert in_training_order(mix_sources(docs)).columns == ["doc_id", "text", "source"]
    assert mix_sources(docs.limit(0)).count() == 0
