"""Language identification by prediction by partial matching.

Every language has a byte context tree of up to three bytes, with counts from
labelled documents that stay frozen afterwards. A byte's code length comes from
the longest context seen before it; a byte unseen there pays the escape
probability and is predicted by the next shorter context. The language that
codes the whole text in the fewest bits is the prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crewbrief.llm.batches import in_small_batches, text_slices
from crewbrief.session import cut_lineage

LETTER = regex.compile(r"\p{L}").search
UNKNOWN = "und"
#: Languages whose trees are held in memory together. More of them take a pass over the texts for each further group.
GROUP = 32
#: Labels that are sent to every executor, a few megabytes at most.
SHORT_LIST = 50_000


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """Bytes with upper-case ASCII folded, and everything that is neither a letter nor beyond ASCII as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not 97 <= table[b] <= 122]] = 0
    return table[data]


def padded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts, each after three gaps (its first contexts), and where each text starts."""
    encoded = [t.encode("utf-8") for t in texts]
    data = np.frombuffer(b"   " + b"   ".join(encoded) + b"   ", np.uint8)
    starts = np.cumsum([3, *(len(e) + 3 for e in encoded)])
    return byte_symbols(data), starts


class ContextTrees:
    """Code lengths of each language: a row per context, a column per symbol."""

    def __init__(self, languages: list[str], grams: list[tuple[np.ndarray, np.ndarray]], seen: np.ndarray):
        """``grams``: for each language the four-byte codes seen in it and their counts; ``seen``: the symbols of all languages, sorted."""
        self.languages = languages
        #: Symbols never seen in training share one class, after those seen.
        self.classes = np.full(256, len(seen), np.int64)
        self.classes[seen.astype(np.int64)] = np.arange(len(seen))
        size = self.size = len(seen) + 1
        parts = [[self.classes[(codes >> s) & 255] for s in (24, 16, 8, 0)] for codes, _ in grams]
        long = np.unique(np.concatenate([(a * size + b) * size + c for a, b, c, _ in parts] or [[]]).astype(np.int64))
        # A context of three bytes that no language saw leads to the row of its last two.
        self.rows = np.tile(np.arange(size * size, dtype=np.int32), size)
        self.rows[long] = size * size + np.arange(len(long), dtype=np.int32)
        self.bits = np.empty(((size * size + len(long)) * size, len(grams)), np.float32)
        for k, ((_, counts), (a, b, c, d)) in enumerate(zip(grams, parts)):
            count = lambda codes, n: np.bincount(codes, counts, n * size).reshape(n, size)
            flat = np.full((1, size), 1 / size)
            order0 = blend(count(d, 1), flat)
            order1 = blend(count(c * size + d, size), order0)
            order2 = blend(count((b * size + c) * size + d, size * size), np.tile(order1, (size, 1)))
            row = np.searchsorted(long, (a * size + b) * size + c)
            order3 = blend(count(row * size + d, len(long)), order2[long % (size * size)])
            self.bits[:, k] = -np.log2(np.concatenate([order2, order3])).ravel()

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        symbols, starts = padded(texts)
        c, size = self.classes[symbols], self.size
        node = self.rows[(c[:-3] * size + c[1:-2]) * size + c[2:-1]].astype(np.int64)
        bits = self.bits[node * size + c[3:]]
        # From the text's start over the gaps that end it, which a text of no bytes has alone.
        return np.add.reduceat(bits, starts[:-1] - 3, axis=0, dtype=np.float64)


def blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities in each context: counted ones, and the escape share by the shorter context.

    The escape probability is distinct / (total + distinct) and is spread over the
    symbols unseen in the context; a context never seen is the shorter one itself.
    """
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(1, keepdims=True)
    kinds = np.where(left > 0, kinds, 0)
    escaped = kinds / np.maximum(total + kinds, 1) * unseen / np.maximum(left, 1e-300)
    return np.where(total > 0, counts / np.maximum(total + kinds, 1) + escaped, shorter)


def learn_languages(docs: DataFrame, per_language: int = 1500) -> list[ContextTrees]:
    """Fit context trees on labelled documents (columns doc_id, text, lang; nulls are left out).

    Every label is learned, from about ``per_language`` whole documents picked by a hash of
    doc_id. The trees come in groups of GROUP languages.
    """
    labelled = in_small_batches(docs).where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = cut_lineage(labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n")))
    # Texts stay where they are as long as the list of labels is a short one.
    sizes = F.broadcast(sizes) if sizes.count() <= SHORT_LIST else sizes
    picked = labelled.join(sizes, F.col("lang") == F.col("_lang")).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < per_language / F.col("_n") * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                s = padded([text])[0].astype(np.int64)
                codes = np.unique((s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:], return_counts=True)
                totals.setdefault(lang, []).append(np.stack(codes))
        for lang, found in totals.items():
            codes, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([f[1] for f in found])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes)), "code": codes, "n": counts})

    grams = cut_lineage(picked.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
                        .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    symbols = F.explode(F.array(*[F.shiftright("code", k).bitwiseAND(F.lit(255)) for k in (24, 16, 8, 0)]))
    seen = np.array(sorted(r[0] for r in grams.select(symbols.alias("symbol")).distinct().collect()), np.int64)
    names = sorted(r["lang"] for r in grams.select("lang").distinct().collect())
    groups = []
    for at in range(0, len(names), GROUP):
        group = names[at:at + GROUP]
        by = {lang: part for lang, part in grams.where(F.col("lang").isin(group)).toPandas().groupby("lang")}
        groups.append(ContextTrees(group, [(by[n]["code"].to_numpy(), by[n]["n"].to_numpy()) for n in group], seen))
    return groups


def identify_language(docs: DataFrame, groups: list[ContextTrees], text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (the language's share of the probability, 0 to 1).

    A text that is null or has no letter gives 'und' and 0, as does every text when
    nothing was learned. Only the text decides; existing columns of these two names
    are replaced, all others stay.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not groups:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = in_small_batches(docs).select(*kept, F.lit(None).cast(BEST).alias("_best"))
    for number, trees in enumerate(groups):
        # Each group's trees are dropped from memory before the next ones are sent out.
        found = (cut_lineage(found) if number else found).select(*kept, better_language(trees)(F.col(text), F.col("_best")).alias("_best"))
    known = F.col("_best.lang").isNotNull()
    return found.select(*kept, F.when(known, F.col("_best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(known, 1 / F.col("_best.total")).otherwise(0.0).alias("score"))


#: The language that codes a text in the fewest bits so far, these bits, and the probability of all languages so far in units of its own.
BEST = "struct<lang: string, bits: double, total: double>"


def better_language(trees: ContextTrees) -> Callable[[Column, Column], Column]:
    """A function of texts and their BEST so far that also weighs up the languages of ``trees``."""
    model = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf(BEST)
    def weigh(column: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        table = pa.RecordBatch.from_pydict({"text": pa.array(column, pa.string())})
        names, least, totals = [], [], []
        for batch in text_slices([table]):
            texts = batch.column("text").to_pylist()
            known = np.array([bool(LETTER(t)) for t in texts])
            bits = model.value.lengths(texts) if known.any() else np.zeros((len(texts), 1))
            names += [model.value.languages[b] if k else None for b, k in zip(bits.argmin(1), known)]
            least.append(bits.min(1))
            totals.append(np.exp2(np.maximum(least[-1][:, None] - bits, -1000)).sum(1))
        own = pd.DataFrame({"lang": pd.Series(names, dtype=object), "bits": np.concatenate([[], *least]), "total": np.concatenate([[], *totals])})
        first = before["bits"].isna().to_numpy() | own["lang"].isna().to_numpy()
        gap = np.where(first, 0, own["bits"] - before["bits"])
        better = first | (gap < 0)
        share = np.exp2(np.maximum(-np.abs(gap), -1000))
        return pd.DataFrame({"lang": np.where(better, own["lang"], before["lang"]), "bits": np.where(better, own["bits"], before["bits"]),
                             "total": np.where(first, own["total"], np.where(better, own["total"] + before["total"] * share, before["total"] + own["total"] * share))})

    return weigh
