"""Scoring documents by cross-entropy difference.

Two bigram models over one vocabulary, every word of the corpus, are counted: one
from the target documents, one from all documents, scaled to the size of the target. A
document's score is its mean loss per token under the target model less that under
the background model; the lower it is, the more the document reads like the target.

The models grow with the corpus, so they stay distributed. Documents are dealt to
blocks; a block puts out each of its distinct words and word pairs once, gets back
their counts in the corpus, and scores its documents with these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from crewbrief.llm.batches import in_small_batches, text_slices
from crewbrief.llm.word_hashes import SpanHasher, scramble, split_words

#: Text in a block, and text for each part into which the corpus' words and pairs are divided by hash.
BLOCK_BYTES, PART_BYTES = 4_000_000, 16_000_000
#: The token at a text's edges, and the entry that counts all tokens.
EDGE, TOTAL = np.uint64(1), np.uint64(2)
#: Words that a text may use: those never seen share the probability of one word each.
OPEN_WORDS = 2**20


def tokens_and_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens and of each with the one before it, and the number of tokens of each text.

    A text's tokens are its words, ASCII letters without case, and its end.
    """
    words = split_words(texts)
    edges = words.first + np.arange(len(words.first))
    tokens = np.full(len(words.starts) + len(edges), EDGE)
    inner = np.ones(len(tokens), bool)
    inner[edges] = False
    tokens[inner] = SpanHasher(words.data, fold=True)(words.starts, words.ends)
    return tokens[1:], scramble(tokens[:-1] * np.uint64(3) + tokens[1:]), np.diff(edges)


def with_target(rows: pa.Table) -> pa.Table:
    """A block's documents with a column target: whether a marking row names their key."""
    docs, marks = (rows.filter(pc.equal(rows.column("mark"), mark)) for mark in (False, True))
    return docs.append_column("target", pc.is_in(docs.column("key"), marks.column("key").combine_chunks()))


def block_grams(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All tokens and pairs of a block, TOTAL for each token, and whether each stands in a target document."""
    grams, marks = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for batch in text_slices(docs.to_batches()):
        tokens, pairs, n = tokens_and_pairs(batch.column("text"))
        grams += [tokens, pairs, np.full(len(tokens), TOTAL)]
        marks += [np.repeat(batch.column("target").to_numpy(zero_copy_only=False), n)] * 3
    return np.concatenate(grams), np.concatenate(marks)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as eight byte planes: those of small numbers are mostly zeros, which shuffles compress away."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each packed value."""
    return [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for p in packed.to_pylist()]


def corpus_counts(shares: pa.Table) -> pa.Table:
    """Replace the counts that blocks sent for one part of all grams by those of the corpus, in the same order."""
    grams = [np.cumsum(steps) for steps in unpack(shares.column("grams"))]
    ends = np.cumsum([len(g) for g in grams])[:-1]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = {c: np.bincount(at, np.concatenate(unpack(shares.column(c))))[at] for c in ("target", "every")}
    return pa.table({"block": shares.column("block"), "part": shares.column("part"),
                     **{c: pa.array(map(pack, np.split(n, ends)), pa.binary()) for c, n in totals.items()}})


def own_counts(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the text that each gram stands in holds it."""
    _, at, n = np.unique(scramble(grams + scramble(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    return n[at]


def losses(pair: np.ndarray, before: np.ndarray, token: np.ndarray, total: np.ndarray, base: np.ndarray,
           weight: float = 20.0) -> np.ndarray:
    """Bits of each token, from the counts of its pair, of the token before it, of itself and of all tokens.

    Pairs are smoothed by ``weight`` tokens of the single-token model, and that by as many of ``base``.
    """
    single = (token + weight * base) / (total + weight)
    return -np.log2((pair + weight * single) / (before + weight))


def score_documents(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_tokens, target_loss, background_loss (bits per token), score (their difference).

    ``target`` holds the keys of the target documents. A document's own words are taken
    out of both models before it is scored, so that target documents have no advantage
    over others. Null, empty and blank texts have no words: they are scored on the text's
    end alone, and n_tokens is 1. Without target documents every score is 0. Repeated rows
    give repeated results.
    """
    kind = docs.schema[key].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    block = F.pmod(F.xxhash64("key", "text"), F.lit(size // BLOCK_BYTES + 1))
    texts = in_small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text")).select(block.alias("block"), "key", "text")
    # Only keys meet the target's keys; those found go to the blocks that hold them, beside the texts.
    marks = texts.select("block", "key").join(target.select(target[key].alias("_target")), F.col("key") == F.col("_target"), "left_semi")
    rows = texts.withColumn("mark", F.lit(False)).union(marks.distinct().select("block", "key", F.lit(None).cast("string"), F.lit(True)))

    def send(docs: pa.Table) -> pa.Table:
        grams, marks = block_grams(with_target(docs))
        names, at, every = np.unique(grams, return_inverse=True, return_counts=True)
        part = (names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        names, target, every = (np.split(c, starts[1:]) for c in (names, np.bincount(at, marks, len(names)), every))
        steps = [np.diff(n, prepend=np.uint64(0)) for n in names]  # smaller than the sorted hashes themselves
        packed = [pa.array(map(pack, column), pa.binary()) for column in (steps, target, every)]
        block = np.full(len(starts), docs.column("block")[0].as_py(), np.int64)
        return pa.table([pa.array(block), pa.array(part[starts].astype(np.int64)), *packed], ["block", "part", "grams", "target", "every"])

    # A gram comes once from each block at most: a tiny share of its part, however common it is.
    models = (rows.groupBy("block").applyInArrow(send, "block long, part long, grams binary, target binary, every binary")
              .groupBy("part").applyInArrow(corpus_counts, "block long, part long, target binary, every binary"))

    def score(part: pa.Table, model: pa.Table) -> pa.Table:
        part, model = with_target(part), model.sort_by("part")
        grams = np.unique(block_grams(part)[0])
        counts = np.stack([np.concatenate(unpack(model.column(c))) for c in ("target", "every")])
        found = []
        for batch in text_slices(part.to_batches()):
            tokens, pairs, n = tokens_and_pairs(batch.column("text"))
            at = np.repeat(np.arange(len(n)), n)
            # The document's own share, of the target model only if it belongs to the target.
            share = np.stack([batch.column("target").to_numpy(zero_copy_only=False)[at], np.ones(len(at), bool)])
            pair, token = (counts[:, np.searchsorted(grams, g)] - share * own_counts(g, at) for g in (pairs, tokens))
            total = counts[:, [np.searchsorted(grams, TOTAL)]] - share * n[at]
            starts = np.cumsum(n) - n
            before = np.roll(token, 1, axis=1)
            before[:, starts] = token[:, starts + n - 1]  # an edge stands before a text's first token, as at its end
            base = (token[1] + 1) / (total[1] + OPEN_WORDS)
            scale = total[0] / np.maximum(total[1], 1)
            near, far = (np.add.reduceat(losses(*c, base), starts) / n for c in (
                (pair[0], before[0], token[0], total[0]), (pair[1] * scale, before[1] * scale, token[1] * scale, total[0])))
            found.append(pa.table({key: batch.column("key"), "n_tokens": n, "target_loss": near, "background_loss": far,
                                   "score": near - far}))
        return pa.concat_tables(found)

    return rows.groupBy("block").cogroup(models.groupBy("block")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens long, target_loss double, background_loss double, score double")
