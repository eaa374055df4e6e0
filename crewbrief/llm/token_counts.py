"""Token counts by heap-and-linked-list byte-pair merging.

A word's symbols form a linked list and its adjacent pairs a heap by merge
rank. Popping the lowest pair joins two symbols; what is left when no pair has
a rank is the count: initial symbols minus merges. No token ids are made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from crewbrief.llm.batches import in_small_batches, text_slices
from crewbrief.llm.word_bpe import WordBpe

#: Distinct words remembered by a worker, and the longest word worth remembering; neither changes a count.
CACHE_WORDS, CACHE_CHARS = 400_000, 40


class TokenCounter:
    """Counts tokens of texts under one vocabulary; remembers short words."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.ranks = {pair: rank for rank, pair in enumerate(bpe.merges)}
        self.seen: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word."""
        symbols: list[str | None] = self.bpe.spell(word)
        n = len(symbols)
        if n == 1:
            return 1
        ranks = self.ranks
        heap = [(rank, i, i + 1) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = 0
        while heap:
            rank, left, right = heappop(heap)
            # A pair is stale once either side was merged: the left is gone or grew, or has another neighbour.
            if symbols[left] is None or after[left] != right or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] += symbols[right]
            symbols[right] = None
            merges += 1
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                if (rank := ranks.get((symbols[left], symbols[follower]))) is not None:
                    heappush(heap, (rank, left, follower))
            if (leader := before[left]) >= 0 and (rank := ranks.get((symbols[leader], symbols[left]))) is not None:
                heappush(heap, (rank, leader, left))
        return n - merges

    def text(self, text: str) -> int:
        """Tokens of a text, special tokens inside it counting one each."""
        total, seen = 0, self.seen
        for mark, words in self.bpe.parts(text):
            counts = [seen.get(w) for w in words]
            if None in counts:
                for at, count in enumerate(counts):
                    if count is None:
                        word = words[at]
                        counts[at] = count = self.word(word)
                        if len(word) <= CACHE_CHARS:
                            seen[word] = count
            total += sum(counts) + (mark is not None)
        if len(seen) > CACHE_WORDS:
            seen.clear()
        return total


def count_tokens(docs: DataFrame, path: str, limit: int = 2048, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    A null text counts as empty, with no bytes and no tokens; repeated rows give
    repeated results and other columns are left out. ``path`` is read once, by the
    driver, and the vocabulary (fixed by the file) is broadcast.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(WordBpe(path)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            tokens = [counter.value.text(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                key: batch.column("key"), "n_bytes": pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    kind = docs.schema[key].dataType.simpleString()
    columns = in_small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text"))
    return columns.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
