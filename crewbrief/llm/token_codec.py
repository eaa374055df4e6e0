"""BPE encoding and decoding with a pair occurrence index.

The new words of a batch stand in one array of symbols. An index maps each
adjacent pair to all its positions in that array; active pairs are merged in
ascending rank, each at all of its positions at once, and only the lists of
neighbouring pairs change.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from crewbrief.llm.batches import in_small_batches, text_slices
from crewbrief.llm.word_bpe import WordBpe

#: Distinct words remembered by a worker, and the longest word worth remembering; neither changes a result.
CACHE_WORDS, CACHE_CHARS = 300_000, 40


class TokenCodec:
    """Encodes texts to token ids and decodes ids to text under one vocabulary."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        ids = bpe.vocab
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(bpe.merges)}
        self.pairs = list(self.merges)
        self.tokens = {i: token for token, i in [*ids.items(), *bpe.special.items()]}
        self.seen: dict[str, tuple[int, ...]] = {}

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word, all words merged together."""
        ids, merges = self.bpe.vocab, self.merges
        symbols: list[int] = []
        starts = [0]
        for word in words:
            symbols += [ids[s] for s in self.bpe.spell(word)]
            symbols.append(-1)  # no pair reaches over a word's end
            starts.append(len(symbols))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        index: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if (merge := merges.get(pair)) is not None:
                index[merge[0]].append(at)
        active = list(index)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right = self.pairs[rank]
            merged = merges[left, right][1]
            positions = sorted(index.pop(rank, ()))
            for k, at in enumerate(positions):
                follower = after[at]
                if symbols[at] != left or follower >= n or symbols[follower] != right:
                    continue  # the list entry is out of date
                symbols[at], symbols[follower] = merged, -2
                beyond = after[at] = after[follower]
                before[beyond] = at
                lower = False
                for pair, where in (((merged, symbols[beyond]), at), ((symbols[before[at]], merged), before[at])):
                    if (merge := merges.get(pair)) is not None:
                        if merge[0] not in index:
                            heappush(active, merge[0])
                        index[merge[0]].append(where)
                        lower |= merge[0] < rank
                if lower:  # a lower rank became active: it comes before the rest of this list
                    if rest := positions[k + 1:]:
                        if rank not in index:
                            heappush(active, rank)
                        index[rank] += rest
                    break
        return [tuple(s for s in symbols[a:b] if s >= 0) for a, b in zip(starts, starts[1:])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, without added begin or end tokens."""
        seen = self.seen
        parts = [list(self.bpe.parts(text)) for text in texts]
        new = list({w for text in parts for _, words in text for w in words if w not in seen})
        fresh = dict(zip(new, self.encode_words(new)))
        seen.update(fresh)
        encoded = []
        for text in parts:
            ids: list[int] = []
            for mark, words in text:
                for word in words:
                    ids += seen[word]
                if mark is not None:
                    ids.append(self.bpe.special[mark])
            encoded.append(ids)
        if len(seen) > CACHE_WORDS:
            seen.clear()
        else:
            for word in new:
                if len(word) > CACHE_CHARS:
                    del seen[word]
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined as the vocabulary file states: by a space."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: key, the columns named in ``also``, ids (token ids) and decoded (the text that the ids stand for).

    A null or empty text has no ids and decodes to ''; repeated rows give repeated
    results and other columns are left out. Decoding keeps special tokens. ``path``
    is read by the driver and the vocabulary (fixed by the file) is broadcast.
    """
    codec = docs.sparkSession.sparkContext.broadcast(TokenCodec(WordBpe(path)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = codec.value.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({key: batch.column("key"), **{c: batch.column(c) for c in also}, "ids": pa.array(ids, pa.list_(pa.int32())),
                                              "decoded": pa.array(map(codec.value.decode, ids), pa.string())})

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (key, *also))
    columns = in_small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text"), *also)
    return columns.mapInArrow(encode, f"{kinds}, ids array<int>, decoded string")
