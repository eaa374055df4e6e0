"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A sketch is a table of cells; each digest is added to three of them. Subtracting
the sketches of two versions leaves only the digests in which they differ.
Peeling recovers these one by one from cells that hold a single digest; if it gets
stuck, the pair is sketched again with twice the cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewbrief.llm.batches import SLICE_BYTES, in_small_batches
from crewbrief.llm.word_hashes import SpanHasher, scramble, split_words

#: Words in a piece at most, cells of a fingerprint, and cells that each digest is added to.
PIECE_WORDS, CELLS, HASHES = 8, 15, 3


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of all texts, and the text that each belongs to.

    A paragraph ends with its line. Long ones are cut after sentences and after
    PIECE_WORDS words, so that an edit leaves the rest of the paragraph recognisable.
    A piece that a text repeats gets another digest each time.
    """
    words = split_words(pa.array(texts, pa.string()))
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lines = np.cumsum(words.data == 10)
    fresh = np.ones(n, bool)
    last = words.ends[:-1] - 1
    fresh[1:] = (lines[words.starts[1:]] != lines[last]) | np.isin(words.data[last], np.frombuffer(b".!?", np.uint8))
    fresh[words.first[:-1][words.first[:-1] < n]] = True
    run = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    heads = np.flatnonzero((np.arange(n) - run) % PIECE_WORDS == 0)
    tails = np.append(heads[1:], n) - 1
    digests = SpanHasher(words.data, fold=False)(words.starts[heads], words.ends[tails])
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(heads, words.first)))
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    first = np.ones(len(digests), bool)
    first[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    repeat = np.arange(len(digests)) - np.maximum.accumulate(np.where(first, np.arange(len(digests)), 0))
    return scramble(digests + repeat.astype(np.uint64)), owner


class Sketches:
    """One table of ``cells`` cells for each owner: a signed count, and the digests and their checks under XOR."""

    def __init__(self, owners: int, cells: int):
        self.cells = -(-cells // HASHES) * HASHES
        self.count = np.zeros(owners * self.cells, np.int64)
        self.keys = np.zeros(owners * self.cells, np.uint64)
        self.checks = np.zeros(owners * self.cells, np.uint64)

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests (sign 1) or take them away (sign -1)."""
        part, check = self.cells // HASHES, scramble(digests ^ np.uint64(0xA5A5A5A5))
        for k in range(HASHES):
            spot = (scramble(digests + np.uint64(k + 1)) % np.uint64(part)).astype(np.int64)
            at = owner * self.cells + k * part + spot
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, digests)
            np.bitwise_xor.at(self.checks, at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover digests, owner and sign until no cell holds a single one; and which owners are done."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while True:
            pure = np.flatnonzero((np.abs(self.count) == 1) & (self.checks == scramble(self.keys ^ np.uint64(0xA5A5A5A5))))
            if not len(pure):
                break
            owner, digests, sign = pure // self.cells, self.keys[pure], self.count[pure]
            order = np.lexsort((digests, owner))
            owner, digests, sign = owner[order], digests[order], sign[order]
            once = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
            found.append((digests[once], owner[once], sign[once]))
            self.add(digests[once], owner[once], -sign[once])
        left = ((self.count != 0) | (self.keys != 0)).reshape(-1, self.cells).any(1)
        empty = np.zeros(0, np.int64)
        digests, owner, sign = map(np.concatenate, zip(*found)) if found else (empty.astype(np.uint64), empty, empty)
        return digests, owner, sign, ~left


Digests = tuple[np.ndarray, np.ndarray]


def differences(old: Digests, new: Digests, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one version of an owner has: digests, owner, sign (1: only the old one)."""
    sizes = np.abs(np.bincount(old[1], minlength=owners) - np.bincount(new[1], minlength=owners))
    need = CELLS << np.ceil(np.log2(np.maximum(1, 1.5 * sizes / CELLS))).astype(np.int64)
    found, waiting = [], np.ones(owners, bool)
    cells = CELLS
    while waiting.any():
        turn = np.flatnonzero(waiting & (need <= cells))
        if len(turn):
            place = np.full(owners, -1)
            place[turn] = np.arange(len(turn))
            table = Sketches(len(turn), cells)
            for (digests, owner), sign in ((old, 1), (new, -1)):
                mine = place[owner] >= 0
                table.add(digests[mine], place[owner[mine]], sign)
            digests, owner, sign, done = table.peel()
            good = done[owner]
            found.append((digests[good], turn[owner[good]], sign[good]))
            waiting[turn[done]] = False
        cells *= 2
    empty = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found))) if found else (empty.astype(np.uint64), empty, empty)


def likeness(old: Digests, new: Digests, owners: int) -> np.ndarray:
    """Shared digests as a share of all digests of both versions; 1 when neither has any."""
    _, owner, sign = differences(old, new, owners)
    only_old = np.bincount(owner[sign > 0], minlength=owners)
    only_new = np.bincount(owner[sign < 0], minlength=owners)
    shared = np.bincount(old[1], minlength=owners) - only_old
    union = shared + only_old + only_new
    return np.where(union > 0, shared / np.maximum(union, 1), 1.0)


def fingerprints(digests: Digests, owners: int) -> list[str]:
    """Each owner's sketch as hexadecimal text: the XOR of every cell's digests, and a byte of its count."""
    table = Sketches(owners, CELLS)
    table.add(*digests, 1)
    cells = np.concatenate([table.keys.view(np.uint8).reshape(-1, CELLS * 8), (table.count & 255).astype(np.uint8).reshape(-1, CELLS)], 1)
    return [row.tobytes().hex() for row in cells]


def compare(batch: list[tuple[int, str, str]], kind: pa.DataType) -> pa.RecordBatch:
    """Results for (key, text, next text) rows."""
    keys, texts, following = map(list, zip(*batch))
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following)]
    own, other, after = map(paragraph_digests, (texts, edited, following))
    n = len(batch)
    return pa.RecordBatch.from_pydict({
        "key": pa.array(keys, kind), "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(e.encode("utf-8")).hexdigest() for e in edited]),
        "fingerprint": pa.array(fingerprints(own, n)), "edited_fingerprint": pa.array(fingerprints(other, n)),
        "near_edited": likeness(own, other, n), "near_next": likeness(own, after, n)})


def fingerprint_edits(docs: DataFrame, block_bytes: int = 32_000_000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint each document and an edited version of it whose second half comes from the next document.

    Documents follow each other by descending ``key`` (a whole number), the first
    after the last. Returns key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: how alike the paragraphs of the text
    are to those of its edited version and of the next document. A null text counts
    as empty, null keys come last, and of rows that repeat a key any may be next.

    Texts are shuffled once, in blocks of neighbouring keys; the first document of
    each block is also sent to the block before it.
    """
    spark = docs.sparkSession
    rows = in_small_batches(docs).select(F.coalesce(docs[key].cast("long"), F.lit(-2**63)).alias("at"), docs[key].alias("key"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The number of blocks, and so of bounds held by the driver, follows the bytes; a block streams through its task.
    blocks = int(min(100_000, max(total / block_bytes, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    bounds = rows.agg(F.percentile_approx("at", [k / blocks for k in range(1, blocks)], 10 * blocks)).first()[0] or []
    cuts = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("long")
    def block_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(np.int64)))

    heads = {r["block"]: r["head"] for r in rows.groupBy(block_of("at").alias("block")).agg(F.max("at").alias("head")).collect()}
    order = sorted(heads)
    sent = dict(sorted((heads[b], up) for b, up in zip(order, [*order[1:], *order[:1]])))
    head_keys, head_blocks = np.array([*sent], np.int64), np.array([*sent.values()], np.int64)

    @F.pandas_udf("array<long>")
    def places(at: pd.Series) -> pd.Series:
        at = at.to_numpy(np.int64)
        own, spot = np.searchsorted(cuts, at), np.minimum(np.searchsorted(head_keys, at), len(head_keys) - 1)
        return pd.Series([[b, head_blocks[s]] if head_keys[s] == a else [b] for a, b, s in zip(at, own, spot)])

    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        pairs: list[tuple[int, str, str]] = []
        size = 0
        for batch in batches:
            key_type = batch.schema.field("key").type
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "block", "tail"))):
                if held and held[2] == row[2] and not held[3]:
                    pairs.append((held[0], held[1], row[1]))
                    size += len(held[1])
                held = row
                if size > SLICE_BYTES or len(pairs) >= 2000:
                    yield compare(pairs, key_type)
                    pairs, size = [], 0
        if pairs:
            yield compare(pairs, key_type)

    spread = rows.select("at", "key", "text", F.posexplode(places("at")).alias("tail", "block"))
    return (spread.repartition("block").sortWithinPartitions("block", "tail", F.desc("at"))
            .mapInArrow(run, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                             "near_edited double, near_next double").withColumnRenamed("key", key))
