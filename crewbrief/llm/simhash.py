"""Groups of near-copies by SimHash fingerprints that differ in few bits.

A fingerprint is cut into SEGMENTS segments that form a ring. If two fingerprints differ
in at most BITS bits, there is a segment from which every chain of consecutive ones
keeps within its proportional share of these bits. With two bits and four segments,
such a chain starts with an equal segment and has another equal one among the next
two. So fingerprints are posted under their pairs of segments, and members of a posting
are tested for such a chain before all their bits are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crewbrief.llm.batches import in_small_batches, text_slices
from crewbrief.llm.components import connected_components
from crewbrief.llm.near_copies import Forest, joined_up
from crewbrief.session import cut_lineage

#: Differing bits of linked fingerprints; segments of a fingerprint and their width.
BITS, SEGMENTS, WIDTH = 2, 4, 16
#: Members of a posting that are compared with one another at most.
LARGEST_POSTING = 1500
#: Bytes of a text that are split into words at once.
PIECE_BYTES = 1_000_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """All runs of ``size`` words, repeats included, ASCII capitals as small letters; piece by piece.

    A text of fewer words gives its whole sequence of words, one without words gives nothing.
    """
    words: list[bytes] = []
    start, found = 0, False
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        stop = space.start() if space else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= size:
            found = True
            yield [b" ".join(run) for run in zip(*(words[k:] for k in range(size)))]
            words = words[len(words) - size + 1:]
        start = stop
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: bytes, size: int) -> int:
    """The bits set in more than half of the shingles' XXH64 hashes (seed 42); 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for run in shingles(text, size):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in run], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        total += len(run)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: id (its key), print (the fingerprint's 64 bits as a signed number)."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = [fingerprint(t, size) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "print": np.array(prints, np.uint64).view(np.int64)})

    columns = in_small_batches(docs).select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    return columns.mapInArrow(sign, "id long, print long")


def chained(differ: np.ndarray) -> np.ndarray:
    """Whether some segment starts chains that all keep within their share of BITS; ``differ`` holds differing bits."""
    segments = np.stack([np.bitwise_count(differ >> np.uint64(WIDTH * k) & np.uint64(2**WIDTH - 1)) for k in range(SEGMENTS)])
    found = np.zeros(len(differ), bool)
    share = BITS * np.arange(1, SEGMENTS)[:, None]
    for start in range(SEGMENTS):
        chains = np.cumsum(np.roll(segments, -start, 0)[:-1], 0, np.int64)
        found |= (chains * SEGMENTS <= share).all(0)
    return found


def close_prints(table: pa.Table) -> np.ndarray:
    """Rows of each cell connected by pairs of fingerprints that differ in at most BITS bits."""
    cell, prints = table.column("cell").to_numpy(), table.column("print").to_numpy().view(np.uint64)
    forest, rows = Forest(len(cell)), np.arange(len(cell))
    for gap in range(1, len(cell)):
        rows = rows[:np.searchsorted(rows, len(cell) - gap)]
        rows = rows[cell[rows] == cell[rows + gap]]
        if not len(rows):
            break
        differ = prints[rows] ^ prints[rows + gap]
        left = chained(differ)
        near = rows[left][np.bitwise_count(differ[left]) <= BITS]
        forest.unite(near, near + gap)
    return forest.root


def crowded_links(members: DataFrame) -> DataFrame:
    """Edges (a, b) between close fingerprints (id, print), without comparing any two.

    Fingerprints two bits apart have one in the middle, at most one bit from either. So each
    is listed under itself and everything one bit away; those that meet there are linked.
    """
    around = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), k) for k in range(64)])
    listed = members.select("id", F.explode(F.transform(around, lambda bit: F.col("print").bitwiseXOR(bit))).alias("middle"))
    first = listed.groupBy("middle").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return listed.join(first, "middle").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def print_links(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (id, print) which differ in at most BITS bits."""
    pairs = [sum((2**WIDTH - 1) << WIDTH * k for k in pair) for pair in combinations(range(SEGMENTS), 2)]
    masks = F.array(*[F.lit(m if m < 2**63 else m - 2**64) for m in pairs])
    posted = (classes.select("id", "print", F.posexplode(masks).alias("pair", "mask"))
              .select("id", "print", F.xxhash64("pair", F.col("print").bitwiseAND(F.col("mask"))).alias("cell")))
    sizes = posted.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(posted.join(sizes, "cell"))
    crowded = F.col("members") > LARGEST_POSTING
    few = joined_up(members.where(~crowded).select("cell", "id", "print"), close_prints)
    return few.unionByName(crowded_links(members.where(crowded).select("id", "print").distinct()))


def fingerprint_groups(docs: DataFrame, size: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits), component_id.

    Documents are linked when the SimHash fingerprints of their ``size``-word shingles differ
    in at most BITS bits; component_id is the smallest key that links reach. Words end at
    ASCII white space and ASCII letters count without case. Null texts and texts without
    words have the fingerprint zero and are linked like others. Rows that repeat a key
    share its component; rows without key belong to that of their fingerprint's documents, if any.
    """
    signed = cut_lineage(fingerprints(docs, size, text, key))
    # One document stands for all copies of a fingerprint, so that groups of copies cost nothing more.
    classes = cut_lineage(signed.where("id is not null").groupBy("print").agg(F.min("id").alias("id")))
    # A repeated key may stand for several fingerprints, which its rows then connect.
    doubled = (signed.where("id is not null").distinct().groupBy("id").agg(F.count("*").alias("n")).where("n > 1"))
    repeats = (signed.join(doubled, "id", "left_semi").distinct()
               .join(classes.select(F.col("id").alias("b"), "print"), "print").select(F.col("id").alias("a"), "b"))
    links = connected_components(print_links(classes).unionByName(repeats))
    reached = classes.join(links, classes["id"] == links["node"], "left").select(
        F.col("print").alias("_print"), F.coalesce("root", "id").alias("component_id"))
    return (signed.join(reached, signed["print"] == reached["_print"], "left")
            .select(F.col("id").cast(docs.schema[key].dataType).alias(key),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
