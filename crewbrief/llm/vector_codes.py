"""Vector compression: product codes learned by a dual-tree form of Lloyd's algorithm.

A vector is cut into equal parts, and each part is replaced by the nearest entry of
its position's codebook. To learn the codebooks, the parts of a block of rows and the
entries are both held in trees of bounding boxes. The least and greatest distance
between two boxes rule out most combinations; a node left with a single entry is
assigned as a whole, by its cached sum. Only leaves that stay uncertain compare parts
with entries. All arithmetic is on whole numbers, so results do not depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Rows whose parts share a tree, and parts in a leaf.
BLOCK_ROWS, LEAF = 16_384, 8
#: Squared distances of smaller components fit 64 bits; blocks with larger ones use Python's integers.
SMALL = 2**26


class BoxTree:
    """A balanced tree over points: each node halves at the median of its widest side.

    ``order`` lists the points (their number filled up to the leaves' by repeating the last
    one), so that every node is a run of it; ``low`` and ``high`` hold the boxes of each level.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        n, self.depth = len(points), max(0, math.ceil(math.log2(len(points) / leaf)))
        self.leaf = -(-n >> self.depth)
        self.order = np.minimum(np.arange(self.leaf << self.depth), n - 1)
        self.real = np.arange(len(self.order)) < n
        for level in range(self.depth):
            runs = points[self.order].reshape(1 << level, -1, points.shape[1])
            side = (runs.max(1) - runs.min(1)).argmax(1)
            at = np.take_along_axis(runs, side[:, None, None], 2)[:, :, 0].argsort(1, kind="stable")
            at = (at + np.arange(1 << level)[:, None] * runs.shape[1]).ravel()
            self.order, self.real = self.order[at], self.real[at]
        self.points = points[self.order]
        leaves = self.points.reshape(1 << self.depth, self.leaf, -1)
        self.low, self.high = [leaves.min(1)], [leaves.max(1)]
        for _ in range(self.depth):
            self.low.insert(0, np.minimum(self.low[0][::2], self.low[0][1::2]))
            self.high.insert(0, np.maximum(self.high[0][::2], self.high[0][1::2]))


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (ties to the lower index), and each entry's sum and number of points."""
    near, far = BoxTree(points, LEAF), BoxTree(entries, 1)
    held = np.concatenate([np.zeros((1, points.shape[1]), points.dtype), np.cumsum(near.points * near.real[:, None], 0)])
    counted = np.concatenate([[0], np.cumsum(near.real)])
    codes = np.zeros(len(near.order), np.int64)
    sums, counts = np.zeros(entries.shape, points.dtype), np.zeros(len(entries), np.int64)

    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(near.depth, far.depth) + 1):
        level, other = min(step, near.depth), min(step, far.depth)
        apart = np.maximum(near.low[level][node] - far.high[other][entry], far.low[other][entry] - near.high[level][node])
        across = np.maximum(near.high[level][node] - far.low[other][entry], far.high[other][entry] - near.low[level][node])
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        least = np.minimum.reduceat((across * across).sum(1), starts)
        apart = np.maximum(apart, 0)
        kept = (apart * apart).sum(1) <= np.repeat(least, np.diff(starts, append=len(node)))
        node, entry = node[kept], entry[kept]
        if other == far.depth:
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            alone = np.diff(starts, append=len(node)) == 1
            size = len(near.order) >> level
            first, found = node[starts[alone]] * size, far.order[entry[starts[alone]]]
            codes[(first[:, None] + np.arange(size)).ravel()] = np.repeat(found, size)
            np.add.at(sums, found, held[first + size] - held[first])
            np.add.at(counts, found, counted[first + size] - counted[first])
            open_pairs = np.repeat(~alone, np.diff(starts, append=len(node)))
            node, entry = node[open_pairs], entry[open_pairs]
        if not len(node) or step == max(near.depth, far.depth):
            break
        if level < near.depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2)
        if other < far.depth:
            node, entry = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1])
        at = node.argsort(kind="stable")
        node, entry = node[at], entry[at]

    if len(node):
        parts = near.points.reshape(-1, near.leaf, points.shape[1])
        index = far.order[entry]
        differ = parts[node] - entries[index][:, None]
        distance = (differ * differ).sum(2)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        runs = np.diff(starts, append=len(node))
        best = np.repeat(np.minimum.reduceat(distance, starts), runs, axis=0)
        found = np.minimum.reduceat(np.where(distance == best, index[:, None], len(entries)), starts).ravel()
        rows = (node[starts][:, None] * near.leaf + np.arange(near.leaf)).ravel()
        codes[rows] = found
        rows, found = rows[near.real[rows]], found[near.real[rows]]
        np.add.at(sums, found, near.points[rows])
        np.add.at(counts, found, 1)
    result = np.empty(len(points), np.int64)
    result[near.order[near.real]] = codes[near.real]
    return result, sums, counts


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x), as 64-bit integers where distances between them fit."""
    with np.errstate(over="ignore"):
        scaled = np.floor(x * scale)
    if (np.abs(scaled) < SMALL).all():
        return scaled.astype(np.int64)
    # Numbers from 2^53 on are whole, and scaling them first could overflow.
    exact = [int(v) * scale if abs(v) >= 2**53 else math.floor(v * scale) for v in x.ravel().tolist()]
    return np.array(exact, object).reshape(x.shape)


@dataclass
class Codebooks:
    """Entries of every part position, as lists of whole numbers: entries[part][entry]."""

    entries: list[list[list[int]]]
    scale: int

    @property
    def length(self) -> int:
        """Length of the vectors that these codebooks code; 0 if they were learned from no rows."""
        return sum(len(book[0]) for book in self.entries)

    def arrays(self, points: np.ndarray) -> list[np.ndarray]:
        """Each codebook in the number type that ``points`` (all parts side by side) can be compared in."""
        small = points.dtype != object and all(abs(x) < SMALL for book in self.entries for entry in book for x in entry)
        return [np.array(book, np.int64 if small else object) for book in self.entries]

    def digest(self) -> str:
        """SHA-256 of all numbers in order of part, entry and place in the part, joined by commas."""
        numbers = (str(x) for book in self.entries for entry in book for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def usable(vectors: DataFrame, vector: str) -> Column:
    """Whether a row has a vector without null or non-finite components."""
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def blocks(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in blocks of BLOCK_ROWS, with the whole numbers of their column x."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        x = table.column("x").chunk(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return table, whole_numbers(x.reshape(table.num_rows, -1), scale)

    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(at, BLOCK_ROWS)
            if size + batch.num_rows > BLOCK_ROWS:
                yield block()
                held, size = [], 0
            held.append(batch)
            size += batch.num_rows
    if size:
        yield block()


def split_parts(points: np.ndarray, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each part position's points and entries, in one number type."""
    entries = books.arrays(points)
    points = points.astype(entries[0].dtype)
    yield from zip(np.split(points, len(entries), axis=1), entries)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                    key: str = "vec_id", vector: str = "embedding") -> Codebooks:
    """Codebooks of ``entries`` entries for each of ``parts`` equal parts of the vectors.

    Components become floor(scale * x). The codebooks start as the parts of the rows with
    the smallest keys. Each round assigns all parts to their nearest entry, ties to the lower
    index, and moves each entry to its parts' floored mean; unused entries stay. Rows without key
    are learned from but do not start a codebook. Vectors that are null, empty or hold
    null or non-finite components take no part, nor do those of another length than the
    first; that length must be a multiple of ``parts``. Fewer rows give fewer entries.
    """
    rows = vectors.where(usable(vectors, vector)).select(F.col(key).alias("id"), F.col(vector).alias("x"))
    first = [r["x"] for r in rows.where("id is not null").orderBy("id", "x").limit(entries).collect()]
    first = [x for x in first if len(x) == len(first[0])]
    if not first:
        return Codebooks([], scale)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of length {len(first[0])} cannot be cut into {parts} equal parts")
    start = whole_numbers(np.array(first, np.float64), scale)
    books = Codebooks([part.tolist() for part in np.split(start, parts, axis=1)], scale)
    rows = rows.where(F.size("x") == books.length).select("x")
    for _ in range(rounds):
        books = moved(rows, books)
    return books


def moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry at the floored mean of the parts nearest to it."""
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[tuple[np.ndarray, np.ndarray]] = []
        for _, points in blocks(batches, books.scale):
            found = [nearest_entries(p, e)[1:] for p, e in split_parts(points, books)]
            found = [(sums.astype(object), counts) for sums, counts in found]
            totals = [(s + t, n + m) for (s, n), (t, m) in zip(totals, found)] if totals else found
        at = [(part, entry) for part, (_, n) in enumerate(totals) for entry in np.flatnonzero(n).tolist()]
        # Sums travel as text, since those of large components fit no number type.
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _ in at], pa.int32()), "entry": pa.array([e for _, e in at], pa.int32()),
            "n": pa.array([int(totals[p][1][e]) for p, e in at], pa.int64()),
            "sums": pa.array([[str(x) for x in totals[p][0][e]] for p, e in at], pa.list_(pa.string()))})

    def add(group: pa.Table) -> pa.Table:
        sums = [sum(map(int, column)) for column in zip(*group.column("sums").to_pylist())]
        return pa.table({"part": group.column("part")[:1], "entry": group.column("entry")[:1],
                         "n": pa.array([sum(group.column("n").to_pylist())], pa.int64()),
                         "sums": pa.array([[str(x) for x in sums]], pa.list_(pa.string()))})

    schema = "part int, entry int, n long, sums array<string>"
    # One row for each entry comes back, however many rows there are.
    means = rows.mapInArrow(assign, schema).groupBy("part", "entry").applyInArrow(add, schema).collect()
    entries = [list(book) for book in books.entries]
    for r in means:
        entries[r["part"]][r["entry"]] = [int(x) // r["n"] for x in r["sums"]]
    return Codebooks(entries, books.scale)


def encode_vectors(vectors: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding",
                   also: Sequence[str] = ()) -> DataFrame:
    """One row per vector: key, the columns named in ``also``, code (a byte for each part) and error.

    ``error`` is the squared distance between the vector and its code's entries, null where it
    exceeds a long. Rows that learning leaves out are left out here too; repeated rows give repeated results.
    """
    carried = [F.col(c).alias(f"_{i}") for i, c in enumerate((key, *also))]
    rows = vectors.where(usable(vectors, vector) & (F.size(vector) == books.length)).select(*carried, F.col(vector).alias("x"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, points in blocks(batches, books.scale):
            codes, error = [], 0
            for part, entries in split_parts(points, books):
                codes.append(nearest_entries(part, entries)[0])
                differ = part - entries[codes[-1]]
                error = error + (differ * differ).sum(1)
            code = [c.tobytes() for c in np.stack(codes, 1).astype(np.uint8)]
            error = pa.array([e if e < 2**63 else None for e in error.tolist()], pa.int64())
            result = table.drop_columns("x").append_column("code", pa.array(code, pa.binary())).append_column("error", error)
            yield from result.to_batches()

    names = [c.name for c in rows.drop("x").schema]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("x").schema)
    coded = rows.mapInArrow(encode, f"{kinds}, code binary, error long")
    return coded.select(*[F.col(n).alias(c) for n, c in zip(names, (key, *also))], "code", "error")
