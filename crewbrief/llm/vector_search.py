"""Exact top-k search by inner product with a bit-sliced index.

Each attribute of a block of rows is kept as bit slices: one bitmap per binary
digit of its quantised values. A query adds the slices of all attributes, times
its own digits, by bitmap arithmetic. The slices of the sums give the top rows from
the most significant one downward; rows that quantisation leaves at the boundary
are resolved with exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from crewbrief.llm.vector_codes import SMALL, usable, whole_numbers

#: Rows and queries that meet in a task at most; binary digits of an attribute that are left out of its slices.
BLOCK_ROWS, BLOCK_QUERIES, DROPPED_BITS = 4096, 4096, 2
#: The largest score that fits its column; greater ones are ranked by their full size but given as this.
LARGEST_SCORE = 2**63 - 1


class BitSlices:
    """Bit slices of the quantised attributes of a block of rows (integers, one row each)."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = rows.min(0) if len(rows) else np.zeros(rows.shape[1], np.int64)
        steps = (rows - self.low) >> DROPPED_BITS
        self.depth = int(steps.max(initial=0)).bit_length()
        padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
        padded[:len(rows)] = steps
        digits = np.arange(max(1, self.depth))[:, None]
        bits = np.ascontiguousarray(padded.T[:, None, :] >> digits & 1, np.uint8)
        # slices[attribute, digit] is a bitmap over the rows.
        self.slices = np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(np.uint64)

    def sums(self, factors: np.ndarray) -> np.ndarray:
        """Slices of the sum over attributes of factor * value.

        A negative factor takes the complement of its attribute, which shifts all sums alike.
        """
        slices = np.where((factors < 0)[:, None, None], ~self.slices, self.slices)
        factors = np.abs(factors)
        width = max(1, (int(factors.sum()) << self.depth).bit_length() + 1)
        total = np.zeros((width, self.slices.shape[2]), np.uint64)
        carry = np.zeros_like(total)
        for digit in range(int(factors.max(initial=0)).bit_length()):
            for attribute in np.flatnonzero(factors >> digit & 1):
                part, at = slices[attribute], slice(digit, digit + slices.shape[1])
                # A carry-save adder: three bitmaps of a digit become its sum and a carry to the next.
                half = total ^ carry
                over = total & carry
                over[at] |= half[at] & part
                half[at] ^= part
                total = half
                carry[1:] = over[:-1]
                carry[0] = 0
        while carry.any():
            over = total & carry
            total ^= carry
            carry[1:] = over[:-1]
            carry[0] = 0
        return total

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that can be among the k best (ties included) and their exact scores."""
        total = self.sums(query)
        valid = np.zeros(total.shape[1] * 64, np.uint8)
        valid[:len(self.rows)] = 1
        open_rows = np.packbits(valid, bitorder="little").view(np.uint64)
        above, least, need = np.zeros_like(open_rows), 0, min(k, len(self.rows))
        for digit in range(len(total) - 1, -1, -1):
            ones = open_rows & total[digit]
            n = int(np.bitwise_count(ones).sum())
            if n >= need:
                open_rows, least = ones, least | 1 << digit
            else:
                above, open_rows, need = above | ones, open_rows & ~total[digit], need - n
        # The k-th quantised sum is ``least``; a row may lose or gain as much as the dropped digits are worth.
        slack = int(np.abs(query).sum()) * ((1 << DROPPED_BITS) - 1) >> DROPPED_BITS
        chosen = at_least(total, least - slack - 1) if slack else above | open_rows
        rows = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little") & valid)
        scores = self.rows[rows] @ query
        if len(rows) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        return rows, scores


def at_least(total: np.ndarray, bound: int) -> np.ndarray:
    """A bitmap of the rows whose sum, given as slices, is at least ``bound``."""
    equal, above = np.full(total.shape[1], ~np.uint64(0)), np.zeros(total.shape[1], np.uint64)
    if bound <= 0:
        return equal
    for digit in range(len(total) - 1, -1, -1):
        if bound >> digit & 1:
            equal &= total[digit]
        else:
            above |= equal & total[digit]
            equal &= ~total[digit]
    return above | equal


def beyond(score: int) -> float:
    """The size of a score that does not fit a long, else 0."""
    if abs(score) <= LARGEST_SCORE:
        return 0.0
    return float(score) if abs(score) < 2**1023 else float("inf") * (1 if score > 0 else -1)


class Rows:
    """A block's rows: an index of those whose scores fit 64 bits, and the others as they are."""

    def __init__(self, vectors: np.ndarray, scale: int):
        small = (np.abs(vectors) < SMALL / scale).all(1)
        self.small, self.large = np.flatnonzero(small), np.flatnonzero(~small)
        self.index = BitSlices(whole_numbers(vectors[small], scale))
        self.others = whole_numbers(vectors[~small], scale).astype(object)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Rows that can be among the k best for a query of whole numbers, and their exact scores."""
        if query.dtype == object:
            at, scores = self.small, self.index.rows.astype(object) @ query
        else:
            at, scores = self.index.top(query, k)
            at = self.small[at]
        return np.concatenate([at, self.large]), [*scores.tolist(), *(self.others @ query.astype(object)).tolist()]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """The k best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Components become floor(scale * x); the score is the inner product of these whole
    numbers. Ties go to the smaller key, and a row is never its own result. Vectors that are
    null, empty, or hold null or non-finite components, and rows without key take no part;
    vectors meet only those of their length. Every block of queries meets every block of
    rows once. Scores beyond a long are ranked exactly as far as a double tells them apart,
    and given as the nearest long.
    """
    def taken(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & usable(df, vector)).select(
            F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))

    rows, asked = taken(vectors), taken(queries)
    high, wide = (max(1, -(-df.count() // n)) for df, n in ((rows, BLOCK_ROWS), (asked, BLOCK_QUERIES)))

    def cells(df: DataFrame, own: int, other: int, query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(own)).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("_met")
        df = df.select("id", "x", F.size("x").alias("length"), block.alias("_own"), met)
        row, column = ("_met", "_own") if query else ("_own", "_met")
        return df.select("id", "x", "length", F.col(row).alias("row"), F.col(column).alias("column"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, float]] = []
        if len(block) and len(asked):
            ids = block["id"].to_numpy()
            rows = Rows(np.stack(block["x"].to_numpy()), scale)
            for query, x in zip(asked["id"], asked["x"]):
                at, scores = rows.top(whole_numbers(np.asarray(x), scale), k + 1)
                best = sorted((-score, i) for score, i in zip(scores, ids[at].tolist()) if i != query)[:k]
                found += [(query, i, max(-LARGEST_SCORE, min(LARGEST_SCORE, -score)), beyond(-score)) for score, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score", "beyond"])

    place = ["length", "row", "column"]
    near = (cells(rows, high, wide, False).groupBy(place).cogroup(cells(asked, wide, high, True).groupBy(place))
            .applyInPandas(search, "query_id long, vec_id long, score long, beyond double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "vec_id")
    return near.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
