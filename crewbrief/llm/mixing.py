"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

A source's documents form blocks of about equal size. Its weight gives each
block a release time and a deadline; taking the earliest deadline among the
released blocks keeps every source within one block of its target at any time.
A source that runs out leaves its share to the others, so that every document
gets a place.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def fair_slots(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The schedule of ``blocks[i]`` blocks for each source i: arrays source, block, slot.

    In the ideal schedule source i gets blocks at rate ``weights[i]`` until it has no
    more, the rates always scaled to one block a slot. Block k may run once the ideal
    has begun it, and must have run when the ideal ends it.
    """
    blocks, weights = np.asarray(blocks, np.int64), np.asarray(weights, float)
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    spent = np.concatenate([[0], np.cumsum(blocks[order])])
    left = weights.sum() - np.concatenate([[0], np.cumsum(weights[order])])

    def slots(v: np.ndarray) -> np.ndarray:
        """Blocks that the ideal has placed in all when each unfinished source has had weight * v."""
        done = np.searchsorted(ends[order], v, side="left")
        return np.round(spent[done] + v * left[done], 6)

    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(slots(block / weights[source])).astype(np.int64)
    deadline = np.ceil(slots((block + 1) / weights[source])).astype(np.int64)
    waiting: list[tuple[int, int]] = []
    slot = np.empty(len(source), np.int64)
    coming = iter(np.argsort(release, kind="stable").tolist())
    at = next(coming, None)
    for now in range(len(source)):
        while at is not None and (release[at] <= now or not waiting):
            heappush(waiting, (int(deadline[at]), at))
            at = next(coming, None)
        slot[heappop(waiting)[1]] = now
    return source, block, slot


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, blocks: int = 4096,
                source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with block and slot: the order in which to train on them.

    ``weights`` gives each source its target weight, others 1; without it a source
    weighs its size to the power ``flatten``. The corpus is cut into about ``blocks``
    blocks of equal size, one at least for a source; documents are dealt to their
    source's blocks by a hash of ``key``. No row is dropped or repeated. A null source
    is a source of its own; null and empty texts take a place like any other.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("block", "slot")])
    sizes = (docs.groupBy(F.col(source).cast("string").alias("_source"))
             .agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"), F.count("*").alias("n")))

    def schedule(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(parts) or [pd.DataFrame({"_source": [], "bytes": [], "n": []})])
        if not len(table):
            return
        table = table.sort_values("_source", na_position="first")
        names = [None if pd.isna(s) else s for s in table["_source"]]
        # A block holds sixteen documents of mean size or more, so that few blocks differ much in size.
        size = max(table["bytes"].sum() / blocks, 16 * table["bytes"].sum() / table["n"].sum())
        count = np.maximum(1, np.round(table["bytes"].to_numpy() / size)).astype(np.int64)
        weight = [max(weights.get(s, 1.0), 1e-9) for s in names] if weights else table["bytes"].to_numpy() ** flatten
        at, block, slot = fair_slots(count, weight)
        yield pd.DataFrame({"_source": pd.Series([names[i] for i in at], dtype=object), "_blocks": count[at], "_block": block, "slot": slot})

    # One row for each source comes together here, and one for each block leaves.
    plan = sizes.coalesce(1).mapInPandas(schedule, "_source string, _blocks long, _block long, slot long")
    counts = plan.where("_block = 0").select(F.col("_source").alias("_name"), "_blocks")
    name, deal = F.col(source).cast("string"), F.pmod(F.xxhash64(key, F.lit("block")), F.col("_blocks"))
    dealt = docs.join(counts, name.eqNullSafe(F.col("_name"))).withColumn("block", deal)
    placed = dealt.join(plan.drop("_blocks"), F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_block") == F.col("block")))
    return placed.select(*docs.columns, "block", "slot")


def in_training_order(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sort mixed documents by slot, and within a block by a hash of ``key``; drops block and slot."""
    return mixed.orderBy("slot", F.xxhash64(key)).drop("block", "slot")


def with_position(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with position: each row's place, from 0 on, in the order that in_training_order gives.

    The schedule depends only on the rows, so it is the same whatever order they are read in.
    """
    mixed = mix_sources(docs)
    # One row for each block comes together here.
    sizes = mixed.groupBy("slot").count()
    starts = sizes.select(F.col("slot").alias("_slot"), (F.sum("count").over(Window.orderBy("slot")) - F.col("count")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(F.xxhash64(key)))
    return (mixed.withColumn("_within", within).join(starts, F.col("slot") == F.col("_slot"))
            .withColumn("position", F.col("_start") + F.col("_within") - 1).drop("block", "slot", "_slot", "_start", "_within"))
