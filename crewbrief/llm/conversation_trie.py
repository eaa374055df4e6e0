"""The prefix trie of conversations: what many of them share from their start on.

Every prefix of a conversation has a digest. A count-min sketch of all digests screens
them: where its estimate is one, a single conversation has that prefix, and the nodes
from there on are put out without a shuffle. Only prefixes that may be shared are
grouped exactly. Texts themselves are never shuffled, only their hashes and sizes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crewbrief.session import cut_lineage

#: Rows of the sketch and the counters in each: 12 MB, whatever the input. More prefixes make fewer of them provably single.
SKETCH_ROWS, SKETCH_WIDTH = 3, 2**22
#: Counters that travel together when tasks' sketches are merged.
SKETCH_PART = 2**18
#: Turns of a conversation that are worked on together, by their turn numbers.
TURNS_PER_CHUNK = 4096
#: Nodes with more than a HOT-th of all rows are joined by broadcast: there are fewer than HOT of them.
HOT = 1000
#: Conversation numbers written out together for a digest.
IDS_PER_RUN = 65_536


@dataclass
class Trie:
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes.
    ``ends``: for each conversation (member), the node at its end (conv_id, depth)."""

    nodes: DataFrame
    ends: DataFrame


def running(df: DataFrame, merge, columns: dict[str, Column]) -> DataFrame:
    """Add running totals by ``merge`` (an aggregate function) of ``columns`` along each conversation.

    A window holds one chunk of a conversation; what earlier chunks add comes from a small table.
    """
    chunk = ["conv", "chunk"]
    upto = Window.partitionBy(*chunk).orderBy("turn", "h1", "h2").rowsBetween(Window.unboundedPreceding, 0)
    own = df.select("*", *[merge(c).over(upto).alias(name) for name, c in columns.items()])
    totals = df.groupBy(*chunk).agg(*[merge(c).alias(name) for name, c in columns.items()])
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col("conv").alias("_conv"), F.col("chunk").alias("_chunk"),
                           *[merge(F.col(name)).over(earlier).alias(f"_{name}") for name in columns]).where(
                               F.col(f"_{next(iter(columns))}").isNotNull())
    joined = own.join(before, (F.col("conv") == F.col("_conv")) & (F.col("chunk") == F.col("_chunk")), "left")
    both = {name: F.array(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name in columns}
    add = (lambda x, y: x + y) if merge is F.sum else (lambda x, y: x.bitwiseXOR(y))
    return joined.select(*df.columns, *[add(pair[0], pair[1]).alias(name) for name, pair in both.items()])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv, depth (from 1), p1 and p2 (digest of the prefix that it ends), bytes of its text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce(F.floor(F.col("turn") / TURNS_PER_CHUNK), F.lit(-2**62)).alias("chunk"),
        *hashes, F.octet_length(text).cast("long").alias("bytes"))
    numbered = cut_lineage(running(cut_lineage(rows), F.sum, {"depth": F.lit(1)}))
    # Each turn's hash depends on its place, so that prefixes of the same turns in another order differ.
    marked = {f"p{k}": F.xxhash64(F.lit(k), "depth", "h1", "h2") for k in (1, 2)}
    return running(numbered, F.bit_xor, marked).select("conv", "depth", "p1", "p2", "bytes")


def sketch_cells(table: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row of the sketch with the counters of the batch's digests in it."""
    p1, p2 = (batch.column(c).to_numpy().view(np.uint64) for c in ("p1", "p2"))
    for k, row in enumerate(table):
        mixed = (p1 + np.uint64(k) * (p2 | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        yield row, (mixed >> np.uint64(32)).astype(np.int64) % len(row)


def sketch(rows: DataFrame) -> np.ndarray:
    """The count-min sketch of all digests; counters stop at two, as only "one" is asked for."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SKETCH_ROWS, SKETCH_WIDTH), np.uint8)
        for batch in batches:
            for row, cells in sketch_cells(table, batch):
                found, n = np.unique(cells, return_counts=True)
                row[found] = np.minimum(2, row[found] + n)
        parts = table.reshape(-1, SKETCH_PART)
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_pydict({"part": used, "counters": pa.array([parts[k].tobytes() for k in used], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH_PART, np.uint8)
        for counters in group.column("counters"):
            total = np.minimum(2, total + np.frombuffer(counters.as_py(), np.uint8))
        return pa.table({"part": group.column("part")[:1], "counters": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, counters binary"
    parts = np.zeros((SKETCH_ROWS * SKETCH_WIDTH // SKETCH_PART, SKETCH_PART), np.uint8)
    for r in rows.select("p1", "p2").mapInArrow(count, schema).groupBy("part").applyInArrow(merge, schema).collect():
        parts[r["part"]] = np.frombuffer(r["counters"], np.uint8)
    return parts.reshape(SKETCH_ROWS, SKETCH_WIDTH)


def screened(rows: DataFrame) -> DataFrame:
    """``rows`` with single: whether the sketch proves that one conversation alone has the prefix."""
    table = rows.sparkSession.sparkContext.broadcast(sketch(rows))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.min([row[cells] for row, cells in sketch_cells(table.value, batch)], axis=0)
            yield batch.append_column("single", pa.array(least == 1))

    return rows.mapInArrow(look_up, "conv long, depth long, p1 long, p2 long, bytes long, single boolean")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, from the root of no turns on; it is named
    by its smallest member and its depth. n_convs counts the conversations that start with
    it, n_children the nodes one turn longer, n_leaves the childless nodes below it (itself
    included), and saved_bytes the text that storing each turn below it once would save.

    Turns are ordered by turn, null first; equal ones by a hash of their content, and
    repeated rows are turns of their own. A null role or text counts as empty. Rows without conv_id are left out.
    ``conversations`` (conv_id) may name conversations that have no turns. Without any
    conversation there is no node.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = cut_lineage(prefixes(turns))
    rows = cut_lineage(screened(rows))
    lengths = rows.groupBy("conv").agg(F.max("depth").alias("length"), F.min(F.when(F.col("single"), F.col("depth"))).alias("alone"))
    rows = rows.drop("single").join(lengths, "conv")

    # Beyond its first single node, a conversation's nodes are its own.
    local = F.col("depth") > F.coalesce("alone", "length")
    last = F.col("depth") == F.col("length")
    one = F.lit(1).cast("long")
    tails = rows.where(local).select(F.col("conv").alias("conv_id"), "depth", F.col("conv").alias("parent_conv_id"), one.alias("n_convs"),
                                     (~last).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"))
    tail_ends = rows.where(local & last).select(F.col("conv").alias("member"), F.col("conv").alias("conv_id"), "depth")

    zero = F.lit(0).cast("long")
    roots = (known.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")).distinct().join(lengths, "conv", "left")
             .select("conv", zero.alias("depth"), zero.alias("p1"), zero.alias("p2"), zero.alias("bytes"), F.coalesce("length", zero).alias("length"), "alone"))
    paths = cut_lineage(rows.where(~local).unionByName(roots).withColumn("stop", F.coalesce("alone", "length")))
    digest = ["depth", "p1", "p2"]
    nodes = cut_lineage(paths.groupBy(*digest).agg(F.min("conv").alias("node"), F.count("*").alias("n"),
                                                   F.max(F.col("depth") < F.col("stop")).alias("goes_on")))

    # Every node's own numbers go to its smallest member, whose other nodes are those above and below it.
    least = paths.count() // HOT
    hot = nodes.where(F.col("n") > least)
    cold = nodes.where(F.col("n") <= least)
    placed = (paths.join(F.broadcast(hot), digest)
              .unionByName(paths.join(F.broadcast(hot.select(digest)), digest, "left_anti").join(cold, digest)))
    own = F.col("conv") == F.col("node")
    path = Window.partitionBy("conv").orderBy("depth")
    below = path.rowsBetween(0, Window.unboundedFollowing)
    onward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    leaf = own & ~F.col("goes_on")
    summed = placed.select(
        *digest, "conv", "node", "length", F.lag("node").over(path).alias("parent"),
        # The single node that a tail hangs from has that tail as its only child.
        F.coalesce(F.lead(own).over(path), (F.col("depth") == F.col("alone")) & (F.col("alone") < F.col("length")), F.lit(False)).cast("long").alias("child"),
        F.sum(leaf.cast("long")).over(onward).alias("leaf"),
        F.sum(F.when(own, (F.col("n") - 1) * F.col("bytes")).otherwise(0)).over(onward).alias("saved"))
    shared = summed.groupBy(*digest).agg(
        F.min("conv").alias("conv_id"), F.max("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes")).drop("p1", "p2")
    ends = placed.where("depth = length").select(F.col("conv").alias("member"), F.col("node").alias("conv_id"), "depth")
    return Trie(shared.unionByName(tails), ends.unionByName(tail_ends))


def member_digests(ends: DataFrame) -> DataFrame:
    """One row per node at which conversations end: conv_id, depth, digest.

    The digest is the SHA-256 of the members' numbers, ascending, joined by commas. Members are
    sorted and written out in runs of neighbouring numbers, and a task only feeds these runs to the hash one by one.
    """
    node = ["conv_id", "depth"]
    runs = (ends.groupBy(*node, F.floor(F.col("member") / IDS_PER_RUN).alias("run"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda x: x.cast("string")), ",").alias("text")))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for *name, text in zip(*(batch.column(c).to_pylist() for c in (*node, "text"))):
                if name == current:
                    state.update(b",")
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*node, "digest"), d)) for d in done], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip((*node, "digest"), (*current, state.hexdigest())))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("digest", pa.string())])
    return (runs.repartition(*node).sortWithinPartitions(*node, "run").select(*node, "text")
            .mapInArrow(digests, "conv_id long, depth long, digest string"))
