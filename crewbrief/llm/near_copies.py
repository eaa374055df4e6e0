"""Groups of near-copies by an inverted join on MinHash signature coordinates.

1. Every text becomes its set of word shingles and a MinHash signature. Texts
   with equal sets form a class, which one document stands for.
2. Classes are posted under each (coordinate, value) pair. A link needs many
   common pairs, so two linked classes also share one of the rarest few of each
   (the prefix); the frequent postings are skipped. Collisions are counted
   between the members of a posting, and pairs above a threshold connect them.
3. Inside each group so connected, full shingle sets confirm the links.

Tasks put out the edges that connect a group, never all of its pairs, and a
large posting or group is cut into blocks which meet two at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crewbrief.llm.batches import in_small_batches, text_slices, whole_groups
from crewbrief.llm.components import connected_components
from crewbrief.llm.word_hashes import SpanHasher, scramble, split_words
from crewbrief.session import cut_lineage

#: Coordinates of a signature, and how many of them a pair must share. At a similarity of 0.8 a
#: pair shares fewer than 18 of 40 with a probability below one in a million.
COORDINATES, MATCHES = 40, 18
#: Members that meet in one task at most, twice.
BLOCK = 1500


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer than ``size`` words is one shingle."""
    words = split_words(texts)
    hashes = SpanHasher(words.data, fold=True)(words.starts, words.ends)
    rolled = hashes.copy()
    for shift in range(1, size):
        rolled[:len(hashes) - shift] = scramble(rolled[:len(hashes) - shift] + hashes[shift:] * np.uint64(2 * shift + 1))
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            yield np.frombuffer(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def signatures(docs: DataFrame, size: int, text: str, key: str) -> DataFrame:
    """One row per document: id, n_shingles, set_hash (null without words), signature (COORDINATES ints)."""
    random = np.random.default_rng(7)
    times = random.integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
    plus = random.integers(0, 2**63, COORDINATES, np.uint64)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, names, found = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                least = np.full(COORDINATES, 2**64 - 1, np.uint64)
                for part in np.array_split(shingles, len(shingles) // 4096 + 1) if len(shingles) else []:
                    np.minimum(least, (part[:, None] * times + plus).min(0), out=least)
                found.append((scramble(least) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_shingles": pa.array(counts, pa.int64()), "set_hash": pa.array(names, pa.binary()),
                "signature": pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * COORDINATES, values)})

    columns = in_small_batches(docs).select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    return columns.mapInArrow(sign, "id long, n_shingles long, set_hash binary, signature array<int>")


def dealt(members: DataFrame, group: str, size: Column) -> DataFrame:
    """Deal each group's members to cells: column cell, and half (which of the cell's two blocks).

    A group of at most BLOCK members (by ``size``) is one cell. A larger one is cut into
    blocks, and each pair of blocks makes a cell, so any two members meet in one.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), blocks).cast("int")
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (members.withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("cell", F.xxhash64(group, low, high)).withColumn("half", F.col("_own") == low)
            .drop("_blocks", "_own", "_other", group))


def joined_up(cells: DataFrame, join: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect each cell's members as ``join`` finds them.

    ``join`` gets a table of whole cells and returns, for each row, the row that stands for its group.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            table = table.combine_chunks()
            to = join(table)
            ids, at = table.column("id").to_numpy(), np.flatnonzero(to != np.arange(len(to)))
            yield pa.RecordBatch.from_pydict({"a": ids[at], "b": ids[to[at]]})

    return cells.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(run, "a long, b long")


class Forest:
    """Union-find over the rows of a table, with the current root of each row as an array."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of a[i] and b[i] for every i."""
        root = self.root
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b = a[apart], b[apart]
            low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root[:] = root[root]


def colliding(table: pa.Table, matches: int = MATCHES) -> np.ndarray:
    """Rows of each cell connected by pairs with at least ``matches`` equal signature coordinates."""
    cell = table.column("cell").to_numpy()
    values = table.column("signature").chunk(0).flatten() if table.num_rows else pa.array([], pa.int32())
    signature = values.to_numpy().reshape(-1, COORDINATES)
    forest, rows = Forest(len(cell)), np.arange(len(cell))
    for gap in range(1, len(cell)):
        rows = rows[:np.searchsorted(rows, len(cell) - gap)]
        rows = rows[cell[rows] == cell[rows + gap]]
        if not len(rows):
            break
        # Rows already connected need no count.
        open_rows = rows[forest.root[rows] != forest.root[rows + gap]]
        for part in np.array_split(open_rows, len(open_rows) // 50_000 + 1):
            same = (signature[part] == signature[part + gap]).sum(1) >= matches
            forest.unite(part[same], part[same] + gap)
    return forest.root


def confirmed(percent: int) -> Callable[[pa.Table], np.ndarray]:
    """Rows of each cell connected by pairs whose sets have 100 * intersection >= percent * union."""
    def join(table: pa.Table) -> np.ndarray:
        cell = table.column("cell").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        forest = Forest(len(cell))
        bounds = [*np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])), len(cell)] if len(cell) else [0]
        for start, stop in zip(bounds, bounds[1:]):
            if stop - start == 1:
                continue
            names, codes = np.unique(np.concatenate(sets[start:stop]), return_inverse=True)
            sizes = np.array([len(s) for s in sets[start:stop]])
            at = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(len(names), bool)
            for i in range(stop - start - 1):
                rest = np.arange(i + 1, stop - start)
                small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
                if not ((forest.root[start + rest] != forest.root[start + i]) & (100 * small >= percent * large)).any():
                    continue
                marked[codes[at[i]:at[i + 1]]] = True
                common = np.add.reduceat(marked[codes[at[i + 1]:]].astype(np.int64), at[i + 1:-1] - at[i + 1])
                marked[codes[at[i]:at[i + 1]]] = False
                linked = rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]
                forest.unite(np.full(len(linked), start + i), start + linked)
        return forest.root

    return join


def candidate_groups(classes: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Classes (id, signature) connected by at least ``matches`` collisions: node, root."""
    postings = classes.select("id", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("*").alias("size")).where("size > 1")
    # A class's unshared coordinates are its rarest; what they leave of the prefix is taken from the shared ones.
    prefix = F.greatest(F.lit(0), COORDINATES - matches + 1 - (COORDINATES - F.size("pairs")))
    posted = (postings.join(shared, ["coordinate", "value"])
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "coordinate", "value"))).alias("pairs"))
              .select("id", F.explode(F.slice("pairs", F.lit(1), prefix)).alias("pair"))
              .select("id", "pair.size", F.xxhash64("pair.coordinate", "pair.value").alias("posting")))
    kept = posted.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    members = posted.join(kept, "posting").join(classes, "id").select("id", "posting", "members", "signature")
    return connected_components(joined_up(dealt(members, "posting", F.col("members")).drop("members", "half"), partial(colliding, matches=matches)))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` %; component_id is the smallest key that links
    reach, and kept marks that document. Words end at ASCII white space and ASCII
    letters count without case. A text of fewer words is one shingle; null texts and
    texts without words have none and are linked with nothing. Rows that repeat a key
    share its results; a null key gives a null component.
    """
    signed = cut_lineage(signatures(docs, size, text, key))
    classes = signed.where("set_hash is not null and id is not null").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"))
    classes = cut_lineage(classes)
    groups = candidate_groups(classes.select("id", "signature"))

    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "root": batch.column("root"),
                                              "members": batch.column("members"), "shingles": pa.array(sets, pa.binary())})

    sized = groups.join(groups.groupBy("root").agg(F.count("*").alias("members")), "root")
    texts = docs.select(docs[key].cast("long").alias("node"), docs[text].alias("text"))
    members = (texts.join(sized, "node").select(F.col("node").alias("id"), "root", "members", "text")
               .mapInArrow(full_sets, "id long, root long, members long, shingles binary"))
    links = connected_components(joined_up(dealt(members, "root", F.col("members")).drop("members", "half"), confirmed(percent)))
    reached = classes.join(links, classes["id"] == links["node"], "left").select(
        F.col("set_hash").alias("_set"), F.coalesce("root", "id").alias("_root"))
    found = signed.join(reached, signed["set_hash"] == reached["_set"], "left")
    component = F.coalesce("_root", "id")
    return found.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "n_shingles",
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near-copies of a document that stays (see near_copies, whose options apply).

    Of rows that share a key, or have none, one stays for each text.
    """
    key, text = options.get("key", "doc_id"), options.get("text", "text")
    gone = near_copies(docs, **options).where(~F.col("kept")).select(F.col(key).alias("_key")).distinct()
    left = docs.join(gone, docs[key] == F.col("_key"), "left_anti")
    repeated = docs.groupBy(docs[key].alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    if repeated.isEmpty():
        return left
    same = docs[key].eqNullSafe(F.col("_key"))
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates([key, text]))
