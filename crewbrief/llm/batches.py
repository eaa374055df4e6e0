"""Arrow batches inside tasks: bounded slices, whole groups of sorted rows, text bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text worked on at once, and the size at which sorted rows are handed on. Arrays over a slice take some 100 times its bytes.
SLICE_BYTES, GROUP_BYTES = 500_000, 8_000_000

#: Rows in the Arrow batches that carry whole texts to and from Python.
BATCH_ROWS = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after limiting the session's Arrow batches to BATCH_ROWS rows.

    Spark's own limit of 10,000 rows is meant for narrow rows; as many long texts, held by
    several workers at once, can take up an executor's memory.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, BATCH_ROWS)
    return docs


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about SLICE_BYTES of text (one row at least).

    Null texts become empty ones. A task's memory then depends on its longest
    text, not on how many rows Spark packs into a batch.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, end to end, and each text's offset in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by an integer ``key``.

    Small groups come many at a time, so that the caller can work on arrays.
    """
    held: list[pa.RecordBatch] = []
    size, least = 0, GROUP_BYTES
    for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
        held.append(batch)
        size += batch.nbytes
        if size < least:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys == keys[-1], True))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
        # A group larger than a table is looked at again only when it has doubled.
        least = max(GROUP_BYTES, 2 * size)
    if held:
        yield pa.Table.from_batches(held)
