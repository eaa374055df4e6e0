"""Order-dependent numbering that stays balanced when one group is huge.

A window partitioned only by the group key sends a whole group to one task.
Here rows are also split into buckets of their order key (``bucket`` must
never decrease along the order), so each window partition holds one bucket
of one group. The window gives the count within the bucket; the totals of
earlier buckets of the same group are added from a small table with one row
per (group, bucket). The result is exact, and a group holding a third of all
rows is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pages or replies per bucket when numbering by arrival (seq, pos).
ARRIVAL_BUCKET_SEQS = 64
# Distinct integer values per bucket when numbering by an integer key.
VALUE_BUCKET_SIZE = 4096
# Bucket totals added up by one task when they are summed in levels.
TOTALS_PER_TASK = 4096


def arrival_bucket(seq: str = "seq") -> Column:
    """Bucket of the arrival order (seq, pos): a run of consecutive landing sequences."""
    return F.floor(F.col(seq) / ARRIVAL_BUCKET_SEQS)


def value_bucket(value: str) -> Column:
    """Bucket of an integer order key."""
    return F.floor(F.col(value) / VALUE_BUCKET_SIZE)


def running_count(df: DataFrame, group: list[str], order: list[str | Column], out: str,
                  bucket: Column, weight: Column | None = None, levels: int = 1) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1, never negative) over the
    rows of the same group up to and including this row, in ``order``.

    ``order`` must be unique within a group wherever the result matters.
    The bucket totals are read off the window output itself, which is already
    partitioned by (group, bucket), so the input is computed once. With more
    ``levels``, a group's totals are themselves numbered in buckets, for groups
    whose list of buckets is too long for one task.
    """
    weighted = df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("long")) \
        .withColumn("_b", bucket)
    upto_here = (Window.partitionBy(*group, "_b").orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = weighted.withColumn("_local", F.sum("_w").over(upto_here))
    totals = local.groupBy(*group, "_b").agg(F.max("_local").alias("_total"))
    keys = [*group, "_b"]
    if levels > 1:
        listed = running_count(totals.withColumn("_at", F.col("_b")), group, ["_at"], "_upto",
                               F.floor(F.col("_at") / TOTALS_PER_TASK), F.col("_total"), levels - 1)
        totals, earlier = listed.withColumn("_b", F.col("_at")), F.col("_upto") - F.col("_total")
    else:
        before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.coalesce(F.sum("_total").over(before), F.lit(0))
    offsets = totals.select(*[F.col(k).alias(f"_o{k}") for k in keys], earlier.alias("_offset"))
    # A null-safe join adds no inferred null filters to either side, so both
    # sides keep the same window input and Spark reuses its shuffle.
    on = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]
    return (local.join(offsets, on)
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_w", "_b", "_local", "_offset", *[f"_o{k}" for k in keys]))


def number_rows(df: DataFrame, group: list[str], order: list[str | Column], out: str,
                bucket: Column, levels: int = 1) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... within each group in ``order`` (unique order)."""
    return running_count(df, group, order, out, bucket, levels=levels)
