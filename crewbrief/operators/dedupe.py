"""Keeping one row per key by arrival order.

Done as an aggregation (``max_by``/``min_by`` over a struct), which Spark
combines map-side before the shuffle, so a key repeated millions of times
moves one partial row per task instead of every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ("seq", "pos")


def _pick(df: DataFrame, keys: list[str], order: tuple[str, ...], last: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    chooser = F.max_by if last else F.min_by
    picked = df.groupBy(*keys).agg(chooser(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def last_by_arrival(df: DataFrame, keys: list[str], order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """The last row of each key in ``order`` (snapshots: the latest record wins)."""
    return _pick(df, keys, order, last=True)


def first_by_arrival(df: DataFrame, keys: list[str], order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """The first row of each key in ``order`` (registries: first-seen values stay)."""
    return _pick(df, keys, order, last=False)
