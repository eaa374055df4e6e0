"""Status history: appending numbered rows, delivery stamps and current status.

History rows of one briefing are few, so every operator here keys on the
briefing id. The table is hash-partitioned on that id once; removing exact
repeats and the per-briefing aggregation then reuse that partitioning
instead of shuffling again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.specs import WORK_EXECUTED

KEY = "jp_instructions_id"


def distinct_rows(history: DataFrame) -> DataFrame:
    """History without exact repeats, partitioned by briefing id."""
    return history.repartition(KEY).dropDuplicates()


def append_status_history(history: DataFrame, changes: DataFrame, run_ts: datetime) -> DataFrame:
    """New rows for stored grading changes: executed, with the LMS outcome,
    numbered after the briefing's largest existing index."""
    last_index = history.groupBy(KEY).agg(F.max("index").alias("_last"))
    joined = changes.select(KEY, "new_status").join(last_index, KEY, "left")
    return joined.select(
        KEY, (F.coalesce(F.col("_last"), F.lit(-1)) + 1).cast("int").alias("index"),
        F.lit(WORK_EXECUTED).alias("status"), F.col("new_status").cast("int").alias("lms_status"),
        F.lit(run_ts).cast("timestamp_ntz").alias("date_set"),
        F.lit(None).cast("timestamp_ntz").alias("date_sent"))


def append_rows(history: DataFrame, rows: DataFrame) -> DataFrame:
    """History with ``rows`` appended (columns aligned by name)."""
    return history.unionByName(rows.select(*history.columns))


def undelivered(history: DataFrame) -> DataFrame:
    """History rows not yet delivered, exact repeats once."""
    return distinct_rows(history.filter(F.col("date_sent").isNull()))


def one_per_index(rows: DataFrame) -> DataFrame:
    """One row per (briefing, index) where indexes clash: the latest set, then
    the greatest status (then LMS status and send time, so the pick is stable)."""
    ranked = F.struct("date_set", "status", "lms_status", "date_sent")
    best = rows.groupBy(KEY, "index").agg(F.max(ranked).alias("r"))
    return best.select(KEY, "index", "r.status", "r.date_set", "r.date_sent", "r.lms_status")


def delivery_stamp(history: DataFrame, receipts: DataFrame) -> DataFrame:
    """Undelivered rows with ``date_sent`` = the earliest receipt for the same
    briefing received at or after the row was set; NULL when none came."""
    pending = undelivered(history).select(KEY, "index", "date_set")
    first_receipts = receipts.select(KEY, F.col("received_ts").alias("_r"))
    matched = (pending.join(first_receipts, KEY, "left")
               .withColumn("_r", F.when(F.col("_r") >= F.col("date_set"), F.col("_r"))))
    return matched.groupBy(KEY, "index", "date_set").agg(F.min("_r").alias("date_sent"))


def current_status(history: DataFrame) -> DataFrame:
    """Per briefing: its row with the greatest index (ties: latest set, then
    greatest status) and the number of distinct rows."""
    rows = distinct_rows(history)
    ranked = F.struct("index", "date_set", "status", "lms_status", "date_sent")
    best = rows.groupBy(KEY).agg(F.max(ranked).alias("r"), F.count("*").alias("rows"))
    return best.select(KEY, "r.index", "r.status", "r.lms_status", "r.date_set", "r.date_sent", "rows")
