"""Streaming assignment: run briefing assignment on work-order replies as they land.

Each micro-batch runs the assignment plan on its replies against the tables
as the earlier batches left them: the initial registry, plans, sessions,
briefings and history plus the rows every completed batch added, and the
personnel mirror the last batch wrote. Orders already stored are skipped by an anti join on
the stored briefings, whatever its work date, so an order repeated by overlapping polls - in the same
batch or any later one - is assigned once. A batch writes its tables under
``out/batch=<id>`` (overwritten on replay) and the next batch finds the latest
complete version there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbrief.operators.assign import with_enrolments
from crewbrief.plans import assignment as assignment_plan
from crewbrief.sources.tables import SCHEMAS, write_version

# Tables that only gain rows: the state is the initial table plus every
# completed batch's added rows. The personnel mirror is rewritten per batch.
APPEND_ONLY = list(assignment_plan.APPENDED)
NEW_BRIEFINGS = ("jp_instructions_id bigint, jp_id bigint, personal_id bigint, date date, "
                 "sdo_status_id int, sdo_mmember_id bigint")
LATE_ENROLMENTS = "jp_instructions_id bigint, sdo_mmember_id bigint"


def _completed_batches(spark: SparkSession, out: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_DONE")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _exists(spark: SparkSession, path: str) -> bool:
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)


def _touch(spark: SparkSession, path: str) -> None:
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(fs_path, True).close()


def apply_batch(spark: SparkSession, replies: DataFrame, batch_id: int, out: str,
                initial: dict[str, DataFrame], run_ts: datetime | None, compact_every: int = 16) -> None:
    """Assign the orders of one micro-batch against the latest stored state.

    The state of an append-only table is the latest compacted copy (written
    every ``compact_every`` batches under ``batch=<id>/_state``) plus the rows
    added by the batches after it, so a batch never reads more than
    ``compact_every`` deltas.
    """
    earlier = [b for b in _completed_batches(spark, out) if b < batch_id]
    compacted = [b for b in earlier if _exists(spark, f"{out}/batch={b}/_state/_COMPLETE")]
    base = compacted[-1] if compacted else None
    tables = {name: table() if callable(table) else table for name, table in initial.items()}
    for name in APPEND_ONLY:
        if base is not None:
            tables[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/batch={base}/_state/{name}")
        for b in earlier:
            if base is None or b > base:
                added = spark.read.schema(SCHEMAS[name]).parquet(
                    f"{out}/batch={b}/{assignment_plan.APPENDED[name]}")
                tables[name] = tables[name].unionByName(added)
    for b in earlier:
        if base is None or b > base:
            late = spark.read.schema(LATE_ENROLMENTS).parquet(f"{out}/batch={b}/{assignment_plan.ENROLLED}")
            tables["briefings"] = with_enrolments(tables["briefings"], late)
    if earlier:
        tables["staff_mirror"] = spark.read.schema(SCHEMAS["staff_mirror"]).parquet(
            f"{out}/batch={earlier[-1]}/staff_mirror")
    tables["order_replies"] = replies
    clock = run_ts or replies.agg(F.max("received_ts")).first()[0]
    if clock is None:
        return
    folder = f"{out}/batch={batch_id}"
    result = assignment_plan.assign_briefings(spark, tables, clock, out=folder, every_date=True)
    if (len(earlier) + 1) % compact_every == 0:
        for name in APPEND_ONLY:
            state = tables[name].unionByName(result.tables[assignment_plan.APPENDED[name]])
            if name == "briefings":
                state = with_enrolments(state, result.tables[assignment_plan.ENROLLED])
            write_version(state, f"{folder}/_state/{name}")
        _touch(spark, f"{folder}/_state/_COMPLETE")
    _touch(spark, f"{folder}/_DONE")


def run(spark: SparkSession, reply_stream: DataFrame, initial: dict[str, DataFrame], out: str,
        run_ts: datetime | None = None, available_now: bool = True, compact_every: int = 16):
    """Start the stream. A function in ``initial`` is called for the table in each batch. Without ``run_ts`` each batch uses its latest reply time as the clock."""
    writer = (reply_stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, out, initial, run_ts,
                                                             compact_every))
              .option("checkpointLocation", f"{out}/_stream_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def assigned(spark: SparkSession, out: str) -> DataFrame:
    """Every briefing the stream inserted, with the batch that inserted it."""
    parts = [spark.read.schema(NEW_BRIEFINGS).parquet(f"{out}/batch={b}/{assignment_plan.APPENDED['briefings']}")
             .withColumn("batch_id", F.lit(b).cast("bigint"))
             for b in _completed_batches(spark, out)]
    if not parts:
        return spark.createDataFrame([], NEW_BRIEFINGS + ", batch_id bigint")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
