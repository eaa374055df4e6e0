"""Streaming master sync: merge each landed snapshot day into the mirrors.

Each micro-batch stages its pages under ``out/pages/batch=<id>``. A day is
applied with all pages staged so far; when pages of a day that was already
applied arrive late, that day and every later one are applied again, starting
from the mirrors as they were before it. The result therefore always equals
applying the days once each, in ascending order, however pages arrive.

A ledger version per batch (``out/ledger/batch=<id>``) names the folder of
every applied day, and whether all its entities were applied. A day on which an
error stopped an entity is applied again with the next batch. Every path written by a batch contains its batch id and is
overwritten on replay, so re-running a batch after a failure writes the same
data, and the stream checkpoint keeps committed batches from running twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbrief.plans import master_sync as sync_plan
from crewbrief.sources.tables import SCHEMAS, complete_versions, write_version
from crewbrief.specs import MIRROR_TABLE

LEDGER_SCHEMA = "snapshot_day date, folder string, complete boolean"


def _latest_ledger(spark: SparkSession, out: str, before_batch: int) -> DataFrame | None:
    """The ledger written by the latest batch before ``before_batch``, if any."""
    batches = [b for b in complete_versions(spark, f"{out}/ledger") if b < before_batch]
    if not batches:
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger/batch={max(batches)}")


def _mirrors_at(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {entity: spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}")
            for entity, table in MIRROR_TABLE.items()}


def apply_batch(spark: SparkSession, pages: DataFrame, batch_id: int, out: str,
                initial_mirrors: dict[str, DataFrame], run_ts: datetime) -> None:
    """Stage one micro-batch of pages and (re)apply the days it touches."""
    write_version(pages, f"{out}/pages/batch={batch_id}", partition_by=["snapshot_day"])
    touched = [r[0] for r in pages.select("snapshot_day").distinct().collect()]
    if not touched:
        return
    staged = spark.read.schema(SCHEMAS["snapshot_pages"]).parquet(f"{out}/pages")
    staged = staged.drop("batch") if "batch" in staged.columns else staged
    ledger = _latest_ledger(spark, out, batch_id)
    applied = {r["snapshot_day"]: r for r in ledger.collect()} if ledger is not None else {}
    earliest = min(touched + [day for day, r in applied.items() if not r["complete"]])
    keep = sorted(day for day in applied if day < earliest)
    mirrors = _mirrors_at(spark, applied[keep[-1]]["folder"]) if keep else dict(initial_mirrors)
    all_days = sorted(r[0] for r in staged.select("snapshot_day").distinct().collect())
    rows = [tuple(applied[day]) for day in keep]
    for day in [d for d in all_days if d >= earliest]:
        folder = f"{out}/days/day={day.isoformat()}/batch={batch_id}"
        result = sync_plan.master_sync(spark, staged, mirrors, day, run_ts, out=folder)
        mirrors = result.mirrors
        rows.append((day, folder, not result.errors))
    write_version(spark.createDataFrame(rows, LEDGER_SCHEMA), f"{out}/ledger/batch={batch_id}")


def run(spark: SparkSession, page_stream: DataFrame, initial_mirrors: dict[str, DataFrame],
        out: str, run_ts: datetime, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = (page_stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, out, initial_mirrors, run_ts))
              .option("checkpointLocation", f"{out}/_stream_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def summary(spark: SparkSession, out: str) -> DataFrame:
    """Per applied day and entity: the master sync counts of the latest ledger."""
    ledger = _latest_ledger(spark, out, 1 << 62)
    if ledger is None:
        return spark.createDataFrame([], "snapshot_day date, " + sync_plan.SUMMARY_SCHEMA)
    parts = []
    for day, folder, _ in sorted(ledger.collect()):
        parts.append(spark.read.schema(sync_plan.SUMMARY_SCHEMA).parquet(f"{folder}/_summary")
                     .select(F.lit(day).alias("snapshot_day"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
