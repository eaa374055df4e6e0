"""Taking in snapshot pages that landed after their day's evening run.

A record replaces all compared columns of its row, so a row's state after any number
of days is its last record by (day, late, seq, pos), or the stored row where it has
none. One aggregation per entity thus replaces a merge per day, and a late page never
overrides a later day.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewbrief.operators.dedupe import last_by_arrival
from crewbrief.operators.merge import INSERT, UPDATE
from crewbrief.plans.master_sync import empty_mirror, merge_latest, rejected_records
from crewbrief.sources.snapshots import snapshot_decode, snapshot_project
from crewbrief.sources.tables import write_version
from crewbrief.specs import ENTITIES, MIRROR_TABLE, PERSONNEL, EntitySpec


def landed_records(pages: DataFrame, late_pages: DataFrame, merged_at: time, out: str) -> DataFrame:
    """Decoded records of both page tables, written below ``out`` with the unusable ones beside them.

    ``late`` is 1 for records of ``late_pages``, which come after the others of their day.
    ``on_time`` marks pages received by the run of their day, at ``merged_at``.
    """
    both = pages.withColumn("late", F.lit(0)).unionByName(late_pages.withColumn("late", F.lit(1)))
    run = F.col("snapshot_day").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(merged_at.hour), F.lit(merged_at.minute), F.lit(merged_at.second))
    marked = both.withColumn("on_time", F.col("received_ts") <= run)
    records = write_version(snapshot_decode(marked, carry=("late", "on_time")), f"{out}/records", partition_by=["form_id"])
    write_version(rejected_records(records), f"{out}/rejects")
    return records


def _accepted(records: DataFrame, spec: EntitySpec) -> DataFrame:
    typed = snapshot_project(records, spec, carry=("snapshot_day", "late"))
    return typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def _merge_days(mirror: DataFrame, records: DataFrame, spec: EntitySpec, run_ts: datetime) -> DataFrame:
    """The mirror after all days of ``records``, with an ``action`` for each row."""
    last = last_by_arrival(_accepted(records, spec), list(spec.key), order=("snapshot_day", "late", "seq", "pos"))
    return merge_latest(mirror, last, spec, run_ts)


def merge_on_time(spark: SparkSession, records: DataFrame, mirrors: dict[str, DataFrame],
                  run_ts: datetime, out: str) -> dict[str, DataFrame]:
    """All mirrors as the runs of the landed days left them, by entity name; a missing one starts empty."""
    def merge(spec: EntitySpec) -> DataFrame:
        mirror = mirrors[spec.name] if spec.name in mirrors else empty_mirror(spark, spec)
        merged = _merge_days(mirror, records.filter("on_time"), spec, run_ts)
        return write_version(merged.drop("action"), f"{out}/{MIRROR_TABLE[spec.name]}")

    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        return dict(zip([spec.name for spec in ENTITIES], pool.map(merge, ENTITIES)))


def repair_mirrors(records: DataFrame, mirrors: dict[str, DataFrame], run_ts: datetime, out: str) -> DataFrame:
    """Take all ``records`` into ``mirrors``; one row per changed key: entity, id1, id2, change, deleted.

    Writes the next version of each mirror that changes. People keep their logins and
    inserted ones get new ones. Repairing a repaired mirror changes nothing.
    """
    def repair(spec: EntitySpec) -> DataFrame:
        mirror, key = mirrors[spec.name], list(spec.key)
        merged = _merge_days(mirror, records, spec, run_ts)
        changed = write_version(merged.filter(F.col("action").isin(INSERT, UPDATE)), f"{out}/_changed/{spec.name}")
        if not changed.isEmpty():
            write_version(mirror.join(changed, key, "left_anti").unionByName(changed.drop("action")),
                          f"{out}/{MIRROR_TABLE[spec.name]}")
        return changed.select(
            F.lit(spec.name).alias("entity"), F.col(key[0]).alias("id1"),
            (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("bigint")).alias("id2"), F.col("action").alias("change"),
            (F.col("deleted").isNotNull() if spec.soft_delete else F.lit(False)).alias("deleted"))

    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        first, *rest = pool.map(repair, ENTITIES)
    for changes in rest:
        first = first.unionByName(changes)
    return first


def staff_versions(staff: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each personnel row, numbered from 1, with the days it held.

    The row as ``staff`` holds it is valid from NULL. A snapshot day makes a version when it
    inserts or changes the row; ``valid_to`` is the first day of the next one, or NULL.
    """
    key, state = list(PERSONNEL.key), [*PERSONNEL.compared, "deleted"]
    stored = staff.withColumn("deleted", F.col("deleted").isNotNull()).withColumn("valid_from", F.lit(None).cast("date"))
    landed = last_by_arrival(_accepted(records, PERSONNEL), [*key, "snapshot_day"], order=("late", "seq", "pos"))
    landed = landed.withColumnsRenamed({"is_delete": "deleted", "snapshot_day": "valid_from"})
    columns = [*key, "valid_from", *state]
    by_day = Window.partitionBy(*key).orderBy(F.col("valid_from").asc_nulls_first())
    states = stored.select(columns).unionByName(landed.select(columns)).withColumn("_state", F.struct(*state))
    versions = states.withColumn("_before", F.lag("_state").over(by_day)).filter(~F.col("_state").eqNullSafe(F.col("_before")))
    return versions.select(*key, F.row_number().over(by_day).alias("version"), "valid_from",
                           F.lead("valid_from").over(by_day).alias("valid_to"), *state)
