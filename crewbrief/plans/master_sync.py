"""Master sync: apply one day's snapshots of all six entities to the mirrors.

Per entity: decode pages -> type fields (quarantining unusable records) ->
keep the last record per key -> one full outer join with the mirror -> next
version and a summary row. Entities are independent, so one failing entity
does not stop the others.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crewbrief.operators.dedupe import last_by_arrival
from crewbrief.operators.merge import (INSERT, UPDATE, merge_links_with_actions, merge_with_actions)
from crewbrief.operators.personnel import upsert_personnel_with_actions
from crewbrief.sources.snapshots import snapshot_decode, snapshot_project
from crewbrief.sources.tables import SCHEMAS, write_version
from crewbrief.specs import (ENTITIES, LINKS, LOG_CODE_MASTER_SYNC, LOG_MODULE, MIRROR_TABLE,
                             PERSONNEL, EntitySpec)

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "entity string, inserted bigint, updated bigint, total bigint, failed boolean"


def day_records(pages: DataFrame, day: date) -> DataFrame:
    """Decoded records of the pages of one snapshot day."""
    return snapshot_decode(pages.filter(F.col("snapshot_day") == F.lit(day)))


def accepted_last(projected: DataFrame, spec: EntitySpec) -> DataFrame:
    """Accepted records, the last per key by arrival."""
    accepted = projected.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return last_by_arrival(accepted, list(spec.key))


def apply_entity(target: DataFrame, records: DataFrame, spec: EntitySpec,
                 run_ts: datetime) -> DataFrame:
    """Next mirror rows of one entity with an ``action`` column."""
    return merge_latest(target, accepted_last(snapshot_project(records, spec), spec), spec, run_ts)


def merge_latest(target: DataFrame, latest: DataFrame, spec: EntitySpec, run_ts: datetime) -> DataFrame:
    """Merge one typed record per key into the mirror of its entity; ``action`` tells what became of each row."""
    if spec is LINKS:
        return merge_links_with_actions(target, latest)
    if spec is PERSONNEL:
        return upsert_personnel_with_actions(target, latest, run_ts)
    return merge_with_actions(target, latest, spec, run_ts)


def summarise(spec: EntitySpec, merged: DataFrame, records: DataFrame) -> DataFrame:
    """One summary row: inserted and updated keys, all decoded records, failure flag.

    Merge actions and decoded records are stacked and counted in one aggregate.
    """
    actions = merged.select(F.col("action").alias("_kind"))
    decoded = records.filter(F.col("form_id") == spec.form_id).select(F.lit("record").alias("_kind"))
    counts = actions.unionByName(decoded).agg(
        F.count_if(F.col("_kind") == INSERT).alias("inserted"),
        F.count_if(F.col("_kind") == UPDATE).alias("updated"),
        F.count_if(F.col("_kind") == "record").alias("total"),
    )
    return counts.select(F.lit(spec.name).alias("entity"), "inserted", "updated", "total",
                         (F.col("total") == 0).alias("failed"))


def rejected_records(records: DataFrame, specs=ENTITIES) -> DataFrame:
    """Records of every entity that fail typing: seq, pos, form_id, entity, reject_reason."""
    parts = []
    for spec in specs:
        parts.append(snapshot_project(records, spec)
                     .filter(F.col("reject_reason").isNotNull())
                     .select("seq", "pos", F.lit(spec.form_id).alias("form_id"),
                             F.lit(spec.name).alias("entity"), "reject_reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_rows(rejects: DataFrame, summary: DataFrame, run_ts: datetime,
               errors: dict[str, str] | None = None) -> DataFrame:
    """Audit log rows: one per rejected record and one per entity summary.

    ``errors`` holds the error text of each entity that an error stopped.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    reject_msg = F.format_string("master sync: %s record rejected (%s) at seq %d pos %d",
                                 F.col("entity"), F.col("reject_reason"), F.col("seq"), F.col("pos"))
    error = F.lit(None).cast("string")
    for entity, text in (errors or {}).items():
        error = F.when(F.col("entity") == entity, F.lit(text)).otherwise(error)
    summary_msg = F.when(
        error.isNotNull(), F.concat(F.lit("master sync: "), F.col("entity"), F.lit(" stopped by an error: "), error)
    ).when(
        F.col("failed"), F.format_string("master sync: %s failed, no records", F.col("entity"))
    ).otherwise(F.format_string("master sync: %s inserted %d updated %d of %d records",
                                F.col("entity"), F.col("inserted"), F.col("updated"), F.col("total")))
    cols = lambda msg: [ts.alias("time"), F.lit(LOG_MODULE).alias("module_id"),
                        F.lit(LOG_CODE_MASTER_SYNC).alias("code"), msg.alias("message")]
    return rejects.select(*cols(reject_msg)).unionByName(summary.select(*cols(summary_msg)))


def empty_mirror(spark: SparkSession, spec: EntitySpec) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[MIRROR_TABLE[spec.name]])


@dataclass
class SyncResult:
    summary: DataFrame
    mirrors: dict[str, DataFrame]
    rejects: DataFrame
    audit: DataFrame
    errors: dict[str, str] = field(default_factory=dict)


def master_sync(spark: SparkSession, pages: DataFrame, mirrors: dict[str, DataFrame],
                day: date, run_ts: datetime, out: str | None = None) -> SyncResult:
    """Apply the pages of ``day`` to ``mirrors`` (keyed by entity name).

    Without ``out`` the result frames are lazy. With ``out`` every next mirror
    version, the quarantined records, the audit rows and the summary are
    written below ``out`` (one folder per table) and returned re-read; the
    summary counts are observed while the mirrors are written, so no table
    is scanned twice. A missing mirror starts empty. An entity stopped by an
    error is named in ``errors``; its mirror is carried over unchanged.
    """
    if out is None:
        return _lazy_sync(spark, pages, mirrors, day, run_ts)
    records_obs = Observation("records")
    records = day_records(pages, day).observe(
        records_obs, *[F.count_if(F.col("form_id") == spec.form_id).alias(spec.name) for spec in ENTITIES])
    # Partitioned by form, so each entity's scan prunes to its own records.
    records = write_version(records, f"{out}/_records", partition_by=["form_id"])
    totals = records_obs.get
    errors: dict[str, str] = {}

    def sync_entity(spec: EntitySpec) -> tuple[tuple, DataFrame]:
        target = mirrors.get(spec.name)
        if target is None:
            target = empty_mirror(spark, spec)
        total = int(totals[spec.name])
        try:
            obs = Observation(spec.name)
            merged = apply_entity(target, records, spec, run_ts).observe(
                obs, F.count_if(F.col("action") == INSERT).alias("inserted"),
                F.count_if(F.col("action") == UPDATE).alias("updated"))
            mirror = write_version(merged.drop("action"), f"{out}/{MIRROR_TABLE[spec.name]}")
            counts = obs.get
            return (spec.name, int(counts["inserted"]), int(counts["updated"]), total, total == 0), mirror
        except Exception as error:
            # The next version of a failed entity's mirror is the present one.
            log.exception("master sync of %s failed", spec.name)
            errors[spec.name] = f"{type(error).__name__}: {error}".splitlines()[0]
            mirror = write_version(target, f"{out}/{MIRROR_TABLE[spec.name]}")
            return (spec.name, 0, 0, total, True), mirror

    # Entities are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        results = list(pool.map(sync_entity, ENTITIES))
    rows = [row for row, _ in results]
    next_mirrors = {spec.name: mirror for spec, (_, mirror) in zip(ENTITIES, results)}
    summary = write_version(spark.createDataFrame(rows, SUMMARY_SCHEMA), f"{out}/_summary")
    rejects = write_version(rejected_records(records), f"{out}/_rejects")
    audit = write_version(audit_rows(rejects, summary, run_ts, errors), f"{out}/audit_log")
    return SyncResult(summary, next_mirrors, rejects, audit, errors)


def _lazy_sync(spark: SparkSession, pages: DataFrame, mirrors: dict[str, DataFrame],
               day: date, run_ts: datetime) -> SyncResult:
    records = day_records(pages, day)
    summaries, next_mirrors = [], {}
    for spec in ENTITIES:
        target = mirrors.get(spec.name)
        merged = apply_entity(target if target is not None else empty_mirror(spark, spec), records, spec, run_ts)
        next_mirrors[spec.name] = merged.drop("action")
        summaries.append(summarise(spec, merged, records))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    rejects = rejected_records(records)
    return SyncResult(summary, next_mirrors, rejects, audit_rows(rejects, summary, run_ts))
