"""Rebuilding the personnel mirror from every landed snapshot day, in order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbrief.operators.personnel import upsert_personnel_with_actions
from crewbrief.plans.master_sync import accepted_last
from crewbrief.sources.snapshots import snapshot_decode, snapshot_project
from crewbrief.sources.tables import write_version
from crewbrief.specs import PERSONNEL


def replay_personnel_days(spark: SparkSession, pages: DataFrame, staff: DataFrame,
                          run_ts: datetime, out: str) -> DataFrame:
    """Apply each personnel snapshot day, ascending, to the result of the previous one.

    Each day's mirror version is written to ``out/day=<day>`` and re-read,
    which bounds the lineage to one day of work. Only the list of days (a few
    dates) reaches the driver.
    """
    personnel_pages = pages.filter(F.col("form_id") == PERSONNEL.form_id)
    days = sorted(r[0] for r in personnel_pages.select("snapshot_day").distinct().collect())
    mirror = staff
    for day in days:
        records = snapshot_decode(personnel_pages.filter(F.col("snapshot_day") == F.lit(day)))
        latest = accepted_last(snapshot_project(records, PERSONNEL), PERSONNEL)
        merged = upsert_personnel_with_actions(mirror, latest, run_ts).drop("action")
        mirror = write_version(merged, f"{out}/day={day.isoformat()}")
    return mirror
