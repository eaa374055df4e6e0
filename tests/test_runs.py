"""End-to-end runs: a master sync rerun on its own output changes nothing, and
replaying a personnel day again changes nothing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from crewbrief.plans import master_sync as sync_plan
from crewbrief.plans.replay import replay_personnel_days
from crewbrief.sources.tables import read_table

RUN = datetime(2024, 1, 30, 20, 30)
DAY = date(2024, 1, 30)


def _mirrors(spark, root):
    return {"enterprises": read_table(spark, root, "enterprise_mirror"),
            "crews": read_table(spark, root, "crew_mirror"),
            "personnel": read_table(spark, root, "staff_mirror")}


def test_master_sync_rerun_is_a_no_op(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "snapshot_pages")
    first = sync_plan.master_sync(spark, pages, _mirrors(spark, sf001), DAY, RUN, out=str(tmp_path / "a"))
    again = sync_plan.master_sync(spark, pages, first.mirrors, DAY, RUN, out=str(tmp_path / "b"))
    assert {(r["inserted"], r["updated"]) for r in again.summary.collect()} == {(0, 0)}
    for entity, mirror in first.mirrors.items():
        assert sorted(mirror.collect()) == sorted(again.mirrors[entity].collect()), entity
    rejected = first.rejects.count()
    logged = first.audit.filter(F.col("message").contains("rejected")).count()
    assert rejected == logged and first.audit.count() == rejected + 6


def test_replaying_the_last_day_again_changes_nothing(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "snapshot_pages")
    staff = read_table(spark, sf001, "staff_mirror")
    replayed = replay_personnel_days(spark, pages, staff, RUN, out=str(tmp_path / "replay"))
    last_day = pages.filter(F.col("snapshot_day") == DAY)
    again = replay_personnel_days(spark, last_day, replayed, RUN, out=str(tmp_path / "again"))
    assert sorted(replayed.collect()) == sorted(again.collect())
    logins = [r["login"] for r in replayed.filter(F.col("login").isNotNull()).collect()]
    assert len(logins) == len(set(logins))
