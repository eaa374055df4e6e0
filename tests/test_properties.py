"""Results do not depend on partitioning, and replaying a micro-batch changes nothing."""

from __future__ import annotations

from datetime import datetime

from crewbrief import jobs
from crewbrief.sources.tables import read_table
from crewbrief.streaming import master_sync as stream_sync

RUN = datetime(2024, 1, 30, 20, 30)


def test_numbering_independent_of_shuffle_partitions(spark, sf001):
    results = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append((sorted(jobs.allocate_logins(spark, sf001).collect()),
                        sorted(jobs.register_workers(spark, sf001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_replayed_micro_batch_writes_the_same_state(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "snapshot_pages")
    mirrors = {"enterprises": read_table(spark, sf001, "enterprise_mirror"),
               "crews": read_table(spark, sf001, "crew_mirror"),
               "personnel": read_table(spark, sf001, "staff_mirror")}
    out = str(tmp_path / "stream")
    stream_sync.apply_batch(spark, pages, 0, out, mirrors, RUN)
    first = sorted(tuple(r) for r in stream_sync.summary(spark, out).collect())
    ledger = sorted(stream_sync._latest_ledger(spark, out, 1).collect())
    stream_sync.apply_batch(spark, pages, 0, out, mirrors, RUN)   # the same batch again, as after a failure
    assert sorted(tuple(r) for r in stream_sync.summary(spark, out).collect()) == first
    assert sorted(stream_sync._latest_ledger(spark, out, 1).collect()) == ledger
    latest = max(ledger, key=lambda day: day["snapshot_day"])
    staff = spark.read.parquet(f"{latest['folder']}/staff_mirror")
    assert staff.count() == staff.select("pred_id", "sotr_id").distinct().count()
