"""Streams against batch runs: late pages, restarts and overlapping polls."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from crewbrief.plans import master_sync as sync_plan
from crewbrief.sources.tables import SCHEMAS, read_table
from crewbrief.streaming import assignments as stream_assign
from crewbrief.streaming import master_sync as stream_sync
from crewbrief.streaming.sources import landed_stream
from crewbrief.specs import MIRROR_TABLE

RUN = datetime(2024, 1, 30, 20, 30)


def _land(df, folder, name, part):
    """Write one landed increment as a single file named like the table."""
    tmp = f"{folder}/_tmp_{name}_{part}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    import glob
    import shutil
    [path] = glob.glob(f"{tmp}/part-*.parquet")
    shutil.copy(path, f"{folder}/{name}-{part:04d}.parquet")


def _mirrors(spark, root):
    return {"enterprises": read_table(spark, root, "enterprise_mirror"),
            "crews": read_table(spark, root, "crew_mirror"),
            "personnel": read_table(spark, root, "staff_mirror")}


def test_stream_master_sync_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "snapshot_pages")
    landing = str(tmp_path / "landing")
    day1, day2 = date(2024, 1, 29), date(2024, 1, 30)
    late_seq = pages.filter(F.col("snapshot_day") == day1).agg(F.max("seq")).first()[0]
    _land(pages.filter((F.col("snapshot_day") == day1) & (F.col("seq") != late_seq)), landing, "snapshot_pages", 1)
    _land(pages.filter(F.col("snapshot_day") == day2), landing, "snapshot_pages", 2)
    _land(pages.filter(F.col("seq") == late_seq), landing, "snapshot_pages", 3)   # lands after day 2
    out = str(tmp_path / "stream")
    for _ in range(2):   # the second run restarts from the checkpoint and finds nothing new
        query = stream_sync.run(spark, landed_stream(spark, landing, "snapshot_pages", files_per_batch=1),
                                _mirrors(spark, sf001), out, RUN)
        query.awaitTermination()
        got = sorted(tuple(r) for r in stream_sync.summary(spark, out).collect())

        first = sync_plan.master_sync(spark, pages, _mirrors(spark, sf001), day1, RUN)
        second = sync_plan.master_sync(spark, pages, first.mirrors, day2, RUN)
        want = sorted([(day1, *tuple(r)) for r in first.summary.collect()]
                      + [(day2, *tuple(r)) for r in second.summary.collect()])
        assert got == want
    ledger = stream_sync._latest_ledger(spark, out, 1 << 62)
    last_folder = dict(ledger.select("snapshot_day", "folder").collect())[day2]
    for entity, table in MIRROR_TABLE.items():
        stored = spark.read.schema(SCHEMAS[table]).parquet(f"{last_folder}/{table}")
        assert sorted(stored.collect()) == sorted(second.mirrors[entity].collect()), entity


def test_failed_entity_catches_up_with_the_next_day(spark, sf001, tmp_path, monkeypatch):
    pages, out = read_table(spark, sf001, "snapshot_pages"), str(tmp_path / "stream")
    day1, day2 = date(2024, 1, 29), date(2024, 1, 30)
    apply_entity = sync_plan.apply_entity

    def failing(target, records, spec, run_ts):
        if spec.name == "crews":
            raise OSError("crews are out of reach")
        return apply_entity(target, records, spec, run_ts)

    monkeypatch.setattr(sync_plan, "apply_entity", failing)
    stream_sync.apply_batch(spark, pages.filter(F.col("snapshot_day") == day1), 0, out, _mirrors(spark, sf001), RUN)
    folder = stream_sync._latest_ledger(spark, out, 1).first()["folder"]
    assert spark.read.parquet(f"{folder}/crew_mirror").count() == read_table(spark, sf001, "crew_mirror").count()
    assert spark.read.parquet(f"{folder}/audit_log").filter("message like '%crews%out of reach%'").count() == 1

    monkeypatch.setattr(sync_plan, "apply_entity", apply_entity)
    stream_sync.apply_batch(spark, pages.filter(F.col("snapshot_day") == day2), 1, out, _mirrors(spark, sf001), RUN)
    got = {(r["snapshot_day"], r["failed"]) for r in stream_sync.summary(spark, out).filter("entity = 'crews'").collect()}
    assert got == {(day1, False), (day2, False)}


def test_stream_assignments_once_across_overlapping_polls(spark, sf001, tmp_path):
    replies = read_table(spark, sf001, "order_replies")
    landing = str(tmp_path / "landing")
    cut = replies.approxQuantile("seq", [0.6], 0.0)[0]
    _land(replies.filter(F.col("seq") <= cut), landing, "order_replies", 1)
    # The second increment repeats every reply of the last hour before the cut: overlapping polls.
    _land(replies.filter(F.col("seq") > cut - 200), landing, "order_replies", 2)
    initial = {name: read_table(spark, sf001, name) for name in
               ["snapshot_pages", "enterprise_mirror", "crew_mirror", "staff_mirror", "job_plans", "worker_registry",
                "briefings", "status_history", "briefing_sessions", "lms_replies", "settings_docs"]}
    out = str(tmp_path / "stream")
    # Compacting after every batch makes the second batch read the compacted state.
    query = stream_assign.run(spark, landed_stream(spark, landing, "order_replies", files_per_batch=1),
                              initial, out, RUN, compact_every=1)
    query.awaitTermination()
    streamed = stream_assign.assigned(spark, out)
    assert streamed.count() == streamed.select("jp_instructions_id").distinct().count()
    from crewbrief.plans.assignment import assign_briefings
    batch = assign_briefings(spark, {**initial, "order_replies": replies}, RUN, every_date=True)
    want = sorted(r["jp_instructions_id"] for r in batch.new_briefings.collect())
    assert sorted(r["jp_instructions_id"] for r in streamed.collect()) == want
