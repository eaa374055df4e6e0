"""Late pages and personnel versions against a plain replay, day by day, in Python."""

from __future__ import annotations

from datetime import datetime, time

import pytest
from pyspark.sql import functions as F

from crewbrief import jobs
from crewbrief.plans import repair
from crewbrief.sources.snapshots import snapshot_decode, snapshot_project
from crewbrief.sources.tables import read_table
from crewbrief.specs import ENTITIES, MIRROR_TABLE, PERSONNEL

STORED = {"enterprises", "crews", "personnel"}


def landed(spark, root, spec):
    """Accepted records of both page tables in the order in which they count, each with its page's landing time."""
    found = []
    for late, table in enumerate(("snapshot_pages", "late_pages")):
        pages = read_table(spark, root, table).dropDuplicates()
        times = {r.seq: r.received_ts for r in pages.select("seq", "received_ts").collect()}
        typed = snapshot_project(snapshot_decode(pages), spec, carry=("snapshot_day",)).filter("reject_reason is null")
        found += [(r.snapshot_day, late, r.seq, r.pos, times[r.seq], r) for r in typed.collect()]
    return sorted(found, key=lambda r: r[:4])


def stored(spark, root, spec):
    rows = read_table(spark, root, MIRROR_TABLE[spec.name]).collect() if spec.name in STORED else []
    return {tuple(r[k] for k in spec.key): (*[r[c] for c in spec.compared], r.deleted is not None) for r in rows}


def state(spec, record):
    return (*[record[c] for c in spec.compared], spec.soft_delete and record.is_delete)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_late_pages_change_what_a_replay_changes(spark, data_dir, tables):
    root, want = f"{data_dir}/{tables}", set()
    for spec in ENTITIES:
        before, after = stored(spark, root, spec), stored(spark, root, spec)
        for day, _, _, _, received, record in landed(spark, root, spec):
            key = tuple(record[k] for k in spec.key)
            after[key] = state(spec, record)
            if received <= datetime.combine(day, time(20, 30)):
                before[key] = state(spec, record)
        want |= {(spec.name, *key, *[None] * (2 - len(key)), "update" if key in before else "insert", row[-1])
                 for key, row in after.items() if before.get(key) != row}
    got = [tuple(r) for r in jobs.late_page_repair(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_versions_match_a_replay(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    want = {key: [(None, row)] for key, row in stored(spark, root, PERSONNEL).items()}
    days = {}
    for day, _, _, _, _, record in landed(spark, root, PERSONNEL):
        days.setdefault(day, {})[tuple(record[k] for k in PERSONNEL.key)] = state(PERSONNEL, record)
    for day, rows in sorted(days.items()):
        for key, row in rows.items():
            versions = want.setdefault(key, [])
            if not versions or versions[-1][1] != row:
                versions.append((day, row))
    flat = {(*key, i + 1, start, versions[i + 1][0] if i + 1 < len(versions) else None, *row)
            for key, versions in want.items() for i, (start, row) in enumerate(versions)}
    got = [tuple(r) for r in jobs.staff_history(spark, root).collect()]
    assert len(got) == len(flat) and set(got) == flat and any(r[2] > 1 for r in got)


def test_repair_keeps_logins_and_repeats_without_change(spark, sf001, tmp_path):
    run_ts, out = jobs.RUN_TS, str(tmp_path)
    records = repair.landed_records(read_table(spark, sf001, "snapshot_pages"), read_table(spark, sf001, "late_pages"),
                                    run_ts.time(), out)
    merged = repair.merge_on_time(spark, records, {"personnel": read_table(spark, sf001, "staff_mirror")}, run_ts, f"{out}/merged")
    changes = repair.repair_mirrors(records, merged, run_ts, f"{out}/repaired")
    repaired = {name: spark.read.schema(mirror.schema).parquet(f"{out}/repaired/{MIRROR_TABLE[name]}")
                if changes.filter(F.col("entity") == name).count() else mirror for name, mirror in merged.items()}
    held = {(r.pred_id, r.sotr_id): r.login for r in merged["personnel"].collect()}
    now = {(r.pred_id, r.sotr_id): r.login for r in repaired["personnel"].collect()}
    assert len(now) > len(held) and all(now[key] == login for key, login in held.items())
    new = [now[key] for key in now.keys() - held.keys()]
    assert len(set(new)) == len(new) and None not in new and not set(new) & set(held.values())
    assert repair.repair_mirrors(records, repaired, run_ts, f"{out}/again").isEmpty()
