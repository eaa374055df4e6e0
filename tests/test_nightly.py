"""Evening runs one after another, and briefings rolled up the enterprise hierarchy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from crewbrief import jobs
from crewbrief.operators.reports import hierarchy_compliance
from crewbrief.plans.nightly import DECODERS, STAGES, CurrentTables, run_once
from crewbrief.sources.tables import INPUT_TABLES, SCHEMAS, read_table, table_path


def test_a_repeated_run_changes_nothing(spark, sf001):
    rows = jobs.nightly_runs(spark, sf001, nights=(jobs.RUN_TS, jobs.RUN_TS)).collect()
    assert len(rows) == 22
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["row_count"], r["added"], r["changed"]))
    stored = read_table(spark, sf001, "briefings").count()
    for table, runs in by_table.items():
        first, again = sorted(runs, key=lambda r: r[1] + r[2], reverse=True)
        assert again == (first[0], 0, 0), table
    [count, added, _] = max(by_table["briefings"], key=lambda r: r[1])
    assert added > 0 and count == stored + added


def tables_and_replies(spark, root, store):
    landed = {name: read_table(spark, root, name) for name in ("snapshot_pages", "order_replies", "lms_replies")}
    stored = {name: table_path(root, name) for name in INPUT_TABLES if name not in landed}
    return CurrentTables(spark, store, stored), landed


def test_a_second_night_decodes_only_new_replies_and_writes_only_changed_days(spark, sf001, tmp_path):
    current, landed = tables_and_replies(spark, sf001, str(tmp_path))
    first = jobs.RUN_TS - timedelta(days=1)
    run_once(current, landed, first, f"{tmp_path}/run=1", frozenset({"catch_up_assignments"}))
    current.publish()
    again = CurrentTables(spark, str(tmp_path), {})
    days = {name: set(again.paths[name]) for name in ("briefings", "status_history")}
    run_once(again, landed, jobs.RUN_TS, f"{tmp_path}/run=2")
    new = F.col("received_ts") > F.lit(first).cast("timestamp_ntz")
    for name, (replies, decode) in DECODERS.items():
        late = landed[replies].filter(new & (F.col("received_ts") <= F.lit(jobs.RUN_TS).cast("timestamp_ntz")))
        assert spark.read.parquet(f"{tmp_path}/run=2/landed/{name}").count() == decode(late).count(), name
    # Orders of the first night had waited, as assignment was off.
    assert again.paths["waiting_orders"] == [] == again.paths["waiting_receipts"]
    for name, before in days.items():
        kept = before & set(again.paths[name])
        assert kept and len(again.paths[name]) == len({p.rsplit("/", 1)[1] for p in again.paths[name]})
    # The same tables come out when one night does all the work.
    once, landed = tables_and_replies(spark, sf001, str(tmp_path / "once"))
    run_once(once, landed, first, f"{tmp_path}/once/run=1", frozenset(STAGES) - {"master_sync"})
    once.landed_until, once.paths = None, {k: v for k, v in once.paths.items() if k not in DECODERS}
    run_once(once, landed, jobs.RUN_TS, f"{tmp_path}/once/run=2")
    columns = ["jp_instructions_id", "date", "sdo_mmember_id"]
    assert sorted(once.read("briefings").select(columns).collect(), key=str) == sorted(again.read("briefings").select(columns).collect(), key=str)


def test_stages_switched_off_change_nothing_and_send_nothing(spark, sf001, tmp_path):
    current, landed = tables_and_replies(spark, sf001, str(tmp_path))
    rows = run_once(current, landed, jobs.RUN_TS, f"{tmp_path}/run=1", frozenset(STAGES), send=False).collect()
    assert len(rows) == 11 and all(r.added == r.changed == 0 for r in rows)
    run_once(current, landed, jobs.RUN_TS, f"{tmp_path}/run=2", frozenset(STAGES) - {"grade_briefings"}, send=False)
    assert spark.read.parquet(f"{tmp_path}/run=2/grading/status_outbox").count() == 0


def test_scopes_with_cycles_and_shared_branches(spark):
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 2), (5, 5)], "pred_v_id long, pred_n_id long")
    registry = spark.createDataFrame([(10, 4), (11, 1)], "personal_id long, pred_id long")
    rows = [{"jp_instructions_id": i, "personal_id": p, "date": date(2024, 1, 30), "sdo_status_id": s, "sdo_evaluation": e}
            for i, (p, s, e) in enumerate([(10, 1, 90), (10, 0, 10), (11, 1, None), (12, 1, 90)])]
    briefings = spark.createDataFrame(rows, SCHEMAS["briefings"])
    got = {tuple(r) for r in hierarchy_compliance(links, briefings, registry).collect()}
    assert got == {(1, 4, 3, 1, 1 / 3), (2, 2, 2, 1, 0.5), (3, 3, 2, 1, 0.5), (4, 2, 2, 1, 0.5), (5, 1, 0, 0, None)}
