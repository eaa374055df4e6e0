"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``. Jobs
that publish results (next table versions, outboxes, log rows) write them to a
fresh folder below ``spark.checkpoint.dir`` and return the written data.

The run clock and snapshot day are arguments with defaults matching the
bundled data: runs happen at 20:30 on 2024-01-30, the last landed snapshot day.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbrief.functions.text import login_base as login_base_expr
from crewbrief.functions.text import transliterate as transliterate_expr
from crewbrief.operators import assign, audits, dedupe, grade, merge, reports
from crewbrief.operators import history as history_ops
from crewbrief.operators.personnel import new_person_logins, upsert_personnel_with_actions
from crewbrief.plans import assignment as assignment_plan
from crewbrief.plans import grading as grading_plan
from crewbrief.plans import master_sync as sync_plan
from crewbrief.plans import nightly
from crewbrief.plans.repair import landed_records, merge_on_time, repair_mirrors, staff_versions
from crewbrief.plans.replay import replay_personnel_days
from crewbrief.plans.sites import site_evening_runs as run_sites
from crewbrief.session import workspace
from crewbrief.streaming import assignments as stream_assign
from crewbrief.streaming import deadlines
from crewbrief.streaming import master_sync as stream_sync
from crewbrief.streaming.sources import landed_stream
from crewbrief.sources import lms, orders, outbox, settings, snapshots
from crewbrief.sources.tables import INPUT_TABLES, read_payloads, read_table, table_path, write_version
from crewbrief.specs import CREWS, ENTERPRISES, ENTITIES, LINKS, PERSONNEL, RAILWAYS

RUN_TS = datetime(2024, 1, 30, 20, 30, 0)
DAY = date(2024, 1, 30)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    # Decoding starts by removing repeated pages, a shuffle that also spreads them.
    return read_table(spark, root, "snapshot_pages")


def _personnel_records(spark: SparkSession, root: str, day: date) -> DataFrame:
    records = sync_plan.day_records(_pages(spark, root), day)
    return snapshots.snapshot_project(records, PERSONNEL)


# ---------------------------------------------------------------- snapshots

def snapshot_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed page, with its fields as text."""
    return snapshots.snapshot_decode(_pages(spark, root))


def snapshot_project(spark: SparkSession, root: str, day: date = DAY) -> DataFrame:
    """One day's personnel records typed into columns; unusable ones carry a reason.

    Rejected records are quarantined to the job's workspace.
    """
    projected = _personnel_records(spark, root, day)
    out = workspace(spark, "snapshot_project")
    written = write_version(projected, f"{out}/records")
    write_version(written.filter(F.col("reject_reason").isNotNull()), f"{out}/quarantine")
    return written


def dedupe_by_arrival(spark: SparkSession, root: str, day: date = DAY) -> DataFrame:
    """One accepted personnel record per key: the last to arrive."""
    latest = sync_plan.accepted_last(_personnel_records(spark, root, day), PERSONNEL)
    return latest.select("pred_id", "sotr_id", "seq", "pos", "podr_id", "dol_id", "name", "first_name",
                         "last_name", "personid", "is_delete")


def soft_delete_mark(spark: SparkSession, root: str, day: date = DAY,
                     run_ts: datetime = RUN_TS) -> DataFrame:
    """Deletion stamp of each deduplicated personnel record."""
    latest = dedupe_by_arrival(spark, root, day)
    return merge.soft_delete_mark(latest, run_ts).select("pred_id", "sotr_id", "deleted")


def snapshot_diff(spark: SparkSession, root: str, day: date = DAY) -> DataFrame:
    """Insert, update or unchanged for each key of the day's personnel snapshot."""
    latest = dedupe_by_arrival(spark, root, day)
    return merge.snapshot_diff(read_table(spark, root, "staff_mirror"), latest, PERSONNEL)


def transliterate(spark: SparkSession, root: str) -> DataFrame:
    """Latin spelling of every stored surname."""
    staff = read_table(spark, root, "staff_mirror")
    return staff.select("pred_id", "sotr_id", "name", transliterate_expr(F.col("name")).alias("name_latin"))


def login_base(spark: SparkSession, root: str) -> DataFrame:
    """Login stem of every stored person."""
    staff = read_table(spark, root, "staff_mirror")
    return staff.select("pred_id", "sotr_id",
                        login_base_expr(F.col("name"), F.col("first_name"), F.col("last_name")).alias("base"))


def allocate_logins(spark: SparkSession, root: str, day: date = DAY) -> DataFrame:
    """Logins of the people the day's snapshot inserts."""
    staff = read_table(spark, root, "staff_mirror")
    return new_person_logins(staff, dedupe_by_arrival(spark, root, day))


def upsert_personnel(spark: SparkSession, root: str, day: date = DAY,
                     run_ts: datetime = RUN_TS) -> DataFrame:
    """Next personnel mirror version, written to the job's workspace."""
    staff = read_table(spark, root, "staff_mirror")
    merged = upsert_personnel_with_actions(staff, dedupe_by_arrival(spark, root, day), run_ts)
    return write_version(merged.drop("action"), f"{workspace(spark, 'upsert_personnel')}/staff_mirror")


def _upsert_entity(spark: SparkSession, root: str, spec, table: str, day: date,
                   run_ts: datetime) -> DataFrame:
    records = sync_plan.day_records(_pages(spark, root), day)
    merged = sync_plan.apply_entity(read_table(spark, root, table), records, spec, run_ts)
    return write_version(merged.drop("action"), f"{workspace(spark, 'upsert_' + spec.name)}/{table}")


def upsert_soft_delete(spark: SparkSession, root: str, day: date = DAY,
                       run_ts: datetime = RUN_TS) -> DataFrame:
    """Next enterprise mirror version with soft deletes and audit stamps."""
    return _upsert_entity(spark, root, ENTERPRISES, "enterprise_mirror", day, run_ts)


def upsert_crews(spark: SparkSession, root: str, day: date = DAY,
                 run_ts: datetime = RUN_TS) -> DataFrame:
    """Next crew mirror version on the composite key (enterprise, crew)."""
    return _upsert_entity(spark, root, CREWS, "crew_mirror", day, run_ts)


def upsert_plain(spark: SparkSession, root: str) -> DataFrame:
    """Railway table after applying every snapshot day in order to an empty table.

    Each day overwrites by key, so the result holds, per railway code, the
    record that comes last by (snapshot day, seq, pos): one aggregation.
    """
    records = snapshots.snapshot_decode(_pages(spark, root).filter(F.col("form_id") == RAILWAYS.form_id))
    projected = snapshots.snapshot_project(records, RAILWAYS, carry=("snapshot_day",))
    typed = projected.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    last = dedupe.last_by_arrival(typed, ["dor_kod"], order=("snapshot_day", "seq", "pos"))
    return last.select("dor_kod", "name", "sname")


def merge_links(spark: SparkSession, root: str) -> DataFrame:
    """Every (upper, lower) enterprise pair seen in any link snapshot."""
    records = snapshots.snapshot_decode(_pages(spark, root).filter(F.col("form_id") == LINKS.form_id))
    typed = snapshots.snapshot_project(records, LINKS).filter(F.col("reject_reason").isNull())
    return typed.select("pred_v_id", "pred_n_id").distinct()


def _mirrors(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "enterprises": read_table(spark, root, "enterprise_mirror"),
        "crews": read_table(spark, root, "crew_mirror"),
        "personnel": read_table(spark, root, "staff_mirror"),
    }


def master_sync(spark: SparkSession, root: str, day: date = DAY, run_ts: datetime = RUN_TS) -> DataFrame:
    """Apply the day's snapshots of all six entities; one summary row per entity."""
    result = sync_plan.master_sync(spark, _pages(spark, root), _mirrors(spark, root), day, run_ts,
                                   out=workspace(spark, "master_sync"))
    return result.summary


def audit_log(spark: SparkSession, root: str, day: date = DAY, run_ts: datetime = RUN_TS) -> DataFrame:
    """Audit rows of a master sync run: each rejected record and each entity summary."""
    result = sync_plan.master_sync(spark, _pages(spark, root), _mirrors(spark, root), day, run_ts,
                                   out=workspace(spark, "audit_log"))
    return result.audit


def snapshot_page_health(spark: SparkSession, root: str) -> DataFrame:
    """Per form and day: pages, empty and late pages, records and rejects."""
    return snapshots.page_health(_pages(spark, root), list(sync_plan.ENTITIES))


def replay_snapshot_days(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Personnel mirror after applying every landed personnel day in order."""
    return replay_personnel_days(spark, _pages(spark, root), read_table(spark, root, "staff_mirror"),
                                 run_ts, out=workspace(spark, "replay_snapshot_days"))


def _landed_records(spark: SparkSession, root: str, forms: tuple[int, ...], merged_at: time, out: str) -> DataFrame:
    on_forms = F.col("form_id").isin(*forms)
    return landed_records(_pages(spark, root).filter(on_forms),
                          read_table(spark, root, "late_pages").filter(on_forms), merged_at, out)


def late_page_repair(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Mirror rows that change when pages that landed after their day's run are taken in.

    The mirrors are first brought to where the evening runs left them, each at the time of
    day of ``run_ts``. Repaired versions of the changed tables and unusable records are
    written to the job's workspace.
    """
    out = workspace(spark, "late_page_repair")
    records = _landed_records(spark, root, tuple(spec.form_id for spec in ENTITIES), run_ts.time(), out)
    merged = merge_on_time(spark, records, _mirrors(spark, root), run_ts, f"{out}/merged")
    return repair_mirrors(records, merged, run_ts, f"{out}/repaired")


def staff_history(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Every version of each personnel row with the days it held, over all landed pages."""
    records = _landed_records(spark, root, (PERSONNEL.form_id,), run_ts.time(), workspace(spark, "staff_history"))
    return staff_versions(read_table(spark, root, "staff_mirror"), records)


def login_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logins held by several personnel rows, exactly or differing only in case."""
    return reports.login_clashes(read_table(spark, root, "staff_mirror"))


def org_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Enterprises inside the reporting scope."""
    return reports.org_scope(read_table(spark, root, "enterprise_mirror")).select(
        "pred_id", "dor_kod", "vd_id", "gr_id", "name")


def scoped_children(spark: SparkSession, root: str) -> DataFrame:
    """Personnel rows of enterprises inside the reporting scope."""
    staff = read_table(spark, root, "staff_mirror")
    scoped = reports.org_scope(read_table(spark, root, "enterprise_mirror"))
    return staff.join(scoped.select("pred_id"), "pred_id", "left_semi").select(
        "pred_id", "sotr_id", "podr_id", "login")


def _publish(spark: SparkSession, job: str, table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``table`` of a fresh run of ``job`` and return it re-read."""
    return write_version(df, f"{workspace(spark, job)}/{table}")


# ------------------------------------------------------------ payload decoders

def _orders_decoded(spark: SparkSession, root: str) -> DataFrame:
    return orders.work_orders_decode(read_payloads(spark, root, "order_replies"))


def work_orders_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed work order; faulted and malformed replies are quarantined."""
    decoded = _orders_decoded(spark, root)
    out = workspace(spark, "work_orders_decode")
    written = write_version(decoded, f"{out}/orders")
    write_version(written.filter(F.col("reject_reason").isNotNull()), f"{out}/quarantine")
    return written


def lms_person_decode(spark: SparkSession, root: str) -> DataFrame:
    """LMS person lookups: email and LMS person id per payroll number reply."""
    return lms.lms_person_decode(read_payloads(spark, root, "lms_replies"))


def lms_result_decode(spark: SparkSession, root: str) -> DataFrame:
    """LMS result replies: status, scores, duration and times per enrolment."""
    return lms.lms_result_decode(read_payloads(spark, root, "lms_replies"))


def lms_ack_decode(spark: SparkSession, root: str) -> DataFrame:
    """New LMS session and enrolment ids from acknowledgements."""
    return lms.lms_ack_decode(read_payloads(spark, root, "lms_replies"))


def xml_extract(spark: SparkSession, root: str) -> DataFrame:
    """Settings values by path from every settings version; malformed documents
    are listed as rejects in the job's workspace."""
    docs = read_table(spark, root, "settings_docs")
    write_version(settings.malformed_documents(docs), f"{workspace(spark, 'xml_extract')}/rejects")
    return settings.xml_extract(docs)


def group_routes(spark: SparkSession, root: str) -> DataFrame:
    """Railway codes and time zone of every enabled work-order group, per settings version."""
    return settings.group_routes(read_table(spark, root, "settings_docs"))


def section_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which settings sections changed since the previous version, and enabled flips."""
    return settings.section_changes(read_table(spark, root, "settings_docs"))


# --------------------------------------------------------------------- grading

def _grading_inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "briefings"), read_table(spark, root, "job_plans"),
            lms.lms_result_decode(read_payloads(spark, root, "lms_replies")))


def pending_briefings(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled briefings without an evaluation, with their plan's content designer."""
    briefings, plans, _ = _grading_inputs(spark, root)
    return grade.pending_briefings(briefings, plans)


def _attached(spark: SparkSession, root: str, run_ts: datetime) -> DataFrame:
    briefings, plans, results = _grading_inputs(spark, root)
    return grade.attach_results(grade.pending_briefings(briefings, plans), results, run_ts)


def attach_results(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Each open briefing with its current LMS result, if any."""
    return _attached(spark, root, run_ts).select("jp_instructions_id", "found", *grade.RESULT_COLUMNS)


def expiry_flag(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Whether each open briefing's time ran out."""
    return _attached(spark, root, run_ts).select("jp_instructions_id", grade.expired(run_ts).alias("expired"))


def grade_results(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """New status and persist flag of each open briefing."""
    return grade.grade(_attached(spark, root, run_ts), run_ts).select(
        "jp_instructions_id", "old_status", "new_status", "persist")


def status_transitions(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Open briefings whose status changes, with report and store flags."""
    return grading_plan.transitions(*_grading_inputs(spark, root), run_ts).select(
        "jp_instructions_id", "new_status", "report", "store")


def apply_results(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Next briefings version with stored grading outcomes written in."""
    briefings, plans, results = _grading_inputs(spark, root)
    changes = grading_plan.transitions(briefings, plans, results, run_ts)
    return _publish(spark, "apply_results", "briefings", grade.apply_results(briefings, changes))


def append_status_history(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """History rows appended for stored grading changes (the new rows only)."""
    changes = grading_plan.transitions(*_grading_inputs(spark, root), run_ts).filter("store")
    history = read_table(spark, root, "status_history")
    rows = history_ops.append_status_history(history, changes, run_ts)
    out = workspace(spark, "append_status_history")
    written = write_version(rows, f"{out}/status_history_added")
    return written.select("jp_instructions_id", "index", "status", "lms_status", "date_set", "date_sent")


def grade_briefings(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Grade every open briefing, store outcomes and queue status messages."""
    briefings, plans, results = _grading_inputs(spark, root)
    result = grading_plan.grade_briefings(briefings, plans, results, read_table(spark, root, "status_history"),
                                          run_ts, out=workspace(spark, "grade_briefings"))
    return result.transitions


def grading_replay(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The sequence of grading outcomes the ten-minute polls produce for open briefings."""
    return grading_plan.grading_replay(*_grading_inputs(spark, root), run_ts)


def delivery_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered history rows stamped with the arrival of their delivery receipt."""
    receipts = orders.delivery_receipts(read_payloads(spark, root, "order_replies"))
    return history_ops.delivery_stamp(read_table(spark, root, "status_history"), receipts)


def current_briefing_status(spark: SparkSession, root: str) -> DataFrame:
    """Each briefing's current work status from its history."""
    return history_ops.current_status(read_table(spark, root, "status_history"))


def status_message_encode(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Status message outbox for undelivered history rows."""
    rows = history_ops.one_per_index(history_ops.undelivered(read_table(spark, root, "status_history")))
    return _publish(spark, "status_message_encode", "status_outbox", outbox.status_message_encode(rows, run_ts))


def lms_request_sign(spark: SparkSession, root: str, base: str = assignment_plan.LMS_BASE,
                     app_id: str = assignment_plan.LMS_APP_ID,
                     secret: str = assignment_plan.LMS_SECRET) -> DataFrame:
    """Signed result-fetch request outbox for every open briefing."""
    briefings, plans, _ = _grading_inputs(spark, root)
    pending = grade.pending_briefings(briefings, plans)
    return _publish(spark, "lms_request_sign", "lms_outbox",
                    outbox.result_fetch_requests(pending, base, app_id, secret))


# ------------------------------------------------------------------ assignment

def _resolution_inputs(spark: SparkSession, root: str, run_ts: datetime):
    current = assign.current_orders(_orders_decoded(spark, root), run_ts)
    return (current, read_table(spark, root, "worker_registry"), read_table(spark, root, "job_plans"),
            read_table(spark, root, "briefing_sessions"))


def _resolved(spark: SparkSession, root: str, run_ts: datetime) -> DataFrame:
    return assign.resolve_orders(*_resolution_inputs(spark, root, run_ts))


def _matches(spark: SparkSession, root: str) -> DataFrame:
    persons = lms.lms_person_decode(read_payloads(spark, root, "lms_replies"))
    return assign.lms_person_match(read_table(spark, root, "worker_registry"), persons)


def resolve_orders(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Today's and tomorrow's orders with worker, plan, content and session ids."""
    return _resolved(spark, root, run_ts).drop("plan_name")


def orphan_orders(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Today's and tomorrow's orders whose worker or plan is unknown."""
    current, registry, plans, _ = _resolution_inputs(spark, root, run_ts)
    return assign.orphan_orders(current, registry, plans)


def session_plan(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Session request outbox: one LMS session per plan with content and work date."""
    planned = assign.session_plan(_resolved(spark, root, run_ts), run_ts)
    return _publish(spark, "session_plan", "session_outbox", planned)


def lms_session_requests(spark: SparkSession, root: str, run_ts: datetime = RUN_TS, base: str = assignment_plan.LMS_BASE,
                         app_id: str = assignment_plan.LMS_APP_ID,
                         secret: str = assignment_plan.LMS_SECRET) -> DataFrame:
    """Signed requests that create the LMS sessions still missing for resolved orders."""
    planned = assign.session_plan(_resolved(spark, root, run_ts), run_ts)
    return _publish(spark, "lms_session_requests", "session_outbox",
                    outbox.session_create_requests(planned, base, app_id, secret))


def polling_plan(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Crews that each site asks for work orders tonight, by its settings in force."""
    tables = [read_table(spark, root, t) for t in ("settings_docs", "crew_mirror", "enterprise_mirror", "staff_mirror")]
    return _publish(spark, "polling_plan", "request_outbox", assign.polling_plan(*tables, run_ts))


def shift_clearance(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Today's and tomorrow's work orders whose worker has not passed the briefing, with the reason."""
    orders = assign.current_orders(_orders_decoded(spark, root), run_ts)
    graded = grade.grade(_attached(spark, root, run_ts), run_ts)
    return reports.shift_clearance(orders, read_table(spark, root, "briefings"), graded)


def closed_outcome_audit(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Closed briefings whose stored outcome disagrees with the final LMS result."""
    return reports.closed_outcome_audit(*_grading_inputs(spark, root), run_ts)


def catch_up_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Store every landed work order not yet stored, and enrol briefings whose acknowledgement landed late.

    The new workers, plans, briefings and first status rows, and the late enrolment ids, are written to the workspace.
    """
    t = {name: read_table(spark, root, name) for name in ("worker_registry", "job_plans", "briefings", "status_history")}
    replies, out = read_payloads(spark, root, "lms_replies"), workspace(spark, "catch_up_assignments")
    found = nightly.catch_up_assignments(t, write_version(_orders_decoded(spark, root), f"{out}/orders"), lms.lms_ack_decode(replies),
                                         lms.lms_person_decode(replies), RUN_TS, out)
    columns = ["jp_instructions_id", "jp_id", "personal_id", "date"]
    enrolled = t["briefings"].select(columns).join(found.enrolled, "jp_instructions_id")
    return (found.briefings.select(*columns, "sdo_mmember_id", F.lit(True).alias("added"))
            .unionByName(enrolled.select(*columns, "sdo_mmember_id", F.lit(False).alias("added"))))


def _evening_inputs(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Landed tables, and where the stored ones are."""
    landed = {"snapshot_pages": _pages(spark, root)} | {
        name: read_payloads(spark, root, name) for name in ("order_replies", "lms_replies")}
    return landed, {name: table_path(root, name) for name in INPUT_TABLES if name not in landed}


def nightly_runs(spark: SparkSession, root: str, nights: tuple[datetime, ...] = (RUN_TS - timedelta(days=1), RUN_TS)) -> DataFrame:
    """The whole evening cycle on successive days; per run and table, how many rows were added and changed."""
    landed, stored = _evening_inputs(spark, root)
    return nightly.nightly_runs(spark, landed, stored, list(nights), workspace(spark, "nightly_runs"))


def site_evening_runs(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The evening of every site by its own settings; per site and stage, whether it ran and what it changed and sent."""
    landed, stored = _evening_inputs(spark, root)
    out = workspace(spark, "site_evening_runs")
    return run_sites(spark, read_table(spark, root, "site_settings"), nightly.CurrentTables(spark, f"{out}/shared", stored), landed, run_ts, out)


def insert_assignments(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """New briefings for resolved orders not stored yet (appended to the briefings)."""
    briefings = read_table(spark, root, "briefings")
    acks = lms.lms_ack_decode(read_payloads(spark, root, "lms_replies"))
    new = assign.insert_assignments(_resolved(spark, root, run_ts), briefings, _matches(spark, root), acks)
    return _publish(spark, "insert_assignments", "new_briefings", new)


def enrolment_requests(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Enrolment outbox: orders with a session and a worker known to the LMS."""
    requests = assign.enrolment_requests(_resolved(spark, root, run_ts), read_table(spark, root, "briefings"),
                                         _matches(spark, root))
    return _publish(spark, "enrolment_requests", "enrolment_outbox", requests)


def allocate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense new job plan ids for plan numbers first seen in work orders."""
    return assign.new_plan_numbers(read_table(spark, root, "job_plans"), _orders_decoded(spark, root))


def register_job_plans(spark: SparkSession, root: str) -> DataFrame:
    """Job plans created for new plan numbers (appended to the plan table)."""
    new = assign.register_job_plans(read_table(spark, root, "job_plans"), _orders_decoded(spark, root))
    return _publish(spark, "register_job_plans", "new_job_plans", new)


def register_workers(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows created for workers first seen in work orders."""
    new = assign.register_workers(read_table(spark, root, "worker_registry"), _orders_decoded(spark, root))
    return _publish(spark, "register_workers", "new_workers", new)


def register_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions stored for newly acknowledged (plan, work date) pairs."""
    acks = lms.lms_ack_decode(read_payloads(spark, root, "lms_replies"))
    new = assign.register_sessions(read_table(spark, root, "briefing_sessions"), acks)
    return _publish(spark, "register_sessions", "new_sessions", new)


def lms_person_match(spark: SparkSession, root: str) -> DataFrame:
    """Registered workers mapped to LMS ids and emails, or the reason they are not."""
    return _matches(spark, root)


def lms_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Person lookup outbox: payroll numbers still without a usable LMS match."""
    return _publish(spark, "lms_lookup_requests", "person_lookup_outbox",
                    assign.lms_lookup_requests(_matches(spark, root)))


def contact_backfill(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Payroll numbers and LMS emails copied onto matched live personnel rows."""
    staff = read_table(spark, root, "staff_mirror")
    rows = assign.contact_backfill(staff, read_table(spark, root, "worker_registry"), _matches(spark, root), run_ts)
    out = workspace(spark, "contact_backfill")
    written = write_version(rows, f"{out}/backfill")
    write_version(assign.apply_contact_backfill(staff, written), f"{out}/staff_mirror")
    return written


# Railway codes whose crews are polled when no settings document says otherwise.
DEFAULT_RAILWAYS = tuple(range(1, 9))


def active_crews(spark: SparkSession, root: str, railways: tuple[int, ...] = DEFAULT_RAILWAYS) -> DataFrame:
    """Live crews of line enterprises on the given railways."""
    codes = spark.createDataFrame([(int(c),) for c in railways], "dor_kod bigint")
    return assign.active_crews(read_table(spark, root, "crew_mirror"),
                               read_table(spark, root, "enterprise_mirror"), codes)


def work_requests(spark: SparkSession, root: str, run_ts: datetime = RUN_TS,
                  railways: tuple[int, ...] = DEFAULT_RAILWAYS) -> DataFrame:
    """Work-order request outbox: each active crew for today and, from 20:00 on,
    also for tomorrow, in wire form."""
    requests = assign.request_dates(active_crews(spark, root, railways), run_ts)
    encoded = requests.select("pred_id", "podr_id", "req_date",
                              *outbox.work_request_fields(F.col("pred_id"), F.col("podr_id"), F.col("req_date")))
    return _publish(spark, "work_requests", "work_request_outbox", encoded)


def work_request_encode(spark: SparkSession, root: str) -> DataFrame:
    """Wire form of the requests that the landed work-order replies answer."""
    replies = read_payloads(spark, root, "order_replies").filter(F.col("kind") == "orders")
    return outbox.work_request_encode(replies)


def initial_status(spark: SparkSession, root: str) -> DataFrame:
    """First work status of each stored briefing."""
    return assign.initial_status(read_table(spark, root, "briefings"))


def poll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per railway and request date: crews asked, replies, orders and failures."""
    replies = read_payloads(spark, root, "order_replies")
    return assign.poll_summary(replies, orders.work_orders_decode(replies),
                               read_table(spark, root, "enterprise_mirror"))


def order_poll_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How often each work order came back in repeated polls."""
    return assign.order_poll_overlap(_orders_decoded(spark, root))


def assign_briefings(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """One assignment run; returns the row count of every table it wrote."""
    tables = {name: read_table(spark, root, name) for name in INPUT_TABLES}
    result = assignment_plan.assign_briefings(spark, tables, run_ts, out=workspace(spark, "assign_briefings"))
    return result.summary(spark)


# --------------------------------------------------------------------- reports

def table_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Row count and empty flag per input table, and whether assignment may run."""
    return reports.table_readiness({name: read_table(spark, root, name) for name in INPUT_TABLES})


def briefing_outcomes_by_plan_day(spark: SparkSession, root: str) -> DataFrame:
    """Per plan and work date: briefings assigned, enrolled, passed, failed, open."""
    return reports.briefing_outcomes(read_table(spark, root, "briefings"))


def crew_compliance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per enterprise, crew and work date: briefings, passes and pass rate."""
    return reports.crew_compliance(read_table(spark, root, "briefings"), read_table(spark, root, "worker_registry"))


def hierarchy_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Per upper enterprise: briefings and pass rate of everything below it."""
    return reports.hierarchy_compliance(merge_links(spark, root), read_table(spark, root, "briefings"),
                                        read_table(spark, root, "worker_registry"))


def overlapping_briefings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of briefings that one worker is recorded as taking at the same time."""
    return audits.overlapping_briefings(read_table(spark, root, "briefings"))


def enrolment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """LMS enrolments that no briefing holds, several hold, or the wrong one holds."""
    acks = lms.lms_ack_decode(read_payloads(spark, root, "lms_replies"))
    return audits.enrolment_reconciliation(acks, read_table(spark, root, "briefings"), _matches(spark, root))


def absent_from_source(spark: SparkSession, root: str) -> DataFrame:
    """Live enterprises, crews and people that the latest full snapshot no longer names."""
    pages = _pages(spark, root).unionByName(read_table(spark, root, "late_pages"))
    return audits.absent_from_source(pages, {t: read_table(spark, root, t) for t in ("enterprise_mirror", "crew_mirror", "staff_mirror")})


# ------------------------------------------------------------------- streaming

def stream_master_sync(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Stream landed snapshot pages into the mirrors; per day and entity the sync counts.

    Runs the stream over what has landed (available-now trigger) and returns
    the summary of the latest ledger. Restarting with the same folder resumes
    from the checkpoint without applying any day twice.
    """
    out = workspace(spark, "stream_master_sync")
    query = stream_sync.run(spark, landed_stream(spark, root, "snapshot_pages"), _mirrors(spark, root), out, run_ts)
    query.awaitTermination()
    return stream_sync.summary(spark, out)


def stream_assignments(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Stream landed work-order replies through assignment; every briefing inserted, once."""
    out = workspace(spark, "stream_assignments")
    initial = {name: read_table(spark, root, name) for name in INPUT_TABLES}
    # Acknowledgements go on landing while the stream runs.
    initial["lms_replies"] = lambda: read_table(spark, root, "lms_replies")
    query = stream_assign.run(spark, landed_stream(spark, root, "order_replies"), initial, out, run_ts)
    query.awaitTermination()
    return stream_assign.assigned(spark, out)


def stream_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Stream briefings and LMS results; each open briefing closed on its result or deadline."""
    out = workspace(spark, "stream_deadlines")
    plans = read_table(spark, root, "job_plans")
    briefings = landed_stream(spark, root, "briefings")
    pending = grade.pending_briefings(briefings, plans)
    results = lms.lms_result_decode(landed_stream(spark, root, "lms_replies"))
    events = deadlines.open_events(pending).unionByName(deadlines.result_events(results))
    query = deadlines.run(deadlines.closures(events), out)
    query.awaitTermination()
    return spark.read.schema(deadlines.OUTPUT_SCHEMA).parquet(f"{out}/closures")


def undelivered_backlog(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Per day: status rows still waiting for delivery and how long the oldest has waited."""
    return reports.undelivered_backlog(read_table(spark, root, "status_history"), run_ts)


def stale_worker_crews(spark: SparkSession, root: str) -> DataFrame:
    """Registered workers whose first-seen crew differs from their crew in the personnel mirror."""
    return reports.stale_worker_crews(read_table(spark, root, "worker_registry"),
                                      read_table(spark, root, "staff_mirror"))
