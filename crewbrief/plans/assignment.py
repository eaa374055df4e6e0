"""Assignment run: active crews' work orders -> registries, sessions,
enrolments, briefings, status history and outboxes.

Identifiers that come back from the LMS (session and enrolment ids) arrive as
landed acknowledgements. An order is stored at once; while its briefing has no
enrolment id, later runs ask for the enrolment again and fill the id in when the
acknowledgement lands.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbrief.operators import assign as a
from crewbrief.sources import lms, orders, settings
from crewbrief.sources.outbox import (enrolment_post_requests, group_add_requests, person_lookup_requests,
                                      session_create_requests, status_message_encode, work_request_encode)
from crewbrief.sources.tables import write_version

# Endpoint and credentials of the LMS request outboxes (placeholders).
LMS_BASE = "https://lms.example/service/v2"
LMS_APP_ID = "APP1"
LMS_SECRET = "S3cr~t key"


def latest_routes(docs: DataFrame) -> DataFrame:
    """Railway codes of the enabled groups in the latest well-formed version of each document."""
    return settings.group_routes(docs).join(settings.in_force(docs), ["doc_id", "version"]).select("dor_kod", "time_zone").distinct()


def measure_group(docs: DataFrame) -> str | None:
    """LMS measure group of the newest well-formed settings version (one small value)."""
    values = settings.xml_extract(docs, paths=("sdo/measure_group",))
    newest = values.orderBy(F.col("doc_id").desc(), F.col("version").desc()).select("value").first()
    return newest[0].strip() or None if newest else None


@dataclass
class AssignmentResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    new_briefings: DataFrame | None = None

    def summary(self, spark: SparkSession) -> DataFrame:
        """Row count per written table (one aggregate per table, unioned)."""
        parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                 for name, df in self.tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def new_history_rows(history: DataFrame, new_briefings: DataFrame, run_ts: datetime) -> DataFrame:
    """First status rows of new briefings, numbered after each briefing's existing rows."""
    last_index = history.groupBy("jp_instructions_id").agg(F.max("index").alias("_last"))
    first = a.initial_status(new_briefings)
    return first.join(last_index, "jp_instructions_id", "left").select(
        "jp_instructions_id", "status", F.lit(run_ts).cast("timestamp_ntz").alias("date_set"),
        F.lit(None).cast("timestamp_ntz").alias("date_sent"),
        (F.coalesce(F.col("_last"), F.lit(-1)) + 1).cast("int").alias("index"),
        F.lit(None).cast("int").alias("lms_status"))


# Append-only tables: a run writes only the rows it adds, under these names.
APPENDED = {"worker_registry": "worker_registry_added", "job_plans": "job_plans_added",
            "briefing_sessions": "briefing_sessions_added", "briefings": "briefings_added",
            "status_history": "status_history_added"}


# Stored briefings whose enrolment id a run filled in: jp_instructions_id, sdo_mmember_id.
ENROLLED = "briefings_enrolled"


def assign_briefings(spark: SparkSession, t: dict[str, DataFrame], run_ts: datetime,
                     out: str | None = None, every_date: bool = False) -> AssignmentResult:
    """One assignment run over the tables in ``t`` (keyed by table name).

    Registries, sessions, briefings and status history only ever gain rows, so
    the run writes just the added rows (``<table>_added``); the next version of
    such a table is the previous one plus these rows. Personnel rows change in
    place (payroll number and email), so the personnel mirror is written whole.
    Stored briefings that get their enrolment id late are listed in ``briefings_enrolled``.
    ``every_date`` takes in landed orders of all work dates, not only those polled
    for at ``run_ts``. The result lists every written table.
    """
    def publish(name: str, df: DataFrame) -> DataFrame:
        return write_version(df, f"{out}/{name}") if out is not None else df

    railways = latest_routes(t["settings_docs"])
    crews = a.active_crews(t["crew_mirror"], t["enterprise_mirror"], railways)
    requests = a.request_dates(crews, run_ts)
    result = AssignmentResult()
    result.tables["work_request_outbox"] = publish("work_request_outbox", work_request_encode(requests))

    asked_for = ["pred_id", "podr_id"] if every_date else ["pred_id", "podr_id", "req_date"]
    asked = t["order_replies"].join(requests.select(asked_for), asked_for, "left_semi")
    decoded = publish("_orders", orders.work_orders_decode(asked))
    new_workers = publish(APPENDED["worker_registry"], a.register_workers(t["worker_registry"], decoded))
    registry = t["worker_registry"].unionByName(new_workers)
    new_plans = publish(APPENDED["job_plans"], a.register_job_plans(t["job_plans"], decoded))
    plans = t["job_plans"].unionByName(new_plans)

    acks = lms.lms_ack_decode(t["lms_replies"])
    new_sessions = publish(APPENDED["briefing_sessions"], a.register_sessions(t["briefing_sessions"], acks)
                           .select(*t["briefing_sessions"].columns))
    sessions = t["briefing_sessions"].unionByName(new_sessions)
    group = measure_group(t["settings_docs"])
    if group:
        result.tables["group_outbox"] = publish(
            "group_outbox", group_add_requests(new_sessions, group, LMS_BASE, LMS_APP_ID, LMS_SECRET))

    current = a.landed_orders(decoded) if every_date else a.current_orders(decoded, run_ts)
    resolved = publish("_resolved", a.resolve_orders(current, registry, plans, sessions))
    result.tables["orphan_orders"] = publish("orphan_orders", a.orphan_orders(current, registry, plans))
    planned = a.session_plan(resolved.filter(F.col("req_date") >= F.lit(run_ts.date())), run_ts)
    result.tables["session_outbox"] = publish(
        "session_outbox", session_create_requests(planned, LMS_BASE, LMS_APP_ID, LMS_SECRET))

    matches = publish("_matches", a.lms_person_match(registry, lms.lms_person_decode(t["lms_replies"])))
    lookups = a.lms_lookup_requests(matches)
    result.tables["person_lookup_outbox"] = publish(
        "person_lookup_outbox", person_lookup_requests(lookups, LMS_BASE, LMS_APP_ID, LMS_SECRET))
    backfill = a.contact_backfill(t["staff_mirror"], registry, matches, run_ts)
    result.tables["staff_mirror"] = publish("staff_mirror", a.apply_contact_backfill(t["staff_mirror"], backfill))
    late = publish(ENROLLED, a.late_enrolments(t["briefings"], plans, matches, acks))
    result.tables[ENROLLED] = late
    enrolled = a.with_enrolments(t["briefings"], late).filter("sdo_mmember_id <> 0")
    result.tables["enrolment_outbox"] = publish(
        "enrolment_outbox", enrolment_post_requests(a.enrolment_requests(resolved, enrolled, matches),
                                                    LMS_BASE, LMS_APP_ID, LMS_SECRET))

    inserted = a.insert_assignments(resolved, t["briefings"], matches, acks)
    new_briefings = publish(APPENDED["briefings"], inserted.select(
        "jp_instructions_id", "jp_id", "personal_id", "sdo_mmember_id", "date", "sdo_status_id",
        *[F.lit(None).cast(typ).alias(c) for c, typ in
          [("sdo_evaluation", "int"), ("sdo_points", "int"), ("sdo_duration", "int"),
           ("sdo_time_begin", "timestamp_ntz"), ("sdo_time_begin_server", "timestamp_ntz"),
           ("sdo_time_end", "timestamp_ntz")]]))
    history_rows = publish(APPENDED["status_history"],
                           new_history_rows(t["status_history"], new_briefings, run_ts)
                           .select(*t["status_history"].columns))
    result.tables["status_outbox"] = publish("status_outbox", status_message_encode(history_rows, run_ts))
    result.tables.update({APPENDED["worker_registry"]: new_workers, APPENDED["job_plans"]: new_plans,
                          APPENDED["briefing_sessions"]: new_sessions, APPENDED["briefings"]: new_briefings,
                          APPENDED["status_history"]: history_rows})
    result.new_briefings = new_briefings.select(*[c for c in inserted.columns])
    return result
