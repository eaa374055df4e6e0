"""Briefing assignment: from crews and landed work orders to registries,
sessions, enrolments and stored briefings.

Each lookup (worker by person id, plan by number, session by plan and day,
LMS id by payroll number) is an equi-join against a table pre-aggregated to
one row per lookup key, so a join can never multiply orders.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.text import nonblank
from crewbrief.functions.wire import TITLE_DATE
from crewbrief.operators.dedupe import first_by_arrival, last_by_arrival
from crewbrief.operators.keys import allocate_dense_ids, current_max
from crewbrief.sources.orders import accepted_orders
from crewbrief.sources.settings import group_routes, in_force, xml_extract
from crewbrief.specs import (LINE_GROUP, LINE_KIND_RANGE, LMS_NOT_STARTED, NEXT_DAY_FROM_HOUR,
                             WORK_ASSIGNED, WORK_NO_BRIEFING)

# Session titles: work date, then this text, then the plan name.
SESSION_TITLE_TEXT = ". Инструктаж. "
SESSION_TITLE_MAX = 255


def work_dates(run_ts: datetime) -> list[date]:
    """Dates to request orders for: today, and tomorrow from 20:00 on."""
    today = run_ts.date()
    return [today, today + timedelta(days=1)] if run_ts.hour >= NEXT_DAY_FROM_HOUR else [today]


def active_crews(crews: DataFrame, enterprises: DataFrame, railways: DataFrame) -> DataFrame:
    """Live crews of line enterprises (kind 900-999, group 70) on the given railways.

    ``railways`` has a ``dor_kod`` column. The enterprise's own deletion is not
    checked. One row per crew with the smallest matching railway code.
    """
    lines = (enterprises.filter(F.col("vd_id").between(*LINE_KIND_RANGE) & (F.col("gr_id") == LINE_GROUP))
             .join(railways.select("dor_kod").distinct(), "dor_kod", "left_semi")
             .groupBy("pred_id").agg(F.min("dor_kod").alias("dor_kod")))
    live = crews.filter(F.col("deleted").isNull()).select("pred_id", "podr_id").distinct()
    return live.join(lines, "pred_id").select("pred_id", "podr_id", "dor_kod")


def request_dates(crews: DataFrame, run_ts: datetime) -> DataFrame:
    """Each crew once per work date to request (today, plus tomorrow from 20:00)."""
    dates = F.array(*[F.lit(d) for d in work_dates(run_ts)])
    return crews.select("*", F.explode(dates).alias("req_date"))


def landed_orders(decoded: DataFrame) -> DataFrame:
    """Work orders of every date that name a worker and a plan, the first copy of each by arrival."""
    named = accepted_orders(decoded).filter(
        F.col("jpinstructionsid").isNotNull() & nonblank(F.col("personid")) & nonblank(F.col("jpnum")))
    return first_by_arrival(named, ["jpinstructionsid"])


def current_orders(decoded: DataFrame, run_ts: datetime) -> DataFrame:
    """Work orders for today and tomorrow, the first copy of each order by arrival."""
    dates = [F.lit(d) for d in work_dates(run_ts)]
    orders = accepted_orders(decoded).filter(
        F.col("req_date").isin(*dates) & F.col("jpinstructionsid").isNotNull())
    return first_by_arrival(orders, ["jpinstructionsid"])


def worker_lookup(registry: DataFrame) -> DataFrame:
    """One worker per person id: the smallest personal id."""
    return registry.groupBy("person_id").agg(F.min("personal_id").alias("personal_id"))


def plan_lookup(plans: DataFrame) -> DataFrame:
    """One plan per plan number (the smallest jp_id) with its content and name."""
    return (plans.groupBy("jpnum").agg(F.min_by(F.struct("jp_id", "sdo_content_id", "name"), "jp_id").alias("p"))
            .select("jpnum", "p.jp_id", "p.sdo_content_id", F.col("p.name").alias("plan_name")))


def session_lookup(sessions: DataFrame) -> DataFrame:
    """Stored sessions with a usable LMS id, one per (jp_id, date)."""
    return (sessions.filter(F.col("sdo_measure_id") != 0)
            .groupBy("jp_id", F.col("date").alias("req_date"))
            .agg(F.min("sdo_measure_id").alias("sdo_measure_id")))


def attach_lookups(orders: DataFrame, registry: DataFrame, plans: DataFrame) -> DataFrame:
    """Orders with their worker and plan (NULL when unknown)."""
    workers = worker_lookup(registry).withColumnRenamed("person_id", "personid")
    return (orders.join(workers, "personid", "left")
            .join(plan_lookup(plans), "jpnum", "left"))


def resolve_orders(orders: DataFrame, registry: DataFrame, plans: DataFrame,
                   sessions: DataFrame) -> DataFrame:
    """Orders with a known worker and plan, with content and session ids."""
    known = attach_lookups(orders, registry, plans).filter(
        F.col("personal_id").isNotNull() & F.col("jp_id").isNotNull())
    with_session = known.join(session_lookup(sessions), ["jp_id", "req_date"], "left")
    return with_session.select(F.col("jpinstructionsid").alias("jp_instructions_id"), "req_date",
                               "personal_id", "jp_id", "sdo_content_id", "sdo_measure_id", "plan_name")


def orphan_orders(orders: DataFrame, registry: DataFrame, plans: DataFrame) -> DataFrame:
    """Orders that cannot be assigned, with the reason ('no worker' first)."""
    looked_up = attach_lookups(orders, registry, plans)
    reason = (F.when(F.col("personal_id").isNull(), F.lit("no worker"))
              .when(F.col("jp_id").isNull(), F.lit("no plan")))
    return looked_up.filter(reason.isNotNull()).select(
        F.col("jpinstructionsid").alias("jp_instructions_id"), "req_date", "personid", "jpnum",
        reason.alias("reason"))


def session_plan(resolved: DataFrame, run_ts: datetime) -> DataFrame:
    """LMS sessions still needed: one per (jp_id, req_date) with content and no session."""
    needed = resolved.filter(F.col("sdo_content_id").isNotNull() & F.col("sdo_measure_id").isNull())
    per_pair = needed.groupBy("jp_id", "req_date").agg(
        F.min("sdo_content_id").alias("content_id"), F.min("plan_name").alias("plan_name"))
    title = F.concat(F.date_format("req_date", TITLE_DATE), F.lit(SESSION_TITLE_TEXT),
                     F.coalesce(F.col("plan_name"), F.lit("")))
    day_end = F.make_timestamp_ntz(F.year("req_date"), F.month("req_date"), F.dayofmonth("req_date"),
                                   F.lit(23), F.lit(59), F.lit(59))
    return per_pair.select("jp_id", "req_date", "content_id",
                           F.substring(title, 1, SESSION_TITLE_MAX).alias("title"),
                           F.lit(run_ts).cast("timestamp_ntz").alias("start_ts"), day_end.alias("end_ts"))


def register_sessions(sessions: DataFrame, acks: DataFrame) -> DataFrame:
    """New sessions: the first successful session ack of each (jp_id, work date)
    that has no stored session yet."""
    ok = acks.filter((F.col("kind") == "session") & F.col("ok")).select(
        "jp_id", F.col("work_date").alias("date"), "new_id", "received_ts", "seq")
    fresh = ok.join(sessions.select("jp_id", "date"), ["jp_id", "date"], "left_anti")
    first = first_by_arrival(fresh, ["jp_id", "date"], order=("received_ts", "seq"))
    day_end = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"),
                                   F.lit(23), F.lit(59), F.lit(59))
    return first.select("jp_id", "date", F.col("new_id").alias("sdo_measure_id"),
                        F.lit(None).cast("bigint").alias("aos_schedule"), day_end.alias("date_end"))


NO_RECORD, NO_EMAIL, NO_ID = "no record", "no email", "no id"


def lms_person_match(registry: DataFrame, persons: DataFrame) -> DataFrame:
    """Registered workers with their LMS id and email by payroll number, and the
    reason when there is no usable match ('no record', 'no email', 'no id')."""
    latest = last_by_arrival(persons.select("tpperson", "received_ts", "seq", "found", "email", "lms_person_id"),
                             ["tpperson"], order=("received_ts", "seq"))
    workers = registry.filter(nonblank(F.col("tpperson"))).select("personal_id", "tpperson")
    joined = workers.join(latest, "tpperson", "left")
    reason = (F.when(~F.coalesce(F.col("found"), F.lit(False)), F.lit(NO_RECORD))
              .when(F.col("email").isNull(), F.lit(NO_EMAIL))
              .when(F.col("lms_person_id").isNull(), F.lit(NO_ID)))
    return joined.select("personal_id", "tpperson", "lms_person_id", "email", reason.alias("reason"))


def lms_lookup_requests(matches: DataFrame) -> DataFrame:
    """Payroll numbers to look up again: workers without a usable LMS match."""
    misses = matches.filter(F.col("reason").isNotNull())
    return misses.groupBy("tpperson").agg(
        F.count("*").alias("workers"), F.min_by("reason", "personal_id").alias("reason"))


def contact_backfill(staff: DataFrame, registry: DataFrame, matches: DataFrame, run_ts: datetime) -> DataFrame:
    """Payroll number and LMS email for the live personnel rows of matched workers.

    A staff row belongs to a worker by person id, or by enterprise, crew and
    case-insensitive full name. The disjunction is two equi-joins, unioned,
    and the greatest personal id wins per staff row.
    """
    matched = (matches.filter(F.col("reason").isNull()).select("personal_id", "email")
               .join(registry.select("personal_id", "pred_id", "podr_id", "fio", "person_id", "tpperson"),
                     "personal_id"))
    live = staff.filter(F.col("deleted").isNull()).select(
        "pred_id", "sotr_id", "podr_id", "personid",
        F.lower(F.concat(F.col("name"), F.lit(" "), F.col("first_name"), F.lit(" "), F.col("last_name")))
        .alias("full_name"))
    by_id = live.join(matched.select(F.col("person_id").alias("personid"), "personal_id", "tpperson", "email"),
                      "personid").select("pred_id", "sotr_id", "personal_id", "tpperson", "email")
    by_name = live.join(matched.select("pred_id", "podr_id", F.lower("fio").alias("full_name"),
                                       "personal_id", "tpperson", "email"),
                        ["pred_id", "podr_id", "full_name"]).select(
        "pred_id", "sotr_id", "personal_id", "tpperson", "email")
    both = by_id.unionByName(by_name)
    best = both.groupBy("pred_id", "sotr_id").agg(
        F.max_by(F.struct("tpperson", "email"), "personal_id").alias("w"))
    return best.select("pred_id", "sotr_id", "w.tpperson", "w.email",
                       F.lit(run_ts).cast("timestamp_ntz").alias("modified"))


def apply_contact_backfill(staff: DataFrame, backfill: DataFrame) -> DataFrame:
    """Next personnel version with backfilled payroll numbers, emails and stamps."""
    b = backfill.select("pred_id", "sotr_id", F.col("tpperson").alias("_tp"), F.col("email").alias("_em"),
                        F.col("modified").alias("_mod"), F.lit(True).alias("_hit"))
    joined = staff.join(b, ["pred_id", "sotr_id"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        (F.when(hit, F.col("_tp")).otherwise(F.col("tpperson")).alias("tpperson") if c == "tpperson" else
         F.when(hit, F.col("_em")).otherwise(F.col("email")).alias("email") if c == "email" else
         F.when(hit, F.col("_mod")).otherwise(F.col("modified")).alias("modified") if c == "modified" else
         F.col(c))
        for c in staff.columns])


def register_workers(registry: DataFrame, decoded: DataFrame) -> DataFrame:
    """New registry rows for person ids first seen in work orders.

    First-seen values (request crew, display name, payroll number) stay for
    good; new workers are numbered after the largest personal id in order of
    first arrival.
    """
    orders = accepted_orders(decoded).filter(nonblank(F.col("personid")))
    new = orders.join(registry.select(F.col("person_id").alias("personid")), "personid", "left_anti")
    first = first_by_arrival(new.select("personid", "seq", "pos", "pred_id", "podr_id", "displayname", "tpperson"),
                             ["personid"])
    numbered = allocate_dense_ids(first, ["seq", "pos"], current_max(registry, "personal_id"), "personal_id")
    return numbered.select("personal_id", "pred_id", "podr_id", F.col("displayname").alias("fio"),
                           F.col("personid").alias("person_id"), "tpperson")


def new_plan_numbers(plans: DataFrame, decoded: DataFrame) -> DataFrame:
    """Plan numbers first seen in work orders with new dense ids (jpnum, jp_id)."""
    orders = accepted_orders(decoded).filter(nonblank(F.col("jpnum")))
    new = orders.join(plans.select("jpnum"), "jpnum", "left_anti")
    first = first_by_arrival(new.select("jpnum", "seq", "pos"), ["jpnum"])
    numbered = allocate_dense_ids(first, ["seq", "pos"], current_max(plans, "jp_id"), "jp_id")
    return numbered.select("jpnum", "jp_id")


def register_job_plans(plans: DataFrame, decoded: DataFrame) -> DataFrame:
    """New, empty job plans without content for plan numbers first seen in orders."""
    return new_plan_numbers(plans, decoded).select(
        "jp_id", "jpnum", F.lit("").alias("name"), F.lit("").alias("description"),
        F.lit(None).cast("bigint").alias("sdo_content_id"), F.lit(None).cast("int").alias("sdo_content_designer"))


def member_acks(acks: DataFrame) -> DataFrame:
    """The latest successful enrolment ack per (jp_id, work date, LMS person)."""
    ok = acks.filter((F.col("kind") == "member") & F.col("ok")).select(
        "jp_id", "work_date", "lms_person_id", "new_id", "received_ts", "seq")
    latest = last_by_arrival(ok, ["jp_id", "work_date", "lms_person_id"], order=("received_ts", "seq"))
    return latest.select("jp_id", F.col("work_date").alias("req_date"), "lms_person_id",
                         F.col("new_id").alias("sdo_mmember_id"))


def insert_assignments(resolved: DataFrame, briefings: DataFrame, matches: DataFrame,
                       acks: DataFrame) -> DataFrame:
    """New briefings for resolved orders not stored yet, enrolled when the LMS
    acknowledged an enrolment of the worker in the plan's session that day."""
    fresh = resolved.join(briefings.select("jp_instructions_id"), "jp_instructions_id", "left_anti")
    # The worker's LMS id as matched, whatever the reason (a missing email does not hide the id).
    lms_ids = matches.filter(F.col("lms_person_id").isNotNull()).select("personal_id", "lms_person_id")
    with_lms = fresh.join(lms_ids, "personal_id", "left")
    enrolled = with_lms.join(member_acks(acks), ["jp_id", "req_date", "lms_person_id"], "left")
    member = F.when(F.col("sdo_content_id").isNotNull(), F.col("sdo_mmember_id"))
    return enrolled.select("jp_instructions_id", "jp_id", "personal_id", F.col("req_date").alias("date"),
                           F.lit(LMS_NOT_STARTED).alias("sdo_status_id"), member.alias("sdo_mmember_id"))


def late_enrolments(briefings: DataFrame, plans: DataFrame, matches: DataFrame, acks: DataFrame) -> DataFrame:
    """Stored briefings without enrolment id whose acknowledgement has landed since: jp_instructions_id, sdo_mmember_id.

    The first successful acknowledgement of the worker in the plan's session that day counts.
    """
    waiting = briefings.filter(F.coalesce("sdo_mmember_id", F.lit(0)) == 0).select(
        "jp_instructions_id", "jp_id", "personal_id", F.col("date").alias("work_date"))
    content = plans.filter(F.col("sdo_content_id").isNotNull()).select("jp_id").distinct()
    lms_ids = matches.filter(F.col("lms_person_id").isNotNull()).select("personal_id", "lms_person_id")
    landed = acks.filter((F.col("kind") == "member") & F.col("ok")).select(
        "jp_id", "work_date", "lms_person_id", "new_id", "received_ts", "seq")
    keys = ["jp_id", "work_date", "lms_person_id"]
    first = first_by_arrival(landed, keys, order=("received_ts", "seq"))
    return (waiting.join(content, "jp_id", "left_semi").join(lms_ids, "personal_id").join(first, keys)
            .select("jp_instructions_id", F.col("new_id").alias("sdo_mmember_id")))


def with_enrolments(briefings: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Briefings with the late enrolment ids filled in."""
    late = enrolled.groupBy("jp_instructions_id").agg(F.min("sdo_mmember_id").alias("_late"))
    member = F.coalesce(F.nullif("sdo_mmember_id", F.lit(0)), F.col("_late"), F.col("sdo_mmember_id"))
    return briefings.join(late, "jp_instructions_id", "left").withColumn("sdo_mmember_id", member).select(briefings.columns)


def polling_plan(docs: DataFrame, crews: DataFrame, enterprises: DataFrame, staff: DataFrame,
                 run_ts: datetime) -> DataFrame:
    """Crews that each site asks for work orders, by its settings in force and the run time.

    A site polls while its work-order section is on; as long as there is no
    personnel yet, a site that syncs master data waits.
    """
    switches = (xml_extract(docs, ("ekasui/enabled", "assh2/enabled")).groupBy("doc_id", "version")
                .agg(F.max(F.when(F.col("path") == "ekasui/enabled", F.col("value"))).alias("polls"),
                     F.max(F.when(F.col("path") == "assh2/enabled", F.col("value"))).alias("syncs")))
    ready = F.lit(not staff.isEmpty()) | (F.col("syncs") != "true")
    sites = switches.join(in_force(docs), ["doc_id", "version"]).filter((F.col("polls") == "true") & ready)
    routes = group_routes(docs).join(sites.select("doc_id", "version"), ["doc_id", "version"])
    # One row per group and enterprise, so that a crew is asked once by each group.
    asked = (active_crews(crews, enterprises, routes).join(routes.select("doc_id", "version", "group_pos", "dor_kod"), "dor_kod")
             .select("doc_id", "version", "group_pos", "pred_id", "podr_id").distinct())
    return request_dates(asked, run_ts)


def initial_status(briefings: DataFrame) -> DataFrame:
    """First work status: assigned with an enrolment id, otherwise no briefing."""
    enrolled = F.col("sdo_mmember_id").isNotNull() & (F.col("sdo_mmember_id") != 0)
    return briefings.select("jp_instructions_id",
                            F.when(enrolled, F.lit(WORK_ASSIGNED)).otherwise(F.lit(WORK_NO_BRIEFING))
                            .alias("status"))


def enrolment_requests(resolved: DataFrame, briefings: DataFrame, matches: DataFrame) -> DataFrame:
    """Enrolment outbox: new orders whose session exists and whose worker has an LMS id."""
    fresh = resolved.join(briefings.select("jp_instructions_id"), "jp_instructions_id", "left_anti")
    lms_ids = matches.filter(F.col("reason").isNull()).select("personal_id", "lms_person_id")
    ready = fresh.filter(F.col("sdo_measure_id").isNotNull()).join(lms_ids, "personal_id")
    path = F.concat(F.lit("/measures/"), F.col("sdo_measure_id").cast("string"), F.lit("/members/"),
                    F.col("lms_person_id").cast("string"), F.lit("?regtype=1"))
    return ready.select("jp_instructions_id", "sdo_measure_id", "lms_person_id", path.alias("path"))


def poll_summary(replies: DataFrame, decoded: DataFrame, enterprises: DataFrame) -> DataFrame:
    """Per railway and request date: crews asked, replies, orders received, failed replies.

    A reply that leaves out the enterprise or the crew counts as one from a crew of its own.
    """
    railway = enterprises.groupBy("pred_id").agg(F.min("dor_kod").alias("dor_kod"))
    per_reply = decoded.groupBy("seq").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("orders"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("failed"))
    asked = (replies.filter(F.col("kind") == "orders").select("seq", "pred_id", "podr_id", "req_date")
             .join(per_reply, "seq", "left").join(railway, "pred_id", "left"))
    return asked.groupBy("dor_kod", "req_date").agg(
        F.count_distinct(F.struct("pred_id", "podr_id")).alias("crews"),
        F.count("*").alias("replies"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"))


def order_poll_overlap(decoded: DataFrame) -> DataFrame:
    """Per work order: how many replies carried it, when it first came, and
    whether its copies disagree on plan, person or target date."""
    orders = accepted_orders(decoded).filter(F.col("jpinstructionsid").isNotNull())
    content = F.struct("jpnum", "personid", "targstartdate")
    return orders.groupBy("jpinstructionsid").agg(
        F.count("*").alias("replies"),
        F.min("seq").alias("first_seq"),
        F.min_by("received_ts", F.struct("seq", "pos")).alias("first_received"),
        (F.min(content) != F.max(content)).alias("differing"))
