"""Reports over the stored tables: scope, login clashes, readiness and outcomes.

All are aggregations, which Spark pre-aggregates in each task before the
shuffle, so a hot key (a large enterprise or the daily briefing plan) costs
one partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.operators.dedupe import last_by_arrival
from crewbrief.session import cut_lineage
from crewbrief.specs import (DESIGNER_AT_LEAST, DESIGNER_EXACT, LMS_FAILED, LMS_NOT_STARTED, LMS_PASSED,
                             PASS_AT_LEAST, PASS_EXACT)

# Reporting scope: business kinds 900 to 999 in groups 7 or 70, or kind 0 in group 10.
SCOPE_KINDS = (900, 999)
SCOPE_GROUPS = (7, 70)
SCOPE_OTHER_KIND, SCOPE_OTHER_GROUP = 0, 10


def org_scope(enterprises: DataFrame) -> DataFrame:
    """Enterprises in the reporting scope (deleted ones included; NULLs fail)."""
    in_scope = (F.col("vd_id").between(*SCOPE_KINDS) & F.col("gr_id").isin(*SCOPE_GROUPS)) | (
        (F.col("vd_id") == SCOPE_OTHER_KIND) & (F.col("gr_id") == SCOPE_OTHER_GROUP))
    return enterprises.filter(F.coalesce(in_scope, F.lit(False)))


def login_clashes(staff: DataFrame) -> DataFrame:
    """Logins held by two or more rows ('exact'), and lower-cased logins spelled
    two or more ways ('case'); ``holders`` counts rows."""
    logins = staff.select("login").filter(F.col("login").isNotNull())
    exact = (logins.groupBy("login").agg(F.count("*").alias("holders"))
             .filter(F.col("holders") >= 2)
             .select(F.lit("exact").alias("kind"), "login", "holders"))
    spelled = logins.groupBy("login").agg(F.count("*").alias("n"))
    case = (spelled.groupBy(F.lower("login").alias("login"))
            .agg(F.count("*").alias("spellings"), F.sum("n").alias("holders"))
            .filter(F.col("spellings") >= 2)
            .select(F.lit("case").alias("kind"), "login", F.col("holders").cast("bigint")))
    return exact.unionByName(case)


def table_readiness(tables: dict[str, DataFrame], gate_table: str = "staff_mirror") -> DataFrame:
    """Row count and empty flag per table, plus the 'assignment_ready' gate row,
    which is empty while ``gate_table`` has no rows."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    parts.append(tables[gate_table].agg(F.count("*").alias("row_count"))
                 .select(F.lit("assignment_ready").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("row_count") == 0)


def _passed() -> F.Column:
    return F.col("sdo_evaluation").isNotNull() & (F.col("sdo_status_id") == 1)


def briefing_outcomes(briefings: DataFrame) -> DataFrame:
    """Per job plan and work date: assigned, enrolled, passed, failed and open briefings."""
    enrolled = F.col("sdo_mmember_id").isNotNull() & (F.col("sdo_mmember_id") != 0)
    evaluated = F.col("sdo_evaluation").isNotNull()
    return briefings.groupBy("jp_id", "date").agg(
        F.count("*").alias("assigned"),
        F.count_if(enrolled).alias("enrolled"),
        F.count_if(evaluated & (F.col("sdo_status_id") == 1)).alias("passed"),
        F.count_if(evaluated & ~F.coalesce(F.col("sdo_status_id") == 1, F.lit(False))).alias("failed"),
        F.count_if(enrolled & ~evaluated).alias("open"),
    )


def crew_compliance(briefings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per enterprise, crew and work date: briefings, passed and the pass rate.

    Briefings are first counted per (worker, date), so the join to the
    registry moves one row per worker and day instead of every briefing.
    """
    per_worker = briefings.groupBy("personal_id", "date").agg(
        F.count("*").alias("n"), F.count_if(_passed()).alias("p"))
    workers = registry.select("personal_id", "pred_id", "podr_id")
    joined = per_worker.join(workers, "personal_id")
    return (joined.groupBy("pred_id", "podr_id", "date")
            .agg(F.sum("n").cast("bigint").alias("briefings"), F.sum("p").cast("bigint").alias("passed"))
            .withColumn("pass_rate", F.col("passed").cast("double") / F.col("briefings")))


def undelivered_backlog(history: DataFrame, run_ts) -> DataFrame:
    """Per day a status was set: history rows still waiting for delivery, the
    briefings they belong to, the oldest of them and its wait in hours at ``run_ts``."""
    waiting = history.filter(F.col("date_sent").isNull()).dropDuplicates()
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return (waiting.groupBy(F.to_date("date_set").alias("day"))
            .agg(F.count("*").alias("waiting"), F.count_distinct("jp_instructions_id").alias("briefings"),
                 F.min("date_set").alias("oldest_set"))
            .withColumn("wait_hours", F.timestamp_diff("SECOND", F.col("oldest_set"), ts) / 3600.0))


def stale_worker_crews(registry: DataFrame, staff: DataFrame) -> DataFrame:
    """Registered workers whose crew at first sight is no longer their crew in
    the personnel mirror (matched by person id; among several live personnel
    rows the greatest (pred_id, sotr_id) counts)."""
    current = (staff.filter(F.col("deleted").isNull() & F.col("personid").isNotNull())
               .groupBy(F.col("personid").alias("person_id"))
               .agg(F.max(F.struct("pred_id", "sotr_id", "podr_id")).alias("c")))
    joined = registry.join(current, "person_id")
    moved = ~(F.col("pred_id").eqNullSafe(F.col("c.pred_id")) & F.col("podr_id").eqNullSafe(F.col("c.podr_id")))
    return joined.filter(moved).select(
        "personal_id", "person_id", F.col("pred_id").alias("registry_pred_id"),
        F.col("podr_id").alias("registry_podr_id"), F.col("c.pred_id").alias("current_pred_id"),
        F.col("c.podr_id").alias("current_podr_id"))


def shift_clearance(orders: DataFrame, briefings: DataFrame, graded: DataFrame) -> DataFrame:
    """Work orders whose worker may not start yet, with the briefing's state.

    An open briefing counts with the status it would be graded now.
    """
    stored = (briefings.join(graded.select("jp_instructions_id", "new_status"), "jp_instructions_id", "left")
              .select("jp_instructions_id", "sdo_mmember_id",
                      F.coalesce("new_status", "sdo_status_id", F.lit(LMS_NOT_STARTED)).alias("status")))
    found = orders.withColumnRenamed("jpinstructionsid", "jp_instructions_id").join(stored, "jp_instructions_id", "left")
    state = (F.when(F.col("status").isNull(), "not assigned").when(F.col("status") == LMS_PASSED, "passed")
             .when(F.coalesce("sdo_mmember_id", F.lit(0)) == 0, "not enrolled")
             .when(F.col("status") == LMS_FAILED, "failed").when(F.col("status") == LMS_NOT_STARTED, "not started")
             .otherwise("in progress"))
    return found.select("jp_instructions_id", "req_date", "pred_id", "podr_id", "personid", "displayname",
                        state.alias("state")).filter(F.col("state") != "passed")


def closed_outcome_audit(briefings: DataFrame, plans: DataFrame, results: DataFrame, run_ts: datetime) -> DataFrame:
    """Closed briefings whose stored outcome differs from what their final LMS result gives by the pass mark."""
    closed = briefings.filter("sdo_evaluation is not null and sdo_mmember_id <> 0")
    final = last_by_arrival(
        results.filter((F.col("received_ts") <= F.lit(run_ts).cast("timestamp_ntz")) & (F.col("mmid") == F.col("member_id"))
                       & F.col("status").isin(LMS_FAILED, LMS_PASSED))
        .select(F.col("member_id").alias("sdo_mmember_id"), "status", "percent", "received_ts", "seq"),
        ["sdo_mmember_id"], order=("received_ts", "seq"))
    designers = plans.groupBy("jp_id").agg(F.min("sdo_content_designer").alias("designer"))
    percent, designer = F.col("percent"), F.col("designer")
    mark = (F.when(designer == DESIGNER_AT_LEAST, percent >= PASS_AT_LEAST)
            .when(designer == DESIGNER_EXACT, percent == PASS_EXACT).otherwise(F.lit(True)))
    return (closed.join(final, "sdo_mmember_id").join(designers, "jp_id", "left")
            .select("jp_instructions_id", "personal_id", "date",
                    F.coalesce(F.col("sdo_status_id") == LMS_PASSED, F.lit(False)).alias("stored_passed"),
                    ((F.col("status") == LMS_PASSED) & F.coalesce(mark, F.lit(False))).alias("lms_passed"), "percent", "received_ts")
            .filter("stored_passed <> lms_passed"))


def scopes(links: DataFrame) -> DataFrame:
    """Every upper enterprise (pred_id) with itself and all enterprises below it (member), each once.

    Each step follows the links of the pairs found by the step before, so cycles end.
    """
    links = cut_lineage(links.select("pred_v_id", "pred_n_id").distinct())
    found = cut_lineage(links.select(F.col("pred_v_id").alias("pred_id"), F.col("pred_v_id").alias("member")).distinct())
    reached = found
    below = links.withColumnRenamed("pred_v_id", "member")
    while not found.isEmpty():
        step = found.join(below, "member").select("pred_id", F.col("pred_n_id").alias("member")).distinct()
        found = cut_lineage(step.join(reached, ["pred_id", "member"], "left_anti"))
        reached = reached.unionByName(found)
    return reached


def hierarchy_compliance(links: DataFrame, briefings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per upper enterprise: enterprises in its scope, their briefings, passes and pass rate (NULL without briefings)."""
    passed = F.col("sdo_evaluation").isNotNull() & (F.col("sdo_status_id") == LMS_PASSED)
    own = (briefings.join(registry.select("personal_id", F.col("pred_id").alias("member")), "personal_id")
           .groupBy("member").agg(F.count("*").alias("briefings"), F.count_if(passed).alias("passed")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return (scopes(links).join(own, "member", "left").groupBy("pred_id")
            .agg(F.count("*").alias("enterprises"), total("briefings"), total("passed"))
            .withColumn("pass_rate", F.try_divide("passed", "briefings")))
