"""Grading run: open briefings -> latest results -> outcomes, history and outbox."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewbrief.operators import grade as g
from crewbrief.operators.history import append_rows, append_status_history
from crewbrief.sources.outbox import status_message_encode
from crewbrief.sources.tables import write_days, write_version
from crewbrief.specs import LOG_CODE_LMS, LOG_MODULE, WORK_EXECUTED

TRANSITION_COLUMNS = ["jp_instructions_id", "old_status", "new_status", "report", "store"]


def graded_briefings(briefings: DataFrame, plans: DataFrame, results: DataFrame, run_ts: datetime) -> DataFrame:
    """Every open briefing with its result, ``expired``, ``new_status`` and ``persist``."""
    pending = g.pending_briefings(briefings, plans)
    return g.grade(g.attach_results(pending, results, run_ts), run_ts)


def transitions(briefings: DataFrame, plans: DataFrame, results: DataFrame, run_ts: datetime) -> DataFrame:
    """Open briefings whose status changes, with report and store flags and result values."""
    return g.status_transitions(graded_briefings(briefings, plans, results, run_ts))


def outcome_messages(changes: DataFrame, run_ts: datetime) -> DataFrame:
    """Status messages for reported changes: executed, with the LMS outcome.

    Unique on (briefing, status, result), so an outcome reported on every poll
    is queued once.
    """
    rows = changes.filter("report").select(
        "jp_instructions_id", F.lit(None).cast("int").alias("index"), F.lit(WORK_EXECUTED).alias("status"),
        F.col("new_status").alias("lms_status"))
    return status_message_encode(rows, run_ts).dropDuplicates(["jp_instructions_id", "status", "result"])


@dataclass
class GradingResult:
    transitions: DataFrame
    briefings: DataFrame
    history: DataFrame
    new_history: DataFrame
    outbox: DataFrame
    log: DataFrame
    #: With ``out``: the folder of each work date that the run changed, by its name.
    days: dict[str, str] = field(default_factory=dict)


def grade_briefings(briefings: DataFrame, plans: DataFrame, results: DataFrame, history: DataFrame,
                    run_ts: datetime, out: str | None = None, send: bool = True) -> GradingResult:
    """Grade all open briefings; with ``out``, write the changed briefings, the added
    history rows, the status message outbox and a log row.

    Only the work dates with stored outcomes are written anew, a folder for each. Without
    ``send`` no messages are queued.
    """
    changes = transitions(briefings, plans, results, run_ts)
    days = {}
    if out is None:
        next_briefings = g.apply_results(briefings, changes)
    else:
        changes = write_version(changes, f"{out}/_transitions")
        # There are as many dates as days with open briefings, a short list.
        dates = [r[0] for r in changes.filter("store").select("date").distinct().collect()]
        touched = F.col("date").isin(dates) if dates else F.lit(False)
        days = write_days(g.apply_results(briefings.filter(touched), changes), f"{out}/briefings", F.col("date"))
        next_briefings = briefings.filter(~touched)
        if days:
            next_briefings = next_briefings.unionByName(
                briefings.sparkSession.read.schema(briefings.schema).parquet(*days.values()))
    new_history = append_status_history(history, changes.filter("store"), run_ts)
    outbox = outcome_messages(changes.filter(F.lit(send)), run_ts)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    log = changes.agg(F.count("*").alias("n"), F.count_if("store").alias("s"), F.count_if("report").alias("r")) \
        .select(ts.alias("time"), F.lit(LOG_MODULE).alias("module_id"), F.lit(LOG_CODE_LMS).alias("code"),
                F.format_string("grading: %d changed, %d stored, %d reported", "n", "s", "r").alias("message"))
    if out is not None:
        new_history = write_version(new_history, f"{out}/status_history_added")
        outbox = write_version(outbox, f"{out}/status_outbox")
        log = write_version(log, f"{out}/audit_log")
    return GradingResult(changes.select(*TRANSITION_COLUMNS), next_briefings, append_rows(history, new_history), new_history, outbox, log, days)


POLL_SECONDS = 600


def _poll_after(ts: Column) -> Column:
    """The first ten-minute poll at or after ``ts`` (polls are aligned to midnight)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_seconds(F.ceil(micros / (POLL_SECONDS * 1_000_000)) * POLL_SECONDS).cast("timestamp_ntz")


def grading_replay(briefings: DataFrame, plans: DataFrame, results: DataFrame, run_ts: datetime) -> DataFrame:
    """Outcomes of the ten-minute grading polls of the open briefings, up to ``run_ts``.

    Grading only changes when a result lands or a deadline passes, so each
    briefing is graded at those polls only: the poll after each result reply,
    after the reported or stored start plus the time limit, and at midnight
    after its work date. Each poll sees the latest result landed by then (an as-of join by
    window over the briefing's events). A row is listed when the outcome
    differs from the stored status and from the outcome of the previous
    graded poll; rows stop after the first stored outcome, which closes the
    briefing. Columns: jp_instructions_id, poll_ts,
    old_status, new_status, report, store, status, percent.
    """
    end = F.lit(run_ts).cast("timestamp_ntz")
    pending = g.pending_briefings(briefings, plans)
    landed = results.filter(F.col("received_ts") <= end).select(
        F.col("member_id").alias("sdo_mmember_id"), "received_ts", "seq", "found", *g.RESULT_COLUMNS)
    limit = F.expr(f"INTERVAL {g.BRIEFING_TIME_LIMIT_S + 1} SECONDS")
    with_reply = pending.join(landed, "sdo_mmember_id").select(
        "jp_instructions_id", "received_ts", "start",
        F.struct("received_ts", "seq", "found", *g.RESULT_COLUMNS).alias("reply"))
    per_reply = with_reply.select("jp_instructions_id", _poll_after(F.col("received_ts")).alias("poll_ts"), "reply")
    # A reported start puts a deadline after it; the latest reply then decides.
    reply_deadlines = with_reply.select(
        "jp_instructions_id", _poll_after(F.greatest(F.col("start") + limit, F.col("received_ts"))).alias("poll_ts"),
        F.lit(None).cast(per_reply.schema["reply"].dataType).alias("reply"))
    deadline = pending.select(
        "jp_instructions_id",
        F.explode(F.array(
            _poll_after(F.col("sdo_time_begin_server") + limit),
            F.date_add("date", 1).cast("timestamp_ntz"))).alias("poll_ts"),
        F.lit(None).alias("reply"))
    events = per_reply.unionByName(reply_deadlines).unionByName(
        deadline.withColumn("reply", F.col("reply").cast(per_reply.schema["reply"].dataType)))
    events = events.filter(F.col("poll_ts").isNotNull() & (F.col("poll_ts") <= end))
    per_poll = events.groupBy("jp_instructions_id", "poll_ts").agg(F.max("reply").alias("reply"))
    upto = (Window.partitionBy("jp_instructions_id").orderBy("poll_ts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    as_of = per_poll.withColumn("reply", F.max("reply").over(upto))
    joined = as_of.join(pending, "jp_instructions_id")
    found = F.coalesce(F.col("reply.found"), F.lit(False))
    attached = joined.select(*pending.columns, "poll_ts", found.alias("found"),
                             *[F.when(found, F.col(f"reply.{c}")).alias(c) for c in g.RESULT_COLUMNS])
    graded = g.grade_at(attached, F.col("poll_ts"))
    by_poll = Window.partitionBy("jp_instructions_id").orderBy("poll_ts")
    outcome = F.struct(F.col("new_status").eqNullSafe(F.col("old_status")).alias("same"), "new_status", "persist")
    flagged = (graded.withColumn("_new_outcome", F.coalesce(F.lag(outcome).over(by_poll) != outcome, F.lit(True)))
               .withColumn("_stored_before", F.coalesce(F.max(
                   (F.col("persist") & ~F.col("new_status").eqNullSafe(F.col("old_status"))).cast("int"))
                   .over(by_poll.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    changed = flagged.filter(~F.col("new_status").eqNullSafe(F.col("old_status")) & F.col("_new_outcome")
                             & (F.col("_stored_before") == 0))
    return changed.select(
        "jp_instructions_id", "poll_ts", "old_status", "new_status",
        F.coalesce(F.col("new_status").isin(0, 1), F.lit(False)).alias("report"),
        F.col("persist").alias("store"), "status", "percent")
