"""Streaming deadlines: close each open briefing on its result, twenty minutes
after its start, or at midnight of its work date.

Two streams are unioned and matched by enrolment: open briefings and decoded LMS
results. The state keeps each enrolment's open briefings and results, whichever lands
first. Results are gone through in order of arrival: a deadline that passed before
a result settles the briefing without it. An event-time timeout at the next
deadline settles briefings that no further result reaches. So the closures don't
depend on how events are spread over micro-batches. Briefings carry no event time
and are never dropped as late. Results without an open briefing wait ``RESULTS_KEPT``
for one to land, and then go.

Spark hands state to Python key by key, which takes far longer than settling an
enrolment. So enrolments share ``GROUPS`` keys by their hash, and one call settles all
that is due in a group.
"""

from __future__ import annotations

import calendar
import json
import sys
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crewbrief.specs import (BRIEFING_TIME_LIMIT_S, DESIGNER_AT_LEAST, DESIGNER_EXACT, LMS_PASSED,
                             PASS_AT_LEAST, PASS_EXACT)

# Event time for which results wait for a briefing that lands after them.
RESULTS_KEPT = timedelta(days=30)

# Keys that the enrolments are spread over. A checkpoint holds for one number of groups.
GROUPS = 4096

# Per enrolment, as JSON: briefings by id, results in order of arrival and the next deadline (epoch milliseconds).
STATE_SCHEMA = "enrolments string"
OUTPUT_SCHEMA = ("jp_instructions_id bigint, closed_at timestamp, old_status int, new_status int, "
                 "report boolean, store boolean, reason string")
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def open_events(pending: DataFrame) -> DataFrame:
    """Pending briefings as events of their enrolment, without event time."""
    briefing = F.struct("jp_instructions_id", "date", "old_status", "designer",
                        F.col("sdo_time_begin_server").alias("begin_server"))
    return pending.select(F.col("sdo_mmember_id").alias("member_id"), F.lit(None).cast("timestamp").alias("event_ts"),
                          F.to_json(briefing, _JSON).alias("briefing"), F.lit(None).cast("string").alias("result"))


def result_events(results: DataFrame) -> DataFrame:
    """Decoded results as events of their enrolment at their arrival."""
    result = F.struct(F.col("received_ts").alias("received"), "seq", "found", "status", "percent", "start")
    return results.filter(F.col("member_id").isNotNull()).select(
        "member_id", F.col("received_ts").cast("timestamp").alias("event_ts"), F.lit(None).cast("string").alias("briefing"),
        F.to_json(result, _JSON).alias("result"))


def _midnight_after(day) -> datetime:
    return datetime.combine(day + timedelta(days=1), datetime.min.time())


def _decide(st: dict, clock: datetime) -> tuple[int, bool] | None:
    """Stored outcome (new status, report) at ``clock``, or None while open."""
    date_past = clock.date() > st["date"]
    if st["found"]:
        if st["status"] == LMS_PASSED and st["old_status"] != LMS_PASSED:
            if st["designer"] == DESIGNER_AT_LEAST:
                return (1 if (st["percent"] or 0) >= PASS_AT_LEAST else 0), True
            if st["designer"] == DESIGNER_EXACT:
                return (1 if st["percent"] == PASS_EXACT else 0), True
            return None
        start = st["start"] or st["begin_server"] or clock
        if (clock - start).total_seconds() // 1 > BRIEFING_TIME_LIMIT_S or date_past:
            return 0, True
        return None
    return (0, True) if date_past else None


def _next_deadline(st: dict) -> datetime:
    midnight = _midnight_after(st["date"])
    start = st["start"] or st["begin_server"]
    if st["found"] and start is not None:
        return min(midnight, start + timedelta(seconds=BRIEFING_TIME_LIMIT_S + 1))
    return midnight


def settle(briefing: dict, results: list[dict], now: datetime) -> tuple[datetime, int, str] | datetime:
    """How a briefing closed by ``now``: time, new status and reason; or its next deadline while it is open."""
    time = lambda text: datetime.fromisoformat(text) if text else None
    st = {**briefing, "date": date.fromisoformat(briefing["date"]), "begin_server": time(briefing["begin_server"]),
          "found": False, "status": None, "percent": None, "start": None}

    def expired(clock: datetime) -> tuple[datetime, int, str] | None:
        deadline = _next_deadline(st)
        if deadline <= clock and (outcome := _decide(st, deadline)):
            return deadline, outcome[0], "midnight" if deadline == _midnight_after(st["date"]) else "time limit"
        return None

    for result in results:
        arrived = time(result["received"])
        if closed := expired(arrived):
            return closed
        st.update(found=result["found"], status=result["status"], percent=result["percent"], start=time(result["start"]))
        if outcome := _decide(st, arrived):
            return arrived, outcome[0], "result"
    return expired(now) or _next_deadline(st)


def _take_in(enrolments: dict, key: tuple, events: pd.DataFrame) -> set[str]:
    """Add events to their enrolments; the enrolments they reached."""
    members = events["member_id"] if "member_id" in events else [key[0]] * len(events)
    reached = set()
    for member, briefing, result in zip(map(str, members), events["briefing"], events["result"]):
        enrolment = enrolments.setdefault(member, {"briefings": {}, "results": [], "deadline": None})
        if isinstance(briefing, str):
            briefing = json.loads(briefing)
            enrolment["briefings"][str(briefing["jp_instructions_id"])] = briefing
        if isinstance(result, str):
            enrolment["results"].append(json.loads(result))
        reached.add(member)
    return reached


def _close_due(enrolment: dict, passed: int) -> list[dict]:
    """Close the briefings of one enrolment that are settled at the watermark ``passed``; set its next deadline."""
    briefings = enrolment["briefings"]
    known = {tuple(r.values()): r for r in enrolment["results"]}
    results = enrolment["results"] = sorted(known.values(), key=lambda r: (r["received"], r["seq"]))
    now = datetime.fromtimestamp(max(0, passed) / 1000, timezone.utc).replace(tzinfo=None)
    closed, deadlines = [], []
    for name, briefing in list(briefings.items()):
        outcome = settle(briefing, results, now)
        if isinstance(outcome, datetime):
            deadlines.append(_epoch_ms(outcome))
            continue
        at, status, reason = outcome
        del briefings[name]
        closed.append({"jp_instructions_id": briefing["jp_instructions_id"], "closed_at": pd.Timestamp(at),
                       "old_status": briefing["old_status"], "new_status": status, "report": status in (0, 1),
                       "store": True, "reason": reason})
    if not briefings and results and not closed:
        deadlines.append(_epoch_ms(datetime.fromisoformat(results[-1]["received"]) + RESULTS_KEPT))
    enrolment["deadline"] = min((d for d in deadlines if d > passed), default=None)
    return closed


def close_briefings(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State function of a group of enrolments: take in events, close what is settled, wait for the next deadline.

    Events without a column ``member_id`` belong to the enrolment that the key names.
    """
    enrolments = json.loads(state.get[0]) if state.exists else {}
    passed = state.getCurrentWatermarkMs()
    due = {m for m, e in enrolments.items() if e["deadline"] is not None and e["deadline"] <= passed}
    if not state.hasTimedOut:
        for events in batches:
            due |= _take_in(enrolments, key, events)
    closed = []
    for member in due:
        enrolment = enrolments[member]
        closed += _close_due(enrolment, passed)
        if not enrolment["briefings"] and enrolment["deadline"] is None:
            del enrolments[member]
    if enrolments:
        state.update((json.dumps(enrolments),))
        ahead = [e["deadline"] for e in enrolments.values() if e["deadline"] is not None]
        if ahead:
            state.setTimeoutTimestamp(min(ahead))
    elif state.exists:
        state.remove()
    if closed:
        yield pd.DataFrame(closed)


def _epoch_ms(ts: datetime) -> int:
    """Milliseconds since the epoch of a wall time in the session time zone (UTC)."""
    return calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000


def closures(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Closed briefings from the unioned event stream (see module docstring).

    The state function is shipped to the Python workers by value, so they do
    not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (events.withWatermark("event_ts", delay)
            .withColumn("enrolments", F.pmod(F.hash("member_id"), F.lit(GROUPS)))
            .groupBy("enrolments")
            .applyInPandasWithState(close_briefings, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def run(closed: DataFrame, out: str, available_now: bool = True):
    """Append closures to ``out/closures`` with a checkpoint beside it."""
    writer = (closed.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/closures")
              .option("checkpointLocation", f"{out}/_stream_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
