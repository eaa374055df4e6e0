"""The deadline stream on hand-built briefings and LMS results (made up for the test)."""

from __future__ import annotations

import json
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from crewbrief import jobs
from crewbrief.sources.lms import lms_result_decode
from crewbrief.streaming import deadlines
from crewbrief.streaming.deadlines import settle

D30, D29 = date(2024, 1, 30), date(2024, 1, 29)


def _write(path, columns: dict, schema: pa.Schema):
    pq.write_table(pa.table(columns, schema=schema), path)


def test_closures(spark, tmp_path):
    root = str(tmp_path)
    ts = pa.timestamp("us")
    _write(f"{root}/job_plans.parquet",
           {"jp_id": [1], "jpnum": ["JP-1"], "name": ["p"], "description": [""], "sdo_content_id": [5],
            "sdo_content_designer": [1]},
           pa.schema([("jp_id", pa.int64()), ("jpnum", pa.string()), ("name", pa.string()),
                      ("description", pa.string()), ("sdo_content_id", pa.int64()),
                      ("sdo_content_designer", pa.int32())]))
    ids = [1, 2, 3, 4, 5]
    _write(f"{root}/briefings.parquet",
           {"jp_instructions_id": ids, "jp_id": [1] * 5, "personal_id": ids, "sdo_mmember_id": [101, 102, 103, 104, 105],
            "date": [D30, D29, D30, D30, D30], "sdo_status_id": [None, 4, 4, 4, 4], "sdo_evaluation": [None] * 5,
            "sdo_points": [None] * 5, "sdo_duration": [None] * 5, "sdo_time_begin": [None] * 5,
            "sdo_time_begin_server": [None] * 5, "sdo_time_end": [None] * 5},
           pa.schema([("jp_instructions_id", pa.int64()), ("jp_id", pa.int64()), ("personal_id", pa.int64()),
                      ("sdo_mmember_id", pa.int64()), ("date", pa.date32()), ("sdo_status_id", pa.int32()),
                      ("sdo_evaluation", pa.int32()), ("sdo_points", pa.int32()), ("sdo_duration", pa.int32()),
                      ("sdo_time_begin", ts), ("sdo_time_begin_server", ts), ("sdo_time_end", ts)]))
    results = [
        (1, datetime(2024, 1, 30, 10, 5), "103",
         '{"mrstatusid": 3, "mrscoreinpercent": 0, "mrstarttime": "2024-01-30T10:00:00"}'),
        (2, datetime(2024, 1, 30, 11, 0), "104",
         '{"mrstatusid": 1, "mrscoreinpercent": 95, "mrstarttime": "2024-01-30T10:50:00"}'),
        (3, datetime(2024, 1, 30, 13, 0), "105",
         '{"mrstatusid": 3, "mrscoreinpercent": 0, "mrstarttime": "2024-01-30T12:59:00"}'),
    ]
    _write(f"{root}/lms_replies.parquet",
           {"seq": [r[0] for r in results], "received_ts": [r[1] for r in results], "kind": ["result"] * 3,
            "ref": [r[2] for r in results], "body": [r[3] for r in results]},
           pa.schema([("seq", pa.int64()), ("received_ts", ts), ("kind", pa.string()), ("ref", pa.string()),
                      ("body", pa.string())]))
    closed = {r["jp_instructions_id"]: (r["new_status"], r["reason"], r["closed_at"], r["store"])
              for r in jobs.stream_deadlines(spark, root).collect()}
    assert closed == {
        2: (0, "midnight", datetime(2024, 1, 30, 0, 0), True),
        3: (0, "time limit", datetime(2024, 1, 30, 10, 20, 1), True),
        4: (1, "result", datetime(2024, 1, 30, 11, 0), True),
    }


def test_deadline_before_a_late_pass_settles_the_briefing():
    briefing = {"jp_instructions_id": 1, "date": "2024-01-30", "old_status": 4, "designer": 1, "begin_server": None}
    begun = {"received": "2024-01-30T10:05:00", "seq": 1, "found": True, "status": 3, "percent": 0, "start": "2024-01-30T10:00:00"}
    passed = {"received": "2024-01-30T14:00:00", "seq": 2, "found": True, "status": 1, "percent": 95, "start": "2024-01-30T10:00:00"}
    assert settle(briefing, [begun, passed], datetime(2024, 1, 30)) == (datetime(2024, 1, 30, 10, 20, 1), 0, "time limit")
    assert settle(briefing, [passed], datetime(2024, 1, 30)) == (datetime(2024, 1, 30, 14), 1, "result")
    assert settle(briefing, [begun], datetime(2024, 1, 30, 10, 10)) == datetime(2024, 1, 30, 10, 20, 1)


class State:
    """The state of one enrolment at a watermark, as the stream hands it to the state function."""

    def __init__(self, watermark: datetime, value: tuple | None = None, timed_out: bool = False):
        self.watermark, self.get, self.hasTimedOut, self.timeout = deadlines._epoch_ms(watermark), value, timed_out, None

    exists = property(lambda self: self.get is not None)
    getCurrentWatermarkMs = lambda self: self.watermark
    setTimeoutTimestamp = lambda self, at: setattr(self, "timeout", at)
    update = lambda self, value: setattr(self, "get", value)
    remove = lambda self: setattr(self, "get", None)


def test_results_without_a_briefing_go_after_their_time():
    landed, briefing = datetime(2024, 1, 30, 14), {"jp_instructions_id": 1, "date": "2024-01-30", "old_status": 4, "designer": 1, "begin_server": None}
    result = {"received": landed.isoformat(), "seq": 1, "found": True, "status": 1, "percent": 95, "start": None}
    event = lambda **texts: iter([pd.DataFrame([{"briefing": None, "result": None} | {k: json.dumps(v) for k, v in texts.items()}])])
    waiting = State(landed)
    assert not list(deadlines.close_briefings((1,), event(result=result), waiting)) and waiting.exists
    assert waiting.timeout == deadlines._epoch_ms(landed + deadlines.RESULTS_KEPT)
    met = State(datetime(2024, 2, 20), waiting.get)       # the briefing lands three weeks later
    closed, = deadlines.close_briefings((1,), event(briefing=briefing), met)
    assert list(closed["reason"]) == ["result"] and not met.exists
    over = State(landed + deadlines.RESULTS_KEPT, waiting.get, timed_out=True)
    assert not list(deadlines.close_briefings((1,), iter([]), over)) and not over.exists


def test_enrolments_of_a_group_keep_apart():
    briefing = {"date": "2024-01-30", "old_status": 4, "designer": 1, "begin_server": None}
    begun = {"received": "2024-01-30T10:05:00", "seq": 1, "found": True, "status": 3, "percent": 0, "start": "2024-01-30T10:00:00"}
    passed = {"received": "2024-01-30T10:10:00", "seq": 2, "found": True, "status": 1, "percent": 95, "start": "2024-01-30T10:00:00"}
    events = pd.DataFrame([(member, json.dumps({"jp_instructions_id": member} | briefing), None) for member in (101, 102, 103)]
                          + [(101, None, json.dumps(begun)), (102, None, json.dumps(passed))],
                          columns=["member_id", "briefing", "result"])
    group = State(datetime(2024, 1, 30, 10, 10))
    closed, = deadlines.close_briefings((7,), iter([events[:3], events[3:]]), group)
    assert [*closed[["jp_instructions_id", "reason"]].itertuples(index=False, name=None)] == [(102, "result")]
    for clock, wanted in ((datetime(2024, 1, 30, 10, 20, 1), (101, "time limit")), (datetime(2024, 1, 31), (103, "midnight"))):
        assert group.timeout == deadlines._epoch_ms(clock)
        group = State(clock, group.get, timed_out=True)
        closed, = deadlines.close_briefings((7,), iter([]), group)
        assert [*closed[["jp_instructions_id", "reason", "closed_at"]].itertuples(index=False, name=None)] == [(*wanted, clock)]
    assert not group.exists


def test_keys_of_the_state_do_not_grow_with_enrolments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deadlines, "GROUPS", 3)
    pending = spark.range(100).selectExpr("id as jp_instructions_id", "id as sdo_mmember_id", "date'2024-01-30' as date", "4 as old_status",
                                          "1 as designer", "cast(null as timestamp_ntz) as sdo_time_begin_server")
    events = deadlines.open_events(pending)
    events.write.parquet(f"{tmp_path}/in")
    query = deadlines.run(deadlines.closures(spark.readStream.schema(events.schema).parquet(f"{tmp_path}/in")), f"{tmp_path}/out")
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
