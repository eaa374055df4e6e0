"""Clearance for shifts, closed outcomes, session requests and the polling plan."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from urllib.parse import quote

import pytest

from crewbrief import jobs
from crewbrief.operators import reports, reports_sql
from crewbrief.operators.assign import polling_plan
from crewbrief.plans.assignment import LMS_APP_ID, LMS_BASE, LMS_SECRET
from crewbrief.sources.orders import work_orders_decode
from crewbrief.sources.tables import SCHEMAS, read_table
from tests.frames import assert_same, duckdb_rows

TABLES = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


@TABLES
def test_shift_clearance_matches_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    decoded = {"orders_decoded": work_orders_decode(read_table(spark, root, "order_replies")).toPandas()}
    assert_same(jobs.shift_clearance(spark, root), *duckdb_rows(root, reports_sql.SHIFT_CLEARANCE_FROM_DECODED_SQL, decoded))


@TABLES
def test_closed_outcomes_match_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same(jobs.closed_outcome_audit(spark, root), *duckdb_rows(root, reports_sql.CLOSED_OUTCOME_AUDIT_SQL))


def test_a_pass_without_points_misses_the_mark(spark):
    at, day = datetime(2024, 1, 30, 12), date(2024, 1, 30)
    stored = spark.createDataFrame([{"jp_instructions_id": i, "jp_id": i, "personal_id": 1, "sdo_mmember_id": i, "date": day,
                                     "sdo_status_id": 1, "sdo_evaluation": 5} for i in (1, 2, 3)], SCHEMAS["briefings"])
    plans = spark.createDataFrame([{"jp_id": i, "sdo_content_designer": i} for i in (1, 2, 3)], SCHEMAS["job_plans"])
    results = spark.createDataFrame([(i, i, i, 1, None, at) for i in (1, 2, 3)],
                                    "seq long, member_id long, mmid long, status int, percent int, received_ts timestamp_ntz")
    found = reports.closed_outcome_audit(stored, plans, results, jobs.RUN_TS).collect()
    assert sorted((r.jp_instructions_id, r.stored_passed, r.lms_passed) for r in found) == [(1, True, False), (2, True, False)]


def test_session_requests_are_signed(spark, sf001):
    want = set()
    for r in jobs.session_plan(spark, sf001).collect():
        plain = (f"{LMS_BASE}?contentid={r.content_id}&mecontenttype=0&meeduform=0&meenddate={r.end_ts:%Y-%m-%d %H:%M:%S}.000"
                 f"&mename={r.title}&mestartdate={r.start_ts:%Y-%m-%d %H:%M:%S}.000&metype=1&appid={LMS_APP_ID}")
        sign = hashlib.md5(f"{plain}&secretkey={LMS_SECRET}".encode()).hexdigest().upper()
        want.add((r.jp_id, r.req_date, "POST", quote(plain, safe="/:?=&-._~") + f"&sign={sign}"))
    assert {tuple(r) for r in jobs.lms_session_requests(spark, sf001).collect()} == want and want


def site(polls: str, syncs: str, *groups: tuple[int, ...]) -> bytes:
    """A settings document made up for the test, with the railway codes of each group."""
    routes = "".join("<group><enabled>true</enabled><time_zone>3</time_zone><dor>"
                     + "".join(f"<kod>{code}</kod>" for code in codes) + "</dor></group>" for codes in groups)
    return (f"<settings><assh2><enabled>{syncs}</enabled></assh2><ekasui><enabled>{polls}</enabled>"
            f"<groups>{routes}</groups></ekasui></settings>").encode()


def test_polling_plan(spark):
    docs = spark.createDataFrame([
        (1, 1, site("true", "true", (9,))), (1, 2, site("true", "true", (4,), (4, 5))), (1, 3, b"<settings>"),
        (2, 1, site("true", "true", (4,))), (2, 2, site("false", "true", (4,))),
        (3, 1, site("true", "false", (5,))), (4, 1, site("True", "false", (5,)))], "doc_id bigint, version int, body binary")
    gone = datetime(2024, 1, 1)
    enterprises = spark.createDataFrame([
        {"pred_id": 1, "dor_kod": 4, "vd_id": 900, "gr_id": 70}, {"pred_id": 2, "dor_kod": 5, "vd_id": 999, "gr_id": 70},
        {"pred_id": 3, "dor_kod": 5, "vd_id": 899, "gr_id": 70}, {"pred_id": 4, "dor_kod": 9, "vd_id": 900, "gr_id": 70}],
        SCHEMAS["enterprise_mirror"])
    crews = spark.createDataFrame([{"pred_id": p, "podr_id": 10 * p} for p in (1, 2, 3, 4)]
                                  + [{"pred_id": 1, "podr_id": 11, "deleted": gone}], SCHEMAS["crew_mirror"])
    staff = spark.createDataFrame([{"pred_id": 1, "sotr_id": 1}], SCHEMAS["staff_mirror"])

    def asked(people, hour: int) -> list[tuple]:
        plan = polling_plan(docs, crews, enterprises, people, datetime(2024, 1, 30, hour))
        return sorted((r.doc_id, r.version, r.group_pos, r.pred_id, r.podr_id, r.req_date.day) for r in plan.collect())

    by_day = [(1, 2, 0, 1, 10, 30), (1, 2, 1, 1, 10, 30), (1, 2, 1, 2, 20, 30), (3, 1, 0, 2, 20, 30)]
    assert asked(staff, 19) == by_day
    assert asked(staff, 20) == sorted(by_day + [(*row[:5], 31) for row in by_day])
    assert asked(staff.limit(0), 19) == by_day[3:]     # a site that syncs personnel waits for it
