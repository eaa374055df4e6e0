"""Payload decoders on small hand-built rows, including malformed ones.

All bodies below are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

from crewbrief.sources.lms import lms_ack_decode, lms_person_decode, lms_result_decode
from crewbrief.sources.orders import delivery_receipts, work_orders_decode
from crewbrief.sources.snapshots import snapshot_decode, snapshot_project
from crewbrief.specs import PERSONNEL

DAY = date(2024, 1, 30)
TS = datetime(2024, 1, 30, 1, 0)
PAGE_SCHEMA = "seq bigint, form_id int, snapshot_day date, received_ts timestamp_ntz, body string"


def _pages(spark, bodies):
    return spark.createDataFrame([(i, 21530902, DAY, TS, b) for i, b in bodies], PAGE_SCHEMA)


def test_snapshot_decode_shapes(spark):
    pages = _pages(spark, [
        (1, '{"d":["{\\"Pred_id\\":\\"1\\",\\"Name\\":\\" A \\"}", {"Pred_id": 2, "Name": "B", "X": null, '
            '"F": true}, 3, "not json", null]}'),
        (2, '{"d":[{"a":"1"}], "error": null}'),
        (3, '{"__type":"FormData","d":[{"a":"1"}]}'),
        (4, '{"d":[{"a":"1"}'),
        (5, '[{"a":"1"}]'),
        (6, '{"d":"[{\\"a\\":\\"1\\"}]"}'),
        (3, '{"__type":"FormData","d":[{"a":"1"}]}'),
    ])
    got = {(r["seq"], r["pos"]): r["fields"] for r in snapshot_decode(pages).collect()}
    assert got == {
        (1, 0): {"Pred_id": "1", "Name": " A "},
        (1, 1): {"Pred_id": "2", "Name": "B", "F": "true"},
        (1, 2): {}, (1, 3): {}, (1, 4): {},
        (3, 0): {"a": "1"},
    }


def test_snapshot_project_rejects(spark):
    pages = _pages(spark, [(1, '{"d":[' + ",".join([
        '{"Pred_id":" 10 ","Sotr_Id":"1","Podr_id":"2","Dol_Id":"3","Name":"Ким","Cor_Tip":"D"}',
        '{"Pred_id":"10","Sotr_Id":"","Podr_id":"1.5","Dol_Id":"3"}',
        '{"Pred_id":"10","Sotr_Id":"2","Podr_id":"1.5","Dol_Id":"x","Cor_Tip":"d"}',
        '{"pred_id":"10","Sotr_Id":"3","Podr_id":"2","Dol_Id":"3"}',
    ]) + "]}")])
    rows = {r["pos"]: r for r in snapshot_project(snapshot_decode(pages), PERSONNEL).collect()}
    assert (rows[0]["pred_id"], rows[0]["name"], rows[0]["first_name"], rows[0]["is_delete"],
            rows[0]["reject_reason"]) == (10, "Ким", "", True, None)
    assert rows[1]["reject_reason"] == "bad Sotr_Id" and rows[1]["pred_id"] is None
    assert rows[2]["reject_reason"] == "bad Podr_id" and rows[2]["is_delete"] is False
    assert rows[3]["reject_reason"] == "bad Pred_id"   # field names are case-sensitive


REPLY_SCHEMA = ("seq bigint, received_ts timestamp_ntz, kind string, pred_id bigint, podr_id bigint, "
                "req_date date, jp_instructions_id bigint, body string")
ENV = ('<soap:Envelope xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/"><soap:Body>{}</soap:Body>'
       '</soap:Envelope>')


def test_work_orders_decode(spark):
    ok = ENV.format('<n:GetJpiResponse xmlns:n="urn:x"><n:JPI><n:jpinstructionsid>11</n:jpinstructionsid>'
                    '<n:jpnum>JP-1</n:jpnum><n:displayname> Ким  А </n:displayname>'
                    '<n:comments>a &amp; &lt;b&gt;</n:comments><n:extra>z</n:extra></n:JPI>'
                    '<n:JPI><n:jpinstructionsid>x1</n:jpinstructionsid><n:personid>P2</n:personid></n:JPI>'
                    '<n:code>0</n:code></n:GetJpiResponse>')
    fault = ENV.format('<soap:Fault><faultcode>soap:Server</faultcode><faultstring>t</faultstring></soap:Fault>')
    empty = ENV.format('<n:GetJpiResponse xmlns:n="urn:x"><n:code>0</n:code></n:GetJpiResponse>')
    replies = spark.createDataFrame([
        (1, TS, "orders", 5, 6, DAY, None, ok), (2, TS, "orders", 5, 6, DAY, None, fault),
        (3, TS, "orders", 5, 6, DAY, None, ok[:90]), (4, TS, "orders", 5, 6, DAY, None, empty),
        (5, TS, "receipt", None, None, None, 11, fault),
    ], REPLY_SCHEMA)
    rows = {(r["seq"], r["pos"]): r for r in work_orders_decode(replies).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, None), (3, None)}
    first, second = rows[(1, 0)], rows[(1, 1)]
    assert (first["jpinstructionsid"], first["jpnum"], first["displayname"], first["comments"], first["personid"]) \
        == (11, "JP-1", " Ким  А ", "a & <b>", "")
    assert (second["jpinstructionsid"], second["personid"], second["jpnum"]) == (None, "P2", "")
    assert rows[(2, None)]["reject_reason"] == "fault" and rows[(2, None)]["jpnum"] is None
    assert rows[(3, None)]["reject_reason"] == "malformed"
    assert first["pred_id"] == 5 and first["req_date"] == DAY


def test_receipts_skip_faults(spark):
    receipt = ENV.format('<n:SetJpiStatusResponse xmlns:n="urn:x"><n:code>7</n:code></n:SetJpiStatusResponse>')
    replies = spark.createDataFrame([
        (1, TS, "receipt", None, None, None, 11, receipt), (2, TS, "receipt", None, None, None, 12, ENV.format(
            '<soap:Fault><faultcode>c</faultcode></soap:Fault>')),
        (3, TS, "receipt", None, None, None, 13, receipt[:40]),
    ], REPLY_SCHEMA)
    assert [(r["jp_instructions_id"], r["code"]) for r in delivery_receipts(replies).collect()] == [(11, "7")]


LMS_SCHEMA = "seq bigint, received_ts timestamp_ntz, kind string, ref string, body string"


def _lms(spark, rows):
    return spark.createDataFrame([(i, TS, k, ref, b) for i, (k, ref, b) in enumerate(rows)], LMS_SCHEMA)


def test_lms_person_decode(spark):
    df = _lms(spark, [("person", "1", '[{"personemail":"a@x","personid":12},{"personid":"9"}]'),
                      ("person", "2", '[{"personemail":"","personid":"0"}]'), ("person", "3", "[]"),
                      ("person", "4", "<html>error</html>"), ("person", "5", '[{"personid":"7.0"}]')])
    got = [(r["tpperson"], r["found"], r["email"], r["lms_person_id"]) for r in lms_person_decode(df).collect()]
    assert sorted(got) == [("1", True, "a@x", 12), ("2", True, None, None), ("3", False, None, None),
                           ("4", False, None, None), ("5", True, None, None)]


def test_lms_result_decode(spark):
    df = _lms(spark, [
        ("result", "50", '{"mmid": 50, "mrstatusid": 1.4, "mrscore": "19", "mrscoreinpercent": "89.5", '
                         '"mrduration": -2.5, "mrstarttime": "2024-01-30T10:00:00", "mrendtime": "bad"}'),
        ("result", "51", "{}"), ("result", "52", "null"), ("result", "53", ""),
        ("result", "54", '{"mrstarttime": "2024-01-30 10:00:00", "mrscore": true}'),
    ])
    rows = {r["member_id"]: r for r in lms_result_decode(df).collect()}
    r = rows[50]
    assert (r["found"], r["status"], r["points"], r["percent"], r["duration"], r["start"], r["finish"]) == \
        (True, 1, 19, 90, -3, datetime(2024, 1, 30, 10, 0), None)
    assert (rows[51]["found"], rows[51]["status"], rows[51]["mmid"]) == (True, 0, 0)
    assert rows[52]["found"] is False and rows[52]["status"] is None
    assert rows[53]["found"] is False
    assert (rows[54]["start"], rows[54]["points"]) == (datetime(2024, 1, 30, 10, 0), 0)


def test_lms_ack_decode(spark):
    df = _lms(spark, [("session", "3:2024-01-30", '{"meid": 5}'), ("session", "3:2024-01-31", '{"meid": "5"}'),
                      ("session", "4:2024-01-30", '{"meid": 0}'), ("member", "3:2024-01-30:77", " 81 "),
                      ("member", "3:2024-01-30:78", "garbage"), ("member", "x:2024-13-01:1", "9")])
    got = {r["seq"]: (r["kind"], r["jp_id"], r["work_date"], r["lms_person_id"], r["new_id"], r["ok"])
           for r in lms_ack_decode(df).collect()}
    assert [got[i] for i in range(6)] == [
        ("session", 3, date(2024, 1, 30), None, 5, True), ("session", 3, date(2024, 1, 31), None, None, False),
        ("session", 4, date(2024, 1, 30), None, None, False), ("member", 3, date(2024, 1, 30), 77, 81, True),
        ("member", 3, date(2024, 1, 30), 78, None, False), ("member", None, None, 1, 9, True)]
