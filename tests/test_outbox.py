"""Outbound message encoders: signed URLs and wire formats."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import functions as F

from crewbrief.functions.wire import percent_encode
from crewbrief.sources.outbox import result_fetch_requests, status_message_encode, work_request_encode

# Made-up endpoint and credentials for the test.
BASE, APP, SECRET = "https://lms.example/service/v2", "APP1", "S3cr~t key*"


def test_percent_encoding_keeps_url_delimiters(spark):
    text = "a b~c*d/é:?=&+%2F"
    got = spark.createDataFrame([(text,)], "t string").select(percent_encode(F.col("t"))).first()[0]
    assert got == quote(text, safe="-._~/:?=&")


def test_signed_result_request(spark):
    pending = spark.createDataFrame([(7, 500)], "jp_instructions_id bigint, sdo_mmember_id bigint")
    row = result_fetch_requests(pending, BASE, APP, SECRET).first()
    plain = f"{BASE}/measureResults/500?appid={APP}&secretkey={SECRET}"
    sign = hashlib.md5(plain.encode("utf-8")).hexdigest().upper()
    assert (row["method"], row["url"]) == ("GET", f"{BASE}/measureResults/500?appid={APP}&sign={sign}")


def test_status_messages_and_requests(spark):
    history = spark.createDataFrame([(1, 0, 3, None), (2, 1, 4, 1), (3, 1, 4, 0), (4, 2, 4, None)],
                                    "jp_instructions_id bigint, index int, status int, lms_status int")
    got = {r["jp_instructions_id"]: (r["status"], r["result"], r["dateresult"], r["comments"])
           for r in status_message_encode(history, datetime(2024, 1, 30, 20, 30, 5)).collect()}
    assert got == {1: ("3", "", "", ""), 2: ("4", "1", "30.01.2024 20:30:05", ""),
                   3: ("4", "-1", "30.01.2024 20:30:05", ""), 4: ("4", "", "30.01.2024 20:30:05", "")}
    replies = spark.createDataFrame([(10001, 3, date(2024, 1, 31)), (10001, 3, date(2024, 1, 31))],
                                    "pred_id bigint, podr_id bigint, req_date date")
    rows = work_request_encode(replies).collect()
    assert [(r["date_text"], r["pred_text"], r["podr_text"]) for r in rows] == \
        [("31.01.2024", "PRED_10001", "PODR_10001_3")]


def test_request_dates_switch_at_eight_pm():
    from crewbrief.operators.assign import work_dates
    assert work_dates(datetime(2024, 1, 30, 19, 59, 59)) == [date(2024, 1, 30)]
    assert work_dates(datetime(2024, 1, 30, 20, 0, 0)) == [date(2024, 1, 30), date(2024, 1, 31)]
    assert work_dates(datetime(2024, 1, 31, 23, 59, 0)) == [date(2024, 1, 31), date(2024, 2, 1)]
