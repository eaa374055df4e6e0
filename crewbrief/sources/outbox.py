"""Outbound message tables (outboxes) in wire form.

Remote calls are not made here: each outbox row is one request, ready for a
delivery process, and the replies come back as landed tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.wire import LMS_DATETIME, WIRE_DATE, WIRE_DATETIME, signed_url
from crewbrief.specs import LMS_FAILED, LMS_PASSED, WORK_EXECUTED


def work_request_fields(pred_id: Column, podr_id: Column, req_date: Column) -> list[Column]:
    """Date, enterprise and crew of a work-order request in wire form."""
    return [
        F.date_format(req_date, WIRE_DATE).alias("date_text"),
        F.concat(F.lit("PRED_"), pred_id.cast("string")).alias("pred_text"),
        F.concat(F.lit("PODR_"), pred_id.cast("string"), F.lit("_"), podr_id.cast("string")).alias("podr_text"),
    ]


def work_request_encode(requests: DataFrame) -> DataFrame:
    """One wire-form request per distinct (pred_id, podr_id, req_date)."""
    distinct = requests.select("pred_id", "podr_id", "req_date").distinct()
    return distinct.select("pred_id", "podr_id", "req_date",
                           *work_request_fields(F.col("pred_id"), F.col("podr_id"), F.col("req_date")))


def status_message_encode(history: DataFrame, run_ts: datetime) -> DataFrame:
    """Status messages for history rows: status text, result ('1' passed,
    '-1' failed, else ''), result date (executed rows only) and comments."""
    executed = F.col("status") == WORK_EXECUTED
    result = (F.when(F.col("lms_status") == LMS_PASSED, F.lit("1"))
              .when(F.col("lms_status") == LMS_FAILED, F.lit("-1")).otherwise(F.lit("")))
    date_result = F.when(executed, F.date_format(F.lit(run_ts).cast("timestamp_ntz"), WIRE_DATETIME)) \
        .otherwise(F.lit(""))
    return history.select(
        "jp_instructions_id", "index", F.col("status").cast("string").alias("status"),
        result.alias("result"), date_result.alias("dateresult"), F.lit("").alias("comments"))


def result_fetch_requests(pending: DataFrame, base: str, app_id: str, secret: str) -> DataFrame:
    """Signed GET requests for the current result of each enrolment."""
    prefix = F.concat(F.lit(base), F.lit("/measureResults/"), F.col("sdo_mmember_id").cast("string"), F.lit("?"))
    return pending.select("jp_instructions_id", F.lit("GET").alias("method"),
                          signed_url(prefix, app_id, secret).alias("url"))


def person_lookup_requests(lookups: DataFrame, base: str, app_id: str, secret: str) -> DataFrame:
    """Signed GET requests that look up LMS persons by payroll number."""
    prefix = F.concat(F.lit(base), F.lit("?pwtabnumber="), F.col("tpperson"), F.lit("&"))
    return lookups.select("tpperson", F.lit("GET").alias("method"),
                          signed_url(prefix, app_id, secret).alias("url"))


def session_create_requests(plans: DataFrame, base: str, app_id: str, secret: str) -> DataFrame:
    """Signed POST requests that create one LMS session per planned (jp_id, req_date)."""
    prefix = F.concat(
        F.lit(base), F.lit("?contentid="), F.col("content_id").cast("string"),
        F.lit("&mecontenttype=0&meeduform=0&meenddate="), F.date_format("end_ts", LMS_DATETIME),
        F.lit("&mename="), F.col("title"), F.lit("&mestartdate="), F.date_format("start_ts", LMS_DATETIME),
        F.lit("&metype=1&"))
    return plans.select("jp_id", "req_date", F.lit("POST").alias("method"),
                        signed_url(prefix, app_id, secret).alias("url"))


def group_add_requests(sessions: DataFrame, measure_group: str, base: str, app_id: str, secret: str) -> DataFrame:
    """Signed POST requests that add each newly created session to the LMS measure group."""
    prefix = F.concat(F.lit(base), F.lit(f"/measureGroups/{measure_group}/childMeasures/"),
                      F.col("sdo_measure_id").cast("string"), F.lit("?"))
    return sessions.select("jp_id", "date", "sdo_measure_id", F.lit("POST").alias("method"),
                           signed_url(prefix, app_id, secret).alias("url"))


def enrolment_post_requests(requests: DataFrame, base: str, app_id: str, secret: str) -> DataFrame:
    """Signed POST requests for enrolment outbox rows (their ``path`` ends in '?regtype=1')."""
    prefix = F.concat(F.lit(base), F.col("path"), F.lit("&"))
    return requests.select("jp_instructions_id", "sdo_measure_id", "lms_person_id", "path",
                           F.lit("POST").alias("method"), signed_url(prefix, app_id, secret).alias("url"))
