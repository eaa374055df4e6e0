"""DuckDB statements of what assignment jobs return, used to check them."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import RUN_TS_SQL
from crewbrief.sources.lms_sql import LMS_ACK_DECODE_SQL, LMS_PERSON_DECODE_SQL

ACTIVE_CREWS_SQL = """
WITH lines AS (
    SELECT pred_id, min(dor_kod) AS dor_kod FROM enterprise_mirror
    WHERE vd_id BETWEEN 900 AND 999 AND gr_id = 70 AND dor_kod IN (1, 2, 3, 4, 5, 6, 7, 8)
    GROUP BY pred_id)
SELECT DISTINCT c.pred_id, c.podr_id, l.dor_kod
FROM crew_mirror c JOIN lines l USING (pred_id) WHERE c.deleted IS NULL
"""

WORK_REQUESTS_SQL = f"""
SELECT c.pred_id, c.podr_id, d.req_date, strftime(d.req_date, '%d.%m.%Y') AS date_text,
       'PRED_' || c.pred_id AS pred_text, 'PODR_' || c.pred_id || '_' || c.podr_id AS podr_text
FROM ({ACTIVE_CREWS_SQL}) c
CROSS JOIN (VALUES (DATE '2024-01-30'), (DATE '2024-01-31')) AS d(req_date)
"""

INITIAL_STATUS_SQL = """
SELECT jp_instructions_id,
       CASE WHEN sdo_mmember_id IS NOT NULL AND sdo_mmember_id <> 0 THEN 3 ELSE 2 END AS status
FROM briefings
"""

WORK_REQUEST_ENCODE_SQL = """
SELECT DISTINCT pred_id, podr_id, req_date, strftime(req_date, '%d.%m.%Y') AS date_text,
       'PRED_' || pred_id AS pred_text, 'PODR_' || pred_id || '_' || podr_id AS podr_text
FROM order_replies WHERE kind = 'orders'
"""

LMS_PERSON_MATCH_SQL = f"""
WITH persons AS ({LMS_PERSON_DECODE_SQL}),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tpperson ORDER BY received_ts DESC, seq DESC) AS rn
                   FROM persons) WHERE rn = 1)
SELECT w.personal_id, w.tpperson, l.lms_person_id, l.email,
       CASE WHEN NOT coalesce(l.found, false) THEN 'no record'
            WHEN l.email IS NULL THEN 'no email'
            WHEN l.lms_person_id IS NULL THEN 'no id' END AS reason
FROM worker_registry w LEFT JOIN latest l USING (tpperson)
WHERE w.tpperson IS NOT NULL AND w.tpperson <> ''
"""

LMS_LOOKUP_REQUESTS_SQL = f"""
SELECT tpperson, count(*) AS workers, arg_min(reason, personal_id) AS reason
FROM ({LMS_PERSON_MATCH_SQL}) WHERE reason IS NOT NULL GROUP BY tpperson
"""

CONTACT_BACKFILL_SQL = f"""
WITH matched AS (
    SELECT m.personal_id, m.email, w.pred_id, w.podr_id, w.fio, w.person_id, w.tpperson
    FROM ({LMS_PERSON_MATCH_SQL}) m JOIN worker_registry w USING (personal_id) WHERE m.reason IS NULL),
live AS (
    SELECT pred_id, sotr_id, podr_id, personid,
           lower(name || ' ' || first_name || ' ' || last_name) AS full_name
    FROM staff_mirror WHERE deleted IS NULL),
candidates AS (
    SELECT l.pred_id, l.sotr_id, m.personal_id, m.tpperson, m.email
    FROM live l JOIN matched m ON l.personid = m.person_id
    UNION ALL
    SELECT l.pred_id, l.sotr_id, m.personal_id, m.tpperson, m.email
    FROM live l JOIN matched m ON l.pred_id = m.pred_id AND l.podr_id = m.podr_id AND l.full_name = lower(m.fio))
SELECT pred_id, sotr_id, arg_max(tpperson, personal_id) AS tpperson, arg_max(email, personal_id) AS email,
       {RUN_TS_SQL} AS modified
FROM candidates GROUP BY pred_id, sotr_id
"""

REGISTER_SESSIONS_SQL = f"""
WITH acks AS ({LMS_ACK_DECODE_SQL}),
fresh AS (
    SELECT a.jp_id, a.work_date AS date, a.new_id, a.received_ts, a.seq FROM acks a
    WHERE a.kind = 'session' AND a.ok
      AND NOT EXISTS (SELECT 1 FROM briefing_sessions s WHERE s.jp_id = a.jp_id AND s.date = a.work_date)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY jp_id, date ORDER BY received_ts, seq) AS rn FROM fresh)
SELECT jp_id, date, new_id AS sdo_measure_id, CAST(NULL AS BIGINT) AS aos_schedule,
       date + TIME '23:59:59' AS date_end
FROM ranked WHERE rn = 1
"""


# The statements below read the decoded work orders as view ``orders_decoded``
# (the rows of work_orders_decode) next to the stored tables: they state what
# the order jobs compute from decoded orders, on today's and tomorrow's dates.
_CURRENT_ORDERS = """
orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY jpinstructionsid ORDER BY seq, pos) AS rn
        FROM orders_decoded
        WHERE reject_reason IS NULL AND jpinstructionsid IS NOT NULL
          AND req_date IN (DATE '2024-01-30', DATE '2024-01-31')) WHERE rn = 1),
workers AS (SELECT person_id, min(personal_id) AS personal_id FROM worker_registry GROUP BY person_id),
plans AS (
    SELECT jpnum, min(jp_id) AS jp_id, arg_min_null(sdo_content_id, jp_id) AS sdo_content_id,
           arg_min_null(name, jp_id) AS plan_name
    FROM job_plans GROUP BY jpnum),
sessions AS (
    SELECT jp_id, date AS req_date, min(sdo_measure_id) AS sdo_measure_id FROM briefing_sessions
    WHERE sdo_measure_id <> 0 GROUP BY jp_id, date),
resolved AS (
    SELECT o.jpinstructionsid AS jp_instructions_id, o.req_date, w.personal_id, p.jp_id, p.sdo_content_id,
           s.sdo_measure_id, p.plan_name
    FROM orders o JOIN workers w ON w.person_id = o.personid JOIN plans p ON p.jpnum = o.jpnum
    LEFT JOIN sessions s ON s.jp_id = p.jp_id AND s.req_date = o.req_date)"""

RESOLVE_ORDERS_FROM_DECODED_SQL = f"""
WITH {_CURRENT_ORDERS}
SELECT jp_instructions_id, req_date, personal_id, jp_id, sdo_content_id, sdo_measure_id FROM resolved
"""

ORPHAN_ORDERS_FROM_DECODED_SQL = f"""
WITH {_CURRENT_ORDERS}
SELECT o.jpinstructionsid AS jp_instructions_id, o.req_date, o.personid, o.jpnum,
       CASE WHEN w.personal_id IS NULL THEN 'no worker' ELSE 'no plan' END AS reason
FROM orders o LEFT JOIN workers w ON w.person_id = o.personid LEFT JOIN plans p ON p.jpnum = o.jpnum
WHERE w.personal_id IS NULL OR p.jp_id IS NULL
"""

SESSION_PLAN_FROM_DECODED_SQL = f"""
WITH {_CURRENT_ORDERS}
SELECT jp_id, req_date, min(sdo_content_id) AS content_id,
       left(strftime(req_date, '%Y.%m.%d') || '. Инструктаж. ' || coalesce(min(plan_name), ''), 255) AS title,
       {RUN_TS_SQL} AS start_ts, req_date + TIME '23:59:59' AS end_ts
FROM resolved WHERE sdo_content_id IS NOT NULL AND sdo_measure_id IS NULL GROUP BY jp_id, req_date
"""

_FRESH_WITH_LMS = f"""
matches AS ({LMS_PERSON_MATCH_SQL}),
lms_ids AS (SELECT personal_id, lms_person_id FROM matches WHERE reason IS NULL),
fresh AS (
    SELECT r.* FROM resolved r
    WHERE NOT EXISTS (SELECT 1 FROM briefings b WHERE b.jp_instructions_id = r.jp_instructions_id))"""

INSERT_ASSIGNMENTS_FROM_DECODED_SQL = f"""
WITH {_CURRENT_ORDERS}, {_FRESH_WITH_LMS},
acks AS ({LMS_ACK_DECODE_SQL}),
member AS (
    SELECT jp_id, work_date AS req_date, lms_person_id, arg_max(new_id, (received_ts, seq)) AS sdo_mmember_id
    FROM acks WHERE kind = 'member' AND ok GROUP BY jp_id, work_date, lms_person_id)
SELECT f.jp_instructions_id, f.jp_id, f.personal_id, f.req_date AS date, 4 AS sdo_status_id,
       CASE WHEN f.sdo_content_id IS NOT NULL THEN m.sdo_mmember_id END AS sdo_mmember_id
FROM fresh f LEFT JOIN (SELECT personal_id, lms_person_id FROM matches WHERE lms_person_id IS NOT NULL) l
       USING (personal_id)
LEFT JOIN member m ON m.jp_id = f.jp_id AND m.req_date = f.req_date AND m.lms_person_id = l.lms_person_id
"""

ENROLMENT_REQUESTS_FROM_DECODED_SQL = f"""
WITH {_CURRENT_ORDERS}, {_FRESH_WITH_LMS}
SELECT f.jp_instructions_id, f.sdo_measure_id, l.lms_person_id,
       '/measures/' || f.sdo_measure_id || '/members/' || l.lms_person_id || '?regtype=1' AS path
FROM fresh f JOIN lms_ids l USING (personal_id) WHERE f.sdo_measure_id IS NOT NULL
"""

REGISTER_WORKERS_FROM_DECODED_SQL = """
WITH fresh AS (
    SELECT * FROM orders_decoded o
    WHERE reject_reason IS NULL AND personid IS NOT NULL AND personid <> ''
      AND NOT EXISTS (SELECT 1 FROM worker_registry w WHERE w.person_id = o.personid)),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY personid ORDER BY seq, pos) AS rn FROM fresh)
    WHERE rn = 1)
SELECT (SELECT coalesce(max(personal_id), 0) FROM worker_registry) + row_number() OVER (ORDER BY seq, pos)
           AS personal_id,
       pred_id, podr_id, displayname AS fio, personid AS person_id, tpperson
FROM firsts
"""

ALLOCATE_KEYS_FROM_DECODED_SQL = """
WITH fresh AS (
    SELECT * FROM orders_decoded o
    WHERE reject_reason IS NULL AND jpnum IS NOT NULL AND jpnum <> ''
      AND NOT EXISTS (SELECT 1 FROM job_plans p WHERE p.jpnum = o.jpnum)),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jpnum ORDER BY seq, pos) AS rn FROM fresh)
    WHERE rn = 1)
SELECT jpnum, (SELECT coalesce(max(jp_id), 0) FROM job_plans) + row_number() OVER (ORDER BY seq, pos) AS jp_id
FROM firsts
"""

POLL_SUMMARY_FROM_DECODED_SQL = """
WITH railway AS (SELECT pred_id, min(dor_kod) AS dor_kod FROM enterprise_mirror GROUP BY pred_id),
per_reply AS (
    SELECT seq, count(*) FILTER (WHERE reject_reason IS NULL) AS orders,
           count(*) FILTER (WHERE reject_reason IS NOT NULL) AS failed
    FROM orders_decoded GROUP BY seq)
SELECT r.dor_kod, o.req_date,
       count(DISTINCT (o.pred_id, o.podr_id)) AS crews,
       count(*) AS replies, CAST(coalesce(sum(p.orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(p.failed), 0) AS BIGINT) AS failed
FROM order_replies o LEFT JOIN per_reply p USING (seq) LEFT JOIN railway r USING (pred_id)
WHERE o.kind = 'orders' GROUP BY r.dor_kod, o.req_date
"""

ORDER_POLL_OVERLAP_FROM_DECODED_SQL = """
SELECT jpinstructionsid, count(*) AS replies, min(seq) AS first_seq,
       arg_min(received_ts, (seq, pos)) AS first_received,
       count(DISTINCT (jpnum, personid, targstartdate)) > 1 AS differing
FROM orders_decoded WHERE reject_reason IS NULL AND jpinstructionsid IS NOT NULL GROUP BY jpinstructionsid
"""
