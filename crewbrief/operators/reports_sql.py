"""DuckDB statements of what the report jobs return, used to check them."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import RUN_TS_SQL
from crewbrief.operators.grade_sql import GRADE_RESULTS_SQL
from crewbrief.sources.lms_sql import LMS_RESULT_DECODE_SQL

ORG_SCOPE_FILTER_SQL = """
SELECT pred_id, dor_kod, vd_id, gr_id, name FROM enterprise_mirror
WHERE (vd_id BETWEEN 900 AND 999 AND gr_id IN (7, 70)) OR (vd_id = 0 AND gr_id = 10)
"""

SCOPED_CHILDREN_SQL = f"""
SELECT pred_id, sotr_id, podr_id, login FROM staff_mirror
WHERE pred_id IN (SELECT pred_id FROM ({ORG_SCOPE_FILTER_SQL}))
"""

LOGIN_UNIQUENESS_AUDIT_SQL = """
SELECT 'exact' AS kind, login, count(*) AS holders FROM staff_mirror
WHERE login IS NOT NULL GROUP BY login HAVING count(*) >= 2
UNION ALL
SELECT 'case' AS kind, lower(login) AS login, count(*) AS holders FROM staff_mirror
WHERE login IS NOT NULL GROUP BY lower(login) HAVING count(DISTINCT login) >= 2
"""

READINESS_TABLES = ["snapshot_pages", "enterprise_mirror", "crew_mirror", "staff_mirror", "job_plans",
                    "worker_registry", "briefings", "status_history", "briefing_sessions", "order_replies",
                    "lms_replies", "settings_docs"]

TABLE_READINESS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {t}"
     for t in READINESS_TABLES]
    + ["SELECT 'assignment_ready' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM staff_mirror"])

BRIEFING_OUTCOMES_BY_PLAN_DAY_SQL = """
SELECT jp_id, date, count(*) AS assigned,
       count(*) FILTER (WHERE sdo_mmember_id IS NOT NULL AND sdo_mmember_id <> 0) AS enrolled,
       count(*) FILTER (WHERE sdo_evaluation IS NOT NULL AND sdo_status_id = 1) AS passed,
       count(*) FILTER (WHERE sdo_evaluation IS NOT NULL AND sdo_status_id IS DISTINCT FROM 1) AS failed,
       count(*) FILTER (WHERE sdo_mmember_id IS NOT NULL AND sdo_mmember_id <> 0 AND sdo_evaluation IS NULL) AS open
FROM briefings GROUP BY jp_id, date
"""

CREW_COMPLIANCE_BY_DAY_SQL = """
SELECT w.pred_id, w.podr_id, b.date, count(*) AS briefings,
       count(*) FILTER (WHERE b.sdo_evaluation IS NOT NULL AND b.sdo_status_id = 1) AS passed,
       CAST(count(*) FILTER (WHERE b.sdo_evaluation IS NOT NULL AND b.sdo_status_id = 1) AS DOUBLE) / count(*)
           AS pass_rate
FROM briefings b JOIN worker_registry w USING (personal_id)
GROUP BY w.pred_id, w.podr_id, b.date
"""

UNDELIVERED_BACKLOG_SQL = """
SELECT CAST(date_set AS DATE) AS day, count(*) AS waiting, count(DISTINCT jp_instructions_id) AS briefings,
       min(date_set) AS oldest_set,
       (epoch_us(TIMESTAMP '2024-01-30 20:30:00') - epoch_us(min(date_set))) // 1000000 / 3600.0 AS wait_hours
FROM (SELECT DISTINCT * FROM status_history WHERE date_sent IS NULL)
GROUP BY CAST(date_set AS DATE)
"""

STALE_WORKER_CREWS_SQL = """
WITH current AS (
    SELECT personid AS person_id, arg_max(pred_id, (pred_id, sotr_id)) AS pred_id,
           arg_max(podr_id, (pred_id, sotr_id)) AS podr_id
    FROM staff_mirror WHERE deleted IS NULL AND personid IS NOT NULL GROUP BY personid)
SELECT w.personal_id, w.person_id, w.pred_id AS registry_pred_id, w.podr_id AS registry_podr_id,
       c.pred_id AS current_pred_id, c.podr_id AS current_podr_id
FROM worker_registry w JOIN current c USING (person_id)
WHERE w.pred_id IS DISTINCT FROM c.pred_id OR w.podr_id IS DISTINCT FROM c.podr_id
"""

# Reads the decoded work orders as view ``orders_decoded`` next to the stored tables.
SHIFT_CLEARANCE_FROM_DECODED_SQL = f"""
WITH wanted AS (
    SELECT * FROM orders_decoded
    WHERE req_date IN (DATE '2024-01-30', DATE '2024-01-31') AND jpinstructionsid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jpinstructionsid ORDER BY seq, pos) = 1),
states AS (
    SELECT CAST(o.jpinstructionsid AS BIGINT) AS jp_instructions_id, CAST(o.req_date AS DATE) AS req_date,
           o.pred_id, o.podr_id, o.personid, o.displayname,
           CASE WHEN b.jp_instructions_id IS NULL THEN 'not assigned'
                WHEN coalesce(g.new_status, b.sdo_status_id) = 1 THEN 'passed'
                WHEN coalesce(b.sdo_mmember_id, 0) = 0 THEN 'not enrolled'
                WHEN coalesce(g.new_status, b.sdo_status_id) = 0 THEN 'failed'
                WHEN coalesce(g.new_status, b.sdo_status_id, 4) = 4 THEN 'not started'
                ELSE 'in progress' END AS state
    FROM wanted o
    LEFT JOIN briefings b ON b.jp_instructions_id = o.jpinstructionsid
    LEFT JOIN ({GRADE_RESULTS_SQL}) g ON g.jp_instructions_id = b.jp_instructions_id)
SELECT * FROM states WHERE state <> 'passed'
"""

CLOSED_OUTCOME_AUDIT_SQL = f"""
WITH final AS (
    SELECT * FROM ({LMS_RESULT_DECODE_SQL})
    WHERE received_ts <= {RUN_TS_SQL} AND mmid = member_id AND status IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY received_ts DESC, seq DESC) = 1),
outcomes AS (
    SELECT b.jp_instructions_id, b.personal_id, b.date, b.sdo_status_id IS NOT DISTINCT FROM 1 AS stored_passed,
           f.status = 1 AND CASE p.sdo_content_designer WHEN 1 THEN coalesce(f.percent, 0) >= 90
                                 WHEN 2 THEN coalesce(f.percent, 0) = 100 ELSE true END AS lms_passed,
           f.percent, f.received_ts
    FROM briefings b JOIN final f ON f.member_id = b.sdo_mmember_id
    LEFT JOIN job_plans p ON p.jp_id = b.jp_id
    WHERE b.sdo_evaluation IS NOT NULL AND b.sdo_mmember_id <> 0)
SELECT * FROM outcomes WHERE stored_passed <> lms_passed
"""
