"""DuckDB statements of what the grading jobs return (run at 2024-01-30 20:30),
used to check them. Each is the shared chain of steps plus its final select."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import RUN_DATE_SQL, RUN_TS_SQL
from crewbrief.sources.lms_sql import LMS_RESULT_DECODE_SQL

GRADING_STEPS_SQL = f"""
WITH results AS ({LMS_RESULT_DECODE_SQL}),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY received_ts DESC, seq DESC) AS rn
        FROM results WHERE received_ts <= {RUN_TS_SQL}) WHERE rn = 1),
pending AS (
    SELECT b.jp_instructions_id, b.sdo_mmember_id, b.jp_id, b.date,
           coalesce(b.sdo_status_id, 4) AS old_status, b.sdo_time_begin_server, p.designer
    FROM briefings b
    JOIN (SELECT jp_id, min(sdo_content_designer) AS designer FROM job_plans GROUP BY jp_id) p USING (jp_id)
    WHERE b.sdo_mmember_id IS NOT NULL AND b.sdo_mmember_id <> 0 AND b.sdo_evaluation IS NULL),
attached AS (
    SELECT p.*, coalesce(c.found, false) AS found,
           CASE WHEN c.found THEN c.status END AS status, CASE WHEN c.found THEN c.percent END AS percent,
           CASE WHEN c.found THEN c.points END AS points, CASE WHEN c.found THEN c.duration END AS duration,
           CASE WHEN c.found THEN c.start END AS start, CASE WHEN c.found THEN c.finish END AS finish
    FROM pending p LEFT JOIN current c ON c.member_id = p.sdo_mmember_id),
flagged AS (
    SELECT *, CASE WHEN found THEN
                   (epoch_us({RUN_TS_SQL}) - epoch_us(coalesce(start, sdo_time_begin_server, {RUN_TS_SQL})))
                       // 1000000 > 1200 OR date < {RUN_DATE_SQL}
              ELSE date < {RUN_DATE_SQL} END AS expired
    FROM attached),
graded AS (
    SELECT *,
           CASE WHEN found AND status = 1 AND old_status <> 1 THEN
                    CASE WHEN designer = 1 THEN CASE WHEN percent >= 90 THEN 1 ELSE 0 END
                         WHEN designer = 2 THEN CASE WHEN percent = 100 THEN 1 ELSE 0 END
                         ELSE 1 END
                WHEN found AND expired THEN 0
                WHEN found THEN status
                WHEN date < {RUN_DATE_SQL} THEN 0
                ELSE old_status END AS new_status,
           CASE WHEN found AND status = 1 AND old_status <> 1 THEN coalesce(designer IN (1, 2), false)
                WHEN found AND expired THEN true
                WHEN found THEN false
                WHEN date < {RUN_DATE_SQL} THEN true
                ELSE false END AS persist
    FROM flagged),
transitions AS (
    SELECT *, coalesce(new_status IN (0, 1), false) AS report, persist AS store
    FROM graded WHERE new_status IS DISTINCT FROM old_status)
"""

PENDING_BRIEFINGS_SQL = GRADING_STEPS_SQL + """
SELECT jp_instructions_id, sdo_mmember_id, jp_id, date, old_status, sdo_time_begin_server, designer FROM pending
"""

ATTACH_RESULTS_SQL = GRADING_STEPS_SQL + """
SELECT jp_instructions_id, found, status, percent, points, duration, start, finish FROM attached
"""

EXPIRY_FLAG_SQL = GRADING_STEPS_SQL + "SELECT jp_instructions_id, expired FROM flagged"

GRADE_RESULTS_SQL = GRADING_STEPS_SQL + "SELECT jp_instructions_id, old_status, new_status, persist FROM graded"

STATUS_TRANSITIONS_SQL = GRADING_STEPS_SQL + "SELECT jp_instructions_id, new_status, report, store FROM transitions"

GRADE_BRIEFINGS_SQL = GRADING_STEPS_SQL + """
SELECT jp_instructions_id, old_status, new_status, report, store FROM transitions
"""

APPEND_STATUS_HISTORY_SQL = GRADING_STEPS_SQL + f"""
SELECT t.jp_instructions_id, CAST(coalesce(h.last_index, -1) + 1 AS INTEGER) AS index, 4 AS status,
       t.new_status AS lms_status, {RUN_TS_SQL} AS date_set, CAST(NULL AS TIMESTAMP) AS date_sent
FROM transitions t
LEFT JOIN (SELECT jp_instructions_id, max(index) AS last_index FROM status_history GROUP BY jp_instructions_id) h
       USING (jp_instructions_id)
WHERE t.store
"""

APPLY_RESULTS_SQL = GRADING_STEPS_SQL + """
SELECT b.jp_instructions_id, b.jp_id, b.personal_id, b.sdo_mmember_id, b.date,
       CASE WHEN t.jp_instructions_id IS NOT NULL THEN t.new_status ELSE b.sdo_status_id END AS sdo_status_id,
       CASE WHEN t.found THEN t.percent WHEN t.jp_instructions_id IS NOT NULL THEN 0
            ELSE b.sdo_evaluation END AS sdo_evaluation,
       CASE WHEN t.found THEN t.points WHEN t.jp_instructions_id IS NOT NULL THEN 0
            ELSE b.sdo_points END AS sdo_points,
       CASE WHEN t.found THEN t.duration WHEN t.jp_instructions_id IS NOT NULL THEN 0
            ELSE b.sdo_duration END AS sdo_duration,
       CASE WHEN t.found AND t.start IS NOT NULL THEN t.start ELSE b.sdo_time_begin END AS sdo_time_begin,
       b.sdo_time_begin_server,
       CASE WHEN t.found THEN t.finish ELSE b.sdo_time_end END AS sdo_time_end
FROM briefings b LEFT JOIN (SELECT * FROM transitions WHERE store) t USING (jp_instructions_id)
"""
