"""DuckDB statements of what the audits return."""

OVERLAPPING_BRIEFINGS_SQL = """
WITH b AS (SELECT personal_id, jp_instructions_id AS id, sdo_time_begin AS t0, sdo_time_end AS t1
           FROM briefings WHERE sdo_time_end > sdo_time_begin)
SELECT x.personal_id, x.id AS first_id, y.id AS second_id, y.t0 AS overlap_from, least(x.t1, y.t1) AS overlap_to
FROM b x JOIN b y ON x.personal_id = y.personal_id AND y.t0 < x.t1 AND (x.t0 < y.t0 OR (x.t0 = y.t0 AND x.id < y.id))
"""

ENROLMENT_RECONCILIATION_FROM_DECODED_SQL = """
WITH acked AS (
    SELECT new_id AS sdo_mmember_id, jp_id, work_date, lms_person_id FROM acks_decoded WHERE kind = 'member' AND ok
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY received_ts, seq) = 1),
held AS (
    SELECT sdo_mmember_id, count(*) AS holders, min(jp_instructions_id) AS jp_instructions_id
    FROM briefings WHERE sdo_mmember_id <> 0 GROUP BY 1),
both_sides AS (
    SELECT coalesce(a.sdo_mmember_id, h.sdo_mmember_id) AS sdo_mmember_id, coalesce(h.holders, 0) AS holders, h.jp_instructions_id,
           a.sdo_mmember_id IS NOT NULL AS acked, a.jp_id, a.work_date, a.lms_person_id
    FROM acked a FULL JOIN held h ON a.sdo_mmember_id = h.sdo_mmember_id),
stated AS (
    SELECT s.*, CASE WHEN holders > 1 THEN 'shared' WHEN holders = 0 THEN 'unused'
                     WHEN acked AND (b.jp_id IS DISTINCT FROM s.jp_id OR b.date IS DISTINCT FROM CAST(s.work_date AS DATE)
                                     OR coalesce(m.lms_person_id <> s.lms_person_id, FALSE)) THEN 'mismatch' END AS state
    FROM both_sides s LEFT JOIN briefings b USING (jp_instructions_id) LEFT JOIN matches m ON m.personal_id = b.personal_id)
SELECT sdo_mmember_id, state, holders, jp_instructions_id, jp_id, CAST(work_date AS DATE) AS work_date, lms_person_id
FROM stated WHERE state IS NOT NULL
"""

ABSENT_FROM_SOURCE_FROM_DECODED_SQL = """
WITH pages AS (SELECT DISTINCT seq, form_id, snapshot_day FROM snapshot_pages UNION SELECT DISTINCT seq, form_id, snapshot_day FROM late_pages),
latest AS (SELECT form_id, max(snapshot_day) AS latest FROM pages GROUP BY 1),
health AS (
    SELECT p.form_id, count(DISTINCT r.seq) AS giving, bool_and(r.seq IS NOT NULL) AS complete
    FROM pages p JOIN latest l ON p.form_id = l.form_id AND p.snapshot_day = l.latest
    LEFT JOIN (SELECT DISTINCT form_id, seq FROM named) r ON r.form_id = p.form_id AND r.seq = p.seq GROUP BY 1),
live AS (
    SELECT 21530904 AS form_id, 'enterprises' AS entity, pred_id AS id1, CAST(NULL AS BIGINT) AS id2 FROM enterprise_mirror WHERE deleted IS NULL
    UNION ALL SELECT 21530905, 'crews', pred_id, podr_id FROM crew_mirror WHERE deleted IS NULL
    UNION ALL SELECT 21530902, 'personnel', pred_id, sotr_id FROM staff_mirror WHERE deleted IS NULL),
last AS (SELECT form_id, id1, id2, max(snapshot_day) AS last_named FROM named WHERE id1 IS NOT NULL GROUP BY ALL)
SELECT v.entity, v.id1, v.id2, CAST(t.last_named AS DATE) AS last_named, h.complete
FROM live v JOIN latest l USING (form_id) JOIN health h USING (form_id)
LEFT JOIN last t ON t.form_id = v.form_id AND t.id1 = v.id1 AND t.id2 IS NOT DISTINCT FROM v.id2
WHERE h.giving > 0 AND (t.last_named IS NULL OR t.last_named < l.latest)
"""
