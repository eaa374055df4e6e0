"""DuckDB statements of what the status history jobs return, used to check them."""

from __future__ import annotations

CURRENT_BRIEFING_STATUS_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM status_history),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY jp_instructions_id
                                 ORDER BY index DESC, date_set DESC, status DESC,
                                          lms_status DESC NULLS LAST, date_sent DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY jp_instructions_id) AS rows
    FROM rows_once)
SELECT jp_instructions_id, index, status, lms_status, date_set, date_sent, rows FROM ranked WHERE rn = 1
"""

STATUS_MESSAGE_ENCODE_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM status_history WHERE date_sent IS NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY jp_instructions_id, index
                                 ORDER BY date_set DESC, status DESC, lms_status DESC NULLS LAST) AS rn
    FROM rows_once)
SELECT jp_instructions_id, index, CAST(status AS VARCHAR) AS status,
       CASE WHEN lms_status = 1 THEN '1' WHEN lms_status = 0 THEN '-1' ELSE '' END AS result,
       CASE WHEN status = 4 THEN '30.01.2024 20:30:00' ELSE '' END AS dateresult,
       '' AS comments
FROM ranked WHERE rn = 1
"""

# Reads the delivery receipts (rows of crewbrief.sources.orders.delivery_receipts)
# as view ``receipts_decoded`` next to the stored tables.
DELIVERY_STAMP_FROM_RECEIPTS_SQL = """
WITH pending AS (
    SELECT DISTINCT jp_instructions_id, index, date_set
    FROM (SELECT DISTINCT * FROM status_history WHERE date_sent IS NULL))
SELECT p.jp_instructions_id, p.index, p.date_set,
       min(r.received_ts) FILTER (WHERE r.received_ts >= p.date_set) AS date_sent
FROM pending p LEFT JOIN receipts_decoded r USING (jp_instructions_id)
GROUP BY p.jp_instructions_id, p.index, p.date_set
"""
