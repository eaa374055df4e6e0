"""DuckDB statements of what the LMS reply decoders return, used to check them."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import strict_long_sql, wire_timestamp_sql


def _number(path: str, sql_type: str) -> str:
    return (f"CASE WHEN found THEN coalesce(try_cast(round(try_cast(json_extract_string(body, '{path}') "
            f"AS DOUBLE)) AS {sql_type}), 0) END")


LMS_PERSON_DECODE_SQL = f"""
SELECT seq, received_ts, ref AS tpperson, found,
       CASE WHEN found THEN nullif(json_extract_string(body, '$[0].personemail'), '') END AS email,
       CASE WHEN found THEN nullif({strict_long_sql("json_extract_string(body, '$[0].personid')")}, 0) END
           AS lms_person_id
FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN
                  (CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) > 0 ELSE false END) END,
                  false) AS found
      FROM lms_replies WHERE kind = 'person')
"""

LMS_RESULT_DECODE_SQL = f"""
SELECT seq, received_ts, {strict_long_sql("ref")} AS member_id, found,
       {_number('$.mmid', 'BIGINT')} AS mmid,
       {_number('$.mrstatusid', 'INTEGER')} AS status,
       {_number('$.mrscore', 'INTEGER')} AS points,
       {_number('$.mrscoreinpercent', 'INTEGER')} AS percent,
       {_number('$.mrduration', 'INTEGER')} AS duration,
       CASE WHEN found THEN {wire_timestamp_sql("json_extract_string(body, '$.mrstarttime')")} END AS start,
       CASE WHEN found THEN {wire_timestamp_sql("json_extract_string(body, '$.mrendtime')")} END AS finish
FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS found
      FROM lms_replies WHERE kind = 'result')
"""

_SESSION_ID = ("CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN "
               "(CASE WHEN json_type(body, '$.meid') IN ('UBIGINT', 'BIGINT') THEN "
               "try_cast(json_extract_string(body, '$.meid') AS BIGINT) END) END) END")

LMS_ACK_DECODE_SQL = f"""
SELECT seq, kind, received_ts,
       {strict_long_sql("string_split(ref, ':')[1]")} AS jp_id,
       CAST(try_strptime(string_split(ref, ':')[2], '%Y-%m-%d') AS DATE) AS work_date,
       CASE WHEN kind = 'member' THEN {strict_long_sql("string_split(ref, ':')[3]")} END AS lms_person_id,
       new_id, new_id IS NOT NULL AS ok
FROM (SELECT *, CASE WHEN raw_id > 0 THEN raw_id END AS new_id
      FROM (SELECT *, CASE WHEN kind = 'session' THEN {_SESSION_ID} ELSE {strict_long_sql("body")} END AS raw_id
            FROM lms_replies WHERE kind IN ('session', 'member')))
"""
